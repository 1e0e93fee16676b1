"""Denormalized summary tables with one row per course or student."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from courselake.functions.exact import percentage, total_or_zero
from courselake.operators.frames import select_with_join_key
from courselake.plans import measures
from courselake.plans.curriculum import compute_course_lengths, get_course_lessons
from courselake.reports.courses import with_category_and_instructor
from courselake.sources.tables import TableSource, TableRegistry, open_tables
from courselake.sources.warehouse import open_warehouse


def course_scorecard(
    spark: SparkSession, source: TableSource, *, target: str | None = None
) -> DataFrame:
    """Save and return each course's catalog details and its enrollment, revenue, rating and completion metrics."""
    warehouse = open_warehouse(spark, target, "course_scorecard")
    warehouse.commit(
        replace={"course_scorecard": build_course_scorecard(open_tables(spark, source))}
    )
    return warehouse.read("course_scorecard")


def build_course_scorecard(tables: TableRegistry) -> DataFrame:
    activity = (
        measures.with_completion_counts(
            tables.matriculas,
            tables.progresso_aulas,
            "curso_id",
            "status",
            "valor_pago",
        )
        .groupBy("curso_id")
        .agg(
            *measures.enrollment_metrics(),
            F.sum("n_completions").alias("n_completions"),
        )
    )
    return (
        select_with_join_key(
            with_category_and_instructor(tables, "left"),
            "curso_id",
            "titulo",
            "categoria",
            "instrutor",
        )
        .join(activity, "curso_id", "left")
        .join(
            measures.aggregate_ratings(tables.avaliacoes, "curso_id"),
            "curso_id",
            "left",
        )
        .join(
            compute_course_lengths(get_course_lessons(tables.modulos, tables.aulas)),
            "curso_id",
            "left",
        )
        .fillna(
            0,
            [
                "n_enrollments",
                "matriculas_ativas",
                "n_completions",
                "n_reviews",
                "n_lessons",
            ],
        )
        .select(
            col("curso_id").alias("id"),
            "titulo",
            "categoria",
            "instrutor",
            "n_enrollments",
            "matriculas_ativas",
            total_or_zero(col("faturamento")).alias("faturamento"),
            col("n_reviews").alias("qtd_avaliacoes"),
            measures.mean_rating().alias("media_avaliacoes"),
            "n_lessons",
            percentage(col("n_completions"), measures.possible_completions()).alias(
                "taxa_perc"
            ),
        )
    )


def student_summary(spark: SparkSession, source: TableSource) -> DataFrame:
    """Summarize each student's enrollments, spending, lesson activity and mean rating given."""
    tables = open_tables(spark, source)
    enrollment_activity = tables.progresso_aulas.groupBy("matricula_id").agg(
        count_if("concluida").alias("lessons"),
        F.sum("tempo_assistido_minutos").alias("minutes"),
        F.max("data_conclusao").alias("latest"),
    )
    student_stats = (
        select_with_join_key(
            tables.matriculas, "matricula_id", "status", "valor_pago", id="aluno_id"
        )
        .join(enrollment_activity, "matricula_id", "left")
        .join(
            measures.aggregate_ratings(tables.avaliacoes, "matricula_id"),
            "matricula_id",
            "left",
        )
        .groupBy("id")
        .agg(
            *measures.student_metrics(),
            F.sum("lessons").alias("lessons_completed"),
            F.sum("minutes").alias("minutes_watched"),
            F.max("latest").alias("last_completion"),
            *measures.rating_rollup_metrics(),
        )
    )
    return (
        tables.alunos.join(student_stats, "id", "left")
        .fillna(
            0, ["n_enrollments", "n_completed", "lessons_completed", "minutes_watched"]
        )
        .select(
            "id",
            "n_enrollments",
            "n_completed",
            total_or_zero(col("total_paid")).alias("total_paid"),
            "lessons_completed",
            "minutes_watched",
            "last_completion",
            measures.mean_rating().alias("mean_rating"),
        )
    )
