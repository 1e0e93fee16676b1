"""Instructor reports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, desc

from courselake.functions.exact import decimal_literal
from courselake.operators.frames import select_with_join_key
from courselake.operators.joins import skew_aware_join
from courselake.plans.measures import (
    mean_rating,
    aggregate_ratings,
    rating_rollup_metrics,
)
from courselake.sources.tables import TableSource, open_tables


def instructor_summary(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return each instructor's course count, distinct student count and mean rating across all reviews.

    Rows are sorted by student count, then course count, descending. Instructors with the same name are not merged.
    """
    tables = open_tables(spark, source)
    courses_df = select_with_join_key(tables.cursos, "curso_id", "instrutor_id")
    course_stats_df = (
        courses_df.join(
            aggregate_ratings(tables.avaliacoes, "curso_id"), "curso_id", "left"
        )
        .groupBy("instrutor_id")
        .agg(count("*").alias("cursos"), *rating_rollup_metrics())
    )
    student_counts_df = (
        skew_aware_join(
            tables.matriculas.select("curso_id", "aluno_id"), courses_df, "curso_id"
        )
        .groupBy("instrutor_id")
        .agg(count_distinct("aluno_id").alias("alunos_total"))
    )
    return (
        select_with_join_key(tables.instrutores, "instrutor_id", instrutor="nome")
        .join(course_stats_df, "instrutor_id", "left")
        .join(student_counts_df, "instrutor_id", "left")
        .fillna(0, ["cursos", "alunos_total"])
        .orderBy(desc("alunos_total"), desc("cursos"), "instrutor_id")
        .select(
            "instrutor",
            "cursos",
            "alunos_total",
            mean_rating().alias("media_avaliacoes"),
        )
    )


def top_rated_instructors(
    spark: SparkSession, source: TableSource, *, min_rating: Decimal = Decimal("4.5")
) -> DataFrame:
    """Return instructors, grouped by name, whose unrounded mean rating is at least ``min_rating``, highest first."""
    tables = open_tables(spark, source)
    instructor_ratings_df = (
        select_with_join_key(tables.cursos, "curso_id", "instrutor_id")
        .join(aggregate_ratings(tables.avaliacoes, "curso_id"), "curso_id")
        .groupBy("instrutor_id")
        .agg(*rating_rollup_metrics())
    )
    return (
        instructor_ratings_df.join(
            select_with_join_key(tables.instrutores, "instrutor_id", instrutor="nome"),
            "instrutor_id",
        )
        .groupBy("instrutor")
        .agg(*rating_rollup_metrics())
        .where(col("rating_sum") >= decimal_literal(min_rating) * col("n_reviews"))
        .select(
            "instrutor",
            mean_rating().alias("media"),
            col("n_reviews").alias("avaliacoes"),
        )
        .orderBy(desc("media"), "instrutor")
    )
