"""Student and enrollment reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, count, lit

from courselake import defaults
from courselake.functions.dates import month_label
from courselake.functions.exact import percentage
from courselake.functions.text import contains_pattern
from courselake.operators.frames import select_with_join_key
from courselake.operators.joins import HotKeys, skew_aware_join
from courselake.plans.curriculum import compute_course_lengths, get_course_lessons
from courselake.plans.measures import with_completion_counts
from courselake.schema import COMPLETED
from courselake.sources.tables import TableSource, TableRegistry, open_tables


def _select_students(tables: TableRegistry) -> DataFrame:
    return select_with_join_key(tables.alunos, "aluno_id", "nome", "email")


def _format_roster(enrollments_df: DataFrame) -> DataFrame:
    columns = [col("aluno_id").alias("id"), "nome", "email", "status", "data_matricula"]
    return enrollments_df.orderBy("nome", "aluno_id", "curso_id").select(columns)


def roster_by_course(
    spark: SparkSession,
    source: TableSource,
    *,
    curso_id: int = defaults.STARTER_COURSE_ID,
) -> DataFrame:
    """Return the students enrolled in a course, regardless of enrollment status, sorted by name."""
    tables = open_tables(spark, source)
    # Each student has at most one enrollment per course, so the join key is not skewed.
    return _format_roster(
        tables.matriculas.where(col("curso_id") == curso_id).join(
            _select_students(tables), "aluno_id"
        )
    )


def roster_by_title(
    spark: SparkSession, source: TableSource, *, titulo: str = defaults.TITLE_SEARCH
) -> DataFrame:
    """Return one row per enrollment in any course whose title contains ``titulo``, sorted by student name.

    Matching is case-insensitive and accent-sensitive. As in SQL LIKE, ``%`` matches any string and ``_`` one character.
    """
    tables = open_tables(spark, source)
    matching_courses_df = select_with_join_key(
        tables.cursos.where(contains_pattern(col("titulo"), titulo)), "curso_id"
    )
    enrollments_df = skew_aware_join(
        tables.matriculas, matching_courses_df, "curso_id", "left_semi"
    )
    return _format_roster(
        skew_aware_join(
            enrollments_df,
            _select_students(tables),
            "aluno_id",
            hot=HotKeys(tables.matriculas, "aluno_id"),
        )
    )


def enrollment_completion(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return the percentage of lessons completed per enrollment, sorted by student and course.

    Courses without lessons are excluded. All completed progress rows are counted, including those for lessons in other
    courses, so the percentage can exceed 100.
    """
    tables = open_tables(spark, source)
    courses_df = select_with_join_key(tables.cursos, "curso_id", curso="titulo").join(
        compute_course_lengths(get_course_lessons(tables.modulos, tables.aulas)),
        "curso_id",
    )
    enrollments_df = with_completion_counts(
        tables.matriculas, tables.progresso_aulas, "aluno_id", "curso_id"
    )
    enrollments_df = skew_aware_join(
        enrollments_df,
        select_with_join_key(tables.alunos, "aluno_id", aluno="nome"),
        "aluno_id",
        hot=HotKeys(tables.matriculas, "aluno_id"),
    )
    return (
        skew_aware_join(
            enrollments_df,
            courses_df,
            "curso_id",
            hot=HotKeys(tables.matriculas, "curso_id"),
        )
        .withColumn(
            "perc_conclusao", percentage(col("n_completions"), col("n_lessons"))
        )
        .orderBy("aluno", "curso", "matricula_id")
        .select("aluno", "curso", "perc_conclusao")
    )


def students_without_recent_completion(
    spark: SparkSession,
    source: TableSource,
    *,
    as_of: date = defaults.AS_OF,
    months: int = 6,
) -> DataFrame:
    """Return students with no course completion in the last ``months`` months, sorted by name.

    Students who never enrolled are included.
    """
    tables = open_tables(spark, source)
    is_recent_completion = (col("status") == COMPLETED) & (
        col("data_conclusao") >= add_months(lit(as_of), -months)
    )
    recent_completers_df = (
        tables.matriculas.where(is_recent_completion)
        .select(col("aluno_id").alias("id"))
        .distinct()
    )
    return (
        tables.alunos.select("id", "nome", "email")
        .join(recent_completers_df, "id", "left_anti")
        .orderBy("nome", "id")
    )


def monthly_enrollments(
    spark: SparkSession, source: TableSource, *, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Return the enrollment count per month for the calendar year of ``as_of``."""
    in_year = col("data_matricula").between(
        date(as_of.year, 1, 1), date(as_of.year, 12, 31)
    )
    enrollments_df = open_tables(spark, source).matriculas.where(in_year)
    return (
        enrollments_df.groupBy(month_label("data_matricula").alias("mes"))
        .agg(count("*").alias("qtd"))
        .orderBy("mes")
    )
