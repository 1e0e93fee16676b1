"""Shared platform metrics, each aggregated from a single fact table.

Jobs join these aggregates instead of the raw facts. This avoids fan-out between fact tables, and avoids skew by
reducing even the most popular course to a single row before any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, when

from courselake.functions.exact import rounded_ratio, total_or_zero
from courselake.operators.frames import select_with_join_key
from courselake.schema import ACTIVE, CANCELLED, COMPLETED, MONEY_TOTAL_TYPE


def is_paying() -> Column:
    """Return whether an enrollment counts toward revenue, which it does unless cancelled."""
    return col("status") != CANCELLED


def total_revenue() -> Column:
    """Sum the revenue of a group of enrollments. The result is null if none of them is paying."""
    return F.sum(when(is_paying(), col("valor_pago"))).cast(MONEY_TOTAL_TYPE)


def count_status(status: str) -> Column:
    return count_if(col("status") == status)


def revenue_by_course(matriculas: DataFrame) -> DataFrame:
    """Return ``(curso_id, receita)`` for each course that has a paying enrollment."""
    return (
        matriculas.where(is_paying())
        .groupBy("curso_id")
        .agg(F.sum("valor_pago").alias("receita"))
    )


def enrollment_metrics() -> list[Column]:
    """Return the ``n_enrollments``, ``matriculas_ativas`` and ``faturamento`` aggregates for grouped enrollments."""
    return [
        count("*").alias("n_enrollments"),
        count_status(ACTIVE).alias("matriculas_ativas"),
        total_or_zero(total_revenue()).alias("faturamento"),
    ]


def student_metrics() -> list[Column]:
    """Return the ``n_enrollments``, ``n_completed``, ``n_cancelled`` and ``total_paid`` aggregates for a student."""
    return [
        count("*").alias("n_enrollments"),
        count_status(COMPLETED).alias("n_completed"),
        count_status(CANCELLED).alias("n_cancelled"),
        total_or_zero(total_revenue()).alias("total_paid"),
    ]


def aggregate_ratings(avaliacoes: DataFrame, key: str) -> DataFrame:
    """Return ``(key, rating_sum, n_reviews)``. Unlike averages, these can be rolled up to a coarser grain."""
    return avaliacoes.groupBy(key).agg(
        F.sum("nota").alias("rating_sum"), count("*").alias("n_reviews")
    )


def rating_rollup_metrics() -> list[Column]:
    return [
        F.sum("rating_sum").alias("rating_sum"),
        F.sum("n_reviews").alias("n_reviews"),
    ]


def mean_rating() -> Column:
    return rounded_ratio(col("rating_sum"), col("n_reviews"))


def with_completion_counts(
    matriculas: DataFrame, progresso_aulas: DataFrame, *columns: str
) -> DataFrame:
    """Select enrollment columns and add ``n_completions``, the count of completed progress rows in any course."""
    completions = (
        progresso_aulas.where("concluida")
        .groupBy("matricula_id")
        .agg(count("*").alias("n_completions"))
    )
    joined = select_with_join_key(matriculas, "matricula_id", *columns).join(
        completions, "matricula_id", "left"
    )
    return joined.fillna(0, "n_completions")


def possible_completions() -> Column:
    """Return the denominator of a course's completion rate: lessons times enrollments, with at least one enrollment."""
    return col("n_lessons") * greatest("n_enrollments", lit(1))
