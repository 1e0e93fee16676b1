"""Approximate aggregations using mergeable sketches, where exact results would require a full shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    when,
)

from courselake.functions.dates import utc_date
from courselake.functions.exact import decimal_literal
from courselake.operators.frames import select_with_join_key
from courselake.operators.joins import skew_aware_join
from courselake.schema import COMPLETED
from courselake.sources.tables import TableSource, open_tables
from courselake.sources.warehouse import open_warehouse

# HyperLogLog with 2**13 registers: about 4 KB per sketch, with a standard error of about 1.2%.
SKETCH_BITS = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

DAILY_ACTIVITY = "daily_activity"


def approx_instructor_reach(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return the exact enrollment count and approximate distinct student count for each instructor."""
    tables = open_tables(spark, source)
    return (
        tables.matriculas.groupBy("curso_id")
        .agg(
            count("*").alias("n"),
            hll_sketch_agg("aluno_id", SKETCH_BITS).alias("students"),
        )
        .join(
            select_with_join_key(tables.cursos, "curso_id", "instrutor_id"), "curso_id"
        )
        .groupBy("instrutor_id")
        .agg(
            F.sum("n").alias("n_enrollments"),
            hll_sketch_estimate(hll_union_agg("students")).alias("approx_students"),
        )
    )


def rolling_active_students(daily_activity: DataFrame, window_days: int) -> DataFrame:
    """Estimate active students per day and over the trailing ``window_days``, using only the saved daily sketches."""
    is_same_day = col("age") == 0
    return (
        daily_activity.withColumn("approx_daily", hll_sketch_estimate("students"))
        .withColumn("age", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy(date_add("day", col("age")).alias("day"))
        .agg(
            F.max(when(is_same_day, col("n_completions"))).alias("n_completions"),
            F.max(when(is_same_day, col("approx_daily"))).alias("approx_daily"),
            hll_sketch_estimate(hll_union_agg("students")).alias(
                f"approx_{window_days}_days"
            ),
        )
        .where("n_completions IS NOT NULL")
    )


def approx_active_students(
    spark: SparkSession, source: TableSource, *, target: str | None = None
) -> DataFrame:
    """Estimate the distinct students who completed a lesson, per day and over a trailing 30-day window.

    Writes one small sketch per day to ``daily_activity``, so any period can be queried without rescanning progress rows.
    """
    tables = open_tables(spark, source)
    completions = tables.progresso_aulas.where(
        "concluida AND data_conclusao IS NOT NULL"
    )
    completion_dates = completions.select(
        "matricula_id", utc_date(col("data_conclusao")).alias("day")
    )
    daily_activity = (
        skew_aware_join(
            completion_dates,
            select_with_join_key(tables.matriculas, "matricula_id", "aluno_id"),
            "matricula_id",
        )
        .groupBy("day")
        .agg(
            count("*").alias("n_completions"),
            hll_sketch_agg("aluno_id", SKETCH_BITS).alias("students"),
        )
    )
    warehouse = open_warehouse(spark, target, "active_students")
    warehouse.commit(replace={DAILY_ACTIVITY: daily_activity})
    return rolling_active_students(warehouse.read(DAILY_ACTIVITY), 30)


def approx_completion_days(spark: SparkSession, source: TableSource) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of days to complete a course, by category and level."""
    tables = open_tables(spark, source)
    completed = tables.matriculas.where(
        (col("status") == COMPLETED) & col("data_conclusao").isNotNull()
    )
    durations = completed.select(
        "curso_id", datediff("data_conclusao", "data_matricula").alias("days")
    )
    quantiles = percentile_approx("days", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        skew_aware_join(
            durations,
            select_with_join_key(tables.cursos, "curso_id", "categoria_id", "nivel"),
            "curso_id",
        )
        .groupBy("categoria_id", "nivel")
        .agg(count("*").alias("n_completed"), quantiles.alias("q"))
        .selectExpr(
            "categoria_id",
            "nivel",
            "n_completed",
            "q[0] AS p50_days",
            "q[1] AS p90_days",
            "q[2] AS p99_days",
        )
    )


def approx_hot_lessons(
    spark: SparkSession, source: TableSource, *, min_share: float = 0.002
) -> DataFrame:
    """Find the lessons that account for at least ``min_share`` of all progress rows.

    The first pass uses ``2 / min_share`` counters to find all heavy-hitter candidates. The second pass counts only
    those candidates to remove false positives.
    """
    progress = open_tables(spark, source).progresso_aulas
    (candidates,) = progress.freqItems(["aula_id"], support=min_share / 2).first()
    total_rows = progress.agg(count("*")).scalar()
    return (
        progress.where(f"aula_id IN ({', '.join(map(str, candidates)) or 'NULL'})")
        .groupBy("aula_id")
        .agg(count("*").alias("approx_rows"))
        .withColumn("total_rows", total_rows)
        .where(col("approx_rows") >= decimal_literal(min_share) * col("total_rows"))
    )
