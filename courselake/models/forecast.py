"""Forecast daily enrollments per category."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    when,
    zeroifnull,
)

from courselake.operators.frames import select_with_join_key
from courselake.operators.joins import skew_aware_join
from courselake.sources.scratch import materialize
from courselake.sources.tables import TableSource, open_tables

# Exponential decay: an observation's weight halves over this many weeks.
HALF_LIFE_WEEKS = 10
DECAY = 0.5 ** (1 / HALF_LIFE_WEEKS)
# Prior strength, in enrollments, for shrinking a category's weekly seasonality toward the platform-wide pattern.
PATTERN_PRIOR = 2000


def forecast_enrollments(
    spark: SparkSession,
    source: TableSource,
    *,
    learn_through: date = date(2024, 8, 3),
    days: int = 28,
) -> DataFrame:
    """Forecast each category's enrollments for the days after ``learn_through``, alongside the actual counts.

    An exponentially weighted linear trend, fitted to the category's weekly totals, predicts each future week's total.
    The category's day-of-week seasonality then distributes that total across the days.
    """
    tables = open_tables(spark, source)
    last_day = learn_through + timedelta(days=days)
    enrollments = tables.matriculas.select(
        "curso_id", col("data_matricula").alias("day")
    ).where(col("day") <= last_day)
    with_category = skew_aware_join(
        enrollments,
        select_with_join_key(tables.cursos, "curso_id", "categoria_id"),
        "curso_id",
    )
    daily_counts = materialize(
        with_category.groupBy("categoria_id", "day").agg(count("*").alias("actual"))
    )

    # Week 0 ends on learn_through. The lag is positive for earlier weeks and negative for future ones.
    week_lag = floor(datediff(lit(learn_through), "day") / 7)
    weekday = F.weekday("day")
    history = daily_counts.where(col("day") <= learn_through).withColumn(
        "weighted", col("actual") * F.pow(DECAY, week_lag)
    )
    weekday_totals = array(
        *(F.sum(when(weekday == i, col("weighted")).otherwise(0.0)) for i in range(7))
    )
    category_stats = history.groupBy("categoria_id").agg(
        F.sum("weighted").alias("total"),
        F.sum(col("weighted") * week_lag).alias("moment"),
        weekday_totals.alias("pattern"),
    )

    platform_totals = [value or 0.0 for value in history.agg(weekday_totals).first()[0]]
    prior = lit(
        [
            PATTERN_PRIOR * value / (sum(platform_totals) or 1.0)
            for value in platform_totals
        ]
    )
    weekday_share = (col("pattern")[weekday] + prior[weekday]) / (
        col("total") + PATTERN_PRIOR
    )
    forecast = greatest(
        _predict_trend(col("total"), col("moment"), week_lag) * weekday_share, lit(0.0)
    )

    horizon = explode(
        sequence(lit(learn_through + timedelta(days=1)), lit(last_day))
    ).alias("day")
    return (
        select_with_join_key(tables.categorias, "categoria_id", horizon)
        .join(category_stats, "categoria_id", "left")
        .join(daily_counts, ["categoria_id", "day"], "left")
        .select(
            "categoria_id",
            "day",
            zeroifnull("actual").alias("actual"),
            forecast.alias("forecast"),
        )
    )


def _predict_trend(total: Column, moment: Column, week_lag: Column) -> Column:
    """Evaluate the weighted least-squares trend of the weekly totals at ``week_lag``.

    Weeks without enrollments count as 0, extending indefinitely into the past, so the weighted lags follow a geometric
    distribution with known mean and variance, and the fit needs only two sums over the data.
    """
    mean_lag = DECAY / (1 - DECAY)
    lag_variance = DECAY / (1 - DECAY) ** 2
    mean = total * (1 - DECAY)
    slope = (moment * (1 - DECAY) - mean * mean_lag) / lag_variance
    return mean + slope * (week_lag - mean_lag)
