"""Enrollments and activity over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_set,
    count,
    date_add,
    explode,
    explode_outer,
    greatest,
    lit,
    months_between,
    sequence,
    struct,
    trunc,
    when,
    zeroifnull,
)

from courselake import defaults
from courselake.functions.dates import HOUR, month_label, period_index, utc_date
from courselake.functions.exact import percentage
from courselake.operators.frames import select_with_join_key, union_all
from courselake.operators.joins import skew_aware_join
from courselake.operators.ordered import OrderedWindow
from courselake.plans.changes import is_delete
from courselake.schema import ACTIVE, CANCELLED, COMPLETED
from courselake.sources.tables import TableSource, open_tables


def cohort_retention(spark: SparkSession, source: TableSource) -> DataFrame:
    """Compute monthly retention by first-enrollment cohort, counting students who completed a lesson as active."""
    tables = open_tables(spark, source)
    completion_month = trunc(utc_date(col("data_conclusao")), "month")
    # The collected sets hold calendar months, so they stay small even for very active students.
    active_months = (
        tables.progresso_aulas.where("concluida")
        .groupBy("matricula_id")
        .agg(collect_set(completion_month).alias("months"))
    )
    students = (
        select_with_join_key(
            tables.matriculas, "matricula_id", "aluno_id", "data_matricula"
        )
        .join(active_months, "matricula_id", "left")
        .withColumn("month", explode_outer("months"))
        .groupBy("aluno_id")
        .agg(
            trunc(F.min("data_matricula"), "month").alias("cohort"),
            collect_set("month").alias("months"),
        )
    )
    # Also count every student under a null month to get the cohort size in the same pass.
    return (
        students.select(
            "cohort",
            explode(array_append("months", lit(None).cast("date"))).alias("month"),
        )
        .groupBy("cohort", "month")
        .agg(count("*").alias("n_active"))
        .withColumn("cohort_size", F.max("n_active").over(Window.partitionBy("cohort")))
        .where("month >= cohort")
        .select(
            month_label("cohort").alias("cohort"),
            months_between("month", "cohort").cast("int").alias("months_since"),
            "cohort_size",
            "n_active",
            percentage(col("n_active"), col("cohort_size")).alias("retention_perc"),
        )
    )


def open_enrollments_by_day(
    spark: SparkSession, source: TableSource, *, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Count open enrollments by category and day for the year to date.

    An active enrollment is open from its start date onward, and a completed one through its completion date. The count
    is a running sum of deltas (+1 on the first day, -1 after the last), so cost is independent of enrollment duration.
    """
    tables = open_tables(spark, source)
    year_start = lit(date(as_of.year, 1, 1))
    open_date = greatest("data_matricula", year_start)
    has_ended = (col("status") == COMPLETED) & (col("data_conclusao") >= open_date)
    intervals = tables.matriculas.where(
        ((col("status") == ACTIVE) | has_ended) & (col("data_matricula") <= as_of)
    ).select(
        "curso_id",
        open_date.alias("opens"),
        when(has_ended, date_add("data_conclusao", 1)).alias("closes"),
    )
    daily_deltas = (
        skew_aware_join(
            intervals,
            select_with_join_key(tables.cursos, "curso_id", "categoria_id"),
            "curso_id",
        )
        .selectExpr("categoria_id", "stack(2, opens, 1, closes, -1) AS (day, step)")
        .groupBy("categoria_id", "day")
        .agg(F.sum("step").alias("step"))
    )
    date_spine = select_with_join_key(
        tables.categorias,
        "categoria_id",
        explode(sequence(year_start, lit(as_of))).alias("day"),
    )
    running_window = Window.partitionBy("categoria_id").orderBy("day")
    return date_spine.join(daily_deltas, ["categoria_id", "day"], "left").select(
        "categoria_id",
        "day",
        F.sum(zeroifnull("step")).over(running_window).alias("n_open"),
    )


def submissions_after_cancellation(
    spark: SparkSession, source: TableSource
) -> DataFrame:
    """Find submissions made while their enrollment was cancelled or deleted, with the change in effect at the time.

    Implements an as-of join by unioning changes and submissions into one timeline per enrollment and forward-filling
    the change with the highest id so far. Submissions that precede all changes fall back to the stored status.
    """
    tables = open_tables(spark, source)
    state = when(is_delete(), "deleted").otherwise(col("status")).alias("state")
    changes = tables.matriculas_mudancas.select(
        "matricula_id", "ocorrido_em", struct("mudanca_id", state).alias("change")
    )
    submissions = tables.progresso_envios.select(
        "envio_id", "matricula_id", "ocorrido_em"
    ).dropna()
    # Model the stored status as a change with a null id and timestamp, so it sorts before all real changes on both.
    initial_change = struct(
        lit(None).cast("bigint").alias("mudanca_id"), col("status").alias("state")
    )
    initial_states = select_with_join_key(
        tables.matriculas.where(col("status") == CANCELLED),
        "matricula_id",
        initial_change.alias("change"),
    )
    events = union_all([submissions, changes, initial_states])

    # Changes have a null envio_id, so they sort before submissions with the same timestamp.
    hour_bucket = period_index(col("ocorrido_em"), HOUR)
    window = OrderedWindow.suited_to(
        events, "matricula_id", ["ocorrido_em", "envio_id"], hour_bucket
    )
    return (
        window.running(window.distinct(events), in_force=(F.max, col("change")))
        .where(
            col("envio_id").isNotNull()
            & col("in_force.state").isin(CANCELLED, "deleted")
        )
        .select(*submissions.columns, "in_force.state", "in_force.mudanca_id")
    )
