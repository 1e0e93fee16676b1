"""Streaming metrics over the enrollment change feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, unix_micros, when, zeroifnull

from courselake.functions.dates import DAY, HOUR, to_micros, month_label
from courselake.functions.exact import integer_divide, total_or_zero
from courselake.loading.totals import TOTALS, VERSIONS, CourseTotals
from courselake.operators.frames import select_with_join_key, union_all
from courselake.operators.joins import skew_aware_join
from courselake.operators.ordered import OrderedWindow
from courselake.plans.changes import is_insert
from courselake.schema import MONEY_TOTAL_TYPE
from courselake.sources.ranges import build_range_predicate
from courselake.sources.scratch import materialize
from courselake.sources.tables import TableSource, open_tables
from courselake.sources.warehouse import ClusteredRows, open_exclusive_warehouse
from courselake.streaming.runner import (
    MicroBatch,
    KeyedTable,
    TriggerConfig,
    deduplicate_stream,
    read_feed_stream,
    run_stream,
)

DASHBOARD = "dashboard"
MONTHLY = "monthly_enrollments"
EVENTS = "enrollment_events"
FIRST_DAY_ACTIVITY_TABLE = KeyedTable("first_day_activity", ("mudanca_id",))


def stream_dashboard(
    spark: SparkSession,
    source: TableSource,
    *,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the dashboard metrics as enrollments are inserted, updated and deleted.

    The ``dashboard`` table is published after every batch. Cancelling or deleting an enrollment reverses its revenue.
    """
    tables = open_tables(spark, source)
    warehouse = open_exclusive_warehouse(spark, target, "stream_dashboard")
    course_totals = CourseTotals(warehouse, tables.matriculas)
    metrics = [
        lit(tables.alunos.count()).cast("bigint").alias("total_alunos"),
        lit(tables.cursos.count()).cast("bigint").alias("total_cursos"),
        zeroifnull(F.sum("matriculas_ativas")).alias("matriculas_ativas"),
        when(F.sum("n_payments") > 0, F.sum("faturamento"))
        .cast(MONEY_TOTAL_TYPE)
        .alias("receita_total"),
    ]

    def process_batch(batch: MicroBatch) -> None:
        totals_df, versions = course_totals.after(batch.rows)
        batch.commit(
            replace={TOTALS: totals_df, DASHBOARD: totals_df.agg(*metrics)},
            append={VERSIONS: versions},
        )

    run_stream(
        read_feed_stream(tables, "matriculas_mudancas", pace),
        warehouse,
        process_batch,
        pace,
    )
    return warehouse.read(DASHBOARD)


def stream_monthly_enrollments(
    spark: SparkSession,
    source: TableSource,
    *,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Count new enrollments and sum their payments by category and enrollment month, even when they are backdated."""
    tables = open_tables(spark, source)
    warehouse = open_exclusive_warehouse(spark, target, "stream_monthly_enrollments")
    inserts_df = (
        read_feed_stream(tables, "matriculas_mudancas", pace)
        .where(is_insert() & col("data_matricula").isNotNull())
        .select("mudanca_id", "curso_id", "data_matricula", "valor_pago")
    )

    def process_batch(batch: MicroBatch) -> None:
        new_df = skew_aware_join(
            batch.rows,
            select_with_join_key(tables.cursos, "curso_id", "categoria_id"),
            "curso_id",
        ).select(
            month_label("data_matricula").alias("mes"),
            "categoria_id",
            lit(1).alias("qtd"),
            col("valor_pago").alias("total_paid"),
        )
        aggs = [
            F.sum("qtd").alias("qtd"),
            total_or_zero(F.sum("total_paid")).alias("total_paid"),
        ]
        batch.commit(
            replace={
                MONTHLY: warehouse.including(MONTHLY, new_df)
                .groupBy("mes", "categoria_id")
                .agg(*aggs)
            }
        )

    run_stream(deduplicate_stream(inserts_df), warehouse, process_batch, pace)
    return warehouse.read(MONTHLY)


def stream_first_day_activity(
    spark: SparkSession,
    source: TableSource,
    *,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Compute each new enrollment's submission count and earliest submission time within its first 24 hours.

    Enrollments and submissions can arrive in any order and arbitrarily late, so both feeds are appended to one event
    log. Each batch recomputes only the affected enrollments and reads only their key ranges from the log.
    """
    tables = open_tables(spark, source)
    warehouse = open_exclusive_warehouse(spark, target, "stream_first_day_activity")
    event_micros = unix_micros("ocorrido_em").alias("at")
    inserts_df = (
        read_feed_stream(tables, "matriculas_mudancas", pace)
        .where(is_insert())
        .select("matricula_id", event_micros, "mudanca_id")
    )
    submissions_df = (
        read_feed_stream(tables, "progresso_envios", pace)
        .select("matricula_id", event_micros, "envio_id")
        .dropna()
    )

    def process_batch(batch: MicroBatch) -> None:
        events_df = batch.rows
        if EVENTS in warehouse:
            in_range_df = warehouse.read(EVENTS).where(
                build_range_predicate(events_df, "matricula_id")
            )
            history_df = skew_aware_join(
                in_range_df,
                events_df.select("matricula_id").distinct(),
                "matricula_id",
                "left_semi",
            )
            events_df = events_df.unionByName(materialize(history_df))
        activity_df = _count_activity_within(events_df, DAY)
        batch.commit(
            append={EVENTS: ClusteredRows(batch.rows, "matricula_id")},
            upsert={FIRST_DAY_ACTIVITY_TABLE: activity_df},
        )

    run_stream(
        deduplicate_stream(union_all([inserts_df, submissions_df])),
        warehouse,
        process_batch,
        pace,
    )
    return FIRST_DAY_ACTIVITY_TABLE.read(warehouse)


def _count_activity_within(events_df: DataFrame, duration: timedelta) -> DataFrame:
    """Count the submissions within ``duration`` of each enrollment insert, without a range join.

    Running aggregates in reverse time order give the number of submissions at or after each timestamp, and the earliest
    of them. Each insert samples these at its interval's start and end, and its count is the difference.
    """
    submissions_df = events_df.where("envio_id IS NOT NULL").selectExpr(
        "matricula_id", "at", "at AS submitted_at"
    )
    boundaries_df = events_df.where("mudanca_id IS NOT NULL").selectExpr(
        "matricula_id",
        "mudanca_id",
        "at AS enrolled_at",
        f"stack(2, at, 1, at + {to_micros(duration)}, -1) AS (at, sign)",
    )
    # Submissions have a null sign, so they sort before boundary rows with the same timestamp.
    reverse_window = OrderedWindow.suited_to(
        events_df,
        "matricula_id",
        [-col("at"), "sign"],
        integer_divide(-col("at"), to_micros(HOUR)),
    )
    timeline_df = reverse_window.running(
        union_all([submissions_df, boundaries_df]),
        n_later=(F.sum, col("submitted_at").isNotNull().cast("bigint")),
        next_at=(F.min, col("submitted_at")),
    )
    return (
        timeline_df.where("sign IS NOT NULL")
        .groupBy("mudanca_id", "matricula_id", "enrolled_at")
        .agg(
            F.sum(expr("sign * n_later")).alias("n_submissions"),
            F.min("next_at").alias("next_at"),
        )
        .selectExpr(
            "mudanca_id",
            "matricula_id",
            "timestamp_micros(enrolled_at) AS enrolled_at",
            "n_submissions",
            "timestamp_micros(IF(n_submissions > 0, next_at, NULL)) AS first_activity_at",
        )
    )
