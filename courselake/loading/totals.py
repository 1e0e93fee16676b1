"""Per-course totals, maintained incrementally from the change feed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, max_by, struct, when

from courselake.functions.exact import total_or_zero
from courselake.operators.frames import select_with_join_key, union_all
from courselake.operators.sizes import broadcast_if_small
from courselake.plans.changes import is_delete
from courselake.plans.measures import is_paying
from courselake.schema import ACTIVE
from courselake.sources.inbox import IncrementalFeed
from courselake.sources.ranges import build_range_predicate
from courselake.sources.scratch import materialize
from courselake.sources.tables import TableSource, TableRegistry, open_tables
from courselake.sources.warehouse import (
    ClusteredRows,
    Warehouse,
    open_exclusive_warehouse,
)

TOTALS = "course_totals"
CONSUMED_FILES = "consumed_files"
FIRST_VERSIONS = "exported_enrollments"
VERSIONS = "enrollment_versions"

_VALUE_COLUMNS = ["curso_id", "status", "valor_pago"]


class CourseTotals:
    """Enrollment and revenue totals per course, initialized from the ``matriculas`` snapshot on the first run.

    Each change retracts the enrollment's previous contribution and adds the new one. To look up previous values, the
    exported rows and applied changes are stored clustered by enrollment id, and only the id ranges affected by new
    changes are read. Enrollments without a course are aggregated under a null ``curso_id``.
    """

    def __init__(self, warehouse: Warehouse, matriculas: DataFrame):
        self._warehouse = warehouse
        if TOTALS not in warehouse:
            snapshot = select_with_join_key(
                matriculas, "matricula_id", struct(*_VALUE_COLUMNS).alias("row")
            )
            totals = _sum_by_course(_signed_deltas(snapshot, "row", 1))
            warehouse.commit(
                replace={
                    TOTALS: totals,
                    FIRST_VERSIONS: ClusteredRows(snapshot, "matricula_id"),
                }
            )

    def read(self) -> DataFrame:
        """Return the saved totals as ``(curso_id, n_enrollments, matriculas_ativas, n_payments, faturamento)``."""
        return self._warehouse.read(TOTALS)

    def after(self, changes: DataFrame) -> tuple[DataFrame, ClusteredRows]:
        """Return the totals after ``changes`` and the versions to append. Duplicate and stale changes are ignored."""
        row_struct = when(~is_delete(), struct(*_VALUE_COLUMNS)).alias("row")
        incoming = changes.select(
            "matricula_id", "mudanca_id", row_struct, lit(True).alias("is_incoming")
        )
        version_tables = [
            name for name in (FIRST_VERSIONS, VERSIONS) if name in self._warehouse
        ]
        history = union_all(map(self._warehouse.read, version_tables))
        changed_ids = broadcast_if_small(changes.select("matricula_id").distinct())
        existing = history.where(build_range_predicate(changes, "matricula_id")).join(
            changed_ids, "matricula_id", "left_semi"
        )

        # The snapshot row has a null mudanca_id. Wrapping it in a struct makes it sort first instead of being skipped.
        version_key = struct("mudanca_id")
        existing_version_key = when(isnull("is_incoming"), version_key)
        net_changes = materialize(
            union_all([existing, incoming])
            .groupBy("matricula_id")
            .agg(
                F.max("mudanca_id").alias("mudanca_id"),
                max_by("row", version_key).alias("row"),
                max_by("row", existing_version_key).alias("old_row"),
                F.max(existing_version_key)["mudanca_id"].alias("old_id"),
            )
            .where("old_id IS NULL OR mudanca_id > old_id")
        )
        totals = _sum_by_course(
            self.read(),
            _signed_deltas(net_changes, "old_row", -1),
            _signed_deltas(net_changes, "row", 1),
        )
        return totals, ClusteredRows(
            net_changes.select("matricula_id", "mudanca_id", "row"), "matricula_id"
        )


def _signed_deltas(versions: DataFrame, struct_col: str, sign: int) -> DataFrame:
    def signed_indicator(condition: Column) -> Column:
        return when(condition, sign).otherwise(0)

    is_payment = is_paying() & col("valor_pago").isNotNull()
    return (
        versions.where(col(struct_col).isNotNull())
        .select(f"{struct_col}.*")
        .select(
            "curso_id",
            lit(sign).alias("n_enrollments"),
            signed_indicator(col("status") == ACTIVE).alias("matriculas_ativas"),
            signed_indicator(is_payment).alias("n_payments"),
            when(is_payment, col("valor_pago") * sign).alias("faturamento"),
        )
    )


def _sum_by_course(*dfs: DataFrame) -> DataFrame:
    counts = (
        F.sum(name).alias(name)
        for name in ("n_enrollments", "matriculas_ativas", "n_payments")
    )
    revenue = total_or_zero(F.sum("faturamento")).alias("faturamento")
    return (
        union_all(dfs)
        .groupBy("curso_id")
        .agg(*counts, revenue)
        .where("n_enrollments > 0")
    )


def refresh_course_totals(
    spark: SparkSession,
    source: TableSource,
    *,
    target: str | None = None,
    cutoffs: Sequence[datetime] = (datetime(2024, 9, 16, tzinfo=UTC),),
) -> DataFrame:
    """Update the saved per-course totals with newly received changes, and return them.

    A backlog is processed in batches: one for the changes received before each cutoff, and one for the remainder. Each
    batch starts from persisted state only, exactly as a scheduled daily run does.
    """
    tables = open_tables(spark, source)
    for cutoff in (*cutoffs, None):
        warehouse = open_exclusive_warehouse(spark, target, "course_totals")
        totals = refresh_once(tables, warehouse, cutoff)
        target = warehouse.root
    return totals.read().where("curso_id IS NOT NULL").drop("n_payments")


def refresh_once(
    tables: TableRegistry, warehouse: Warehouse, cutoff: datetime | None
) -> CourseTotals:
    """Apply the unconsumed changes received before ``cutoff``, and checkpoint the read position of each feed file."""
    totals = CourseTotals(warehouse, tables.matriculas)
    feed = IncrementalFeed(
        tables, "matriculas_mudancas", warehouse, CONSUMED_FILES, cutoff
    )
    new_totals, versions = totals.after(feed.rows)
    if feed.receipts or not versions.rows.isEmpty():
        warehouse.commit(
            replace={TOTALS: new_totals}, append={VERSIONS: versions, **feed.receipts}
        )
    return totals
