"""Apply all three raw inputs to an export, and publish the result atomically."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr, isnull, lit, shiftright

from courselake import defaults
from courselake.analytics.summaries import build_course_scorecard
from courselake.concurrency import run_concurrently
from courselake.loading.checked_changes import apply_changes
from courselake.loading.deliveries import load_whole_deliveries
from courselake.loading.merges import upsert_submissions
from courselake.operators.frames import select_with_join_key, union_all
from courselake.operators.numbering import get_max_id
from courselake.operators.task_sizes import tasks_sized_for
from courselake.reports.export import FORMATS, publish_reports, build_standard_reports
from courselake.schema import STORED_TABLES, TABLES
from courselake.sources.scratch import materialize
from courselake.sources.tables import (
    TableSource,
    TableRegistry,
    open_tables,
    create_working_copy,
)

ROW_COUNTS = "roll_forward_counts"
SCORECARD = "course_scorecard"


def roll_forward_export(
    spark: SparkSession,
    source: TableSource,
    *,
    target: str | None = None,
    as_of: date = defaults.AS_OF,
    report_date: date = defaults.FEED_END_DATE,
    curso_id: int = defaults.STARTER_COURSE_ID,
    titulo: str = defaults.TITLE_SEARCH,
    formats: Sequence[str] = FORMATS,
) -> DataFrame:
    """Load deliveries, apply enrollment changes, upsert player submissions, and return the new course scorecard.

    Each stage reads the previous stage's output, so no progress is added for a deleted or rejected enrollment. Rejected
    records go to ``delivery_refusals``, ``refused_changes`` or ``rejected_submissions``. Violations already present in
    the export are left unchanged.

    The nine tables, the eighteen reports and ``roll_forward_counts`` (each table's rows before, added, deleted and
    after) are published in one commit. An interrupted run preserves the previous state, and a rerun without new input
    is a no-op.
    """
    tables = open_tables(spark, source)
    warehouse = create_working_copy(tables, STORED_TABLES, target, "roll_forward")
    before = tables.updated_by(warehouse)
    initial_state = dict(warehouse.tables)
    with tasks_sized_for(before[name] for name in TABLES), warehouse.one_commit():
        load_whole_deliveries(tables, warehouse, as_of)
        last_used_id = get_max_id(warehouse.read("progresso_aulas"))
        apply_changes(tables, warehouse)
        upsert_submissions(
            tables,
            warehouse,
            select_with_join_key(
                tables.updated_by(warehouse).matriculas, "matricula_id"
            ),
            last_used_id,
        )
        after = tables.updated_by(warehouse)
        if warehouse.tables != initial_state or ROW_COUNTS not in warehouse:
            warehouse.commit(
                replace={
                    ROW_COUNTS: _count_row_changes(before, after),
                    SCORECARD: build_course_scorecard(after),
                }
            )
        publish_reports(
            after,
            warehouse,
            build_standard_reports(curso_id, titulo, report_date),
            formats,
        )
    return warehouse.read(SCORECARD)


def _count_row_changes(before: TableRegistry, after: TableRegistry) -> DataFrame:
    def count_table_changes(name: str) -> DataFrame:
        old_ids = before[name].selectExpr("id", "1 AS old")
        new_ids = after[name].selectExpr("id", "1 AS new")
        if before.contents[name] == after.contents[name]:
            counts = _count_changes_from_join(old_ids.withColumn("new", lit(1)))
        else:
            counts = _count_changes_from_bitmaps(old_ids, new_ids)
            if counts.isEmpty():
                counts = _count_changes_from_join(old_ids.join(new_ids, "id", "full"))
        return counts.select(lit(name).alias("table_name"), "*")

    return union_all(
        run_concurrently(before.spark, count_table_changes, STORED_TABLES).values()
    )


def _count_changes_from_join(joined: DataFrame) -> DataFrame:
    return joined.agg(
        count("old").alias("rows_before"),
        count_if(isnull("old")).alias("rows_added"),
        count_if(isnull("new")).alias("rows_deleted"),
        count("new").alias("rows_after"),
    )


def _count_changes_from_bitmaps(old_ids: DataFrame, new_ids: DataFrame) -> DataFrame:
    """Count row changes using 64-bit id bitmaps to avoid a sort. Returns no rows if any id is null or duplicated."""
    bitmap_aggs = (
        expr(f"nvl(bit_or(shiftleft(bigint({side}), int(id & 63))), 0) AS {side}")
        for side in ("old", "new")
    )
    bitmaps = (
        union_all([old_ids, new_ids])
        .groupBy(shiftright("id", 6))
        .agg(*bitmap_aggs, count("*").alias("n_rows"))
    )
    masks = {
        "rows_before": "old",
        "rows_added": "new & ~old",
        "rows_deleted": "old & ~new",
        "rows_after": "new",
    }
    count_exprs = (
        f"nvl(sum(bit_count({mask})), 0) AS {metric}" for metric, mask in masks.items()
    )
    totals = bitmaps.selectExpr(*count_exprs, "nvl(sum(n_rows), 0) AS n_rows")
    return materialize(totals.where("rows_before + rows_after = n_rows").drop("n_rows"))
