"""Apply the enrollment CDC feed, enforcing the table's constraints as the database would."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, size

from courselake.concurrency import run_concurrently
from courselake.operators.frames import union_all
from courselake.operators.joins import skew_aware_join, prune_for_join
from courselake.plans.changes import is_delete, get_latest_changes
from courselake.quality.changes import ChangeTimeline
from courselake.schema import MATRICULAS, STORED_TABLES
from courselake.sources.inbox import IncrementalFeed
from courselake.sources.ranges import stage_row_replacement
from courselake.sources.scratch import materialize
from courselake.sources.tables import (
    TableSource,
    TableRegistry,
    open_tables,
    create_working_copy,
)
from courselake.sources.warehouse import StoredTable, Warehouse

VERDICTS = "change_verdicts"
REFUSED_CHANGES = "refused_changes"
CHECKED_FILES = "checked_change_files"

_CHANGED_TABLES = ["matriculas", "progresso_aulas", "avaliacoes"]


def apply_checked_changes(
    spark: SparkSession, source: TableSource, *, target: str | None = None
) -> DataFrame:
    """Apply enrollment changes in commit order, rejecting constraint violations, and return each enrollment's state.

    An insert requires that the enrollment does not exist, and an update or delete requires that it does. The new row
    must pass the row-level rules, reference an existing student and course, and have a unique (student, course) pair.
    Deletes cascade to the enrollment's progress and review. The three tables are committed atomically, and rejection
    reasons are recorded in ``refused_changes``.

    Each change is validated only once. If a previous run already applied a newer change to the same enrollment, the
    late-arriving change is rejected as ``out_of_order``, because a delete cannot be undone.
    """
    t = open_tables(spark, source)
    warehouse = create_working_copy(t, _CHANGED_TABLES, target, "checked_changes")
    apply_changes(t, warehouse)

    updated = t.updated_by(warehouse)
    events = [
        warehouse.read(VERDICTS).selectExpr(
            "matricula_id", "IF(is_applied, 'n_applied', 'n_refused') AS kind"
        ),
        updated.progresso_aulas.selectExpr("matricula_id", "'n_progress' AS kind"),
        updated.avaliacoes.selectExpr("matricula_id", "'n_reviews' AS kind"),
    ]
    metrics = ["n_applied", "n_refused", "n_progress", "n_reviews"]
    by_enrollment = union_all(events).groupBy(col("matricula_id").alias("id"))
    counts = by_enrollment.agg(
        *(count_if(col("kind") == metric).alias(metric) for metric in metrics)
    )
    enrollments = updated.matriculas.select(
        "id", lit(True).alias("present"), *MATRICULAS.columns[1:]
    )
    summary = enrollments.join(counts, "id", "full").where(
        "present OR n_applied + n_refused > 0"
    )
    return summary.fillna({"present": False, **dict.fromkeys(metrics, 0)})


def apply_changes(t: TableRegistry, warehouse: Warehouse) -> None:
    """Validate the changes that the warehouse has not processed yet, and commit the results."""
    feed = IncrementalFeed(t, "matriculas_mudancas", warehouse, CHECKED_FILES)
    current = t.updated_by(warehouse)
    new_changes = feed.rows.drop("ocorrido_em", "recebido_em")
    late_rejections = []
    if VERDICTS in warehouse:
        already_applied = prune_for_join(
            new_changes, warehouse.read(VERDICTS).where("is_applied"), ["matricula_id"]
        )
        watermarks = already_applied.groupBy("matricula_id").agg(
            F.max("mudanca_id").alias("reached")
        )
        unprocessed = warehouse.missing_from(
            VERDICTS, new_changes.distinct(), "mudanca_id"
        )
        unprocessed = materialize(
            skew_aware_join(unprocessed, watermarks, "matricula_id", "left")
        )
        if unprocessed.isEmpty() and not feed.receipts:
            return
        late_changes = unprocessed.where("mudanca_id < reached").select(
            new_changes.columns
        )
        late_rejections = [late_changes.withColumn("rules", lit(["out_of_order"]))]
        new_changes = unprocessed.where(
            "reached IS NULL OR mudanca_id > reached"
        ).select(new_changes.columns)

    validated = materialize(
        union_all(
            [ChangeTimeline(current, new_changes).judged_one_by_one(), *late_rejections]
        )
    )
    is_applied = size("rules") == 0
    latest = materialize(
        get_latest_changes(validated.where(is_applied)).withColumnRenamed(
            "matricula_id", "id"
        )
    )
    deleted_ids = materialize(
        validated.where(is_applied & is_delete()).select("matricula_id").distinct()
    )

    def stage_table(name: str) -> StoredTable:
        if name == MATRICULAS.name:
            return stage_row_replacement(
                warehouse, MATRICULAS, latest, latest.where(~is_delete())
            )
        orphaned = skew_aware_join(
            current[name], deleted_ids, "matricula_id", "left_semi"
        ).select("id")
        return stage_row_replacement(
            warehouse, STORED_TABLES[name], materialize(orphaned)
        )

    results = validated.select(
        "mudanca_id", "matricula_id", is_applied.alias("is_applied")
    )
    warehouse.commit(
        replace=run_concurrently(t.spark, stage_table, _CHANGED_TABLES),
        append={
            VERDICTS: results,
            REFUSED_CHANGES: validated.where(~is_applied),
            **feed.receipts,
        },
    )
