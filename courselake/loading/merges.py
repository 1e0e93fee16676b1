"""Merge the enrollment and progress feeds into their tables. Merges are idempotent and independent of batching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, lit, min_by, size, struct

from courselake.operators.frames import select_with_join_key, last_per_key
from courselake.operators.joins import (
    HotKeys,
    skew_aware_join,
    selective_join,
    prune_for_join,
)
from courselake.operators.numbering import get_max_id, number_in_file_order
from courselake.operators.sizes import broadcast_if_small
from courselake.plans.changes import is_delete, get_latest_changes
from courselake.quality.rules import REQUIRED, violation_if
from courselake.quality.submissions import (
    ENROLLMENT_MISSING,
    LESSON_MISSING,
    with_violated_rules,
)
from courselake.schema import MATRICULAS, PROGRESSO_AULAS
from courselake.sources.inbox import IncrementalFeed
from courselake.sources.ranges import stage_row_replacement
from courselake.sources.scratch import materialize
from courselake.sources.tables import (
    TableSource,
    TableRegistry,
    open_tables,
    create_working_copy,
)
from courselake.sources.warehouse import Warehouse

APPLIED_CHANGES = "applied_changes"
APPLIED_SUBMISSIONS = "applied_submissions"
REJECTED_SUBMISSIONS = "rejected_submissions"
MERGED_FILES = "merged_change_files"
UPSERTED_FILES = "upserted_submission_files"

_PROGRESS_KEYS = ["matricula_id", "aula_id"]


def _drop_superseded_rows(
    df: DataFrame,
    warehouse: Warehouse,
    applied_table: str,
    keys: list[str],
    order_col: str,
) -> DataFrame:
    """Keep the rows whose ``order_col`` exceeds their key's high-water mark in ``applied_table``, if it has one."""
    if applied_table not in warehouse:
        return df
    high_water_marks = (
        prune_for_join(df, warehouse.read(applied_table), keys)
        .groupBy(keys)
        .agg(F.max(order_col).alias("reached"))
    )
    return (
        df.join(high_water_marks, keys, "left")
        .where(f"reached IS NULL OR {order_col} > reached")
        .select(df.columns)
    )


def merge_enrollment_changes(
    spark: SparkSession, source: TableSource, *, target: str | None = None
) -> DataFrame:
    """Merge the feed of inserts, updates and deletes into the enrollments, and return the merged table.

    Only new feed files are read, and only table files containing a changed row are rewritten. ``applied_changes``
    tracks the latest change applied to each enrollment, including deleted ones, so a late-arriving older change cannot
    overwrite or restore a row.
    """
    tables = open_tables(spark, source)
    warehouse = create_working_copy(tables, ["matriculas"], target, "merge_enrollments")
    feed = IncrementalFeed(tables, "matriculas_mudancas", warehouse, MERGED_FILES)
    latest_changes = get_latest_changes(feed.rows.drop("ocorrido_em", "recebido_em"))
    pending = materialize(
        _drop_superseded_rows(
            latest_changes, warehouse, APPLIED_CHANGES, ["matricula_id"], "mudanca_id"
        )
    )
    if not pending.isEmpty():
        changed_rows = pending.withColumnRenamed("matricula_id", "id")
        merged = stage_row_replacement(
            warehouse, MATRICULAS, changed_rows, changed_rows.where(~is_delete())
        )
        high_water_marks = pending.select("matricula_id", "mudanca_id")
        warehouse.commit(
            replace={"matriculas": merged},
            append={APPLIED_CHANGES: high_water_marks, **feed.receipts},
        )
    elif feed.receipts:
        warehouse.commit(append=feed.receipts)
    return warehouse.read("matriculas", MATRICULAS.ddl)


def upsert_lesson_progress(
    spark: SparkSession, source: TableSource, *, target: str | None = None
) -> DataFrame:
    """Upsert the latest valid submission for each enrollment and lesson into the progress table, and return that table.

    ``action`` is ``inserted``, ``updated``, or ``kept`` for rows that no submission affected. Existing rows keep their
    ids. Invalid submissions are never repaired: they go to ``rejected_submissions`` with their violated rules. An
    enrollment that appears only in the change feed counts as existing.
    """
    tables = open_tables(spark, source)
    warehouse = create_working_copy(
        tables, ["progresso_aulas"], target, "upsert_progress"
    )
    enrollments = select_with_join_key(
        tables.updated_by(warehouse).matriculas, "matricula_id"
    )
    upsert_submissions(
        tables,
        warehouse,
        enrollments.union(tables.matriculas_mudancas.select("matricula_id")),
    )

    first_action = min_by("action", "recency").alias("action")
    actions = broadcast_if_small(
        warehouse.read(APPLIED_SUBMISSIONS).groupBy(_PROGRESS_KEYS).agg(first_action)
    )
    progress = warehouse.read("progresso_aulas", PROGRESSO_AULAS.ddl).drop("id")
    return progress.join(actions, _PROGRESS_KEYS, "left").fillna("kept", "action")


def upsert_submissions(
    tables: TableRegistry,
    warehouse: Warehouse,
    enrollments: DataFrame,
    last_used_id: int = 0,
) -> None:
    """Validate new submissions against the ``matricula_id`` of ``enrollments``, and upsert the latest one per key.

    ``applied_submissions`` prevents a late-arriving older submission from overwriting a newer one. Submissions that
    were rejected only because their enrollment or lesson had not arrived yet are retried. New rows get ids above both
    the stored ids and ``last_used_id``.
    """
    feed = IncrementalFeed(tables, "progresso_envios", warehouse, UPSERTED_FILES)
    current_tables = tables.updated_by(warehouse)
    submissions = feed.rows
    if REJECTED_SUBMISSIONS in warehouse:
        is_retryable = (
            size(array_except("rules", lit([ENROLLMENT_MISSING, LESSON_MISSING]))) == 0
        )
        submissions = submissions.unionByName(
            warehouse.read(REJECTED_SUBMISSIONS).where(is_retryable).drop("rules")
        )

    validated = materialize(
        _validate_submissions(submissions, enrollments, current_tables.aulas)
    )
    valid = validated.where(size("rules") == 0).withColumn(
        "recency", struct("ocorrido_em", "envio_id")
    )
    latest = last_per_key(
        valid.drop("rules", "envio_id", "ocorrido_em", "recebido_em"),
        _PROGRESS_KEYS,
        "recency",
    )
    pending = materialize(
        _drop_superseded_rows(
            latest, warehouse, APPLIED_SUBMISSIONS, _PROGRESS_KEYS, "recency"
        )
    )
    rejected = warehouse.missing_from(
        REJECTED_SUBMISSIONS, validated.where(size("rules") > 0), "envio_id"
    )
    if (
        APPLIED_SUBMISSIONS in warehouse
        and not feed.receipts
        and pending.isEmpty()
        and rejected.isEmpty()
    ):
        return

    existing_ids = selective_join(
        current_tables.progresso_aulas.select(*_PROGRESS_KEYS, "id"),
        pending.select(_PROGRESS_KEYS),
        _PROGRESS_KEYS,
    )
    changes = materialize(pending.join(existing_ids, _PROGRESS_KEYS, "left"))
    last_used_id = max(last_used_id, get_max_id(current_tables.progresso_aulas))
    inserted = number_in_file_order(
        materialize(changes.where("id IS NULL")), "id", last_used_id
    )
    updated = changes.where("id IS NOT NULL")
    progress = stage_row_replacement(
        warehouse, PROGRESSO_AULAS, updated, updated.unionByName(inserted)
    )
    applied = changes.selectExpr(
        *_PROGRESS_KEYS, "recency", "IF(id IS NULL, 'inserted', 'updated') AS action"
    )
    warehouse.commit(
        replace={"progresso_aulas": progress},
        append={
            APPLIED_SUBMISSIONS: applied,
            REJECTED_SUBMISSIONS: rejected,
            **feed.receipts,
        },
    )


def _validate_submissions(
    submissions: DataFrame, enrollments: DataFrame, lessons: DataFrame
) -> DataFrame:
    """Deduplicate the submissions and add a ``rules`` column listing the rules that each one violates."""
    known_enrollments = (
        prune_for_join(submissions, enrollments, ["matricula_id"])
        .distinct()
        .withColumn("is_known", lit(True))
    )
    return with_violated_rules(
        skew_aware_join(
            submissions.distinct(),
            known_enrollments,
            "matricula_id",
            "left",
            HotKeys(submissions, "matricula_id"),
        ),
        lessons,
        violation_if("ocorrido_em IS NULL", REQUIRED),
        violation_if(
            "matricula_id IS NOT NULL AND is_known IS NULL", ENROLLMENT_MISSING
        ),
        hot=HotKeys(submissions, "aula_id"),
    ).select(*submissions.columns, "rules")
