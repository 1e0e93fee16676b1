"""Merge duplicate student accounts into one account per person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, col, lit, max_by, struct, when

from courselake.analytics.people import find_duplicate_accounts
from courselake.concurrency import run_concurrently
from courselake.operators.frames import union_all
from courselake.operators.joins import skew_aware_join
from courselake.schema import (
    ACTIVE,
    AVALIACOES,
    COMPLETED,
    MATRICULAS,
    PROGRESSO_AULAS,
    STORED_TABLES,
    Table,
)
from courselake.sources.ranges import stage_row_replacement
from courselake.sources.scratch import materialize
from courselake.sources.tables import TableSource, open_tables, create_working_copy
from courselake.sources.warehouse import StoredTable

MERGE_LOG = "account_merges"
ARCHIVE_PREFIX = "archived_"
REMOVED, MOVED = "removed", "moved"


def merge_student_accounts(
    spark: SparkSession, source: TableSource, *, target: str | None = None
) -> DataFrame:
    """Merge each person's accounts into the one with the lowest id, and return the log of all removed or moved rows.

    Enrollments are reassigned to the surviving account. Duplicate enrollments in a course are ranked by status
    (completed, then active, then any other), and the survivor inherits the progress and reviews. Duplicate progress rows
    for a lesson are ranked by completion, then watch time. For duplicate reviews, the latest is kept. Ties are broken by
    lowest id, and column values are never combined.

    ``target_id`` is the surviving row for a ``removed`` row, or the new parent for a ``moved`` row. The four tables are
    committed atomically, and removed rows are archived in full in ``archived_<table>``.
    """
    table_names = ["alunos", "matriculas", "progresso_aulas", "avaliacoes"]
    warehouse = create_working_copy(
        open_tables(spark, source), table_names, target, "merge_accounts"
    )
    t = open_tables(spark, warehouse)
    duplicates = t.alunos.join(
        find_duplicate_accounts(t.alunos).toDF("id", "target_id"), "id"
    )
    changes = {"alunos": materialize(duplicates.withColumn("action", lit(REMOVED)))}
    if MERGE_LOG in warehouse and changes["alunos"].isEmpty():
        return warehouse.read(MERGE_LOG)

    status_priority = [col("status") == COMPLETED, col("status") == ACTIVE]
    enrollments = changes["matriculas"] = _fold(
        t.matriculas, MATRICULAS, "aluno_id", changes["alunos"], status_priority
    )
    progress_priority = [col("concluida"), col("tempo_assistido_minutos")]
    changes["progresso_aulas"] = _fold(
        t.progresso_aulas,
        PROGRESSO_AULAS,
        "matricula_id",
        enrollments,
        progress_priority,
    )
    changes["avaliacoes"] = _fold(
        t.avaliacoes, AVALIACOES, "matricula_id", enrollments, [col("data_avaliacao")]
    )

    def stage_table(name: str) -> StoredTable:
        table = STORED_TABLES[name]
        moved = changes[name].where(col("action") == MOVED)
        fk_updates = {
            fk.column: col("target_id")
            for fk in table.foreign_keys
            if fk.parent in table_names
        }
        return stage_row_replacement(
            warehouse, table, changes[name], moved.withColumns(fk_updates)
        )

    log = union_all(
        changes[name].selectExpr(
            f"'{name}' AS table_name", "id AS row_id", "action", "target_id"
        )
        for name in table_names
    )
    removed = {
        name: changes[name]
        .where(col("action") == REMOVED)
        .select(STORED_TABLES[name].columns)
        for name in table_names
    }
    archives = {ARCHIVE_PREFIX + name: df for name, df in removed.items()}
    warehouse.commit(
        replace=run_concurrently(spark, stage_table, table_names),
        append={MERGE_LOG: log, **archives},
    )
    return warehouse.read(MERGE_LOG)


def _fold(
    df: DataFrame,
    table: Table,
    fk_column: str,
    parent_changes: DataFrame,
    priority: list[Column],
) -> DataFrame:
    """Reassign the children of removed parents and deduplicate them on the table's unique key by ``priority``.

    Returns only the changed rows, with their original values plus ``action`` and ``target_id``.
    """
    removed_parents = parent_changes.where(col("action") == REMOVED)
    parent_pairs = removed_parents.selectExpr(
        f"explode(array(id, target_id)) AS {fk_column}", "target_id AS heir"
    )
    parent_mapping = materialize(parent_pairs.distinct())
    affected = materialize(skew_aware_join(df, parent_mapping, fk_column))
    dedup_key = ["heir" if column == fk_column else column for column in table.unique]
    survivors = affected.groupBy(dedup_key).agg(
        max_by("id", struct(*priority, bitwise_not("id"))).alias("stayer")
    )
    is_survivor = col("id") == col("stayer")
    changed = skew_aware_join(affected, survivors, dedup_key).where(
        ~is_survivor | (col(fk_column) != col("heir"))
    )
    action = when(is_survivor, MOVED).otherwise(REMOVED)
    target_id = when(is_survivor, col("heir")).otherwise(col("stayer"))
    return materialize(
        changed.select(
            *table.columns, action.alias("action"), target_id.alias("target_id")
        )
    )
