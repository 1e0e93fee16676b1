"""Make an export consistent. Tables are exported one at a time, so some rows are orphaned or contradict a parent."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from courselake import defaults
from courselake.concurrency import run_concurrently
from courselake.operators.frames import select_with_join_key, union_all
from courselake.operators.joins import skew_aware_join
from courselake.operators.sizes import broadcast_if_small
from courselake.operators.task_sizes import tasks_sized_for
from courselake.quality.audits import audit_stored_tables
from courselake.schema import STORED_TABLES, Table, group_tables_by_dependency_level
from courselake.sources.scratch import materialize
from courselake.sources.tables import TableSource, TableRegistry, open_tables
from courselake.sources.warehouse import TableContent, open_warehouse

SET_ASIDE = "rows_set_aside"
PARENT_SET_ASIDE = "parent_set_aside"


def repair_export(
    spark: SparkSession,
    source: TableSource,
    *,
    target: str | None = None,
    as_of: date = defaults.AS_OF,
) -> DataFrame:
    """Remove rows that violate a rule, cascading to descendants, then save the nine tables and return the removals.

    The remaining rows satisfy every database constraint. Removals are saved to ``rows_set_aside`` as
    ``(table_name, row_id, rule)``. Values are never imputed or corrected, and tables with no removals are not rewritten.
    """
    tables = open_tables(spark, source)
    warehouse = open_warehouse(spark, target, "repair_export")
    with tasks_sized_for(tables[name] for name in STORED_TABLES):
        warehouse.commit(
            replace=_build_repaired_tables(
                tables, audit_stored_tables(spark, tables, as_of=as_of)
            )
        )
    return warehouse.read(SET_ASIDE)


def _build_repaired_tables(
    tables: TableRegistry, violations: DataFrame
) -> dict[str, TableContent]:
    """Return the nine repaired tables and the log of removed rows."""
    removed: dict[str, DataFrame] = {}
    for level in group_tables_by_dependency_level():
        names = [table.name for table in level]
        removed |= run_concurrently(
            tables.spark,
            lambda name: _find_rows_to_remove(
                tables, STORED_TABLES[name], violations, removed
            ),
            names,
        )

    removal_log = union_all(
        df.selectExpr(f"'{name}' AS table_name", "id AS row_id", "rule")
        for name, df in removed.items()
    )
    repaired = {name: tables.contents[name] for name in STORED_TABLES}
    for (name,) in removal_log.select("table_name").distinct().take(len(STORED_TABLES)):
        repaired[name] = (
            tables[name]
            .join(broadcast_if_small(removed[name]), "id", "left_anti")
            .where("id IS NOT NULL")
        )
    return {**repaired, SET_ASIDE: removal_log}


def _find_rows_to_remove(
    tables: TableRegistry,
    table: Table,
    violations: DataFrame,
    removed: Mapping[str, DataFrame],
) -> DataFrame:
    """Return ``(id, rule)`` for the rows to remove from ``table``. ``removed`` must cover all its parent tables."""
    invalid_rows = violations.where(col("table_name") == table.name).selectExpr(
        "row_id AS id", "rule"
    )
    if not table.foreign_keys:
        return invalid_rows
    orphaned_ids = union_all(
        skew_aware_join(
            tables[table.name],
            select_with_join_key(removed[fk.parent], fk.column),
            fk.column,
            "left_semi",
        ).select("id")
        for fk in table.foreign_keys
    )
    return materialize(
        invalid_rows.union(
            orphaned_ids.distinct().withColumn("rule", lit(PARENT_SET_ASIDE))
        )
    )
