"""Truncate and reload warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from courselake.concurrency import run_concurrently
from courselake.operators.frames import row_counts, union_all
from courselake.operators.numbering import number_in_order
from courselake.schema import STORED_TABLES
from courselake.sources.tables import TableSource, open_tables, create_working_copy
from courselake.sources.warehouse import StoredTable, Warehouse


def empty_tables() -> dict[str, StoredTable]:
    """Return empty versions of the nine tables. New ids continue from a table's maximum, so they restart at 1."""
    return {name: StoredTable(table.ddl) for name, table in STORED_TABLES.items()}


def empty_warehouse_tables(warehouse: Warehouse) -> dict[str, StoredTable]:
    """Return empty versions of the nine tables and of every other table in the warehouse.

    This includes the state tables that track loaded and merged input, which would otherwise prevent reprocessing.
    """
    return {
        name: StoredTable(table.schema) for name, table in warehouse.tables.items()
    } | empty_tables()


def reset_tables(warehouse: Warehouse) -> None:
    """Truncate all nine tables and the associated job state in a single commit."""
    warehouse.commit(replace=empty_warehouse_tables(warehouse))


def reset_and_reload(
    spark: SparkSession, source: TableSource, *, target: str | None = None
) -> DataFrame:
    """Truncate all nine tables, reload those without foreign keys with ids from 1, and return before/after stats."""
    tables = open_tables(spark, source)
    warehouse = create_working_copy(tables, STORED_TABLES, target, "reset_and_reload")
    counts_before = row_counts(
        {name: warehouse.read(name) for name in STORED_TABLES}, "rows_before"
    )
    reset_tables(warehouse)

    def reassign_ids(name: str) -> DataFrame:
        return number_in_order(
            tables[name].withColumnRenamed("id", "old_id"), "id", "old_id"
        ).select(STORED_TABLES[name].columns)

    root_tables = [
        name for name, table in STORED_TABLES.items() if not table.foreign_keys
    ]
    warehouse.commit(append=run_concurrently(spark, reassign_ids, root_tables))

    ids = union_all(
        warehouse.read(name).selectExpr(f"'{name}' AS table_name", "id")
        for name in STORED_TABLES
    )
    stats_after = ids.groupBy("table_name").agg(
        count("*").alias("rows_after"),
        count_distinct("id").alias("distinct_ids"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )
    return counts_before.join(stats_after, "table_name", "left").fillna(
        0, ["rows_after", "distinct_ids"]
    )
