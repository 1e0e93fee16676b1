"""Dump the nine tables as CSV for a database's bulk loader, and restore them from such a dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, length, lit, when

from courselake.concurrency import run_concurrently
from courselake.operators.frames import row_counts, union_all
from courselake.operators.task_sizes import tasks_sized_for
from courselake.schema import STORED_TABLES, Table
from courselake.sources.csv_files import read_export, write_csv_export
from courselake.sources.scratch import materialize, new_scratch_path
from courselake.sources.tables import TableSource, TableRegistry, open_tables
from courselake.sources.warehouse import open_exclusive_warehouse


class RestoreMismatchError(Exception):
    """Raised when a round trip loses, adds or alters rows. ``differences`` lists them as ``(table_name, row_id)``."""

    def __init__(self, differences: DataFrame):
        super().__init__(
            f"The restored tables differ from the given ones, for instance in {differences.first()}."
        )
        self.differences = differences


def dump_tables(spark: SparkSession, source: TableSource, *, target: str) -> DataFrame:
    """Export the nine tables, without validation, as CSV files to new directories at ``target/<table>``.

    The files are UTF-8 with a header. Null is written as an empty field and the empty string as a quoted one. Timestamps
    are UTC with microsecond precision, and quoted fields may span lines. Returns the row count of each table.
    """
    t = open_tables(spark, source)
    run_concurrently(
        spark, lambda name: write_csv_export(t[name], f"{target}/{name}"), STORED_TABLES
    )
    return row_counts({name: t[name] for name in STORED_TABLES})


def restore_tables(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Load a directory written by ``dump_tables`` into nine typed tables, and return the row count of each.

    If any record does not match its table's schema, the job fails and nothing is committed.
    """
    warehouse = open_exclusive_warehouse(spark, target, "restore_tables")
    restored = {
        name: read_export(spark, f"{source}/{name}", table.ddl)
        for name, table in STORED_TABLES.items()
    }
    warehouse.commit(replace=restored)
    return row_counts({name: warehouse.read(name) for name in STORED_TABLES})


def dump_and_restore_tables(
    spark: SparkSession, source: TableSource, *, target: str | None = None
) -> DataFrame:
    """Dump the tables to ``target/dump``, restore them to ``target/restored``, and profile the restored columns.

    Raises ``RestoreMismatchError`` unless every value round-trips exactly. ``n_chars`` counts the code points in string
    columns.
    """
    original = open_tables(spark, source)
    target = target or new_scratch_path(spark, "dump")
    with tasks_sized_for(original[name] for name in STORED_TABLES):
        dump_tables(spark, original, target=f"{target}/dump")
        restore_tables(spark, f"{target}/dump", target=f"{target}/restored")
        restored = open_tables(spark, f"{target}/restored")
        differences = materialize(
            union_all(_diff_rows(original, restored, name) for name in STORED_TABLES)
        )
        if not differences.isEmpty():
            raise RestoreMismatchError(differences)
        return materialize(_profile_columns(restored))


def _diff_rows(
    original: TableRegistry, restored: TableRegistry, name: str
) -> DataFrame:
    signed = (
        original[name]
        .withColumn("sign", lit(1))
        .union(restored[name].withColumn("sign", lit(-1)))
    )
    unmatched = (
        signed.groupBy(STORED_TABLES[name].columns)
        .agg(F.sum("sign").alias("balance"))
        .where("balance <> 0")
    )
    return unmatched.selectExpr(f"'{name}' AS table_name", "id AS row_id")


def _profile_columns(t: TableRegistry) -> DataFrame:
    def unpivot(table: Table) -> DataFrame:
        values = (
            f"unix_micros({f.name})" if f.type == "timestamp" else f.name
            for f in table.fields
        )
        pairs = ", ".join(
            f"'{column}', string({value})"
            for column, value in zip(table.columns, values)
        )
        stack_expr = f"stack({len(table.fields)}, {pairs}) AS (column_name, value)"
        return t[table.name].selectExpr(f"'{table.name}' AS table_name", stack_expr)

    key = ["table_name", "column_name"]
    stats = (
        union_all(map(unpivot, STORED_TABLES.values()))
        .groupBy(*key, "value")
        .count()
        .groupBy(key)
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(when(isnull("value"), col("count"))).alias("n_nulls"),
            count("value").alias("n_distinct"),
            F.sum(length("value") * col("count")).alias("n_chars"),
        )
    )
    schema_rows = ", ".join(
        str((name, f.name, f.type))
        for name, table in STORED_TABLES.items()
        for f in table.fields
    )
    profile = t.spark.sql(
        f"VALUES {schema_rows} AS declared(table_name, column_name, type)"
    ).join(stats, key, "left")
    return (
        profile.fillna(0)
        .withColumn("n_chars", expr("IF(type = 'string', n_chars, NULL)"))
        .drop("type")
    )
