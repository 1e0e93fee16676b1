"""Create and load the nine stored tables in the Spark catalog for SQL access."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit

from courselake.concurrency import run_concurrently
from courselake.operators.frames import union_all
from courselake.schema import STORED_TABLES, Table, group_tables_by_dependency_level
from courselake.sources.files import HadoopPath
from courselake.sources.scratch import new_scratch_path
from courselake.sources.tables import TableSource, open_tables

# The two largest joins are progress and reviews to enrollments, so all three tables are bucketed by enrollment ID.
BUCKET_COLUMNS = {
    "matriculas": "id",
    "progresso_aulas": "matricula_id",
    "avaliacoes": "matricula_id",
}


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _optional_clause(keyword: str, value: str | None) -> str:
    return (
        f" {keyword} '" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
        if value
        else ""
    )


def create_tables(
    spark: SparkSession,
    namespace: str,
    location: str | None = None,
    buckets: int | None = None,
) -> None:
    """Create the namespace and the nine tables if they do not exist. Existing tables are left unchanged."""
    qualified_location = location and str(HadoopPath(spark, location))
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(namespace)}{_optional_clause('LOCATION', qualified_location)}"
    )
    for name, table in STORED_TABLES.items():
        columns_ddl = ", ".join(
            f"{field.name} {field.type}{_optional_clause('COMMENT', field.comment)}"
            for field in table.fields
        )
        bucket_col = BUCKET_COLUMNS.get(name)
        bucket_clause = (
            f" CLUSTERED BY ({bucket_col}) SORTED BY ({bucket_col}) INTO {buckets:d} BUCKETS"
            if buckets and bucket_col
            else ""
        )
        table_clauses = bucket_clause + _optional_clause("COMMENT", table.comment)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_quote_identifier(namespace, name)} ({columns_ddl}) USING parquet{table_clauses}"
        )


def load_catalog_tables(spark: SparkSession, namespace: str) -> dict[str, DataFrame]:
    """Return the namespace's tables keyed by name, usable as the source of any job."""
    return {
        name: spark.table(_quote_identifier(namespace, name)) for name in STORED_TABLES
    }


def profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type, row count and null count, computed in a single scan."""
    profile_exprs = ", ".join(
        f"named_struct('column_name', '{column}', 'position', {position}, 'data_type', '{data_type}',"
        f" 'n_rows', count(*), 'n_nulls', count(*) - count({column}))"
        for position, (column, data_type) in enumerate(df.dtypes, start=1)
    )
    return df.selectExpr(f"array({profile_exprs}) AS columns").select(
        lit(table_name).alias("table_name"), inline("columns")
    )


def create_catalog_tables(
    spark: SparkSession,
    source: TableSource,
    *,
    namespace: str | None = None,
    location: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Create the nine typed tables in a namespace, load them from the source, and profile every column.

    Rows are appended without validation, parent tables first. Existing IDs are skipped, so an interrupted run is safe
    to retry. If no namespace is given, a new one is created, by default in the shared scratch directory. With
    ``buckets``, jobs that read these tables can join enrollments to progress and reviews without a shuffle.
    """
    tables = open_tables(spark, source)
    if namespace is None:
        namespace, location = f"courselake_{uuid4().hex}", location or new_scratch_path(
            spark, "catalog"
        )

    def insert_new_rows(table: Table) -> None:
        qualified_name = _quote_identifier(namespace, table.name)
        existing_df = spark.table(qualified_name)
        source_df = tables[table.name]
        if existing_df.inputFiles():
            source_df = source_df.join(existing_df, "id", "left_anti")
        if buckets and table.name in BUCKET_COLUMNS:
            source_df = source_df.repartition(buckets, BUCKET_COLUMNS[table.name])
        source_df.write.insertInto(qualified_name)

    create_tables(spark, namespace, location, buckets)
    for level_tables in group_tables_by_dependency_level():
        run_concurrently(spark, insert_new_rows, level_tables)
    # Deployments rerun the DDL on populated tables. Rerun it before profiling to show that it leaves them unchanged.
    create_tables(spark, namespace, location, buckets)
    return union_all(
        profile_columns(name, df)
        for name, df in load_catalog_tables(spark, namespace).items()
    )
