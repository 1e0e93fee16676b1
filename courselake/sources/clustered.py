"""Partitioned and clustered Parquet layouts for partition pruning and data skipping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from courselake.schema import MATRICULAS
from courselake.sources.scratch import new_scratch_path
from courselake.sources.tables import TableSource, open_tables


def write_clustered(
    df: DataFrame, path: str, partition_cols: Sequence[str], sort_cols: Sequence[str]
) -> None:
    """Write Parquet to a new path, partitioned by ``partition_cols`` and range-clustered by ``sort_cols``.

    Filters on ``partition_cols`` prune partitions, and filters on ``sort_cols`` skip files using min/max statistics.
    End ``sort_cols`` with a unique column so that a skewed value can be split across several files.
    """
    cluster_cols = [*partition_cols, *sort_cols]
    df.repartitionByRange(*cluster_cols).sortWithinPartitions(
        *cluster_cols
    ).write.partitionBy(*partition_cols).parquet(path)


def read_clustered_enrollments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MATRICULAS.ddl).parquet(path).select(MATRICULAS.columns)


def write_clustered_enrollments(
    spark: SparkSession, source: TableSource, *, target: str | None = None
) -> DataFrame:
    """Write enrollments partitioned by status and clustered by course and date.

    Return summary statistics of the written data per status and course.
    """
    path = target or new_scratch_path(spark, "clustered_enrollments")
    write_clustered(
        open_tables(spark, source).matriculas,
        path,
        ["status"],
        ["curso_id", "data_matricula", "id"],
    )
    return (
        read_clustered_enrollments(spark, path)
        .groupBy("status", "curso_id")
        .agg(
            count("*").alias("n_rows"),
            F.min("data_matricula").alias("first_date"),
            F.max("data_matricula").alias("last_date"),
            F.sum("valor_pago").alias("total_paid"),
        )
    )
