"""Incremental reads of the feed rows that a recurring job has not yet processed."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, timestamp_micros, unix_micros

from courselake.functions.dates import timestamp_literal
from courselake.operators.frames import union_all
from courselake.sources.files import HadoopPath
from courselake.sources.scratch import materialize
from courselake.sources.tables import TableRegistry
from courselake.sources.warehouse import StoredTable, Warehouse

_FILE_IDENTITY_COLUMNS = ["path", "modificationTime", "length"]
_END_OF_FILE_OFFSET = 2**63 - 1


class IncrementalFeed:
    """A feed's unprocessed ``rows`` and the offset records (``receipts``) to append in the same commit as the output.

    Offsets are tracked per file in ``offsets_table``, so files may arrive in any order. If ``before`` is set, only rows
    received before that time are read, and the remaining rows stay pending for a later run. A feed passed as a
    DataFrame has no files to track, so all of its rows are treated as new on every run.
    """

    def __init__(
        self,
        tables: TableRegistry,
        feed_name: str,
        warehouse: Warehouse,
        offsets_table: str,
        before: datetime | None = None,
    ):
        spark = tables.spark
        feed_source = tables.contents[feed_name]
        self.receipts: dict[str, DataFrame] = {}
        self.rows = tables[feed_name]
        if isinstance(feed_source, StoredTable) and feed_source.paths:
            files_df = (
                spark.read.format("binaryFile")
                .load(list(feed_source.paths))
                .select(_FILE_IDENTITY_COLUMNS)
            )
            end_offset = (
                unix_micros(timestamp_literal(before))
                if before
                else lit(_END_OF_FILE_OFFSET)
            )
            if offsets_table in warehouse:
                committed_offsets_df = (
                    warehouse.read(offsets_table)
                    .groupBy(_FILE_IDENTITY_COLUMNS)
                    .agg(F.max("reached").alias("start"))
                )
                files_df = files_df.join(
                    committed_offsets_df, _FILE_IDENTITY_COLUMNS, "left"
                ).where(isnull("start") | (col("start") < end_offset))
            else:
                files_df = files_df.withColumn("start", lit(None).cast("bigint"))
            pending_files_df = materialize(files_df)
            paths_by_offset = defaultdict(list)
            for file in pending_files_df.collect():
                paths_by_offset[file.start].append(file.path)
            # Set basePath to preserve partition columns when reading individual files from a partitioned feed.
            is_single_dir = (
                len(feed_source.paths) == 1
                and HadoopPath(spark, feed_source.paths[0]).is_folder()
            )
            reader = spark.read.schema(feed_source.schema)
            reader = (
                reader.option("basePath", feed_source.paths[0])
                if is_single_dir
                else reader
            )
            dfs = [
                _filter_received_since(reader.parquet(*paths), start_offset)
                for start_offset, paths in paths_by_offset.items()
            ]
            self.rows = (
                union_all(dfs).select(self.rows.columns) if dfs else self.rows.limit(0)
            )
            self.receipts = (
                {
                    offsets_table: pending_files_df.select(
                        *_FILE_IDENTITY_COLUMNS, end_offset.alias("reached")
                    )
                }
                if dfs
                else {}
            )
        if before:
            self.rows = self.rows.where(col("recebido_em") < timestamp_literal(before))


def _filter_received_since(df: DataFrame, start_micros: int | None) -> DataFrame:
    return (
        df
        if start_micros is None
        else df.where(col("recebido_em") >= timestamp_micros(lit(start_micros)))
    )
