"""Write a stream to a warehouse with exactly-once micro-batch commits."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit

from courselake.operators.frames import empty_frame
from courselake.operators.joins import skew_aware_join
from courselake.schema import TABLES
from courselake.session import is_local_mode
from courselake.sources.files import HadoopPath
from courselake.sources.scratch import materialize, short_lived_copies
from courselake.sources.tables import TableRegistry
from courselake.sources.warehouse import ClusteredRows, StoredTable, Warehouse, to_ddl

LAST_BATCH_KEY = "last_batch"
# Every batch adds a directory to its tables. Once a size tier has this many directories, they are compacted into one.
FOLDERS_PER_MERGE = 16

# Without a watermark, state grows with the feed. RocksDB keeps it on disk and uploads only each batch's changelog.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Start queries one at a time, because each temporarily changes the shared session's configuration.
_query_start_lock = Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """``batch_bytes`` limits the input per micro-batch. Set ``every`` (e.g. ``"1 minute"``) to run indefinitely."""

    batch_bytes: int = 4 * 2**30
    every: str | None = None


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that each batch upserts by writing only the changed keys.

    Reads return each key's rows from the latest batch containing it. If ``additive``, values are summed across batches.
    """

    name: str
    key: tuple[str, ...]
    additive: bool = False

    def read(self, warehouse: Warehouse) -> DataFrame:
        df = warehouse.read(self.name)
        return (
            df if len(warehouse.tables[self.name].paths) == 1 else self.merged(df)
        ).drop("_batch")

    def merged(self, df: DataFrame) -> DataFrame:
        grouped = df.groupBy(*self.key)
        latest_batch = F.max("_batch").alias("_batch")
        if self.additive:
            return grouped.agg(
                *(
                    F.sum(name).alias(name)
                    for name in df.drop(*self.key, "_batch").columns
                ),
                latest_batch,
            )
        return skew_aware_join(
            df, grouped.agg(latest_batch), [*self.key, "_batch"], "left_semi"
        ).select(df.columns)


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. Its handler must end with a single ``commit``, which also marks the batch as processed."""

    rows: DataFrame
    number: int
    warehouse: Warehouse

    def commit(
        self,
        *,
        append: Mapping[str, DataFrame | ClusteredRows] | None = None,
        replace: Mapping[str, DataFrame] | None = None,
        upsert: Mapping[KeyedTable, DataFrame] | None = None,
    ) -> None:
        keyed_tables = {table.name: table for table in upsert or {}}
        batch_id = lit(self.number).cast("bigint")
        to_append = {
            name: upsert[table].withColumn("_batch", batch_id)
            for name, table in keyed_tables.items()
        } | dict(append or {})
        replace = dict(replace or {})
        if n_dirs := self._folders_due():
            for name in list(to_append):
                replace[name] = self._fold(
                    name, to_append.pop(name), n_dirs, keyed_tables.get(name)
                )
        self.warehouse.commit(
            append=to_append, replace=replace, marks={LAST_BATCH_KEY: self.number}
        )

    def _folders_due(self) -> int:
        """Return how many of a table's most recent directories this batch should compact.

        Compaction is tiered: each full tier is merged into one directory of the next tier. Both a table's directory
        count and its write amplification therefore grow only logarithmically with the number of batches.
        """
        n_batches, n_dirs = self.number + 1, 0
        while n_batches and n_batches % FOLDERS_PER_MERGE == 0:
            n_batches = n_batches // FOLDERS_PER_MERGE
            n_dirs = n_dirs + FOLDERS_PER_MERGE - 1
        return n_dirs

    def _fold(
        self,
        name: str,
        new_rows: DataFrame | ClusteredRows,
        n_dirs: int,
        keyed_table: KeyedTable | None,
    ) -> StoredTable:
        """Compact the new rows and the table's last ``n_dirs`` directories into one, and return the updated table."""
        table = self.warehouse.tables[name]
        recent_df = StoredTable(table.schema, table.paths[-n_dirs:]).read(
            self.warehouse.spark
        )
        if isinstance(new_rows, ClusteredRows):
            content = ClusteredRows(recent_df.unionByName(new_rows.rows), new_rows.key)
        else:
            content = (
                keyed_table.merged(recent_df.unionByName(new_rows))
                if keyed_table
                else recent_df.unionByName(new_rows)
            )
        compacted = self.warehouse.stage(name, content)
        return StoredTable(table.schema, table.paths[:-n_dirs] + compacted.paths)


def read_feed_stream(
    tables: TableRegistry, name: str, pace: TriggerConfig
) -> DataFrame:
    """Stream a feed with its declared schema, from a Parquet file or directory or an existing streaming DataFrame."""
    content = tables.contents[name]
    if not isinstance(content, StoredTable):
        return tables[name]
    (path,) = content.paths
    if not HadoopPath(tables.spark, path).is_folder():
        # The file source requires a directory or a glob, so match the single file with a glob pattern.
        parent_dir, filename = path.rsplit("/", 1)
        path = f"{parent_dir}/{{{filename}}}"
    return (
        tables.spark.readStream.schema(TABLES[name].ddl)
        .option("maxBytesPerTrigger", pace.batch_bytes)
        .parquet(path)
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch in which it first arrives.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation combines them before
    the shuffle. A row is new if all its occurrences so far share one batch timestamp, which is preserved on replay.
    """
    timestamped_df = stream_df.withColumn("_seen", current_timestamp())
    flagged_df = timestamped_df.groupBy(stream_df.columns).agg(
        (F.min("_seen") == F.max("_seen")).alias("_is_new")
    )
    return flagged_df.where("_is_new").drop("_is_new")


def run_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    handler: Callable[[MicroBatch], None],
    pace: TriggerConfig,
) -> None:
    """Pass each micro-batch to ``handler``, resuming from the checkpoint under the warehouse root.

    After a crash, Spark replays the last batch. If it was already committed, it is evaluated only to rebuild state.
    """
    spark = warehouse.spark

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= warehouse.marks.get(LAST_BATCH_KEY, -1):
            batch_df.write.format("noop").mode("append").save()
            return
        # Stateful operators must run once per batch, so materialize it to let the handler read it multiple times.
        with short_lived_copies():
            handler(MicroBatch(materialize(batch_df, spark), batch_id, warehouse))

    checkpoint_dir = f"{warehouse.root}/_checkpoint"
    if (
        warehouse.marks.get(LAST_BATCH_KEY, -1) >= 0
        and not HadoopPath(spark, checkpoint_dir).exists()
    ):
        raise RuntimeError(
            f"{checkpoint_dir} is gone, so new batches could not be told from old ones. Use a new target."
        )
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .trigger(**trigger)
    )
    # Each shuffle partition has its own state store, and Spark's default of 200 is far too many for local mode.
    local_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with _query_start_lock, _with_default_conf(
        spark, _ROCKSDB_STATE_CONF | (local_conf if is_local_mode(spark) else {})
    ):
        query = writer.start(checkpointLocation=checkpoint_dir)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if LAST_BATCH_KEY not in warehouse.marks:
        # A feed with no files triggers no batches, so process an empty batch to create the job's tables.
        handler(MicroBatch(empty_frame(spark, to_ddl(stream_df)), -1, warehouse))


@contextmanager
def _with_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set on the session. Queries started in the block retain them."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
