"""Broadcast and repartition decisions based on estimated input size. None of these helpers triggers a Spark job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

# Spark's minimum file split size. Expensive expressions benefit from much smaller partitions.
MIN_SPLIT_BYTES = 4 * 2**20
MIN_COSTLY_BYTES = 256 * 2**10


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the inputs of ``df``. Spark treats a source of unknown size, such as JDBC, as huge."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``, by either of two bounds.

    All that it reads bounds any frame that only filters, aggregates or joins by key, where Spark's own estimate
    multiplies the sizes of joined inputs. Spark's estimate, in turn, knows which columns are left unread.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        estimate_input_bytes(df) <= threshold
        or int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` fits. Otherwise the join shuffles, so the other side should have no hot keys."""
    return broadcast(df) if fits_broadcast(df) else df


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input too small for Spark to split, ahead of expensive per-row work. Return others unchanged."""
    input_bytes = estimate_input_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_underpartitioned = (
        2 * MIN_COSTLY_BYTES <= input_bytes < MIN_SPLIT_BYTES * cores // 2
    )
    return (
        df.repartition(min(input_bytes // MIN_COSTLY_BYTES, cores))
        if is_underpartitioned
        else df
    )
