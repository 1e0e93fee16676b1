"""Assign consecutive row numbers without a single-partition sort.

Rows are range-partitioned into buckets by the numbering order. Each bucket is numbered independently, offset by the row
count of the preceding buckets. Only those counts, a few per shuffle partition, are collected to the driver. The input
is read more than once, so materialize it if it is expensive to compute.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from courselake.operators.sizes import broadcast_if_small, get_shuffle_partitions

BUCKETS_PER_PARTITION = 8


def get_max_id(df: DataFrame) -> int:
    """Return the maximum ``id``, or 0 for an empty table. New ids continue from this value."""
    return df.agg(coalesce(F.max("id"), lit(0))).first()[0]


def number_in_order(
    df: DataFrame, output_col: str, order_col: str, after: int = 0
) -> DataFrame:
    """Add row numbers as ``output_col``, starting at ``after + 1`` and ordered by the unique numeric ``order_col``."""
    n_buckets = BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    quantiles = df.approxQuantile(
        order_col, [i / n_buckets for i in range(1, n_buckets)], 0.5 / n_buckets
    )
    splits = [-math.inf, *sorted({0.0, *quantiles}), math.inf]
    bucketed = Bucketizer(
        splits=splits, inputCol=order_col, outputCol="_bucket"
    ).transform(df)
    return _number_by_bucket(bucketed, len(splits), output_col, [order_col], after)


def number_by_hash(
    df: DataFrame, output_col: str, key: Sequence[str], after: int = 0
) -> DataFrame:
    """Add row numbers as ``output_col``, starting at ``after + 1`` and ordered by a hash of the unique ``key``.

    Each bucket is a hash range, so the numbering does not depend on the number of buckets.
    """
    bucket_bits = (
        BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession) - 1
    ).bit_length()
    key_hash = shiftrightunsigned(xxhash64(*key), 1)
    bucketed = df.withColumn("_bucket", shiftright(key_hash, 63 - bucket_bits))
    return _number_by_bucket(
        bucketed, 2**bucket_bits, output_col, [key_hash, *key], after
    )


def number_in_file_order(
    materialized_df: DataFrame, output_col: str, after: int = 0
) -> DataFrame:
    """Add row numbers as ``output_col``, starting at ``after + 1``, to the unfiltered result of ``materialize``.

    Each file is a bucket, and a row's index within its file is stable, so no shuffle or sort is needed. The numbering
    does depend on how the rows were distributed across files.
    """
    indexed = materialized_df.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _place"
    )
    rows_per_file = dict(
        sorted(indexed.groupBy("_file").count().take(len(materialized_df.inputFiles())))
    )
    file_offsets = zip(
        [*rows_per_file, ""], accumulate(rows_per_file.values(), initial=after + 1)
    )
    offsets_df = materialized_df.sparkSession.sql(
        f"VALUES {', '.join(map(str, file_offsets))} AS files(_file, _first)"
    )
    numbered = indexed.join(broadcast_if_small(offsets_df), "_file").withColumn(
        output_col, expr("_first + _place")
    )
    return numbered.drop("_file", "_place", "_first")


def _number_by_bucket(
    df: DataFrame,
    n_buckets: int,
    output_col: str,
    order: list[Column | str],
    after: int,
) -> DataFrame:
    bucket = col("_bucket").cast("int")
    bucket_sizes = dict(df.groupBy(bucket).count().take(n_buckets))
    offsets = accumulate(
        (bucket_sizes.get(i, 0) for i in range(n_buckets)), initial=after
    )
    offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})")[bucket]
    bucket_row_number = row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    return df.withColumn(output_col, offset + bucket_row_number).drop("_bucket")
