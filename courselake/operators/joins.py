"""Skew-resistant joins from a fact table to its parent table.

The starter course has a third of all enrollments. Adaptive query execution splits a skewed partition only when the join
reads both shuffles directly, which is not the case when one side is an aggregate or the next step groups by the same key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    expr,
    flatten,
    lit,
    pmod,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from courselake.operators.frames import with_column_evaluated_once
from courselake.operators.sizes import fits_broadcast, get_shuffle_partitions

PROBE_FRACTION = 0.01
# A key is hot if it has at least this many rows and at least this share of the average shuffle partition size.
MIN_HOT_ROWS = 5_000
HOT_PARTITION_SHARE = 0.5
MAX_HOT_KEYS = 1_000
SALTS_PER_PARTITION = 8
# A million keys take 10 MB on disk, but 200 MB as a hash table on the driver.
MAX_BROADCAST_KEYS = 250_000
KEYS_PER_FILTER_WORD = 4
FILTER_WORDS_PER_PAGE = 4_096
MAX_FILTER_WORDS = 2**21
# Beyond this many keys the Bloom filter is saturated, and probing it would be wasted work.
MAX_FILTER_KEYS = 32 * MAX_FILTER_WORDS


class HotKeys:
    """Lazily detects the keys that would skew a shuffle of a DataFrame.

    Hot keys are estimated from a sample of the key columns. The estimate only affects partitioning: every row is
    processed, with the same result, whether or not its key was detected. A hot key excluded by ``MAX_HOT_KEYS`` has at
    most 0.1% of the rows.
    """

    def __init__(self, df: DataFrame, keys: str | Sequence[str]):
        self._keys = df.select(keys)

    def _fingerprint(self) -> Column:
        return xxhash64(*(col(name).cast(dtype) for name, dtype in self._keys.dtypes))

    @cached_property
    def _salts(self) -> dict[int, int]:
        sampled_keys = self._keys.sample(PROBE_FRACTION, seed=0).select(
            self._fingerprint().alias("key")
        )
        counts = sampled_keys.rollup("key").count()
        frequent_keys = counts.where(
            col("count") >= MIN_HOT_ROWS * PROBE_FRACTION
        ).orderBy(desc("count"), "key")
        key_counts = dict(frequent_keys.take(MAX_HOT_KEYS + 1))
        avg_partition_size = key_counts.pop(None, 0) / get_shuffle_partitions(
            self._keys.sparkSession
        )
        hot_key_counts = {
            key: count
            for key, count in key_counts.items()
            if count >= HOT_PARTITION_SHARE * avg_partition_size
        }
        return {
            key: math.ceil(SALTS_PER_PARTITION * count / avg_partition_size) + 1
            for key, count in hot_key_counts.items()
        }

    def __bool__(self) -> bool:
        return bool(self._salts)

    def matches(self) -> Column:
        """Return a predicate that is true for hot keys. It works on any DataFrame with the key columns."""
        return self._fingerprint().isin(list(self._salts))

    def n_salts(self) -> Column:
        """Return the number of salts for a row's key: proportional to its row count if it is hot, otherwise 1."""
        salts_by_key = expr(
            f"map({', '.join(f'{key}L, {n}' for key, n in self._salts.items())})"
        )
        return when(self.matches(), salts_by_key[self._fingerprint()]).otherwise(1)


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Compute ``df.join(lookup_df, on, how)``, handling key skew in ``df``.

    ``lookup_df`` is broadcast if it passes the size check, so it must be no larger than its inputs: materialize
    exploded rows first. Otherwise it is shuffled: each hot key is salted in proportion to its row count, and only those
    keys are replicated in ``lookup_df``. Detecting them eagerly runs a small job. Pass ``hot`` to reuse that sample
    across joins, or to sample a DataFrame that is cheaper to compute than ``df``.

    The size check uses compressed bytes, and a list of ids takes many times that in memory. Disable
    ``may_broadcast`` for a list that grows with the data and is used by many concurrent joins.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A lookup cannot be a {how} join, which would return the repeated rows of the table."
        )
    keys = [on] if isinstance(on, str) else list(on)
    if not may_broadcast:
        lookup_df = lookup_df.hint("merge")
    elif fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), keys, how)
    hot = HotKeys(df, keys) if hot is None else hot
    if not hot:
        return df.join(lookup_df, keys, how)

    # The salt is deterministic, so a retried task sends each row to the same partition. Hashing the input partition id
    # spreads identical rows, and hashing one more column spreads the rows within a partition.
    row_hash = xxhash64(
        spark_partition_id(),
        next((name for name in df.columns if name not in keys), keys[0]),
    )
    salt = pmod(row_hash, hot.n_salts()).cast("int")
    exploded_salts = explode(sequence(lit(0), hot.n_salts() - 1))
    joined = df.withColumn("_salt", salt).join(
        lookup_df.withColumn("_salt", exploded_salts), [*keys, "_salt"], how
    )
    return joined.drop("_salt")


def prune_for_join(
    df: DataFrame, large_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Pre-filter ``large_df`` for a join with ``df``, without changing the join result.

    If ``df`` is small enough to broadcast, as a daily batch is, a semi join filters ``large_df`` to the matching keys
    during the scan, which avoids shuffling the whole table.
    """
    if fits_broadcast(large_df) or not fits_broadcast(df):
        return large_df
    return large_df.join(
        broadcast(df.select(*keys).distinct()), list(keys), "left_semi"
    )


def selective_join(
    large_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join ``large_df`` with a materialized ``lookup_df`` that matches few of its rows.

    If ``lookup_df`` has too many bytes or rows to broadcast, a ``KeyBloomFilter`` prunes ``large_df`` before the shuffle.
    """
    bloom_filter = KeyBloomFilter(lookup_df, keys)
    if bloom_filter.n_keys <= MAX_BROADCAST_KEYS and fits_broadcast(lookup_df):
        return large_df.join(broadcast(lookup_df), list(keys))
    candidates, _ = bloom_filter.split(large_df)
    return candidates.join(lookup_df.hint("merge"), list(keys))


class KeyBloomFilter:
    """A Bloom filter on the keys of a DataFrame, which is read twice. An exact join must remove the false positives.

    Each key sets two bits in one of at most ``MAX_FILTER_WORDS`` words. The words are sent to executors as one array of
    at most 16 MB, a fraction of the size of the equivalent broadcast hash table.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self._keys = df.select(*keys)
        self.n_keys = df.count()

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches, without shuffling it."""
        # Equal values of different types have different hashes.
        if (
            self.n_keys > MAX_FILTER_KEYS
            or df.select(self._keys.columns).dtypes != self._keys.dtypes
        ):
            return df, df.limit(0)
        n_words = min(self.n_keys // KEYS_PER_FILTER_WORD + 1, MAX_FILTER_WORDS)
        hash_sql = f"xxhash64({', '.join(self._keys.columns)})"
        word_index = expr(f"shiftrightunsigned({hash_sql}, 12)") % n_words
        bitmask = expr(
            f"shiftleft(1L, int({hash_sql} & 63)) | shiftleft(1L, int(shiftright({hash_sql}, 6) & 63))"
        )
        words = _build_word_array(
            self._keys.select(word_index.alias("word"), bitmask.alias("bits")), n_words
        )
        # With a plain filter predicate, the array would be copied into every branch of a union.
        probed = with_column_evaluated_once(
            df, "_passes", words[word_index].bitwiseAND(bitmask) == bitmask
        )
        return probed.where("_passes").drop("_passes"), probed.where(
            "NOT _passes"
        ).drop("_passes")


def _build_word_array(bitmasks: DataFrame, n_words: int) -> Column:
    """Build the filter's ordered word array by OR-ing the ``bits`` of each ``word``. Pages are built in parallel."""
    zero_words = bitmasks.sparkSession.range(n_words).selectExpr(
        "id AS word", "0L AS bits"
    )
    words = bitmasks.union(zero_words).groupBy("word").agg(bit_or("bits").alias("bits"))
    pages = words.groupBy(expr(f"word div {FILTER_WORDS_PER_PAGE} AS page")).agg(
        sort_array(collect_list(struct("word", "bits")))["bits"].alias("words")
    )
    return pages.agg(
        flatten(sort_array(collect_list(struct("page", "words")))["words"])
    ).scalar()
