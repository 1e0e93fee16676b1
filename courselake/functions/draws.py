"""Deterministic pseudorandom values derived from a seed and the row key.

``rand(seed)`` can change with partitioning and on task retries. Hashing the key is stable, so generated rows are
identical on any cluster and a lost partition is recomputed exactly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import blake2b
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, element_at, lit, pmod, when, xxhash64


class RowRandomGenerator:
    """Per-row random generator. Different tags give independent values, and the same tag gives the same value."""

    def __init__(self, seed: int, table: str, *key: Column | str):
        self._seed = seed
        self._table = table
        self._key = key

    def split(self, *key: Column | str) -> RowRandomGenerator:
        """Derive an independent generator by extending the row key."""
        return RowRandomGenerator(self._seed, self._table, *self._key, *key)

    def below(self, tag: str, upper_bound: Column | int) -> Column:
        """Return a uniform random integer in ``[0, upper_bound)``."""
        stream_seed = int.from_bytes(
            blake2b(
                f"{self._seed}/{self._table}/{tag}".encode(), digest_size=7
            ).digest()
        )
        return pmod(xxhash64(lit(stream_seed), *self._key), lit(upper_bound))

    def between(self, tag: str, low: Column | int, high: Column | int) -> Column:
        """Return a uniform random ``int`` from ``low`` to ``high``, inclusive."""
        return (self.below(tag, high - low + 1) + low).cast("int")

    def choice(self, tag: str, options: Sequence[str]) -> Column:
        return element_at(lit(list(options)), self.between(tag, 1, len(options)))

    def weighted_choice(self, tag: str, weights: Mapping[str, int]) -> Column:
        random_value = self.below(tag, sum(weights.values()))
        cumulative_weights = zip(weights, accumulate(weights.values()))
        return coalesce(
            *(
                when(random_value < threshold, option)
                for option, threshold in cumulative_weights
            )
        )
