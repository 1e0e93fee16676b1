"""Sample rows and distinct pairs without enumerating all candidates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    col,
    sequence,
    when,
)

from courselake.functions.draws import RowRandomGenerator
from courselake.functions.exact import integer_divide
from courselake.operators.frames import with_column_evaluated_once
from courselake.operators.joins import skew_aware_join
from courselake.operators.numbering import number_by_hash

FEISTEL_ROUNDS = 2


class IdPool:
    """Maps a table's ids to slots from 0 to ``size - 1``, so that a row can be sampled with a random integer.

    Contiguous ids are mapped with an offset. Ids with gaps are numbered and looked up with a join.
    """

    def __init__(self, df: DataFrame):
        self.size, self._lowest, max_id = df.agg(
            F.count("*"), F.min("id"), F.max("id")
        ).first()
        has_gaps = self.size > 0 and max_id - self._lowest + 1 != self.size
        self._slots = (
            number_by_hash(df.select("id"), "slot", ["id"], after=-1)
            if has_gaps
            else None
        )

    def with_id(self, df: DataFrame, slot_col: str, output_col: str) -> DataFrame:
        """Add ``output_col`` with the id that corresponds to each row's slot."""
        if self._slots is None:
            return df.withColumn(output_col, col(slot_col) + (self._lowest or 0))
        return skew_aware_join(df, self._slots.toDF(output_col, slot_col), slot_col)

    def with_slot(self, df: DataFrame, id_col: str, output_col: str) -> DataFrame:
        """Add ``output_col`` with the slot that corresponds to each row's id."""
        if self._slots is None:
            return df.withColumn(output_col, col(id_col) - (self._lowest or 0))
        return skew_aware_join(df, self._slots.toDF(id_col, output_col), id_col)


def with_distinct_pair(
    df: DataFrame, index: Column, seed: int, **sizes: int
) -> DataFrame:
    """Add two slot columns, given as ``name=size``, mapping each index below the sizes' product to a distinct pair.

    The index is split into two coordinates, which are permuted by a Feistel network: each step shifts one coordinate
    by a hash of the other. Every shift is invertible, so pairs never collide and no resampling is needed.
    """
    (first_col, n_first), (second_col, n_second) = sizes.items()
    df = df.withColumns(
        {first_col: index % n_first, second_col: integer_divide(index, n_first)}
    )
    for round_index in range(FEISTEL_ROUNDS):
        for shifted_col, size, fixed_col in (
            (second_col, n_second, first_col),
            (first_col, n_first, second_col),
        ):
            shift = RowRandomGenerator(seed, shifted_col, fixed_col).below(
                f"pass {round_index}", size
            )
            df = with_column_evaluated_once(
                df, shifted_col, (col(shifted_col) + shift) % size
            )
    return df


def sample_distinct_positions(
    rng: RowRandomGenerator, count: Column, size: Column
) -> Column:
    """Return an array of ``count`` distinct integers from 1 to ``size``. Requires ``1 <= count <= size``.

    Uses Floyd's algorithm, which samples uniformly without replacement in ``count`` steps regardless of ``size``.
    """

    def sample_next(acc: Column, upper_bound: Column) -> Column:
        candidate = rng.split(upper_bound).between("position", 1, upper_bound)
        return array_append(
            acc, when(array_contains(acc, candidate), upper_bound).otherwise(candidate)
        )

    upper_bounds = sequence((size - count + 1).cast("int"), size.cast("int"))
    return aggregate(upper_bounds, array().cast("array<int>"), sample_next)
