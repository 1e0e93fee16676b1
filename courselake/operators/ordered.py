"""Lag, lead and running aggregates within a key, without putting all rows of a hot key in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lag, lit, shiftright, when

from courselake.operators.frames import union_all
from courselake.operators.joins import HotKeys
from courselake.sources.scratch import materialize

Aggregate = Callable[[Column | str], Column]

ID_BITS_PER_BLOCK = 12


def id_range_chunk(column: str) -> Column:
    """Return a chunk expression for rows ordered by an integer column. Uniqueness within a key bounds the chunk size."""
    return shiftright(column, ID_BITS_PER_BLOCK)


@dataclass(frozen=True)
class OrderedWindow:
    """A window partitioned by ``key`` and sorted by ``order``.

    ``chunk`` is an expression that is non-decreasing in the sort order, such as a timestamp truncated to the hour. If
    set, each chunk is processed separately and only one or two rows per chunk are shuffled to a single task per key.
    Otherwise, the methods use plain window functions.
    """

    key: str
    order: Sequence[Column | str]
    chunk: Column | None = None

    @classmethod
    def suited_to(
        cls, df: DataFrame, key: str, order: Sequence[Column | str], chunk: Column
    ) -> OrderedWindow:
        """Create a window that uses chunking only if ``df`` has a hot key, since chunking adds shuffles."""
        return cls(key, order, chunk if HotKeys(df, key) else None)

    def distinct(self, df: DataFrame) -> DataFrame:
        """Drop duplicate rows. Without chunking, subsequent window functions reuse this shuffle."""
        return (df.repartition(self.key) if self.chunk is None else df).distinct()

    def previous(
        self, df: DataFrame, output_col: str, value: Column | str
    ) -> DataFrame:
        """Add the previous row's ``value`` (lag), which is null for a key's first row."""
        return self._neighbour(df, output_col, value, 1)

    def following(
        self, df: DataFrame, output_col: str, value: Column | str
    ) -> DataFrame:
        """Add the next row's ``value`` (lead), which is null for a key's last row."""
        return self._neighbour(df, output_col, value, -1)

    def running(
        self, df: DataFrame, **aggregations: tuple[Aggregate, Column]
    ) -> DataFrame:
        """Add a running sum, min or max, including the current row, for each ``name=(aggregate, value)``."""
        return self._accumulate(df, aggregations, 0)

    def preceding(
        self, df: DataFrame, **aggregations: tuple[Aggregate, Column]
    ) -> DataFrame:
        """Like ``running``, but excluding the current row, so the result is null for a key's first row."""
        return self._accumulate(df, aggregations, -1)

    def _accumulate(
        self,
        df: DataFrame,
        aggregations: dict[str, tuple[Aggregate, Column]],
        frame_end: int,
    ) -> DataFrame:
        if self.chunk is None:
            running_window = (
                Window.partitionBy(self.key)
                .orderBy(*self.order)
                .rowsBetween(Window.unboundedPreceding, frame_end)
            )
            return df.withColumns(
                {
                    name: agg_fn(value).over(running_window)
                    for name, (agg_fn, value) in aggregations.items()
                }
            )

        # Prepend a carry-in row to each chunk, holding the aggregate of all earlier chunks of its key.
        values = {name: value for name, (_, value) in aggregations.items()}
        chunked = materialize(
            df.withColumns({"_chunk": self.chunk, "_is_row": lit(True), **values})
        )
        prior_chunks_window = (
            Window.partitionBy(self.key)
            .orderBy("_chunk")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_rows = (
            chunked.groupBy(self.key, "_chunk")
            .agg(
                *(
                    agg_fn(name).alias(name)
                    for name, (agg_fn, _) in aggregations.items()
                )
            )
            .withColumns(
                {
                    name: agg_fn(name).over(prior_chunks_window)
                    for name, (agg_fn, _) in aggregations.items()
                }
            )
            .withColumn("_is_row", lit(False))
        )
        chunk_window = Window.partitionBy(self.key, "_chunk").orderBy(
            "_is_row", *self.order
        )
        running_window = chunk_window.rowsBetween(Window.unboundedPreceding, frame_end)
        return (
            union_all([chunked, carry_rows])
            .withColumns(
                {
                    name: agg_fn(name).over(running_window)
                    for name, (agg_fn, _) in aggregations.items()
                }
            )
            .where("_is_row")
            .drop("_chunk", "_is_row")
        )

    def _neighbour(
        self, df: DataFrame, output_col: str, value: Column | str, offset: int
    ) -> DataFrame:
        if self.chunk is None:
            return df.withColumn(
                output_col,
                lag(value, offset).over(
                    Window.partitionBy(self.key).orderBy(*self.order)
                ),
            )

        # Only a chunk's first and last rows can have a neighbour outside it, which is a boundary row of another chunk.
        chunk_window = Window.partitionBy(self.key, "_chunk").orderBy(*self.order)
        chunked = df.withColumn("_chunk", self.chunk).withColumns(
            {
                output_col: lag(value, offset).over(chunk_window),
                "_looks_out": lag(lit(False), offset, True).over(chunk_window),
                "_is_looked_at": lag(lit(False), -offset, True).over(chunk_window),
            }
        )
        is_boundary = col("_looks_out") | col("_is_looked_at")
        boundary_window = Window.partitionBy(
            self.key, is_boundary, when(~is_boundary, col("_chunk"))
        ).orderBy(*self.order)
        neighbour_value = when(
            col("_looks_out"), lag(value, offset).over(boundary_window)
        ).otherwise(col(output_col))
        return chunked.withColumn(output_col, neighbour_value).drop(
            "_chunk", "_looks_out", "_is_looked_at"
        )
