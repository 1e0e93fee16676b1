"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
)


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame from a DDL schema. The optimiser knows it is empty and eliminates joins with it."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")


def select_with_join_key(
    df: DataFrame, key: str, *columns: Column | str, **aliases: str
) -> DataFrame:
    """Select columns from a parent table, aliasing its ``id`` to the foreign key name ``key``."""
    return df.select(
        col("id").alias(key),
        *columns,
        *(col(old).alias(new) for new, old in aliases.items()),
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_single_rows(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames into one row with all of their columns."""
    unioned = union_all(single_row_dfs)
    return unioned.agg(*(F.max(column).alias(column) for column in unioned.columns))


def row_counts(tables: Mapping[str, DataFrame], count_col: str = "n_rows") -> DataFrame:
    """Return one row per DataFrame with its ``table_name`` and row count."""
    return union_all(
        df.agg(lit(table_name).alias("table_name"), count("*").alias(count_col))
        for table_name, df in tables.items()
    )


def with_column_evaluated_once(
    df: DataFrame, output_col: str, value: Column
) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate its expensive expression only once per row.

    The optimiser inlines a regular column's expression into every downstream filter, once per reference. It cannot
    inline the output of a generator, so this explodes a single-element array.
    """
    return df.withColumn(output_col, explode(array(value)))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Column | str) -> DataFrame:
    """Return the row with the lowest ``order`` for each key. Unlike a window, this aggregates before the shuffle."""
    return _deduplicate_by_key(df, keys, lambda row: min_by(row, order))


def last_per_key(df: DataFrame, keys: Sequence[str], order: Column | str) -> DataFrame:
    """Return the row with the highest ``order`` for each key."""
    return _deduplicate_by_key(df, keys, lambda row: max_by(row, order))


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], agg_fn: Callable[[Column], Column]
) -> DataFrame:
    non_key_struct = struct(*(column for column in df.columns if column not in keys))
    return (
        df.groupBy(*keys)
        .agg(agg_fn(non_key_struct).alias("_row"))
        .select(*keys, "_row.*")
        .select(df.columns)
    )


def top_k_per_key(
    df: DataFrame, key: str, order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each key, with a 1-based ``position`` column.

    Spark also applies the rank limit before the shuffle, so each task shuffles at most ``k`` rows per key.
    """
    position = row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn("position", position).where(col("position") <= k)
