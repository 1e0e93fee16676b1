"""Mixing of sources to target weights by systematic sampling, using only DataFrame operations."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from courselake.llm.bloom import prefilter_for_join
from courselake.llm.steps import finish
from courselake.operators.joins import skew_aware_join
from courselake.operators.numbering import number_in_file_order
from courselake.operators.ordered import OrderedWindow

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Expected copy counts are decimals so that their running sums do not depend on partitioning.
COPIES_TYPE = "decimal(18,12)"


def named_weights(
    weights: Mapping[str | None, float], others: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source in ``weights``, defaulting to ``others``."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        weight_exprs = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources_df.withColumn(
            "weight", coalesce(*weight_exprs, lit(float(others)))
        )

    return add_weights


def cycling_weights(cycle: Sequence[float]) -> Weighting:
    """Return a weighting that assigns ``cycle`` round-robin to the sources in code point order, nulls last."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        ranked_df = number_in_file_order(
            finish(sources_df.orderBy(asc_nulls_last("source"))), "rank", after=-1
        )
        cycle_idx = (col("rank") % len(cycle)).cast("int")
        return ranked_df.withColumn(
            "weight", lit([float(weight) for weight in cycle])[cycle_idx]
        ).drop("rank")

    return add_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id, size, source_size, target, taken, copies, source`` for each row. Sizes are word counts.

    A budget of ``share`` times the total word count is allocated to the sources by weight. Each ``target`` is capped at
    ``max_copies`` times the source size, and the excess is redistributed to the other sources by weight. A document's
    expected copy count is ``target / source_size``. The running sum of these counts within a source, shifted by an
    offset derived from ``seed``, gives each document an interval, and it gets one copy per integer in that interval.

    Documents are ordered by size, so a source deviates from its target by less than its longest document, and the
    result depends only on the rows and the seed. A null source is treated as a separate source. Documents without words
    get no copies. Duplicate rows and rows with a null id are sampled like any other.
    """
    plan_df = _with_copy_counts(docs, weighting, share, max_copies, seed)
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of ``docs`` unchanged, each repeated according to its copy count in ``plan_mix``.

    Rows with the same id, source and text are deduplicated to one row, which gets the sum of their copies. If there are
    no such duplicates, text is never grouped, and is not shuffled as long as the plan is small enough to broadcast.
    """
    plan_df = _with_copy_counts(docs, weighting, share, max_copies, seed)
    join_key = struct("doc_id", "source", "text_hash").alias("key")
    totals_df = plan_df.groupBy(join_key).agg(
        F.sum("copies").alias("copies"), count("*").alias("n_rows")
    )
    sampled_df = finish(totals_df.where("copies > 0"))
    keyed_df = prefilter_for_join(
        docs.select(struct(*_row_key_columns()).alias("key"), struct("*").alias("row")),
        sampled_df,
        "key",
    )
    deduped_df = (
        keyed_df
        if sampled_df.where("n_rows > 1").isEmpty()
        else keyed_df.dropDuplicates(["key"])
    )
    return (
        deduped_df.join(sampled_df, "key")
        .select("row", explode(sequence(lit(1), "copies")))
        .select("row.*")
    )


def _row_key_columns() -> tuple[Column, Column, Column]:
    text_hash = xxhash64(col("text").cast("string")).alias("text_hash")
    return (
        col("doc_id").cast("long").alias("doc_id"),
        col("source").cast("string").alias("source"),
        text_hash,
    )


def _with_copy_counts(
    docs: DataFrame, weighting: Weighting, share: float, max_copies: int, seed: int
) -> DataFrame:
    word_count = coalesce(
        regexp_count(col("text").cast("string"), lit(WORD_PATTERN)), lit(0)
    )
    sizes_df = finish(
        docs.select(*_row_key_columns(), word_count.cast("long").alias("size"))
    )
    targets_df = _compute_target_sizes(sizes_df, weighting, share, max_copies)
    rate = when(
        col("size") > 0, least(col("target") / col("source_size"), lit(max_copies))
    ).otherwise(0)
    joined_df = skew_aware_join(
        sizes_df.withColumn("key", struct("source")), targets_df, "key"
    ).drop("key")
    expected_df = joined_df.withColumns(
        {"expected": rate.cast(COPIES_TYPE), "draw": xxhash64(lit(seed), "doc_id")}
    )

    # Range partitioning splits a large source across partitions, which then exchange only one subtotal each.
    sort_cols = ["size", "draw", "doc_id", "text_hash"]
    source_window = OrderedWindow("source", sort_cols, chunk=spark_partition_id())
    cumulative_df = source_window.running(
        expected_df.repartitionByRange("source", *sort_cols),
        reach=(F.sum, col("expected")),
    )
    offset = (pmod(xxhash64(lit(seed), "source"), lit(10**9)) / 10**9).cast(COPIES_TYPE)
    interval_end = col("reach").cast("decimal(30,12)") + offset
    return cumulative_df.withColumn(
        "copies",
        (floor(interval_end) - floor(interval_end - col("expected"))).cast("long"),
    )


def _compute_target_sizes(
    sizes_df: DataFrame, weighting: Weighting, share: float, max_copies: int
) -> DataFrame:
    """Allocate targets by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    sources_df = finish(
        weighting(sizes_df.groupBy("source").agg(F.sum("size").alias("source_size")))
    )
    cap = col("source_size") * max_copies
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        remaining_budget = F.sum("source_size") * share - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_words_per_weight = sources_df.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    target = least(weight * words_per_weight, cap.cast("double"))
    return sources_df.select(
        struct("source").alias("key"), "source_size", target.alias("target")
    )
