"""Exact set intersection counts, such as the number of students that two courses share.

Most members belong to few sets and add one to the count of each pair of those sets. That would be quadratic for a *hot*
(``busy``) member, such as a crawler that enrolls in half the catalog. Each set's hot members are therefore encoded as a
bitmap, its ``profile``, and their overlap is counted by intersecting bitmaps. A pair that shares only hot members is
materialized only if it could appear in the result.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    count,
    desc,
    expr,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from courselake.functions.exact import decimal_literal
from courselake.operators.frames import top_k_per_key, union_all
from courselake.operators.joins import HotKeys, skew_aware_join
from courselake.operators.numbering import number_in_file_order
from courselake.operators.sizes import broadcast_if_small, get_shuffle_partitions
from courselake.sources.scratch import materialize

MAX_SETS_PER_NON_HOT_MEMBER = 200
# Each profile is first compared with this many large profiles, to get a lower bound for pruning top-k candidates.
TRIAL_PARTNERS = 64

_PAIR_COLUMNS = ["item", "other_item"]


def _alias_as_other(df: DataFrame, *excluded_columns: str) -> DataFrame:
    """Prefix all but the excluded columns with ``other_``, for the right side of a pair."""
    return df.withColumnsRenamed(
        {name: f"other_{name}" for name in df.columns if name not in excluded_columns}
    )


class SetOverlaps:
    """Compute overlaps between the sets defined by ``(item, member)`` rows. Input rows are deduplicated."""

    def __init__(
        self, memberships: DataFrame, hot_threshold: int = MAX_SETS_PER_NON_HOT_MEMBER
    ):
        self.memberships = self._ordinary = materialize(
            memberships.select("item", "member").distinct()
        )
        set_sizes = self.memberships.groupBy("item").agg(count("*").alias("size"))
        hot_members = materialize(
            self.memberships.groupBy("member")
            .count()
            .where(col("count") > hot_threshold)
            .drop("count")
        )
        self._has_busy = not hot_members.isEmpty()
        if not self._has_busy:
            self._sets = materialize(set_sizes.withColumn("n_busy", lit(0)))
            return

        # A profile is a sparse bitmap: it stores only the non-zero 64-bit words.
        hot_keys = HotKeys(self.memberships, "member")
        profiles = (
            skew_aware_join(
                self.memberships,
                number_in_file_order(hot_members, "number", after=-1),
                "member",
                hot=hot_keys,
            )
            .groupBy("item", expr("number div 64").alias("word"))
            .agg(expr("bit_or(shiftleft(1L, int(number % 64)))").alias("bits"))
            .groupBy("item")
            .agg(
                sort_array(collect_list(struct("word", "bits"))).alias("profile"),
                F.sum(bit_count("bits")).alias("n_busy"),
            )
        )
        self._ordinary = skew_aware_join(
            self.memberships, hot_members, "member", "left_anti", hot_keys
        )
        self._sets = materialize(
            set_sizes.join(profiles, "item", "left").fillna(0, "n_busy")
        )

    def top_partners(self, k: int) -> DataFrame:
        """Return each set's ``k`` largest overlaps, breaking ties by lowest id.

        The columns are ``(item, size, position, other_item, other_size, n_shared)``.
        """
        pairs = _count_co_occurrences(self._ordinary, lit(True))
        if self._has_busy:
            pairs = self._with_busy_members(pairs)
        symmetric_pairs = pairs.selectExpr(
            "stack(2, item, other_item, other_item, item) AS (item, other_item)",
            "n_shared",
        )
        top_pairs = materialize(_top_overlaps(symmetric_pairs, "item", k))
        if self._has_busy:
            # If a pair appears in both inputs, the larger count is the full overlap.
            candidates = union_all(
                [top_pairs, self._best_by_busy_members(top_pairs, k)]
            )
            top_pairs = materialize(
                _top_overlaps(
                    candidates.groupBy(_PAIR_COLUMNS).agg(
                        F.max("n_shared").alias("n_shared")
                    ),
                    "item",
                    k,
                )
            )
        set_sizes = self._sets.select("item", "size")
        return skew_aware_join(
            top_pairs.join(set_sizes, "item"),
            _alias_as_other(set_sizes),
            "other_item",
            hot=HotKeys(top_pairs, "other_item"),
        )

    def similar_pairs(self, min_similarity: float | Decimal) -> DataFrame:
        """Return ``(item, other_item, similarity)`` for pairs whose Jaccard similarity meets a positive threshold."""
        if min_similarity <= 0:
            raise ValueError(
                "min_similarity must be above 0, or every pair of sets would qualify."
            )

        def meets_threshold(overlap_expr: str) -> Column:
            return expr(overlap_expr) >= decimal_literal(min_similarity) * expr(
                f"size + other_size - ({overlap_expr})"
            )

        with_sizes = skew_aware_join(
            self._ordinary,
            self._sets.drop("profile"),
            "item",
            hot=HotKeys(self.memberships, "item"),
        )
        pairs = _count_co_occurrences(
            with_sizes, meets_threshold("least(size, other_size)")
        )
        matches = pairs.where(meets_threshold("n_shared + least(n_busy, other_n_busy)"))
        if self._has_busy:
            matches = materialize(
                self._with_busy_members(matches).where(meets_threshold("n_shared"))
            )
            # Compare each distinct (profile, size) once, and only if its hot members alone could meet the threshold.
            sets = self._sets.where(
                col("n_busy") >= decimal_literal(min_similarity) * col("size")
            ).drop("n_busy")
            signatures = materialize(sets.select("profile", "size").distinct())
            signature_pairs = materialize(
                _count_bitmap_overlaps(
                    signatures, materialize(_explode_bitmap_words(signatures))
                ).where(meets_threshold("n_shared"))
            )
            left_matches = materialize(
                skew_aware_join(sets, signature_pairs, ["profile", "size"])
            )
            hot_matches = _fan_out_join(
                left_matches, _alias_as_other(sets), ["other_profile", "other_size"]
            ).where("item < other_item")
            matches = union_all(
                [
                    matches,
                    hot_matches.join(
                        broadcast_if_small(matches), _PAIR_COLUMNS, "left_anti"
                    ),
                ]
            )
        return matches.selectExpr(
            *_PAIR_COLUMNS, "n_shared / (size + other_size - n_shared) AS similarity"
        )

    def _with_busy_members(self, pairs: DataFrame) -> DataFrame:
        profiles = self._sets.where("n_busy > 0").select("item", "profile")
        with_profiles = skew_aware_join(
            pairs, profiles, "item", "left", HotKeys(self.memberships, "item")
        )
        other_hot_keys = HotKeys(_alias_as_other(self.memberships), "other_item")
        with_profiles = skew_aware_join(
            with_profiles,
            _alias_as_other(profiles),
            "other_item",
            "left",
            other_hot_keys,
        )
        n_shared = col("n_shared") + zeroifnull(_count_shared_bits())
        return with_profiles.withColumn("n_shared", n_shared).select(pairs.columns)

    def _best_by_busy_members(self, top_pairs: DataFrame, k: int) -> DataFrame:
        """Return the top partners by hot members alone, for sets where they could displace one of ``top_pairs``.

        Any other set that shares only hot members ranks below ``k`` of these. ``k + 1`` candidates are kept because a
        set may match itself.
        """
        sets = self._sets.where("n_busy > 0")
        lowest_id_items = materialize(
            top_k_per_key(sets.drop("size"), "profile", ["item"], k + 1)
        )
        partner_words = materialize(
            _explode_bitmap_words(
                lowest_id_items.where("position = 1").drop("position")
            )
        )
        kth_overlaps = top_pairs.where(col("position") == k).selectExpr(
            "item", "n_shared AS needed"
        )
        eligible_sets = (
            sets.join(kth_overlaps, "item", "left")
            .fillna(1, "needed")
            .where("needed <= n_busy")
        )
        query_profiles = materialize(
            eligible_sets.groupBy("profile").agg(F.min("needed").alias("needed"))
        )

        largest_partners = top_k_per_key(
            partner_words, "word", [desc("n_busy"), "item"], max(TRIAL_PARTNERS, k + 1)
        ).drop("position")
        cutoff_pairs = _top_overlaps(
            _count_bitmap_overlaps(query_profiles, materialize(largest_partners)),
            "profile",
            k + 1,
        ).where(f"position = {k + 1}")
        lower_bounds = cutoff_pairs.selectExpr(
            "profile", "n_shared AS bar", "other_item AS bar_item"
        )
        candidates = _count_bitmap_overlaps(
            materialize(query_profiles.join(lower_bounds, "profile", "left")),
            partner_words,
        ).where(
            "n_shared >= needed AND (bar IS NULL OR n_shared > bar OR n_shared = bar AND other_item <= bar_item)"
        )
        top_profiles = materialize(
            _top_overlaps(candidates, "profile", k + 1).select(
                "profile", "other_profile", "n_shared"
            )
        )
        candidate_items = skew_aware_join(
            top_profiles,
            _alias_as_other(lowest_id_items.select("profile", "item")),
            "other_profile",
        )
        top_items = materialize(
            _top_overlaps(candidate_items, "profile", k + 1).select(
                "profile", "other_item", "n_shared"
            )
        )
        return (
            skew_aware_join(sets, top_items, "profile")
            .where("item <> other_item")
            .select(*_PAIR_COLUMNS, "n_shared")
        )


def _top_overlaps(pairs: DataFrame, key: str, k: int) -> DataFrame:
    return top_k_per_key(pairs, key, [desc("n_shared"), "other_item"], k)


def _count_co_occurrences(memberships: DataFrame, pair_filter: Column) -> DataFrame:
    """Count shared non-hot members per pair as ``n_shared``, lower id first. Extra columns are set attributes."""
    set_columns = memberships.drop("member").columns
    sets_by_member = memberships.groupBy("member").agg(
        sort_array(collect_list(struct(set_columns))).alias("sets")
    )
    exploded = sets_by_member.select(posexplode("sets").alias("place", "set"), "sets")
    pairs = exploded.selectExpr(
        "set", "explode(slice(sets, place + 2, size(sets))) AS other"
    )
    flattened = pairs.selectExpr(
        "set.*", *(f"other.{name} AS other_{name}" for name in set_columns)
    ).where(pair_filter)
    return flattened.groupBy(flattened.columns).agg(count("*").alias("n_shared"))


def _count_shared_bits() -> Column:
    other_bits = (
        "coalesce(try_element_at(map_from_entries(other_profile), entry.word), 0)"
    )
    return expr(
        f"aggregate(profile, 0L, (n, entry) -> n + bit_count(entry.bits & {other_bits}))"
    )


def _explode_bitmap_words(profiles: DataFrame) -> DataFrame:
    return profiles.select("*", inline("profile"))


def _count_bitmap_overlaps(profiles: DataFrame, partner_words: DataFrame) -> DataFrame:
    """Compute ``n_shared`` for overlapping profiles. Each pair is emitted once, at its first overlapping word.

    A filter on the result is pushed into the join, so pairs that fail it are never materialized.
    """
    joined = _fan_out_join(
        _explode_bitmap_words(profiles),
        _alias_as_other(partner_words, "word"),
        ["word"],
    ).where("bits & other_bits <> 0")
    has_earlier_overlap = """size(profile) > 1 AND exists(profile, entry -> entry.word < word AND
        entry.bits & coalesce(try_element_at(map_from_entries(other_profile), entry.word), 0) <> 0)"""
    n_shared = when(
        size("profile") == 1, expr("bit_count(bits & other_bits)")
    ).otherwise(_count_shared_bits())
    return (
        joined.where(f"NOT ({has_earlier_overlap})")
        .withColumn("n_shared", n_shared)
        .drop("word", "bits", "other_bits")
    )


def _fan_out_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Repartition and join. A high fan-out join needs more tasks than its input size suggests."""
    repartitioned = left.repartition(
        get_shuffle_partitions(left.sparkSession), *left.columns
    )
    return skew_aware_join(repartitioned, right, on, hot=HotKeys(left, on))
