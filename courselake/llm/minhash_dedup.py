"""Near-duplicate detection with MinHash LSH, comparing bucket members with a centre document instead of pairwise."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from hashlib import sha256

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    max_by,
    pmod,
    row_number,
    when,
    xxhash64,
)

from courselake.llm.arrays import iter_text_blocks
from courselake.llm.bloom import apply_keep_flags, prefilter_for_join
from courselake.llm.minhash import (
    hash_bands,
    choose_rows_per_band,
    hash_shingles,
    shingle_set,
    compute_signature,
)
from courselake.llm.steps import finish
from courselake.llm.tasks import (
    Batches,
    iter_rows,
    select_id_and_text,
    map_columns,
    map_rows,
)
from courselake.operators.graphs import connected_components
from courselake.operators.joins import HotKeys, skew_aware_join

BLOCK_BYTES = 2**19
FURTHER_CENTRES = 64
CENTER_GROWTH_FACTOR = 16


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    n_bands: int = 32,
    miss_rate: float = 1e-4,
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``doc_id, n_shingles, component_id, kept`` for each row.

    Two documents are linked if the Jaccard similarity of their ``shingle_set`` is at least ``threshold``, verified on
    the full sets. ``component_id`` is the lowest id in the connected component, and that document is marked ``kept``.
    The false negative rate is about ``miss_rate`` for pairs at the threshold, and far lower for more similar pairs.

    Null texts and texts without words have no shingles and are never linked, nor are rows with a null id. Duplicate
    rows get the same result.

    Exact duplicates are first reduced to one representative. The members of each bucket are then compared with a
    single centre, so n members need n - 1 comparisons. ``_link_remaining_members`` recovers any links this misses
    within a bucket.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be at least 1, and threshold above 0 and at most 1."
        )
    texts = select_id_and_text(docs)
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    n_bins = n_bands * choose_rows_per_band(threshold, n_bands, miss_rate)
    signature_fn = partial(
        _compute_signatures, width=shingle_words, n_bins=n_bins, n_bands=n_bands
    )
    signatures_df = finish(
        map_columns(
            texts,
            signature_fn,
            "doc_id long, n_shingles long, digest binary, buckets array<long>",
        )
    )
    is_comparable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    by_digest = signatures_df.where(is_comparable).groupBy("digest")
    unique_docs_df = finish(
        by_digest.agg(
            F.min("doc_id").alias("doc_id"), first("buckets").alias("buckets")
        )
    )

    doc_buckets_df = unique_docs_df.select("doc_id", explode("buckets").alias("bucket"))
    buckets_df = doc_buckets_df.groupBy("bucket").agg(
        F.min("doc_id").alias("centre"), count("*").alias("size")
    )
    collisions_df = finish(buckets_df.where("size > 1"))
    members_df = finish(
        skew_aware_join(
            prefilter_for_join(doc_buckets_df, collisions_df, "bucket"),
            collisions_df,
            "bucket",
            hot=HotKeys(doc_buckets_df, "bucket"),
        )
    )
    member_ids_df = finish(members_df.select("doc_id").distinct())
    member_texts_df = (
        prefilter_for_join(texts, member_ids_df, "doc_id")
        .join(member_ids_df, "doc_id")
        .dropDuplicates(["doc_id"])
    )
    comparator = _ShingleComparator(
        finish(member_texts_df), shingle_words, exact_threshold
    )

    candidates_df = members_df.where("doc_id <> centre")
    roots_df = connected_components(comparator.links(candidates_df))
    roots_df = _link_remaining_members(
        candidates_df.where("size > 2").select("bucket", "doc_id"), roots_df, comparator
    )

    components_df = finish(
        _with_component(unique_docs_df.select("digest", "doc_id"), roots_df).drop(
            "doc_id"
        )
    )
    component_id = when(is_comparable, col("component")).otherwise(col("doc_id"))
    return skew_aware_join(
        signatures_df.drop("buckets"), components_df, "digest", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate ``docs`` to one row per component of ``find_near_duplicate_groups``, preserving all columns."""
    groups_df = find_near_duplicate_groups(docs, **options).where("doc_id IS NOT NULL")
    keep_flags_df = groups_df.groupBy("doc_id").agg(
        bool_or("kept").alias("kept"), count("*").alias("n_rows")
    )
    return apply_keep_flags(
        docs, finish(keep_flags_df.where("NOT kept OR n_rows > 1").drop("n_rows"))
    )


class _ShingleComparator:
    """Exact shingle set comparisons over a materialised table of texts."""

    def __init__(self, texts: DataFrame, width: int, threshold: Fraction):
        self.texts = texts
        self.width = width
        self.threshold = threshold

    def links(self, candidates_df: DataFrame) -> DataFrame:
        """Return the candidate pairs ``(doc_id, centre)`` that meet the threshold, as edges ``(a, b)``."""
        pairs_df = finish(candidates_df.select("doc_id", "centre").distinct())
        centres_df = self.texts.toDF("centre", "centre_text")
        pair_texts_df = skew_aware_join(
            pairs_df.join(self.texts, "doc_id"),
            centres_df,
            "centre",
            hot=HotKeys(pairs_df, "centre"),
        )
        verify_fn = partial(
            _verify_candidates, width=self.width, threshold=self.threshold
        )
        return map_rows(
            pair_texts_df.select("centre", "centre_text", "doc_id", "text"),
            verify_fn,
            "a long, b long",
        )

    def rarest_shingles(self, ids: DataFrame) -> DataFrame:
        """Apply prefix filtering: assign each document in ``ids`` to one ``bucket`` for each of its rarest shingles.

        With shingles ordered rarest first, two documents can overlap only from their first common shingle onwards;
        ``remaining`` counts a document's shingles from that point. The first common shingle of a matching pair must
        therefore lie in a short prefix (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
        """
        explode_fn = partial(_explode_shingles, width=self.width)
        shingles_df = finish(
            map_columns(
                self.texts.join(ids, "doc_id"),
                explode_fn,
                "doc_id long, n long, bucket long",
            )
        )
        repeated_df = finish(shingles_df.groupBy("bucket").count().where("count > 1"))
        frequency_window = Window.partitionBy("doc_id").orderBy(desc("count"), "bucket")
        ranked_df = skew_aware_join(shingles_df, repeated_df, "bucket").withColumn(
            "remaining", row_number().over(frequency_window)
        )
        return ranked_df.where(self.is_enough("remaining", "n", "remaining")).drop(
            "count"
        )

    def is_enough(self, shared: str, n: str, other_n: str) -> Column:
        """Check whether sets of sizes ``n`` and ``other_n`` with ``shared`` common shingles meet the Jaccard threshold."""
        union_size = expr(f"{n} + {other_n} - {shared}")
        return (
            expr(shared).cast("long") * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )


def _link_remaining_members(
    members_df: DataFrame, roots_df: DataFrame, comparator: _ShingleComparator
) -> DataFrame:
    """Link bucket members that are similar to each other but not to the centre, and return the updated roots.

    Members of buckets that still span several components are re-bucketed by their rarest shingles. This loses no links
    and splits the oversized buckets caused by shared boilerplate. Members outside each new bucket's largest component
    are then sampled as centres, more in each round, until no bucket spans multiple components.
    """
    unresolved_ids_df = finish(
        _get_mixed_bucket_members(members_df, roots_df).select("doc_id").distinct()
    )
    if unresolved_ids_df.isEmpty():
        return roots_df
    members_df = comparator.rarest_shingles(unresolved_ids_df)
    n_centres = FURTHER_CENTRES
    while not (
        members_df := finish(_get_mixed_bucket_members(members_df, roots_df))
    ).isEmpty():
        is_sampled = pmod(xxhash64("doc_id"), "n_outside") < n_centres
        is_centre = (col("component") != col("largest")) & is_sampled
        centre_exprs = [
            "doc_id AS centre",
            "component AS its_component",
            "n AS its_n",
            "remaining AS its_remaining",
        ]
        candidates_df = skew_aware_join(
            members_df,
            members_df.where(is_centre).selectExpr("bucket", *centre_exprs),
            "bucket",
        ).where(
            (col("component") != col("its_component"))
            & (~is_centre | (col("centre") < col("doc_id")))
            & comparator.is_enough("least(remaining, its_remaining)", "n", "its_n")
        )
        edges_df = finish(comparator.links(candidates_df))
        if not edges_df.isEmpty():
            roots_df = connected_components(edges_df.union(roots_df))
        members_df = members_df.where(~is_centre & (col("n_outside") > n_centres)).drop(
            "largest", "n_outside"
        )
        if members_df.isEmpty():
            break
        n_centres *= CENTER_GROWTH_FACTOR
    return roots_df


def _with_component(df: DataFrame, roots_df: DataFrame) -> DataFrame:
    joined_df = df.join(roots_df.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined_df.withColumn("component", coalesce("root", "doc_id")).drop("root")


def _get_mixed_bucket_members(members_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components.

    Adds each member's ``component``, the bucket's ``largest`` component, and ``n_outside``, the number of the bucket's
    members outside that component.
    """
    members_df = finish(_with_component(members_df, roots_df))
    by_bucket = members_df.groupBy("bucket", "component").count().groupBy("bucket")
    n_outside = (F.sum("count") - F.max("count")).alias("n_outside")
    buckets_df = by_bucket.agg(max_by("component", "count").alias("largest"), n_outside)
    return skew_aware_join(
        members_df, finish(buckets_df.where("n_outside > 0")), "bucket"
    )


def _compute_signatures(
    batches: Batches, width: int, n_bins: int, n_bands: int
) -> Iterator[tuple]:
    empty_signature = np.zeros(n_bins, np.uint64)
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        hash_sets = list(hash_shingles(block, width))
        buckets = hash_bands(
            np.array(
                [
                    (
                        compute_signature(hashes, n_bins)
                        if len(hashes)
                        else empty_signature
                    )
                    for hashes in hash_sets
                ]
            ),
            n_bands,
        )
        yield block.rows["doc_id"], list(map(len, hash_sets)), [
            sha256(text).digest() for text in block.texts
        ], list(buckets)


def _explode_shingles(batches: Batches, width: int) -> Iterator[tuple]:
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        hash_sets = list(hash_shingles(block, width))
        sizes = np.array([len(hashes) for hashes in hash_sets])
        row_indices = np.repeat(np.arange(len(hash_sets)), sizes)
        yield block.rows["doc_id"].take(row_indices), sizes[
            row_indices
        ], np.concatenate(hash_sets).view(np.int64)


def _verify_candidates(
    batches: Batches, width: int, threshold: Fraction
) -> Iterator[tuple]:
    current_centre, centre_shingles = None, set()
    for centre, centre_text, doc_id, text in iter_rows(batches):
        if centre != current_centre:
            current_centre = centre
            centre_shingles = shingle_set(centre_text, width)
        doc_shingles = shingle_set(text, width)
        n_common = len(doc_shingles & centre_shingles)
        if n_common >= threshold * (
            len(doc_shingles) + len(centre_shingles) - n_common
        ):
            yield centre, doc_id
