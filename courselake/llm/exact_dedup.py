"""Exact deduplication with a two-pass Bloom prefilter, using only DataFrame operations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    length,
    lit,
    lower,
    replace,
    sha2,
    struct,
    unhex,
)

from courselake.llm.bloom import BloomFilter, apply_keep_flags
from courselake.llm.steps import finish
from courselake.operators.joins import HotKeys, skew_aware_join

WHITESPACE = " \t\n\v\f\r"


def exact_duplicate_groups(docs: DataFrame, ignored: str = WHITESPACE) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for each input row.

    Texts are duplicates if they are identical after removing the ``ignored`` characters, so null, empty and blank
    texts form one group. Each group keeps the text with the most code points, with ties broken by lowest id. Every
    repeated row counts towards ``group_size``. A row with a null id forms its own group and is kept.

    Each text is read once, to compute its digest. The first pass over the digests builds a Bloom filter of possible
    duplicates. The second groups only the rows that match the filter; the rest bypass the aggregation.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    digest = unhex(sha2(_remove_characters(text, ignored), 256))
    digests = finish(
        docs.select(
            col("doc_id").cast("long"),
            length(text).alias("length"),
            digest.alias("digest"),
        )
    )
    duplicate_filter = BloomFilter.of_repeated_keys(
        digests, "digest", digests.count()
    ).written()
    candidates, singletons = duplicate_filter.split(digests.where("doc_id IS NOT NULL"))
    singletons = singletons.union(digests.where("doc_id IS NULL"))

    keep_id = F.min(struct(-col("length"), "doc_id"))["doc_id"]
    groups = finish(
        candidates.groupBy("digest").agg(
            keep_id.alias("keep_id"), count("*").alias("group_size")
        )
    )
    grouped = skew_aware_join(
        candidates, groups, "digest", hot=HotKeys(digests, "digest")
    )
    singleton_groups = singletons.withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long")}
    )
    return grouped.unionByName(singleton_groups).select(
        "doc_id",
        "keep_id",
        "group_size",
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, ignored: str = WHITESPACE) -> DataFrame:
    """Deduplicate ``docs`` to one row per group from ``exact_duplicate_groups``, preserving all columns."""
    duplicates = exact_duplicate_groups(docs, ignored).where("group_size > 1")
    return apply_keep_flags(
        docs, finish(duplicates.groupBy("doc_id").agg(bool_or("kept").alias("kept")))
    )


def _remove_characters(text: Column, characters: str) -> Column:
    """Remove ``characters`` with ``replace``, which works directly on UTF-8 bytes; a regex would decode every text."""
    return reduce(lambda acc, character: replace(acc, lit(character)), characters, text)
