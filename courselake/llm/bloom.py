"""Bloom filters built from DataFrame operations, and joins that use them to keep most rows out of the shuffle.

Each key sets a few bits in one 64-bit word. A filter is stored as a table of pages of words, so probing it takes one
broadcast join. Filters are capped at ``MAX_WORDS`` words (128 MB). Over capacity, the false positive rate rises and
more rows reach the exact join that always follows, but results are unaffected.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    explode,
    expr,
    lit,
    map_from_entries,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from courselake.llm.steps import finish
from courselake.operators.frames import with_column_evaluated_once
from courselake.operators.sizes import fits_broadcast

BITS_PER_KEY = 4
KEYS_PER_WORD = 4
WORDS_PER_PAGE = 32
MAX_WORDS = 2**24
# Above this many keys the filter is saturated (nearly every bit is set), so probing it would be wasted work.
MAX_USEFUL_KEYS = 32 * MAX_WORDS


@dataclass(frozen=True)
class BloomFilter:
    pages: DataFrame
    n_words: int
    key: str

    @classmethod
    def of_keys(cls, df: DataFrame, key: str, n_rows: int) -> BloomFilter:
        """Build a filter containing every value of the ``key`` column."""
        n_words = _required_word_count(n_rows)
        return cls(
            _build_pages(
                df.select(
                    _word_index(key, n_words).alias("word"),
                    _bit_mask(key).alias("bits"),
                )
            ),
            n_words,
            key,
        )

    @classmethod
    def of_repeated_keys(cls, df: DataFrame, key: str, n_rows: int) -> BloomFilter:
        """Build a filter containing every duplicate key, from the bits that a counting filter sets more than once."""
        n_words = _required_word_count(n_rows)
        key_bits = df.select(
            _word_index(key, n_words).alias("word"),
            explode(array_distinct(_bit_array(key))).alias("bits"),
        )
        return cls(
            _build_pages(key_bits.groupBy("word", "bits").count().where("count > 1")),
            n_words,
            key,
        )

    def written(self) -> BloomFilter:
        """Return a materialized copy of the filter that can be reused without recomputation."""
        return replace(self, pages=finish(self.pages))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df``, without a shuffle, into rows whose key may be in the filter and rows whose key is not."""
        page_col, words_col = (f"{name}_{uuid4().hex}" for name in self.pages.columns)
        word_index = _word_index(self.key, self.n_words)
        mask = _bit_mask(self.key)
        probed = df.join(
            broadcast(self.pages.toDF(page_col, words_col)),
            _page_index(word_index) == col(page_col),
            "left",
        )
        might_contain = col(self.key).isNotNull() & col(words_col)[
            word_index % WORDS_PER_PAGE
        ].bitwiseAND(mask).eqNullSafe(mask)
        return probed.where(might_contain).drop(page_col, words_col), probed.where(
            ~might_contain
        ).drop(page_col, words_col)


def _build_pages(word_bits: DataFrame) -> DataFrame:
    """Aggregate ``(word, bits)`` rows into ``(page, words)`` rows, combining each word's bits with bitwise OR."""
    by_word = word_bits.groupBy("word").agg(bit_or("bits").alias("bits"))
    entries = map_from_entries(
        collect_list(struct(col("word") % WORDS_PER_PAGE, "bits"))
    ).alias("entries")
    by_page = by_word.groupBy(_page_index(col("word")).alias("page")).agg(entries)
    words_expr = f"transform(sequence(0L, {WORDS_PER_PAGE - 1}), slot -> nvl(try_element_at(entries, slot), 0))"
    return with_column_evaluated_once(by_page, "entries", col("entries")).selectExpr(
        "page", f"{words_expr} AS words"
    )


def _page_index(word_index: Column) -> Column:
    return call_function("div", word_index, lit(WORDS_PER_PAGE))


def _required_word_count(n_keys: int) -> int:
    return min(n_keys // KEYS_PER_WORD + 1, MAX_WORDS)


def _word_index(key: str, n_words: int) -> Column:
    return shiftrightunsigned(xxhash64(key), 6 * BITS_PER_KEY) % n_words


def _bit_expressions(key: str) -> list[str]:
    return [
        f"shiftleft(1L, int(shiftright(xxhash64({key}), {6 * i}) & 63))"
        for i in range(BITS_PER_KEY)
    ]


def _bit_array(key: str) -> Column:
    return array(*map(expr, _bit_expressions(key)))


def _bit_mask(key: str) -> Column:
    return expr(" | ".join(_bit_expressions(key)))


def split_for_join(
    df: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into join candidates for the materialized ``lookup_df`` and rows guaranteed to have no match."""
    if fits_broadcast(lookup_df) or (n_keys := lookup_df.count()) > MAX_USEFUL_KEYS:
        return df, df.limit(0)
    return BloomFilter.of_keys(lookup_df, key, n_keys).split(df)


def prefilter_for_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Filter out most rows of ``df`` that an inner join with the materialized ``lookup_df`` would drop."""
    return split_for_join(df, lookup_df, key)[0]


def left_join_by_doc_id(texts: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left-join a materialized table with one row per ``doc_id``, avoiding a shuffle for most unmatched texts."""
    candidates, unmatched = split_for_join(texts, lookup_df, "doc_id")
    return candidates.join(lookup_df, "doc_id", "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def apply_keep_flags(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter ``docs`` by a materialized table of distinct ``(doc_id, kept)`` rows.

    Ids flagged as kept are deduplicated to one row, and other listed ids are dropped. Unlisted documents pass through.
    """
    keyed_docs = docs.select(
        col("doc_id").cast("long").alias("doc_id"), struct("*").alias("row")
    )
    candidates, unmatched = split_for_join(keyed_docs, keep_flags, "doc_id")
    unlisted = candidates.join(keep_flags, "doc_id", "left_anti")
    kept_docs = candidates.join(
        keep_flags.where("kept"), "doc_id", "left_semi"
    ).dropDuplicates(["doc_id"])
    return unmatched.unionByName(unlisted).unionByName(kept_docs).select("row.*")
