"""Find candidate passages that may contain duplicate windows of words or bytes.

The *anchor* of a window is its minimum n-gram hash, so identical windows have the same anchor (Schleimer et al.,
"Winnowing", 2003). Adjacent windows usually share an anchor, and together form a *passage*. Every window belongs to
exactly one passage. If an anchor is unique in the corpus, none of its windows has a duplicate.
Hashes are only used to prune those passages: the remaining candidates are compared by content.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, sort_array, struct

from courselake.llm.arrays import (
    TextBlock,
    changes,
    uint64_windows,
    hash_spans,
    hash_windows,
    expand_counts,
    iter_text_blocks,
    find_word_spans,
)
from courselake.llm.bloom import prefilter_for_join, left_join_by_doc_id
from courselake.llm.steps import finish
from courselake.llm.tasks import Batches, map_columns
from courselake.operators.joins import HotKeys, skew_aware_join

# Maps a block and an n-gram width to the n-gram hash at each unit (word or byte) and the unit offset of each text.
UnitHasher = Callable[[TextBlock, int], tuple[np.ndarray, np.ndarray]]

SPANS_TYPE = "array<struct<start: long, end: long>>"
BLOCK_BYTES = 2**17
HOT_ANCHOR_PASSAGES = 1_000
_POSITION_MASK = np.uint64(2**32 - 1)


def word_units(block: TextBlock, width: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = block.joined()
    starts, ends = find_word_spans(data)
    return hash_windows(hash_spans(data, starts, ends), width), np.searchsorted(
        starts, offsets
    )


def byte_units(block: TextBlock, width: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = block.joined(b"")
    prefix_bytes = min(width, 8)
    prefixes = uint64_windows(data) & np.uint64(2 ** (8 * prefix_bytes) - 1)
    return hash_windows(prefixes, width, prefix_bytes), offsets


def find_candidate_passages(
    texts: DataFrame, units: UnitHasher, window: int
) -> DataFrame:
    """Materialize and return the passages whose anchor occurs more than once: ``doc_id, anchor, start, end, is_hot``."""
    extract_fn = partial(_extract_passages, units=units, window=window)
    schema = "doc_id long, anchor long, start int, length int, occurrences byte"
    passages = finish(
        map_columns(texts.where("doc_id IS NOT NULL"), extract_fn, schema)
    )
    anchor_counts = (
        passages.groupBy("anchor")
        .agg(F.sum("occurrences").alias("total"))
        .where("total > 1")
    )
    duplicate_anchors = finish(
        anchor_counts.select(
            "anchor", (col("total") > HOT_ANCHOR_PASSAGES).alias("is_hot")
        )
    )
    candidates = skew_aware_join(
        prefilter_for_join(passages, duplicate_anchors, "anchor"),
        duplicate_anchors,
        "anchor",
        hot=HotKeys(passages, "anchor"),
    )
    return finish(
        candidates.selectExpr(
            "doc_id", "anchor", "start", "start + length AS end", "is_hot"
        )
    )


def join_passages_with_texts(passages: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``doc_id, text, passages`` for documents with passages, sorted by id and start within each partition."""
    passages_col = sort_array(
        collect_set(struct("start", "end", "anchor", "is_hot"))
    ).alias("passages")
    passages_by_doc = finish(
        passages.repartition("doc_id").groupBy("doc_id").agg(passages_col)
    )
    joined = prefilter_for_join(texts, passages_by_doc, "doc_id").join(
        passages_by_doc, "doc_id"
    )
    return joined.dropDuplicates(["doc_id"]).sortWithinPartitions("doc_id")


def with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Group ``doc_id, start, end`` rows by document and left join them to ``texts``, giving ``doc_id, text, spans``."""
    spans_col = collect_list(struct("start", "end")).alias("spans")
    return left_join_by_doc_id(
        texts, finish(spans.repartition("doc_id").groupBy("doc_id").agg(spans_col))
    )


def _extract_passages(
    batches: Batches, units: UnitHasher, window: int
) -> Iterator[tuple]:
    # Trade-off: longer n-grams repeat by chance less often, while shorter ones let more windows share an anchor.
    width = max(1, 2 * window // 5)
    ngrams_per_window = window - width + 1
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        hashes, offsets = units(block, width)
        if offsets[-1] < window:
            continue
        sort_keys = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
        min_keys = _sliding_minimum(sort_keys, ngrams_per_window)

        # Find runs of windows with the same anchor position, excluding windows that cross a document boundary.
        is_run_start = changes(min_keys)
        is_run_start[offsets[offsets < len(is_run_start)]] = True
        run_starts = np.flatnonzero(is_run_start)
        rows = np.searchsorted(offsets, run_starts, "right") - 1
        counts = (
            np.minimum(
                np.append(run_starts[1:], len(min_keys)), offsets[rows + 1] - window + 1
            )
            - run_starts
        )
        run_starts = run_starts[counts > 0]
        rows = rows[counts > 0]
        counts = counts[counts > 0]
        anchors = hashes[min_keys[run_starts] & _POSITION_MASK]

        # Periodic text produces consecutive runs with the same anchor. Merge them, then split at the maximum passage size.
        group_starts = np.flatnonzero(changes(rows, anchors))
        occurrences = np.minimum(np.diff(group_starts, append=len(run_starts)), 2)
        group_windows = np.add.reduceat(counts, group_starts)
        group_idx, split_idx = expand_counts(-(-group_windows // ngrams_per_window))
        first_run = group_starts[group_idx]
        yield (
            block.rows["doc_id"].take(rows[first_run]),
            anchors[first_run].view(np.int64),
            run_starts[first_run]
            - offsets[rows[first_run]]
            + split_idx * ngrams_per_window,
            np.minimum(
                group_windows[group_idx] - split_idx * ngrams_per_window,
                ngrams_per_window,
            )
            + window
            - 1,
            occurrences[group_idx],
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
