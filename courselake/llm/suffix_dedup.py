"""Exact substring deduplication using a range-partitioned suffix sort.

Suffixes are sorted by a composite key: the anchor of their first window (see ``passages``), then the window's bytes.
Suffixes with a common prefix are adjacent in this order, as in a plain suffix array. Consecutive suffixes usually
share an anchor, so they are shuffled to their bucket as a single passage instead of one row per window.
"""

from __future__ import annotations

import struct
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, xxhash64

from courselake.llm.arrays import changes, iter_gaps, merge_spans, expand_counts
from courselake.llm.multikey import rank_strings
from courselake.llm.passages import (
    SPANS_TYPE,
    byte_units,
    find_candidate_passages,
    with_spans,
    join_passages_with_texts,
)
from courselake.llm.steps import finish
from courselake.llm.tasks import (
    Batches,
    iter_rows,
    select_id_and_text,
    map_columns,
    map_rows,
)
from courselake.operators.sizes import get_shuffle_partitions

PASSAGES_PER_BUCKET = 8_192
MAX_BUCKETS = 2**16
SAMPLES_PER_BUCKET = 8
PASSAGES_PER_SORT = 2_048
MAX_CACHE_ENTRIES = 100_000

# ``chosen`` is a mask of the suffixes that belong to the bucket. It is set only if a splitter divides the anchor.
_ROUTED_SCHEMA = "bucket int, anchor long, doc_id long, start int, end int, passage binary, chosen binary"
# A span with a null ``edge`` is a duplicate. Otherwise it is a suffix at a bucket boundary, with its first window.
_SORTED_SCHEMA = "doc_id long, start long, end long, edge binary"


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove duplicate substrings and return ``doc_id, n_bytes, n_removed, spans, kept`` for every row.

    A byte of the UTF-8 text is removed if it is part of a ``min_bytes``-long substring that also occurs at another
    position in any document, including overlapping positions. All occurrences are removed. ``spans`` holds the maximal
    removed ranges as half-open byte offsets. ``kept`` holds the remaining bytes; it is binary because a range may end
    inside a character.

    Nothing is removed from null, empty or shorter texts, or from rows without an id. A duplicated row does not match
    itself.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1.")
    texts = select_id_and_text(docs)
    candidates = find_candidate_passages(texts, byte_units, min_bytes)
    splitters = docs.sparkSession.sparkContext.broadcast(
        _sample_splitters(candidates, texts, min_bytes)
    )
    route = partial(_route_to_buckets, window=min_bytes, splitters=splitters)
    routed = map_rows(
        join_passages_with_texts(candidates, texts), route, _ROUTED_SCHEMA
    )
    buckets = routed.repartition("bucket").sortWithinPartitions("bucket", "anchor")
    bucket_spans = finish(
        map_columns(buckets, partial(_sort_buckets, window=min_bytes), _SORTED_SCHEMA)
    )

    # Match duplicates across buckets: equal suffixes divided by a splitter end one bucket and start a later one.
    edges = bucket_spans.where("edge IS NOT NULL").withColumn(
        "alike", count("*").over(Window.partitionBy("edge"))
    )
    spans = (
        bucket_spans.where("edge IS NULL")
        .unionByName(edges.where("alike > 1").drop("alike"))
        .drop("edge")
    )
    schema = (
        f"doc_id long, n_bytes long, n_removed long, spans {SPANS_TYPE}, kept binary"
    )
    return map_rows(with_spans(texts, spans), _remove_spans, schema)


def _encode_anchor(anchor: int) -> bytes:
    return struct.pack(">Q", anchor + 2**63)


def _build_sort_keys(
    anchor: int, passage: bytes, doc_id: int, start: int, window: int
) -> np.ndarray:
    """Build each suffix's sort key, salted with a hash of the passage position so splitters can divide equal suffixes."""
    keys = np.empty((len(passage) - window + 1, window + 16), np.uint8)
    keys[:, :8] = np.frombuffer(_encode_anchor(anchor), np.uint8)
    keys[:, 8:-8] = sliding_window_view(np.frombuffer(passage, np.uint8), window)
    keys[:, -8:] = np.frombuffer(struct.pack(">q", hash((doc_id, start))), np.uint8)
    return keys.view(f"S{window + 16}").ravel()


def _iter_passages(batches: Batches) -> Iterator[tuple]:
    for doc_id, text, passages in iter_rows(batches):
        for start, end, anchor, is_hot in passages:
            if end <= len(text):
                yield anchor, text[start:end], doc_id, start, is_hot


def _sample_splitters(
    candidates: DataFrame, texts: DataFrame, window: int
) -> np.ndarray:
    """Pick evenly spaced range boundaries from a sample of suffix keys. ``MAX_BUCKETS`` bounds the sample size."""

    def sample_key_per_passage(batches: Batches) -> Iterator[tuple]:
        for anchor, passage, doc_id, start, _ in _iter_passages(batches):
            keys = _build_sort_keys(anchor, passage, doc_id, start, window)
            yield (keys[[hash((start, doc_id)) % len(keys)]].tobytes(),)

    n_passages = candidates.count()
    n_buckets = min(
        max(
            n_passages // PASSAGES_PER_BUCKET,
            get_shuffle_partitions(texts.sparkSession),
        ),
        MAX_BUCKETS,
    )
    sample_interval = n_passages // (n_buckets * SAMPLES_PER_BUCKET) + 1
    sampled = join_passages_with_texts(
        candidates.where(xxhash64("doc_id", "start") % sample_interval == 0), texts
    )
    sample_keys = sorted(
        bytes(row.key)
        for row in map_rows(sampled, sample_key_per_passage, "key binary").collect()
    )
    return np.array(
        sample_keys[SAMPLES_PER_BUCKET::SAMPLES_PER_BUCKET], f"S{window + 16}"
    )


def _route_to_buckets(
    batches: Batches, window: int, splitters: Broadcast
) -> Iterator[tuple]:
    """Route each passage to the buckets that contain its suffixes.

    Each task emits a passage with a hot anchor in full only once. If it recurs, both the first occurrence and the
    later ones are known duplicates, so they are emitted as spans without a payload to arbitrary buckets.
    """
    boundaries = splitters.value
    prefixes = [key.ljust(8, b"\0")[:8] for key in boundaries.tolist()]
    seen: dict[bytes, list[tuple[int, int]]] = {}
    for anchor, passage, doc_id, start, is_hot in _iter_passages(batches):
        if is_hot:
            if passage in seen:
                for position in (*seen[passage], (doc_id, start)):
                    yield hash(position) % (len(prefixes) + 1), hash(
                        position
                    ), *position, position[1] + len(passage), b"", b""
                seen[passage] = []
                continue
            if len(seen) > MAX_CACHE_ENTRIES:
                seen.clear()
            seen[passage] = [(doc_id, start)]
        prefix, row = _encode_anchor(anchor), (
            anchor,
            doc_id,
            start,
            start + len(passage),
            passage,
        )
        bucket = bisect_left(prefixes, prefix)
        if bucket == len(prefixes) or prefixes[bucket] != prefix:
            yield bucket, *row, b""
        else:
            buckets = np.searchsorted(
                boundaries, _build_sort_keys(anchor, passage, doc_id, start, window)
            )
            yield from (
                (bucket, *row, (buckets == bucket).tobytes())
                for bucket in set(buckets.tolist())
            )


def _sort_buckets(batches: Batches, window: int) -> Iterator[tuple]:
    """Sort each bucket in chunks of complete anchor groups. Input rows must be ordered by bucket and anchor."""
    buffer: list[tuple] = []
    for _, rows in groupby(iter_rows(batches), itemgetter(0, 1)):
        buffer += rows
        if len(buffer) >= PASSAGES_PER_SORT:
            yield from _sort_passages(buffer, window)
            buffer = []
    if buffer:
        yield from _sort_passages(buffer, window)


def _sort_passages(rows: list[tuple], window: int) -> Iterator[tuple]:
    *numeric_columns, passages, suffix_masks = zip(*rows)
    buckets, anchors, doc_ids, starts, ends = map(np.array, numeric_columns)
    data = b"".join(passages)
    lengths = np.array([len(passage) for passage in passages])
    offsets = np.cumsum(lengths) - lengths
    groups = np.cumsum(changes(buckets, anchors)) - 1
    is_split = np.array([bool(mask) for mask in suffix_masks])

    # Rank whole passages first. If two are equal, so are all their suffixes.
    length_groups = np.unique(
        groups * (lengths.max() + 1) + lengths, return_inverse=True
    )[1]
    ranks = rank_strings(data, offsets, offsets + lengths, length_groups)
    is_duplicate = (np.bincount(ranks)[ranks] > 1) | (lengths == 0)
    yield doc_ids[is_duplicate], starts[is_duplicate], ends[is_duplicate], [
        None
    ] * is_duplicate.sum()

    # Sort all suffixes of one representative per distinct passage, unless its anchor group holds only its duplicates.
    is_representative = np.zeros(len(rows), bool)
    is_representative[np.unique(ranks, return_index=True)[1]] = True
    is_representative &= lengths > 0
    needs_sort = is_split | is_representative & (
        ~is_duplicate | (np.bincount(groups, is_representative)[groups] > 1)
    )
    passage_idx, shifts = expand_counts(np.where(needs_sort, lengths - window + 1, 0))
    in_bucket = np.ones(len(passage_idx), bool)
    in_bucket[is_split[passage_idx]] = np.frombuffer(b"".join(suffix_masks), bool)
    passage_idx = passage_idx[in_bucket]
    shifts = shifts[in_bucket]
    data_pos = offsets[passage_idx] + shifts
    doc_pos = starts[passage_idx] + shifts
    ranks = rank_strings(data, data_pos, data_pos + window, groups[passage_idx])

    # Any two windows of a passage overlap, so its first and last duplicate windows delimit the whole span to remove.
    duplicates = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    is_first = changes(passage_idx[duplicates])
    first = duplicates[is_first]
    last = duplicates[np.roll(is_first, -1)]
    yield doc_ids[passage_idx[first]], doc_pos[first], doc_pos[last] + window, [
        None
    ] * len(first)

    for group in np.unique(groups[is_split]):
        members = np.flatnonzero(groups[passage_idx] == group)
        edges = np.unique(members[[ranks[members].argmin(), ranks[members].argmax()]])
        yield doc_ids[passage_idx[edges]], doc_pos[edges], doc_pos[edges] + window, [
            data[i : i + window] for i in data_pos[edges]
        ]


def _remove_spans(batches: Batches) -> Iterator[tuple]:
    for doc_id, text, spans in iter_rows(batches):
        merged_spans = merge_spans(spans)
        remaining = b"".join(text[gap] for gap in iter_gaps(merged_spans, len(text)))
        yield doc_id, len(text), len(text) - len(remaining), merged_spans, remaining
