"""Deduplicate word spans by computing matching statistics against sharded suffix automata.

The corpus is matched against itself. Streaming every document through every shard would take quadratic time, so the
data is sharded by anchor (see ``passages``): all occurrences of a window go to the same shard, and each passage is
matched only against that shard's automaton.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr
from xxhash import xxh3_64_intdigest

from courselake.llm.arrays import iter_gaps, merge_spans
from courselake.llm.automaton import DocPosition, SuffixAutomaton
from courselake.llm.passages import (
    SPANS_TYPE,
    find_candidate_passages,
    with_spans,
    join_passages_with_texts,
    word_units,
)
from courselake.llm.steps import finish
from courselake.llm.tasks import Batches, iter_rows, select_id_and_text, map_rows

PASSAGES_PER_SHARD = 250
MAX_BROADCAST_BYTES = 64 * 2**20
# Estimated size of a serialized automaton per word of the passages in its shard, including duplicate passages.
BYTES_PER_WORD = 16
MAX_CACHE_ENTRIES = 100_000

_ROUTED_SCHEMA = "shard long, doc_id long, start int, end int, words binary"
_MATCHED_SCHEMA = "doc_id long, start int, end int"


def remove_repeated_spans(
    docs: DataFrame, min_words: int = 20, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Remove duplicate word spans, returning ``doc_id, n_words, n_removed, spans, text`` for every row.

    A word is removed if it is part of ``min_words`` consecutive words that also occur earlier, either in a document with
    a lower id or starting earlier in the same document. The first occurrence is kept. ``spans`` are the maximal removed
    ranges, as half-open word offsets, and ``text`` is the remaining words joined by single spaces. Matching is exact.

    Nothing is removed from null or empty texts, texts shorter than ``min_words``, or rows with a null id. Duplicate rows
    with the same id do not count as earlier occurrences of each other.

    Automata are built on the executors and broadcast if their total size fits in ``max_broadcast_bytes``. Otherwise the
    passages are shuffled to the task that builds their shard's automaton. Both strategies give the same result.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1.")
    texts = select_id_and_text(docs)
    candidates = find_candidate_passages(texts, word_units, min_words)
    n_passages, n_words = candidates.agg(count("*"), F.sum(expr("end - start"))).first()
    route_fn = partial(
        _route_to_shards,
        window=min_words,
        n_shards=n_passages // PASSAGES_PER_SHARD + 1,
    )
    passages = map_rows(
        join_passages_with_texts(candidates, texts), route_fn, _ROUTED_SCHEMA
    )

    automata = None
    if (n_words or 0) * BYTES_PER_WORD <= max_broadcast_bytes:
        passages = finish(passages)
        automata = _broadcast_automata(passages, max_broadcast_bytes)
    sorted_passages = (
        _repartition_by_shard(passages)
        if automata is None
        else passages.sortWithinPartitions("shard")
    )
    spans = map_rows(
        sorted_passages,
        partial(_find_duplicate_spans, window=min_words, automata=automata),
        _MATCHED_SCHEMA,
    )
    schema = (
        f"doc_id long, n_words long, n_removed long, spans {SPANS_TYPE}, text binary"
    )
    return map_rows(with_spans(texts, spans), _remove_spans, schema).withColumn(
        "text", col("text").cast("string")
    )


def _repartition_by_shard(passages: DataFrame) -> DataFrame:
    return passages.repartition("shard").sortWithinPartitions(
        "shard", "doc_id", "start"
    )


def _broadcast_automata(passages: DataFrame, max_bytes: int) -> Broadcast | None:
    automata = finish(
        map_rows(
            _repartition_by_shard(passages),
            _build_automata,
            "shard long, automaton binary",
        )
    )
    if (automata.agg(F.sum(F.length("automaton"))).first()[0] or 0) > max_bytes:
        return None
    return passages.sparkSession.sparkContext.broadcast(dict(automata.collect()))


def _route_to_shards(batches: Batches, window: int, n_shards: int) -> Iterator[tuple]:
    """Extract the text of each passage and assign it to a shard.

    To avoid skew, the windows of a hot anchor are distributed across all shards by their own hashes and deduplicated
    within each task. Later occurrences are known duplicates, so they are emitted without their text.
    """
    seen: set[bytes] = set()
    for doc_id, text, passages in iter_rows(batches):
        words = text.split()
        for start, end, anchor, is_hot in passages:
            passage = b" ".join(words[start:end])
            if not is_hot:
                yield anchor % n_shards, doc_id, start, end, passage
            elif passage in seen:
                yield hash((doc_id, start)) % n_shards, doc_id, start, end, None
            else:
                if len(seen) > MAX_CACHE_ENTRIES:
                    seen.clear()
                for offset in range(start, end - window + 1):
                    window_text = b" ".join(words[offset : offset + window])
                    if window_text in seen:
                        yield hash(
                            (doc_id, offset)
                        ) % n_shards, doc_id, offset, offset + window, None
                    else:
                        yield xxh3_64_intdigest(
                            window_text
                        ) % n_shards, doc_id, offset, offset + window, window_text
                    seen.add(window_text)
                seen.add(passage)


def _group_by_shard(batches: Batches) -> Iterator[tuple[int, Iterable[tuple]]]:
    return groupby(iter_rows(batches), itemgetter(0))


def _build_automata(batches: Batches) -> Iterator[tuple]:
    for shard, passages in _group_by_shard(batches):
        automaton, seen = SuffixAutomaton(), {None}
        for _, doc_id, start, _, passage in passages:
            if passage not in seen:
                seen.add(passage)
                automaton.add(passage.split(), doc_id, start)
        yield shard, pickle.dumps(automaton)


def _find_duplicate_spans(
    batches: Batches, window: int, automata: Broadcast | None
) -> Iterator[tuple]:
    """Yield spans of windows with an earlier occurrence. Automata are built incrementally if they were not broadcast."""
    for shard, passages in _group_by_shard(batches):
        automaton = (
            SuffixAutomaton()
            if automata is None
            else pickle.loads(automata.value[shard])
        )
        match_cache: dict[bytes, list[tuple[int, DocPosition]]] = {}
        for _, doc_id, start, end, passage in passages:
            if passage is None:
                yield doc_id, start, end
                continue
            if passage not in match_cache:
                words = passage.split()
                if automata is None:
                    automaton.add(words, doc_id, start)
                statistics = enumerate(automaton.matching_statistics(words, window))
                match_cache[passage] = [
                    (i, first_end)
                    for i, (length, first_end) in statistics
                    if length == window
                ]
            ends = [
                start + i + 1
                for i, first_end in match_cache[passage]
                if first_end < (doc_id, start + i)
            ]
            # A passage contains at most `window` windows, so they all overlap and merge into a single span.
            if ends:
                yield doc_id, ends[0] - window, ends[-1]


def _remove_spans(batches: Batches) -> Iterator[tuple]:
    for doc_id, text, spans in iter_rows(batches):
        words, merged_spans = text.split(), merge_spans(spans)
        kept_words = (
            list(
                chain.from_iterable(
                    words[gap] for gap in iter_gaps(merged_spans, len(words))
                )
            )
            if merged_spans
            else words
        )
        yield doc_id, len(words), len(words) - len(kept_words), merged_spans, b" ".join(
            kept_words
        )
