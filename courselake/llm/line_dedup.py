"""Deduplication of repeated blocks of lines, such as menus and licence headers, using content-defined chunking."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from hashlib import sha256
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from xxhash import xxh3_64_intdigest

from courselake.llm.arrays import iter_gaps, merge_spans
from courselake.llm.bloom import BloomFilter
from courselake.llm.passages import SPANS_TYPE, with_spans
from courselake.llm.steps import finish
from courselake.llm.tasks import Batches, iter_rows, select_id_and_text, map_rows
from courselake.operators.joins import skew_aware_join

# Half-open line ranges.
Spans = Sequence[tuple[int, int]]
# The start line, end line and comparison key of each segment.
Segments = Iterator[tuple[int, int, bytes]]

# The rolling hash is a polynomial in BASE, modulo a Mersenne prime.
BASE, MODULUS = 1_000_003, 2**61 - 1


def chunk_lines(
    lines: Sequence[bytes],
    mean_lines: int,
    context_lines: int,
    min_lines: int = 1,
    max_lines: int | None = None,
) -> Iterator[tuple[int, int]]:
    """Split a document into content-defined chunks, yielded as half-open line ranges.

    A chunk ends where the rolling hash of the last ``context_lines`` line hashes is divisible by ``mean_lines``. The
    hash depends only on those lines, so boundaries resynchronise quickly after an inserted line.

    A chunk also ends when it reaches ``max_lines`` lines. Either boundary is skipped unless both the chunk and the rest
    of the document have at least ``min_lines`` non-blank lines, so a chunk has fewer only if it is the whole document.
    """
    hashes = [xxh3_64_intdigest(line) for line in lines]
    base_power = pow(BASE, context_lines, MODULUS)
    has_text = [bool(line.strip()) for line in lines]
    start = rolling_hash = n_in_chunk = 0
    n_remaining = sum(has_text)
    for end, (hash_in, hash_out, is_nonblank) in enumerate(
        zip(hashes, [0] * context_lines + hashes, has_text), start=1
    ):
        rolling_hash = (rolling_hash * BASE + hash_in - hash_out * base_power) % MODULUS
        n_in_chunk = n_in_chunk + is_nonblank
        n_remaining = n_remaining - is_nonblank
        is_boundary = rolling_hash % mean_lines == 0 or (
            max_lines is not None and end - start >= max_lines
        )
        if (is_boundary and min(n_in_chunk, n_remaining) >= min_lines) or end == len(
            lines
        ):
            yield start, end
            start, n_in_chunk = end, 0


def remove_repeated_chunks(
    docs: DataFrame,
    mean_lines: int = 3,
    context_lines: int = 2,
    min_lines: int = 2,
    max_lines: int = 12,
) -> DataFrame:
    """Remove duplicate line blocks, returning ``doc_id, n_lines, n_removed, n_chunks_removed, spans, text`` per row.

    Texts are split on line feeds. A block of consecutive lines with at least ``min_lines`` non-blank lines is removed
    if an identical block starts earlier, either in a document with a lower id or in the same document. ``spans`` holds
    the removed half-open line ranges and ``text`` the remaining lines. ``n_chunks_removed`` counts the chunks that were
    fully or partially removed.

    A null or empty text has no lines. Nothing is removed from rows with a null id. Duplicate rows do not count as
    earlier occurrences of each other.

    The first pass compares the chunks from ``chunk_lines``, which handles long duplicates. The second compares the rest
    using a sliding window with a stride of one line. This extends each match in both directions and finds blocks that
    contain no complete chunk, so the removed lines do not depend on the chunk boundaries.
    """
    if min_lines < 1:
        raise ValueError("A block needs at least one line that is not blank.")
    texts = select_id_and_text(docs)
    with_id_df = texts.where("doc_id IS NOT NULL")
    chunker = partial(
        chunk_lines,
        mean_lines=mean_lines,
        context_lines=context_lines,
        min_lines=min_lines,
        max_lines=max_lines,
    )
    dup_chunks_df = finish(
        _find_duplicate_segments(
            with_id_df, partial(_iter_chunks, chunker=chunker, min_lines=min_lines)
        )
    )
    dup_windows_df = _find_duplicate_segments(
        with_id_df, partial(_iter_windows, min_lines=min_lines), settled=dup_chunks_df
    )

    schema = f"doc_id long, n_lines long, n_removed long, n_chunks_removed long, spans {SPANS_TYPE}, text binary"
    cleaned_df = map_rows(
        with_spans(texts, dup_chunks_df.unionByName(dup_windows_df)),
        partial(_remove_spans, chunker=chunker),
        schema,
    )
    return cleaned_df.withColumn("text", col("text").cast("string"))


def _find_duplicate_segments(
    texts: DataFrame, pieces: Callable[..., Segments], settled: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id, start, end`` for each segment that duplicates an earlier one.

    ``pieces`` generates segments from the lines of a text. ``settled`` holds spans already known to be duplicates;
    segments inside them may be omitted from the result.

    Only hashes are shuffled for the full corpus. A second scan keeps the content of segments that pass a Bloom filter
    of the repeated hashes, for exact comparison. Only the first scan passes the ``settled`` spans to ``pieces``, so
    that they do not count towards repeated hashes. The second scan reads the texts directly, without a join.
    """
    hash_fn = partial(_hash_segments, pieces=pieces)
    schema = "doc_id long, start int, end int, hash long, content binary"
    input_df = texts if settled is None else with_spans(texts, settled)
    hashes_df = map_rows(input_df, partial(hash_fn, with_content=False), schema)
    dup_hashes_df = finish(hashes_df.groupBy("hash").count().where("count > 1"))
    candidates_df, _ = BloomFilter.of_keys(
        dup_hashes_df, "hash", dup_hashes_df.count()
    ).split(map_rows(texts, hash_fn, schema))

    segments_df = finish(candidates_df.drop("hash"))
    position = struct("doc_id", "start")
    first_seen_df = finish(
        segments_df.groupBy("content").agg(F.min(position).alias("first"))
    )
    return (
        skew_aware_join(segments_df, first_seen_df, "content")
        .where(position > col("first"))
        .select("doc_id", "start", "end")
    )


def _split_lines(text: bytes) -> list[bytes]:
    return text.split(b"\n") if text else []


def _hash_segments(
    batches: Batches, pieces: Callable[..., Segments], with_content: bool = True
) -> Iterator[tuple]:
    for doc_id, text, *extra_args in iter_rows(batches):
        for start, end, content in pieces(_split_lines(text), *extra_args):
            yield doc_id, start, end, xxh3_64_intdigest(content) - 2**63, (
                content if with_content else None
            )


def _iter_chunks(lines: list[bytes], chunker: Callable, min_lines: int) -> Segments:
    if sum(1 for line in lines if line.strip()) >= min_lines:
        for start, end in chunker(lines):
            yield start, end, b"\n".join(lines[start:end])


def _iter_windows(
    lines: list[bytes], copied_chunks: Spans = (), *, min_lines: int
) -> Segments:
    """Yield each minimal window of ``min_lines`` non-blank lines, and the blank lines on either side of it.

    Windows inside a single duplicate chunk are skipped: they are removed anyway and cannot be a first occurrence.
    """
    chunk_ends = {i: end for start, end in copied_chunks for i in range(start, end)}
    nonblank_idx = [
        -1,
        *(i for i, line in enumerate(lines) if line.strip()),
        len(lines),
    ]
    for before, first, last, after in zip(
        nonblank_idx,
        nonblank_idx[1:],
        nonblank_idx[min_lines:],
        nonblank_idx[min_lines + 1 :],
    ):
        window = b"\n".join(lines[first : last + 1])
        if last >= chunk_ends.get(first, 0):
            yield first, last + 1, window
        if before + 1 < first:
            yield from _iter_adjacent_blank_lines(
                lines, range(first - 1, before, -1), b"<" + window
            )
        if last + 1 < after:
            yield from _iter_adjacent_blank_lines(
                lines, range(last + 1, after), b">" + window
            )


def _iter_adjacent_blank_lines(
    lines: list[bytes], line_indices: range, window: bytes
) -> Segments:
    """Yield the blank lines next to a window, each keyed by the window and all lines from there out to that line.

    The key is a digest because the raw bytes would grow quadratically with the number of blank lines. It is prefixed
    with a line feed, which no window starts with, so it cannot collide with a window's key.
    """
    digest = sha256(window)
    for i in line_indices:
        digest.update(b"\n" + lines[i])
        yield i, i + 1, b"\n" + digest.digest()


def _remove_spans(batches: Batches, chunker: Callable) -> Iterator[tuple]:
    for doc_id, text, spans in iter_rows(batches):
        lines, merged_spans = _split_lines(text), merge_spans(spans)
        kept_lines = list(
            chain.from_iterable(
                lines[gap] for gap in iter_gaps(merged_spans, len(lines))
            )
        )
        removed_indices = {i for span in merged_spans for i in range(*span)}
        n_chunks_removed = (
            sum(
                not removed_indices.isdisjoint(range(*chunk))
                for chunk in chunker(lines)
            )
            if removed_indices
            else 0
        )
        yield doc_id, len(lines), len(lines) - len(
            kept_lines
        ), n_chunks_removed, merged_spans, b"\n".join(kept_lines)
