"""Vectorized NumPy helpers for processing batches of texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\v\f\r"
# SplitMix64 constants: odd multipliers with well-distributed bits.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_2 = np.uint64(0x94D049BB133111EB)
_PREFIX_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


class TextBlock(NamedTuple):
    rows: pa.RecordBatch
    texts: list[bytes]

    def joined(self, terminator: bytes = b"\n") -> tuple[bytes, np.ndarray]:
        """Return ``(data, offsets)``, where ``data[offsets[i]:offsets[i + 1]]`` is text ``i`` plus ``terminator``."""
        return terminator.join([*self.texts, b""]), np.cumsum(
            [0, *(len(text) + len(terminator) for text in self.texts)]
        )


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[TextBlock]:
    """Split batches with a binary ``text`` column into blocks of about ``block_bytes``. A text is never split."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 1
        )
        start = 0
        while start < batch.num_rows:
            start_offset = end_offsets[start - 1] if start else 0
            stop = max(
                start + 1,
                int(np.searchsorted(end_offsets, start_offset + block_bytes, "right")),
            )
            rows = batch.slice(start, stop - start)
            yield TextBlock(rows, rows["text"].to_pylist())
            start = stop


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def find_word_spans(
    data: bytes, separators: bytes = WHITESPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end offsets of each run of non-separator bytes."""
    return find_true_runs(
        np.frombuffer(
            data.translate(bytes(byte not in separators for byte in range(256))), bool
        )
    )


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given ``counts[i]`` items in group ``i``, return each item's group index and its position within the group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row. The first row is always true."""
    is_changed = np.ones(len(columns[0]), bool)
    is_changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_changed


def uint64_windows(data: bytes, byte_order: str = "<") -> np.ndarray:
    """Return the 8-byte sliding window at each offset as a uint64, zero-padded past the end of the data."""
    return np.ndarray(len(data), f"{byte_order}u8", data + bytes(8), strides=(1,))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * MIX_1
    values ^= values >> np.uint64(27)
    values *= MIX_2
    values ^= values >> np.uint64(31)
    return values


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ``data[start:end]``. Spans must be non-empty."""
    windows = uint64_windows(data)
    lengths = ends - starts
    hashes = mix_hash64(
        (windows[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN
    )
    long_spans = np.flatnonzero(lengths > 8)
    span_ids, chunk_indices = expand_counts((lengths[long_spans] - 1) // 8)
    span_ids = long_spans[span_ids]
    offsets = 8 * chunk_indices + 8
    chunks = (
        windows[starts[span_ids] + offsets]
        & _PREFIX_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    np.add.at(hashes, span_ids, mix_hash64(chunks + offsets.astype(np.uint64) * MIX_1))
    return hashes


def hash_windows(hashes: np.ndarray, width: int, current_width: int = 1) -> np.ndarray:
    """Hash each sliding window of ``width`` units, given hashes that each cover ``current_width`` units."""
    while current_width < width:
        step = min(current_width, width - current_width)
        combined = hashes[:-step] * GOLDEN
        combined ^= combined >> np.uint64(29)
        combined += hashes[step:]
        hashes = combined
        current_width = current_width + step
    return hashes * MIX_2


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        elif start < end:
            merged.append((start, end))
    return merged


def iter_gaps(spans: list[tuple[int, int]], length: int) -> Iterator[slice]:
    """Iterate over the slices of a sequence that are not covered by the sorted, disjoint ``spans``."""
    return map(
        slice, [0, *(end for _, end in spans)], [*(start for start, _ in spans), length]
    )
