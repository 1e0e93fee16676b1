"""Shingling, MinHash signatures and LSH banding.

A single hash function fills all bins of a signature (Li, Owen and Zhang, "One Permutation Hashing", 2012). An empty bin
copies the first non-empty bin in its own fixed random probe sequence (Shrivastava, "Optimal Densification for Fast and
Accurate Minwise Hashing", 2017). Two sets then match in any bin with probability equal to their Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

from courselake.llm.arrays import (
    GOLDEN,
    TextBlock,
    hash_spans,
    hash_windows,
    mix_hash64,
    find_word_spans,
)

MAX_ROWS_PER_BAND = 16


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the set of ``width``-word shingles, with ASCII letters lowercased.

    A text with fewer words forms a single shingle, and a text without words has none.
    """
    words = text.lower().split()
    return set(zip(*(words[shift:] for shift in range(min(width, len(words))))))


def hash_shingles(block: TextBlock, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's ``shingle_set``."""
    data, bounds = block.joined()
    starts, ends = find_word_spans(data)
    word_hashes = hash_spans(data.lower(), starts, ends)
    shingle_hashes = mix_hash64(hash_windows(word_hashes, width))
    word_offsets = np.searchsorted(starts, bounds).tolist()
    for start, end in zip(word_offsets, word_offsets[1:]):
        if end - start < width:
            yield mix_hash64(
                hash_windows(word_hashes[start:end], end - start)
                + np.uint64(end - start)
            )
        else:
            doc_hashes = np.sort(shingle_hashes[start : end - width + 1])
            yield doc_hashes[np.append(True, doc_hashes[1:] != doc_hashes[:-1])]


def compute_signature(hashes: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the minimum hash in each of ``n_bins`` equal ranges, densified. ``hashes`` must be sorted and non-empty."""
    lower_bounds, probe_order = _build_bin_tables(n_bins)
    min_indices = np.searchsorted(hashes, lower_bounds)
    is_filled = min_indices < np.append(min_indices[1:], len(hashes))
    if len(empty_bins := np.flatnonzero(~is_filled)):
        # In the worst case, probing visits every empty bin before it finds a non-empty one.
        first_hits = is_filled.take(
            probe_order[empty_bins, : len(empty_bins) + 1]
        ).argmax(axis=1)
        min_indices[empty_bins] = min_indices[probe_order[empty_bins, first_hits]]
    return hashes[min_indices]


def hash_bands(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one hash per LSH band for each signature. A band consists of every ``n_bands``-th bin."""
    salted = mix_hash64(
        signatures + np.arange(signatures.shape[1], dtype=np.uint64) * GOLDEN
    )
    return salted.reshape(len(signatures), -1, n_bands).sum(axis=1).view(np.int64)


def choose_rows_per_band(threshold: float, n_bands: int, miss_rate: float) -> int:
    """Return the largest band size whose false negative rate at ``threshold`` is at most ``miss_rate``, or 1 if none."""
    band_sizes = range(1, MAX_ROWS_PER_BAND + 1)
    return max(
        (rows for rows in band_sizes if (1 - threshold**rows) ** n_bands <= miss_rate),
        default=1,
    )


@cache
def _build_bin_tables(n_bins: int) -> tuple[np.ndarray, np.ndarray]:
    lower_bounds = np.array([2**64 * i // n_bins for i in range(n_bins)], np.uint64)
    random_keys = mix_hash64(
        np.arange(1, n_bins**2 + 1, dtype=np.uint64) * GOLDEN
    ).reshape(n_bins, n_bins)
    return lower_bounds, np.argsort(random_keys, axis=1)
