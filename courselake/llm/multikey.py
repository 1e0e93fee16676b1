"""Multikey quicksort (Bentley and Sedgewick, "Fast Algorithms for Sorting and Searching Strings", 1997)."""

from __future__ import annotations

import numpy as np

from courselake.llm.arrays import uint64_windows

_PREFIX_MASKS = np.array([2**64 - 2 ** (64 - 8 * n) for n in range(9)], np.uint64)


def rank_strings(
    data: bytes, starts: np.ndarray, ends: np.ndarray, groups: np.ndarray
) -> np.ndarray:
    """Return the zero-based rank of each string ``data[start:end]``, ordered by group and then by content.

    The rank counts strictly smaller strings, so equal strings in a group tie. ``groups`` must be small non-negative
    integers, and all strings in a group must have the same length. Strings are not copied.

    Each round does a three-way split of every unsorted partition around a pivot, comparing the next eight bytes. Only
    the equal partition advances to the following bytes. All partitions in a round are split at once, and each is
    identified by its lowest rank.
    """
    n = len(starts)
    keys_by_offset = uint64_windows(data, ">").astype(np.uint64)
    group_sizes = np.bincount(groups)
    result = (np.cumsum(group_sizes) - group_sizes)[groups]
    # The pivot is a partition's last element, so shuffling within each group randomises the pivots.
    indices = np.argsort(groups + np.random.default_rng(0).random(n))
    rank, size, pos, end = (
        result[indices],
        group_sizes[groups[indices]],
        starts[indices],
        ends[indices],
    )
    pivots = np.empty(n, np.uint64)
    while len(indices):
        is_active = (size > 1) & (pos < end)
        if not is_active.all():
            result[indices] = rank
            active = np.flatnonzero(is_active)
            indices, rank, size, pos, end = (
                indices[active],
                rank[active],
                size[active],
                pos[active],
                end[active],
            )
        keys = keys_by_offset[pos] & _PREFIX_MASKS[np.minimum(end - pos, 8)]
        pivots[rank] = keys
        pivot = pivots[rank]
        is_less, is_equal = keys < pivot, keys == pivot
        pos = pos + 8 * is_equal
        if not is_equal.all():
            n_less, n_equal = (
                np.bincount(rank[mask], minlength=n)[rank]
                for mask in (is_less, is_equal)
            )
            rank_offset = np.where(is_equal, n_less, n_less + n_equal) * ~is_less
            size = np.where(
                is_less, n_less, np.where(is_equal, n_equal, size - rank_offset)
            )
            rank = rank + rank_offset
    return result
