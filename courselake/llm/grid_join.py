"""The epsilon grid order join of two sorted runs of unit vectors (Böhm et al., "Epsilon Grid Order", 2001)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

LEAF_ROWS = 256
# Prevents rounding errors in the projections from pruning a pair that lies exactly on the threshold.
DISTANCE_TOLERANCE = 1e-7


class SortedVectors(NamedTuple):
    """Unit vectors in grid order, with their coordinates on the leading principal axes."""

    vectors: np.ndarray
    coordinates: np.ndarray


def cosine_to_distance(threshold: float) -> float:
    """Convert a cosine similarity threshold to the maximum Euclidean distance between unit vectors, plus tolerance."""
    return math.sqrt(2 - 2 * threshold) + DISTANCE_TOLERANCE


def find_candidate_intervals(
    left: SortedVectors, right: SortedVectors, max_distance: float
) -> Iterator[tuple[slice, slice]]:
    """Recursively bisect both inputs into leaf intervals, pruning pairs whose bounding boxes are too far apart.

    In a self-join, each pair of intervals is yielded only once.
    """

    def split_interval(rows: slice) -> list[slice]:
        middle = (rows.start + rows.stop) // 2
        return (
            [rows]
            if rows.stop - rows.start <= LEAF_ROWS
            else [slice(rows.start, middle), slice(middle, rows.stop)]
        )

    def search(a: slice, b: slice) -> Iterator[tuple[slice, slice]]:
        a_coords = left.coordinates[a]
        b_coords = right.coordinates[b]
        gaps = np.maximum(
            np.maximum(
                a_coords.min(axis=0) - b_coords.max(axis=0),
                b_coords.min(axis=0) - a_coords.max(axis=0),
            ),
            0,
        )
        if gaps @ gaps > max_distance**2:
            return
        if max(len(a_coords), len(b_coords)) <= LEAF_ROWS:
            yield a, b
            return
        for a_half in split_interval(a):
            for b_half in split_interval(b):
                if left is not right or a_half.start <= b_half.start:
                    yield from search(a_half, b_half)

    return search(slice(0, len(left.vectors)), slice(0, len(right.vectors)))


def find_similar_pairs(
    left: SortedVectors, right: SortedVectors, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of pairs with cosine similarity of at least ``threshold``, one pair of leaves at a time."""
    for a, b in find_candidate_intervals(left, right, cosine_to_distance(threshold)):
        is_similar = left.vectors[a] @ right.vectors[b].T >= threshold
        rows, columns = np.nonzero(
            np.triu(is_similar, 1) if left is right and a == b else is_similar
        )
        if len(rows):
            yield rows + a.start, columns + b.start


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the union-find sets of ``a[i]`` and ``b[i]`` in place. ``roots`` maps each item to its set's lowest member."""
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
