"""Plan how to pack token chunks into fixed-size windows using only a histogram of chunk lengths.

Implements Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). Runtime and plan size depend
on the window size, not on the number of chunks.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Maximum number of length buckets in the least-squares problem. Lengths are rounded up to the bucket boundary.
LENGTH_CLASSES = 256

# The chunk lengths in a window, and the number of windows that use that layout.
Pack = tuple[tuple[int, ...], int]


class Placement(NamedTuple):
    """Assigns chunks of one length, starting at ``first_rank``, to ``position``, ``position + stride``, ...

    Positions are token offsets into the concatenation of all windows.
    """

    length: int
    first_rank: int
    n_pieces: int
    position: int
    stride: int


def plan_packing(histogram: np.ndarray, max_padding: int) -> list[Placement]:
    """Pack ``histogram[n]`` chunks of each length ``n`` into windows of ``len(histogram) - 1`` tokens.

    Packs that need more than ``max_padding`` padding tokens are discarded. Their chunks are concatenated after the
    packed windows, to be split at window boundaries.
    """
    window = len(histogram) - 1
    remaining = histogram.copy()
    packs = list(_solve_exact_packs(remaining))
    placements = []
    ranks = Counter()
    unpacked = Counter()
    position = 0
    for lengths, repeats in _pack_best_fit(packs, remaining):
        if window - sum(lengths) > max_padding:
            unpacked.update(
                {length: n * repeats for length, n in Counter(lengths).items()}
            )
            continue
        for slot, length in enumerate(lengths):
            placements.append(
                Placement(
                    length,
                    ranks[length],
                    repeats,
                    position + sum(lengths[:slot]),
                    window,
                )
            )
            ranks[length] += repeats
        position += repeats * window
    for length, n_chunks in sorted(unpacked.items(), reverse=True):
        placements.append(Placement(length, ranks[length], n_chunks, position, length))
        position += n_chunks * length
    return placements


def enumerate_exact_packs(size: int) -> list[tuple[int, ...]]:
    """Return all integer partitions of ``size`` into at most three parts, each in descending order."""
    triples = (
        (size - a - b, b, a)
        for a in range(size // 3 + 1)
        for b in range(a, (size - a) // 2 + 1)
    )
    return [tuple(filter(None, triple)) for triple in triples]


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Minimize ``||matrix @ x - target||`` subject to ``x >= 0`` using the Lawson-Hanson active-set method.

    The solution has no more positive entries than the matrix has rows, so rounding it introduces little error.
    """
    x, support = np.zeros(0), np.zeros(0, int)
    tolerance = 1e-9 * max(np.abs(target).max(), 1.0)
    for _ in range(10 * len(target)):
        neg_gradient = (target - matrix[:, support] @ x) @ matrix
        neg_gradient[support] = 0
        if neg_gradient.max() <= tolerance:
            break
        x = np.append(x, 0.0)
        support = np.append(support, neg_gradient.argmax())
        while True:
            columns = matrix[:, support]
            optimum = np.linalg.solve(
                columns.T @ columns + 1e-12 * np.eye(len(support)), columns.T @ target
            )
            if (optimum > 0).all():
                x = optimum
                break
            # Step towards the unconstrained optimum until an entry reaches zero, then drop it from the support.
            steps = np.divide(
                x,
                np.maximum(x - optimum, 1e-300),
                out=np.full_like(x, np.inf),
                where=optimum <= 0,
            )
            x = np.delete(x + steps.min() * (optimum - x), steps.argmin())
            support = np.delete(support, steps.argmin())
    return np.bincount(support, x, matrix.shape[1])


def _solve_exact_packs(remaining: np.ndarray) -> Iterator[Pack]:
    """Solve for each exact pack's repeat count, round it, and subtract the chunks used from ``remaining`` in place."""
    window = len(remaining) - 1
    bucket_width = -(-window // LENGTH_CLASSES)
    n_buckets = window // bucket_width
    layouts = enumerate_exact_packs(n_buckets)
    matrix = np.array(
        [np.bincount(layout, minlength=n_buckets + 1)[1:] for layout in layouts], float
    ).T
    available = remaining[1 : n_buckets * bucket_width + 1].reshape(
        n_buckets, bucket_width
    )
    repeats = np.rint(
        non_negative_least_squares(matrix, available.sum(axis=1).astype(float))
    ).astype(np.int64)
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        layout = layouts[index]
        n_windows = min(
            repeats[index],
            *(available[size - 1].sum() // n for size, n in Counter(layout).items()),
        )
        packs: list[Pack] = [((), int(n_windows))]
        for size in layout:
            max_length = size * bucket_width
            packs = [
                ((*lengths, length), n)
                for lengths, total in packs
                for length, n in _take_chunks(remaining, max_length, total)
            ]
        yield from packs


def _take_chunks(
    remaining: np.ndarray, max_length: int, n_needed: int
) -> Iterator[tuple[int, int]]:
    while n_needed:
        if n_taken := min(n_needed, int(remaining[max_length])):
            remaining[max_length] -= n_taken
            n_needed -= n_taken
            yield max_length, n_taken
        max_length -= 1


def _pack_best_fit(packs: list[Pack], remaining: np.ndarray) -> list[Pack]:
    """Pack the remaining chunks by best-fit decreasing: longest first, each into the fullest window it fits in."""
    window = len(remaining) - 1
    packs_by_capacity: dict[int, list[Pack]] = defaultdict(list)
    for pack in [*packs, ((), int(remaining.sum()))]:
        packs_by_capacity[window - sum(pack[0])].append(pack)
    for length in np.flatnonzero(remaining)[::-1].tolist():
        n_chunks, capacity = int(remaining[length]), length
        while n_chunks:
            while not packs_by_capacity.get(capacity):
                capacity += 1
            lengths, repeats = packs_by_capacity[capacity].pop()
            per_window = min(capacity // length, n_chunks)
            n_filled = min(repeats, n_chunks // per_window)
            if n_filled < repeats:
                packs_by_capacity[capacity].append((lengths, repeats - n_filled))
            packs_by_capacity[capacity - per_window * length].append(
                (lengths + (length,) * per_window, n_filled)
            )
            n_chunks -= per_window * n_filled
    return [
        pack
        for capacity in sorted(packs_by_capacity)
        for pack in packs_by_capacity[capacity]
        if pack[0]
    ]
