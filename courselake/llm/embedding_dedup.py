"""Exact near-duplicate detection for embeddings, using an epsilon grid order join.

Vectors are sorted by their grid cell on the leading principal axes and split into blocks. Intervals of blocks are
joined top-down, and a pair of intervals is pruned as soon as their bounding boxes are too far apart. Each remaining
pair of blocks is a bounded unit of work, within which ``grid_join`` continues the recursion.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    exists,
    expr,
    forall,
    lit,
    shiftright,
    size,
    struct,
    xxhash64,
)

from courselake.llm.arrays import expand_counts
from courselake.llm.grid_join import (
    SortedVectors,
    cosine_to_distance,
    find_similar_pairs,
    union_sets,
)
from courselake.llm.steps import finish
from courselake.llm.tasks import Batches, iter_rows, map_columns, map_rows
from courselake.operators.graphs import connected_components
from courselake.operators.joins import skew_aware_join
from courselake.operators.numbering import number_in_file_order

# Fit PCA on at most this many leading dimensions to bound the covariance matrix. Cosine similarity uses all dimensions.
MAX_FITTED_COMPONENTS = 1_024
SPLIT_BITS = 4

_BLOCK_SCHEMA = "scope string, ids binary, copies binary, vectors binary, coordinates binary, low array<double>, high array<double>"


def find_embedding_duplicate_groups(
    embeddings: DataFrame,
    threshold: float = 0.93,
    within: str | None = None,
    n_axes: int = 8,
    block_rows: int = 2_048,
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each input row of ``vec_id, embedding``.

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold``; no link is missed.
    If ``within`` is set, only rows with the same non-null value in that column are compared. ``component_id`` is the
    lowest id in the connected component, and that vector is ``kept``.

    A vector has no links if it is null, empty or zero, has a null or non-finite element, or has a null id. Vectors
    of different lengths are not compared. Duplicate rows count as one vector and get the same result.

    Identical vectors are deduplicated before the join, and each pair of blocks returns only counts and a spanning
    forest, so a large group of duplicates is never expanded into pairs. Pruning efficiency depends on how much
    variance the leading axes explain.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must lie between -1 and 1.")
    vector = col("embedding")
    group_key = col(within).cast("string") if within else lit("")
    is_valid = forall(vector, lambda x: F.abs(x) < float("inf")) & exists(
        vector, lambda x: x != 0
    )
    scope = concat(size(vector).cast("string"), lit(":"), group_key)
    digest = struct(
        *(xxhash64(lit(half), scope, vector).alias(half) for half in ("high", "low"))
    )
    valid_df = embeddings.where(
        is_valid & col("vec_id").isNotNull() & group_key.isNotNull()
    ).select(
        col("vec_id").cast("long").alias("node"),
        scope.alias("scope"),
        vector.alias("vector"),
        digest.alias("digest"),
    )

    node_digests = finish(valid_df.groupBy("node").agg(F.min("digest").alias("digest")))
    canonical_nodes = finish(
        node_digests.groupBy("digest").agg(
            F.min("node").alias("node"), count("*").alias("copies")
        )
    )
    distinct_df = finish(
        valid_df.join(canonical_nodes, ["node", "digest"])
        .dropDuplicates(["node", "digest"])
        .drop("digest")
    )
    blocks = _build_grid_blocks(
        distinct_df,
        _compute_principal_axes(distinct_df, n_axes),
        cosine_to_distance(threshold),
        block_rows,
    )
    pairs = _find_candidate_block_pairs(blocks, n_axes, cosine_to_distance(threshold))
    for side in ("a", "b"):
        payload = struct("ids", "copies", "vectors", "coordinates").alias(
            f"{side}_rows"
        )
        pairs = pairs.join(blocks.select(col("block").alias(side), payload), side)
    compare_blocks = partial(_join_blocks, threshold=threshold)
    matches = finish(
        map_columns(
            pairs.select("a", "b", "a_rows", "b_rows"),
            compare_blocks,
            "node long, n long, root long",
        )
    )

    roots = connected_components(matches.selectExpr("node AS a", "root AS b"))
    degrees = matches.groupBy("node").agg(F.sum("n").alias("n"))
    node_stats = canonical_nodes.join(degrees, "node", "left").join(
        roots, "node", "left"
    )
    by_digest = node_stats.selectExpr(
        "digest", "copies - 1 + nvl(n, 0) AS n", "nvl(root, node) AS root"
    )
    by_id = skew_aware_join(node_digests, finish(by_digest), "digest").selectExpr(
        "node AS vec_id", "n", "root"
    )
    return (
        embeddings.select(col("vec_id").cast("long"))
        .join(by_id, "vec_id", "left")
        .selectExpr(
            "vec_id", "nvl(n, 0) AS n_links", "nvl(root, vec_id) AS component_id"
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
    )


def _normalize_vectors(
    column: pa.ListArray, width: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the L2-normalized vectors and a zero-padded matrix of their first ``width`` dimensions."""
    sizes = column.value_lengths().to_numpy()
    values = column.flatten().to_numpy().astype(float)
    (rows, positions), starts = expand_counts(sizes), np.cumsum(sizes) - sizes
    values = values / np.maximum.reduceat(np.abs(values), starts)[rows]
    values /= np.sqrt(np.add.reduceat(values**2, starts))[rows]
    matrix = np.zeros((len(sizes), width))
    in_bounds = positions < width
    matrix[rows[in_bounds], positions[in_bounds]] = values[in_bounds]
    return np.split(values, starts[1:]), matrix


def _compute_principal_axes(vectors: DataFrame, n_axes: int) -> np.ndarray:
    """Return the top principal axes as matrix columns, computed from moments summed over all vectors."""
    width = min(
        vectors.agg(F.max(size("vector"))).first()[0] or 1, MAX_FITTED_COMPONENTS
    )

    def sum_moments(batches: Batches) -> Iterator[tuple]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            augmented = np.column_stack(
                [_normalize_vectors(batch["vector"], width)[1], np.ones(batch.num_rows)]
            )
            total += augmented.T @ augmented
        yield np.arange(total.size), total.ravel()

    sums = (
        map_columns(vectors.select("vector"), sum_moments, "cell int, value double")
        .groupBy("cell")
        .sum("value")
    )
    cells, values = (column.to_numpy() for column in sums.toArrow().columns)
    moments = np.bincount(cells, values, (width + 1) ** 2).reshape(width + 1, width + 1)
    scatter = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1]) / max(
        moments[-1, -1], 1
    )
    axes = np.linalg.eigh(scatter)[1][:, ::-1][:, :n_axes]
    return np.pad(axes, [(0, 0), (0, n_axes - axes.shape[1])])


def _build_grid_blocks(
    vectors: DataFrame, axes: np.ndarray, cell_width: float, block_rows: int
) -> DataFrame:
    """Sort the vectors in grid order and pack them into one row per ``block``, numbered in that order."""

    def project(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            unit_vectors, matrix = _normalize_vectors(batch["vector"], len(axes))
            points = matrix @ axes
            packed = (
                [row.tobytes() for row in rows] for rows in (unit_vectors, points)
            )
            yield batch["scope"], batch["node"], batch["copies"], *packed, list(
                points // cell_width
            ), points[:, 0]

    def pack_blocks(batches: Batches) -> Iterator[tuple]:
        for scope, rows in groupby(iter_rows(batches), itemgetter(0)):
            while block := list(islice(rows, block_rows)):
                _, ids, copies, unit_vectors, points = zip(*block)
                coords = np.frombuffer(b"".join(points)).reshape(len(block), -1)
                packed = (
                    np.array(ids).tobytes(),
                    np.array(copies).tobytes(),
                    b"".join(unit_vectors),
                    coords.tobytes(),
                )
                yield scope, *packed, coords.min(axis=0), coords.max(axis=0)

    schema = "scope string, node long, copies long, unit binary, point binary, cell array<double>, leading double"
    sorted_df = finish(map_columns(vectors, project, schema)).orderBy(
        "scope", "cell", "leading", "node"
    )
    return number_in_file_order(
        finish(map_rows(sorted_df.drop("cell", "leading"), pack_blocks, _BLOCK_SCHEMA)),
        "block",
        after=-1,
    )


def _find_candidate_block_pairs(
    blocks: DataFrame, n_axes: int, max_distance: float
) -> DataFrame:
    """Return the block pairs ``a <= b`` that may contain a link. Each level splits the intervals not yet pruned."""
    boxes = finish(blocks.select("scope", "block", "low", "high"))
    total_bits = -(-boxes.count().bit_length() // SPLIT_BITS) * SPLIT_BITS
    low = array(*(F.min(col("low")[axis]) for axis in range(n_axes)))
    high = array(*(F.max(col("high")[axis]) for axis in range(n_axes)))
    gaps = [
        expr(f"greatest(a_low[{i}] - b_high[{i}], b_low[{i}] - a_high[{i}], 0)")
        for i in range(n_axes)
    ]

    pairs = boxes.selectExpr("scope", "0L AS a", "0L AS b").distinct()
    for shift in range(total_bits - SPLIT_BITS, -1, -SPLIT_BITS):
        intervals = boxes.groupBy(
            "scope", shiftright("block", shift + SPLIT_BITS), shiftright("block", shift)
        )
        for side in ("a", "b"):
            bounds = intervals.agg(low, high).toDF(
                "scope", side, f"{side}_part", f"{side}_low", f"{side}_high"
            )
            pairs = pairs.join(bounds, ["scope", side])
        is_candidate = (col("a_part") <= col("b_part")) & (
            sum(gap * gap for gap in gaps) <= max_distance**2
        )
        pairs = finish(
            pairs.where(is_candidate).selectExpr("scope", "a_part AS a", "b_part AS b")
        )
    return pairs.drop("scope")


def _join_blocks(batches: Batches, threshold: float) -> Iterator[tuple]:
    """Yield the id, link count and local component root of each linked vector in each pair of blocks."""
    for a, b, *sides in iter_rows(batches):
        sides = sides[:1] if a == b else sides
        ids, copies = (
            np.frombuffer(b"".join(side[i] for side in sides), np.int64) for i in (0, 1)
        )
        blocks = [
            SortedVectors(
                *(
                    np.frombuffer(buffer).reshape(len(side[0]) // 8, -1)
                    for buffer in side[2:]
                )
            )
            for side in sides
        ]
        n_links = np.zeros(len(ids), np.int64)
        roots = np.arange(len(ids))
        for left_rows, right_rows in find_similar_pairs(
            blocks[0], blocks[-1], threshold
        ):
            right_rows += len(ids) - len(blocks[-1].vectors)
            np.add.at(n_links, left_rows, copies[right_rows])
            np.add.at(n_links, right_rows, copies[left_rows])
            union_sets(roots, left_rows, right_rows)
        yield ids[n_links > 0], n_links[n_links > 0], ids[roots[n_links > 0]]
