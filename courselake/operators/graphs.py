"""Iterative graph algorithms built from joins and aggregations. No step collects a node's full adjacency list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    when,
)

from courselake.operators.frames import union_all
from courselake.operators.joins import HotKeys, skew_aware_join
from courselake.sources.scratch import materialize

STEPS_PER_CHECKPOINT = 5


def connected_components(undirected_edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, return ``(node, root)``, where ``root`` is the minimum node of the component.

    Roots, and therefore isolated nodes, have no row of their own. This is the alternating large-star and small-star
    algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each iteration roughly halves
    the length of a path, and the number of edges never grows.
    """
    oriented_edges = undirected_edges.where("a <> b").select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges = materialize(oriented_edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour, if it has a smaller one."""
    joined = skew_aware_join(
        edges,
        _find_min_neighbours(edges).withColumnRenamed("node", "root"),
        "root",
        "left",
    )
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to the node's minimum neighbour."""
    source = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = skew_aware_join(edges, _find_min_neighbours(edges), "node")
    return joined.select(source.alias("node"), col("lowest").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (end, points)")
    degrees = endpoints.groupBy("end").agg(
        bool_or("points").alias("points"), count("*").alias("degree")
    )
    return degrees.where("points AND degree > 1").isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return weighted PageRank ``(node, score)`` after a fixed number of iterations from a uniform distribution.

    ``nodes`` has the column ``node``. ``edges`` is ``(node, target, share)``, where a node's shares sum to 1. A
    dangling node (one with no outgoing edges) distributes its score uniformly to all nodes.

    Each iteration adds the same mass to every node: the teleport term plus the mass from dangling nodes. Computing it
    would need a global aggregation per iteration. Since the scores are linear in those terms, this instead propagates
    one unit of mass per node along the edges for 0, 1, 2, ... steps, and weights the steps once at the end.
    """
    hot_nodes = HotKeys(edges, "node")
    node_mass = nodes.select("node", lit(1.0).alias("amount"))
    checkpoints = [node_mass.withColumn("step", lit(0))]
    pending_steps = []
    for step in range(1, iterations + 1):
        contributions = skew_aware_join(
            edges, node_mass, "node", hot=hot_nodes
        ).groupBy(col("target").alias("node"))
        node_mass = contributions.agg(
            (F.sum(expr("amount * share")) * damping).alias("amount")
        )
        pending_steps.append(node_mass.withColumn("step", lit(step)))
        if len(pending_steps) == STEPS_PER_CHECKPOINT or step == iterations:
            checkpoints.append(materialize(union_all(pending_steps)))
            node_mass = checkpoints[-1].where(col("step") == step).drop("step")
            pending_steps = []
    all_steps = union_all(checkpoints)

    mass_by_step = dict(all_steps.groupBy("step").sum("amount").take(iterations + 1))
    # weights[k] is the mass added to every node k iterations ago. Each new weight brings the total score back to 1.
    weights: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            weight * mass_by_step.get(k, 0.0)
            for k, weight in enumerate(weights, start=1)
        )
        weights.insert(0, (1 - propagated_mass) / mass_by_step.get(0, 1.0))
    return all_steps.groupBy("node").agg(
        F.sum(col("amount") * lit(weights)[col("step")]).alias("score")
    )
