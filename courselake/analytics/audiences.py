"""Relationships between courses, based on shared students."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from courselake.operators.frames import select_with_join_key
from courselake.operators.graphs import page_rank
from courselake.operators.joins import skew_aware_join
from courselake.operators.overlap import SetOverlaps
from courselake.plans.measures import is_paying
from courselake.plans.paths import build_learning_paths
from courselake.sources.scratch import materialize
from courselake.sources.tables import TableSource, open_tables


def _build_audience_overlaps(enrollments: DataFrame) -> SetOverlaps:
    return SetOverlaps(enrollments.selectExpr("curso_id AS item", "aluno_id AS member"))


def courses_taken_together(
    spark: SparkSession, source: TableSource, *, k: int = 5
) -> DataFrame:
    """Return the top ``k`` related courses for each course, ranked by number of shared paying students.

    ``lift`` is the ratio of the observed overlap to the overlap expected by chance.
    """
    overlaps = _build_audience_overlaps(
        open_tables(spark, source).matriculas.where(is_paying())
    )
    n_students = overlaps.memberships.agg(count_distinct("member")).scalar()
    return overlaps.top_partners(k).select(
        col("item").alias("curso_id"),
        "position",
        col("other_item").alias("other_curso_id"),
        "n_shared",
        (
            expr("double(n_shared)") * n_students / expr("double(size) * other_size")
        ).alias("lift"),
    )


def similar_course_audiences(
    spark: SparkSession,
    source: TableSource,
    *,
    min_similarity: Decimal = Decimal("0.2"),
) -> DataFrame:
    """Find course pairs with similar audiences, as candidates for bundling.

    Uses the Jaccard similarity of the two courses' student sets. There are no false negatives.
    """
    pairs = _build_audience_overlaps(
        open_tables(spark, source).matriculas
    ).similar_pairs(min_similarity)
    return pairs.toDF("curso_a", "curso_b", "similarity")


def course_flow_rank(
    spark: SparkSession,
    source: TableSource,
    *,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute each course's PageRank over the transitions between students' consecutive enrollments."""
    tables = open_tables(spark, source)
    nodes = select_with_join_key(tables.cursos, "node")
    transitions = (
        build_learning_paths(tables.matriculas, tables.cursos)
        .selectExpr("curso_id AS node", "next_curso_id AS target")
        .dropna()
    )
    transitions = materialize(
        transitions.groupBy("node", "target").agg(count("*").alias("n"))
    )

    out_degrees = transitions.groupBy("node").agg(F.sum("n").alias("moves_out"))
    in_degrees = transitions.groupBy(col("target").alias("node")).agg(
        F.sum("n").alias("moves_in")
    )
    edges = materialize(
        skew_aware_join(transitions, out_degrees, "node").selectExpr(
            "node", "target", "n / moves_out AS share"
        )
    )
    return (
        page_rank(nodes, edges, iterations, damping)
        .join(in_degrees, "node", "left")
        .join(out_degrees, "node", "left")
        .fillna(0, ["moves_in", "moves_out"])
        .select(col("node").alias("curso_id"), "moves_in", "moves_out", "score")
    )
