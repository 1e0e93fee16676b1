"""Next-course recommendations for each student."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, isnull, lit, struct, when

from courselake.operators.frames import top_k_per_key, union_all
from courselake.operators.joins import skew_aware_join
from courselake.operators.ordered import OrderedWindow, id_range_chunk
from courselake.plans.paths import build_learning_paths
from courselake.sources.scratch import materialize
from courselake.sources.tables import TableSource, open_tables

AFTER_COURSE, AFTER_CATEGORY, ANYONE = range(3)
# Pseudo-count added to each score's denominator, so that contexts with few observations do not score too high.
SHRINKAGE = 5
# Global popularity has a low weight, so it only backfills the slots that the other two contexts leave open.
POPULARITY_WEIGHT = 0.001
RANKS_PER_BLOCK = 1024


def recommend_courses(
    spark: SparkSession,
    source: TableSource,
    *,
    k: int = 5,
    before: date = date(2024, 5, 1),
) -> DataFrame:
    """Recommend ``k`` untaken courses to every student, based on the enrollments that began before a cutoff date.

    A course's score is the highest of three rates: how often it followed the student's latest course, how often it
    followed that course's category, and its down-weighted global popularity. A student with n courses can have taken at
    most n entries of each ranking, so its first n + k ranks are enough to find the exact top k.
    """
    tables = open_tables(spark, source)
    paths = materialize(
        build_learning_paths(
            tables.matriculas.where(col("data_matricula") < before), tables.cursos
        )
    )
    candidates = skew_aware_join(
        _get_candidate_ranks(paths, k),
        _rank_courses_by_context(paths),
        ["kind", "context", "place"],
    )
    untaken = (
        union_all(
            [
                candidates,
                paths.select("aluno_id", "curso_id", lit(True).alias("is_taken")),
            ]
        )
        .groupBy("aluno_id", "curso_id")
        .agg(F.max("score").alias("score"), F.max("is_taken").alias("is_taken"))
        .where("is_taken IS NULL")
    )
    top_courses = top_k_per_key(untaken, "aluno_id", [desc("score"), "curso_id"], k)
    return top_courses.select("aluno_id", "position", "curso_id", "score")


def _explode_contexts() -> Column:
    """Expand an enrollment into three ``(kind, context)`` rows: course, category and global."""
    pairs = f"{AFTER_COURSE}, curso_id, {AFTER_CATEGORY}, categoria_id, {ANYONE}, 0L"
    return expr(f"stack(3, {pairs}) AS (kind, context)")


def _rank_courses_by_context(paths: DataFrame) -> DataFrame:
    """Return ``(kind, context, place, curso_id, score)``: the courses observed in each context, ranked by score."""
    is_popularity = col("kind") == ANYONE
    observed_course = (
        when(is_popularity, col("curso_id"))
        .otherwise(col("next_curso_id"))
        .alias("curso_id")
    )
    observations = (
        paths.select("*", _explode_contexts())
        .select(struct("kind", "context").alias("list"), observed_course)
        .dropna()
    )
    counts = materialize(observations.groupBy("list", "curso_id").count())

    negated_count = -col("count")
    window = OrderedWindow.suited_to(
        counts,
        "list",
        [negated_count, "curso_id"],
        struct(negated_count, id_range_chunk("curso_id")),
    )
    totals = counts.groupBy("list").agg(F.sum("count").alias("total"))
    ranked = window.running(
        skew_aware_join(counts, totals, "list"), place=(F.sum, lit(1))
    ).select("list.*", "*")
    score = (
        when(is_popularity, POPULARITY_WEIGHT).otherwise(1)
        * col("count")
        / (col("total") + SHRINKAGE)
    )
    return ranked.select("kind", "context", "place", "curso_id", score.alias("score"))


def _get_candidate_ranks(paths: DataFrame, k: int) -> DataFrame:
    """Return ``(aluno_id, kind, context, place)``. Ranks are exploded in blocks to bound the array size per student."""
    is_latest = isnull("next_curso_id")
    latest_cols = (
        F.max(when(is_latest, col(name))).alias(name)
        for name in ("curso_id", "categoria_id")
    )
    return (
        paths.groupBy("aluno_id")
        .agg((count("*") + k).alias("last"), *latest_cols)
        .withColumn("first", expr(f"explode(sequence(1, last, {RANKS_PER_BLOCK}))"))
        .withColumn(
            "place",
            expr(
                f"explode(sequence(first, least(last, first + {RANKS_PER_BLOCK - 1})))"
            ),
        )
        .select("aluno_id", _explode_contexts(), "place")
    )
