"""Behavioural segmentation of students with k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, lit, log1p, stddev_pop, struct

from courselake import defaults
from courselake.concurrency import run_concurrently
from courselake.plans.measures import student_metrics
from courselake.sources.scratch import materialize
from courselake.sources.tables import TableSource, open_tables


def segment_students(
    spark: SparkSession,
    source: TableSource,
    *,
    k: int = 5,
    starts: int = 3,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Cluster the students who have enrollments into ``k`` segments by how much they enroll, complete, cancel and pay.

    Runs k-means on the standardised logarithms of those four metrics. K-means can converge to a poor local optimum, so
    it is run with ``starts`` different seeds and the model with the lowest training cost is kept.
    """
    students = materialize(
        open_tables(spark, source)
        .matriculas.groupBy("aluno_id")
        .agg(*student_metrics())
    )
    metric_cols = students.columns[1:]
    scaled_features = _log_standardise(students, metric_cols)
    if not scaled_features:
        return students.withColumn("segment", lit(0))
    feature_vector = array_to_vector(array(*scaled_features))

    # Many students have identical metrics, so train on the distinct points, weighted by their counts.
    training_df = materialize(students.groupBy(metric_cols).count()).select(
        feature_vector.alias("features"), "count"
    )

    def fit_model(seed_offset: int) -> KMeansModel:
        # The block solver fails if there are fewer distinct points than segments.
        kmeans = KMeans(
            k=k,
            seed=seed + seed_offset,
            weightCol="count",
            maxIter=50,
            tol=1e-3,
            solver="row",
        )
        return kmeans.setPredictionCol("segment").fit(training_df)

    best_model = min(
        run_concurrently(spark, fit_model, range(starts)).values(),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(students.withColumn("features", feature_vector)).drop(
        "features"
    )


def _log_standardise(df: DataFrame, columns: list[str]) -> list[Column]:
    """Return ``ln(1 + x)`` of each column, scaled to mean 0 and variance 1. Constant columns are omitted."""
    log_cols = [log1p(name) for name in columns]
    stats = df.agg(
        *(struct(avg(x), stddev_pop(x), F.min(x) < F.max(x)) for x in log_cols)
    ).first()
    return [
        (x - mean) / stddev
        for x, (mean, stddev, has_variance) in zip(log_cols, stats)
        if has_variance
    ]
