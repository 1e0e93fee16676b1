"""Course ratings adjusted for reviewer bias and small sample sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from courselake.operators.frames import select_with_join_key
from courselake.operators.joins import HotKeys, skew_aware_join
from courselake.sources.scratch import materialize
from courselake.sources.tables import TableSource, open_tables

ITERATIONS_PER_CHECKPOINT = 3


def adjusted_course_ratings(
    spark: SparkSession,
    source: TableSource,
    *,
    iterations: int = 10,
    course_prior: int = 5,
    student_prior: int = 2,
) -> DataFrame:
    """Return each reviewed course's raw mean rating and its rating adjusted for student bias.

    A rating is modelled as the global mean plus a course effect plus a student bias, fitted by alternating updates.
    Each prior acts as that many extra reviews with zero residual, which shrinks courses with few reviews to the mean.
    """
    if iterations < 1:
        raise ValueError("At least one iteration is needed.")
    tables = open_tables(spark, source)
    reviews = skew_aware_join(
        tables.avaliacoes,
        select_with_join_key(tables.matriculas, "matricula_id", "aluno_id"),
        "matricula_id",
    )
    reviews = materialize(reviews.select("curso_id", "aluno_id", "nota"))
    global_mean = reviews.agg(avg("nota")).first()[0] or 0.0
    hot_courses = HotKeys(reviews, "curso_id")
    hot_students = HotKeys(reviews, "aluno_id")

    def fit_offsets(df: DataFrame, key: str, prior: int) -> DataFrame:
        """Return ``(key, offset)``: the regularised mean residual after the global mean and the input ``offset``."""
        residual = col("nota") - global_mean - col("offset")
        return df.groupBy(key).agg(
            (F.sum(residual) / (count("*") + prior)).alias("offset")
        )

    course_effects = fit_offsets(
        reviews.withColumn("offset", lit(0.0)), "curso_id", course_prior
    )
    for iteration in range(1, iterations):
        student_biases = fit_offsets(
            skew_aware_join(reviews, course_effects, "curso_id", hot=hot_courses),
            "aluno_id",
            student_prior,
        )
        course_effects = fit_offsets(
            skew_aware_join(reviews, student_biases, "aluno_id", hot=hot_students),
            "curso_id",
            course_prior,
        )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            course_effects = materialize(course_effects)

    raw_ratings = reviews.groupBy("curso_id").agg(
        count("*").alias("n_reviews"), avg("nota").alias("mean_rating")
    )
    return raw_ratings.join(
        course_effects.select(
            "curso_id", (col("offset") + global_mean).alias("adjusted_rating")
        ),
        "curso_id",
    )
