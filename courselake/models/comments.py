"""Predict review ratings from comment text."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, NGram, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, trim

from courselake.functions.dates import timestamp_literal
from courselake.functions.text import words
from courselake.sources.tables import TableSource, open_tables

N_HASHED_TERMS = 2**15
NEUTRAL_RATING = 3.0


def predict_rating_from_comment(
    spark: SparkSession,
    source: TableSource,
    *,
    split: datetime = datetime(2024, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Train on the commented reviews before ``split``, and predict the remaining ones' ratings from their text alone.

    A large gap between ``nota`` and ``predicted`` indicates a review whose text and rating disagree. The model is a
    ridge regression on L1-normalized counts of hashed unigrams and bigrams, so its size is fixed and comment length
    has no effect.
    """
    commented_reviews = open_tables(spark, source).avaliacoes.where(
        trim("comentario") != ""
    )
    tokenized = commented_reviews.withColumn("words", words(col("comentario")))
    with_bigrams = NGram(n=2, inputCol="words", outputCol="pairs").transform(tokenized)
    examples = with_bigrams.withColumn("terms", concat("words", "pairs"))
    is_before_split = col("data_avaliacao") < timestamp_literal(split)
    train_df = examples.where(is_before_split)
    test_df = examples.where(~is_before_split)

    if train_df.isEmpty():
        return test_df.select("id", "nota", lit(NEUTRAL_RATING).alias("predicted"))
    stages = [
        HashingTF(inputCol="terms", outputCol="counts", numFeatures=N_HASHED_TERMS),
        Normalizer(inputCol="counts", outputCol="features", p=1.0),
        LinearRegression(
            labelCol="nota",
            regParam=1e-4,
            standardization=False,
            solver="l-bfgs",
            maxIter=30,
            tol=1e-4,
        ),
    ]
    predictions = Pipeline(stages=stages).fit(train_df).transform(test_df)
    return predictions.selectExpr(
        "id", "nota", "greatest(1D, least(5D, prediction)) AS predicted"
    )
