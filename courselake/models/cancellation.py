"""Predict the cancellation probability of new enrollments."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    datediff,
    least,
    lit,
    log1p,
    nullif,
    when,
    width_bucket,
)

from courselake.operators.frames import select_with_join_key
from courselake.operators.joins import HotKeys, skew_aware_join
from courselake.schema import CANCELLED, MIN_BIRTH_DATE
from courselake.sources.files import HadoopPath
from courselake.sources.scratch import materialize, new_scratch_path
from courselake.sources.tables import TableSource, TableRegistry, open_tables

N_HASHED_FEATURES = 1024


def _feature_columns() -> dict[str, Column]:
    """Return the features available at enrollment time. Strings are treated as categorical, and nulls are ignored."""
    amount_paid = col("valor_pago").cast("double")
    price = col("preco").cast("double")
    birth_date = nullif("data_nascimento", lit(MIN_BIRTH_DATE).cast("date"))
    age = datediff("data_matricula", birth_date) / 365.25
    return {
        "paid": amount_paid,
        "log_paid": log1p(amount_paid),
        "share_paid": when(price > 0, least(amount_paid / price, lit(2.0))),
        "log_hours": log1p("carga_horaria"),
        "level": col("nivel"),
        "category": col("categoria_id").cast("string"),
        "age_band": width_bucket(age, lit(20.0), lit(60.0), 8).cast("string"),
    }


def _build_examples(tables: TableRegistry) -> DataFrame:
    courses = select_with_join_key(
        tables.cursos, "curso_id", "preco", "carga_horaria", "nivel", "categoria_id"
    )
    students = select_with_join_key(tables.alunos, "aluno_id", "data_nascimento")
    enriched = skew_aware_join(tables.matriculas, courses, "curso_id", "left")
    enriched = skew_aware_join(
        enriched, students, "aluno_id", "left", HotKeys(tables.matriculas, "aluno_id")
    )
    features = (column.alias(name) for name, column in _feature_columns().items())
    return select_with_join_key(
        enriched,
        "matricula_id",
        "data_matricula",
        (col("status") == CANCELLED).alias("cancelled"),
        *features,
    )


def _strip_training_summary(spark: SparkSession, model: PipelineModel) -> PipelineModel:
    """Save and reload the model to drop its training summary. The coefficients are unchanged.

    The summary references the session, and a session with observed metrics cannot be serialized for the scoring tasks.
    """
    path = new_scratch_path(spark, "model")
    model.save(path)
    HadoopPath(spark, path).remove_on_exit()
    return PipelineModel.load(path)


def predict_cancellation(
    spark: SparkSession, source: TableSource, *, split: date = date(2024, 1, 1)
) -> DataFrame:
    """Train on the enrollments before ``split``, and predict the cancellation probability of those on or after it.

    The model is a logistic regression on the amount paid, course attributes and student age. If the training set has
    only one class, that label is used as the probability; if it is empty, the probability is 0.5.
    """
    examples = materialize(_build_examples(open_tables(spark, source)))
    train_df = examples.where(col("data_matricula") < split).withColumn(
        "label", col("cancelled").cast("double")
    )
    test_df = examples.where(col("data_matricula") >= split)

    (cancellation_rate,) = train_df.agg(avg("label")).first()
    if cancellation_rate in (None, 0.0, 1.0):
        probability = lit(0.5 if cancellation_rate is None else cancellation_rate)
    else:
        hasher = FeatureHasher(
            inputCols=list(_feature_columns()),
            outputCol="features",
            numFeatures=N_HASHED_FEATURES,
        )
        regression = LogisticRegression(
            regParam=0.005, maxIter=30, tol=1e-4, probabilityCol="odds"
        )
        model = Pipeline(stages=[hasher, regression]).fit(train_df)
        test_df = _strip_training_summary(spark, model).transform(test_df)
        probability = vector_to_array(col("odds"))[1]
    return test_df.select("matricula_id", "cancelled", probability.alias("probability"))
