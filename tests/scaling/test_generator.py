"""Tests that lesson progress, the largest generated table, is never shuffled."""

from courselake.synthetic import generator
from courselake.synthetic.generator import DataGenerator
from tests.support import assert_same_rows, records_moved, collect_rows, settings


def progress(spark, n_enrollments, lessons_per_course):
    enrollments_df = spark.range(n_enrollments).selectExpr(
        "id",
        "id % 10 AS curso_id",
        "DATE '2024-01-01' AS data_matricula",
        "'ativa' AS status",
    )
    modules_df = spark.range(10).selectExpr("id", "id AS curso_id", "1 AS ordem")
    lessons_df = spark.range(10 * lessons_per_course).selectExpr(
        "id", "id % 10 AS modulo_id", "id AS ordem", "20 AS duracao_minutos"
    )
    return collect_rows(
        DataGenerator(spark).progress(enrollments_df, modules_df, lessons_df)
    )


def test_only_enrollments_and_lessons_are_shuffled(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), records_moved(
        spark
    ) as metrics:
        rows = progress(spark, 10_000, 20)
    assert len(rows) > 60_000 and metrics["written"] < 25_000


def test_output_is_independent_of_page_size(spark, monkeypatch):
    expected = progress(spark, 200, 30)
    monkeypatch.setattr(generator, "LESSONS_PER_PAGE", 4)
    assert_same_rows(progress(spark, 200, 30), expected)
