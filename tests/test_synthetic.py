"""Synthetic data satisfies its value ranges, distributions and key constraints, regardless of partitioning."""

import re
from collections import Counter
from datetime import timedelta
from decimal import Decimal
from itertools import combinations, product
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from courselake.defaults import AS_OF
from courselake.functions.draws import RowRandomGenerator
from courselake.reports.revenue import dashboard
from courselake.schema import EMAIL_PATTERN, LESSON_TYPES, LEVELS, STORED_TABLES, TABLES
from courselake.sources.tables import open_tables
from courselake.sources.warehouse import Warehouse
from courselake.synthetic import generator, seeds
from courselake.synthetic.dataset import DataValidationError, populate_dataset
from courselake.synthetic.sampling import sample_distinct_positions, with_distinct_pair
from tests.support import (
    assert_same_rows,
    query_duckdb,
    query_duckdb_rows,
    collect_rows,
    settings,
)

SEED_JOBS = [
    seeds.seed_instructors,
    seeds.seed_students,
    seeds.seed_courses,
    seeds.seed_curriculum,
    seeds.seed_enrollments,
    seeds.seed_progress,
    seeds.seed_reviews,
]


def table(df, *nullable_columns):
    rows = df.toArrow().to_pandas()
    assert rows.drop(columns=list(nullable_columns)).notna().all(axis=None)
    return rows


def days_between(start, end):
    return (
        pd.to_datetime(end, utc=True) - pd.to_datetime(start, utc=True)
    ) / timedelta(days=1)


def assert_uniform_distribution(values, expected_values):
    """Assert that exactly the expected values occur and pass a lenient chi-squared test for uniformity."""
    counts = Counter(values)
    expected_values = list(expected_values)
    assert counts.keys() == set(expected_values)
    expected_count = counts.total() / len(expected_values)
    degrees_of_freedom = len(expected_values) - 1
    assert (
        sum((n - expected_count) ** 2 / expected_count for n in counts.values())
        < degrees_of_freedom + 6 * (2 * degrees_of_freedom) ** 0.5
    )


def assert_valid_people(rows, expected_count):
    assert sorted(rows.id) == list(range(1, expected_count + 1))
    assert (
        rows.email.is_unique
        and rows.email.str.fullmatch(EMAIL_PATTERN).all()
        and rows.email.str.islower().all()
    )
    assert rows.nome.str.strip().str.len().between(1, 100).all()


@pytest.mark.parametrize("job", SEED_JOBS)
def test_output_depends_on_seed_but_not_on_partitioning(
    spark, awkward_folder, request, job
):
    baseline_rows = collect_rows(job(spark, awkward_folder))
    assert Counter(collect_rows(job(spark, awkward_folder, seed=7))) != Counter(
        baseline_rows
    )
    request.getfixturevalue("as_if_large")
    tables = open_tables(spark, awkward_folder)
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    ):
        assert_same_rows(
            job(spark, {name: tables[name].repartition(5) for name in TABLES}),
            baseline_rows,
        )


@pytest.mark.parametrize("job", SEED_JOBS)
def test_empty_tables_produce_no_rows(spark, empty_folder, job):
    assert collect_rows(job(spark, empty_folder)) == []


@pytest.mark.parametrize("job", [seeds.seed_courses, seeds.seed_enrollments])
def test_empty_parent_tables_produce_no_child_rows(spark, empty_folder, job):
    assert collect_rows(job(spark, empty_folder, n=5)) == []


def test_instructors(spark, small):
    rows = table(seeds.seed_instructors(spark, small, n=3000))
    assert_valid_people(rows, 3000)
    assert_uniform_distribution(rows.especialidade, generator.SPECIALTIES)
    assert (
        rows.especialidade.nunique() == 10
        and rows.biografia.str.len().between(1, 180).all()
    )


def test_students(spark, small):
    rows = table(seeds.seed_students(spark, small, n=200_000))
    assert_valid_people(rows, 200_000)
    assert_uniform_distribution(
        days_between(rows.data_nascimento, AS_OF), range(6570, 16426)
    )
    assert_uniform_distribution(days_between(rows.data_cadastro, AS_OF), range(731))


def test_courses(spark, medium):
    rows = table(seeds.seed_courses(spark, medium, n=8000))
    assert sorted(rows.id) == list(range(1, 8001))
    assert all(
        re.fullmatch(rf"(Curso|Formação|Trilha) [A-Z]\w+ {i}", title)
        for i, title in zip(rows.id, rows.titulo)
    )
    assert_uniform_distribution(
        rows.categoria_id, query_duckdb(medium, "FROM categorias")["id"].to_pylist()
    )
    assert_uniform_distribution(
        rows.instrutor_id, query_duckdb(medium, "FROM instrutores")["id"].to_pylist()
    )
    assert_uniform_distribution(rows.nivel, LEVELS)
    assert_uniform_distribution(rows.carga_horaria, range(8, 49))
    assert_uniform_distribution(days_between(rows.data_criacao, AS_OF), range(366))
    assert (
        rows.preco.between(Decimal("49.90"), Decimal("499.90")).all()
        and 268 < rows.preco.mean() < 282
    )


def test_curriculum(spark, medium):
    rows = table(seeds.seed_curriculum(spark, medium))
    modules = rows[
        ["curso_id", "ordem_modulo", "modulo_id", "modulo"]
    ].drop_duplicates()
    assert set(rows.curso_id) == set(
        query_duckdb(medium, "FROM cursos")["id"].to_pylist()
    )
    assert (
        modules.modulo_id.is_unique
        and rows.aula_id.is_unique
        and min(*rows.modulo_id, *rows.aula_id) > 0
    )
    module_positions = modules.groupby("curso_id").ordem_modulo
    lesson_positions = rows.groupby("modulo_id").ordem_aula
    assert_uniform_distribution(
        (tuple(sorted(positions)) for _, positions in module_positions),
        (tuple(range(1, n + 1)) for n in (3, 4, 5)),
    )
    assert_uniform_distribution(
        (tuple(sorted(positions)) for _, positions in lesson_positions),
        (tuple(range(1, n + 1)) for n in (3, 4, 5, 6)),
    )
    for row in rows.itertuples():
        assert re.fullmatch(rf"Módulo {row.ordem_modulo} — [A-Z]\w+", row.modulo)
        assert re.fullmatch(
            rf"Aula {row.ordem_modulo}\.{row.ordem_aula} — [A-Z]\w+", row.aula
        )
    assert_uniform_distribution(rows.duracao_minutos, range(5, 46))
    assert_uniform_distribution(rows.tipo, LESSON_TYPES)


def test_zero_count_produces_no_rows_and_inverted_range_raises(spark, small):
    assert seeds.seed_curriculum(spark, small, modules=(0, 0)).isEmpty()
    with pytest.raises(ValueError, match="range"):
        seeds.seed_curriculum(spark, small, lessons=(4, 3))


def test_enrollments(spark, medium):
    rows = table(seeds.seed_enrollments(spark, medium, n=80_000), "data_conclusao")
    prices = dict(query_duckdb_rows(medium, "SELECT id, preco FROM cursos"))
    assert (
        sorted(rows.id) == list(range(1, 80_001))
        and not rows.duplicated(["aluno_id", "curso_id"]).any()
    )
    assert_uniform_distribution(rows.curso_id, prices)
    assert_uniform_distribution(
        rows.aluno_id, query_duckdb(medium, "FROM alunos")["id"].to_pylist()
    )
    assert_uniform_distribution(days_between(rows.data_matricula, AS_OF), range(241))
    status_shares = rows.status.value_counts(normalize=True).to_dict()
    assert status_shares == pytest.approx(
        {"concluida": 0.45, "ativa": 0.35, "cancelada": 0.20}, abs=0.01
    )
    assert (rows.data_conclusao.notna() == (rows.status == "concluida")).all()
    assert_uniform_distribution(
        days_between(rows.data_matricula, rows.data_conclusao).dropna(), range(7, 121)
    )
    discounted_prices = {
        course_id: {round(price * (100 - discount) / 100, 2) for discount in range(21)}
        for course_id, price in prices.items()
    }
    assert rows.groupby("curso_id").valor_pago.agg(set).to_dict() == discounted_prices


@pytest.mark.parametrize(
    ("n_first", "n_second"), [(1, 1), (1, 9), (9, 1), (12, 18), (31, 7)]
)
def test_pairs_cover_cartesian_product_exactly_once(spark, n_first, n_second):
    pairs_df = with_distinct_pair(
        spark.range(n_first * n_second), col("id"), 1, a=n_first, b=n_second
    )
    assert_same_rows(
        pairs_df.select("a", "b"), product(range(n_first), range(n_second))
    )


def test_enrollments_are_capped_at_all_student_course_pairs(spark, school_folder):
    pairs_df = seeds.seed_enrollments(spark, school_folder, n=1000).select(
        "aluno_id", "curso_id"
    )
    assert_same_rows(pairs_df, product(range(1, 5), repeat=2))


def test_position_combinations_are_sampled_uniformly(spark):
    samples_df = spark.range(20_000).select(
        sample_distinct_positions(RowRandomGenerator(1, "test", "id"), lit(3), lit(6))
    )
    assert_uniform_distribution(
        (tuple(sorted(positions)) for (positions,) in collect_rows(samples_df)),
        combinations(range(1, 7), 3),
    )


@pytest.mark.parametrize("folder", ["medium", "awkward_folder"])
def test_progress(spark, request, folder):
    folder = request.getfixturevalue(folder)
    sql = """SELECT m.id AS matricula_id, a.id AS aula_id, status, data_matricula, duracao_minutos
             FROM matriculas m JOIN modulos USING (curso_id) JOIN aulas a ON modulo_id = modulos.id"""
    candidate_rows = query_duckdb(folder, sql).to_pandas()
    generated_rows = table(seeds.seed_progress(spark, folder), "data_conclusao")
    rows = generated_rows.merge(candidate_rows, validate="one_to_one")
    assert len(rows) == len(generated_rows)
    n_lessons = candidate_rows.groupby("matricula_id").size()
    n_sampled = rows.groupby("matricula_id").size()
    assert n_sampled.between(n_lessons.clip(upper=3), n_lessons.clip(upper=10)).all()
    watched_ratio = rows.tempo_assistido_minutos / rows.duracao_minutos
    assert watched_ratio.between(0, 1).all()
    assert (
        rows.concluida == ((watched_ratio == 1) & (rows.status != "cancelada"))
    ).all()
    assert (rows.concluida == rows.data_conclusao.notna()).all()
    if len(rows) > 2000:
        assert 0.49 < watched_ratio.mean() < 0.51
        assert_uniform_distribution(n_sampled[n_lessons >= 10], range(3, 11))
        assert_uniform_distribution(
            days_between(rows.data_matricula, rows.data_conclusao).dropna(),
            range(1, 91),
        )


def test_reviews(spark, exports):
    folder = str(exports / "sf0.1")
    tables = open_tables(spark, folder)
    reviews_df = seeds.seed_reviews(spark, folder)
    sql = """SELECT id AS matricula_id, curso_id, coalesce(data_conclusao, DATE '2024-08-31') AS since FROM matriculas
             WHERE status = 'concluida' AND id NOT IN (SELECT matricula_id FROM avaliacoes)"""
    rows = table(reviews_df).merge(
        query_duckdb(folder, sql).to_pandas(), how="outer", validate="one_to_one"
    )
    assert rows.notna().all(axis=None) and (rows.comentario != "").all()
    assert (
        rows.id.is_unique
        and rows.id.min()
        > query_duckdb_rows(folder, "SELECT max(id) FROM avaliacoes")[0][0]
    )
    assert_uniform_distribution(rows.nota, range(1, 6))
    assert_uniform_distribution(
        days_between(rows.since, rows.data_avaliacao), range(61)
    )
    updated_tables = {
        "matriculas": tables.matriculas,
        "avaliacoes": tables.avaliacoes.unionByName(reviews_df),
    }
    assert seeds.seed_reviews(spark, updated_tables).isEmpty()


def get_row_counts(report_df):
    assert all(n_violations == 0 for _, _, n_violations in collect_rows(report_df))
    return {name: n_rows for name, n_rows, _ in collect_rows(report_df)}


def test_populated_warehouse_matches_source_row_counts_and_supports_reports(
    spark, medium, target
):
    row_counts = get_row_counts(populate_dataset(spark, medium, target=target))
    source_tables = open_tables(spark, medium)
    generated_tables = open_tables(spark, target)
    assert row_counts.keys() == STORED_TABLES.keys() and row_counts["categorias"] == 6
    assert all(
        row_counts[name] == source_tables[name].count()
        for name in ("instrutores", "cursos", "alunos", "matriculas")
    )
    assert (
        3 <= row_counts["modulos"] / row_counts["cursos"] <= 5
        and 3 <= row_counts["aulas"] / row_counts["modulos"] <= 6
    )
    assert 3 <= row_counts["progresso_aulas"] / row_counts["matriculas"] <= 10
    assert (
        row_counts["avaliacoes"]
        == generated_tables.matriculas.where("status = 'concluida'").count()
    )
    assert collect_rows(dashboard(spark, target))[0][:2] == (
        row_counts["alunos"],
        row_counts["cursos"],
    )


def test_populate_appends_rows_and_reset_restarts_ids_at_1(spark, target):
    initial_counts = get_row_counts(
        populate_dataset(spark, target=target, categories=2)
    )
    initial_rows = {
        name: collect_rows(open_tables(spark, target)[name]) for name in STORED_TABLES
    }
    counts_after_append = get_row_counts(
        populate_dataset(spark, target=target, categories=99, seed=1)
    )
    assert (
        initial_counts["categorias"],
        counts_after_append["categorias"],
        counts_after_append["matriculas"],
    ) == (5, 8, 160)

    assert (
        get_row_counts(populate_dataset(spark, target=target, categories=2, reset=True))
        == initial_counts
    )
    for name, rows in initial_rows.items():
        assert min(row[0] for row in rows) == 1
        assert_same_rows(open_tables(spark, target)[name], rows)


def test_populate_without_instructors_leaves_dependent_tables_empty(spark):
    row_counts = get_row_counts(populate_dataset(spark, instructors=0))
    assert {name for name, n_rows in row_counts.items() if n_rows} == {
        "categorias",
        "alunos",
    }


def test_validation_failure_in_one_table_publishes_nothing(spark, target, monkeypatch):
    monkeypatch.setattr(generator, "RATING", (0, 5))
    with pytest.raises(DataValidationError) as exc_info:
        populate_dataset(spark, target=target)
    assert {
        (name, rule) for name, _, rule in collect_rows(exc_info.value.violations)
    } == {("avaliacoes", "range")}
    assert Warehouse(spark, target).tables == {} and not list(
        Path(target).rglob("*.parquet")
    )
