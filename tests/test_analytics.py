"""Tests for the accuracy of approximate analytics and for analytics job options."""

from collections import Counter
from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from courselake.analytics import sketches
from courselake.analytics.audiences import course_flow_rank
from courselake.analytics.people import search_names
from courselake.analytics.revenue import discount_audit
from courselake.analytics.timelines import open_enrollments_by_day
from courselake.sources.warehouse import Warehouse
from tests import school
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    query_duckdb_rows,
    collect_rows,
    write_tables,
)


@pytest.fixture(params=["sf0.1", "awkward_folder", "empty_folder"])
def folder(request, exports):
    if request.param.startswith("sf"):
        return str(exports / request.param)
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def assert_estimates_close(actual, expected):
    """Assert that the first two columns (key and count) match exactly and the estimates are within 5% or 2."""
    actual, expected = sorted(collect_rows(actual)), sorted(expected)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row[2:] == pytest.approx(expected_row[2:], rel=0.05, abs=2)


def test_instructor_reach(spark, folder):
    sql = """SELECT instrutor_id, count(*), count(DISTINCT aluno_id)
             FROM matriculas JOIN cursos ON cursos.id = curso_id GROUP BY ALL"""
    assert_estimates_close(
        sketches.approx_instructor_reach(spark, folder), query_duckdb_rows(folder, sql)
    )


def test_active_students_for_any_window_from_saved_sketches(spark, folder, target):
    sql = """WITH active AS (SELECT p.data_conclusao::DATE AS day, aluno_id
                             FROM progresso_aulas p JOIN matriculas m ON m.id = matricula_id WHERE concluida)
             SELECT day, count(*), count(DISTINCT aluno_id),
                    (SELECT count(DISTINCT aluno_id) FROM active b WHERE b.day <= a.day AND b.day > a.day - {days})
             FROM active a GROUP BY day"""
    assert_estimates_close(
        sketches.approx_active_students(spark, folder, target=target),
        query_duckdb_rows(folder, sql.format(days=30)),
    )
    daily_df = Warehouse(spark, target).read(sketches.DAILY_ACTIVITY)
    assert_estimates_close(
        sketches.rolling_active_students(daily_df, 7),
        query_duckdb_rows(folder, sql.format(days=7)),
    )


def test_completion_days(spark, folder):
    sql = """SELECT categoria_id, nivel, list(data_conclusao - data_matricula)
             FROM matriculas JOIN cursos ON cursos.id = curso_id
             WHERE status = 'concluida' AND data_conclusao IS NOT NULL GROUP BY ALL"""
    days_by_group = {
        (category, level): np.array(days)
        for category, level, days in query_duckdb_rows(folder, sql)
    }
    rows = collect_rows(sketches.approx_completion_days(spark, folder))
    assert {row[:2]: row[2] for row in rows} == {
        key: len(days) for key, days in days_by_group.items()
    }
    for category, level, n, *estimates in rows:
        days = days_by_group[category, level]
        for p, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in days
            assert (days <= estimate).sum() >= (p - 0.01) * n - 1 and (
                days < estimate
            ).sum() <= (p + 0.01) * n + 1


def test_hot_lessons(spark, folder):
    sql = """SELECT aula_id, count(*) AS n, sum(n) OVER () AS total FROM progresso_aulas GROUP BY aula_id
             QUALIFY 500 * n >= total"""
    assert_same_rows(
        sketches.approx_hot_lessons(spark, folder), query_duckdb_rows(folder, sql)
    )


def test_course_flow_rank(spark, folder):
    course_index = {
        course: i
        for i, (course,) in enumerate(
            query_duckdb_rows(folder, "SELECT id FROM cursos")
        )
    }
    sql = """SELECT curso_id, lead(curso_id) OVER (PARTITION BY aluno_id ORDER BY data_matricula, id) AS onward
             FROM matriculas WHERE curso_id IN (SELECT id FROM cursos) QUALIFY onward IS NOT NULL"""
    transitions = np.zeros((len(course_index), len(course_index)))
    uniform_prob = 1 / max(len(course_index), 1)
    for (course, next_course), n in Counter(query_duckdb_rows(folder, sql)).items():
        transitions[course_index[course], course_index[next_course]] = n
    out_degree = transitions.sum(axis=1, keepdims=True)
    transition_probs = np.where(
        out_degree > 0, transitions / out_degree.clip(min=1), uniform_prob
    )
    scores = np.full(len(course_index), uniform_prob)
    for _ in range(20):
        scores = 0.15 * uniform_prob + 0.85 * scores @ transition_probs
    assert_same_rows(
        course_flow_rank(spark, folder),
        zip(
            course_index,
            transitions.sum(axis=0),
            transitions.sum(axis=1),
            scores.tolist(),
        ),
    )


def test_discount_audit_classifies_all_amounts_for_small_prices(spark, tmp_path):
    prices = [*range(60), 99, 100, 101, 250, 1990]
    courses = [
        (p, "C", None, 1, 1, Decimal(p) / 100, 1, "iniciante", school.DEFAULT_TIMESTAMP)
        for p in prices
    ]
    payments = [
        (price, Decimal(cents) / 100) for price in prices for cents in range(price + 3)
    ]
    enrollments = [
        (i, i, course, school.BIRTH_DATE, None, "ativa", paid)
        for i, (course, paid) in enumerate(payments)
    ]
    folder = write_tables(tmp_path, cursos=courses, matriculas=enrollments)
    assert_matches_sql(discount_audit(spark, folder), folder, "discount_audit")


def test_search_threshold_is_inclusive_and_exact(spark, school_folder):
    assert collect_rows(
        search_names(spark, school_folder, text="DAVI ivan", threshold=0.5)
    ) == [("alunos", 2, "Davi", 0.5)]
    assert (
        collect_rows(
            search_names(spark, school_folder, text="DAVI ivan", threshold=0.5000001)
        )
        == []
    )
    assert collect_rows(search_names(spark, school_folder, text="?!")) == []


def test_completed_enrollment_counts_as_open_through_completion_date(
    spark, school_folder
):
    daily_df = open_enrollments_by_day(
        spark, school_folder, as_of=date(2024, 3, 1)
    ).where("categoria_id = 1")
    assert [n for _, _, n in sorted(collect_rows(daily_df))] == [1] * 9 + [2] * 50 + [
        1,
        0,
    ]
