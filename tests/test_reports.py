"""Validate the standard reports, including row order, against hand-computed results."""

import csv
from datetime import date
from decimal import Decimal as D
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from courselake.jobs import JOBS
from courselake.reports.export import get_current_export_path, export_reports
from tests import school
from tests.support import collect_rows, write_tables


@pytest.mark.parametrize(
    ("name", "options", "columns", "expected"),
    [
        ("roster_by_course", {}, ["nome"], ["Bia", "Davi", "Eva"]),
        ("roster_by_course", {"curso_id": 3}, None, []),
        ("roster_by_title", {"titulo": "sql"}, ["nome"], ["Bia", "Bia", "Davi", "Eva"]),
        ("roster_by_title", {"titulo": "P_R%k"}, ["nome"], ["Davi", "Eva"]),
        ("revenue_by_category", {}, None, [("Dados", D("440.75"))]),
        (
            "enrollment_completion",
            {},
            ["aluno", "perc_conclusao"],
            [("Bia", D("66.67")), ("Bia", 200), ("Davi", 0), ("Eva", 0)],
        ),
        (
            "instructor_summary",
            {},
            None,
            [
                ("Ana", 1, 3, 4),
                ("Caio", 2, 2, None),
                ("Ana", 1, 1, 5),
                ("Duda", 0, 0, None),
            ],
        ),
        ("top_revenue_courses", {}, None, [("SQL", D("230.75")), ("Spark", 210)]),
        ("top_revenue_courses", {"k": 1}, ["titulo"], ["SQL"]),
        ("students_without_recent_completion", {}, ["nome"], ["Davi", "Eva", "Gil"]),
        ("students_without_recent_completion", {"months": 7}, ["nome"], ["Eva", "Gil"]),
        ("dashboard", {}, None, [(4, 4, 2, D("440.75"))]),
        ("top_rated_instructors", {}, None, [("Ana", D("4.50"), 2)]),
        (
            "monthly_enrollments",
            {},
            None,
            [("2024-01", 2), ("2024-03", 2), ("2024-08", 1)],
        ),
        ("monthly_enrollments", {"as_of": date(2023, 1, 1)}, None, [("2023-12", 1)]),
    ],
)
def test_report_returns_expected_rows(
    spark, school_folder, name, options, columns, expected
):
    rows = collect_rows(
        JOBS[name](spark, school_folder, **options).select(columns or "*")
    )
    assert [row if len(row) > 1 else row[0] for row in rows] == expected


def test_top_rated_threshold_applies_to_unrounded_mean(spark, tmp_path):
    reviews = [
        (i, i, 1, 5 if i < 124 else 4, None, school.DEFAULT_TIMESTAMP)
        for i in range(250)
    ]
    folder = write_tables(tmp_path, **school.TABLE_ROWS | {"avaliacoes": reviews})
    assert collect_rows(JOBS["top_rated_instructors"](spark, folder)) == []
    assert collect_rows(
        JOBS["top_rated_instructors"](spark, folder, min_rating=4.496)
    ) == [("Ana", D("4.50"), 250)]


def test_export_replaces_previous_export(spark, school_folder, target):
    first_summary = collect_rows(
        export_reports(spark, school_folder, target=target, formats=["csv"])
    )
    first_export_path = get_current_export_path(spark, target)
    assert (
        collect_rows(
            export_reports(spark, school_folder, target=target, formats=["csv"])
        )
        == first_summary
    )
    assert len(first_summary) == len(list(Path(target).glob("*/*/csv"))) == 18

    assert ("roster_by_course", "csv", 1) in collect_rows(
        export_reports(spark, school_folder, target=target, curso_id=2)
    )
    assert get_current_export_path(spark, target) != first_export_path


def test_export_rejects_unknown_format(spark, school_folder):
    with pytest.raises(ValueError, match="xlsx"):
        export_reports(spark, school_folder, formats=["xlsx"])
