"""Tests for changes, deletes and merges that enforce schema constraints. All test data is synthetic."""

import random
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import explode

from courselake.cli import main
from courselake.loading import accounts, checked_changes, roll_forward
from courselake.loading.deletes import REQUEST_SCHEMA, delete_named_rows
from courselake.quality.audits import audit_stored_tables
from courselake.quality.changes import audit_enrollment_changes
from courselake.reports.export import get_current_export_path
from courselake.schema import STORED_TABLES
from courselake.sources.tables import open_tables
from courselake.sources.warehouse import Warehouse
from tests import row_by_row, school
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_delivery_rows,
    query_duckdb_rows,
    collect_rows,
    parse_utc,
    write_tables,
)

START_DATE = date(2024, 9, 1)


def make_change_row(
    change_id,
    operation,
    enrollment_id,
    student_id=None,
    course_id=None,
    end_date=None,
    status="ativa",
    amount_paid=Decimal(1),
):
    values = (
        [None] * 6
        if operation == "delete"
        else [student_id, course_id, START_DATE, end_date, status, amount_paid]
    )
    return (
        change_id,
        operation,
        enrollment_id,
        *values,
        school.DEFAULT_TIMESTAMP,
        school.DEFAULT_TIMESTAMP,
    )


def assert_tables_match(spark, target, expected_tables, table_names=STORED_TABLES):
    for name in table_names:
        assert_same_rows(open_tables(spark, target)[name], expected_tables[name])


def test_audit_detects_each_injected_violation(spark, tmp_path):
    cases = [
        (make_change_row(1, "insert", 99, 1, 1), ["unique"]),
        (make_change_row(2, "delete", 99), []),
        (make_change_row(3, "update", 4, 2, 4), ["unique"]),
        (make_change_row(4, "update", 4, 1, 2), []),
        (make_change_row(5, "update", 4, 1, 2), []),
        (make_change_row(6, "delete", 2), []),
        (make_change_row(7, "insert", 20, 2, 1), []),
        (make_change_row(8, "insert", 20, 2, 1), ["already_present"]),
        (make_change_row(9, "delete", 2), ["not_present"]),
        (make_change_row(10, "insert", 21, 77, 1), ["foreign_key"]),
        (make_change_row(11, "insert", 22, 4, None), ["required"]),
        (
            make_change_row(
                12, "insert", 23, 4, 2, date(2020, 1, 1), "ATIVA", Decimal(-1)
            ),
            ["date_order", "enum", "range"],
        ),
        (make_change_row(13, "upsert", 6, 3, 4), ["operation"]),
    ]
    folder = write_tables(
        tmp_path, **school.TABLE_ROWS, matriculas_mudancas=[row for row, _ in cases] * 2
    )
    violations_df = audit_enrollment_changes(spark, folder)
    assert_same_rows(
        violations_df.select("mudanca_id", "rule"),
        [(row[0], r) for row, rules in cases for r in rules],
    )
    assert_matches_sql(violations_df, folder, "audit_enrollment_changes")


def test_rejected_changes_have_no_effect_and_deletes_cascade(spark, tmp_path, target):
    feed = [
        make_change_row(1, "insert", 99, 1, 1),
        make_change_row(2, "update", 99, 4, 1),
        make_change_row(3, "insert", 98, 4, 1),
        make_change_row(5, "delete", 1),
        make_change_row(6, "insert", 97, 1, 1),
        make_change_row(7, "insert", 1, 1, 1),
        make_change_row(8, "insert", 1, 1, 3),
    ]
    folder = write_tables(
        tmp_path / "first", **school.TABLE_ROWS, matriculas_mudancas=feed[::-1] * 2
    )
    result_df = checked_changes.apply_checked_changes(
        spark, folder, target=target
    ).where("id IN (1, 4) OR id > 90")
    assert_same_rows(
        result_df.select(
            "id",
            "present",
            "curso_id",
            "n_applied",
            "n_refused",
            "n_progress",
            "n_reviews",
        ),
        [
            (1, True, 3, 2, 1, 0, 0),
            (4, True, 2, 0, 0, 2, 1),
            (97, True, 1, 1, 0, 0, 0),
            (98, True, 1, 1, 0, 0, 0),
            (99, False, None, 0, 2, 0, 0),
        ],
    )
    late_folder = write_tables(
        tmp_path / "late",
        **school.TABLE_ROWS,
        matriculas_mudancas=[make_change_row(4, "delete", 1), feed[0]],
    )
    checked_changes.apply_checked_changes(spark, late_folder, target=target)
    warehouse = Warehouse(spark, target)
    rejections_df = warehouse.read(checked_changes.REFUSED_CHANGES).select(
        "mudanca_id", explode("rules")
    )
    assert_same_rows(
        rejections_df,
        [(1, "unique"), (2, "not_present"), (4, "out_of_order"), (7, "unique")],
    )
    assert (
        collect_rows(
            audit_stored_tables(spark, open_tables(spark, folder).updated_by(warehouse))
        )
        == []
    )


@pytest.fixture
def contested_folder(tmp_path, as_if_large):
    """Write a feed with frequent (student, course) key conflicts, so that each change's validity depends on earlier ones."""
    choice = random.Random(3).choice
    operations = ["insert", "insert", "update", "update", "delete"]
    feed = [
        make_change_row(
            i * 1500,
            choice(operations),
            choice(range(1, 9)),
            choice([1, 2, 9]),
            choice([1, 2]),
        )
        for i in range(45)
    ]
    return write_tables(
        tmp_path / "source", **school.TABLE_ROWS, matriculas_mudancas=feed
    )


@pytest.mark.parametrize(
    "folder", ["medium", "awkward_folder", "contested_folder", "empty_folder"]
)
def test_checked_changes_match_row_by_row_reference(spark, request, target, folder):
    folder = request.getfixturevalue(folder)
    tables = row_by_row.read_stored_rows(folder)
    expected = row_by_row.apply_changes(
        tables, query_duckdb_rows(folder, "FROM matriculas_mudancas")
    )
    assert_same_rows(
        checked_changes.apply_checked_changes(spark, folder, target=target), expected
    )
    assert_tables_match(
        spark, target, tables, ["matriculas", "progresso_aulas", "avaliacoes"]
    )


def test_delete_requests_are_applied_or_rejected_for_every_table(
    spark, school_folder, target
):
    rows_to_delete = [
        ("alunos", [1, 4]),
        ("alunos", [4, 4, 8]),
        ("avaliacoes", [2]),
        ("progresso_aulas", [4]),
        ("aulas", [2]),
        ("modulos", [1]),
        ("cursos", [2]),
        ("matriculas", [4]),
        ("cursos", [2]),
        ("instrutores", [2, 4]),
        ("categorias", [3]),
        ("categorias", [2, 3]),
    ]
    requests = [
        (request_id, name, row_id)
        for request_id, (name, ids) in enumerate(rows_to_delete, start=1)
        for row_id in ids
    ]
    results = delete_named_rows(
        spark,
        school_folder,
        requests=spark.createDataFrame(requests, REQUEST_SCHEMA),
        target=target,
    )
    results, tables = collect_rows(results), dict(school.TABLE_ROWS)
    assert sorted(row for row in results if row[0] <= 2) == [
        (1, "matriculas", 1, "blocks"),
        (1, "matriculas", 4, "blocks"),
        (2, "alunos", 4, "deleted"),
        (2, "alunos", 8, "not_found"),
    ]
    assert_same_rows(results, row_by_row.apply_delete_requests(tables, requests))
    assert_tables_match(spark, target, tables)
    assert collect_rows(audit_stored_tables(spark, target)) == []


def test_delete_requests_load_from_csv_and_must_target_one_table_each(
    spark, school_folder, tmp_path, target
):
    requests_path = tmp_path / "requests.csv"
    requests_path.write_text("request,table_name,row_id\n1,alunos,4\n")
    main(
        [
            "delete_named_rows",
            school_folder,
            "--requests",
            str(requests_path),
            "--target",
            target,
        ]
    )
    assert open_tables(spark, target).alunos.count() == 3
    with pytest.raises(ValueError, match="exactly one"):
        multi_table_df = spark.createDataFrame(
            [(1, "alunos", 4), (1, "aulas", 1)], REQUEST_SCHEMA
        )
        delete_named_rows(spark, school_folder, requests=multi_table_df)


def test_account_merge_keeps_preferred_row_on_conflict(spark, tmp_path, target):
    later_timestamp = parse_utc("2024-02-01")
    extra_rows = {
        "alunos": [
            (
                9,
                "Bea",
                "STUDENT1+old@school.example",
                school.BIRTH_DATE,
                school.DEFAULT_TIMESTAMP,
            )
        ],
        "matriculas": [
            (20, 9, 2, START_DATE, START_DATE, "concluida", Decimal(5)),
            (21, 9, 3, START_DATE, None, "ativa", Decimal(0)),
        ],
        "progresso_aulas": [(30, 20, 4, False, None, 9)],
        "avaliacoes": [(40, 20, 2, 1, None, later_timestamp)],
    }
    tables = {
        name: rows + extra_rows.get(name, [])
        for name, rows in school.TABLE_ROWS.items()
    }
    folder = write_tables(tmp_path / "source", **tables)
    assert_same_rows(
        accounts.merge_student_accounts(spark, folder, target=target),
        [
            ("alunos", 9, "removed", 1),
            ("matriculas", 4, "removed", 20),
            ("matriculas", 20, "moved", 1),
            ("matriculas", 21, "moved", 1),
            ("progresso_aulas", 5, "moved", 20),
            ("progresso_aulas", 6, "moved", 20),
            ("progresso_aulas", 30, "removed", 5),
            ("avaliacoes", 2, "removed", 40),
        ],
    )
    warehouse = Warehouse(spark, target)
    assert collect_rows(warehouse.read(f"{accounts.ARCHIVE_PREFIX}matriculas")) == [
        school.TABLE_ROWS["matriculas"][3]
    ]
    assert collect_rows(warehouse.read("matriculas").where("id = 20")) == [
        (20, 1, *extra_rows["matriculas"][0][2:])
    ]
    assert (
        collect_rows(
            audit_stored_tables(spark, open_tables(spark, folder).updated_by(warehouse))
        )
        == []
    )


def test_roll_forward_is_atomic_and_idempotent(spark, tmp_path, target, monkeypatch):
    inputs = {
        "linhas_csv": make_delivery_rows(
            ("alunos", "9,Ivo,ivo@school.example,1990-01-01,2024-09-01 10:00:00")
        ),
        "matriculas_mudancas": [
            make_change_row(1, "insert", 20, 9, 1),
            make_change_row(2, "delete", 4),
            make_change_row(3, "insert", 21, 1, 1),
        ],
        "progresso_envios": [
            (
                i,
                i,
                1,
                True,
                school.DEFAULT_TIMESTAMP,
                10,
                school.DEFAULT_TIMESTAMP,
                school.DEFAULT_TIMESTAMP,
            )
            for i in (4, 20, 21)
        ],
    }
    folder = write_tables(tmp_path / "source", **school.TABLE_ROWS, **inputs)

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(roll_forward, "publish_reports", raise_interrupted)
        roll_forward.roll_forward_export(spark, folder, target=target)
    assert_tables_match(spark, target, school.TABLE_ROWS)

    for _ in range(2):
        roll_forward.roll_forward_export(spark, folder, target=target, formats=["csv"])
        assert Warehouse(spark, target).version == 2
    assert (
        len(
            list(
                Path(get_current_export_path(spark, target).removeprefix("file:")).glob(
                    "*/csv"
                )
            )
        )
        == 18
    )
    assert_same_rows(
        Warehouse(spark, target)
        .read(roll_forward.ROW_COUNTS)
        .where("rows_added + rows_deleted > 0"),
        [
            ("alunos", 4, 1, 0, 5),
            ("matriculas", 6, 1, 1, 6),
            ("progresso_aulas", 6, 1, 2, 5),
            ("avaliacoes", 2, 0, 1, 1),
        ],
    )
    assert collect_rows(audit_stored_tables(spark, target)) == []
