"""Tests that audits shuffle aggregates and inspect individual rows only where there are violations."""

from courselake.quality.audits import audit_stored_tables
from tests import school
from tests.support import assert_same_rows, records_moved, collect_rows, write_tables


def test_audit_shuffles_fewer_records_than_largest_table(spark, tmp_path, as_if_large):
    students = [
        (
            i,
            "Bia",
            f"student{i}@school.example",
            school.BIRTH_DATE,
            school.DEFAULT_TIMESTAMP,
        )
        for i in range(1, 501)
    ]
    enrollments = [
        (i, i, *school.TABLE_ROWS["matriculas"][0][2:]) for i in range(1, 501)
    ]
    lessons = [(i, 1, "A", i, 10, "video") for i in range(1, 41)]
    progress = [(i, i // 40 + 1, i % 40 + 1, False, None, 5) for i in range(1, 20_000)]
    progress += [
        (-1, 1, 1, False, None, 11),
        (-2, 1, 2, False, None, 5),
        (7, 900, 1, False, None, 5),
    ]
    rows_by_table = {
        "alunos": students,
        "matriculas": enrollments,
        "aulas": lessons,
        "progresso_aulas": progress,
    }
    data_dir = write_tables(tmp_path, **school.TABLE_ROWS | rows_by_table)
    with records_moved(spark) as metrics:
        actual = collect_rows(audit_stored_tables(spark, data_dir))
    violations = [
        (-1, "watch_time"),
        (-2, "unique"),
        (1, "unique"),
        (7, "foreign_key"),
        *[(7, "primary_key")] * 2,
    ]
    assert_same_rows(
        actual,
        [
            ("avaliacoes", 2, "review_course"),
            *(("progresso_aulas", *violation) for violation in violations),
        ],
    )
    assert metrics["written"] < len(progress)
