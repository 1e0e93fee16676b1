"""Row-by-row reference implementation of how a database applies changes and deletes."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

from courselake.schema import (
    CASCADE,
    RESTRICT,
    STATUSES,
    STORED_TABLES,
    get_child_tables,
)
from tests.support import query_duckdb_rows


def read_stored_rows(data_dir: str) -> dict[str, list[tuple]]:
    return {name: query_duckdb_rows(data_dir, f"FROM {name}") for name in STORED_TABLES}


def apply_changes(
    tables: dict[str, list[tuple]], change_feed: Iterable[tuple]
) -> list[tuple]:
    """Apply the change feed to ``tables`` in place.

    Return each enrollment's final state and its counts of applied changes, rejected changes, progress rows and reviews.
    """
    student_ids, course_ids = (
        {row[0] for row in tables[name]} for name in ("alunos", "cursos")
    )
    enrollments = {row[0]: row[1:] for row in tables["matriculas"]}
    unique_key_counts = Counter(row[:2] for row in enrollments.values())
    all_ids = set(enrollments)
    outcome_counts = Counter()
    deleted_ids = set()
    for _, operation, row_id, *values in sorted({change[:9] for change in change_feed}):
        (student_id, course_id, start_date, end_date, status, amount_paid), existing = (
            values,
            enrollments.get(row_id),
        )
        is_valid = (
            student_id in student_ids
            and course_id in course_ids
            and status in STATUSES
            and None not in (start_date, amount_paid)
        )
        is_valid = (
            is_valid and amount_paid >= 0 and (end_date or start_date) >= start_date
        )
        is_unique = unique_key_counts[student_id, course_id] == (
            existing is not None and existing[:2] == (student_id, course_id)
        )
        preconditions = {
            "insert": existing is None and is_valid and is_unique,
            "update": existing and is_valid and is_unique,
            "delete": existing,
        }
        is_applied = bool(preconditions.get(operation))
        all_ids.add(row_id)
        outcome_counts[row_id, is_applied] += 1
        if is_applied and existing:
            unique_key_counts[enrollments.pop(row_id)[:2]] -= 1
        if is_applied and operation == "delete":
            deleted_ids.add(row_id)
        elif is_applied:
            enrollments[row_id] = tuple(values)
            unique_key_counts[student_id, course_id] += 1

    tables["matriculas"] = [(row_id, *values) for row_id, values in enrollments.items()]
    child_tables = ("progresso_aulas", "avaliacoes")
    tables |= {
        name: [row for row in tables[name] if row[1] not in deleted_ids]
        for name in child_tables
    }
    progress_counts, review_counts = (
        Counter(row[1] for row in tables[name]) for name in child_tables
    )
    return [
        (
            i,
            i in enrollments,
            *enrollments.get(i, [None] * 6),
            outcome_counts[i, True],
            outcome_counts[i, False],
            progress_counts[i],
            review_counts[i],
        )
        for i in all_ids
    ]


def apply_delete_requests(
    tables: dict[str, list[tuple]], requests: list[tuple]
) -> Iterator[tuple]:
    """Apply ``(request, table_name, row_id)`` delete requests to ``tables`` in place and yield their effects."""

    def find_referencing_ids(
        parent_name: str, ids: set[int], on_delete: str
    ) -> Iterator[tuple[str, set[int]]]:
        for child, foreign_key in get_child_tables(parent_name, on_delete):
            column_index = child.columns.index(foreign_key.column)
            yield child.name, {
                row[0] for row in tables[child.name] if row[column_index] in ids
            }

    for request_id, table_name in sorted({request[:2] for request in requests}):
        requested_ids = {
            row_id for request, _, row_id in requests if request == request_id
        }
        existing_ids = requested_ids & {row[0] for row in tables[table_name]}
        yield from (
            (request_id, table_name, row_id, "not_found")
            for row_id in requested_ids - existing_ids
        )
        blocking_rows = [
            (request_id, child, i, "blocks")
            for child, ids in find_referencing_ids(table_name, existing_ids, RESTRICT)
            for i in ids
        ]
        yield from blocking_rows
        delete_queue = [] if blocking_rows else [(table_name, existing_ids)]
        for table, ids in delete_queue:
            delete_queue += find_referencing_ids(table, ids, CASCADE)
            tables[table] = [row for row in tables[table] if row[0] not in ids]
            yield from ((request_id, table, row_id, "deleted") for row_id in ids)
