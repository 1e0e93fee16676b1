"""Tests for CSV dumps, multiline CSV ingestion and JSON documents. The edge-case strings are synthetic."""

import csv
import json
from datetime import date
from pathlib import Path

import pytest

from courselake.loading import dumps, ingest
from courselake.schema import STORED_TABLES
from courselake.sources.tables import open_tables
from courselake.sources.warehouse import Warehouse
from tests import school
from tests.support import (
    assert_same_rows,
    collect_rows,
    settings,
    parse_utc,
    write_tables,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " a ",
    '"',
    '""',
    '"a"',
    'a"b',
    "a,b",
    "\\",
    '\\"',
    "\\N",
    "null",
    "#x",
    "\ufeffa",
    "e\u0301🙂",
]
EDGE_CASE_TEXTS += [
    "\n",
    "a\nb",
    "a\r\nb\r\n",
    "a\rb",
    "\r",
    "\t",
    "a\0b",
    '"\0"',
    '{"id": 1}',
    "\u2028",
    "x" * 100_000,
]
REVIEW_TIMESTAMP = parse_utc("2024-03-31 01:30:00.000001")
REVIEWS = [
    (i, i, 1, 5, text, REVIEW_TIMESTAMP) for i, text in enumerate(EDGE_CASE_TEXTS)
]


def test_dump_is_standard_csv_and_round_trips_all_values(spark, tmp_path, target):
    edge_case_tables = {
        "avaliacoes": REVIEWS,
        "categorias": [(i, text, text) for i, text in enumerate(EDGE_CASE_TEXTS)],
    }
    folder = write_tables(tmp_path / "source", **school.TABLE_ROWS | edge_case_tables)
    dumps.dump_tables(spark, folder, target=str(tmp_path / "dump"))
    (csv_path,) = (tmp_path / "dump" / "avaliacoes").glob("*.csv")
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        header, *records = csv.reader(csv_file, quoting=csv.QUOTE_NOTNULL)
    assert header == STORED_TABLES["avaliacoes"].columns
    assert [record[4:] for record in records] == [
        [text, "2024-03-31 01:30:00.000001+00:00"] for text in EDGE_CASE_TEXTS
    ]

    with settings(spark, {"spark.sql.session.timeZone": "Europe/Lisbon"}):
        dumps.restore_tables(spark, str(tmp_path / "dump"), target=target)
    for name in STORED_TABLES:
        assert_same_rows(
            open_tables(spark, target)[name], open_tables(spark, folder)[name]
        )


def test_restore_raises_on_value_mismatch(spark, school_folder, monkeypatch):
    original_read = dumps.read_export
    monkeypatch.setattr(
        dumps,
        "read_export",
        lambda *args: original_read(*args).replace("Mobile", "Mobile "),
    )
    with pytest.raises(dumps.RestoreMismatchError) as exc_info:
        dumps.dump_and_restore_tables(spark, school_folder)
    assert set(collect_rows(exc_info.value.differences)) == {("categorias", 2)}


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_quoted_line_breaks_do_not_split_records(spark, tmp_path, target, line_end):
    timestamp = "2024-01-01 00:00:00"
    multiline_comment = line_end.join(
        ["long " * 20_000, f"7,7,1,1,looks like a record,{timestamp}", "end"]
    )
    comments = [multiline_comment, line_end, f'a "b"{line_end * 2}"c"', "ok"]
    escaped = [text.replace('"', '""') for text in comments]
    records = [f'{i},{i},1,5,"{text}",{timestamp}' for i, text in enumerate(escaped)]
    unclosed_record = '8,8,1,5,"never closed'
    lines_by_file = {
        "tabela=avaliacoes/a.csv": [
            records[1],
            unclosed_record,
            f"9,9,1,5,,{timestamp}",
            records[0],
            *records[2:],
            unclosed_record,
        ],
        "tabela=categorias/a.csv": ['1,"two', 'lines","and', 'more"', "2,plain,"],
        "tabela=categorias/b.csv": ["3,alone,"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(line_end.join([*lines, ""]).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        ingest.ingest_csv_folder(spark, str(tmp_path / "in"), target=target)
    tables = open_tables(spark, target)
    assert_same_rows(
        tables.avaliacoes.select("id", "comentario"), [*enumerate(comments), (9, None)]
    )
    multiline_row = (1, f"two{line_end}lines", f"and{line_end}more")
    assert_same_rows(
        tables.categorias, [multiline_row, (2, "plain", None), (3, "alone", None)]
    )
    assert (
        collect_rows(Warehouse(spark, target).read(ingest.QUARANTINE).select("texto"))
        == [(unclosed_record,)] * 2
    )
