"""Check that each data quality rule detects its violation. All people, addresses and violations are synthetic."""

from datetime import date
from decimal import Decimal

from courselake.crosscheck import get_duckdb_query
from courselake.quality.audits import audit_stored_tables
from courselake.quality.lines import check_value_domains
from courselake.schema import STORED_TABLES
from courselake.sources.tables import open_tables
from tests import school
from tests.support import (
    assert_same_rows,
    make_delivery_rows,
    query_duckdb_rows,
    collect_rows,
    write_tables,
)

TIMESTAMP_TEXT = "2024-01-01 10:00:00"
CSV_LINE_CASES = [
    ("alunos", f"10,Ivo,ivo@x.example,1900-01-01,{TIMESTAMP_TEXT}", []),
    ("alunos", f"11,\t,teacher1@school.example,2024-08-31,{TIMESTAMP_TEXT}", []),
    (
        "alunos",
        f"12,  ,STUDENT1@school.example,2024-09-01,{TIMESTAMP_TEXT}",
        ["blank", "unique", "birth_date"],
    ),
    ("alunos", '13,"","a@x.example\n",1990-02-30,', ["required", "email", "type"]),
    ("categorias", "10,dados,", []),
    ("categorias", "1,Outra,", ["primary_key"]),
    ("categorias", "11,Gêmea,", ["primary_key", "unique"]),
    ("categorias", '011,"Gêmea",', ["primary_key", "unique"]),
    ("categorias", "10,dados", ["malformed"]),
    ("Categorias", "12,Nova,", ["malformed"]),
    ("categorias", None, ["malformed"]),
    ("cursos", f"10,Novo,,10,1,-0.004,1,iniciante,{TIMESTAMP_TEXT}", []),
    (
        "cursos",
        f"11,Novo,,77,78,-0.005,1,Iniciante,{TIMESTAMP_TEXT}",
        ["foreign_key", "range", "enum"],
    ),
    ("aulas", "10,1,Curta,40000,5,video", ["type"]),
    ("matriculas", "10,10,11,2024-01-02,2024-01-02,ativa,0", []),
    ("matriculas", "11,11,10,2024-01-02,2024-01-01,ativa,0", ["date_order"]),
    ("progresso_aulas", "10,10,10,false,,6", ["watch_time"]),
    ("progresso_aulas", "11,10,1,true,,10", ["completion_flag"]),
    ("progresso_aulas", "12,10,2,true,ontem,10", ["type"]),
    ("progresso_aulas", "13,10,77,false,,999", ["foreign_key"]),
    ("avaliacoes", f"10,10,10,5,,{TIMESTAMP_TEXT}", ["review_course"]),
    ("avaliacoes", f"11,3,1,1,,{TIMESTAMP_TEXT}", []),
]


def test_birth_dates_are_validated_against_as_of_date(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        linhas_csv=make_delivery_rows(
            ("alunos", f"1,Ivo,ivo@x.example,2030-01-01,{TIMESTAMP_TEXT}")
        ),
    )
    assert check_value_domains(spark, folder, as_of=date(2029, 12, 31)).count() == 1
    assert check_value_domains(spark, folder, as_of=date(2030, 1, 1)).count() == 0


def test_valid_tables_pass_audit(spark, school_folder):
    assert collect_rows(audit_stored_tables(spark, school_folder)) == []


def test_audit_detects_all_injected_violations(spark, tmp_path):
    day = date(2024, 1, 2)
    timestamp = school.DEFAULT_TIMESTAMP
    zero_amount = Decimal(0)
    invalid_cases = [
        (
            "alunos",
            (10, "x" * 101, "Twin@x.example", date(1899, 12, 31), timestamp),
            ["type", "unique", "birth_date"],
        ),
        (
            "alunos",
            (11, " ", "twin@x.example", day, None),
            ["blank", "unique", "required"],
        ),
        ("instrutores", (10, "é" * 100, "a@b.c", "Dados", None), ["email"]),
        ("categorias", (10, "Uma", None), ["primary_key"]),
        ("categorias", (10, "uma", None), ["primary_key"]),
        (
            "cursos",
            (10, "Novo", None, 10, 77, Decimal("-0.01"), 1, "avançado", timestamp),
            ["foreign_key", "range", "enum"],
        ),
        (
            "matriculas",
            (10, 4, None, day, date(2024, 1, 1), "ativa", zero_amount),
            ["required", "date_order"],
        ),
        (
            "progresso_aulas",
            (10, 3, 1, False, timestamp, 11),
            ["completion_flag", "watch_time"],
        ),
        ("avaliacoes", (10, 3, 2, 6, None, timestamp), ["review_course", "range"]),
        ("avaliacoes", (11, 77, 2, 5, None, timestamp), ["foreign_key"]),
    ]
    table_rows = {
        name: rows + [row for table, row, _ in invalid_cases if table == name]
        for name, rows in school.TABLE_ROWS.items()
    }
    expected = [
        (table, row[0], rule) for table, row, rules in invalid_cases for rule in rules
    ]
    folder = write_tables(tmp_path, **table_rows)
    assert_same_rows(audit_stored_tables(spark, folder), expected)
    assert_same_rows(
        query_duckdb_rows(folder, get_duckdb_query("audit_stored_tables")), expected
    )


def test_audit_detects_values_that_overflow_column_type(spark, school_folder):
    tables = open_tables(spark, school_folder)
    overflow_df = tables.modulos.selectExpr(
        "id", "curso_id", "titulo", "IF(id = 4, 40000, ordem) AS ordem", "descricao"
    )
    source = {name: tables[name] for name in STORED_TABLES} | {"modulos": overflow_df}
    assert collect_rows(audit_stored_tables(spark, source)) == [("modulos", 4, "type")]
