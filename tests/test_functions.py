"""Tests for column expressions, using Python's exact arithmetic and text handling as the reference."""

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, sort_array

from courselake.functions import dates, exact, text
from courselake.functions.records import parse_field, split_record
from courselake.schema import MONEY_TYPE, Field
from tests.support import collect_rows, settings, parse_utc

CENT = Decimal("0.01")


def evaluate_expression(spark, rows, schema, expression):
    return [
        value
        for (value,) in collect_rows(
            spark.createDataFrame(rows, schema).select(expression)
        )
    ]


def test_ratio_rounds_half_up_without_double_rounding(spark):
    rng = random.Random(1)
    pairs = [(201, 200), (805, 201), (1, 200), (0, 3)]
    pairs += [(rng.randrange(5000), rng.randrange(1, 400)) for _ in range(2000)]
    actual = evaluate_expression(
        spark, pairs, "n bigint, d bigint", exact.rounded_ratio(col("n"), col("d"))
    )
    assert actual == [(Decimal(n) / d).quantize(CENT, ROUND_HALF_UP) for n, d in pairs]


def test_percentage_is_null_for_zero_or_null_denominator(spark):
    rows = [(1, 32), (0, 0), (1, None), (10**13, 3 * 10**13)]
    actual = evaluate_expression(
        spark, rows, "n bigint, d bigint", exact.percentage(col("n"), col("d"))
    )
    assert actual == [Decimal("3.13"), None, None, Decimal("33.33")]


def test_discounts_round_half_cents_to_even(spark):
    rows = [
        (cents * CENT, percent)
        for cents in (*range(120), 1990, 9999999999)
        for percent in range(21)
    ]
    actual = evaluate_expression(
        spark,
        rows,
        f"price {MONEY_TYPE}, percent int",
        exact.apply_discount(col("price"), col("percent")),
    )
    assert actual == [
        (price * (100 - percent) / 100).quantize(CENT, ROUND_HALF_EVEN)
        for price, percent in rows
    ]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kathmandu", "America/New_York"])
def test_date_functions_use_utc_regardless_of_session_time_zone(spark, zone):
    timestamps = [
        parse_utc("2024-03-09 23:59:59.999999"),
        parse_utc("2024-03-10"),
        parse_utc("1969-12-31 23:30:00"),
    ]
    ts_col = col("at")
    columns = [
        dates.utc_date(ts_col),
        dates.utc_midnight(dates.utc_date(ts_col)),
        dates.period_start(ts_col, dates.HOUR),
    ]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        df = spark.createDataFrame([(ts,) for ts in timestamps], "at timestamp")
        actual = collect_rows(
            df.select(*columns, dates.add_duration(ts_col, dates.DAY))
        )
    assert actual == [
        (
            ts.date(),
            parse_utc(str(ts.date())),
            ts.replace(minute=0, second=0, microsecond=0),
            ts + timedelta(days=1),
        )
        for ts in timestamps
    ]


def test_naive_datetime_is_treated_as_utc():
    assert dates.to_epoch_micros(datetime(1970, 1, 1, 0, 0, 1)) == 1_000_000


@pytest.mark.parametrize(
    ("pattern", "matches"),
    [
        ("ATELIÊ", ["Um ateliê"]),
        ("atelie", []),
        ("u%ê", ["Um ateliê"]),
        ("a_b", ["a_b", "a\nb", "a\\b"]),
        (r"a\_b", ["a_b"]),
        (r"\U\m", ["Um ateliê"]),
        ("\\\\", ["a\\b"]),
        (r"0\%", ["100%"]),
        ("' OR '1' = '1", []),
    ],
)
def test_title_patterns(spark, pattern, matches):
    titles = ["Um ateliê", "a_b", "a\nb", "a\\b", "100%"]
    actual = evaluate_expression(
        spark,
        [(t,) for t in titles],
        "t string",
        text.contains_pattern(col("t"), pattern),
    )
    assert [title for title, is_match in zip(titles, actual) if is_match] == matches


def test_trigrams_never_span_words(spark):
    actual = evaluate_expression(
        spark,
        [("A b-CD 𝒜",), ("--",), ("",)],
        "t string",
        sort_array(text.trigrams(col("t"))),
    )
    assert actual == [
        sorted(["  a", " a ", "  b", " b ", "  c", " cd", "cd ", "  𝒜", " 𝒜 "]),
        [],
        [],
    ]


def test_normalize_email_lowercases_and_strips_only_plus_tag(spark):
    emails = [("Ana+a+b@X.example",), ("+a@x.example",), ("a.b@x.example",)]
    normalized = evaluate_expression(
        spark, emails, "e string", text.normalize_email(col("e"))
    )
    assert normalized == ["ana@x.example", "@x.example", "a.b@x.example"]


@example_settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('a ,"\\\n\ré😀', max_size=6), min_size=1, max_size=5),
        min_size=30,
        max_size=60,
    )
)
def test_csv_records_round_trip(spark, records):
    def to_csv_row(fields, quoting):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        return (buffer.getvalue(),)

    lines = [
        to_csv_row(fields, quoting)
        for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
        for fields in records
    ]
    expected = [[field or None for field in fields] for fields in records] * 2
    assert (
        evaluate_expression(spark, lines, "line string", expr(split_record("line")))
        == expected
    )


def test_split_record_returns_null_for_malformed_quotes(spark):
    lines = [
        (line,)
        for line in ('a"b,c', '"a"b,c', '"a,c', ' "a",c', '"a" ,c', '"', '"""', None)
    ]
    assert evaluate_expression(
        spark, lines, "line string", expr(split_record("line"))
    ) == [None] * len(lines)


def test_split_record_handles_long_field_with_many_escaped_quotes(spark):
    value = 'a",' * 200_000
    lines = [
        ('1,"' + value.replace('"', '""') + '"',),
        ('1,"' + value.replace('"', '""'),),
    ]
    assert evaluate_expression(
        spark, lines, "line string", expr(split_record("line"))
    ) == [["1", value], None]


@pytest.mark.parametrize(
    ("field", "readable", "unreadable"),
    [
        (
            Field("x", "smallint"),
            {"-32768": -32768, "0" * 50 + "7": 7},
            ["32768", "+1", " 1", "1\n", "1.0", "٣", "-"],
        ),
        (
            Field("x", "bigint"),
            {str(2**63 - 1): 2**63 - 1, "-0": 0},
            [str(2**63), "1e3", "1L"],
        ),
        (
            Field("x", MONEY_TYPE),
            {
                "2.675": Decimal("2.68"),
                "-0.005": Decimal("-0.01"),
                "0.004" + "9" * 60: Decimal(0),
                "0" * 60 + "1": 1,
            },
            ["99999999.995", "1.", ".5", "1e2", "NaN", "9" * 60],
        ),
        (
            Field("x", "boolean"),
            {"true": True, "false": False},
            ["TRUE", "t", "1", "true "],
        ),
        (
            Field("x", "date"),
            {
                "0001-01-01": date(1, 1, 1),
                "1582-10-10": date(1582, 10, 10),
                "2024-02-29": date(2024, 2, 29),
            },
            ["0000-01-01", "2023-02-29", "2024-1-5", "2024-01-01 00:00:00"],
        ),
        (
            Field("x", "timestamp"),
            {"9999-12-31 23:59:59": parse_utc("9999-12-31 23:59:59")},
            [
                "2024-01-01 24:00:00",
                "2024-01-01 00:00:60",
                "2024-01-01T00:00:00",
                "2024-01-01",
                "2024-04-31 00:00:00",
            ],
        ),
        (
            Field("x", "string", max_length=2),
            {"é😀": "é😀", "ab   ": "ab   "},
            ["abc", " ab", "ab\t"],
        ),
    ],
)
def test_parse_field_accepts_only_strict_formats(spark, field, readable, unreadable):
    rows = [(value,) for value in (*readable, *unreadable)]
    actual = evaluate_expression(spark, rows, "x string", expr(parse_field("x", field)))
    assert actual == [*readable.values(), *[None] * len(unreadable)]
