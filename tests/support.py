"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from courselake.crosscheck import get_duckdb_query
from courselake.operators import joins
from courselake.schema import MONEY_TYPE, TABLES

FEEDS = ("matriculas_mudancas", "progresso_envios")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    MONEY_TYPE: pa.decimal128(10, 2),
}


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_rows(path: Path, table: str, rows: Iterable[Sequence]) -> None:
    schema = pa.schema(
        (field.name, _ARROW_TYPES[field.type]) for field in TABLES[table].fields
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(folder: Path, **table_rows: Iterable[Sequence] | None) -> str:
    """Write an export folder. Omitted tables are written empty, and tables passed as ``None`` are skipped."""
    for name in TABLES:
        if table_rows.get(name, ()) is not None:
            write_rows(folder / f"{name}.parquet", name, table_rows.get(name, ()))
    return str(folder)


def create_feed_folders(folder: Path, **table_rows: Iterable[Sequence]) -> str:
    """Write an export folder with an empty landing directory for each of the two feeds."""
    for feed in FEEDS:
        (folder / f"{feed}.parquet").mkdir(parents=True)
    return write_tables(folder, **table_rows | dict.fromkeys(FEEDS))


def make_delivery_rows(
    *lines: tuple[str, str | None], lote_id: int = 1, first_line: int = 1
) -> list[tuple]:
    """Build ``linhas_csv`` rows from ``(tabela, texto)`` pairs."""
    return [
        (i, lote_id, table, text, parse_utc("2024-09-01"))
        for i, (table, text) in enumerate(lines, start=first_line)
    ]


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, preserving order, with timestamps in UTC."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def query_duckdb(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{folder}/{name}.parquet')"
            )
        return pa.table(connection.sql(sql).arrow())


def query_duckdb_rows(folder: str, sql: str) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in query_duckdb(folder, sql).columns))
    )


def _to_multiset(rows: Iterable[Sequence]) -> Counter:
    def normalize(value: object) -> object:
        return (
            round(value, 10)
            if isinstance(value, float)
            else tuple(value) if isinstance(value, list) else value
        )

    return Counter(tuple(map(normalize, row)) for row in rows)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, ignoring order."""
    actual_counts, expected_counts = (
        _to_multiset(collect_rows(rows) if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert (
        not extra and not missing
    ), f"{len(extra)} extra: {extra[:4]}; {len(missing)} missing: {missing[:4]}"


def get_expected_schema(name: str) -> str:
    """Return the output schema (column names and types) that a job's callers rely on."""
    lines = (
        Path(__file__)
        .with_name("result_schemas.txt")
        .read_text(encoding="utf-8")
        .splitlines()
    )
    return dict(line.split(": ") for line in lines)[name]


def format_schema(df: DataFrame) -> str:
    return ", ".join(f"{column} {dtype}" for column, dtype in df.dtypes)


def assert_matches_sql(df: DataFrame, folder: str, name: str) -> None:
    expected = query_duckdb(folder, get_duckdb_query(name))
    assert df.columns == expected.column_names
    assert_same_rows(df, zip(*(column.to_pylist() for column in expected.columns)))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@contextmanager
def records_moved(spark: SparkSession) -> Iterator[Counter]:
    """Count the records ``read`` from files and ``written`` to files or shuffles by the stages run in the block."""
    context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_job_id = context.dagScheduler().nextJobId()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    store = context.statusStore()
    jobs = [
        tracker.getJobInfo(job_id)
        for job_id in range(first_job_id, context.dagScheduler().nextJobId())
    ]
    # In long sessions Spark soon evicts skipped stages, which processed no records. Every stage that ran must remain.
    retained_stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    assert all(
        len(retained_stage_ids.intersection(job.stageIds))
        >= store.job(job.jobId).numCompletedStages()
        for job in jobs
    )
    for stage in map(store.lastStageAttempt, retained_stage_ids):
        metrics.update(
            read=stage.inputRecords(),
            written=stage.outputRecords() + stage.shuffleWriteRecords(),
        )


@contextmanager
def large_table_paths(spark: SparkSession) -> Iterator[None]:
    """Force the large-table code paths: disable auto-broadcast joins and lower the hot-key threshold to three rows."""
    with pytest.MonkeyPatch.context() as patch, settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        patch.setattr(joins, "PROBE_FRACTION", 1.0)
        patch.setattr(joins, "MIN_HOT_ROWS", 3)
        patch.setattr(joins, "HOT_PARTITION_SHARE", 0)
        yield


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable[[str], None]
) -> dict[str, Future]:
    """Run ``check`` concurrently for the ``name`` parameter of every selected test that uses the calling fixture.

    Jobs on tiny tables spend most of their time waiting for Spark's scheduler. Each test calls ``result()`` on its
    own future, which re-raises any exception from its check.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(check, name)
            for name in (item.callspec.params["name"] for item in tests)
        }
