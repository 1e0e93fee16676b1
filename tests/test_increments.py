"""Check that the cost of an incremental run or micro-batch scales with the changed data, not the table size."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from courselake.jobs import JOBS
from courselake.loading import merges, totals
from courselake.schema import PROGRESSO_AULAS, STORED_TABLES
from courselake.sources.inbox import IncrementalFeed
from courselake.sources.ranges import MAX_RANGES, build_range_predicate
from courselake.sources.tables import open_tables
from courselake.sources.warehouse import Warehouse
from courselake.synthetic.dataset import populate_dataset
from tests import school
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_feed_folders,
    records_moved,
    collect_rows,
    settings,
    parse_utc,
    write_rows,
    write_tables,
)

N = 60_000


def enrollment(i):
    return i, i, 1, date(2024, 1, 1), None, "ativa", Decimal(1)


def make_feed_rows(enrollment_ids, id_offset):
    return {
        "matriculas_mudancas": [
            (
                id_offset + i,
                "update",
                *enrollment(i),
                school.DEFAULT_TIMESTAMP,
                school.DEFAULT_TIMESTAMP,
            )
            for i in enrollment_ids
        ],
        "progresso_envios": [
            (
                id_offset + i,
                i,
                1,
                True,
                school.DEFAULT_TIMESTAMP,
                10,
                school.DEFAULT_TIMESTAMP,
                school.DEFAULT_TIMESTAMP,
            )
            for i in enrollment_ids
        ],
    }


def write_feed_files(folder, enrollment_ids, id_offset):
    for feed, rows in make_feed_rows(enrollment_ids, id_offset).items():
        write_rows(Path(folder, f"{feed}.parquet", f"{id_offset}.parquet"), feed, rows)


@pytest.fixture
def platform(tmp_path):
    """Write a large export whose initial feed files update every enrollment. The folder name requires URI escaping."""
    progress = [(i, i, 1, True, school.DEFAULT_TIMESTAMP, 10) for i in range(N)]
    table_rows = school.TABLE_ROWS | {
        "matriculas": map(enrollment, range(N)),
        "progresso_aulas": progress,
    }
    folder = create_feed_folders(tmp_path / "the source", **table_rows)
    write_feed_files(folder, range(N), 0)
    return folder


@pytest.mark.parametrize(
    "name",
    [
        "stream_dashboard",
        "stream_enrollment_completion",
        "stream_study_sessions",
        "stream_first_day_activity",
    ],
)
def test_single_row_batch_avoids_full_scan(spark, platform, target, name):
    JOBS[name](spark, platform, target=target)
    write_feed_files(platform, [N // 3], N)
    with records_moved(spark) as metrics:
        JOBS[name](spark, platform, target=target)
    assert 0 < metrics["read"] < N / 10


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (merges.merge_enrollment_changes, "matriculas"),
        (merges.upsert_lesson_progress, "progresso_aulas"),
    ],
)
def test_merge_rewrites_only_affected_files(spark, platform, tmp_path, job, table):
    target = str(tmp_path / "the target")

    def run_and_list_files():
        assert job(spark, platform, target=target).count() == N
        return set(Warehouse(spark, target).read(table).inputFiles())

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        initial_files = run_and_list_files()
    paths_on_disk = set(Path(target).rglob("*"))
    assert (
        len(initial_files) == 8
        and run_and_list_files() == initial_files
        and set(Path(target).rglob("*")) == paths_on_disk
    )
    write_feed_files(platform, [N // 3], N)
    updated_files = run_and_list_files()
    assert len(initial_files - updated_files) == len(updated_files - initial_files) == 1
    assert (
        spark.read.parquet(f"{target}/{table}/*").columns
        == STORED_TABLES[table].columns
    )


def test_merge_preserves_source_partition_columns(
    spark, awkward_folder, tmp_path, target
):
    tables = open_tables(spark, awkward_folder)
    for name, column in (("matriculas", "status"), ("matriculas_mudancas", "operacao")):
        tables[name].write.partitionBy(column).parquet(
            str(tmp_path / "source" / f"{name}.parquet")
        )
    merged_df = merges.merge_enrollment_changes(
        spark, str(tmp_path / "source"), target=target
    )
    assert_matches_sql(merged_df, awkward_folder, "merge_enrollment_changes")


def test_early_submission_is_upserted_once_enrollment_arrives(spark, tmp_path, target):
    feeds = make_feed_rows([50], 0)
    early_folder = write_tables(
        tmp_path / "early",
        **school.TABLE_ROWS,
        progresso_envios=feeds["progresso_envios"],
    )
    assert (
        merges.upsert_lesson_progress(spark, early_folder, target=target)
        .where("action <> 'kept'")
        .isEmpty()
    )
    later_folder = write_tables(
        tmp_path / "later",
        **school.TABLE_ROWS,
        matriculas_mudancas=feeds["matriculas_mudancas"],
    )
    changed_df = merges.upsert_lesson_progress(
        spark, later_folder, target=target
    ).where("action <> 'kept'")
    assert collect_rows(changed_df.select("matricula_id", "action")) == [
        (50, "inserted")
    ]
    assert (
        Warehouse(spark, target).read("progresso_aulas").columns
        == PROGRESSO_AULAS.columns
    )


def test_incremental_feed_returns_each_row_exactly_once(spark, tmp_path, target):
    folder = create_feed_folders(tmp_path / "source")
    warehouse = Warehouse(spark, target)

    def write_changes(*days):
        rows = [
            (
                day,
                "delete",
                1,
                *[None] * 6,
                school.DEFAULT_TIMESTAMP,
                parse_utc(f"2024-09-{day}"),
            )
            for day in days
        ]
        write_rows(
            Path(folder, "matriculas_mudancas.parquet", f"{days[0]}.parquet"),
            "matriculas_mudancas",
            rows,
        )

    def consume(cutoff=None):
        feed = IncrementalFeed(
            open_tables(spark, folder),
            "matriculas_mudancas",
            warehouse,
            totals.CONSUMED_FILES,
            cutoff,
        )
        warehouse.commit(append=feed.receipts)
        return sorted(row[0] for row in collect_rows(feed.rows))

    assert consume() == []
    write_changes(20, 15, 25)
    assert [
        consume(parse_utc("2024-09-20")),
        consume(parse_utc("2024-09-20")),
        consume(),
        consume(),
    ] == [[15], [], [20, 25], []]
    write_changes(19)
    assert consume() == [19]


@pytest.mark.parametrize(
    "keys",
    [[], [None], [5, None], [-(2**63), 0, 2**63 - 1], list(range(-9000, 9000, 7))],
)
def test_range_predicate_covers_non_null_keys_within_max_ranges(spark, keys):
    df = spark.createDataFrame([(key,) for key in keys], "key bigint")
    predicate = build_range_predicate(df, "key")
    assert predicate.count("OR") < MAX_RANGES
    assert_same_rows(df.where(predicate), df.dropna())
