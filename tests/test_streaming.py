"""Streaming results match batch results for any micro-batch split, and across restarts and crashes."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import product

import pytest
from pyspark.errors import StreamingQueryException

from courselake.jobs import JOBS
from courselake.schema import PROGRESSO_ENVIOS
from courselake.sources.warehouse import Warehouse, open_exclusive_warehouse
from courselake.streaming import player, runner
from courselake.streaming.runner import LAST_BATCH_KEY, MicroBatch, TriggerConfig
from tests import awkward
from tests.support import (
    FEEDS,
    assert_matches_sql,
    assert_same_rows,
    run_checks_concurrently,
    query_duckdb_rows,
    create_feed_folders,
    parse_utc,
    write_rows,
)

ONE_FILE_PER_BATCH = TriggerConfig(batch_bytes=1)


@pytest.fixture(scope="module")
def crash_runs(request, spark, awkward_folder, tmp_path_factory):
    """Run each stream on five files, one per batch. Batch 1 crashes once before its commit, and batch 2 after its commit."""
    root = tmp_path_factory.mktemp("streams")
    rows = awkward.build_edge_case_tables(seed=1)
    original_commit = MicroBatch.commit
    crashed_roots = set()
    for feed in FEEDS:
        random.Random(4).shuffle(rows[feed])

    def crashing_commit(batch, **changes):
        if batch.number == 1 and batch.warehouse.root not in crashed_roots:
            crashed_roots.add(batch.warehouse.root)
            raise InterruptedError("power cut before the commit")
        original_commit(batch, **changes)
        if batch.number == 2:
            raise InterruptedError("power cut after the commit")

    def check_recovery(job_name):
        source = create_feed_folders(root / job_name, **rows)
        target = str(root / job_name / "target")
        run_job = partial(
            JOBS[job_name], spark, source, target=target, pace=ONE_FILE_PER_BATCH
        )

        def write_input_files(*file_indices):
            for feed, i in product(FEEDS, file_indices):
                write_rows(
                    root / job_name / f"{feed}.parquet" / f"{i}.parquet",
                    feed,
                    rows[feed][i::5],
                )

        write_input_files(0, 1, 2)
        for crash_point in ("before", "after"):
            with pytest.raises(
                StreamingQueryException, match=f"power cut {crash_point}"
            ):
                run_job()
        write_input_files(3, 4)
        assert_matches_sql(run_job(), awkward_folder, job_name)

        snapshot = Warehouse(spark, target)
        assert snapshot.marks[LAST_BATCH_KEY] == 4
        assert all(len(table.paths) <= 2 for table in snapshot.tables.values())
        run_job()
        assert Warehouse(spark, target).version == snapshot.version

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(runner, "FOLDERS_PER_MERGE", 2)
        patch.setattr(MicroBatch, "commit", crashing_commit)
        return run_checks_concurrently(request, check_recovery)


def test_every_submission_is_accepted_or_quarantined_exactly_once(
    spark, awkward_folder, target
):
    player.stream_progress_quarantine(spark, awkward_folder, target=target)
    warehouse = Warehouse(spark, target)
    processed_df = warehouse.read(player.ACCEPTED).unionByName(
        warehouse.read(player.QUARANTINED).drop("rules")
    )
    assert_same_rows(
        processed_df,
        query_duckdb_rows(awkward_folder, "SELECT DISTINCT * FROM progresso_envios"),
    )


def test_late_submission_merges_two_sessions(spark, tmp_path, target):
    source = create_feed_folders(tmp_path / "source")

    def ingest_and_get_sessions(*submissions):
        received_at = parse_utc("2024-09-09")
        rows = [
            (
                i,
                7,
                lesson_id,
                False,
                None,
                0,
                parse_utc(f"2024-09-01 {event_time}"),
                received_at,
            )
            for i, lesson_id, event_time in submissions
        ]
        write_rows(
            tmp_path / "source" / "progresso_envios.parquet" / f"{rows[0][0]}.parquet",
            "progresso_envios",
            rows,
        )
        return player.stream_study_sessions(spark, source, target=target)

    ten_am = parse_utc("2024-09-01 10:00")
    eleven_am = parse_utc("2024-09-01 11:00")
    assert_same_rows(
        ingest_and_get_sessions((1, 5, "10:00"), (2, 5, "11:00")),
        [(7, ten_am, ten_am, 1, 1), (7, eleven_am, eleven_am, 1, 1)],
    )
    assert_same_rows(
        ingest_and_get_sessions((3, None, "10:30")), [(7, ten_am, eleven_am, 3, 1)]
    )


def test_processing_time_trigger_publishes_while_stream_is_running(
    spark, awkward_folder, target
):
    trigger = TriggerConfig(every="1 second")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            player.stream_lesson_activity,
            spark,
            awkward_folder,
            target=target,
            pace=trigger,
        )
        try:
            deadline = time.monotonic() + 120
            while (
                not Warehouse(spark, target).version
                and not future.done()
                and time.monotonic() < deadline
            ):
                time.sleep(0.2)
            published_df = player.LESSON_ACTIVITY_TABLE.read(Warehouse(spark, target))
            assert_matches_sql(published_df, awkward_folder, "stream_lesson_activity")
            assert not future.done()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_same_rows(future.result(), published_df)


def test_accepts_streaming_dataframe_source_and_preserves_session_config(
    spark, awkward_folder
):
    stream_df = spark.readStream.schema(PROGRESSO_ENVIOS.ddl).parquet(
        f"{awkward_folder}/progresso_envios.*"
    )
    original_conf = spark.conf.getAll
    activity_df = player.stream_lesson_activity(spark, {"progresso_envios": stream_df})
    assert_matches_sql(activity_df, awkward_folder, "stream_lesson_activity")
    assert spark.conf.getAll == original_conf


def test_resuming_without_checkpoint_raises(spark, awkward_folder, target):
    open_exclusive_warehouse(spark, target, "stream_lesson_activity").commit(
        marks={LAST_BATCH_KEY: 3}
    )
    with pytest.raises(RuntimeError, match="new target"):
        player.stream_lesson_activity(spark, awkward_folder, target=target)
