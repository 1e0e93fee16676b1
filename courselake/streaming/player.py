"""Streaming validation and metrics over the lesson player's submissions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    size,
    when,
    zeroifnull,
)

from courselake.functions.dates import HOUR, add_duration, period_index, period_start
from courselake.functions.exact import percentage
from courselake.operators.frames import select_with_join_key, union_all
from courselake.operators.joins import skew_aware_join
from courselake.operators.sizes import broadcast_if_small
from courselake.plans.curriculum import compute_course_lengths, get_course_lessons
from courselake.quality.submissions import with_violated_rules
from courselake.sources.ranges import build_range_predicate
from courselake.sources.scratch import materialize
from courselake.sources.tables import TableSource, open_tables
from courselake.sources.warehouse import ClusteredRows, open_exclusive_warehouse
from courselake.streaming.runner import (
    MicroBatch,
    KeyedTable,
    TriggerConfig,
    deduplicate_stream,
    read_feed_stream,
    run_stream,
)

SESSION_GAP = timedelta(minutes=30)

ACCEPTED = "accepted_submissions"
QUARANTINED = "quarantined_submissions"
SLOTS = "activity_slots"
COMPLETIONS = "submitted_completions"
ENROLLMENTS = "enrollment_courses"
LESSONS = "lesson_courses"
STORED_COMPLETIONS = "exported_completions"
LESSON_ACTIVITY_TABLE = KeyedTable(
    "lesson_activity", ("aula_id", "hour_start"), additive=True
)
STUDY_SESSIONS_TABLE = KeyedTable("study_sessions", ("matricula_id",))
ENROLLMENT_COMPLETION_TABLE = KeyedTable("enrollment_completion", ("matricula_id",))


def stream_progress_quarantine(
    spark: SparkSession,
    source: TableSource,
    *,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Validate incoming submissions and return one row per rule violation.

    Each submission is written exactly once, unchanged, to ``accepted_submissions`` or ``quarantined_submissions``.
    """
    tables = open_tables(spark, source)
    warehouse = open_exclusive_warehouse(spark, target, "stream_progress_quarantine")

    def process_batch(batch: MicroBatch) -> None:
        validated_df = with_violated_rules(batch.rows, tables.aulas)
        is_valid = size("rules") == 0
        batch.commit(
            append={
                ACCEPTED: validated_df.where(is_valid).drop("rules"),
                QUARANTINED: validated_df.where(~is_valid),
            }
        )

    run_stream(
        deduplicate_stream(read_feed_stream(tables, "progresso_envios", pace)),
        warehouse,
        process_batch,
        pace,
    )
    return warehouse.read(QUARANTINED).select(
        "envio_id", explode("rules").alias("rule"), "recebido_em"
    )


def stream_lesson_activity(
    spark: SparkSession,
    source: TableSource,
    *,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Count submissions, completions and late arrivals (over an hour) per lesson and UTC hour of event time."""
    warehouse = open_exclusive_warehouse(spark, target, "stream_lesson_activity")
    event_time = col("ocorrido_em")
    hour_start = period_start(event_time, HOUR)
    is_late = col("recebido_em") > add_duration(event_time, HOUR)
    submissions_df = (
        read_feed_stream(open_tables(spark, source), "progresso_envios", pace)
        .dropna(subset=["aula_id", "ocorrido_em"])
        .select(
            "envio_id",
            "aula_id",
            hour_start.alias("hour_start"),
            "concluida",
            is_late.alias("is_late"),
        )
    )

    def process_batch(batch: MicroBatch) -> None:
        counts_df = batch.rows.groupBy("aula_id", "hour_start").agg(
            count("*").alias("n_submissions"),
            count_if("concluida").alias("n_completed"),
            count_if("is_late").alias("n_late"),
        )
        batch.commit(upsert={LESSON_ACTIVITY_TABLE: counts_df})

    run_stream(deduplicate_stream(submissions_df), warehouse, process_batch, pace)
    return LESSON_ACTIVITY_TABLE.read(warehouse)


def stream_study_sessions(
    spark: SparkSession,
    source: TableSource,
    *,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Group each enrollment's submissions into study sessions, split by inactivity gaps of over 30 minutes.

    A late submission can merge two sessions, so each batch rebuilds the sessions of the affected enrollments. Spark's
    built-in session windows would either require a watermark or rewrite every session in every batch.
    """
    warehouse = open_exclusive_warehouse(spark, target, "stream_study_sessions")
    submissions_df = (
        read_feed_stream(open_tables(spark, source), "progresso_envios", pace)
        .dropna(subset=["matricula_id", "ocorrido_em"])
        .select("envio_id", "matricula_id", "aula_id", "ocorrido_em")
    )

    def process_batch(batch: MicroBatch) -> None:
        slot = period_index(col("ocorrido_em"), SESSION_GAP).alias("slot")
        aggs = [
            F.min("ocorrido_em").alias("first"),
            F.max("ocorrido_em").alias("last"),
            count("*").alias("n"),
        ]
        slots_df = new_slots_df = materialize(
            batch.rows.groupBy("matricula_id", slot, "aula_id").agg(*aggs)
        )
        if SLOTS in warehouse:
            in_range_df = warehouse.read(SLOTS).where(
                build_range_predicate(new_slots_df, "matricula_id")
            )
            history_df = skew_aware_join(
                in_range_df,
                new_slots_df.select("matricula_id").distinct(),
                "matricula_id",
                "left_semi",
            )
            slots_df = slots_df.unionByName(materialize(history_df))
        batch.commit(
            append={SLOTS: ClusteredRows(new_slots_df, "matricula_id")},
            upsert={STUDY_SESSIONS_TABLE: _sessionize(slots_df)},
        )

    run_stream(deduplicate_stream(submissions_df), warehouse, process_batch, pace)
    return STUDY_SESSIONS_TABLE.read(warehouse)


def _sessionize(slots_df: DataFrame) -> DataFrame:
    """Build sessions from activity pre-aggregated by enrollment, time slot and lesson.

    A slot is no longer than the session gap, so it never spans two sessions. The window therefore sorts at most 48 rows
    per enrollment per day, regardless of the number of submissions.
    """
    slot_window = Window.partitionBy("matricula_id").orderBy("slot")
    is_same_session = col("first") <= add_duration(
        lag("last").over(slot_window), SESSION_GAP
    )
    slot_sessions_df = (
        slots_df.groupBy("matricula_id", "slot")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("start", when(is_same_session, None).otherwise(col("first")))
        .select(
            "matricula_id", "slot", F.max("start").over(slot_window).alias("started_at")
        )
    )
    return (
        slots_df.join(slot_sessions_df, ["matricula_id", "slot"])
        .groupBy("matricula_id", "started_at")
        .agg(
            F.max("last").alias("ended_at"),
            F.sum("n").alias("n_submissions"),
            count_distinct("aula_id").alias("n_lessons"),
        )
    )


def stream_enrollment_completion(
    spark: SparkSession,
    source: TableSource,
    *,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the percentage of course lessons completed for every enrollment that has submissions.

    A lesson counts as completed once a stored row or any submission marks it complete with a completion time.
    Completions are never reverted.

    The first run snapshots the required data from the stored tables, clustered by id. Batches read only the relevant
    key ranges of those snapshots, so picking up later changes to the stored tables requires a new target.
    """
    tables = open_tables(spark, source)
    warehouse = open_exclusive_warehouse(spark, target, "stream_enrollment_completion")
    is_completion = col("concluida") & col("data_conclusao").isNotNull()
    # Non-completions get a null lesson id. One survives deduplication, so the enrollment still appears in the output.
    updates_df = (
        read_feed_stream(tables, "progresso_envios", pace)
        .where("matricula_id IS NOT NULL")
        .select("matricula_id", when(is_completion, col("aula_id")).alias("aula_id"))
    )
    if ENROLLMENTS not in warehouse:
        lessons_df = materialize(get_course_lessons(tables.modulos, tables.aulas))
        course_lengths_df = compute_course_lengths(lessons_df).drop("n_minutes")
        enrollments_df = skew_aware_join(
            select_with_join_key(tables.matriculas, "matricula_id", "curso_id"),
            course_lengths_df,
            "curso_id",
        )
        snapshots = {
            ENROLLMENTS: ClusteredRows(enrollments_df, "matricula_id"),
            LESSONS: ClusteredRows(lessons_df.select("aula_id", "curso_id"), "aula_id"),
            STORED_COMPLETIONS: ClusteredRows(
                tables.progresso_aulas.where(is_completion).select(updates_df.columns),
                "matricula_id",
            ),
        }
        warehouse.commit(replace=snapshots)

    def process_batch(batch: MicroBatch) -> None:
        range_predicate = build_range_predicate(batch.rows, "matricula_id")
        batch_keys_df = broadcast_if_small(batch.rows.select("matricula_id").distinct())
        affected_df = materialize(
            warehouse.read(ENROLLMENTS)
            .where(range_predicate)
            .join(batch_keys_df, "matricula_id")
        )
        completions_df = union_all(
            [
                warehouse.read(STORED_COMPLETIONS),
                warehouse.including(COMPLETIONS, batch.rows),
            ]
        )
        completions_df = materialize(
            skew_aware_join(
                completions_df.where(range_predicate), affected_df, "matricula_id"
            )
        )
        lessons_df = warehouse.read(LESSONS).where(
            build_range_predicate(completions_df, "aula_id")
        )
        in_course_df = skew_aware_join(
            completions_df, lessons_df, ["aula_id", "curso_id"], "left_semi"
        )
        counts_df = in_course_df.groupBy("matricula_id").agg(
            count_distinct("aula_id").alias("n_completed")
        )
        progress_df = (
            affected_df.join(counts_df, "matricula_id", "left")
            .select(
                "matricula_id",
                "n_lessons",
                zeroifnull("n_completed").alias("n_completed"),
            )
            .withColumn(
                "perc_conclusao", percentage(col("n_completed"), col("n_lessons"))
            )
        )
        new_completions = ClusteredRows(batch.rows.dropna(), "matricula_id")
        batch.commit(
            append={COMPLETIONS: new_completions},
            upsert={ENROLLMENT_COMPLETION_TABLE: progress_df},
        )

    run_stream(deduplicate_stream(updates_df), warehouse, process_batch, pace)
    return ENROLLMENT_COMPLETION_TABLE.read(warehouse)
