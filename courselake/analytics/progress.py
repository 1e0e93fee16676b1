"""Course progress analytics. These jobs avoid joining each enrollment to every lesson of its course."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    when,
)

from courselake.operators.frames import select_with_join_key
from courselake.operators.joins import HotKeys, skew_aware_join
from courselake.operators.ordered import OrderedWindow, id_range_chunk
from courselake.plans.curriculum import (
    compute_course_lengths,
    get_course_lessons,
    join_enrolled_course_progress,
    curriculum_window,
    with_lesson_position,
)
from courselake.schema import ACTIVE, COMPLETED
from courselake.sources.tables import TableSource, open_tables


def lesson_funnel(spark: SparkSession, source: TableSource) -> DataFrame:
    """Count how many of a course's enrollments started and completed each lesson, numbered in curriculum order.

    ``drop_off`` is the decrease in starts from the previous lesson.
    """
    tables = open_tables(spark, source)
    lessons = get_course_lessons(tables.modulos, tables.aulas)
    activity = (
        skew_aware_join(
            tables.progresso_aulas.drop("id"),
            select_with_join_key(tables.matriculas, "matricula_id", "curso_id"),
            "matricula_id",
        )
        .groupBy("aula_id", "curso_id")
        .agg(
            count("*").alias("n_started"),
            count_if("concluida").alias("n_completed"),
            F.sum("tempo_assistido_minutos").alias("minutes_watched"),
        )
    )
    metric_cols = ["n_started", "n_completed", "minutes_watched"]
    window = curriculum_window(lessons)
    funnel_steps = with_lesson_position(
        lessons.join(activity, ["aula_id", "curso_id"], "left").fillna(0, metric_cols),
        window,
    )
    return window.previous(funnel_steps, "n_before", "n_started").selectExpr(
        "aula_id",
        "curso_id",
        "position",
        *metric_cols,
        "n_before - n_started AS drop_off",
    )


def next_lesson(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return the first incomplete lesson and the remaining lessons and minutes for each unfinished active enrollment."""
    tables = open_tables(spark, source)
    lessons = get_course_lessons(tables.modulos, tables.aulas)
    numbered_lessons = with_lesson_position(lessons, curriculum_window(lessons))
    active = select_with_join_key(
        tables.matriculas.where(col("status") == ACTIVE), "matricula_id", "curso_id"
    )
    completions = tables.progresso_aulas.where("concluida").select(
        "matricula_id", "aula_id"
    )

    # Up to the first gap, a completed lesson's rank within the enrollment equals its position in the course.
    window = OrderedWindow.suited_to(
        completions, "matricula_id", ["position"], id_range_chunk("position")
    )
    completion_stats = (
        window.running(
            window.distinct(
                join_enrolled_course_progress(completions, active, numbered_lessons)
            ),
            rank=(F.sum, lit(1)),
        )
        .groupBy("matricula_id")
        .agg(
            count("*").alias("n_done"),
            F.sum("duracao_minutos").alias("minutes_done"),
            count_if(col("position") == col("rank")).alias("n_before_gap"),
        )
    )
    hot_keys = HotKeys(active, "curso_id")
    remaining = skew_aware_join(
        active.join(completion_stats, "matricula_id", "left").fillna(0),
        compute_course_lengths(lessons),
        "curso_id",
        hot=hot_keys,
    )
    remaining = remaining.selectExpr(
        "matricula_id",
        "curso_id",
        "int(n_before_gap + 1) AS position",
        "n_lessons - n_done AS lessons_left",
        "n_minutes - minutes_done AS minutes_left",
    )
    next_lessons = skew_aware_join(
        remaining, numbered_lessons, ["curso_id", "position"], hot=hot_keys
    )
    return next_lessons.select(
        "matricula_id", "aula_id", "lessons_left", "minutes_left"
    )


def status_progress_mismatch(spark: SparkSession, source: TableSource) -> DataFrame:
    """Find enrollments with inconsistent status, completion date and progress, returning one row per issue."""
    tables = open_tables(spark, source)
    lessons = get_course_lessons(tables.modulos, tables.aulas)
    enrollments = select_with_join_key(
        tables.matriculas, "matricula_id", "curso_id", "status", "data_conclusao"
    )
    enrollments = skew_aware_join(
        enrollments, compute_course_lengths(lessons), "curso_id", "left"
    ).fillna(0, "n_lessons")
    lesson_courses = lessons.select("aula_id", col("curso_id").alias("taught_in"))
    progress_by_course = (
        skew_aware_join(
            tables.progresso_aulas.drop("id"), lesson_courses, "aula_id", "left"
        )
        .groupBy("matricula_id", "taught_in")
        .agg(count_if("concluida").alias("n_done"))
    )
    is_enrolled_course = col("taught_in").eqNullSafe(col("curso_id"))
    enrollment_progress = (
        enrollments.join(progress_by_course, "matricula_id", "left")
        .groupBy("matricula_id", "status", "data_conclusao", "n_lessons")
        .agg(
            F.sum(when(is_enrolled_course, col("n_done")).otherwise(0)).alias(
                "n_completed"
            ),
            bool_or(col("n_done").isNotNull() & ~is_enrolled_course).alias(
                "has_strayed"
            ),
        )
    )
    issue_conditions = {
        "completed_with_lessons_left": f"status = '{COMPLETED}' AND n_completed < n_lessons",
        "active_with_all_done": f"status = '{ACTIVE}' AND n_completed = n_lessons AND n_lessons > 0",
        "completed_without_date": f"status = '{COMPLETED}' AND data_conclusao IS NULL",
        "date_without_completion": f"status <> '{COMPLETED}' AND data_conclusao IS NOT NULL",
        "foreign_progress": "has_strayed",
    }
    issue = explode(
        array(
            *(
                when(expr(condition), name)
                for name, condition in issue_conditions.items()
            )
        )
    )
    return enrollment_progress.select(
        "matricula_id", issue.alias("issue"), "n_lessons", "n_completed"
    ).where("issue IS NOT NULL")
