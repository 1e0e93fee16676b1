"""Course lessons, their order and the progress recorded on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from courselake.operators.frames import select_with_join_key
from courselake.operators.joins import HotKeys, skew_aware_join
from courselake.operators.ordered import OrderedWindow


def get_course_lessons(modulos: DataFrame, aulas: DataFrame) -> DataFrame:
    """Return ``(aula_id, curso_id, ordem_modulo, ordem_aula, duracao_minutos)`` for each lesson whose module exists."""
    lessons = select_with_join_key(
        aulas, "aula_id", "modulo_id", "duracao_minutos", ordem_aula="ordem"
    )
    return skew_aware_join(
        lessons,
        select_with_join_key(modulos, "modulo_id", "curso_id", ordem_modulo="ordem"),
        "modulo_id",
    ).drop("modulo_id")


def compute_course_lengths(lessons: DataFrame) -> DataFrame:
    """Aggregate the output of ``get_course_lessons`` to ``(curso_id, n_lessons, n_minutes)``."""
    return lessons.groupBy("curso_id").agg(
        count("*").alias("n_lessons"), F.sum("duracao_minutos").alias("n_minutes")
    )


def curriculum_window(lessons: DataFrame) -> OrderedWindow:
    """Build a per-course window sorted by module order, then lesson order. Ids do not reflect curriculum order."""
    return OrderedWindow.suited_to(
        lessons,
        "curso_id",
        ["ordem_modulo", "ordem_aula", "aula_id"],
        col("ordem_modulo"),
    )


def with_lesson_position(lessons: DataFrame, window: OrderedWindow) -> DataFrame:
    """Add each lesson's 1-based ``position`` in its course, without the gaps that ``ordem`` may have."""
    return window.running(lessons, position=(F.sum, lit(1))).withColumn(
        "position", col("position").cast("int")
    )


def join_enrolled_course_progress(
    progress: DataFrame, enrollments: DataFrame, lessons: DataFrame
) -> DataFrame:
    """Join progress with enrollments and lessons, keeping the rows whose lesson belongs to the enrolled course.

    ``enrollments`` must have ``(matricula_id, curso_id)`` and ``lessons`` must have ``(aula_id, curso_id)``.
    """
    lesson_progress = skew_aware_join(progress, lessons, "aula_id")
    enrolled_courses = enrollments.withColumnRenamed("curso_id", "enrolled_in")
    joined = skew_aware_join(
        lesson_progress,
        enrolled_courses,
        "matricula_id",
        hot=HotKeys(progress, "matricula_id"),
    )
    return joined.where("curso_id = enrolled_in").drop("enrolled_in")
