"""Learning paths: the order in which each student takes courses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from courselake.operators.frames import select_with_join_key
from courselake.operators.joins import skew_aware_join
from courselake.operators.ordered import OrderedWindow, id_range_chunk


def build_learning_paths(matriculas: DataFrame, cursos: DataFrame) -> DataFrame:
    """Return ``(aluno_id, curso_id, categoria_id, next_curso_id)`` for each enrollment whose course exists.

    A student's enrollments are ordered by date, then by id. ``next_curso_id`` is null for the latest one.
    """
    enrollments = matriculas.select("id", "aluno_id", "curso_id", "data_matricula")
    # One account may enroll in a huge number of courses in a day, so chunk by id range as well as by date.
    window = OrderedWindow.suited_to(
        enrollments,
        "aluno_id",
        ["data_matricula", "id"],
        struct("data_matricula", id_range_chunk("id")),
    )
    with_categories = skew_aware_join(
        enrollments,
        select_with_join_key(cursos, "curso_id", "categoria_id"),
        "curso_id",
    )
    return window.following(with_categories, "next_curso_id", "curso_id").drop(
        "id", "data_matricula"
    )
