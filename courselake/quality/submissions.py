"""Validate the player's submissions against the lesson progress rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from courselake import defaults
from courselake.operators.frames import with_column_evaluated_once, select_with_join_key
from courselake.operators.joins import HotKeys, skew_aware_join
from courselake.quality.rules import (
    array_expr,
    violated_rules_expr,
    violation_if,
    typed_violation_exprs,
)
from courselake.schema import PROGRESSO_AULAS

ENROLLMENT_MISSING = "enrollment_missing"
LESSON_MISSING = "lesson_missing"


def with_violated_rules(
    submissions: DataFrame,
    aulas: DataFrame,
    *extra_violation_exprs: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add ``rules``: the progress rules that each submission violates. Does not check that the enrollment exists."""
    violation_exprs = [
        *typed_violation_exprs(
            [field for field in PROGRESSO_AULAS.fields if field.name != "id"],
            defaults.AS_OF,
        ),
        violation_if("aula_id IS NOT NULL AND duracao_minutos IS NULL", LESSON_MISSING),
        violation_if("tempo_assistido_minutos > duracao_minutos", "watch_time"),
        *extra_violation_exprs,
    ]
    with_durations = skew_aware_join(
        submissions,
        select_with_join_key(aulas, "aula_id", "duracao_minutos"),
        "aula_id",
        "left",
        hot,
    )
    return with_column_evaluated_once(
        with_durations, "rules", expr(violated_rules_expr(array_expr(violation_exprs)))
    ).select(*submissions.columns, "rules")
