"""Validate the change feed against the enrollment rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnull,
    lit,
    size,
    struct,
    when,
)

from courselake import defaults
from courselake.operators.frames import select_with_join_key, union_all
from courselake.operators.joins import HotKeys, skew_aware_join, prune_for_join
from courselake.operators.ordered import OrderedWindow, id_range_chunk
from courselake.operators.sizes import broadcast_if_small
from courselake.plans.changes import DELETE, INSERT, UPDATE, is_delete, is_insert
from courselake.quality.rules import (
    FOREIGN_KEY,
    UNIQUE,
    array_expr,
    violated_rules_expr,
    violation_if,
    typed_violation_exprs,
)
from courselake.schema import MATRICULAS
from courselake.sources.scratch import materialize
from courselake.sources.tables import TableSource, TableRegistry, open_tables

_UNIQUE_KEY_COLUMNS = list(MATRICULAS.unique)


def audit_enrollment_changes(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return every rule violation in the change feed, as ``(mudanca_id, matricula_id, operacao, rule)``.

    This reports what an unvalidated merge would accept, so each change is validated as if all earlier ones had been
    applied. The resulting row must pass the row-level rules, reference an existing student and course, and be
    ``unique``: no other enrollment may have that student and course at that point. An insert is flagged
    ``already_present``, and an update or delete ``not_present``, when the feed has lost a change or overlaps the export.
    """
    t = open_tables(spark, source)
    timeline = ChangeTimeline(t, t.matriculas_mudancas)
    steps = timeline.with_pair_before(
        timeline.steps.withColumn("is_applied", lit(True))
    )
    validated = timeline.with_rules(steps, timeline.pair_taken(steps))
    return validated.select(
        "mudanca_id", "matricula_id", "operacao", explode("rules").alias("rule")
    )


class ChangeTimeline:
    """Deduplicated changes, preceded by the related stored rows as inserts with a null ``mudanca_id``.

    The ``pair`` column holds an enrollment's unique key: its student and course.
    """

    def __init__(self, tables: TableRegistry, feed: DataFrame):
        feed = feed.drop("ocorrido_em", "recebido_em")
        self.changes = materialize(_with_row_violations(tables, feed))
        enrollments = select_with_join_key(
            tables.matriculas,
            "matricula_id",
            *_UNIQUE_KEY_COLUMNS,
            lit(INSERT).alias("operacao"),
        )
        related_enrollments = union_all(
            enrollments.join(
                broadcast_if_small(feed.select(join_keys).distinct()),
                join_keys,
                "left_semi",
            )
            for join_keys in (["matricula_id"], _UNIQUE_KEY_COLUMNS)
        )
        self.steps = materialize(
            union_all([self.changes, related_enrollments.distinct()]).select(
                "mudanca_id",
                "matricula_id",
                "operacao",
                when(~is_delete(), struct(*_UNIQUE_KEY_COLUMNS)).alias("pair"),
                coalesce(size("faults") <= 0, lit(True)).alias("is_sound"),
            )
        )
        upserts = self.steps.where("pair IS NOT NULL")
        chunk = id_range_chunk("mudanca_id")
        self._by_enrollment = OrderedWindow.suited_to(
            self.steps, "matricula_id", ["mudanca_id"], chunk
        )
        self._by_pair = OrderedWindow.suited_to(
            upserts, "pair", ["mudanca_id", "is_release"], chunk
        )

    def with_pair_before(self, steps: DataFrame) -> DataFrame:
        """Add ``before``: the enrollment's unique key after the earlier applied steps, or null if it did not exist."""
        applied_state = when(col("is_applied"), struct("mudanca_id", "pair"))
        with_previous = self._by_enrollment.preceding(
            steps, before=(F.max, applied_state)
        )
        return materialize(with_previous.withColumn("before", col("before.pair")))

    def pair_taken(self, steps: DataFrame) -> DataFrame:
        """Return the ``mudanca_id`` of changes whose unique key another enrollment holds, using a running count."""
        acquisitions = steps.selectExpr(
            "pair",
            "mudanca_id",
            "false AS is_release",
            "int(is_applied) AS change",
            "before",
        )
        applied = steps.where("is_applied")
        releases = applied.selectExpr(
            "before AS pair", "mudanca_id", "true AS is_release", "-1 AS change"
        )
        events = union_all([acquisitions, releases]).where(
            "pair.aluno_id IS NOT NULL AND pair.curso_id IS NOT NULL"
        )
        running_counts = self._by_pair.preceding(events, holders=(F.sum, col("change")))
        conflicts = running_counts.where(
            "mudanca_id IS NOT NULL AND NOT is_release AND holders > int(before <=> pair)"
        )
        return materialize(conflicts.select("mudanca_id"))

    def with_rules(self, steps: DataFrame, conflicts: DataFrame) -> DataFrame:
        """Return the changes with a ``rules`` column listing the rules that each one violates."""
        stateful_checks = [
            violation_if(
                f"operacao = '{INSERT}' AND before IS NOT NULL", "already_present"
            ),
            violation_if(f"operacao <> '{INSERT}' AND before IS NULL", "not_present"),
            violation_if("is_taken", UNIQUE),
        ]
        joined = _with_taken_flag(
            self.changes.join(steps.select("mudanca_id", "before"), "mudanca_id"),
            conflicts,
        )
        rules = F.expr(violated_rules_expr(f"faults || {array_expr(stateful_checks)}"))
        return joined.withColumn("rules", rules).drop("faults", "before", "is_taken")

    def judged_one_by_one(self) -> DataFrame:
        """Validate like ``with_rules``, except that a rejected change has no effect on later ones.

        Unique key conflicts depend on which changes were applied, and vice versa, so both are iterated to a fixed
        point. Each iteration corrects at least the earliest misclassified change, so the result matches applying the
        changes sequentially. Only enrollments that compete for a unique key take part in the iterations.
        """
        upserts = self.steps.where("pair IS NOT NULL")
        key_contention = upserts.groupBy("pair").agg(
            (F.min("matricula_id") < F.max("matricula_id")).alias("is_contested")
        )
        competing_enrollments = skew_aware_join(
            upserts,
            materialize(key_contention.where("is_contested")),
            "pair",
            "left_semi",
        )
        competing_enrollments = materialize(
            competing_enrollments.select("matricula_id").distinct()
        )
        competing_steps = materialize(
            skew_aware_join(
                self.steps, competing_enrollments, "matricula_id", "left_semi"
            )
        )

        conflicts = self.steps.select("mudanca_id").limit(0)
        has_converged = competing_enrollments.isEmpty()
        while not has_converged:
            previous_conflicts = conflicts
            conflicts = self.pair_taken(self._replay(competing_steps, conflicts))
            has_converged = (
                conflicts.union(previous_conflicts)
                .groupBy("mudanca_id")
                .count()
                .where("count = 1")
                .isEmpty()
            )
        return self.with_rules(self._replay(self.steps, conflicts), conflicts)

    def _replay(self, steps: DataFrame, conflicts: DataFrame) -> DataFrame:
        """Compute ``is_applied`` and ``before`` for each step, given the unique key conflicts.

        An enrollment exists after a valid insert and is absent after a delete, whether or not that step was applied.
        """
        is_valid = col("is_sound") & isnull("is_taken")
        existence_event = when(
            is_valid & (is_insert() | is_delete()),
            struct("mudanca_id", is_insert().alias("is_on")),
        )
        with_existence = self._by_enrollment.preceding(
            _with_taken_flag(steps, conflicts), switch=(F.max, existence_event)
        )
        is_applied = is_valid & (is_insert() != col("switch.is_on").eqNullSafe(True))
        return self.with_pair_before(
            with_existence.select(*steps.columns, is_applied.alias("is_applied"))
        )


def _with_taken_flag(steps: DataFrame, conflicts: DataFrame) -> DataFrame:
    return steps.join(conflicts.withColumn("is_taken", lit(True)), "mudanca_id", "left")


def _with_row_violations(tables: TableRegistry, feed: DataFrame) -> DataFrame:
    """Deduplicate the changes and add ``faults``: the violations that do not depend on earlier changes."""
    changes = feed.distinct()
    row_violation_exprs = typed_violation_exprs(
        [field for field in MATRICULAS.fields if field.name != "id"], defaults.AS_OF
    )
    for foreign_key in MATRICULAS.foreign_keys:
        found_column = f"{foreign_key.column}_found"
        parents = prune_for_join(
            feed,
            select_with_join_key(
                tables[foreign_key.parent],
                foreign_key.column,
                lit(True).alias(found_column),
            ),
            [foreign_key.column],
        )
        changes = skew_aware_join(
            changes,
            parents,
            foreign_key.column,
            "left",
            HotKeys(feed, foreign_key.column),
        )
        row_violation_exprs.append(
            violation_if(
                f"{foreign_key.column} IS NOT NULL AND {found_column} IS NULL",
                FOREIGN_KEY,
            )
        )
    violation_exprs = [
        violation_if(f"operacao NOT IN {(INSERT, UPDATE, DELETE)}", "operation"),
        *(f"IF(operacao = '{DELETE}', NULL, {expr})" for expr in row_violation_exprs),
    ]
    return changes.select(
        *feed.columns,
        F.expr(violated_rules_expr(array_expr(violation_exprs))).alias("faults"),
    )
