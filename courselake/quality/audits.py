"""Integrity audits for typed tables. Tables are exported one at a time, so they can be inconsistent with each other."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, when

from courselake import defaults
from courselake.concurrency import run_concurrently
from courselake.operators.frames import select_with_join_key, union_all
from courselake.operators.joins import HotKeys, KeyBloomFilter, skew_aware_join
from courselake.operators.sizes import fits_broadcast
from courselake.operators.task_sizes import tasks_sized_for
from courselake.quality.deliveries import stored_keys
from courselake.quality.rules import (
    FOREIGN_KEY,
    KEY_COLUMNS,
    KEY_RULE_EXPR,
    KEY_TABLE_EXPR,
    array_expr,
    violated_rules_expr,
    first_fault,
    typed_violation_exprs,
)
from courselake.schema import STORED_TABLES, ForeignKey, Table
from courselake.sources.scratch import materialize
from courselake.sources.tables import TableSource, TableRegistry, open_tables


def audit_foreign_keys(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return stored rows that reference a missing parent, once per violated foreign key."""
    t = open_tables(spark, source)

    def find_orphans(table_name: str, foreign_key: ForeignKey) -> DataFrame:
        children = select_with_join_key(
            t[table_name], "row_id", missing_id=foreign_key.column
        )
        orphans = skew_aware_join(
            children,
            select_with_join_key(t[foreign_key.parent], "missing_id"),
            "missing_id",
            "left_anti",
        )
        return orphans.selectExpr(
            f"'{table_name}' AS table_name",
            "row_id",
            f"'{foreign_key.column}' AS column_name",
            "missing_id",
        )

    with tasks_sized_for(t[name] for name in STORED_TABLES):
        violations = union_all(
            find_orphans(name, key)
            for name, table in STORED_TABLES.items()
            for key in table.foreign_keys
        )
        return materialize(violations)


def audit_review_course(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return stored reviews whose enrollment is missing or belongs to another course."""
    t = open_tables(spark, source)
    enrollments = select_with_join_key(
        t.matriculas, "matricula_id", enrollment_curso_id="curso_id"
    )
    error = when(isnull("enrollment_curso_id"), "enrollment_missing").otherwise(
        "course_mismatch"
    )
    return (
        skew_aware_join(t.avaliacoes, enrollments, "matricula_id", "left")
        .where("enrollment_curso_id IS NULL OR enrollment_curso_id <> curso_id")
        .select(
            "id",
            "matricula_id",
            "curso_id",
            "enrollment_curso_id",
            error.alias("error"),
        )
    )


def audit_watch_time(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return stored progress rows whose lesson is missing or whose watch time exceeds the lesson duration."""
    t = open_tables(spark, source)
    error = when(isnull("duracao_minutos"), "lesson_missing").otherwise(
        "exceeds_duration"
    )
    return (
        skew_aware_join(
            t.progresso_aulas,
            select_with_join_key(t.aulas, "aula_id", "duracao_minutos"),
            "aula_id",
            "left",
        )
        .where("duracao_minutos IS NULL OR tempo_assistido_minutos > duracao_minutos")
        .select(
            "id",
            "aula_id",
            "tempo_assistido_minutos",
            "duracao_minutos",
            error.alias("error"),
        )
    )


def audit_stored_tables(
    spark: SparkSession, source: TableSource, *, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Return every schema rule violation in the nine stored tables, as ``(table_name, row_id, rule)``.

    An empty result means that a database with all constraints enabled would accept the tables as they are.
    """
    t = open_tables(spark, source)
    with tasks_sized_for(t[name] for name in STORED_TABLES):
        checks = [_find_foreign_key_violations, _find_duplicate_key_violations]
        fk_violations, duplicate_violations = run_concurrently(
            spark, lambda check: check(t), checks
        ).values()
        row_violations = (
            _find_row_violations(t, table, as_of) for table in STORED_TABLES.values()
        )
        # Deduplicate, because a duplicate parent id (reported separately) would repeat its children's violations.
        return materialize(
            union_all(
                [
                    union_all([*row_violations, fk_violations]).distinct(),
                    duplicate_violations,
                ]
            )
        )


def _find_row_violations(t: TableRegistry, table: Table, as_of: date) -> DataFrame:
    violation_exprs = typed_violation_exprs(table.fields, as_of)
    rule_expr = f"explode({violated_rules_expr(array_expr(violation_exprs))}) AS rule"
    invalid_rows = t[table.name].where(
        f"coalesce({', '.join(violation_exprs)}) IS NOT NULL"
    )
    return invalid_rows.selectExpr(
        f"'{table.name}' AS table_name", "id AS row_id", rule_expr
    )


def _find_duplicate_key_violations(t: TableRegistry) -> DataFrame:
    """Return rows with a duplicate primary or unique key.

    Keys that differ only in the low six bits of their last numeric part share a bucket (``cell``), and each sets one
    bit in its bitmap. Buckets are shuffled instead of keys, and keys are compared only in buckets with fewer set bits
    than rows.
    """
    last_part_expr = "IF(key_second = 0, key_first, key_second)"
    bucket_expr = f"xxhash64(key_kind, IF(key_second = 0, NULL, key_first), shiftright({last_part_expr}, 6))"
    keys = stored_keys(t).withColumn("cell", expr(bucket_expr))
    n_bits = expr(f"bit_count(bit_or(shiftleft(1L, int({last_part_expr} & 63))))")
    buckets = keys.groupBy("cell").agg((count("*") > n_bits).alias("is_crowded"))
    collision_buckets = materialize(buckets.where("is_crowded").select("cell"))
    duplicates = keys.limit(0)
    if not collision_buckets.isEmpty():
        candidates = materialize(
            _prefiltered_join(keys, collision_buckets, "cell").drop("cell")
        )
        duplicates = skew_aware_join(
            candidates,
            materialize(candidates.groupBy(KEY_COLUMNS).count().where("count > 1")),
            KEY_COLUMNS,
            "left_semi",
        )
    return duplicates.selectExpr(
        f"{KEY_TABLE_EXPR} AS table_name", "id AS row_id", f"{KEY_RULE_EXPR} AS rule"
    )


def _find_foreign_key_violations(t: TableRegistry) -> DataFrame:
    """Return rows whose parent is missing or mismatched. Only the affected parents are joined back to child rows."""
    references = dict(
        enumerate(
            (name, key)
            for name, table in STORED_TABLES.items()
            for key in table.foreign_keys
        )
    )
    flagged_parents = materialize(
        union_all(
            _find_missing_or_mismatched_parents(t, *pair).withColumn(
                "reference", lit(i)
            )
            for i, pair in references.items()
        )
    )

    def find_violations(
        reference_id: int, table_name: str, foreign_key: ForeignKey
    ) -> DataFrame:
        parents = flagged_parents.where(
            col("reference") == reference_id
        ).withColumnRenamed("parent_id", foreign_key.column)
        children = _prefiltered_join(t[table_name], parents, foreign_key.column)
        conditions = {FOREIGN_KEY: "is_found IS NULL"}
        if foreign_key.check:
            conditions[foreign_key.check.rule] = (
                f"NOT ({foreign_key.check.column} {foreign_key.check.comparison} parent_value)"
            )
        return children.selectExpr(
            f"'{table_name}' AS table_name",
            "id AS row_id",
            f"{first_fault(conditions)} AS rule",
        )

    violations = union_all(
        find_violations(i, *pair) for i, pair in references.items()
    ).where("rule IS NOT NULL")
    return violations.limit(0) if flagged_parents.isEmpty() else violations


def _find_missing_or_mismatched_parents(
    t: TableRegistry, table_name: str, foreign_key: ForeignKey
) -> DataFrame:
    """Return ``(parent_id, is_found, parent_value)`` for parents that are missing or have a mismatched child.

    Checking the minimum and maximum child values is enough: if any child fails the comparison, one of those does too.
    """
    children = (
        t[table_name]
        .withColumnRenamed(foreign_key.column, "parent_id")
        .where("parent_id IS NOT NULL")
    )
    check_columns = (
        {"parent_value": foreign_key.check.parent_column} if foreign_key.check else {}
    )
    parents = select_with_join_key(
        t[foreign_key.parent], "parent_id", lit(True).alias("is_found"), **check_columns
    )
    referenced = children.select("parent_id").distinct()
    conditions = ["is_found IS NULL"]
    if foreign_key.check:
        bounds = F.min(foreign_key.check.column).alias("lowest"), F.max(
            foreign_key.check.column
        ).alias("highest")
        referenced = children.groupBy("parent_id").agg(*bounds)
        conditions += [
            f"NOT ({bound} {foreign_key.check.comparison} parent_value)"
            for bound in ("lowest", "highest")
        ]
    return (
        referenced.join(parents.hint("merge"), "parent_id", "left")
        .where(" OR ".join(conditions))
        .select(parents.columns)
    )


def _prefiltered_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Join with a materialized table that matches few rows, keeping most non-matching rows out of any shuffle."""
    candidates = (
        df
        if fits_broadcast(lookup_df)
        else KeyBloomFilter(lookup_df, [key]).split(df)[0]
    )
    return skew_aware_join(candidates, lookup_df, key, hot=HotKeys(df, key))
