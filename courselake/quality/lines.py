"""Parse delivered CSV lines and apply row-level validation, for all tables in one pass and without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, size, when

from courselake import defaults
from courselake.functions.records import parse_field, split_record
from courselake.operators.frames import with_column_evaluated_once
from courselake.operators.sizes import repartition_if_small
from courselake.quality.rules import (
    MALFORMED,
    REQUIRED,
    TYPE,
    array_expr,
    violated_rules_expr,
    violation_conditions,
    first_fault,
)
from courselake.schema import STORED_TABLES, Table
from courselake.sources.tables import TableSource, open_tables


def case_by_table(
    tables: Iterable[Table], build_expr: Callable[[Table], object]
) -> str:
    """Build a SQL ``CASE`` that selects the expression for the line's ``tabela``, or null for any other table."""
    return (
        "CASE tabela "
        + " ".join(f"WHEN '{table.name}' THEN {build_expr(table)}" for table in tables)
        + " END"
    )


def parse_lines(
    lines: DataFrame,
    as_of: date,
    tables: Collection[Table] = tuple(STORED_TABLES.values()),
) -> DataFrame:
    """Parse and validate lines that have ``tabela`` and ``texto``. Invalid lines are kept and never fail the job.

    Adds ``rules``, the row-level rules that the line violates, and one struct column named after each table. A
    well-formed line has its typed row in its own table's column, with null for any field that cannot be parsed.
    """

    def build_violations_expr(table: Table) -> str:
        value_exprs = {name: f"{table.name}.{name}" for name in table.columns}
        field_conditions = (
            violation_conditions(field, f"given[{i}]", value_exprs, as_of)
            for i, field in enumerate(table.fields)
        )
        return f"IF({table.name} IS NULL, NULL, {array_expr(map(first_fault, field_conditions))})"

    # Both projections contain a lambda, which excludes them from whole-stage code generation. Codegen would fuse the
    # expressions of all nine tables into one method too large for the JVM to compile, more than doubling the runtime.
    presence_expr = "transform(fields, text -> nvl2(text, true, NULL)) AS given"
    row_exprs = (f"{_typed_row_expr(table)} AS {table.name}" for table in tables)
    parsed = _with_split_fields(lines).selectExpr(
        *lines.columns, *row_exprs, presence_expr
    )
    rules_expr = f"coalesce({violated_rules_expr(case_by_table(tables, build_violations_expr))}, array('{MALFORMED}'))"
    return with_column_evaluated_once(parsed, "rules", F.expr(rules_expr)).drop("given")


def select_valid_rows(parsed: DataFrame, table: Table, *line_columns: str) -> DataFrame:
    """Return one table's typed rows that pass all row-level rules, with ``line_columns`` appended."""
    valid_lines = parsed.where((col("tabela") == table.name) & (size("rules") == 0))
    return valid_lines.select(f"{table.name}.*", *line_columns)


def filter_lines_by_table(lines: DataFrame, tables: Iterable[Table]) -> DataFrame:
    return lines.where(col("tabela").isin([table.name for table in tables]))


def _with_split_fields(lines: DataFrame) -> DataFrame:
    return with_column_evaluated_once(
        repartition_if_small(lines), "fields", F.expr(split_record("texto"))
    )


def _parse_field_exprs(table: Table) -> dict[str, str]:
    return {
        field.name: parse_field(f"fields[{i}]", field)
        for i, field in enumerate(table.fields)
    }


def _typed_row_expr(table: Table) -> str:
    struct_args = ", ".join(
        f"'{name}', {expr}" for name, expr in _parse_field_exprs(table).items()
    )
    return f"IF(tabela = '{table.name}' AND size(fields) = {len(table.fields)}, named_struct({struct_args}), NULL)"


def find_field_violations(
    lines: DataFrame, rules: Collection[str], as_of: date = defaults.AS_OF
) -> DataFrame:
    """Return ``(linha_id, column_name, tabela, rule, value)`` for each field that violates one of ``rules``.

    Malformed lines are skipped, and only the tables and fields that the rules apply to are parsed.
    """

    def build_violation_structs(table: Table) -> Iterator[str]:
        value_exprs = _parse_field_exprs(table)
        for i, field in enumerate(table.fields):
            conditions = violation_conditions(field, f"fields[{i}]", value_exprs, as_of)
            # Keep the rules that come before a requested one, because they take precedence over it.
            while conditions and next(reversed(conditions)) not in rules:
                conditions.popitem()
            if conditions:
                yield f"struct('{field.name}' AS column_name, {first_fault(conditions)} AS rule, fields[{i}] AS value)"

    checks_by_table = {
        table: checks
        for table in STORED_TABLES.values()
        if (checks := list(build_violation_structs(table)))
    }
    line_checks_expr = case_by_table(
        checks_by_table,
        lambda t: f"IF(size(fields) = {len(t.fields)}, {array_expr(checks_by_table[t])}, NULL)",
    )
    failed_checks = F.filter(
        F.expr(line_checks_expr), lambda check: check["rule"].isin(list(rules))
    )
    violations = _with_split_fields(
        filter_lines_by_table(lines, checks_by_table)
    ).select("linha_id", "tabela", inline(failed_checks))
    return violations.select("linha_id", "column_name", "tabela", "rule", "value")


def check_required_fields(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return required fields that are empty in delivered lines, even if the column has a default."""
    return find_field_violations(
        open_tables(spark, source).linhas_csv, [REQUIRED]
    ).drop("rule", "value")


def check_type_limits(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return delivered values that cannot be parsed as their column's type, overflow it, or are too long."""
    return find_field_violations(open_tables(spark, source).linhas_csv, [TYPE]).drop(
        "rule"
    )


def check_value_domains(
    spark: SparkSession, source: TableSource, *, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Return blank names, out-of-range numbers, invalid birth dates and unknown enum values in delivered lines."""
    return find_field_violations(
        open_tables(spark, source).linhas_csv,
        ["blank", "range", "birth_date", "enum"],
        as_of,
    )


def check_email_format(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return malformed student and instructor emails in delivered lines."""
    violations = find_field_violations(open_tables(spark, source).linhas_csv, ["email"])
    return violations.select("linha_id", "tabela", col("value").alias("email"))


def check_completion_dates(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return delivered enrollments that end before they start, and progress whose completion flag and time conflict."""
    violations = find_field_violations(
        open_tables(spark, source).linhas_csv, ["date_order", "completion_flag"]
    )
    problem = (
        when(col("rule") == "date_order", "ends_before_start")
        .when(col("value").isNull(), "completed_without_time")
        .otherwise("time_without_completion")
    )
    return violations.select("linha_id", "tabela", problem.alias("problem"))
