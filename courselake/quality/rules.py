"""SQL expressions for the schema's validation rules, shared by raw CSV lines and typed rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from courselake.functions.records import parse_field
from courselake.schema import EMAIL_PATTERN, STORED_TABLES, Field, Table

MALFORMED = "malformed"
REQUIRED = "required"
TYPE = "type"
PRIMARY_KEY = "primary_key"
UNIQUE = "unique"
FOREIGN_KEY = "foreign_key"

# The highest-cardinality column comes first, because Spark sorts by a prefix of the first join key.
KEY_COLUMNS = ["key_first", "key_second", "key_text", "key_kind"]
KEY_RULE_EXPR = f"IF(key_kind % 2 = 0, '{PRIMARY_KEY}', '{UNIQUE}')"
KEY_TABLE_EXPR = f"array{tuple(STORED_TABLES)}[int(key_kind div 2)]"


def violation_conditions(
    field: Field, raw_expr: str, value_exprs: Mapping[str, str], as_of: date
) -> dict[str, str]:
    """Map each of a field's rules to its SQL violation condition. Only the first matching condition is reported.

    ``raw_expr`` evaluates to null if the input field was empty. ``value_exprs`` maps the row's field names to their
    typed expressions, which are null where parsing fails.
    """
    conditions = {} if field.nullable else {REQUIRED: f"{raw_expr} IS NULL"}
    if field.type != "string" or field.max_length:
        conditions[TYPE] = (
            f"{raw_expr} IS NOT NULL AND {value_exprs[field.name]} IS NULL"
        )
    if field.check:
        constants = {
            "as_of": f"DATE '{as_of.isoformat()}'",
            "email_pattern": EMAIL_PATTERN,
        }
        conditions[field.check.rule] = (
            f"NOT ({field.check.holds.format(value_exprs[field.name], **constants, **value_exprs)})"
        )
    return conditions


def first_fault(conditions: Mapping[str, str]) -> str:
    """Build a SQL expression that returns the first violated rule, or null if there is none."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{rule}'" for rule, condition in conditions.items()
    )
    return f"CASE {when_clauses} END" if when_clauses else "NULL"


def typed_violation_exprs(fields: Sequence[Field], as_of: date) -> list[str]:
    """Build a violation expression for each typed column, which may be wider or longer than the schema allows."""

    def cast_to_schema(field: Field) -> str:
        return (
            parse_field(field.name, field)
            if field.type == "string"
            else f"try_cast({field.name} AS {field.type})"
        )

    value_exprs = {field.name: cast_to_schema(field) for field in fields}
    return [
        first_fault(violation_conditions(field, field.name, value_exprs, as_of))
        for field in fields
    ]


def violation_if(condition: str, rule: str) -> str:
    return f"IF({condition}, '{rule}', NULL)"


def array_expr(expressions: Iterable[str]) -> str:
    return f"array({', '.join(expressions)})"


def violated_rules_expr(violations_expr: str) -> str:
    """Build a SQL expression that removes nulls and duplicates from an array of violated rules."""
    return f"array_distinct(array_compact({violations_expr}))"


def natural_key_exprs(table: Table, prefix: str = "") -> list[str]:
    """Return expressions for a table's unique key columns, lowercasing the case-insensitive ones."""
    return [
        f"lower({prefix}{name})" if table.field(name).ignore_case else prefix + name
        for name in table.unique
    ]


def key_structs_expr(table: Table, prefix: str = "") -> str:
    """Encode a row's keys as an array of structs with the ``KEY_COLUMNS`` fields, so all tables can share one shuffle.

    A key is one or two integers, or a string. ``key_kind`` encodes the table and whether the key is primary or unique.
    """

    def build_key_struct(
        kind: int, first: str, second: str = "0", text: str = "''"
    ) -> str:
        values = [f"bigint({first})", f"bigint({second})", text, kind]
        return f"struct({', '.join(f'{value} AS {name}' for name, value in zip(KEY_COLUMNS, values))})"

    primary_kind = 2 * list(STORED_TABLES).index(table.name)
    natural_key = natural_key_exprs(table, prefix)
    key_structs = [build_key_struct(primary_kind, f"{prefix}id")]
    if natural_key and table.field(table.unique[0]).type == "string":
        key_structs.append(
            build_key_struct(
                primary_kind + 1, f"xxhash64({natural_key[0]})", text=natural_key[0]
            )
        )
    elif natural_key:
        key_structs.append(build_key_struct(primary_kind + 1, *natural_key))
    return array_expr(key_structs)
