"""SQL expressions for strict parsing of delivered CSV records.

Fields are comma-separated. A field that contains a comma or double quote must be enclosed in double quotes, with
embedded quotes doubled. Whitespace is not trimmed, and an empty field is null whether or not it is quoted.

Spark's CSV reader and casts are far more permissive (stray quotes, `` 12``, ``1e3``, ``2024-1-5``, ``yes``) and would
load values that the platform rejects. The expressions are built as SQL strings because validating all nine tables
takes hundreds of them, and a string is sent to the JVM in a single call.
"""

from __future__ import annotations

from courselake.schema import MONEY_TYPE, Field

# Possessive quantifiers keep matching linear in time and constant in stack depth, regardless of line length.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"]*+'

_INTEGER_PATTERN = "-?[0-9]+"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_PATTERNS_BY_TYPE = {
    "smallint": _INTEGER_PATTERN,
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    MONEY_TYPE: _INTEGER_PATTERN + r"(?:\.[0-9]+)?",
    "boolean": "true|false",
    "date": _DATE_PATTERN,
    "timestamp": _DATE_PATTERN + " (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
}


def is_valid_record(line: str) -> str:
    return rf"""{line} || ',' RLIKE r'\A(?:(?:{_FIELD_PATTERN}),)*+\z'"""


def ends_inside_quotes(line: str) -> str:
    """Return SQL that checks whether the line is a partial record ending in an unterminated quoted field."""
    return rf"""{line} RLIKE r'\A(?:(?:{_FIELD_PATTERN}),)*+"(?:[^"]++|"")*+\z'"""


def split_record(line: str) -> str:
    """Return SQL that splits the line into unquoted fields, or yields null if the line is malformed."""
    raw_fields = rf"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {is_valid_record(line)} THEN regexp_extract_all({line} || ',', r'({_FIELD_PATTERN}),', 1)
    END"""
    return f"""transform({raw_fields}, piece -> CASE
        WHEN piece IN ('', '""') THEN NULL
        WHEN startswith(piece, '"') THEN replace(substring(piece, 2, length(piece) - 2), '""', '"')
        ELSE piece
    END)"""


def parse_field(text: str, field: Field) -> str:
    """Return SQL that parses the text as the field's type, or yields null if it is malformed, invalid or too large."""
    if field.type == "string":
        return (
            f"IF(length(rtrim({text})) <= {field.max_length}, {text}, NULL)"
            if field.max_length
            else text
        )
    value = f"{text} || 'Z'" if field.type == "timestamp" else text
    return rf"IF({text} RLIKE r'\A(?:{_PATTERNS_BY_TYPE[field.type]})\z', try_cast({value} AS {field.type}), NULL)"
