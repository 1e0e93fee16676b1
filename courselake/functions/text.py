"""Matching and normalising names, titles, emails and comments. All functions are case-insensitive and accent-sensitive."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    trim,
)

_WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def contains_pattern(text: Column, pattern: str) -> Column:
    """Check whether the text contains a LIKE pattern: ``%`` matches any text, ``_`` one character and ``\\`` escapes.

    Spark rejects an escape before an ordinary character, so those escapes are removed first.
    """
    like_pattern = re.sub(
        r"\\(.)",
        lambda m: m[0] if m[1] in "%_\\" else m[1],
        f"%{pattern}%",
        flags=re.DOTALL,
    )
    return text.ilike(like_pattern)


def words(text: Column) -> Column:
    """Tokenize the text into lowercase sequences of letters and digits."""
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)


def trigrams(text: Column) -> Column:
    """Return the distinct character trigrams of the text's words, each padded with two spaces before and one after."""
    padded = concat(lit("  "), array_join(words(text), "  "), lit(" "))
    # The lookahead captures overlapping trigrams. Skip those ending in two spaces, which would span two words.
    return array_distinct(regexp_extract_all(padded, lit("(?=(.(?!  )..))."), 1))


def normalize_email(email: Column) -> Column:
    """Lowercase the email address and remove its ``+tag``."""
    return regexp_replace(lower(email), r"\A([^+]*)\+[^@]*@", "$1@")


def normalize_name(name: Column) -> Column:
    """Lowercase and trim the name, and collapse repeated spaces."""
    return regexp_replace(trim(lower(name)), " {2,}", " ")
