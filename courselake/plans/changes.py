"""Semantics of the enrollment change data capture (CDC) feed.

An enrollment's current state comes from its change with the highest ``mudanca_id``, or from its stored row if it has no
changes. Arrival order, duplicate rows and timestamps do not affect the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from courselake.operators.frames import last_per_key

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


def is_insert() -> Column:
    return col("operacao") == INSERT


def is_delete() -> Column:
    return col("operacao") == DELETE


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each enrollment."""
    return last_per_key(changes, ["matricula_id"], "mudanca_id")
