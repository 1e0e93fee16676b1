"""Date and time expressions. Day boundaries are in UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_date,
    unix_micros,
)

from courselake.functions.exact import integer_divide

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def to_epoch_micros(timestamp: datetime) -> int:
    """Convert a datetime to microseconds since the Unix epoch. Naive datetimes are treated as UTC."""
    return to_micros(
        timestamp.replace(tzinfo=timestamp.tzinfo or UTC)
        - datetime(1970, 1, 1, tzinfo=UTC)
    )


def timestamp_literal(timestamp: datetime) -> Column:
    return timestamp_micros(lit(to_epoch_micros(timestamp)))


def add_duration(timestamp: Column, duration: timedelta) -> Column:
    """Add a fixed duration. Interval arithmetic would instead add whole days as calendar days in the session time zone."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def period_index(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned tumbling window of size ``duration`` that contains the timestamp."""
    epoch_micros = unix_micros(timestamp)
    return integer_divide(
        epoch_micros - pmod(epoch_micros, lit(to_micros(duration))), to_micros(duration)
    )


def period_start(timestamp: Column, duration: timedelta) -> Column:
    return timestamp_micros(period_index(timestamp, duration) * to_micros(duration))


def utc_date(timestamp: Column) -> Column:
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_midnight(date_col: Column) -> Column:
    return timestamp_micros(unix_date(date_col).cast("bigint") * to_micros(DAY))


def month_label(date_col: Column | str) -> Column:
    """Format a date as year and month, e.g. ``2024-03``."""
    return date_format(date_col, "yyyy-MM")
