"""Exact arithmetic for means, percentages and money."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import bround, call_function, coalesce, lit, when

from courselake.schema import MONEY_TYPE, MONEY_TOTAL_TYPE

HUNDREDTH = Decimal("0.01")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, truncating toward zero. Unlike ``/``, this does not cast to double."""
    return call_function("div", dividend, lit(divisor))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide non-negative integers or decimals, rounding half up to two places. Returns null on division by zero.

    Dividing doubles or low-precision decimals causes double rounding, which turns 805/201 into 4.01 instead of 4.00.
    """
    hundredths = integer_divide(
        numerator * 200 + denominator, when(denominator != 0, denominator * 2)
    )
    return from_hundredths(hundredths)


def percentage(part: Column, total: Column) -> Column:
    return rounded_ratio(part * 100, total)


def from_hundredths(hundredths: Column) -> Column:
    return (hundredths.cast("decimal(10,0)") * lit(HUNDREDTH)).cast(MONEY_TYPE)


def to_cents(amount: Column) -> Column:
    return (amount * 100).cast("bigint")


def decimal_literal(value: float | Decimal) -> Column:
    """Build a decimal literal from the value's string form, so that 0.3 is exact rather than the nearest double."""
    return lit(Decimal(str(value)))


def total_or_zero(amount: Column) -> Column:
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL_TYPE)


def apply_discount(price: Column, percent: Column | int) -> Column:
    """Apply an integer percentage discount, rounding to the cent with half-even (banker's) rounding."""
    multiplier = (100 - lit(percent)).cast("decimal(3,0)") * lit(HUNDREDTH)
    return bround(price * multiplier, 2).cast(MONEY_TYPE)
