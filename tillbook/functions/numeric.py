"""Exact arithmetic for money and counts.

In large tables, money is summed as 64-bit integer cents, which Spark aggregates several times
faster than high-precision decimals. Reports output decimals. Money never uses floating point.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, try_divide
from pyspark.sql.types import DecimalType

MONEY = DecimalType(26, 2)


def to_cents(amount: Column) -> Column:
    """Convert an amount with two decimal places to integer cents."""
    return (amount * 100).cast("long")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a ``MONEY`` amount."""
    return (cents * lit(Decimal("0.01"))).cast(MONEY)


def divide_rounded(
    amount: Column, divisor: Column | int, result_type: DecimalType = MONEY
) -> Column:
    """Divide a decimal by an integer, returning null if the divisor is 0.

    The quotient is rounded half away from zero to the scale of ``result_type``.
    """
    return F.round(
        try_divide(amount, lit(divisor).cast("long")), result_type.scale
    ).cast(result_type)


def divide_truncated(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, truncating toward zero without converting to floating point."""
    return call_function("div", dividend, lit(divisor))


def sum_or_zero(values: Column | str) -> Column:
    """Sum a group, returning 0 instead of null if it has no non-null values."""
    return coalesce(F.sum(values), lit(0))
