"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    sequence,
    transform,
    when,
)


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def assign_fold(id_col: str, num_folds: int) -> Column:
    """Assign a deterministic fold: CRC-32 of the ID string mod ``num_folds``, or null if no ID."""
    return crc32(col(id_col).cast("string").cast("binary")) % num_folds


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def inclusive_range(first: Column | int, last: Column) -> Column:
    """Return the integers from ``first`` through ``last``; empty if ``last < first``."""
    first = lit(first)
    return when(last >= first, sequence(first, last)).otherwise(
        array().cast("array<int>")
    )
