"""Conversion between a table's raw form and the *typed* form that operators expect.

In the typed form, ``order_lines.created_at`` is a timestamp without time zone,
``order_lines.in_or_out`` is lowercase, ``assignments.work_date`` is a date, and shift times are
``start_sec`` and ``end_sec``, in seconds since midnight. Unparseable strings become null and no
rows are dropped.

A stored table also has a ``delivered_...`` column for each of these. It holds the raw string
wherever that cannot be recovered from the typed value, so storage is lossless.
"""

from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collate, lower, when

from tillbook.functions.parsing import parse_date, parse_time_of_day, parse_timestamp
from tillbook.functions.temporal import format_time_of_day

_SHIFT_TIME_COLUMNS = {"start_time": "start_sec", "end_time": "end_sec"}
_CONVERTED_COLUMNS = {
    "order_lines": ("created_at", "in_or_out"),
    "assignments": ("work_date",),
    "shifts": tuple(_SHIFT_TIME_COLUMNS),
}
_CI_AI_COLLATION = "UNICODE_CI_AI"


def to_typed(table_name: str, df: DataFrame) -> DataFrame:
    """Convert a table to its typed form. The input may be streaming, already typed or stored."""
    return _parse_columns(table_name, df).drop(*_get_raw_column_mapping(table_name))


def to_stored(
    table_name: str,
    raw_df: DataFrame,
    convert: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Convert a raw table to its stored form. ``convert`` overrides the default conversion."""
    raw_columns = _get_raw_column_mapping(table_name)
    df = raw_df.select(
        "*",
        *(col(column).alias(raw_column) for raw_column, column in raw_columns.items()),
    )
    df = convert(df) if convert else _parse_columns(table_name, df)
    for raw_column, column in raw_columns.items():
        typed = col(_SHIFT_TIME_COLUMNS.get(column, column))
        is_lossy = (
            typed != col(raw_column)
            if (column, "string") in df.dtypes
            else typed.isNull()
        )
        df = df.withColumn(raw_column, when(is_lossy, col(raw_column)))
    return df


def to_raw(table_name: str, df: DataFrame) -> DataFrame:
    """Convert typed columns back to strings, restoring the raw values where they were stored."""
    df = _format_columns(table_name, df)
    for raw_column, column in _get_raw_column_mapping(table_name).items():
        if raw_column in df.columns:
            df = df.withColumn(column, coalesce(raw_column, column)).drop(raw_column)
    return df


def with_insensitive_collation(df: DataFrame, *columns: str) -> DataFrame:
    """Apply a case- and accent-insensitive collation to free text, such as names and order ids.

    String comparison is exact by default. For foreign keys use :func:`canonicalize_ids`, because
    Spark cannot collect strings with this collation into sets.
    """
    return df.withColumns(
        {column: collate(column, _CI_AI_COLLATION) for column in columns}
    )


def canonicalize_ids(df: DataFrame, reference_df: DataFrame, column: str) -> DataFrame:
    """Replace each id in ``column`` with its match in ``reference_df``, ignoring case and accents.

    Unmatched ids are left unchanged. If several reference ids match, the smallest is used.
    """
    join_key = collate(column, _CI_AI_COLLATION)
    canonical_ids = reference_df.groupBy(join_key.alias("_lenient")).agg(
        F.min(column).alias("_spelling")
    )
    joined = df.join(canonical_ids, join_key == col("_lenient"), "left")
    return joined.withColumn(column, coalesce("_spelling", column)).select(df.columns)


def _get_raw_column_mapping(table_name: str) -> dict[str, str]:
    return {
        f"delivered_{column}": column
        for column in _CONVERTED_COLUMNS.get(table_name, ())
    }


def _parse_columns(table_name: str, df: DataFrame) -> DataFrame:
    if table_name == "order_lines":
        parsed = _parse_column(df, "created_at", parse_timestamp)
        return parsed.withColumn("in_or_out", lower("in_or_out"))
    if table_name == "assignments":
        return _parse_column(df, "work_date", parse_date)
    if table_name == "shifts":
        for time_column, seconds_column in _SHIFT_TIME_COLUMNS.items():
            df = _parse_column(df, time_column, parse_time_of_day).withColumnRenamed(
                time_column, seconds_column
            )
    return df


def _format_columns(table_name: str, df: DataFrame) -> DataFrame:
    if table_name == "order_lines":
        return df.withColumn("created_at", col("created_at").cast("string"))
    if table_name == "assignments":
        return df.withColumn("work_date", col("work_date").cast("string"))
    if table_name == "shifts" and "start_sec" in df.columns:
        for time_column, seconds_column in _SHIFT_TIME_COLUMNS.items():
            formatted = df.withColumn(
                seconds_column, format_time_of_day(col(seconds_column))
            )
            df = formatted.withColumnRenamed(seconds_column, time_column)
    return df


def _parse_column(
    df: DataFrame, column: str, parse: Callable[[Column], Column]
) -> DataFrame:
    if (column, "string") not in df.dtypes:
        return df
    return df.withColumn(column, _get_parse_expression(df.sparkSession, column, parse))


@lru_cache(maxsize=16)
def _get_parse_expression(
    spark: SparkSession, column: str, parse: Callable[[Column], Column]
) -> Column:
    """Return the parse expression, cached per session to avoid repeating hundreds of JVM calls."""
    return parse(col(column))
