"""Parsing and validation of raw CSV records, each tagged with its declared target table."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    get,
    lit,
    nullif,
    when,
)
from pyspark.sql.types import DateType, NumericType

from tillbook.functions.csv import split_record
from tillbook.functions.parsing import is_time_of_day, parse_date, parse_number
from tillbook.operators.quality.rules import first_fault
from tillbook.sources.schema import DECLARED_TABLES, Field, Table
from tillbook.sources.scratch import materialize

ALL_TABLES = tuple(DECLARED_TABLES.values())


def with_fields(records: DataFrame) -> DataFrame:
    """Add the ``fields`` array column that this module's expressions require."""
    return records.withColumn("fields", split_record(col("csv_text")))


def dispatch_by_table(
    build_expr: Callable[[Table], Column], tables: Iterable[Table] = ALL_TABLES
) -> Column:
    """Apply ``build_expr`` for each record's target table; null if it is not in ``tables``."""
    target = col("target_table")
    return coalesce(
        *(when(target == table.name, build_expr(table)) for table in tables)
    )


def is_well_formed(table: Table) -> Column:
    """Check that a record is well formed and has the same number of fields as ``table``."""
    return array_size("fields").eqNullSafe(len(table.fields))


def parse_fields(table: Table) -> dict[str, Column]:
    """Map each field name to its parsed value; null if it is empty or invalid for its type."""
    return {
        field.name: _parse_field(field, _get_field_text(i))
        for i, field in enumerate(table.fields)
    }


def record_key(tables: Iterable[Table] = ALL_TABLES) -> Column:
    """Return a record's ``key`` as a string, with integers in canonical form."""
    return dispatch_by_table(
        lambda table: _parse_field(table.key, _get_field_text(0)).cast("string"), tables
    ).alias("key")


def validate_records(
    records: DataFrame, tables: Iterable[Table] = ALL_TABLES
) -> DataFrame:
    """Add each record's ``key`` and its first row-level rejection ``reason``, or null if valid.

    In order, the reasons are ``unknown_table``, ``malformed``, ``bad_type``, ``missing_value``,
    ``out_of_bounds`` and ``too_long``. Referential integrity is not checked.
    """

    def get_rejection_reason(table: Table) -> Column:
        values = parse_fields(table)
        has_type_error = lit(False)
        for position, field in enumerate(table.fields):
            if _requires_parsing(field):
                has_type_error |= (
                    _get_field_text(position).isNotNull() & values[field.name].isNull()
                )
        return (
            when(~is_well_formed(table), "malformed")
            .when(has_type_error, "bad_type")
            .otherwise(first_fault(table, values))
        )

    is_known_table = col("target_table").isin([table.name for table in tables])
    reason = when(
        is_known_table, dispatch_by_table(get_rejection_reason, tables)
    ).otherwise("unknown_table")
    return with_fields(records).select(
        *records.columns, record_key(tables), reason.alias("reason")
    )


def find_duplicate_keys(
    valid_records: DataFrame, existing_keys: DataFrame | None = None
) -> DataFrame:
    """Return the ``valid_records`` whose key is in ``existing_keys`` or in an earlier record.

    Both inputs have ``target_table`` and ``key``. Duplicate keys are found by aggregation and
    materialized, so that Spark can broadcast them or split a heavily skewed key.
    """
    key_columns = ["target_table", "key"]
    all_keys = valid_records.select(*key_columns, "record_id")
    if existing_keys is not None:
        all_keys = all_keys.unionByName(existing_keys, allowMissingColumns=True)
    is_new_key = count("record_id") == count("*")
    duplicate_keys = (
        all_keys.groupBy(key_columns)
        .agg(
            when(is_new_key, F.min("record_id")).alias("owner"),
            count("*").alias("claims"),
        )
        .filter(col("claims") > 1)
    )
    return (
        valid_records.join(materialize(duplicate_keys, "contested-keys"), key_columns)
        .filter(~col("record_id").eqNullSafe(col("owner")))
        .withColumn("reason", lit("duplicate_key"))
        .select(valid_records.columns)
    )


def to_table_rows(records: DataFrame, table: Table) -> DataFrame:
    """Parse valid records into the columns of ``table``, followed by ``record_id``."""
    columns = (value.alias(name) for name, value in parse_fields(table).items())
    return with_fields(records).select(*columns, "record_id")


def _get_field_text(position: int) -> Column:
    return nullif(get("fields", position), lit(""))


def _requires_parsing(field: Field) -> bool:
    return field.is_time_of_day or isinstance(field.type, (NumericType, DateType))


def _parse_field(field: Field, text: Column) -> Column:
    if isinstance(field.type, NumericType):
        return parse_number(text, field.type)
    if isinstance(field.type, DateType):
        return parse_date(text)
    return when(is_time_of_day(text), text) if field.is_time_of_day else text
