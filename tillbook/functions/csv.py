"""Strict parsing of CSV records stored in a string column.

Spark's ``from_csv`` repairs unclosed quotes and pads short records, hiding errors that ingestion
must detect.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

# Matches a quoted, unquoted or empty field. Possessive quantifiers keep matching linear.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",][^,]*+|)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def split_record(text: Column) -> Column:
    """Split a CSV record into an array of fields, or return null if a quoted field is malformed.

    A quoted field must end with its closing quote and may contain commas, line breaks and doubled
    quotes. Quotes in unquoted fields are literal, and backslashes are always literal. Whitespace
    is not trimmed.
    """
    raw_fields = regexp_extract_all(concat(lit(","), text), lit(f",({_FIELD_PATTERN})"))
    return when(~text.contains('"'), split(text, ",")).when(
        text.rlike(_RECORD_PATTERN), transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
