"""Strict parsing of dates, times and numbers from string columns.

Spark's casts are lenient: they trim whitespace, accept one-digit months and ignore trailing time
zones. These functions validate the format first and return null if it does not match. None of them
raises an error on malformed input or depends on the session time zone.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, octet_length, substring, when
from pyspark.sql.types import DataType, DecimalType

ISO_DATE = "yyyy-MM-dd"
ISO_TIMESTAMP = "yyyy-MM-dd HH:mm:ss"
DAY_FIRST_DATE = "dd/MM/yyyy"
DAY_FIRST_TIMESTAMP = "dd/MM/yyyy HH:mm"

_LAYOUT_FIELD = re.compile("(yyyy|MM|dd|HH|mm|ss)")


def parse_timestamp(text: Column, layout: str = ISO_TIMESTAMP) -> Column:
    """Strictly parse ``text`` in ``layout`` as a ``timestamp_ntz``, returning null if invalid.

    A layout is built from the fixed-width fields yyyy, MM, dd, HH, mm and ss. Omitted time fields
    default to 0.
    """
    if layout == ISO_TIMESTAMP:
        return when(_has_iso_shape(text), text).try_cast("timestamp_ntz")
    return _convert_layout(text, layout, ISO_TIMESTAMP).try_cast("timestamp_ntz")


def parse_date(text: Column, layout: str = ISO_DATE) -> Column:
    """Strictly parse ``text`` in ``layout`` as a date, returning null if invalid."""
    return _convert_layout(text, layout, ISO_DATE).try_cast("date")


def is_time_of_day(text: Column) -> Column:
    """Check whether ``text`` is a valid time in exactly the ``HH:mm:ss`` format."""
    return _full_match(text, "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]")


def parse_time_of_day(text: Column) -> Column:
    """Strictly parse ``HH:mm:ss`` into seconds since midnight, returning null if invalid."""
    hours, minutes, seconds = (
        text.substr(start, 2).try_cast("int") for start in (1, 4, 7)
    )
    return when(is_time_of_day(text), hours * 3600 + minutes * 60 + seconds)


def parse_number(text: Column, number_type: DataType) -> Column:
    """Parse a plain ASCII integer or decimal, returning null if invalid for ``number_type``."""
    pattern = "-?[0-9]+"
    if isinstance(number_type, DecimalType):
        pattern += rf"(\.[0-9]{{1,{number_type.scale}}})?"
    return when(_full_match(text, pattern), text.try_cast(number_type))


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _has_iso_shape(text: Column) -> Column:
    """Check for the length, separators and final digit of an ISO timestamp in year 1 or later.

    Spark's cast accepts only digits between these separators. Nearly every report runs this check
    on every order line, and it takes a third of the time of a regular expression.
    """

    def get_byte(position: int) -> Column:
        return substring(text.cast("binary"), position, 1)

    matches_layout = (octet_length(text) == len(ISO_TIMESTAMP)) & (text >= "0001")
    for position, char in enumerate(ISO_TIMESTAMP, start=1):
        if not char.isalpha():
            matches_layout &= get_byte(position) == char.encode()
    return matches_layout & get_byte(len(ISO_TIMESTAMP)).between(b"0", b"9")


def _convert_layout(text: Column, layout: str, target_layout: str) -> Column:
    """Reformat ``text`` to ``target_layout``, returning null if it does not match ``layout``."""

    def get_field_pattern(field_match: re.Match) -> str:
        return r"(?!0000)\d\d\d\d" if field_match.group() == "yyyy" else r"\d\d"

    def render_token(token: str) -> Column:
        if not _LAYOUT_FIELD.fullmatch(token):
            return lit(token)
        return (
            text.substr(layout.index(token) + 1, len(token))
            if token in layout
            else lit("00")
        )

    matches_layout = _full_match(
        text, _LAYOUT_FIELD.sub(get_field_pattern, re.escape(layout))
    )
    if layout == target_layout:
        return when(matches_layout, text)
    return when(
        matches_layout,
        concat(
            *(
                render_token(token)
                for token in _LAYOUT_FIELD.split(target_layout)
                if token
            )
        ),
    )
