"""Date and time arithmetic on ``date`` and ``timestamp_ntz`` columns.

Times are wall-clock values, so nothing here depends on the session time zone. An hour skipped by
daylight saving time is treated like any other hour.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    date_from_unix_date,
    date_sub,
    dayofmonth,
    dayofweek,
    dayofyear,
    floor,
    lit,
    lower,
    make_dt_interval,
    month,
    pmod,
    right,
    trunc,
    unix_timestamp,
    weekday,
    when,
    year,
)

from tillbook.functions.numeric import divide_truncated
from tillbook.functions.text import position_in

MINUTE = 60
HOUR = 3_600
DAY = 86_400

_EPOCH = date(1970, 1, 1)

# Ordered to match Spark's dayofweek, where Sunday is 1.
WEEKDAY_NAMES = (
    "sunday",
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
)

# Maps each label to an inclusive (first hour, last hour) range.
Dayparts = Mapping[str, tuple[int, int]]


def sunday_of(day: Column) -> Column:
    """Return the Sunday on or before ``day``."""
    return date_sub(day, dayofweek(day) - 1)


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return date_sub(day, weekday(day))


def month_start(moment: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(moment.cast("date"), "month")


def month_index(day: Column) -> Column:
    """Return the number of months since January 1970, so consecutive months differ by 1."""
    return (year(day) - 1970) * 12 + month(day) - 1


def month_from_index(index: Column) -> Column:
    """Convert a :func:`month_index` value to the first day of that month."""
    return add_months(lit(_EPOCH), index)


def week_of_year(day: Column) -> Column:
    """Return the week number of ``day``, from 0 to 53, with weeks starting on Monday.

    Week 1 is the first with at least four days in the year. Unlike ISO weeks, the number never
    wraps into an adjacent year: the days before week 1 are week 0.
    """
    return divide_truncated(dayofyear(day) + 9 - weekday(day), 7).cast("int")


def week_of_month(day: Column) -> Column:
    """Return the week of the month: 1 for days 1 to 7, 2 for days 8 to 14, and so on up to 5."""
    return divide_truncated(dayofmonth(day) + 6, 7).cast("int")


def weekday_number(name: Column) -> Column:
    """Map a case-insensitive English day name to 1 (Sunday) through 7 (Saturday), or 0 if unknown."""
    return position_in(lower(name), WEEKDAY_NAMES)


def to_epoch_seconds(moment: Column) -> Column:
    """Convert a ``timestamp_ntz`` to wall-clock seconds since 1970-01-01 00:00:00."""
    return unix_timestamp(moment)


def date_of(moment: Column) -> Column:
    """Extract the date from a ``timestamp_ntz`` using arithmetic, which is cheaper than a cast."""
    return date_from_unix_date(floor(to_epoch_seconds(moment) / DAY).cast("int"))


def hour_of(moment: Column) -> Column:
    """Extract the hour of the day (0 to 23) from a ``timestamp_ntz``."""
    return divide_truncated(second_of_day(moment), HOUR).cast("int")


def to_epoch_hours(moment: Column) -> Column:
    """Convert a ``timestamp_ntz`` to whole hours since 1970-01-01 00:00:00."""
    return floor(to_epoch_seconds(moment) / HOUR)


def from_epoch_hours(epoch_hours: Column) -> Column:
    """Convert a :func:`to_epoch_hours` value to the ``timestamp_ntz`` at the start of that hour."""
    return timestamp_at_offset(lit(_EPOCH), epoch_hours * HOUR)


def second_of_day(moment: Column) -> Column:
    """Return whole seconds since midnight for a ``timestamp_ntz``."""
    return pmod(to_epoch_seconds(moment), lit(DAY)).cast("int")


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day`` as a literal, which allows predicate pushdown."""
    return lit(day).cast("timestamp_ntz")


def timestamp_at_offset(day: Column, seconds: Column) -> Column:
    """Add ``seconds`` to the start of ``day``; the ``timestamp_ntz`` may fall on a later day."""
    return day.cast("timestamp_ntz") + make_dt_interval(secs=seconds)


def format_time_of_day(seconds: Column) -> Column:
    """Format seconds since midnight as ``HH:mm:ss``."""
    return right(timestamp_at_offset(lit(_EPOCH), seconds).cast("string"), lit(8))


def whole_units_between(start_sec: Column, end_sec: Column, unit: int) -> Column:
    """Return ``end_sec - start_sec`` in whole ``HOUR`` or ``MINUTE`` units, truncated toward zero.

    Both inputs are times of day with no overnight adjustment, so 22:00 to 06:00 is -16 hours.
    """
    return divide_truncated(end_sec - start_sec, unit)


def adjust_overnight_end(start_sec: Column, end_sec: Column) -> Column:
    """Return ``end_sec``, adding one day if it is earlier than ``start_sec``."""
    return when(end_sec < start_sec, end_sec + DAY).otherwise(end_sec)


def daypart(hour: Column, dayparts: Dayparts) -> Column:
    """Return the label of the first daypart containing ``hour``, or null if none does."""
    return coalesce(
        *(
            when(hour.between(first, last), label)
            for label, (first, last) in dayparts.items()
        )
    )
