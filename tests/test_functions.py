"""Test column expressions against Python's built-in calendar, CSV and Unicode handling.

All names and malformed values are synthetic test data.
"""

import csv
import io
import itertools
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import DecimalType, IntegerType

from tillbook.functions import numeric, parsing, temporal
from tillbook.functions.csv import split_record


def evaluate(spark, function, values):
    table = pa.table({"value": list(values)})
    df = spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )
    return [row[0] for row in df.select(function(col("value"))).collect()]


def assert_maps(spark, function, cases):
    assert dict(zip(cases, evaluate(spark, function, cases))) == cases


def test_parse_timestamp_requires_exact_format(spark):
    invalid = [
        *(
            " 2024-01-05 08:00:00",
            "2024-01-05 08:00:00\n",
            "2024-1-5 8:00:00",
            "2024-01-05",
        ),
        *(
            "2024-01-05T08:00:00",
            "2023-02-29 08:00:00",
            "2024-01-05 23:59:60",
            "",
            None,
        ),
        "0000-01-01 00:00:00",
    ]
    dst_gap_cases = {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)}
    assert_maps(spark, parsing.parse_timestamp, dict.fromkeys(invalid) | dst_gap_cases)


def test_parse_timestamp_matches_reference_for_up_to_three_substitutions(spark):
    valid = "2024-01-05 08:10:20"
    texts = set()
    for positions in itertools.combinations(range(len(valid)), 3):
        for chars in itertools.product("0 -:.+Z", repeat=3):
            replacements = dict(zip(positions, chars))
            texts.add(
                "".join(
                    replacements.get(index, char) for index, char in enumerate(valid)
                )
            )

    def parse_strict(text):
        try:
            timestamp = datetime.fromisoformat(text)
        except ValueError:
            return None
        return timestamp if str(timestamp) == text else None

    assert_maps(
        spark, parsing.parse_timestamp, {text: parse_strict(text) for text in texts}
    )


def test_custom_timestamp_format_does_not_roll_over_invalid_dates(spark):
    cases = {"02.29.2024 0705": datetime(2024, 2, 29, 7, 5), "02.30.2024 0705": None}
    cases["02x29x2024 0705"] = None
    assert_maps(
        spark, lambda value: parsing.parse_timestamp(value, "MM.dd.yyyy HHmm"), cases
    )


def test_times_of_day_round_trip(spark):
    valid = {"00:00:00": 0, "07:05:09": 25_509, "23:59:59": 86_399, None: None}
    invalid = dict.fromkeys(["24:00:00", "7:00:00", "07:60:00", "noon"])
    assert_maps(spark, parsing.parse_time_of_day, valid | invalid)
    assert evaluate(spark, temporal.format_time_of_day, valid.values()) == list(valid)


def test_parse_number_validates_format_and_range(spark):
    integers = {"-007": -7, "2147483647": 2**31 - 1}
    integers |= dict.fromkeys(["2147483648", "+1", " 1", "1.0", "١", "-"])
    assert_maps(
        spark, lambda value: parsing.parse_number(value, IntegerType()), integers
    )
    decimals = {"999.99": Decimal("999.99"), "0000001.5": Decimal("1.50")}
    decimals |= dict.fromkeys(["1000", "1.555", "1.", ".5", "1e1"])
    assert_maps(
        spark, lambda value: parsing.parse_number(value, DecimalType(5, 2)), decimals
    )


def test_week_functions_over_full_calendar_cycle(spark):
    days = [date(2000, 1, 1) + timedelta(n) for n in range(28 * 366)]

    def get_unwrapped_week(day):
        year, week, _ = day.isocalendar()
        return week if year == day.year else 0 if year < day.year else 53

    assert evaluate(spark, temporal.week_of_year, days) == list(
        map(get_unwrapped_week, days)
    )
    assert evaluate(spark, temporal.week_of_month, days) == [
        (d.day - 1) // 7 + 1 for d in days
    ]
    sundays = [day - timedelta(day.isoweekday() % 7) for day in days]
    assert evaluate(spark, temporal.sunday_of, days) == sundays


def test_time_arithmetic_ignores_daylight_saving(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 11, 3, 1, 59),
        datetime(1960, 1, 1, 5, 1),
    ]

    def floor_to_hour(timestamp):
        return temporal.from_epoch_hours(temporal.to_epoch_hours(timestamp))

    assert evaluate(spark, floor_to_hour, timestamps) == [
        ts.replace(minute=0) for ts in timestamps
    ]
    assert evaluate(spark, temporal.second_of_day, timestamps) == [9_000, 7_140, 18_060]


def test_division_rounds_half_away_from_zero(spark):
    cases = {Decimal("0.05"): Decimal("0.03"), Decimal("-0.05"): Decimal("-0.03")}
    assert_maps(spark, lambda amount: numeric.divide_rounded(amount, 2), cases)
    assert (
        evaluate(spark, lambda amount: numeric.divide_rounded(amount, 0), cases)
        == [None] * 2
    )


@settings(max_examples=10, deadline=None, derandomize=True)
@given(st.lists(st.lists(st.text('a,"\n\r\\ é#'), min_size=1), min_size=30))
def test_csv_records_round_trip(spark, records):
    def to_csv_record(fields):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    assert evaluate(spark, split_record, map(to_csv_record, records)) == records


def test_split_record_rejects_malformed_quotes_and_accepts_long_fields(spark):
    assert evaluate(spark, split_record, ['a,"b', '"a""', '"a"b']) == [None] * 3
    field = 'say "hi", ' * 50_000
    assert evaluate(spark, split_record, ['1,"' + field.replace('"', '""') + '"']) == [
        ["1", field]
    ]
