"""A proposed roster for the coming week, based on recent demand."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    dayofweek,
    desc,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    try_divide,
)

from tillbook.defaults import AS_OF, WEEKLY_HOURS
from tillbook.functions.temporal import (
    DAY,
    HOUR,
    MINUTE,
    adjust_overnight_end,
    weekday_number,
    whole_units_between,
)
from tillbook.operators.common.frames import create_small_df
from tillbook.operators.common.lines import filter_dated_lines
from tillbook.operators.common.ranking import with_serial
from tillbook.operators.workforce.cohorts import Shift, allocate_seats
from tillbook.operators.workforce.duties import duties
from tillbook.operators.workforce.segments import shift_segments, with_segment
from tillbook.sources.scratch import materialize

# Fallback weight, in duties, for a shift that nobody has worked recently. Such a shift gets the
# demand that no recently worked shift covers, and a negligible share of the rest.
_UNUSED_SHIFT_WEIGHT = 0.01
_SEATS_PER_TASK = 100_000


def build_demand_based_roster(
    lines: DataFrame,
    rota: DataFrame,
    shifts: DataFrame,
    staff: DataFrame,
    as_of: date = AS_OF,
    history_weeks: int = 8,
    max_hours: int = WEEKLY_HOURS,
    lines_per_hour: float | None = None,
) -> DataFrame:
    """Return one row per seat on each shift of the first Sunday-start week on or after ``as_of``.

    The forecast for a shift, including overnight shifts, is the average line count during its hours
    over the last ``history_weeks``. ``staff_needed`` is derived from ``lines_per_hour``, the
    throughput per employee, which defaults to the rate in those weeks. It is not capped at the
    available headcount.

    Seats go to the least loaded of the employees who worked in those weeks, subject to one duty a
    day, no overlaps and at most ``max_hours``. A null ``staff_id`` marks a seat that could not be
    filled. Workloads differ by at most one shift, unless the limit or a night shift prevents it.
    """
    history_start = as_of - timedelta(weeks=history_weeks)
    week_start = as_of + timedelta(days=-as_of.isoweekday() % 7)
    in_history = (col("work_date") >= history_start) & (col("work_date") < as_of)
    recent_duties = duties(
        rota.filter(in_history).join(staff, "staff_id", "left_semi"), shifts
    )
    recent_duties = materialize(recent_duties, "recent-duties")
    recent_staff = materialize(
        recent_duties.select("staff_id").distinct(), "recent-staff"
    )

    demand = _forecast_demand(
        filter_dated_lines(lines, history_start, as_of),
        recent_duties,
        shifts,
        history_weeks,
    )
    demand = materialize(_with_staff_needed(demand, lines_per_hour), "staff-needed")
    # Safe to collect: one row per shift template, regardless of data volume.
    required_shifts = [Shift(*row) for row in demand.select(*Shift._fields).collect()]
    seat_ranges = allocate_seats(required_shifts, recent_staff.count(), max_hours * 60)
    schema = "shift_id string, first_seat int, last_seat int, first_person long"
    return (
        _explode_seats(create_small_df(lines.sparkSession, seat_ranges, schema))
        .join(demand, "shift_id")
        .join(with_serial(recent_staff, "person", "staff_id"), "person", "left")
        .select(
            date_add(lit(week_start), "day").alias("work_date"),
            *(
                "shift_id",
                "seat",
                "staff_id",
                "minutes",
                "staff_needed",
                "expected_lines",
            ),
        )
    )


def _forecast_demand(
    lines: DataFrame, recent_duties: DataFrame, shifts: DataFrame, history_weeks: int
) -> DataFrame:
    """Forecast each shift's ``expected_lines`` and flag the ``main_cover`` of any time segment.

    Overlapping shifts split the lines in proportion to how often each has been worked.
    """
    start = col("start_sec")
    end = col("end_sec")
    day = col("day")
    weighted_shifts = (
        shifts.withColumn("end_sec", adjust_overnight_end(start, end))
        .join(recent_duties.groupBy("shift_id").count(), "shift_id", "left")
        .select(
            *("shift_id", start, end),
            (weekday_number(col("day_of_week")) - 1).alias("day"),
            whole_units_between(start, end, MINUTE).cast("int").alias("minutes"),
            coalesce("count", lit(_UNUSED_SHIFT_WEIGHT)).alias("weight"),
            (col("count") * (end - start) / HOUR / history_weeks).alias("usual_hours"),
        )
        .filter(col("minutes") > 0)
    )
    # Split overnight shifts at midnight into two intervals, the second on the next weekday.
    intervals = weighted_shifts.withColumn("end_sec", least(end, lit(DAY - 1))).union(
        weighted_shifts.filter(end >= DAY).withColumns(
            {"start_sec": lit(0), "end_sec": end - DAY, "day": (day + 1) % 7}
        )
    )
    intervals = materialize(intervals, "stretches")
    demand = (
        with_segment(lines, intervals)
        .groupBy((dayofweek("sale_date") - 1).alias("day"), "segment")
        .agg((count("*") / history_weeks).alias("segment_lines"))
    )
    segment_window = Window.partitionBy("day", "segment")
    share = col("weight") / F.sum("weight").over(segment_window)
    is_main = row_number().over(segment_window.orderBy(desc("weight"), "shift_id")) == 1
    return (
        shift_segments(intervals, "day", "weight")
        .join(demand, ["day", "segment"])
        .withColumns({"lines": col("segment_lines") * share, "is_main": is_main})
        .groupBy("shift_id")
        .agg(
            F.round(F.sum("lines"), 3).alias("expected_lines"),
            bool_or("is_main").alias("main_cover"),
        )
        .join(weighted_shifts, "shift_id")
    )


def _with_staff_needed(demand: DataFrame, lines_per_hour: float | None) -> DataFrame:
    """Add ``staff_needed``, at least 1 for a ``main_cover`` shift with one or more expected lines."""
    expected_lines = col("expected_lines")
    week_window = Window.partitionBy()
    historical_rate = try_divide(
        F.sum(expected_lines).over(week_window), F.sum("usual_hours").over(week_window)
    )
    labor_hours = try_divide(
        expected_lines, coalesce(lit(lines_per_hour), historical_rate)
    )
    min_staff = (col("main_cover") & (expected_lines >= 1)).cast("int")
    staff_needed = greatest(
        F.round(labor_hours * 60 / col("minutes")).cast("int"), min_staff
    )
    return demand.withColumn("staff_needed", staff_needed).filter(
        col("staff_needed") > 0
    )


def _explode_seats(seat_ranges: DataFrame) -> DataFrame:
    """Explode ranges into one row per ``seat``, with its ``person`` index (negative if unfilled)."""
    first = col("first_seat")
    last = col("last_seat")
    seat = col("seat")
    return (
        seat_ranges.withColumn(
            "seat", explode(sequence(first, last, lit(_SEATS_PER_TASK)))
        )
        .repartition("shift_id", "seat")
        .withColumn(
            "seat", explode(sequence(seat, least(seat + _SEATS_PER_TASK - 1, last)))
        )
        .withColumn("person", coalesce(col("first_person") + seat - first, -seat))
    )
