"""Tests that reassignments and rosters meet their constraints, even for weeks split across pools."""

from collections import Counter, defaultdict
from datetime import date
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.datasets import SMALL_SHOP, make_order_line, with_row_ids
from tests.support import query_duckdb, rows, write_tables
from tillbook.operators.workforce import balancing
from tillbook.operators.workforce.cohorts import Shift, allocate_seats
from tillbook.operators.workforce.pools import relieve_givers
from tillbook.plans.workforce import (
    balanced_roster,
    demand_based_roster,
    workload_rebalance,
)

WEEKLY_LIMIT_MINUTES = 25 * 60


def assert_balanced(data_dir, reassignments):
    duties = query_duckdb(
        data_dir,
        """SELECT DISTINCT week_start, staff_id, duty_date, shift_id, (end_sec - start_sec) // 60
           FROM roster JOIN timed_shifts USING (shift_id) JOIN staff USING (staff_id)
           WHERE duty_date IS NOT NULL AND end_sec > start_sec""",
    )
    receiver_by_duty = {
        (giver, day, shift, minutes): receiver
        for giver, day, shift, receiver, minutes in reassignments
    }
    assert len(receiver_by_duty) == len(reassignments) and set(receiver_by_duty) <= {
        duty[1:] for duty in duties
    }
    load_before = defaultdict(Counter)
    load_after = defaultdict(Counter)
    shift_counts = Counter()
    for week, staff_id, day, shift, minutes in duties:
        assignee = receiver_by_duty.get((staff_id, day, shift, minutes), staff_id)
        load_before[week][staff_id] += minutes
        load_after[week][assignee] += minutes
        shift_counts[assignee, day] += 1

    for week, staff_id, day, shift, minutes in duties:
        candidates = [
            candidate
            for candidate, load in load_before[week].items()
            if load < WEEKLY_LIMIT_MINUTES
        ]
        receiver = receiver_by_duty.get((staff_id, day, shift, minutes))
        if receiver is not None:
            assert (
                receiver in candidates
                and load_after[week][receiver] <= WEEKLY_LIMIT_MINUTES
                and shift_counts[receiver, day] == 1
            )
            assert (
                load_before[week][staff_id] > WEEKLY_LIMIT_MINUTES
                and load_after[week][staff_id] + minutes > WEEKLY_LIMIT_MINUTES
            )
        elif load_after[week][staff_id] > WEEKLY_LIMIT_MINUTES:
            available = [
                candidate
                for candidate in candidates
                if not shift_counts[candidate, day]
            ]
            assert all(
                load_after[week][candidate] + minutes > WEEKLY_LIMIT_MINUTES
                for candidate in available
            )


@pytest.mark.parametrize("pool_size", [2_000, 2])
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_reassignments_are_valid_necessary_and_exhaustive(
    spark, request, tables, pool_size
):
    data_dir = request.getfixturevalue(tables)
    reassignments = rows(balanced_roster(spark, data_dir, pool_size=pool_size))
    assert reassignments
    assert_balanced(data_dir, reassignments)


def test_reassigning_longer_shift_reverts_redundant_reassignment():
    duties = pd.DataFrame(
        [("S1", 1, "short", 60, 200, "S2"), ("S1", 2, "long", 300, 200, None)],
        columns=["staff_id", "day", "shift_id", "minutes", "excess", "to_staff_id"],
    )
    receivers = pd.DataFrame([("S3", 300, 0)], columns=["staff_id", "spare", "busy"])
    result = relieve_givers(duties, receivers)
    assert dict(zip(result["shift_id"], result["to_staff_id"])) == {
        "long": "S3",
        "short": None,
    }


@pytest.mark.parametrize("lines_per_hour", [None, 1.0, 0.2])
def test_proposed_roster_is_feasible_and_leaves_no_fillable_seat(
    spark, sample, lines_per_hour
):
    seats = demand_based_roster(spark, sample, lines_per_hour=lines_per_hour).toPandas()
    filled_seats = seats.dropna(subset="staff_id")
    weekday_by_shift = dict(
        query_duckdb(sample, "SELECT shift_id, lower(day_of_week) FROM shifts")
    )
    recent_staff_sql = "SELECT staff_id FROM rota JOIN staff USING (staff_id) WHERE work_date >= '2024-11-06'"

    assert set(seats["work_date"]) == {date(2025, 1, day) for day in range(5, 12)}
    assert all(
        f"{s.work_date:%A}".lower() == weekday_by_shift[s.shift_id]
        for s in seats.itertuples()
    )
    assert all(
        sorted(s["seat"]) == [*range(1, len(s) + 1)]
        for _, s in seats.groupby("shift_id")
    )
    assert set(filled_seats["staff_id"]) <= {
        staff_id for (staff_id,) in query_duckdb(sample, recent_staff_sql)
    }
    assert not filled_seats.duplicated(["staff_id", "work_date"]).any()
    loads = filled_seats.groupby("staff_id")["minutes"].sum()
    assert (
        loads.max() <= WEEKLY_LIMIT_MINUTES and np.ptp(loads) <= seats["minutes"].max()
    )
    assert (
        (len(filled_seats) == len(seats))
        if lines_per_hour is None
        else seats["seat"].max() > 1
    )
    for seat in seats[seats["staff_id"].isna()].itertuples():
        scheduled_staff = filled_seats[filled_seats["work_date"] == seat.work_date][
            "staff_id"
        ]
        assert (loads.drop(scheduled_staff) + seat.minutes > WEEKLY_LIMIT_MINUTES).all()


@settings(deadline=None)
@given(
    st.lists(st.tuples(*map(st.integers, [0, 0, 1, 1], [6, 23, 10, 12])), max_size=12),
    st.integers(0, 15),
    st.sampled_from([10, 25, 168]),
)
def test_seat_allocation_invariants_hold_for_any_shifts_and_headcount(
    shift_specs, headcount, max_hours
):
    shifts = {
        str(n): Shift(
            str(n), day, start * 3600, (start + hours) * 3600, hours * 60, staff_needed
        )
        for n, (day, start, hours, staff_needed) in enumerate(shift_specs)
    }
    schedules = [[] for _ in range(headcount)]
    seats = []
    understaffed_shifts = set()
    for shift_id, first_seat, last_seat, staff_index in allocate_seats(
        [*shifts.values()], headcount, max_hours * 60
    ):
        seats += [(shift_id, seat) for seat in range(first_seat, last_seat + 1)]
        if staff_index is None:
            understaffed_shifts.add(shifts[shift_id])
        for offset in range(0 if staff_index is None else last_seat - first_seat + 1):
            schedules[staff_index + offset].append(shifts[shift_id])

    def is_valid_schedule(schedule):
        hours = [
            s.day * 24 + s.start_sec // 3600 + n
            for s in schedule
            for n in range(s.minutes // 60)
        ]
        days = {shift.day for shift in schedule}
        return len(set(hours)) == len(hours) <= max_hours and len(days) == len(schedule)

    expected_seats = [
        (shift_id, n + 1)
        for shift_id in shifts
        for n in range(shifts[shift_id].staff_needed)
    ]
    assert sorted(seats) == sorted(expected_seats) and all(
        map(is_valid_schedule, schedules)
    )
    assert not any(
        is_valid_schedule([*schedule, shift])
        for schedule in schedules
        for shift in understaffed_shifts
    )
    if (
        schedules
        and shifts
        and max_hours == 168
        and all(s.end_sec <= 86_400 for s in shifts.values())
    ):
        loads = [sum(shift.minutes for shift in schedule) for schedule in schedules]
        assert np.ptp(loads) <= max(shift.minutes for shift in shifts.values())


def test_roster_schedules_overnight_shift_and_reports_unfilled_seats(spark, tmp_path):
    lines = with_row_ids(
        [
            make_order_line(at="2024-02-17 23:00:00"),
            make_order_line(at="2024-02-18 05:00:00"),
        ]
        * 12
    )
    rota = with_row_ids([("R1", date(2024, 2, 17), "H3", "S3")])
    data_dir = write_tables(
        tmp_path, **SMALL_SHOP | {"order_lines": lines, "rota": rota}
    )
    options = {"as_of": date(2024, 2, 19), "history_weeks": 1, "lines_per_hour": 1}
    assert sorted(rows(demand_based_roster(spark, data_dir, **options))) == [
        (date(2024, 3, 2), "H3", seat, staff_id, 480, 3, 24.0)
        for seat, staff_id in [(1, "S3"), (2, None), (3, None)]
    ]


def test_every_pool_assignment_uses_configured_pool_size(spark, awkward):
    with patch.object(balancing, "_deal", wraps=balancing._deal) as assignment_spy:
        balanced_roster(spark, awkward, pool_size=1)
    assert {call.args[1] for call in assignment_spy.call_args_list} == {1}


def test_staffing_scales_with_demand_and_balances_hours(spark, tmp_path):
    staff = [(f"S{n}", None, None, None, None) for n in range(12)]
    days = ("Monday", "Tuesday", "Wednesday")
    shifts = [(day, day, "07:00:00", "13:00:00") for day in days]
    rota = [
        ("R1", date(2024, 12, 2 + n), days[n], employee[0])
        for employee in staff
        for n in range(2)
    ]
    lines = [
        make_order_line(at=f"2024-12-0{day} 09:00:00") for day in (2, 3, 3, 4, 4, 4)
    ]
    tables = {"staff": staff, "shifts": shifts, "rota": with_row_ids(rota)}
    data_dir = write_tables(
        tmp_path, **SMALL_SHOP | tables | {"order_lines": with_row_ids(lines)}
    )

    seats = demand_based_roster(
        spark, data_dir, as_of=date(2024, 12, 8), history_weeks=1
    ).toPandas()
    assert Counter(seats["shift_id"]) == {"Monday": 4, "Tuesday": 8, "Wednesday": 12}
    assert seats["staff_id"].notna().all()
    assert np.ptp(seats.groupby("staff_id")["minutes"].sum()) <= 6 * 60


@pytest.mark.parametrize("plan", [balanced_roster, demand_based_roster])
def test_empty_input_returns_no_rows(spark, empty, plan):
    assert rows(plan(spark, empty)) == []
