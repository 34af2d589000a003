"""Allocation of a week's shift seats to ranges of employees, without iterating over individuals.

All employees start the week with no duties. A *cohort* is a range of employee indices with the
same duties so far. A shift takes whole cohorts and splits at most one, so the running time depends
only on the number of shift templates. Spark then expands the ranges into seats and employees.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from tillbook.functions.temporal import DAY


class Shift(NamedTuple):
    """A shift to staff. Day 0 is Sunday, and an overnight shift has ``end_sec >= DAY``."""

    shift_id: str
    day: int
    start_sec: int
    end_sec: int
    minutes: int
    staff_needed: int

    def clashes_with(self, other: "Shift") -> bool:
        offset_sec = (other.day - self.day) * DAY
        overlaps = (
            self.start_sec < other.end_sec + offset_sec
            and other.start_sec + offset_sec < self.end_sec
        )
        return self.day == other.day or overlaps


class _Cohort(NamedTuple):
    minutes: int
    first: int
    size: int
    duties: tuple[Shift, ...] = ()


def allocate_seats(
    shifts: Sequence[Shift], headcount: int, max_minutes: int
) -> Iterator[tuple[str, int, int, int | None]]:
    """Yield seat ranges as (shift id, first seat, last seat, first employee or None if unfilled).

    For each day in turn, the longest shift gets the least loaded employees, which keeps workloads
    within one shift of each other. If understaffed, every shift first gets a proportional share.
    """
    shifts = sorted(
        shifts, key=lambda shift: (shift.day, -shift.minutes, shift.shift_id)
    )
    needed_minutes = sum(shift.staff_needed * shift.minutes for shift in shifts)
    fair_share = min(headcount * max_minutes / max(needed_minutes, 1), 1)
    cohorts = {_Cohort(0, 0, headcount)}
    filled = dict.fromkeys(shifts, 0)
    for share, shift in (
        (share, shift) for share in (fair_share, 1) for shift in shifts
    ):
        for cohort in sorted(cohorts):
            seat_count = min(
                cohort.size, math.floor(shift.staff_needed * share) - filled[shift]
            )
            minutes = cohort.minutes + shift.minutes
            if (
                not seat_count
                or minutes > max_minutes
                or any(map(shift.clashes_with, cohort.duties))
            ):
                continue
            yield shift.shift_id, filled[shift] + 1, filled[
                shift
            ] + seat_count, cohort.first
            filled[shift] += seat_count
            cohorts.remove(cohort)
            cohorts.add(
                _Cohort(minutes, cohort.first, seat_count, (*cohort.duties, shift))
            )
            if seat_count < cohort.size:
                cohorts.add(
                    cohort._replace(
                        first=cohort.first + seat_count, size=cohort.size - seat_count
                    )
                )
    for shift in shifts:
        if filled[shift] < shift.staff_needed:
            yield shift.shift_id, filled[shift] + 1, shift.staff_needed, None
