"""Duty reassignment within one *pool*: a bounded group of employees partitioned by Spark.

Whether an employee can take a duty depends on all previous assignments, so this innermost step is
sequential. Days are numbered from 0 for Sunday, and an employee's busy days are a bitmask.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value, so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class StaffPool:
    """Employees who can take duties, from rows with ``staff_id``, ``spare`` minutes and ``busy``."""

    def __init__(self, staff: pd.DataFrame) -> None:
        staff = staff.sort_values("staff_id")
        self._ids = staff["staff_id"].to_numpy()
        self._spare = staff["spare"].to_numpy(np.int64, copy=True)
        self._busy = staff["busy"].to_numpy(np.int64, copy=True)

    def book(self, day: int, minutes: int) -> str | None:
        """Book the employee who is available on ``day`` and has the most spare minutes.

        Return their id, or None if nobody can take the duty.
        """
        spare_minutes = np.where(self._busy & (1 << day), -1, self._spare)
        if spare_minutes.max(initial=-1) < minutes:
            return None
        best_index = spare_minutes.argmax()
        self._spare[best_index] -= minutes
        self._busy[best_index] |= 1 << day
        return self._ids[best_index]


def relieve_givers(duties: pd.DataFrame, receivers: pd.DataFrame) -> pd.DataFrame:
    """Set ``to_staff_id`` on givers' duties, longest first, until no ``excess`` remains.

    ``duties`` holds all duties originally assigned to each giver, including earlier reassignments.
    A reassignment is reverted if moving a longer duty has made it redundant.
    """
    pool = StaffPool(receivers)
    sort_columns = ["staff_id", "minutes", "day", "shift_id"]
    duties = duties.sort_values(
        sort_columns, ascending=[True, False, True, True], ignore_index=True
    )
    days, minutes, excesses, receiver_ids = (
        duties[column].tolist()
        for column in ("day", "minutes", "excess", "to_staff_id")
    )
    for indices in duties.groupby("staff_id").indices.values():
        excess = excesses[indices[0]] - sum(
            minutes[i] for i in indices if receiver_ids[i] is not None
        )
        for i in indices:
            if excess > 0 and receiver_ids[i] is None:
                receiver_ids[i] = pool.book(days[i], minutes[i])
                excess -= 0 if receiver_ids[i] is None else minutes[i]
        for i in indices:
            if receiver_ids[i] is not None and excess + minutes[i] <= 0:
                receiver_ids[i] = None
                excess += minutes[i]
    return duties.assign(to_staff_id=pd.Series(receiver_ids, dtype=object))
