"""Reassignment of duties from employees above the weekly hours limit to those below it."""

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bit_or,
    bool_or,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    date_add,
    dayofweek,
    greatest,
    lit,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from tillbook.defaults import WEEKLY_HOURS
from tillbook.functions.temporal import DAY, MINUTE, sunday_of, whole_units_between
from tillbook.operators.common.frames import union_all
from tillbook.operators.workforce.duties import duties
from tillbook.operators.workforce.pools import relieve_givers
from tillbook.sources.scratch import materialize, release, replace

_STAFF_WEEK_KEYS = ["week_start", "staff_id"]
_DAYS = range(7)


def rebalance_roster(
    assignments: DataFrame,
    shifts: DataFrame,
    staff: DataFrame,
    max_hours: int = WEEKLY_HOURS,
    pool_size: int = 2_000,
) -> DataFrame:
    """Return duty reassignments that reduce employees' weekly hours toward ``max_hours``.

    Weeks start on Sunday, and overnight duties are excluded. Givers are initially above the limit.
    Receivers work that week and are initially below it. No receiver ends above the limit or gets a
    duty on a date they already work. No reassignment is redundant, and no further one could help a
    giver who is still above the limit.

    A week can have too many employees for one task, so they are hash-partitioned into pools of
    about ``pool_size`` that are solved in parallel. Those who could still be matched across pools
    are repartitioned until none remain. Pools never grow: each iteration makes progress because
    the best-matched pair for every date shares a pool. Finished weeks skip later iterations.
    """
    roster = materialize(
        _get_movable_duties(assignments, shifts, staff, max_hours * 60), "duties"
    )
    is_moved = col("to_staff_id").isNotNull()
    finished_moves = []
    for iteration in itertools.count():
        eligible_staff = materialize(
            _find_eligible_staff(roster, max_hours * 60), "matchable"
        )
        if eligible_staff.isEmpty():
            break
        if iteration:
            moves = roster.where(is_moved).join(
                eligible_staff, "week_start", "left_anti"
            )
            finished_moves.append(materialize(moves, "moves"))
        pending_duties = roster.join(
            eligible_staff.select("week_start").distinct(), "week_start", "left_semi"
        )
        roster = replace(
            roster,
            _rebalance_pools(pending_duties, eligible_staff, pool_size, iteration),
            "duties",
        )
        release(eligible_staff)
    return union_all([roster.where(is_moved), *finished_moves]).select(
        col("staff_id").alias("from_staff_id"),
        date_add("week_start", "day").alias("work_date"),
        "shift_id",
        "to_staff_id",
        "minutes",
    )


def _get_movable_duties(
    assignments: DataFrame, shifts: DataFrame, staff: DataFrame, max_minutes: int
) -> DataFrame:
    """Return duties with ``excess``, the assignee's initial weekly minutes above the limit."""
    start, end = col("start_sec"), col("end_sec")
    return (
        duties(assignments.join(staff, "staff_id", "left_semi"), shifts)
        .where((start < end) & (end < DAY))
        .select(
            sunday_of(col("work_date")).alias("week_start"),
            "staff_id",
            (dayofweek("work_date") - 1).alias("day"),
            "shift_id",
            whole_units_between(start, end, MINUTE).cast("int").alias("minutes"),
            lit(None).cast("string").alias("to_staff_id"),
        )
        .withColumn(
            "excess",
            F.sum("minutes").over(Window.partitionBy(_STAFF_WEEK_KEYS)) - max_minutes,
        )
        .where(col("excess") != 0)
    )


def _find_eligible_staff(roster: DataFrame, max_minutes: int) -> DataFrame:
    """Return the over-limit givers and the receivers with a feasible reassignment in their week.

    No pairwise comparison is needed: it is enough to know, for each date, the shortest duty of any
    giver and the largest spare capacity of any available receiver. The two employees with those
    values are flagged as ``best_match``.
    """
    assignee = coalesce("to_staff_id", "staff_id").alias("staff_id")
    shortest_by_day = (F.min(when(col("day") == day, col("minutes"))) for day in _DAYS)
    workloads = roster.groupBy("week_start", assignee).agg(
        bool_or(col("excess") < 0).alias("receives"),
        (max_minutes - F.sum("minutes")).alias("spare"),
        bit_or(call_function("shiftleft", lit(1), col("day"))).alias("busy"),
        array(*shortest_by_day).alias("shortest"),
    )

    def get_offered_minutes(day: int) -> Column:
        return when(col("spare") < 0, col("shortest")[day])

    def get_capacity(day: int) -> Column:
        return when(col("receives") & col("shortest")[day].isNull(), col("spare"))

    def argmin_staff_id(metric: Column) -> Column:
        return min_by("staff_id", when(metric.isNotNull(), struct(metric, "staff_id")))

    metrics = (
        metric
        for day in _DAYS
        for metric in (get_offered_minutes(day), -get_capacity(day))
    )
    weekly_stats = workloads.groupBy("week_start").agg(
        array_compact(array(*map(argmin_staff_id, metrics))).alias("best_matches"),
        array(*(F.min(get_offered_minutes(day)) for day in _DAYS)).alias("least_offer"),
        array(*(F.max(get_capacity(day)) for day in _DAYS)).alias("most_room"),
    )
    can_give = (get_offered_minutes(day) <= col("most_room")[day] for day in _DAYS)
    can_receive = (get_capacity(day) >= col("least_offer")[day] for day in _DAYS)
    return (
        workloads.join(weekly_stats, "week_start")
        .where(greatest(*can_give, *can_receive))
        .withColumn("best_match", array_contains("best_matches", col("staff_id")))
        .select(*_STAFF_WEEK_KEYS, "receives", "spare", "busy", "best_match")
    )


def _deal(people: DataFrame, pool_size: int, deal: int) -> DataFrame:
    """Assign a ``pool`` by hash, salted with ``deal``. Best matches (up to 14) go to pool 0."""
    pool_counts = people.groupBy("week_start").agg(
        ceil(count("*") / pool_size).alias("pools")
    )
    hash_bucket = pmod(xxhash64("staff_id", lit(deal)), col("pools"))
    pool = when(col("best_match"), 0).otherwise(hash_bucket)
    return people.join(pool_counts, "week_start").withColumn("pool", pool)


def _rebalance_pools(
    roster: DataFrame, people: DataFrame, pool_size: int, deal: int
) -> DataFrame:
    """Return the roster after applying all feasible reassignments within each pool."""
    pooled_staff = _deal(people, pool_size, deal)
    givers = pooled_staff.where(~col("receives")).select(*_STAFF_WEEK_KEYS, "pool")
    receivers = pooled_staff.where("receives").withColumnsRenamed(
        {"week_start": "week", "pool": "crew"}
    )
    giver_duties = roster.join(givers, _STAFF_WEEK_KEYS)
    rebalanced = (
        giver_duties.groupBy("week_start", "pool")
        .cogroup(receivers.groupBy("week", "crew"))
        .applyInPandas(relieve_givers, giver_duties.schema)
    )
    return roster.join(givers, _STAFF_WEEK_KEYS, "left_anti").unionByName(
        rebalanced.drop("pool")
    )
