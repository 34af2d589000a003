"""Incrementally update customer visits and loyalty awards from a stream of typed order lines.

Each batch is pre-aggregated by customer and time bucket before sorting, so even for a heavily
skewed customer key, the rows in one task are bounded by the number of time buckets.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    count_if,
    date_from_unix_date,
    explode,
    expr,
    floor,
    lit,
    make_dt_interval,
    sequence,
    sort_array,
    struct,
    unix_date,
    when,
)

from tillbook.defaults import LOYALTY_DAYS, LOYALTY_LINES
from tillbook.functions.temporal import MINUTE, to_epoch_seconds, date_of
from tillbook.operators.common.lines import filter_dated_lines, filter_named_lines
from tillbook.sources.merging import partitions_of, revise, upsert
from tillbook.sources.scratch import staged
from tillbook.sources.store import Store
from tillbook.streaming.job import StreamJob

# Maximum number of distinct dates per customer (over 2,700 years).
_MAX_DATES = 1_000_000


def customer_visits(lines: DataFrame, gap_minutes: int = 30) -> StreamJob:
    """Build a streaming job that sessionizes each customer's order lines into visits.

    Consecutive lines at most ``gap_minutes`` apart belong to the same visit. A late line can extend
    a visit or merge two, so each batch is merged with nearby stored visits and replaces them.
    Visits are partitioned by end date. The longest visit so far bounds which partitions a batch can
    affect, and no others are read or rewritten.
    """
    gap = make_dt_interval(mins=lit(gap_minutes))
    start = col("visit_start")
    end = col("visit_end")
    events = filter_named_lines(filter_dated_lines(lines)).select(
        "cust_name",
        col("created_at").alias("visit_start"),
        col("created_at").alias("visit_end"),
        lit(1).alias("line_count"),
        col("quantity").alias("units"),
    )

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        # Lines in the same time bucket are within the session gap, so they belong to one visit.
        buckets = _merge_spans_by_group(
            batch_df, floor(to_epoch_seconds(start) / (gap_minutes * MINUTE + 1))
        )
        with staged(store.spark, buckets) as buckets:
            max_visit_days = store.marks.get("longest_visit_days", 0)
            dates = sequence(
                _to_epoch_day(start - gap), _to_epoch_day(end + gap) + max_visit_days
            )
            dates = buckets.select(explode(dates).alias("day"))
            dates = partitions_of(
                dates.select(date_from_unix_date("day").alias("day")), "day"
            )
            time_bounds = buckets.groupBy("cust_name").agg(
                (F.min(start) - gap).alias("earliest"),
                (F.max(end) + gap).alias("latest"),
            )
            nearby_visits = (
                store.read("visits", dates, like=buckets)
                .join(time_bounds, "cust_name")
                .filter((end >= col("earliest")) & (start <= col("latest")))
                .select(buckets.columns)
            )
            with staged(
                store.spark, _sessionize(buckets.union(nearby_visits), gap)
            ) as visits:
                revise(
                    store,
                    "visits",
                    nearby_visits,
                    visits,
                    ["cust_name", "visit_start"],
                    "end_date",
                )
                (batch_max_days,) = visits.agg(
                    F.max(_to_epoch_day(end) - _to_epoch_day(start))
                ).first()
                store.marks["longest_visit_days"] = max(
                    max_visit_days, batch_max_days or 0
                )

    return StreamJob(
        events,
        process_batch,
        "visits",
        tuple(events.columns),
        {"gap_minutes": gap_minutes},
    )


def loyalty_awards(
    lines: DataFrame, min_lines: int = LOYALTY_LINES, min_days: int = LOYALTY_DAYS
) -> StreamJob:
    """Build a streaming job that finds the first date each customer qualifies for a loyalty award.

    A customer qualifies with at least ``min_lines`` lines across at least ``min_days`` distinct
    dates, counted at the end of the day. Daily line counts per customer are kept in Spark's state
    store. A batch changes an award only if it has a line on or before the award date, and can only
    move that date earlier. Awards are therefore partitioned by date, and a batch skips partitions
    older than its own lines.
    """
    purchases = filter_named_lines(filter_dated_lines(lines)).select(
        "cust_name", unix_date("sale_date").alias("day")
    )
    # approx_top_k gives exact counts per value as long as all distinct values fit in the sketch.
    counts = call_function("approx_top_k", col("day"), lit(_MAX_DATES), lit(_MAX_DATES))
    daily_counts = purchases.groupBy("cust_name").agg(
        sort_array(counts).alias("calendar")
    )
    award_cols = ["award_day", "lines_by_then", "days_by_then"]

    def is_qualified(progress: Column) -> Column:
        return (progress["lines_by_then"] >= min_lines) & (
            progress["days_by_then"] >= min_days
        )

    def accumulate_progress(acc: Column, day: Column) -> Column:
        next_values = (
            day["item"],
            acc["lines_by_then"] + day["count"],
            acc["days_by_then"] + 1,
        )
        is_final = is_qualified(acc) & (acc["days_by_then"] > 0)
        fields = (value.alias(name) for value, name in zip(next_values, award_cols))
        return when(is_final, acc).otherwise(struct(*fields))

    initial_state = expr(
        "struct(0 AS award_day, 0L AS lines_by_then, 0 AS days_by_then)"
    )
    qualified_customers = (
        daily_counts.withColumn(
            "progress", aggregate("calendar", initial_state, accumulate_progress)
        )
        .filter(is_qualified(col("progress")))
        .select("cust_name", "progress.*")
    )
    columns = ("cust_name", "qualified_on", *award_cols[1:])

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        changed_awards = (
            batch_df.groupBy("cust_name")
            .agg(
                F.min("day").alias("first_day"),
                *(F.max(name).alias(name) for name in award_cols),
            )
            .filter(col("first_day") <= col("award_day"))
            .withColumn("qualified_on", date_from_unix_date("award_day"))
        )
        with staged(store.spark, changed_awards.select(*columns)) as awards:
            (earliest_date,) = awards.agg(F.min("qualified_on").cast("string")).first()
            stale_awards = (
                store.read("awards", like=awards)
                .filter(col("qualified_on") >= lit(earliest_date).cast("date"))
                .join(awards, "cust_name", "left_semi")
            )
            upsert(
                store,
                "awards",
                awards,
                ["cust_name"],
                "qualified_on",
                stale_awards.union(awards),
            )

    updates = purchases.unionByName(qualified_customers, allowMissingColumns=True)
    parameters = {"min_lines": min_lines, "min_days": min_days}
    return StreamJob(updates, process_batch, "awards", columns, parameters)


def _to_epoch_day(timestamp: Column) -> Column:
    return unix_date(date_of(timestamp))


def _sessionize(spans: DataFrame, gap: Column) -> DataFrame:
    """Merge each customer's time spans that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy("cust_name").orderBy("visit_start")
    prev_max_end = F.max("visit_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_spans = spans.withColumn("is_new", col("visit_start") > prev_max_end + gap)
    return _merge_spans_by_group(
        flagged_spans.withColumn("visit", count_if("is_new").over(window)), col("visit")
    )


def _merge_spans_by_group(spans: DataFrame, group_key: Column) -> DataFrame:
    """Aggregate ``spans`` into one span per customer and ``group_key``."""
    return (
        spans.groupBy("cust_name", group_key.alias("group"))
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            F.sum("line_count").alias("line_count"),
            F.sum("units").alias("units"),
        )
        .withColumn("end_date", date_of(col("visit_end")))
        .drop("group")
    )
