"""Customer retention, visit frequency and preferences.

The sets collected per customer contain dates or months, so their size is bounded by the date range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    explode_outer,
    get,
    greatest,
    lit,
    map_from_entries,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zip_with,
)

from tillbook.functions.aggregates import best_by
from tillbook.functions.numeric import divide_truncated
from tillbook.functions.temporal import hour_of, month_from_index, month_index
from tillbook.operators.common.lines import filter_dated_lines, filter_named_lines


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by the month of their first order.

    Months in which a cohort has no active customers are filled with 0.
    """
    cohorts = (
        _active_months(lines)
        .select(array_min("months").alias("cohort"), explode("months").alias("month"))
        .groupBy("cohort", "month")
        .count()
        .groupBy("cohort")
        .agg(
            map_from_entries(collect_list(struct("month", "count"))).alias("active"),
            F.max("month").alias("last_active"),
        )
        .withColumn("last_month", F.max("last_active").over(Window.partitionBy()))
    )
    cohort_size = try_element_at("active", "cohort")
    active_count = coalesce(try_element_at("active", "month"), lit(0))
    return cohorts.withColumn(
        "month", explode(sequence("cohort", "last_month"))
    ).select(
        month_from_index(col("cohort")).alias("cohort_month"),
        (col("month") - col("cohort")).alias("months_since"),
        cohort_size.alias("cohort_size"),
        active_count.alias("active_customers"),
        (active_count / cohort_size).alias("retention"),
    )


def customer_flows(lines: DataFrame) -> DataFrame:
    """Break down the month-over-month change in active customers.

    An active customer is new in their first month, retained if also active in the previous month,
    and returned otherwise. A lost (churned) customer was active in the previous month but not this
    one. The net change is new + returned - lost. The output ends with the month of the last sale.
    """
    month = col("month")
    is_active = array_contains("months", month)
    was_active = array_contains("months", month - 1)
    is_new = month == array_min("months")
    flows = {
        "active_customers": is_active,
        "new_customers": is_new,
        "retained_customers": is_active & was_active,
        "returned_customers": is_active & ~was_active & ~is_new,
        "lost_customers": ~is_active,
    }
    next_months = transform("months", lambda index: index + 1)
    last_month = F.max(month).over(Window.partitionBy()) - 1
    return (
        _active_months(lines)
        .withColumn("month", explode_outer(array_union("months", next_months)))
        .groupBy(month)
        .agg(*(count_if(condition).alias(name) for name, condition in flows.items()))
        .withColumn("last_month", last_month)
        .filter(month <= col("last_month"))
        .select(month_from_index(month).alias("month_start"), *flows)
        .orderBy("month_start")
    )


def purchase_rhythm(lines: DataFrame) -> DataFrame:
    """Compute each customer's median and longest gap between visit dates, and longest daily streak.

    The gaps are null for customers with only one visit date.
    """
    customers = (
        filter_named_lines(filter_dated_lines(lines))
        .groupBy("cust_name")
        .agg(sort_array(collect_set("sale_date")).alias("dates"))
    )
    gap_count = size("dates") - 1
    gaps = zip_with(
        F.slice("dates", 2, gap_count),
        F.slice("dates", 1, gap_count),
        lambda later, earlier: datediff(later, earlier),
    )
    middle_gaps = (
        get("sorted_gaps", divide_truncated(gap_count - n, 2).cast("int"))
        for n in (0, 1)
    )
    return (
        customers.withColumn("gaps", gaps)
        .withColumn("sorted_gaps", sort_array("gaps"))
        .select(
            "cust_name",
            size("dates").alias("visit_days"),
            array_min("dates").alias("first_date"),
            array_max("dates").alias("last_date"),
            (sum(middle_gaps) / 2).alias("median_gap_days"),
            array_max("gaps").alias("longest_gap_days"),
            _longest_streak(col("gaps")).alias("longest_streak_days"),
        )
    )


def customer_preferences(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Find each customer's top product and category by units, and top hour by line count.

    Ties are broken by name or hour, ascending. ``takeaway_share`` is the share of ``out`` among
    lines marked ``in`` or ``out``. Grouping sets aggregate all three dimensions in a single scan.
    """
    dimensions = ["item_name", "item_cat", "hour"]
    totals = (
        filter_named_lines(lines)
        .join(menu, "item_id")
        .withColumn("hour", hour_of(col("created_at")))
        .groupingSets(
            [["cust_name", dim] for dim in dimensions], "cust_name", *dimensions
        )
        .agg(
            F.sum("quantity").alias("units"),
            count("*").alias("line_count"),
            count_if(col("in_or_out") == "out").alias("taken_away"),
            count_if(col("in_or_out").isin("in", "out")).alias("marked"),
        )
    )
    # Each line is counted once per grouping set, which cancels out in the ratio.
    return totals.groupBy("cust_name").agg(
        best_by("item_name", "units").alias("favourite_product"),
        best_by("item_cat", "units").alias("favourite_category"),
        best_by("hour", "line_count").alias("usual_hour"),
        try_divide(F.sum("taken_away"), F.sum("marked")).alias("takeaway_share"),
    )


def _active_months(lines: DataFrame) -> DataFrame:
    """Collect the indexes of the ``months`` in which each customer was active."""
    months = collect_set(month_index(col("sale_date"))).alias("months")
    return (
        filter_named_lines(filter_dated_lines(lines)).groupBy("cust_name").agg(months)
    )


def _longest_streak(gaps: Column) -> Column:
    """Return the length of the longest run of consecutive dates, given the gaps between them."""

    def make_state(current: Column, longest: Column) -> Column:
        return struct(current.alias("current"), longest.alias("longest"))

    def update_state(acc: Column, gap: Column) -> Column:
        current = when(gap == 1, acc["current"] + 1).otherwise(1)
        return make_state(current, greatest(current, acc["longest"]))

    return aggregate(gaps, make_state(lit(1), lit(1)), update_state)["longest"]
