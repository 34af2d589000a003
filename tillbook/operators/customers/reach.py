"""Approximate distinct customer counts using mergeable sketches.

Sketch size is fixed regardless of cardinality, so the lines are scanned once and no names are
shuffled. With the default ``precision`` of 14, estimates have a standard error under 1%.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    posexplode,
    size,
    sort_array,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    unix_date,
    xxhash64,
)

from tillbook.operators.common.lines import filter_dated_lines, filter_named_lines


def approx_active_customers(lines: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate daily, rolling 30-day and cumulative distinct customers for each sale date.

    The window functions process only one sketch per date.
    """
    daily_sketches = (
        filter_named_lines(filter_dated_lines(lines))
        .groupBy("sale_date")
        .agg(hll_sketch_agg(_customer(), precision).alias("sketch"))
    )
    date_window = Window.orderBy(unix_date("sale_date"))

    def estimate_customers_since(start_offset: int) -> Column:
        frame = date_window.rangeBetween(start_offset, Window.currentRow)
        return hll_sketch_estimate(hll_union_agg("sketch").over(frame))

    return daily_sketches.select(
        "sale_date",
        hll_sketch_estimate("sketch").alias("customers_day"),
        estimate_customers_since(-29).alias("customers_30_days"),
        estimate_customers_since(Window.unboundedPreceding).alias("customers_to_date"),
    )


def approx_category_overlap(
    lines: DataFrame, menu: DataFrame, precision: int = 14
) -> DataFrame:
    """Estimate the distinct customers who bought from either and from both of any two categories."""
    sketches = (
        filter_named_lines(lines)
        .join(menu, "item_id")
        .groupBy("item_cat")
        .agg(theta_sketch_agg(_customer(), precision))
    )
    remaining_categories = F.slice(
        "categories", col("position") + 2, size("categories")
    )
    category_pairs = (
        menu.agg(sort_array(collect_set("item_cat")).alias("categories"))
        .select("categories", posexplode("categories").alias("position", "category_a"))
        .select("category_a", explode(remaining_categories).alias("category_b"))
    )
    union_size = theta_sketch_estimate(theta_union("sketch_a", "sketch_b", precision))
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    return (
        category_pairs.join(sketches.toDF("category_a", "sketch_a"), "category_a")
        .join(sketches.toDF("category_b", "sketch_b"), "category_b")
        .select(
            "category_a",
            "category_b",
            union_size.alias("customers_either"),
            least(intersection_size, union_size).alias("customers_both"),
        )
    )


def _customer() -> Column:
    """Hash the customer name, because sketches ignore empty strings, which are valid names."""
    return xxhash64("cust_name")
