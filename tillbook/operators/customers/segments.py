"""Customer segmentation and recency, frequency and monetary (RFM) scoring."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    concat_ws,
    count_distinct,
    datediff,
    lit,
    when,
)

from tillbook.defaults import AS_OF
from tillbook.functions.numeric import to_cents, divide_truncated
from tillbook.operators.common.lines import (
    filter_dated_lines,
    filter_named_lines,
    with_prices,
    total_revenue,
)
from tillbook.operators.common.ranking import counts_below
from tillbook.sources.scratch import materialize


def customer_totals(lines: DataFrame, menu: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate distinct ``orders``, ``spend`` and extra ``measures`` on menu items per customer."""
    orders = count_distinct("order_id").alias("orders")
    spend = total_revenue().alias("spend")
    return (
        with_prices(filter_named_lines(lines), menu)
        .groupBy("cust_name")
        .agg(*measures, orders, spend)
    )


def segment_customers(
    lines: DataFrame, menu: DataFrame, min_orders: int = 10, min_spend: int = 150
) -> DataFrame:
    """Classify each customer as ``frequent`` or ``occasional``, with ``high`` or ``low`` spend."""
    frequency = when(col("orders") >= min_orders, "frequent").otherwise("occasional")
    spending = when(col("spend") >= min_spend, "high").otherwise("low")
    return customer_totals(lines, menu).withColumn(
        "segment", concat_ws("_", frequency, spending)
    )


def score_customer_rfm(
    lines: DataFrame, menu: DataFrame, as_of: date = AS_OF, levels: int = 5
) -> DataFrame:
    """Score each customer's recency, frequency and spend before ``as_of`` from 1 to ``levels``.

    Scores are based on the share of customers who rank strictly lower, so ties always get the same
    score, which ``ntile`` does not guarantee. Only each level's lower threshold is collected to the
    driver; the customer rows are neither sorted nor joined.
    """
    recency = datediff(lit(as_of), F.max("sale_date")).alias("recency_days")
    customers = materialize(
        customer_totals(filter_dated_lines(lines, before=as_of), menu, recency),
        "customers",
    )
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("orders"),
        "spend_score": to_cents(col("spend")),
    }
    metric_values = customers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    level = divide_truncated(col("below") * levels, max(customers.count(), 1)) + 1
    thresholds = (
        counts_below(metric_values, "merit", "score")
        .groupBy("score", level.alias("level"))
        .agg(F.min("merit").alias("lowest"))
        .collect()
    )

    def assign_level(score_col: str) -> Column:
        metric_thresholds = (row for row in thresholds if row.score == score_col)
        levels_met = (
            when(metrics[score_col] >= row.lowest, row.level)
            for row in metric_thresholds
        )
        return array_max(array(lit(1), *levels_met))

    return customers.withColumns(
        {score_col: assign_level(score_col) for score_col in metrics}
    )
