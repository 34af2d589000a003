"""Order-level aggregations of order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    percentile_approx,
    when,
)

from tillbook.functions.numeric import from_cents, sum_or_zero
from tillbook.functions.temporal import HOUR, to_epoch_seconds, month_start
from tillbook.operators.common.lines import filter_dated_lines, with_prices

_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def order_totals(
    lines: DataFrame, menu: DataFrame, max_open_hours: int = 24
) -> DataFrame:
    """Return one row per order id, with its timestamps, customer, size and value.

    The customer is the first non-null name on the order. Off-menu lines count toward its size
    but not its value. An id whose lines span more than ``max_open_hours`` is flagged as reused.
    """
    named_row_id = when(col("cust_name").isNotNull(), col("row_id"))
    open_seconds = to_epoch_seconds(col("closed_at")) - to_epoch_seconds(
        col("opened_at")
    )
    return (
        with_prices(lines.filter(col("order_id").isNotNull()), menu, "left")
        .groupBy("order_id")
        .agg(
            F.min("created_at").alias("opened_at"),
            F.max("created_at").alias("closed_at"),
            min_by("cust_name", named_row_id).alias("cust_name"),
            count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            from_cents(sum_or_zero("cents")).alias("order_value"),
            count_if(col("cents").isNull()).alias("unpriced_lines"),
        )
        .withColumn(
            "id_reused", coalesce(open_seconds > max_open_hours * HOUR, lit(False))
        )
    )


def approx_order_value_percentiles(
    lines: DataFrame, menu: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate the monthly median, 90th and 99th percentile of order value with a quantile sketch.

    Each is an actual order value, with a rank error of at most ``1 / accuracy`` of the month's
    orders. An order that spans two months counts in each with that month's lines.
    """
    order_values = (
        with_prices(filter_dated_lines(lines).filter(col("order_id").isNotNull()), menu)
        .groupBy(month_start(col("sale_date")).alias("month_start"), "order_id")
        .agg(F.sum("cents").alias("cents"))
    )
    summary = order_values.groupBy("month_start").agg(
        count("*").alias("orders"),
        percentile_approx("cents", list(_PERCENTILES.values()), accuracy).alias(
            "cents"
        ),
    )
    percentiles = (
        from_cents(col("cents")[i]).alias(name) for i, name in enumerate(_PERCENTILES)
    )
    return summary.select("month_start", "orders", *percentiles)
