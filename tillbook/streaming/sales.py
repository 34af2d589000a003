"""Sales metrics updated incrementally from a stream of typed order lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    row_number,
    year,
)

from tillbook.functions.numeric import MONEY, divide_rounded, sum_or_zero
from tillbook.functions.temporal import to_epoch_hours, from_epoch_hours, month_start
from tillbook.operators.common.lines import (
    daily_units,
    filter_dated_lines,
    filter_on_menu,
    with_prices,
    total_revenue,
)
from tillbook.sources.files import repartition_for_write
from tillbook.sources.merging import partitions_of, upsert
from tillbook.sources.scratch import staged
from tillbook.sources.store import Store
from tillbook.streaming.job import StreamJob

_TRENDING_DAYS = 7


def hourly_sales(lines: DataFrame, menu: DataFrame) -> StreamJob:
    """Build a job that aggregates line count, units and revenue per clock hour and category."""
    totals = (
        with_prices(filter_dated_lines(lines), menu)
        .groupBy(to_epoch_hours(col("created_at")).alias("hour_start"), "item_cat")
        .agg(
            count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            total_revenue().alias("revenue"),
        )
        .withColumn("hour_start", from_epoch_hours(col("hour_start")))
    )

    def merge_batch(store: Store, batch_df: DataFrame) -> None:
        with staged(store.spark, batch_df) as changed_totals:
            rows = changed_totals.withColumn(
                "sale_month", month_start(col("hour_start"))
            )
            upsert(
                store, "hourly_sales", rows, ["hour_start", "item_cat"], "sale_month"
            )

    return StreamJob(totals, merge_batch, "hourly_sales", tuple(totals.columns))


def monthly_kpis(lines: DataFrame, menu: DataFrame) -> StreamJob:
    """Build a job for revenue, units, distinct orders and average order value per calendar month.

    An order's lines can span batches, so Spark keeps a running line count per month and order as
    keyed state. An order is new when its line count in the batch equals its running count. Each
    batch therefore only accesses state for the orders it contains.
    """
    sales = with_prices(filter_dated_lines(lines), menu).select(
        year("sale_date").alias("year"),
        F.month("sale_date").alias("month"),
        *("order_id", "quantity", "cents"),
    )
    order_keys = ["year", "month", "order_id"]
    running_counts = (
        sales.dropna(subset="order_id")
        .groupBy(order_keys)
        .agg(count("*").alias("lines_so_far"))
    )

    def merge_batch(store: Store, batch_df: DataFrame) -> None:
        increments = (
            batch_df.groupBy(order_keys)
            .agg(
                F.sum("cents").alias("cents"),
                F.sum("quantity").alias("units"),
                (count("quantity") == F.max("lines_so_far")).alias("is_new"),
            )
            .groupBy("year", "month")
            .agg(
                total_revenue().alias("revenue"),
                F.sum("units").alias("units"),
                count_if("is_new").alias("orders"),
            )
        )
        existing_kpis = store.read("monthly_kpis", like=increments).select(
            increments.columns
        )
        store.replace("monthly_kpis", _aggregate_kpis(increments.union(existing_kpis)))

    columns = ("year", "month", "revenue", "units", "orders", "avg_order_value")
    updates = sales.unionByName(running_counts, allowMissingColumns=True)
    return StreamJob(updates, merge_batch, "monthly_kpis", columns)


def trending_items(lines: DataFrame, menu: DataFrame, n: int = 5) -> StreamJob:
    """Build a job that ranks the top ``n`` items by units in the seven days ending on each date.

    Ties go to the lower item ID. State holds daily totals, and only these totals, not individual
    lines, are exploded into their seven sliding windows. Each batch recomputes rankings only for
    months with affected windows.
    """

    def merge_batch(store: Store, batch_df: DataFrame) -> None:
        with staged(store.spark, batch_df) as changed_totals:
            upsert_daily_units(store, changed_totals)
            affected_months = partitions_of(
                _explode_windows(changed_totals), "window_month"
            )
        month = col("sale_month")
        partition_filter = month.isin(affected_months) | add_months(month, 1).isin(
            affected_months
        )
        rank_window = Window.partitionBy("window_end").orderBy(desc("units"), "item_id")
        top_items = (
            _explode_windows(store.read("daily_units").filter(partition_filter))
            .filter(col("window_month").isin(affected_months))
            .groupBy("window_month", "window_end", "item_id")
            .agg(F.sum("units").alias("units"))
            .withColumn("rank", row_number().over(rank_window))
            .filter(col("rank") <= n)
            .join(menu.select("item_id", "item_name"), "item_id")
        )
        store.replace(
            "trending",
            repartition_for_write(top_items, "window_month"),
            "window_month",
            affected_months,
        )

    columns = ("window_end", "rank", "item_id", "item_name", "units")
    return StreamJob(
        daily_units(filter_on_menu(lines, menu)),
        merge_batch,
        "trending",
        columns,
        {"n": n},
    )


def upsert_daily_units(store: Store, changed_totals: DataFrame) -> None:
    """Upsert a staged batch of changed totals into the store's ``daily_units`` table."""
    rows = changed_totals.withColumn("sale_month", month_start(col("sale_date")))
    upsert(store, "daily_units", rows, ["sale_date", "item_id"], "sale_month")


def _explode_windows(daily_totals: DataFrame) -> DataFrame:
    window_ends = (date_add("sale_date", offset) for offset in range(_TRENDING_DAYS))
    windows = daily_totals.withColumn("window_end", explode(array(*window_ends)))
    return windows.withColumn("window_month", month_start(col("window_end")))


def _aggregate_kpis(partial_kpis: DataFrame) -> DataFrame:
    return (
        partial_kpis.groupBy("year", "month")
        .agg(
            F.sum("revenue").cast(MONEY).alias("revenue"),
            F.sum("units").alias("units"),
            sum_or_zero("orders").alias("orders"),
        )
        .withColumn("avg_order_value", divide_rounded(col("revenue"), col("orders")))
    )
