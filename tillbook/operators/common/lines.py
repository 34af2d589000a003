"""Common filters, joins and aggregations on order lines.

The joins deliberately have no broadcast hint: Spark broadcasts the menu if it is small enough, and
otherwise uses a shuffle join and splits the skewed partitions of best-selling items.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, when, xxhash64

from tillbook.functions.numeric import MONEY, from_cents, to_cents
from tillbook.functions.temporal import date_of, hour_of, start_of_day


def filter_dated_lines(
    lines: DataFrame, since: date | None = None, before: date | None = None
) -> DataFrame:
    """Keep lines with a timestamp, optionally within ``[since, before)``, and add ``sale_date``.

    If the input is partitioned by ``sale_month``, partitions outside the date range are pruned.
    """
    created_at = col("created_at")
    if ("sale_month", "date") in lines.dtypes:
        first_month = (since or date.min).replace(day=1)
        lines = lines.filter(
            col("sale_month").between(str(first_month), str(before or date.max))
        )
    if since is not None:
        lines = lines.filter(created_at >= start_of_day(since))
    # Spark inlines a column's expression into every filter and join key that it pushes down, which
    # would parse the same string up to five times. The generator acts as a pushdown barrier.
    parsed_lines = lines.withColumn("created_at", explode(array(created_at)))
    predicate = (
        created_at.isNotNull() if before is None else created_at < start_of_day(before)
    )
    return parsed_lines.filter(predicate).withColumn("sale_date", date_of(created_at))


def filter_named_lines(lines: DataFrame) -> DataFrame:
    """Keep lines with a non-null customer name, including ``Guest`` and the empty string."""
    return lines.filter(col("cust_name").isNotNull())


def filter_on_menu(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Keep lines whose item is on the menu."""
    return lines.join(menu, "item_id", "left_semi")


def with_prices(lines: DataFrame, menu: DataFrame, how: str = "inner") -> DataFrame:
    """Join lines to the menu, adding ``price_cents`` and the line revenue as ``cents``."""
    items = menu.withColumn("price_cents", to_cents(col("item_price")))
    revenue = col("quantity") * col("price_cents")
    return lines.join(items, "item_id", how).withColumn("cents", revenue)


def group_by_order(df: DataFrame, *keys: Column) -> GroupedData:
    """Group by order and ``keys`` for collecting into arrays. Assumes no order is very large.

    Spark collects with a sort-based aggregation, whose fast comparison uses only the first eight
    bytes. Most order ids share that prefix, so a hash is used as the leading key. Repartitioning
    first defers the sort until after the shuffle.
    """
    # Skip the hash for collated ids, which can compare equal but hash differently.
    hash_keys = [xxhash64("order_id")] if ("order_id", "string") in df.dtypes else []
    return df.repartition("order_id").groupBy(*hash_keys, "order_id", *keys)


def total_revenue() -> Column:
    """Return an aggregate expression for the revenue of lines from :func:`with_prices`."""
    return from_cents(F.sum("cents"))


def item_totals(lines: DataFrame, menu: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``line_count``, ``units`` and ``revenue`` per sold item and ``keys``.

    The result includes the menu columns. Lines are pre-aggregated, so the join processes only one
    row per item and key.
    """
    totals = lines.groupBy("item_id", *keys).agg(
        count("*").alias("line_count"), F.sum("quantity").alias("units")
    )
    revenue = (col("units") * col("item_price")).cast(MONEY)
    return totals.join(menu, "item_id").withColumn("revenue", revenue)


def daily_units(lines: DataFrame) -> DataFrame:
    """Sum ``units`` per ``sale_date`` and ``item_id``. Also supports streaming DataFrames."""
    return (
        filter_dated_lines(lines)
        .groupBy("sale_date", "item_id")
        .agg(F.sum("quantity").alias("units"))
    )


def condensed(lines: DataFrame) -> DataFrame:
    """Pre-aggregate lines to one row per item, hour of day and channel, with a ``line_count``.

    Reports that use only these dimensions give the same result on the much smaller aggregate, so
    several of them can share a single scan of the lines.
    """
    raw_channel = col("in_or_out")
    channel = when(raw_channel.isin("in", "out"), raw_channel).alias("in_or_out")
    return (
        lines.groupBy("item_id", channel, hour_of(col("created_at")).alias("hour"))
        .agg(
            F.min("created_at").alias("created_at"),
            F.sum("quantity").alias("quantity"),
            count("*").alias("line_count"),
        )
        .drop("hour")
    )


def aggregate_customer_days(lines: DataFrame) -> DataFrame:
    """Pre-aggregate like :func:`condensed`, but per name and date, keeping the latest timestamp."""
    return (
        lines.groupBy("cust_name", date_of(col("created_at")).alias("day"))
        .agg(F.max("created_at").alias("created_at"), count("*").alias("line_count"))
        .drop("day")
    )


def lines_per_row(lines: DataFrame) -> Column:
    """Return the number of lines each row represents: ``line_count`` if pre-aggregated, else 1."""
    return col("line_count") if "line_count" in lines.columns else lit(1)
