"""Price history and point-in-time pricing of sales."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    log,
    max_by,
    regr_sxx,
    regr_sxy,
    sequence,
    try_divide,
    when,
)

from tillbook.functions.numeric import (
    MONEY,
    from_cents,
    sum_or_zero,
    to_cents,
    divide_truncated,
)
from tillbook.functions.temporal import month_from_index, month_index, month_start
from tillbook.operators.common.lines import (
    daily_units,
    filter_dated_lines,
    item_totals,
    with_prices,
    total_revenue,
)
from tillbook.sources.scratch import materialize


def menu_price_history(prices: DataFrame) -> DataFrame:
    """Build each item's price history as SCD Type 2 periods, without gaps or overlaps.

    ``valid_from`` is inclusive; ``valid_to`` is exclusive, and null for the latest period. Entries
    with no price are ignored, a later entry for the same timestamp overrides an earlier one, and
    an entry that leaves the price unchanged does not start a new period.
    """
    entries = (
        prices.filter(col("item_price").isNotNull())
        .groupBy("item_id", col("effective_at").alias("valid_from"))
        .agg(max_by("item_price", "price_id").alias("item_price"))
    )
    item_window = Window.partitionBy("item_id").orderBy("valid_from")
    return (
        entries.withColumn("previous_price", lag("item_price").over(item_window))
        .filter(~col("item_price").eqNullSafe(col("previous_price")))
        .withColumn("valid_to", lead("valid_from").over(item_window))
        .select("item_id", "valid_from", "valid_to", "item_price", "previous_price")
    )


def with_price_as_of(
    df: DataFrame, prices: DataFrame, timestamp_column: str
) -> DataFrame:
    """Add ``logged_cents``, the item price as of ``timestamp_column``; null before the first entry.

    ``df`` must have the timestamp's month in ``month_start``. This as-of join avoids sorting
    ``df``: closed periods are joined on item and month, so a row is compared only with that
    month's prices, and the open period is joined on item alone.
    """
    periods = menu_price_history(prices).withColumn(
        "price", to_cents(col("item_price"))
    )
    start = col("valid_from")
    end = col("valid_to")
    months = sequence(month_index(start.cast("date")), month_index(end.cast("date")))
    closed_periods = (
        periods.filter(end.isNotNull())
        .withColumn("month", explode(months))
        .select(
            col("item_id").alias("ended_item"),
            month_from_index(col("month")).alias("ended_month"),
            col("price").alias("ended_price"),
            start,
            end,
        )
    )
    open_periods = periods.filter(end.isNull()).select(
        "item_id", start.alias("open_since"), col("price").alias("open_price")
    )
    in_closed_period = [
        col("item_id") == col("ended_item"),
        col("month_start") == col("ended_month"),
        col(timestamp_column) >= start,
        col(timestamp_column) < end,
    ]
    in_open_period = col(timestamp_column) >= col("open_since")
    price = when(in_open_period, col("open_price")).otherwise(col("ended_price"))
    return (
        df.join(open_periods, "item_id", "left")
        .join(closed_periods, in_closed_period, "left")
        .select(*df.columns, price.alias("logged_cents"))
    )


def revenue_at_sale_price(
    lines: DataFrame, menu: DataFrame, prices: DataFrame
) -> DataFrame:
    """Compute monthly revenue per category at both time-of-sale and current prices.

    ``fallback_lines`` were sold before their item's first logged price and use the menu price.
    """
    sales = with_prices(filter_dated_lines(lines), menu).withColumn(
        "month_start", month_start(col("sale_date"))
    )
    cents_at_sale = col("quantity") * coalesce("logged_cents", "price_cents")
    return (
        with_price_as_of(sales, prices, "created_at")
        .groupBy("month_start", "item_cat")
        .agg(
            from_cents(F.sum(cents_at_sale)).alias("revenue_at_sale"),
            total_revenue().alias("revenue_at_current"),
            count_if(col("logged_cents").isNull()).alias("fallback_lines"),
        )
    )


def price_elasticity(lines: DataFrame, menu: DataFrame, prices: DataFrame) -> DataFrame:
    """Estimate the percentage change in each category's units for a one percent price increase.

    An observation is an item's units in a month, at its logged price at the start of the 15th. The
    elasticity is the least-squares slope of log units on log price with item fixed effects, so
    only within-item price changes count. It is null if the category has no such changes.
    """
    monthly_sales = item_totals(
        filter_dated_lines(lines),
        menu,
        month_start(col("sale_date")).alias("month_start"),
    )
    monthly_sales = monthly_sales.withColumn(
        "mid_month", date_add("month_start", 14).cast("timestamp_ntz")
    )
    log_units = log("units")
    log_price = log("logged_cents")
    item_stats = (
        with_price_as_of(monthly_sales, prices, "mid_month")
        .filter(col("logged_cents") > 0)
        .groupBy("item_cat", "item_id")
        .agg(
            count("*").alias("observations"),
            regr_sxy(log_units, log_price).alias("covariation"),
            regr_sxx(log_units, log_price).alias("variation"),
            (F.min("logged_cents") < F.max("logged_cents")).alias("repriced"),
        )
    )
    slope = try_divide(F.sum("covariation"), F.sum("variation"))
    return item_stats.groupBy("item_cat").agg(
        F.sum("observations").alias("observations"),
        count("*").alias("item_count"),
        when(bool_or("repriced"), slope).alias("elasticity"),
    )


def discount_uplift(
    lines: DataFrame, prices: DataFrame, max_weeks: int = 4
) -> DataFrame:
    """Measure the change in an item's units and revenue around each logged price cut.

    The ``weeks`` after the date of the cut are compared with the same number before it, which
    controls for day of week but not seasonality. Each window lies within a single price period
    and within the sales date range; cuts without a full such week on each side are excluded.
    ``uplift`` is the relative change in units, null if none sold before.
    """
    daily_sales = materialize(daily_units(lines), "daily-units")
    first_sale, last_sale = (
        daily_sales.agg(agg_func("sale_date")).scalar() for agg_func in (F.min, F.max)
    )
    previous_from = lag("valid_from").over(
        Window.partitionBy("item_id").orderBy("valid_from")
    )
    cut_on, offset = col("cut_on"), col("offset")
    window_days = least(
        datediff(cut_on, col("previous_from").cast("date")) - 1,
        datediff(col("valid_to").cast("date"), cut_on) - 1,
        datediff(cut_on, first_sale),
        datediff(last_sale, cut_on),
        lit(max_weeks * 7),
    )
    is_price_cut = col("item_price") < col("previous_price")
    price_cuts = (
        menu_price_history(prices)
        .withColumns(
            {"previous_from": previous_from, "cut_on": col("valid_from").cast("date")}
        )
        .withColumn("weeks", divide_truncated(window_days, 7).cast("int"))
        .filter(
            is_price_cut & cut_on.between(first_sale, last_sale) & (col("weeks") > 0)
        )
        .select("item_id", cut_on, "previous_price", "item_price", "weeks")
    )

    def sum_units_if(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("units")))

    units_before = sum_units_if(offset < 0)
    units_after = sum_units_if(offset > 0)
    revenue_change = units_after * col("item_price") - units_before * col(
        "previous_price"
    )
    return (
        price_cuts.withColumn(
            "offset", explode(sequence(col("weeks") * -7, col("weeks") * 7))
        )
        .withColumn("sale_date", date_add(cut_on, offset))
        .join(daily_sales, ["item_id", "sale_date"], "left")
        .groupBy(price_cuts.columns)
        .agg(
            units_before.alias("units_before"),
            units_after.alias("units_after"),
            (try_divide(units_after, units_before) - 1).alias("uplift"),
            revenue_change.cast(MONEY).alias("revenue_change"),
        )
    )
