"""Daily demand forecasts for each menu item."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    explode,
    least,
    lit,
    posexplode,
    weekday,
    when,
)

from tillbook.defaults import AS_OF
from tillbook.functions.numeric import sum_or_zero, divide_truncated
from tillbook.operators.common.lines import daily_units, filter_dated_lines
from tillbook.sources.scratch import materialize

# An item's level is an exponentially weighted mean with this lookback window and weekly decay.
_LEVEL_WEEKS = 10
_DECAY = 0.75

# Shrinkage prior: seasonal and weekday effects get half weight when based on this many units.
_PRIOR_UNITS = 400

_YEAR_WEEKS = 52


def demand_forecast(
    lines: DataFrame,
    menu: DataFrame,
    start: date = AS_OF - timedelta(weeks=4),
    weeks: int = 4,
) -> DataFrame:
    """Return daily forecast and actual units per menu item for ``weeks`` weeks from ``start``.

    The forecast is the item's recent level times two category-level factors: the seasonal change
    over the same weeks last year, and the weekday effect. Item-level seasonality would mostly
    reproduce past promotions. Only lines before ``start`` are used for training.
    """
    end_date = start + timedelta(weeks=weeks, days=-1)
    daily = daily_units(filter_dated_lines(lines, before=end_date + timedelta(1))).join(
        menu, "item_id"
    )
    daily = materialize(
        daily.select("item_cat", "item_id", "sale_date", "units"), "daily-units"
    )
    weeks_ago = divide_truncated(datediff(lit(start), "sale_date") - 1, 7)
    history = daily.filter(col("sale_date") < start).withColumn("weeks_ago", weeks_ago)
    actuals = daily.filter(col("sale_date") >= start).select(
        "item_id",
        col("sale_date").alias("forecast_date"),
        col("units").alias("actual_units"),
    )
    # Day offsets, unlike a date sequence, do not depend on the session time zone.
    item_days = menu.select(
        "item_cat", "item_id", explode(lit(list(range(7 * weeks)))).alias("day")
    )
    return (
        item_days.withColumn("forecast_date", date_add(lit(start), "day"))
        .withColumn("weekday", weekday("forecast_date"))
        .join(_daily_rates(history, weeks), "item_id", "left")
        .join(_weekday_factors(history), ["item_cat", "weekday"], "left")
        .join(actuals, ["item_id", "forecast_date"], "left")
        .withColumn("forecast_units", F.round(col("rate") * col("factor"), 6))
        .select("item_id", "forecast_date", "forecast_units", "actual_units")
        .fillna(0)
    )


def _daily_rates(history: DataFrame, weeks: int) -> DataFrame:
    """Estimate each item's seasonally adjusted units per day (``rate``) over the next ``weeks``."""
    weeks_ago = col("weeks_ago")
    units = col("units")
    weeks_on_sale = F.max(weeks_ago) + 1

    def estimate_level(offset_weeks: int) -> Column:
        age = weeks_ago - offset_weeks
        weighted = when(
            age.between(0, _LEVEL_WEEKS - 1), units * F.pow(lit(_DECAY), age)
        )
        span = least(weeks_on_sale - offset_weeks, lit(_LEVEL_WEEKS))
        return sum_or_zero(weighted) * (1 - _DECAY) / (1 - F.pow(lit(_DECAY), span)) / 7

    def zero_if_new_item(value: Column) -> Column:
        return when(weeks_on_sale > _YEAR_WEEKS + 1, value).otherwise(0)

    last_year_units = sum_or_zero(
        when(weeks_ago.between(_YEAR_WEEKS - weeks, _YEAR_WEEKS - 1), units)
    )
    item_stats = history.groupBy("item_cat", "item_id").agg(
        estimate_level(0).alias("level"),
        zero_if_new_item(estimate_level(_YEAR_WEEKS) * 7 * weeks).alias(
            "expected_then"
        ),
        zero_if_new_item(last_year_units).alias("sold_then"),
    )
    window = Window.partitionBy("item_cat")
    seasonal_factor = _smoothed_ratio(
        F.sum("sold_then").over(window), F.sum("expected_then").over(window)
    )
    return item_stats.select("item_id", (col("level") * seasonal_factor).alias("rate"))


def _weekday_factors(history: DataFrame) -> DataFrame:
    """Compute a ``factor`` per category and ``weekday``: past-year sales relative to the mean."""
    weekday_units = (
        when(weekday("sale_date") == day, col("units")) for day in range(7)
    )
    return (
        history.filter(col("weeks_ago") < _YEAR_WEEKS)
        .groupBy("item_cat")
        .agg(
            array(*map(sum_or_zero, weekday_units)).alias("week"),
            F.sum("units").alias("total"),
        )
        .select("item_cat", "total", posexplode("week").alias("weekday", "sold"))
        .withColumn("factor", _smoothed_ratio(col("sold") * 7, col("total")))
        .select("item_cat", "weekday", "factor")
    )


def _smoothed_ratio(actual: Column, expected: Column) -> Column:
    """Return ``actual / expected``, shrunk toward 1 more strongly when ``expected`` is small."""
    return (actual + _PRIOR_UNITS) / (expected + _PRIOR_UNITS)
