"""Forecast of each customer's spend over the next quarter."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    datediff,
    exp,
    explode,
    expm1,
    floor,
    least,
    lit,
    log2,
    percentile,
    sequence,
    try_divide,
    when,
)

from tillbook.defaults import AS_OF
from tillbook.functions.numeric import from_cents, sum_or_zero
from tillbook.operators.common.frames import estimate_num_partitions
from tillbook.operators.common.lines import (
    filter_dated_lines,
    filter_named_lines,
    with_prices,
)
from tillbook.sources.scratch import materialize
from tillbook.sources.task_size import small_tasks

QUARTER_DAYS = 92

# Exponential decay: a visit this many days old has weight 1 / e in a customer's spend rate.
_DECAY_DAYS = 180
# Inactive days assumed before the first visit, to avoid overestimating a new customer's spend rate.
_PRIOR_DAYS = 30


def customer_value_forecast(
    lines: DataFrame,
    menu: DataFrame,
    cutoff: date = AS_OF - timedelta(QUARTER_DAYS),
    days: int = QUARTER_DAYS,
    training_periods: int = 4,
    quantile: float = 0.625,
) -> DataFrame:
    """Predict each existing customer's spend over the ``days`` starting at ``cutoff``.

    Also returns the actual spend for that period and the one before it.

    The baseline (``pace``) is the customer's recency-weighted spend rate. Customers are segmented
    by visit frequency and recently missed visits. The model learns a multiplier per segment from
    ``training_periods`` earlier cutoffs, as the ``quantile`` of actual spend divided by baseline.
    The median would minimize the error but underestimates total spend. Data on or after ``cutoff``
    does not leak into the predictions.
    """
    days_ago = col("ago")
    cents = col("cents")
    spend_rate = col("pace")
    weight = when(days_ago > 0, exp(-days_ago / _DECAY_DAYS))
    weighted_days = _DECAY_DAYS * -expm1(-(F.max(days_ago) + _PRIOR_DAYS) / _DECAY_DAYS)

    def sum_spend(start_days_ago: int, end_days_ago: int) -> Column:
        return sum_or_zero(when(days_ago.between(end_days_ago, start_days_ago), cents))

    snapshots = (
        with_prices(
            filter_named_lines(
                filter_dated_lines(lines, before=cutoff + timedelta(days))
            ),
            menu,
        )
        .groupBy("cust_name", "sale_date")
        .agg(F.sum(cents).alias("cents"))
        # One row per customer and date limits skew. Partition once to avoid a shuffle per period.
        .repartition(estimate_num_partitions(lines), "cust_name")
        .withColumn("period", explode(sequence(lit(0), lit(training_periods))))
        .withColumn("ago", datediff(lit(cutoff), "sale_date") - col("period") * days)
        .groupBy("cust_name", "period")
        .agg(
            sum_spend(days, 1).alias("before"),
            sum_spend(0, 1 - days).alias("after"),
            F.round(try_divide(F.sum(weight * cents), weighted_days) * days, 3).alias(
                "pace"
            ),
            F.round(try_divide(F.sum(weight), weighted_days) * days, 6).alias("visits"),
            F.min(when(days_ago > 0, days_ago)).alias("absence"),
        )
        .filter(col("absence").isNotNull())
        .withColumn("habit", _log_bucket(col("visits") * 4, steps=1))
        .withColumn(
            "missed", _log_bucket(col("visits") * col("absence") / days, steps=2)
        )
    )
    with small_tasks(lines.sparkSession):
        snapshots = materialize(snapshots, "snapshots")
    # Rounding and capping the ratios keeps their cardinality low, so the exact quantile is cheap.
    spend_ratio = least(F.round(col("after") / spend_rate, 2), lit(100.0))
    training = snapshots.filter((col("period") > 0) & (spend_rate > 0)).groupBy(
        "habit", "missed"
    )
    multipliers = training.agg(percentile(spend_ratio, quantile).alias("multiple"))
    return (
        snapshots.filter("period = 0")
        # Broadcast the segments (at most 36); a shuffle would put a whole segment in one task.
        .join(broadcast(multipliers), ["habit", "missed"], "left").select(
            "cust_name",
            from_cents(col("before")).alias("recent_spend"),
            (spend_rate * coalesce("multiple", lit(1.0)) / 100).alias(
                "predicted_spend"
            ),
            from_cents(col("after")).alias("actual_spend"),
        )
    )


def _log_bucket(count: Column, steps: int) -> Column:
    """Map ``count`` to a log-scale bucket from 0 to 5, with ``steps`` buckets per doubling."""
    return least(floor(log2(1 + count) * steps), lit(5))
