"""Impute the channel (dine-in or takeaway) of orders that have no valid channel label."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    log,
    min_by,
    pmod,
    when,
    xxhash64,
)

from tillbook.functions.temporal import to_epoch_hours
from tillbook.models.logistic import fit_logistic_regression
from tillbook.operators.common.lines import filter_dated_lines
from tillbook.sources.scratch import materialize

# Target-encoded features and their smoothing pseudo-counts, split evenly between the two channels.
_FEATURE_SMOOTHING = {"customer": 3, "hour_of_week": 30, "first_item": 100}


def channel_imputation(lines: DataFrame, cutoff: date = date(2024, 10, 1)) -> DataFrame:
    """Predict P(``out``) for unlabelled orders and, for validation, all orders from ``cutoff`` on.

    An order is labelled if its lines contain ``in`` or ``out``, but not both. A logistic regression
    is trained on labelled orders before ``cutoff``, using takeaway rates by customer, hour of week
    and first item as features. No prediction uses the order's own label.
    """
    features_df = orders = materialize(_aggregate_orders(lines, cutoff), "orders")
    is_training = col("is_early") & col("recorded_channel").isNotNull()
    is_out = col("recorded_channel") == "out"

    for feature, smoothing in _FEATURE_SMOOTHING.items():
        channel_counts = (
            orders.filter(is_training)
            .groupBy(feature)
            .agg(count_if(is_out).alias("outs"), count_if(~is_out).alias("ins"))
        )
        # Leave-one-out encoding: exclude each training order's own label to avoid target leakage.
        n_out = coalesce("outs", lit(0)) - (is_training & is_out).cast("int")
        n_in = coalesce("ins", lit(0)) - (is_training & ~is_out).cast("int")
        features_df = (
            features_df.join(materialize(channel_counts, "habits"), feature, "left")
            .withColumn(
                f"{feature}_odds", log((n_out + smoothing / 2) / (n_in + smoothing / 2))
            )
            .drop("outs", "ins")
        )

    feature_cols = [f"{feature}_odds" for feature in _FEATURE_SMOOTHING]
    probability = fit_logistic_regression(
        features_df.filter(is_training), feature_cols, is_out
    )
    return features_df.filter(~is_training).select(
        "order_id", "recorded_channel", probability.alias("out_probability")
    )


def _aggregate_orders(lines: DataFrame, cutoff: date) -> DataFrame:
    """Aggregate to one row per order. Names and item ids are hashed to avoid a sort aggregate."""

    def hash_or_null(column: str) -> Column:
        return when(col(column).isNotNull(), xxhash64(column))

    has_in, has_out = (bool_or(col("in_or_out") == label) for label in ("in", "out"))
    channel = when(has_in & ~has_out, "in").when(has_out & ~has_in, "out")
    return (
        filter_dated_lines(lines)
        .filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            channel.alias("recorded_channel"),
            (F.min("sale_date") < cutoff).alias("is_early"),
            F.min(hash_or_null("cust_name")).alias("customer"),
            pmod(to_epoch_hours(F.min("created_at")), lit(7 * 24)).alias(
                "hour_of_week"
            ),
            min_by(hash_or_null("item_id"), "row_id").alias("first_item"),
        )
    )
