"""Customer lapse (churn) prediction."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_set,
    datediff,
    exists,
    explode,
    lit,
    log1p,
    size,
    transform,
)

from tillbook.defaults import AS_OF, LAPSE_DAYS
from tillbook.models.logistic import fit_logistic_regression
from tillbook.operators.common.lines import filter_dated_lines, filter_named_lines
from tillbook.sources.scratch import materialize


def lapse_prediction(
    lines: DataFrame,
    cutoff: date = AS_OF - timedelta(LAPSE_DAYS),
    days: int = LAPSE_DAYS,
    training_periods: int = 3,
) -> DataFrame:
    """Predict each existing customer's probability of not ordering for ``days`` from ``cutoff``.

    The model is trained on recency, frequency and tenure features from earlier snapshots, whose
    labels were known by ``cutoff``. It uses ``training_periods`` snapshots spaced ``days`` apart,
    so each customer contributes at most that many labelled rows.
    """
    visits = (
        filter_named_lines(filter_dated_lines(lines, before=cutoff + timedelta(days)))
        .groupBy("cust_name")
        .agg(collect_set(datediff("sale_date", lit(cutoff))).alias("visits"))
    )
    visits = materialize(visits, "visits")
    features = _build_features()
    training_offsets = [-days * period for period in range(1, training_periods + 1)]
    train_df = _build_snapshots(visits, training_offsets, days).withColumns(features)
    probability = fit_logistic_regression(train_df, list(features), col("lapsed"))
    return (
        _build_snapshots(visits, [0], days)
        .withColumns(features)
        .select(
            "cust_name",
            array_min("days_ago").alias("days_since_last"),
            probability.alias("lapse_probability"),
            "lapsed",
        )
    )


def _build_snapshots(
    visits: DataFrame, cutoff_offsets: list[int], days: int
) -> DataFrame:
    """Return past visits (``days_ago``) and a ``lapsed`` label per cutoff and existing customer."""
    cutoff = col("cutoff")
    past_visits = F.filter("visits", lambda visit: visit < cutoff)
    has_returned = exists(
        "visits", lambda visit: visit.between(cutoff, cutoff + days - 1)
    )
    return (
        visits.withColumn("cutoff", explode(lit(cutoff_offsets)))
        .filter(array_min("visits") < cutoff)
        .select(
            "cust_name",
            transform(past_visits, lambda visit: cutoff - visit).alias("days_ago"),
            (~has_returned).alias("lapsed"),
        )
    )


def _build_features() -> dict[str, Column]:
    def count_recent_visits(days: int) -> Column:
        return size(F.filter("days_ago", lambda days_ago: days_ago <= days))

    recency = array_min("days_ago")
    tenure = array_max("days_ago")
    n_visits = size("days_ago")
    raw_features = {
        "absence": recency,
        "tenure": tenure,
        "visits": n_visits,
        "visits_in_month": count_recent_visits(30),
        "visits_in_quarter": count_recent_visits(91),
        "visits_missed": recency * n_visits / tenure,
    }
    return {name: log1p(value) for name, value in raw_features.items()}
