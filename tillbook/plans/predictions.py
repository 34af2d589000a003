"""Model training and scoring over the tables in a data directory."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillbook.models import channel, clusters, forecast, lapse, recommendations, value
from tillbook.sources.tables import read_tables


def demand_forecast(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Four-week forecast of daily units per item, alongside actuals."""
    tables = read_tables(spark, data_dir, "order_lines", "menu_items")
    return forecast.demand_forecast(*tables, **options)


def lapse_prediction(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Each customer's probability of churn, defined as no orders in the next 30 days."""
    tables = read_tables(spark, data_dir, "order_lines")
    return lapse.lapse_prediction(*tables, **options)


def customer_clusters(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Four customer segments, clustered by frequency and spending."""
    tables = read_tables(spark, data_dir, "order_lines", "menu_items")
    return clusters.customer_clusters(*tables, **options)


def item_recommendations(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Five items each customer has not yet bought, recommended by collaborative filtering."""
    tables = read_tables(spark, data_dir, "order_lines", "menu_items")
    return recommendations.item_recommendations(*tables, **options)


def channel_imputation(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Takeaway probability for orders with a missing or invalid channel."""
    tables = read_tables(spark, data_dir, "order_lines")
    return channel.channel_imputation(*tables, **options)


def customer_value_forecast(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Forecast of next-quarter spend per customer, alongside actuals."""
    tables = read_tables(spark, data_dir, "order_lines", "menu_items")
    return value.customer_value_forecast(*tables, **options)
