"""Customer reports over the tables in a data directory."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.customers import habits, identity, loyalty, reach, segments
from tillbook.sources.tables import read_tables
from tillbook.sources.views import as_view


def frequent_customers(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Customers with at least 14 order lines in a week."""
    tables = read_tables(spark, data_dir, "order_lines")
    return loyalty.frequent_customers(*tables, **options)


def weekly_regulars(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Customers with at least 14 distinct orders in a week, with their streak lengths."""
    tables = read_tables(spark, data_dir, "order_lines")
    return loyalty.weekly_regulars(*tables, **options)


def loyal_customers(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Customers who qualify for loyalty rewards."""
    tables = read_tables(spark, data_dir, "order_lines")
    return loyalty.loyal_customers(*tables, **options)


def lapsed_customers(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Customers who have not ordered in the last 30 days."""
    tables = read_tables(spark, data_dir, "order_lines")
    return loyalty.lapsed_customers(*tables, **options)


def customer_segments(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Customers segmented by frequency and spending, published as a view."""
    tables = read_tables(spark, data_dir, "order_lines", "menu_items")
    return as_view("customer_segments", segments.segment_customers(*tables, **options))


def customer_rfm(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
    """Recency, frequency and monetary (RFM) scores from 1 to 5 for each customer."""
    tables = read_tables(spark, data_dir, "order_lines", "menu_items")
    return segments.score_customer_rfm(*tables, **options)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly customer retention by first-order month cohort."""
    tables = read_tables(spark, data_dir, "order_lines")
    return habits.cohort_retention(*tables)


def customer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, retained, reactivated and churned customers per month."""
    tables = read_tables(spark, data_dir, "order_lines")
    return habits.customer_flows(*tables)


def purchase_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's typical purchase interval, longest gap and longest daily streak."""
    tables = read_tables(spark, data_dir, "order_lines")
    return habits.purchase_rhythm(*tables)


def customer_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's favourite product and category, typical hour and takeaway preference."""
    tables = read_tables(spark, data_dir, "order_lines", "menu_items")
    return habits.customer_preferences(*tables)


def customer_name_variants(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Loyalty metrics per customer, matching names regardless of case, accents and whitespace."""
    tables = read_tables(spark, data_dir, "order_lines")
    return identity.customer_name_variants(*tables, **options)


def customer_identities(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Name variants, including typos, resolved to a single identity per customer."""
    tables = read_tables(spark, data_dir, "order_lines")
    return identity.customer_identities(*tables, **options)


def approx_active_customers(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Approximate daily, 30-day and cumulative distinct customer counts."""
    tables = read_tables(spark, data_dir, "order_lines")
    return reach.approx_active_customers(*tables, **options)


def approx_category_overlap(
    spark: SparkSession, data_dir: str, **options: Any
) -> DataFrame:
    """Approximate customer overlap for each pair of categories."""
    tables = read_tables(spark, data_dir, "order_lines", "menu_items")
    return reach.approx_category_overlap(*tables, **options)
