"""Streaming jobs over the files that arrive in a data directory.

Each plan incrementally processes the files that are new to its ``target``, then returns the stored
result, which suits scheduled runs. For a long-running query, call ``start`` on the underlying job.
"""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.tables import read_tables, stream_table
from tillbook.streaming import alerts, corrections, customers, sales

# A backlog is committed in micro-batches of this many files, enough to saturate a large cluster.
FILES_PER_BATCH = 20_000


def stream_hourly_sales(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update hourly sales per category."""
    lines = stream_table(spark, data_dir, "order_lines", files_per_batch)
    tables = read_tables(spark, data_dir, "menu_items")
    return sales.hourly_sales(lines, *tables).catch_up(target)


def stream_monthly_kpis(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update monthly revenue, units, orders and average order value."""
    lines = stream_table(spark, data_dir, "order_lines", files_per_batch)
    tables = read_tables(spark, data_dir, "menu_items")
    return sales.monthly_kpis(lines, *tables).catch_up(target)


def stream_trending_items(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    **options: Any,
) -> DataFrame:
    """Incrementally update each date's five best sellers over a trailing seven-day window."""
    lines = stream_table(spark, data_dir, "order_lines", files_per_batch)
    tables = read_tables(spark, data_dir, "menu_items")
    return sales.trending_items(lines, *tables, **options).catch_up(target)


def stream_corrected_sales(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    **options: Any,
) -> DataFrame:
    """Apply incoming corrections and voids to daily sales per category."""
    changes = stream_table(spark, data_dir, "order_changes", files_per_batch)
    tables = read_tables(spark, data_dir, "order_lines", "menu_items")
    return corrections.corrected_sales(changes, *tables, **options).catch_up(target)


def stream_customer_visits(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    **options: Any,
) -> DataFrame:
    """Sessionize each customer's incoming order lines into visits."""
    lines = stream_table(spark, data_dir, "order_lines", files_per_batch)
    return customers.customer_visits(lines, **options).catch_up(target)


def stream_loyalty_awards(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    **options: Any,
) -> DataFrame:
    """Award loyalty status as soon as a customer reaches ten order lines across five days."""
    lines = stream_table(spark, data_dir, "order_lines", files_per_batch)
    return customers.loyalty_awards(lines, **options).catch_up(target)


def stream_overtime_alerts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    **options: Any,
) -> DataFrame:
    """Emit an alert when incoming roster rows take an employee's weekly total above 25 hours."""
    roster = stream_table(spark, data_dir, "assignments", files_per_batch)
    tables = read_tables(spark, data_dir, "shifts", "staff")
    return alerts.overtime_alerts(roster, *tables, **options).catch_up(target)


def stream_low_stock_alerts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    **options: Any,
) -> DataFrame:
    """Decrement inventory as sales arrive and report the date each ingredient runs low."""
    lines = stream_table(spark, data_dir, "order_lines", files_per_batch)
    tables = read_tables(
        spark, data_dir, "menu_items", "recipes", "ingredients", "inventory"
    )
    return alerts.low_stock_alerts(lines, *tables, **options).catch_up(target)
