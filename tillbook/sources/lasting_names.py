"""Register stored tables and management views in the catalog so any session can query them."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillbook.sources.store import Store

_SALES_JOIN_SQL = "{db}.order_lines JOIN {db}.menu_items USING (item_id)"
_REVENUE_SQL = "CAST(sum(quantity * item_price) AS DECIMAL(26, 2))"

# Permanent views must be defined in SQL. Each returns the same rows as the corresponding report.
MANAGEMENT_VIEWS = {
    "monthly_kpis": f"""
        SELECT month(created_at) AS month, {_REVENUE_SQL} AS revenue_per_month,
               sum(quantity) AS orders_per_month,
               CAST(round(try_divide({_REVENUE_SQL}, count(DISTINCT order_id)), 2) AS DECIMAL(26, 2))
                   AS avg_order_value
        FROM {_SALES_JOIN_SQL} GROUP BY month(created_at) ORDER BY month""",
    "category_revenue": f"""
        SELECT item_cat, sum(quantity) AS units, {_REVENUE_SQL} AS revenue
        FROM {_SALES_JOIN_SQL} GROUP BY item_cat""",
    "customer_segments": f"""
        SELECT *, if(orders >= 10, 'frequent', 'occasional') || if(spend >= 150, '_high', '_low')
                   AS segment
        FROM (
            SELECT cust_name, count(DISTINCT order_id) AS orders, {_REVENUE_SQL} AS spend
            FROM {_SALES_JOIN_SQL} WHERE cust_name IS NOT NULL GROUP BY cust_name
        )""",
}


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def create_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION {_quote_literal(location)}"
    )


def register_table(
    store: Store, database: str, name: str, columns: Sequence[str]
) -> None:
    """Register the stored table ``name`` as an external table. It must come from a single write.

    Replacing an external table's catalog entry deletes no data files. An existing managed table is
    never replaced.
    """
    spark = store.spark
    table = f"{quote_identifier(database)}.{quote_identifier(name)}"
    if (
        spark.catalog.tableExists(table)
        and spark.catalog.getTable(table).tableType != "EXTERNAL"
    ):
        raise FileExistsError(f"{table} exists and was not published from a store")
    partition_col = store.partition_column(name)
    location = store.location(name)
    schema = store.read(name).select(*columns, *filter(None, [partition_col])).schema
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(
        f"CREATE TABLE {table} ({schema.toDDL()}) USING parquet LOCATION {_quote_literal(location)}"
        + (
            f" PARTITIONED BY ({quote_identifier(partition_col)})"
            if partition_col
            else ""
        )
    )
    if partition_col and not store.read(name).isEmpty():
        spark.catalog.recoverPartitions(table)


def create_management_views(spark: SparkSession, database: str) -> None:
    """Create or replace the views. They are not materialized, so they reflect the latest data."""
    for name, template in MANAGEMENT_VIEWS.items():
        query = template.format(db=quote_identifier(database))
        spark.sql(
            f"CREATE OR REPLACE VIEW {quote_identifier(database)}.{name} AS {query}"
        )


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
