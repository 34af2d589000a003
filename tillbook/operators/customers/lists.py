"""Customer lists for rewards and win-back offers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tillbook.functions.text import without_case_and_accents
from tillbook.operators.common.frames import union_all
from tillbook.operators.common.lines import aggregate_customer_days, filter_named_lines
from tillbook.operators.customers.loyalty import (
    frequent_customers,
    lapsed_customers,
    loyal_customers,
)
from tillbook.sources.scratch import materialize


def customer_lists(
    lines: DataFrame, ignore_case_and_accents: bool, as_of: date | None
) -> DataFrame:
    """Return one row per ``list_name`` and qualifying customer, combining their name variants.

    ``cust_name`` is the first variant in sort order, ``spellings`` counts the variants, and
    ``spellings_listed`` counts those that would qualify on their own. Whitespace in names is always
    significant. If ``as_of`` is None, the current date is used.
    """
    name = col("cust_name")
    customer_days = materialize(
        aggregate_customer_days(filter_named_lines(lines)), "customer-days"
    )
    customer_key = without_case_and_accents(name) if ignore_case_and_accents else name
    variants = customer_days.groupBy(name).agg(F.sum("line_count").alias("lines"))
    variants = materialize(variants.withColumn("customer", customer_key), "spellings")

    def build_lists(visits: DataFrame) -> DataFrame:
        members = {
            "frequent": frequent_customers(visits).select(name).distinct(),
            "loyal": loyal_customers(visits),
            "lapsed": lapsed_customers(visits, as_of),
        }
        tagged = (
            df.select(lit(key).alias("list_name"), name) for key, df in members.items()
        )
        return union_all(tagged)

    memberships = build_lists(
        customer_days.join(variants, "cust_name").withColumn(
            "cust_name", col("customer")
        )
    )
    variant_counts = (
        build_lists(customer_days)
        .join(variants, "cust_name")
        .groupBy("list_name", "customer")
        .count()
    )
    customers = variants.groupBy("customer").agg(
        F.min(name).alias("cust_name"),
        F.sum("lines").alias("line_count"),
        count("*").alias("spellings"),
    )
    spellings_listed = coalesce("count", lit(0)).alias("spellings_listed")
    return (
        memberships.toDF("list_name", "customer")
        .join(customers, "customer")
        .join(variant_counts, ["list_name", "customer"], "left")
        .select("list_name", "cust_name", "line_count", "spellings", spellings_listed)
    )
