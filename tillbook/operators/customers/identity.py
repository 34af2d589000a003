"""Entity resolution for free-text customer names."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    explode_outer,
    length,
    lit,
    overlay,
    sequence,
    when,
)

from tillbook.defaults import LOYALTY_DAYS, LOYALTY_LINES
from tillbook.functions.aggregates import best_by
from tillbook.functions.temporal import date_of
from tillbook.functions.text import fold_name
from tillbook.operators.common.graph import connected_components
from tillbook.operators.common.lines import filter_named_lines
from tillbook.sources.scratch import materialize


def customer_name_variants(
    lines: DataFrame, min_lines: int = LOYALTY_LINES, min_days: int = LOYALTY_DAYS
) -> DataFrame:
    """Compute loyalty per customer, merging name variants that differ in case, accents or spacing.

    ``display_name`` is the variant with the most lines; ties are broken by name, ascending.
    """
    variants = _spellings(lines, collect_set(date_of(col("created_at"))).alias("dates"))
    customers = variants.groupBy("folded_name").agg(
        best_by("cust_name", "line_count").alias("display_name"),
        count("*").alias("spellings"),
        F.sum("line_count").alias("line_count"),
    )
    order_days = (
        variants.select("folded_name", explode_outer("dates").alias("date"))
        .groupBy("folded_name")
        .agg(count_distinct("date").alias("order_days"))
    )
    is_loyal = (col("line_count") >= min_lines) & (col("order_days") >= min_days)
    return customers.join(order_days, "folded_name").withColumn("loyal", is_loyal)


def customer_identities(lines: DataFrame, min_length: int = 8) -> DataFrame:
    """Map each name variant to a ``customer_key``, the customer's most frequent variant.

    Two names are linked if their normalized forms are equal, or have at least ``min_length``
    characters and an edit distance of 1. An identity is a connected component of linked names.
    """
    variants = _spellings(lines)
    roots = connected_components(
        find_typo_links(variants.select("folded_name"), min_length)
    )
    members = variants.join(roots, col("folded_name") == col("node"), "left").select(
        "cust_name", "line_count", coalesce("root", "folded_name").alias("identity")
    )
    identities = members.groupBy("identity").agg(
        best_by("cust_name", "line_count").alias("customer_key"),
        count("*").alias("identity_names"),
        F.sum("line_count").alias("identity_lines"),
    )
    # Spark's skew join optimization applies only if neither side is an aggregate on the join key.
    identities = materialize(identities, "identities")
    return members.join(identities, "identity").drop("identity", "line_count")


def find_typo_links(names: DataFrame, min_length: int) -> DataFrame:
    """Return enough edges to connect all names at a Levenshtein distance of 1.

    Each name uses itself and each of its single-character deletions as blocking keys. Two names in
    a block are one edit apart if the same position was deleted from both, or if one is unmodified.
    They are linked to a representative name, which avoids pairwise comparisons. Block size is
    bounded by the alphabet size times the name length.
    """
    name, position = col("name"), col("position")
    deletion_key = overlay(name, lit(""), position, lit(1))
    blocks = (
        names.toDF("name")
        .filter(length(name) >= min_length)
        .distinct()
        .withColumn("position", explode(sequence(lit(0), length(name))))
        .withColumn("remainder", when(position == 0, name).otherwise(deletion_key))
    )
    exact_match = F.max(when(position == 0, name)).over(Window.partitionBy("remainder"))
    min_name = F.min(name).over(Window.partitionBy("remainder", "position"))
    links = blocks.select(name, coalesce(exact_match, min_name).alias("hub"))
    return links.filter(name != col("hub"))


def _spellings(lines: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate ``line_count`` and ``measures`` per ``cust_name``.

    Adds the normalized name as ``folded_name`` and drops rows where it is empty.
    """
    counts = (
        filter_named_lines(lines)
        .groupBy("cust_name")
        .agg(count("*").alias("line_count"), *measures)
    )
    normalized = counts.withColumn("folded_name", fold_name(col("cust_name")))
    return materialize(normalized, "spellings").filter(col("folded_name") != "")
