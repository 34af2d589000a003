"""Frequent itemset mining with support-based pruning."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, concat_ws, lit

from tillbook.operators.baskets.tails import basket_tails, count_baskets, take_next
from tillbook.operators.common.frames import union_all
from tillbook.sources.scratch import materialize, release, replace


def frequent_itemsets(
    lines: DataFrame,
    menu: DataFrame,
    min_support: float = 0.001,
    min_baskets: int = 5,
    max_size: int | None = None,
) -> DataFrame:
    """Find all itemsets of two or more items that meet both ``min_support`` and ``min_baskets``.

    Each pass extends only the frequent itemsets by one item, since no itemset is more frequent than
    its subsets (the Apriori property). A pass is a join and an aggregation, so no task holds a
    prefix tree of baskets and a single very large basket adds little work.
    """
    tails = materialize(basket_tails(lines, menu), "tails")
    total_baskets = count_baskets(tails)
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * total_baskets))

    def find_frequent(df: DataFrame, item_cols: list[str]) -> DataFrame:
        counts = df.groupBy(item_cols).agg(F.sum("baskets").alias("baskets"))
        return materialize(counts.filter(col("baskets") >= min_count), "itemsets")

    item_cols = ["item_1"]
    itemsets = find_frequent(tails, item_cols)
    # This list is bounded by the menu size. Tails that differ only in infrequent items are merged.
    frequent_items = itemsets.agg(collect_list("item_1")).first()[0]
    pruned_tails = (
        tails.join(itemsets, item_cols, "left_semi")
        .withColumn("rest", F.filter("rest", lambda item: item.isin(frequent_items)))
        .groupBy("item_1", "rest")
        .agg(F.sum("baskets").alias("baskets"))
    )
    results = []
    while True:
        size = len(item_cols) + 1
        tails = replace(tails, pruned_tails.filter(F.size("rest") > 0), "tails")
        item_cols = [*item_cols, f"item_{size}"]
        candidates = take_next(tails, item_cols[-1])
        itemsets = find_frequent(candidates, item_cols)
        pruned_tails = candidates.join(itemsets, item_cols, "left_semi")
        item_ids = concat_ws(",", *item_cols).alias("item_ids")
        results.append(
            itemsets.select(item_ids, lit(size).alias("set_size"), "baskets")
        )
        # A larger frequent itemset requires at least size + 1 frequent subsets of the current size.
        if size == max_size or itemsets.count() <= size:
            release(tails)
            return union_all(results).withColumn(
                "support", col("baskets") / total_baskets
            )


def approx_top_combinations(
    lines: DataFrame, menu: DataFrame, min_support: float = 0.003
) -> DataFrame:
    """Find the item pairs and triples with a support of at least ``min_support``.

    This is faster than counting every combination because candidates with an infrequent prefix are
    never generated. The pruning is lossless, so ``estimated_baskets`` is the exact count.
    """
    itemsets = frequent_itemsets(lines, menu, min_support, min_baskets=1, max_size=3)
    return itemsets.select(
        "item_ids", "set_size", col("baskets").alias("estimated_baskets")
    )
