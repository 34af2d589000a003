"""Item recommendations based on the purchases of similar customers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    element_at,
    explode,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from tillbook.functions.aggregates import best_by
from tillbook.operators.common.lines import (
    filter_dated_lines,
    filter_named_lines,
    filter_on_menu,
)
from tillbook.sources.scratch import materialize

# Prior strength: a peer group's own purchases outweigh the global rate above this group size.
_PRIOR_CUSTOMERS = 50


def item_recommendations(
    lines: DataFrame, menu: DataFrame, cutoff: date = date(2024, 10, 1), n: int = 5
) -> DataFrame:
    """Recommend the top ``n`` unpurchased items per customer, using lines before ``cutoff``.

    Customers with the same favourite item form a peer group. ``score`` is the share of the group
    who bought the item, smoothed toward the global share for small groups. The menu is ranked once
    per group, so the cost scales with purchases and there are no pairwise customer comparisons.
    """
    favourite = best_by("item_id", "count").alias("favourite")
    customers = (
        filter_on_menu(
            filter_named_lines(filter_dated_lines(lines, before=cutoff)), menu
        )
        .groupBy("cust_name", "item_id")
        .count()
        .groupBy("cust_name")
        .agg(favourite, collect_set("item_id").alias("tried"))
    )
    customers = materialize(customers, "histories")
    rankings = materialize(_rank_menu_items(customers, menu), "rankings")

    candidates = F.slice("ranked_items", 1, size("tried") + n)
    recommended = F.slice(array_except(candidates, "tried"), 1, n)
    item_position = array_position("ranked_items", col("item_id")).cast("int")
    return (
        customers.join(rankings, "favourite")
        .select("*", posexplode(recommended).alias("position", "item_id"))
        .select(
            "cust_name",
            (col("position") + 1).alias("rank"),
            "item_id",
            element_at("scores", item_position).alias("score"),
        )
    )


def _rank_menu_items(customers: DataFrame, menu: DataFrame) -> DataFrame:
    """Rank the menu per ``favourite`` by descending score, as ``ranked_items`` and ``scores``."""
    purchases = customers.select("favourite", explode("tried").alias("item_id"))
    global_share = coalesce("count", lit(0)) / max(customers.count(), 1)
    pseudo_count = struct("item_id", (global_share * _PRIOR_CUSTOMERS).alias("buyers"))
    prior = (
        menu.join(purchases.groupBy("item_id").count(), "item_id", "left")
        .agg(collect_list(pseudo_count))
        .scalar()
    )
    groups = customers.groupBy("favourite").agg(
        (count("*") + _PRIOR_CUSTOMERS).alias("members")
    )
    observed_counts = purchases.groupBy("favourite", "item_id").agg(
        count("*").alias("buyers")
    )
    score = (col("buyers") / col("members")).alias("score")
    ranked_items = sort_array(collect_list(struct(-col("buyers"), "item_id", score)))
    return (
        groups.select("favourite", inline(prior))
        .unionByName(observed_counts)
        .groupBy("favourite", "item_id")
        .agg(F.sum("buyers").alias("buyers"))
        .join(groups, "favourite")
        .groupBy("favourite")
        .agg(ranked_items.alias("menu"))
        .select("favourite", "menu.item_id", "menu.score")
        .toDF("favourite", "ranked_items", "scores")
    )
