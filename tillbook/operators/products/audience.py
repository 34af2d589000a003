"""Customer reach: selecting a small set of items that covers the most distinct customers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, collect_set, explode, sort_array

from tillbook.functions.numeric import sum_or_zero
from tillbook.operators.common.frames import create_small_df
from tillbook.operators.common.lines import filter_named_lines, filter_on_menu
from tillbook.sources.scratch import staged

_COUNT_COLUMNS = ("buyers", "new_customers", "customers_reached")
_PICK_SCHEMA = ", ".join(
    ["pick_number int", "item_id string", *(f"{name} long" for name in _COUNT_COLUMNS)]
)


def menu_reach(lines: DataFrame, menu: DataFrame, n: int = 10) -> DataFrame:
    """Greedily select up to ``n`` items, each adding the most customers not yet reached.

    Ties go to the lower item id, and selection stops once all customers are reached. All counts
    are exact. Customers are identified by name. Those who bought the same set of items are
    aggregated into one row, and each pick takes one pass over those rows.
    """
    items = sort_array(collect_set("item_id")).alias("items")
    itemset_counts = (
        filter_on_menu(filter_named_lines(lines), menu)
        .groupBy("cust_name")
        .agg(items)
        .groupBy("items")
        .count()
    )
    picks, buyer_counts, customers_reached = [], {}, 0
    with staged(lines.sparkSession, itemset_counts) as unreached:
        total_customers = unreached.agg(sum_or_zero("count")).first()[0]
        while len(picks) < n and customers_reached < total_customers:
            # Safe to collect: one row per item, so the result is bounded by the menu size.
            gains = (
                unreached.select(explode("items"), "count").groupBy("col").sum("count")
            )
            gains = dict(gains.collect())
            buyer_counts = buyer_counts or gains
            best_item = min(gains, key=lambda item: (-gains[item], item))
            customers_reached += gains[best_item]
            picks.append(
                (
                    len(picks) + 1,
                    best_item,
                    buyer_counts[best_item],
                    gains[best_item],
                    customers_reached,
                )
            )
            unreached = unreached.filter(~array_contains("items", best_item))
    return (
        create_small_df(lines.sparkSession, picks, _PICK_SCHEMA)
        .join(menu, "item_id")
        .select("pick_number", "item_id", "item_name", *_COUNT_COLUMNS)
        .withColumn("reach_share", col("customers_reached") / total_customers)
        .orderBy("pick_number")
    )
