"""Item chains: sequences (n-grams) of items added consecutively to an order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    inline,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
)

from tillbook.operators.baskets.long_orders import LONG_ORDER_LINES, split_long_orders
from tillbook.operators.common.frames import (
    get_shuffle_partitions,
    estimate_num_partitions,
)
from tillbook.sources.scratch import materialize

_CHAIN_LENGTHS = (2, 3)


def ordered_item_chains(
    lines: DataFrame, menu: DataFrame, long_above: int = LONG_ORDER_LINES
) -> DataFrame:
    """Count the occurrences and distinct orders of each chain of two or three consecutive items.

    Each order's lines are sorted by ``row_id`` after dropping items not on the menu. Orders with
    more than ``long_above`` lines are split across tasks; the threshold does not affect the result.
    """

    def join_item_names(df: DataFrame) -> DataFrame:
        return df.join(menu, "item_id").select("order_id", "row_id", "item_name")

    def count_per_order(chains: DataFrame) -> DataFrame:
        return chains.groupBy("order_id", "item_chain", "chain_length").count()

    regular_orders, long_orders = split_long_orders(lines, long_above)
    # Spark sizes partitions by compressed input, which is much smaller than the exploded chains.
    num_partitions = estimate_num_partitions(lines)
    counts = count_per_order(
        _extract_chains(
            join_item_names(regular_orders).repartition(num_partitions, "order_id"),
            ["order_id"],
        )
    )
    if long_orders is not None:
        counts = counts.union(
            count_per_order(
                _extract_long_order_chains(join_item_names(long_orders), num_partitions)
            )
        )
    return counts.groupBy("item_chain", "chain_length").agg(
        F.sum("count").alias("frequency"), count("*").alias("orders")
    )


def _extract_long_order_chains(lines: DataFrame, num_partitions: int) -> DataFrame:
    """Range-partition orders into even chunks and extract the chains within and across chunks.

    Only the first two and last two lines of a chunk can be in a chain that crosses a boundary.
    """
    num_chunks = max(num_partitions, get_shuffle_partitions(lines))
    partitioned = lines.repartitionByRange(num_chunks, "order_id", "row_id")
    chunks = materialize(
        partitioned.withColumn("stretch", spark_partition_id()), "stretches"
    )
    chunks = chunks.repartition(num_partitions, "order_id", "stretch")
    window = Window.partitionBy("order_id", "stretch").orderBy("row_id")
    margin = max(_CHAIN_LENGTHS) - 1
    lag_id, lead_id = (
        lead("row_id", offset).over(window) for offset in (-margin, margin)
    )
    boundaries = chunks.withColumn(
        "at_edge", lag_id.isNull() | lead_id.isNull()
    ).filter("at_edge")
    chunk_chains = _extract_chains(chunks, ["order_id", "stretch"])
    return chunk_chains.union(
        _extract_chains(boundaries, ["order_id"], leaving="stretch")
    )


def _extract_chains(
    lines: DataFrame, keys: list[str], leaving: str | None = None
) -> DataFrame:
    """Extract chains of consecutive lines, partitioned by ``keys``.

    If ``leaving`` is set, keep only chains whose first and last lines differ in that column.
    """
    window = Window.partitionBy(keys).orderBy("row_id")

    def build_chain(length: int) -> Column:
        chain = col("item_name")
        for offset in range(1, length):
            chain = concat(chain, lit("->"), lead("item_name", offset).over(window))
        if leaving is not None:
            chain = when(lead(leaving, length - 1).over(window) != col(leaving), chain)
        return struct(chain.alias("item_chain"), lit(length).alias("chain_length"))

    return (
        lines.withColumn("runs", array(*map(build_chain, _CHAIN_LENGTHS)))
        .select("order_id", inline("runs"))
        .filter(col("item_chain").isNotNull())
    )
