"""Test that very long orders are routed to a separate code path without changing results."""

import pytest
from pyspark.sql.functions import col, floor, when
from tests.support import rows
from tillbook.operators.baskets.long_orders import split_long_orders


def test_regular_orders_are_not_flagged_as_long_by_chance(spark):
    row_id = col("id")
    order_id = when(row_id % 3 == 0, "placeholder").otherwise(
        floor(row_id / 2).cast("string")
    )
    lines_df = spark.range(3_000_000).select(order_id.alias("order_id"))

    regular_df, long_df = split_long_orders(lines_df, long_above=10)
    assert 1_000_000 <= long_df.count() < 1_000_200
    assert (
        split_long_orders(lines_df.filter("order_id != 'placeholder'"), long_above=10)[
            1
        ]
        is None
    )
    assert regular_df.count() + long_df.count() == 3_000_000
