"""Skew handling for order ids with very many lines, such as a point-of-sale placeholder id.

A regular order is best processed in a single task. A long order needs a slower path that
distributes it across tasks. Both paths are exact, so the split affects only performance.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, sqrt, when

LONG_ORDER_LINES = 20_000

_BUCKETS = 65_536

# Random variation allowed between bucket sizes, as a multiple of sqrt(smallest bucket size).
_CHANCE_SPREAD = 25


def split_long_orders(
    lines: DataFrame, long_above: int = LONG_ORDER_LINES
) -> tuple[DataFrame, DataFrame | None]:
    """Split lines into regular and long orders; the second result is None if no order is long.

    Lines are counted per hash bucket of the order id to avoid shuffling the ids. Regular orders
    fill the buckets evenly, so a bucket is treated as skewed if its size exceeds the expected
    random variation by more than ``long_above`` lines.
    """
    lines = lines.filter(col("order_id").isNotNull())
    bucket = pmod(F.hash("order_id"), lit(_BUCKETS))
    bucket_sizes = lines.groupBy(bucket.alias("bucket")).count()
    min_size = when(count("*") == _BUCKETS, F.min("count")).otherwise(0)
    limit = bucket_sizes.agg(
        min_size + _CHANCE_SPREAD * sqrt(min_size) + long_above
    ).scalar()
    skewed_buckets = [
        row.bucket for row in bucket_sizes.filter(col("count") > limit).collect()
    ]
    if not skewed_buckets:
        return lines, None
    return lines.filter(~bucket.isin(skewed_buckets)), lines.filter(
        bucket.isin(skewed_buckets)
    )
