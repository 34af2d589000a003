"""Aggregate expressions with deterministic tie-breaking."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when


def best_by(value_col: str, score_col: str) -> Column:
    """Return the group's highest-scoring non-null value, breaking ties by lowest value."""
    candidate = struct((-col(score_col)).alias("place"), col(value_col).alias("value"))
    return F.min(when(col(value_col).isNotNull(), candidate))["value"]
