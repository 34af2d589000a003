"""Test that stored tables reach the same state regardless of batching, replays or interruptions."""

import pytest
from tests.support import rows
from tillbook.plans.imports import import_order_lines, import_tables
from tillbook.sources.store import LayoutMismatch, Store


@pytest.mark.parametrize(
    ("first", "second"),
    [
        (import_tables, import_order_lines),
    ],
)
def test_job_leaves_incompatible_target_unchanged(
    spark, awkward, tmp_path, first, second
):
    first(spark, awkward, tmp_path)
    original_files = set(tmp_path.rglob("*"))
    with pytest.raises(LayoutMismatch):
        second(spark, awkward, tmp_path)
    assert set(tmp_path.rglob("*")) == original_files


def test_append_rejects_schema_or_partitioning_mismatch(spark, tmp_path):
    store = Store(spark, tmp_path)
    df = spark.range(2).selectExpr("id", "1 AS part")
    store.append("numbers", df)
    cast_df = df.selectExpr("string(id)", "part")
    for incoming_df, partition_by in [(df, "part"), (cast_df, None)]:
        with pytest.raises(LayoutMismatch):
            store.append("numbers", incoming_df, partition_by)
