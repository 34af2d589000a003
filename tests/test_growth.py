"""Test that jobs avoid unnecessary shuffles and keep task size bounded as order lines grow."""

import re
from datetime import datetime

import pytest
from pyspark.sql.functions import input_file_name

from tests.datasets import SMALL_SHOP, make_order_line, with_row_ids
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    configured,
    append_to_tables,
    rows,
    shuffles_of,
    write_tables,
)
from tillbook.plans.catalog import PLANS
from tillbook.sources.task_size import small_tasks

LINES = 100_000
BROADCAST_MENU_ONLY_CONF = {"spark.sql.autoBroadcastJoinThreshold": "8k"}
MIN_PARTITIONS_CONF = {"spark.sql.files.minPartitionNum": "1"}


@pytest.fixture(scope="module")
def busy_shop(tmp_path_factory):
    """Write a dataset with one duplicate of the previous line and one upsert per 50 lines."""
    lines = with_row_ids(
        [make_order_line(f"N{n - (n % 50 == 0)}") for n in range(LINES)]
    )
    changed_at = datetime(2024, 3, 1)
    changes = [
        (n, changed_at, "upsert", n, *make_order_line(f"C{n}", quantity=2))
        for n in range(10, LINES, 50)
    ]
    tables = SMALL_SHOP | {"order_lines": lines, "order_changes": changes}
    return write_tables(tmp_path_factory.mktemp("busy-shop"), **tables)


@pytest.fixture(scope="module")
def many_files(tmp_path_factory):
    """Write 20 single-row files. Spark counts each as 4 MB when planning input partitions."""
    folder = tmp_path_factory.mktemp("many-files")
    for row in with_row_ids([make_order_line()] * 20):
        append_to_tables(folder, order_lines=[row])
    return append_to_tables(folder, order_changes=[])


def rows_per_file(df):
    return [count for _, count in rows(df.groupBy(input_file_name()).count())]


@pytest.mark.parametrize(("own", "within"), [("1g", str(2**24)), ("2MB", "2MB")])
def test_small_tasks_restores_session_config(spark, own, within):
    conf_key = "spark.sql.files.maxPartitionBytes"
    with configured(spark, {conf_key: own}):
        original_conf = spark.conf.getAll
        with pytest.raises(RuntimeError, match="simulated stop"), small_tasks(spark):
            with small_tasks(spark):
                pass
            assert spark.conf.get(conf_key) == within
            raise RuntimeError("simulated stop")
        assert spark.conf.getAll == original_conf


def test_ledger_shuffles_only_potentially_changed_or_duplicate_lines(spark, busy_shop):
    with configured(spark, BROADCAST_MENU_ONLY_CONF), shuffles_of(
        "cust_name"
    ) as shuffle_counts:
        totals = PLANS["sales_ledger"](spark, busy_shop)
    assert 0 < sum(shuffle_counts) < LINES / 2
    assert_matches_sql(totals, "sales_ledger", busy_shop)


def test_forecast_does_not_shuffle_customers_by_period_or_class(
    spark, small_shop, capsys
):
    expected = rows(PLANS["customer_value_forecast"](spark, small_shop))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with shuffles_of("period") as shuffle_counts:
            forecast = PLANS["customer_value_forecast"](spark, small_shop)
        forecast.explain()
        assert not shuffle_counts and "SortMergeJoin" not in capsys.readouterr().out
        assert_same_rows(rows(forecast), expected)
