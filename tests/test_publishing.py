"""Tests for the nightly close, catalog publishing, customer lists and sales ledger."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.datasets import SMALL_SHOP, make_order_line, with_row_ids
from tests.support import (
    assert_same_rows,
    rows,
    write_tables,
)
from tillbook.plans.publishing import customer_lists, publish_catalog, sales_ledger
from tillbook.plans.workload import nightly_close
from tillbook.sources.store import Store


def test_publish_catalog_does_not_overwrite_managed_table(spark, small_shop):
    spark.sql("CREATE DATABASE owned")
    spark.range(3).write.saveAsTable("owned.staff")
    with pytest.raises(FileExistsError, match="staff"):
        publish_catalog(spark, small_shop, database="owned")
    assert spark.table("owned.staff").count() == 3


def test_customer_lists_merge_name_variants_and_overwrite_previous_output(
    spark, tmp_path
):
    today = date.today()
    names = ["Zoë", "ZOE"]
    lines = [
        make_order_line(at=f"2024-11-0{day} 09:00:00", name=n)
        for day in range(1, 6)
        for n in names
    ]
    lines.append(make_order_line(at=f"{today - timedelta(1)} 09:00:00", name="zoe "))
    data_dir = write_tables(tmp_path / "data", order_lines=with_row_ids(lines))
    target = tmp_path / "lists"
    assert sorted(rows(customer_lists(spark, data_dir, target))) == [
        ("lapsed", "ZOE", 10, 2, 2),
        ("loyal", "ZOE", 10, 2, 0),
    ]
    exact_match_df = customer_lists(
        spark, data_dir, target, ignore_case_and_accents=False, as_of=None
    )
    assert_same_rows(
        rows(exact_match_df), [("lapsed", name, 5, 1, 1) for name in names]
    )


def test_sales_ledger_tracks_totals_per_stage_and_excluded_rows(spark, tmp_path):
    lines = [
        make_order_line(),
        make_order_line(),
        make_order_line("N2", quantity=2),
        make_order_line("N3", at="13/02/2024 09:00"),
    ]
    changed_at = datetime(2024, 3, 1)
    tables = {
        "order_lines": with_row_ids([*lines, make_order_line("N4", item="M9")]),
        "order_changes": [
            (1, changed_at, "delete", 3, *[None] * 6),
            (2, changed_at, "undo", 1, *make_order_line()),
        ],
        "menu_prices": with_row_ids(
            [(f"M{n}", datetime(2024, 2, 13), Decimal(2)) for n in (1, 9)]
        ),
    }
    data_dir = write_tables(tmp_path / "data", **SMALL_SHOP | tables)
    target = tmp_path / "ledger"
    sales_ledger(spark, data_dir, target)
    february = date(2024, 2, 1)
    expected = [
        (1, "delivered", february, 4, 5, 1, 12),
        (2, "corrected", february, 3, 3, 1, 6),
        (3, "deduplicated", february, 2, 2, 1, 3),
        (4, "redated", february, 3, 3, 1, 6),
        (5, "repriced", february, 3, 3, 1, 5),
    ]
    expected_undated = [(*row[:2], None, 1, 1, 0, 3) for row in expected[:3]]
    assert_same_rows(
        rows(sales_ledger(spark, data_dir, target)), expected + expected_undated
    )
    store = Store(spark, target)
    assert dict(rows(store.read("ledger"), "row_id", "revenue")) == {
        1: 3,
        4: 2,
        5: None,
    }
    assert dict(rows(store.read("set_aside"), "row_id", "reason")) == {
        2: "repeated",
        3: "deleted",
    }
    assert rows(store.read("quarantine"), "change_id", "reason") == [
        (2, "unknown_change_type")
    ]
