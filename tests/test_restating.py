"""Tests that the nightly close processes lines unaffected by corrections only once."""

from datetime import datetime
from random import Random

import pytest

from tests.datasets import SMALL_SHOP
from tests.support import rows
from tillbook.operators.common.frames import create_small_df
from tillbook.operators.common.lines import group_by_order
from tillbook.plans.workload import nightly_close
from tillbook.sources.conversion import with_insensitive_collation

LINES = 3_000


def make_shop_with_corrections():
    """Build tables with changes that delete, insert or move lines across orders, days and customers."""
    choice = Random(1).choice
    changed_at = datetime(2025, 1, 1)
    days = [
        *(row[2] for row in SMALL_SHOP["rota"][:3]),
        "2023-12-29",
        "2024-12-30",
        "never",
    ]
    names = [None, *(f"Customer {n}" for n in range(60))]

    def make_random_sale(order_number):
        created_at = f"{choice(days)} {choice(range(6, 20)):02}:30:00"
        item_id = choice(["M1", "M2", "M3", None])
        return (
            f"N{order_number}" if order_number % 99 else None,
            created_at,
            item_id,
            choice([1, 2]),
            choice(names),
            "In",
        )

    lines = [(n, *make_random_sale(n // 4)) for n in range(LINES)]
    changes = [
        (
            n,
            changed_at,
            "upsert" if n % 3 else "delete",
            n,
            *make_random_sale(n * 7 % (LINES // 4)),
        )
        for n in range(0, LINES + 500, 101)
    ]
    return SMALL_SHOP | {"order_lines": lines, "order_changes": changes}


def test_group_by_order_respects_order_id_collation(spark):
    lines_df = create_small_df(spark, [("né1",), ("NE1",), ("ne1",)], "order_id string")
    assert rows(group_by_order(lines_df).count(), "count") == [(1,)] * 3
    assert rows(
        group_by_order(with_insensitive_collation(lines_df, "order_id")).count(),
        "count",
    ) == [(3,)]
