"""Test that an order ID counts once per staff member, regardless of reuse or counting strategy."""

from collections import Counter

import pytest

from tests.datasets import EDGE_CASE_TABLES
from tests.support import assert_matches_sql, write_tables
from tillbook.plans.workforce import staff_revenue_rank


@pytest.fixture(scope="module")
def reused(tmp_path_factory):
    """Write the edge-case tables with each order ID shared by two or three unrelated lines."""
    lines = EDGE_CASE_TABLES["order_lines"]
    id_count = len(lines) * 3 // 7
    rekeyed = [(row[0], f"N{n % id_count}", *row[2:]) for n, row in enumerate(lines)]
    return write_tables(
        tmp_path_factory.mktemp("reused"), **EDGE_CASE_TABLES | {"order_lines": rekeyed}
    )


@pytest.fixture(scope="module")
def daily(tmp_path_factory):
    """Write the edge-case tables with an order ID sequence that resets every day."""
    daily_counts, lines = Counter(), []
    for row_id, _, created_at, *rest in EDGE_CASE_TABLES["order_lines"]:
        daily_counts[day := (created_at or "")[:10]] += 1
        lines.append((row_id, f"N{daily_counts[day]}", created_at, *rest))
    return write_tables(
        tmp_path_factory.mktemp("daily"), **EDGE_CASE_TABLES | {"order_lines": lines}
    )


@pytest.mark.parametrize(
    ("tables", "reused_above"),
    [("reused", 0), ("reused", 10_000), ("awkward", 0), ("sample", 0), ("daily", 5)],
)
def test_both_counting_strategies_match_reference_join(
    spark, request, tables, reused_above
):
    folder = request.getfixturevalue(tables)
    ranking = staff_revenue_rank(spark, folder, reused_above=reused_above)
    assert_matches_sql(ranking, "staff_revenue_rank", folder)
