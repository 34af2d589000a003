"""Test that approximate results stay within their documented error bounds."""

import math

import pytest

from tests.datasets import SMALL_SHOP, make_order_line, with_row_ids
from tests.support import query_duckdb, rows, write_tables
from tillbook.plans import customers


@pytest.fixture(scope="module")
def crowd(tmp_path_factory):
    """Write a dataset whose customer cardinality exceeds the capacity of every sketch."""
    lines = [
        make_order_line(
            f"N{n}",
            f"2024-0{1 + n % 3}-1{n % 7} 09:00:00",
            f"M{item}",
            1 + n % 997,
            f"Name {n}",
        )
        for n in range(90_000)
        for item in {1 + n % 4, 1 + n % 3}
    ]
    tables = SMALL_SHOP | {"order_lines": with_row_ids(lines)}
    return write_tables(tmp_path_factory.mktemp("crowd"), **tables)


@pytest.fixture(params=["sample", "awkward", "crowd", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_active_customers(spark, folder):
    exact = query_duckdb(
        folder,
        """SELECT today, count(DISTINCT cust_name) FILTER (sale_date = today),
                  count(DISTINCT cust_name) FILTER (sale_date > today - 30),
                  count(DISTINCT cust_name)
           FROM (SELECT DISTINCT sale_date AS today FROM visits)
           JOIN (SELECT DISTINCT sale_date, cust_name FROM visits) ON sale_date <= today
           GROUP BY today""",
    )
    estimated = sorted(rows(customers.approx_active_customers(spark, folder)))
    for (day, *estimates), (expected_day, *counts) in zip(
        estimated, sorted(exact), strict=True
    ):
        assert day == expected_day
        assert estimates == pytest.approx(counts, rel=0.03, abs=1)


def test_category_overlap(spark, folder):
    query = "SELECT item_cat, list(cust_name) FROM sales WHERE cust_name IS NOT NULL GROUP BY 1"
    buyers = {category: set(names) for category, names in query_duckdb(folder, query)}
    estimated = rows(customers.approx_category_overlap(spark, folder))
    assert len(estimated) == math.comb(len(buyers), 2)
    for category_a, category_b, union_size, intersection_size in estimated:
        tolerance = 0.03 * len(buyers[category_a] | buyers[category_b])
        assert category_a < category_b and 0 <= intersection_size <= union_size
        assert (
            abs(union_size - len(buyers[category_a] | buyers[category_b])) <= tolerance
        )
        assert (
            abs(intersection_size - len(buyers[category_a] & buyers[category_b]))
            <= tolerance
        )
