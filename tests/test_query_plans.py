"""Tests for the reports' physical plans: file and column pruning, joins and row ordering."""

import re

import pytest

from tests.support import rows, run_concurrently
from tillbook.plans.catalog import PLANS
from tillbook.plans.workload import STANDARD_REPORTS

STANDARD_REPORT_NAMES = [report.__name__ for report in STANDARD_REPORTS]


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("loyal_customers", "created_at cust_name"),
    ],
)
def test_order_lines_scan_prunes_unused_columns(
    spark, small_shop, explain, name, columns
):
    plan = explain(PLANS[name](spark, small_shop))
    scans = re.findall(
        r"order_lines\.parquet\].*?ReadSchema: struct<(.*?)>", plan, re.DOTALL
    )
    assert {" ".join(re.findall(r"(\w+):", scan)) for scan in scans} == {columns}


def test_date_filter_is_pushed_down_to_roster_scan(spark, small_shop, explain):
    plan = explain(PLANS["shifts_worked"](spark, small_shop))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(work_date,2024-01-01\)", plan
    )


@pytest.fixture(scope="module")
def collected(spark, sample, request):
    yield from run_concurrently(
        request, lambda name: PLANS[name](spark, sample).collect()
    )
