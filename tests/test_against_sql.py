"""Test that every plan with a deterministic result matches its reference SQL query."""

import pytest

from tests.support import STATEMENTS, assert_matches_sql, run_concurrently
from tillbook.plans.catalog import PLANS


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(spark, request):
    folder = request.getfixturevalue(request.param)

    def compare(name):
        assert_matches_sql(PLANS[name](spark, folder), name, folder)

    yield from run_concurrently(request, compare)


@pytest.mark.parametrize("name", STATEMENTS)
def test_plan_matches_reference_sql(comparisons, name):
    comparisons[name].result()
