"""Test identity resolution and item centrality against brute-force implementations."""

import unicodedata
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.datasets import make_order_line, with_row_ids
from tests.support import query_duckdb, assert_same_rows, rows, write_tables
from tillbook.operators.common.graph import connected_components
from tillbook.plans.customers import customer_identities


def fold(name):
    decomposed = unicodedata.normalize("NFD", name)
    unaccented = "".join(
        c for c in decomposed if not unicodedata.category(c).startswith("M")
    )
    return " ".join(filter(None, unaccented.lower().split(" ")))


def one_typo_apart(shorter, longer):
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    deletion_variants = (longer[:i] + longer[i + 1 :] for i in range(len(longer)))
    return len(shorter) + 1 == len(longer) and shorter in deletion_variants


def expected_identities(folder):
    counts = Counter(
        name for (name,) in query_duckdb(folder, "SELECT cust_name FROM lines") if name
    )
    groups = {}
    for name in filter(fold, counts):
        groups.setdefault(fold(name), set()).add(name)
    for left, right in combinations(
        sorted((n for n in groups if len(n) >= 8), key=len), 2
    ):
        if one_typo_apart(left, right):
            merged = groups[left] | groups[right]
            groups.update({fold(name): merged for name in merged})
    for name in filter(fold, counts):
        group = groups[fold(name)]
        canonical_name = min(group, key=lambda member: (-counts[member], member))
        yield name, canonical_name, len(group), sum(counts[member] for member in group)


def expected_scores(folder):
    edges = query_duckdb(
        folder,
        """SELECT a.item_id AS one, b.item_id AS other, count(*)
           FROM basket_items AS a JOIN basket_items AS b USING (order_id)
           WHERE one <> other GROUP BY ALL""",
    )
    item_index = {item: index for index, item in enumerate({edge[0] for edge in edges})}
    if not item_index:
        return []
    weights = np.zeros((len(item_index), len(item_index)))
    for src, dst, shared_orders in edges:
        weights[item_index[src], item_index[dst]] = shared_orders
    coefficients = np.eye(len(item_index)) - 0.85 * weights / weights.sum(axis=0)
    scores = np.linalg.solve(
        coefficients, np.full(len(item_index), 0.15 / len(item_index))
    )
    return zip(item_index, (weights > 0).sum(axis=0), scores)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_identities_match_reference(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(
        rows(customer_identities(spark, folder)), expected_identities(folder)
    )


def test_identities_with_many_near_duplicate_names(spark, tmp_path):
    rng = Random(3)
    names = ["".join(rng.choices("a🌱", k=rng.randint(7, 12))) for _ in range(250)]
    folder = write_tables(
        tmp_path,
        order_lines=with_row_ids([make_order_line(name=name) for name in names]),
    )
    assert_same_rows(
        rows(customer_identities(spark, folder)), expected_identities(folder)
    )


def test_long_shuffled_chain_forms_one_connected_component(spark):
    nodes = Random(5).sample(range(500), 500)
    edges = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (901, 900)], "one int, other int"
    )
    assert dict(rows(connected_components(edges))) == dict.fromkeys(
        range(1, 500), 0
    ) | {901: 900}
