"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations
from operator import ne
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    query_duckdb,
    random_text,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, rows
from tillbook.llm.cross_checks import NEAR_COPY_COMPONENTS_SQL
from tillbook.llm.jaccard import join
from tillbook.llm.jaccard.components import find_component_roots
from tillbook.llm.jaccard.divide_skip import find_cross_group_links
from tillbook.llm.jaccard.join import (
    drop_near_duplicates,
    find_near_duplicate_components,
    similar_pairs,
)
from tillbook.llm.jaccard.shingles import Similarity
from tillbook.llm.queries import NEAR_DUPLICATE_SIMILARITY, near_duplicate_components


def generate_near_duplicates(seed, count):
    """Generate texts by slightly editing earlier ones, so many pairs lie near any threshold."""
    rng = random.Random(seed)
    texts = [
        random_text(seed + length, length).split() for length in (2, 9, 30, 70, 120)
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            position = rng.choice([len(words), rng.randrange(len(words) + 1)])
            new_words = random_text(rng.randrange(10**6), rng.randrange(3)).split()
            words[position : position + rng.randrange(2)] = new_words
        texts.append(words)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def shingle_set(text, width):
    words = split_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_similar_pairs(texts, similarity):
    shingle_sets = [shingle_set(text, similarity.width) for text in texts]
    return {
        (left, right): (len(a & b), len(a | b))
        for (left, a), (right, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= similarity.percent * len(a | b)
    }


def components(num_nodes, edges):
    labels = list(range(num_nodes))
    for left, right in edges:
        low, high = sorted([labels[left], labels[right]])
        labels = [low if label == high else label for label in labels]
    return labels


@pytest.mark.parametrize(
    "width, percent", [(3, 90), (5, 80), (1, 50), (2, 100), (1, 5)]
)
def test_signatures_and_search_have_no_false_negatives(width, percent):
    similarity = Similarity(width, percent)
    texts = generate_near_duplicates(percent, 250)
    expected = brute_force_similar_pairs(texts, similarity)
    shingle_sets = list(similarity.sets(pa.array(texts)))
    signatures = [set(similarity.signatures(shingles)) for shingles in shingle_sets]
    assert expected and all(
        signatures[left] & signatures[right] for left, right in expected
    )

    all_edges, spanning_edges = (
        list(
            find_cross_group_links(
                shingle_sets, np.arange(250), similarity, spanning_only
            )
        )
        for spanning_only in (False, True)
    )
    actual = sorted(
        (min(left, right), max(left, right), overlap)
        for left, right, overlap in all_edges
    )
    assert actual == sorted((*pair, overlap) for pair, (overlap, _) in expected.items())
    labels = components(250, expected)
    assert components(250, [edge[:2] for edge in spanning_edges]) == labels
    assert len(spanning_edges) == 250 - len(set(labels))


def test_merges_components_across_tasks(spark):
    rng = random.Random(0)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)]
    with patch("tillbook.llm.jaccard.components._EDGES_PER_TASK", 40):
        roots_df = find_component_roots(
            table(spark, edges, "a long, b long").repartition(6)
        )
    assert sorted(rows(roots_df)) == [
        row for row in enumerate(components(300, edges)) if ne(*row)
    ]


def test_sample_matches_sql_reference(spark, sample):
    expected = query_duckdb(sample, NEAR_COPY_COMPONENTS_SQL)
    assert_same_rows(rows(near_duplicate_components(spark, sample)), expected)


def test_components_are_exact_when_candidates_span_multiple_blocks(spark):
    texts = generate_near_duplicates(1, 300)
    result = find_near_duplicate_components(
        table(spark, enumerate(texts)), NEAR_DUPLICATE_SIMILARITY, block_bytes=12_000
    )
    labels = components(
        300, brute_force_similar_pairs(texts, NEAR_DUPLICATE_SIMILARITY)
    )
    expected = [(n, len(shingle_set(texts[n], 3)), labels[n]) for n in range(300)]
    assert_same_rows(rows(result), expected)


def get_components_and_tile_row_count(docs):
    """Return the components of ``docs`` and the total tile row count, using a small block size."""
    original_search, row_counts = join._search, []

    def search_spy(tiles_df, *args, **kwargs):
        row_counts.append(tiles_df.count())
        return original_search(tiles_df, *args, **kwargs)

    with patch.object(join, "_search", search_spy):
        result = find_near_duplicate_components(
            docs, NEAR_DUPLICATE_SIMILARITY, block_bytes=60_000
        )
    return dict(rows(result, "doc_id", "component_id")), sum(row_counts)


def test_large_near_duplicate_cluster_scales_linearly(spark):
    docs = table(spark, [(n, f"{random_text(0, 100)} own{n}") for n in range(600)])
    assert get_components_and_tile_row_count(docs) == (
        dict.fromkeys(range(600), 0),
        2 * 600,
    )


def test_search_skips_documents_sharing_only_boilerplate(spark):
    texts = [f"{random_text(0, 160)} {random_text(n, 40)}" for n in range(1, 600)]
    docs = table(spark, enumerate([*texts, f"{texts[7]} more"]))
    assert get_components_and_tile_row_count(docs) == (
        {n: n for n in range(599)} | {599: 7},
        2,
    )


def test_similar_pairs_and_exact_duplicates_cover_all_edges(spark):
    texts = generate_near_duplicates(2, 200)
    edges_df, duplicates_df = similar_pairs(
        table(spark, enumerate(texts)), NEAR_DUPLICATE_SIMILARITY, block_bytes=20_000
    )
    expected = brute_force_similar_pairs(texts, NEAR_DUPLICATE_SIMILARITY)
    canonical_ids = components(
        200,
        [
            pair
            for pair, (overlap, union_size) in expected.items()
            if overlap == union_size
        ],
    )
    assert sorted(rows(duplicates_df)) == [
        (n, canonical_ids[n]) for n in range(200) if canonical_ids[n] != n
    ]
    canonical_edges = {
        (*sorted([canonical_ids[a], canonical_ids[b]]), *sizes)
        for (a, b), sizes in expected.items()
    }
    assert sorted(rows(edges_df)) == sorted(
        edge for edge in canonical_edges if edge[0] != edge[1]
    )


EDGE_CASE_ROWS = [
    (1, None, 0, 1),
    (2, " ", 0, 2),
    (3, "Two words", 1, 3),
    (4, "two\tWORDS", 1, 3),
    (None, "two words", 1, None),
    (5, random_text(5, 12), 10, 5),
    (5, random_text(5, 12), 10, 5),
    (6, random_text(5, 11), 9, 5),
    (7, random_text(5, 10), 8, 7),
    (8, random_text(8, 150_002, 10**9), 150_000, 8),
    (9, random_text(8, 135_002, 10**9), 135_000, 8),
    (-1, "É", 1, -1),
    (-2, "é", 1, -2),
]


def test_handles_edge_case_rows_and_pairs_exactly_at_threshold(spark):
    docs = table(spark, [row[:2] for row in EDGE_CASE_ROWS])
    docs = with_conflicting_columns(docs, "component_id", "digest", "group")
    expected = [
        (doc_id, size, component) for doc_id, _, size, component in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        rows(find_near_duplicate_components(docs, NEAR_DUPLICATE_SIMILARITY)), expected
    )
    deduplicated_df = drop_near_duplicates(docs, NEAR_DUPLICATE_SIMILARITY)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(
        rows(deduplicated_df, "doc_id"),
        [(n,) for n in (None, -2, -1, 1, 2, 3, 5, 7, 8)],
    )


def test_empty_input_has_no_components(spark):
    assert find_near_duplicate_components(table(spark, [])).collect() == []
