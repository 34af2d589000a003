"""Test fingerprints against the exact generalised Jaccard similarity."""

import math
from collections import Counter
from unittest.mock import patch

from pyspark.sql.functions import col

from tests.llm.support import (
    physical_plan,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import rows
from tillbook.llm import fingerprints
from tillbook.llm.fingerprints import fingerprint_documents, fingerprint_similarity

PAIRS = [
    ("a", "a a a a"),
    ("a a a b", "a b b b"),
    ("a " * 90 + "b", "a " * 60 + "c " * 10),
    (random_text(1, 600, 80), random_text(2, 300, 80)),
    (random_text(3, 1_000), random_text(3, 800)),
    ("a b", "c d"),
]


def test_fingerprint_similarity_approximates_generalised_jaccard(spark):
    num_samples = 3_000
    texts = [text for pair in PAIRS for text in pair]
    fingerprint_by_id = dict(
        rows(fingerprint_documents(table(spark, enumerate(texts)), num_samples))
    )
    fingerprint_pairs = [
        (fingerprint_by_id[n], fingerprint_by_id[n + 1])
        for n in range(0, len(texts), 2)
    ]
    estimates_df = table(spark, fingerprint_pairs, "a string, b string").select(
        fingerprint_similarity(col("a"), col("b"))
    )
    for pair, (estimate,) in zip(PAIRS, rows(estimates_df), strict=True):
        left_counts, right_counts = (Counter(text.split()) for text in pair)
        exact = (left_counts & right_counts).total() / (
            left_counts | right_counts
        ).total()
        assert abs(estimate - exact) <= 4 * math.sqrt(exact * (1 - exact) / num_samples)


def test_term_pruning_does_not_change_fingerprints(spark):
    docs = table(spark, [(n, random_text(n, 50 * n, 300)) for n in range(1, 40)])
    pruned = sorted(rows(fingerprint_documents(docs, 128)))
    with patch.object(fingerprints, "_HOPELESS_KEY", math.inf):
        assert sorted(rows(fingerprint_documents(docs, 128))) == pruned


def test_edge_case_rows_produce_documented_fingerprints(spark):
    long_text = random_text(0, 200_000)
    data = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "b a\tA "),
        (4, "b a\tA "),
        (None, "a a b"),
    ]
    data += [
        (5, long_text),
        (6, " ".join(reversed(long_text.split()))),
        (7, "x"),
        (7, "y"),
    ]
    result = fingerprint_documents(
        with_conflicting_columns(table(spark, data), "term", "fingerprint")
    )
    assert not any(
        keyword in physical_plan(result) for keyword in ("Python", "Arrow", "Pandas")
    )
    actual = rows(result)
    fingerprint_by_id = dict(actual)
    assert len(actual) == 9 and len({fingerprint for _, fingerprint in actual}) == 5
    assert (
        fingerprint_by_id[1] == fingerprint_by_id[2] == fingerprint_by_id[3]
        and fingerprint_by_id[4] == fingerprint_by_id[None]
    )
    assert (
        fingerprint_by_id[5] == fingerprint_by_id[6]
        and len(fingerprint_by_id[5]) == 32 * 6
    )
    assert fingerprint_documents(table(spark, [])).collect() == []
