"""Test the quality classifier against the published FTRL update rule and held-out labels."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import random_text, table, with_conflicting_columns
from tests.support import rows
from tillbook.llm.quality import FeatureHasher, Ftrl, train_quality_model
from tillbook.llm.queries import quality_scores, read_corpus_table

LABELS_SCHEMA = "doc_id long, quality int"
# Synthetic corpus: every second text is a low-quality, pipe-delimited word list.
CORPUS = [
    (n, random_text(n, 40).replace(" ", " " if n % 2 else " | ")) for n in range(60)
]


def test_ftrl_updates_match_per_coordinate_reference():
    optimizer = Ftrl(alpha=0.5, beta=1, l1=0.1, l2=0.2, epochs=2)
    hasher = FeatureHasher(bits=6)
    vectors = list(hasher.vectors(pa.array([text for _, text in CORPUS])))
    labels = [doc_id % 2 for doc_id, _ in CORPUS]
    z, n = [0.0] * 65, [0.0] * 65

    def get_weight(i):
        if abs(z[i]) <= 0.1:
            return 0.0
        return -(z[i] - math.copysign(0.1, z[i])) / ((1 + math.sqrt(n[i])) / 0.5 + 0.2)

    for (indices, values), label in 2 * list(zip(vectors, labels)):
        error = (
            1 / (1 + math.exp(-sum(get_weight(i) * x for i, x in zip(indices, values))))
            - label
        )
        for i, gradient in zip(indices, error * values):
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / 0.5 * get_weight(i)
            n[i] += gradient**2
    weights = optimizer.leader(*optimizer.terms(vectors, labels, 65))
    assert weights == pytest.approx([get_weight(i) for i in range(65)])
    assert 0 < np.count_nonzero(weights) < 65


def test_feature_vector_has_unit_norm_and_is_independent_of_batch():
    (unbatched,) = FeatureHasher().vectors(pa.array(["A b, a b"]))
    _, batched, _ = FeatureHasher().vectors(pa.array(["x y", "a b, a b", "z"]))
    assert all(map(np.array_equal, unbatched, batched))
    assert (unbatched[1][:-1] ** 2).sum() == pytest.approx(1)


def test_held_out_recall_meets_threshold_for_both_classes(spark, sample):
    labels = read_corpus_table(spark, sample, "labels")
    scores = quality_scores(spark, sample).join(labels, "doc_id", "left").collect()
    assert len(scores) == 1_000 and all(
        row.predicted == (row.score >= 0.5) for row in scores
    )
    for label, min_recall in [(0, 0.85), (1, 0.98)]:
        correct = [
            row.predicted == label
            for row in scores
            if row.held_out and row.quality == label
        ]
        assert np.mean(correct) >= min_recall


def test_sharded_model_generalizes_and_scores_edge_case_rows(spark):
    labels = [(n, n % 2) for n in range(50)] + [
        (1, 1),
        (None, 0),
        (51, None),
        (53, 7),
        (999, 0),
    ]
    edge_cases = [(70, None), (71, ""), (None, random_text(70, 100_000)), CORPUS[1]]
    docs = with_conflicting_columns(
        table(spark, CORPUS + edge_cases), "score", "label", "turn", "quality"
    )
    model = train_quality_model(
        docs, table(spark, labels, LABELS_SCHEMA), shard_bytes=4_000
    )
    scored_rows = rows(model.score(docs), "doc_id", "score")
    scores = dict(scored_rows)
    assert len(scored_rows) == 64 and len(set(scored_rows)) == 63
    assert [round(scores[n]) for n in range(50, 60)] == [0, 1] * 5
    assert scores[70] == scores[71] and 0.5 < scores[None] <= 1
    filtered_df = model.keep_good(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert filtered_df.count() == sum(score >= 0.5 for _, score in scored_rows)


def test_detects_keyword_stuffing_with_unseen_words(spark):
    texts = [(n, random_text(n, 40) if n % 2 else f"only{n} " * 40) for n in range(60)]
    labels = table(spark, [(n, n % 2) for n in range(50)], LABELS_SCHEMA)
    unseen_df = table(
        spark, [(0, "fresh " * 40), (1, random_text(99, 40).replace("w", "fresh"))]
    )
    scores = train_quality_model(table(spark, texts), labels).score(unseen_df)
    assert [round(score, 1) for (score,) in rows(scores, "score")] == [0, 1]


def test_training_respects_max_examples(spark):
    labels = table(spark, [(n, n % 2) for n in range(60)], LABELS_SCHEMA)
    model = train_quality_model(table(spark, CORPUS), labels, max_examples=1)
    assert 0 < np.count_nonzero(model.weights) <= 2 * 80


def test_empty_training_set_retains_all_documents(spark):
    model = train_quality_model(table(spark, []), table(spark, [], LABELS_SCHEMA))
    assert rows(model.score(table(spark, [(1, "a")])), "score") == [(0.5,)]
    assert model.keep_good(table(spark, [])).collect() == []
