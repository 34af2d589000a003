"""A quality classifier: logistic regression on hashed word n-grams.

It is trained with FTRL-Proximal, the follow-the-regularised-leader method of McMahan et al., "Ad
Click Prediction: a View from the Trenches", 2013. FTRL accumulates a linear and a quadratic term
per feature and solves for the minimising weight. Each shard accumulates its own terms, which are
averaged before solving, so a shard's influence on a feature grows with its exposure to it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, pmod, xxhash64

from tillbook.llm.common.arrays import parent_indices, run_starts
from tillbook.llm.common.batches import MEBIBYTE, balanced_slices, map_text_batches
from tillbook.llm.common.columns import text_or_empty
from tillbook.llm.common.words import WITH_PUNCTUATION, Words, window_hashes
from tillbook.llm.common.workers import prepare_workers
from tillbook.sources.scratch import staged

# Sentinel hashes for the start-of-text and repeated-word tokens.
_START, _DITTO = 1, 2


@dataclass(frozen=True)
class FeatureHasher:
    """Hashes word n-grams of length 1 to ``ngrams`` into ``2 ** bits`` features.

    Punctuation counts as words. Each vector holds the square roots of the n-gram counts,
    L2-normalised. Each text gets a start token, whose normalised value encodes the text's length.
    Consecutive repeats of a word become a shared token, which exposes keyword stuffing of any word.
    """

    ngrams: int = 2
    bits: int = 18

    def __post_init__(self) -> None:
        if self.ngrams < 1 or not 1 <= self.bits <= 24:
            raise ValueError("ngrams must be positive, and bits from 1 to 24")

    @property
    def intercept(self) -> int:
        """The index of the intercept: the last feature, whose value is always 1."""
        return 1 << self.bits

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse COO arrays (row, feature, value), sorted by row, without the intercept."""
        words = Words.of(texts, WITH_PUNCTUATION)
        hashes = np.insert(words.hashes, words.bounds[:-1], _START)
        hashes[1:][(hashes[1:] == hashes[:-1]) & (hashes[1:] != _START)] = _DITTO
        rows = parent_indices(words.bounds + np.arange(len(words.bounds)))
        keys = []
        for length in range(1, self.ngrams + 1):
            indices = (window_hashes(hashes, length) >> np.uint64(64 - self.bits)).view(
                np.int64
            )
            start_rows = rows[: len(indices)]
            keys.append(
                (start_rows << self.bits | indices)[start_rows == rows[length - 1 :]]
            )
        keys = np.sort(np.concatenate(keys))
        starts = run_starts(keys)
        keys, counts = keys[starts], np.diff(starts, append=len(keys))
        rows = keys >> self.bits
        return (
            rows,
            keys & (self.intercept - 1),
            np.sqrt(counts / np.bincount(rows, counts)[rows]),
        )

    def vectors(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a sparse vector (indices, values) for each text, including the intercept."""
        for batch_slice in balanced_slices(texts, MEBIBYTE):
            rows, indices, values = self.of(texts[batch_slice])
            for start, stop in pairwise([*run_starts(rows), len(rows)]):
                span = slice(start, stop)
                yield np.append(indices[span], self.intercept), np.append(
                    values[span], 1.0
                )


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal with L1/L2 penalties and learning rate ``alpha / (beta + sqrt(sum(g**2)))``."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 5

    def leader(self, linear: np.ndarray, quadratic: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the accumulated terms plus the L1 and L2 penalties."""
        soft_thresholded = np.clip(linear, -self.l1, self.l1) - linear
        return soft_thresholded / ((self.beta + quadratic) / self.alpha + self.l2)

    def terms(
        self, vectors: list, labels: list[int], n_features: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train for ``epochs`` passes and return each feature's linear and quadratic terms."""
        linear = np.zeros(n_features)
        quadratic = np.zeros(n_features)
        for _ in range(self.epochs):
            for (indices, values), label in zip(vectors, labels):
                old_norm = quadratic[indices]
                weights = self.leader(linear[indices], old_norm)
                gradient = (_logistic((weights * values).sum()) - label) * values
                new_norm = np.sqrt(old_norm * old_norm + gradient * gradient)
                linear[indices] += (
                    gradient - (new_norm - old_norm) / self.alpha * weights
                )
                quadratic[indices] = new_norm
        return linear, quadratic


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier with one weight per feature, so its size is independent of the data."""

    features: FeatureHasher
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1, from a sparse dot product over the full text.

        The score depends only on the text and needs no shuffle. Null text is treated as empty,
        identical texts get identical scores, and an existing ``score`` column is replaced.
        """
        return docs.withColumn("score", self._probability(docs))

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows that score at least ``threshold``, leaving their columns unchanged."""
        return docs.filter(self._probability(docs) >= threshold)

    def _probability(self, docs: DataFrame) -> Column:
        hasher = self.features
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        def predict_batch(texts: pa.Array) -> pa.Array:
            rows, indices, values = hasher.of(texts)
            margins = np.add.reduceat(
                broadcast_weights.value[indices] * values, run_starts(rows)
            )
            return pa.array(
                _logistic(margins + broadcast_weights.value[hasher.intercept])
            )

        return map_text_batches(docs, predict_batch, "double")


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 50_000,
    shard_bytes: int = 8 * MEBIBYTE,
    hasher: FeatureHasher = FeatureHasher(),
    optimizer: Ftrl = Ftrl(),
) -> QualityModel:
    """Train a binary classifier on ``label_col`` of ``labels``, joined to ``docs`` on ``doc_id``.

    At most ``max_examples`` labels are sampled by id hash. The limit allows a broadcast join, so
    the corpus is not shuffled. Each task trains on about ``shard_bytes`` of text.

    Labels with a null id, a value other than 0 or 1, or no matching document are ignored. Null text
    is treated as empty, and examples are deduplicated. With no examples, every score is 0.5.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    sampled_labels = (
        labels.filter(col("doc_id").isNotNull() & col(label_col).isin(0, 1))
        .select("doc_id", col(label_col).cast("int").alias("label"))
        .distinct()
        .withColumn("turn", xxhash64("doc_id"))
        .orderBy("turn", "label")
        .limit(max_examples)
    )

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.group_by(["turn", "label", "text"], use_threads=False).aggregate(
            []
        )
        shard = shard.sort_by([(name, "ascending") for name in shard.column_names])
        vectors = list(hasher.vectors(shard["text"].combine_chunks()))
        terms = optimizer.terms(
            vectors, shard["label"].to_pylist(), hasher.intercept + 1
        )
        indices = np.flatnonzero(terms[1])
        return pa.table(
            {
                "feature": indices,
                "linear": terms[0][indices],
                "quadratic": terms[1][indices],
            }
        )

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    with staged(
        spark, texts.join(broadcast(sampled_labels), "doc_id").drop("doc_id")
    ) as examples:
        total_bytes = examples.agg(F.sum(octet_length("text"))).first()[0]
        n_shards = math.ceil((total_bytes or 1) / shard_bytes)
        terms = (
            examples.withColumn("shard", pmod("turn", lit(n_shards)))
            .groupBy("shard")
            .applyInArrow(train_shard, "feature long, linear double, quadratic double")
            .groupBy("feature")
            .agg((F.sum("linear") / n_shards), (F.sum("quadratic") / n_shards))
            .toArrow()
        )
    indices, linear, quadratic = (column.to_numpy() for column in terms.columns)
    weights = np.zeros(hasher.intercept + 1)
    weights[indices] = optimizer.leader(linear, quadratic)
    return QualityModel(hasher, weights)


def _logistic(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -35, 35)))
