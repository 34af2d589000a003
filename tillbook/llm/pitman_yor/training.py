"""Train a Pitman-Yor bigram model by Gibbs sampling its Chinese restaurant seating.

Each sweep has two steps. First, every bigram's table count is resampled, given its context's
new-table rate and the word's parent probability. Then table counts are summed per word, the parent
restaurant is resampled, and new rates and probabilities are drawn. Bigrams and words both stay in
DataFrames, and each sweep is materialised, so losing an executor costs at most part of one step.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, count, count_if, explode, inline, lit

from tillbook.functions.numeric import sum_or_zero
from tillbook.llm.common.workers import prepare_workers
from tillbook.llm.pitman_yor.seating import Prior
from tillbook.llm.pitman_yor.shards import (
    Pairs,
    Sharding,
    ShardedWordStats,
    WordStatsLookup,
    token_batches,
)
from tillbook.operators.common.frames import get_shuffle_partitions
from tillbook.sources.scratch import materialize, replace

_BATCHES_PER_CHUNK = 6


@dataclass(frozen=True)
class SamplerConfig:
    """The priors and the number of Gibbs sweeps to discard (``burn_in``) and keep (``samples``)."""

    context: Prior = Prior(discount=0.9, strength=10.0)
    parent: Prior = Prior(discount=0.7, strength=10.0)
    burn_in: int = 2
    samples: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.burn_in < 0 or self.samples < 1:
            raise ValueError(
                "burn_in must not be negative, and samples must be positive"
            )

    def random(self, *stream_key: int) -> np.random.Generator:
        return np.random.default_rng([self.seed, *stream_key])


@dataclass(frozen=True)
class LanguageModel:
    """Posterior samples of the seating arrangement, collected after burn-in.

    ``words`` holds each ``word``, its ``count`` and, for sample N, its table count as a context
    (``tables_N``) and its discounted customer count in the parent (``mass_N``). ``pairs`` holds
    bigram blocks by ``shard``, with each bigram's customer count and its customers minus tables,
    summed over the samples. ``parents`` holds the parent's customer and table counts per sample.
    """

    sampler: SamplerConfig
    sharding: Sharding
    words: DataFrame
    pairs: DataFrame
    parents: list[tuple[int, int]]
    n_tokens: int
    n_words: int


def train_language_model(
    docs: DataFrame,
    sampler: SamplerConfig = SamplerConfig(),
    max_frequent: int = 1 << 18,
    tokens_per_shard: int = 2_000_000,
) -> LanguageModel:
    """Train a bigram model on ``text``, tokenized into words (A-Z lower-cased) and an end token.

    No word or bigram is pruned. At most ``max_frequent`` words are broadcast, and each task holds
    the bigrams of about ``tokens_per_shard`` tokens; neither affects the model beyond sampling
    noise. A null or empty text yields a single end token. Duplicate rows are counted each time.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select(col("text").cast("string"))
    partial_counts = texts.mapInArrow(_count_words, "word long, count long")
    words = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "words"
    )
    totals = words.agg(sum_or_zero("count"), count("*"), count_if(col("count") == 1))
    n_tokens, n_words, n_singletons = totals.first()
    n_shards = max(get_shuffle_partitions(docs), math.ceil(n_tokens / tokens_per_shard))
    sharding = Sharding.of(words, n_shards, max_frequent)
    pair_counts = materialize(_count_pairs(texts, sharding), "pairs")
    required_words = pair_counts.select("shard", explode("rare_words").alias("word"))

    # Initialise the chain with one table per customer, and one per word in the parent. Singletons
    # (words that occur once) can never leave that state, so they are excluded from the sweeps.
    seating = pair_counts.select("shard", col("repeated").alias("block"))
    rate = sampler.context.parent_weight(col("count"))
    state = words.where("count > 1").withColumns({"rate": rate, "weight": col("count")})
    singleton_mass = 1 - sampler.parent.discount
    total_weight = n_tokens
    parent_tables = n_words
    parent_samples = []
    for sweep in range(sampler.burn_in + sampler.samples):
        resampled = _reseat_contexts(
            seating, required_words, state, total_weight, sharding, sampler, sweep
        )
        seating = replace(seating, resampled, "seating")
        rng = sampler.random(sweep, 2)
        rate = sampler.parent.sample_opening_rate(parent_tables, rng) / (n_words + 1)
        resampled = _reseat_parent(seating, state, rate, sharding, sampler, sweep)
        state = replace(state, resampled, "word-states")
        totals = state.agg(
            *map(sum_or_zero, ["weight", "parent_customers", "parent_tables"])
        )
        weight, customers, tables = totals.first()
        total_weight = weight + rng.gamma(n_singletons * (singleton_mass + rate))
        parent_tables = tables + n_singletons
        if sweep >= sampler.burn_in:
            parent_samples.append((customers + n_singletons, parent_tables))

    singleton_stats = map(
        lit, [1.0] * sampler.samples + [singleton_mass] * sampler.samples
    )
    singletons = words.where("count = 1").select("word", "count", *singleton_stats)
    words = state.select("word", "count", *sample_columns(sampler.samples)).union(
        singletons
    )
    pairs = seating.select("shard", "block").union(
        pair_counts.select("shard", "single")
    )
    return LanguageModel(
        sampler, sharding, words, pairs, parent_samples, n_tokens, n_words
    )


def sample_columns(n_samples: int) -> list[str]:
    """Return the ``tables_N`` column names for all samples, followed by the ``mass_N`` names."""
    return [
        f"{name}_{sample}" for name in ("tables", "mass") for sample in range(n_samples)
    ]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    token_arrays = (tokens for _, tokens, _ in token_batches(batches))
    while chunk := list(islice(token_arrays, _BATCHES_PER_CHUNK)):
        counts = pc.value_counts(pa.chunked_array(chunk))
        yield pa.record_batch(counts.flatten(), ["word", "count"])


def _count_pairs(texts: DataFrame, sharding: Sharding) -> DataFrame:
    """Count bigrams per shard, split into ``single`` (no sampling needed) and ``repeated``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens, _ in token_batches(batches):
            pairs = sharding.pairs(tokens, np.broadcast_to(1, len(tokens))).summed()
            yield pairs.to_rows(pairs.rarer % sharding.shards)

    def merge_counts(blocks: pa.Table) -> pa.Table:
        pairs = Pairs.from_blocks(blocks["block"].to_pylist()).summed()
        pairs = Pairs(
            pairs.context, pairs.word, [*pairs.values, np.zeros_like(pairs.word)]
        )
        repeated = pairs[pairs.values[0] > 1]
        columns = {
            "shard": blocks["shard"][:1],
            "single": [pairs[pairs.values[0] == 1].to_block()],
            "repeated": [repeated.to_block()],
            "rare_words": [repeated.rare_words],
        }
        return pa.table(columns)

    blocks = texts.mapInArrow(count_partition, "shard long, block binary").groupBy(
        "shard"
    )
    schema = "shard long, single binary, repeated binary, rare_words array<long>"
    return blocks.applyInArrow(merge_counts, schema)


def _reseat_contexts(
    seating: DataFrame,
    required_words: DataFrame,
    state: DataFrame,
    total_weight: float,
    sharding: Sharding,
    sampler: SamplerConfig,
    sweep: int,
) -> DataFrame:
    """Resample the table counts of the context restaurants.

    Return the updated blocks and, per word, the number of customers who joined an existing table
    with that word as the context (``in_context``) and as the predicted word (``of_dish``).
    """

    def resample_shard(blocks: pa.Table, lookup: WordStatsLookup) -> pa.Table:
        pairs = Pairs.from_blocks(blocks["block"].to_pylist())
        rng = sampler.random(sweep, 0, blocks["shard"][0].as_py())
        rates = (
            lookup.of(pairs.context)[:, 0] * lookup.of(pairs.word)[:, 1] / total_weight
        )
        n_joined = pairs.values[0] - sampler.context.sample_tables(
            pairs.values[0], rates, rng
        )
        if sweep >= sampler.burn_in:
            pairs.values[1] += n_joined
        nonzero_pairs, n_joined = pairs[n_joined > 0], n_joined[n_joined > 0]
        indices, codes = pd.factorize(
            np.concatenate([nonzero_pairs.context, nonzero_pairs.word])
        )
        context_counts, word_counts = (
            np.bincount(idx, n_joined, len(codes)).astype(np.int64)
            for idx in np.split(indices, 2)
        )
        columns = {
            "shard": blocks["shard"][:1],
            "block": [pairs.to_block()],
            "word": [sharding.hashes(codes)],
            "in_context": [context_counts],
            "of_dish": [word_counts],
        }
        return pa.table(columns)

    array_fields = ", ".join(
        f"{name} array<long>" for name in ("word", "in_context", "of_dish")
    )
    word_stats = ShardedWordStats(sharding, state, ["rate", "weight"])
    blocks = seating["shard", "block"]
    return word_stats.apply(
        resample_shard,
        blocks,
        f"shard long, block binary, {array_fields}",
        required_words,
    )


def _reseat_parent(
    seating: DataFrame,
    state: DataFrame,
    base_rate: float,
    sharding: Sharding,
    sampler: SamplerConfig,
    sweep: int,
) -> DataFrame:
    """Resample the parent restaurant and return each word's next state.

    After burn-in, each sweep adds the columns of one more sample. The parent probabilities are the
    normalised ``weight`` values: a Dirichlet draw whose mean is the parent predictive distribution.
    """
    sample = sweep - sampler.burn_in
    previous_columns = sample_columns(sample)
    new_columns = [f"tables_{sample}", f"mass_{sample}"] if sample >= 0 else []

    def resample_shard(words: pa.Table, joined_counts: pa.Table) -> pa.Table:
        words = words.sort_by("word")
        rng = sampler.random(sweep, 1, words["shard"][0].as_py())
        indices = np.searchsorted(
            words["word"].to_numpy(), joined_counts["word"].to_numpy()
        )
        tables, customers = (
            words["count"].to_numpy()
            - np.bincount(indices, joined_counts[name], len(words)).astype(int)
            for name in ("in_context", "of_dish")
        )
        rates = np.full(len(words), base_rate)
        parent_tables = sampler.parent.sample_tables(customers, rates, rng)
        mass = customers - sampler.parent.discount * parent_tables
        columns = {
            **{name: words[name] for name in ("word", "count", *previous_columns)},
            **dict(zip(new_columns, [tables.astype(float), mass])),
            "parent_customers": customers,
            "parent_tables": parent_tables,
            "rate": sampler.context.sample_opening_rate(tables, rng).astype(np.float32),
            "weight": rng.gamma(mass + base_rate).astype(np.float32),
        }
        return pa.table(columns)

    def group_by_shard(df: DataFrame):
        return df.withColumn("shard", col("word") % sharding.shards).groupBy("shard")

    sample_fields = "".join(
        f"{name} double, " for name in (*previous_columns, *new_columns)
    )
    schema = (
        f"word long, count long, {sample_fields}"
        "parent_customers long, parent_tables long, rate float, weight float"
    )
    joined_counts = seating.select(inline(arrays_zip("word", "in_context", "of_dish")))
    words = group_by_shard(state.select("word", "count", *previous_columns))
    return words.cogroup(group_by_shard(joined_counts)).applyInArrow(
        resample_shard, schema
    )
