"""Score texts using a model's predictive probabilities, averaged over its samples.

Each token is shuffled to the shard that holds its bigram and the bigram's rarer word, and is scored
there. If both words are rare, it is forwarded to the other word's shard. That second shuffle also
sends each document's partial sums to the shard that aggregates them.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillbook.llm.common.arrays import group_indices, mix64, run_starts
from tillbook.llm.common.workers import prepare_workers
from tillbook.llm.pitman_yor.shards import (
    END_TOKEN,
    Pairs,
    ShardedWordStats,
    WordStatsLookup,
    token_batches,
)
from tillbook.llm.pitman_yor.training import (
    LanguageModel,
    SamplerConfig,
    sample_columns,
)

# Bigrams of the top N most frequent words are broadcast, and their tokens are salted across shards.
# Every other bigram has a word with under 1/N of the training tokens, so none is a hot key.
_COMMON_WORDS = 1_024
_SUM_COLUMN_TYPES = {
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
    "score": "double",
}
_FORWARDED_SCHEMA = pa.schema(
    {"shard": pa.int64(), "is_scored": pa.bool_(), "block": pa.binary()}
)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row per ``doc_id`` with the log probability and perplexity of its text.

    - ``n_tokens`` counts the words plus the end token; ``n_known`` counts those seen in training.
    - ``score`` is the log10 probability. Each token's probability is averaged over the samples.
    - ``base_score`` is the log10 probability under a unigram baseline with add-one smoothing.
    - ``perplexity`` is ``10 ** (-score / n_tokens)``.

    A null or empty text is a single end token. Rows that share an id, including null, are summed
    as parts of one document. Other columns are ignored. A model trained on an empty corpus contains
    only the unknown token, so it scores every text as 0.
    """
    prepare_workers(docs.sparkSession)
    sharding = model.sharding
    scorer = _Scorer.of(model)

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tokens, counts in token_batches(batches):
            ids = batch["doc_id"].fill_null(0).to_numpy()
            is_null = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
            pairs = sharding.pairs(
                tokens, np.repeat(ids, counts), np.repeat(is_null, counts)
            )
            rarer_words = pairs.rarer
            salts = _hash_ids(ids) + np.arange(len(ids))
            shard_keys = np.where(
                rarer_words < _COMMON_WORDS, np.repeat(salts, counts), rarer_words
            )
            yield pairs.to_rows(shard_keys % sharding.shards)

    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    blocks = texts.mapInArrow(to_blocks, "shard long, block binary")
    blocks = blocks.withColumn("is_model", lit(False))
    blocks = blocks.union(model.pairs.withColumn("is_model", lit(True)))
    word_stats = ShardedWordStats(
        sharding, model.words, ["count", *sample_columns(model.sampler.samples)]
    )
    forwarded = word_stats.apply(
        scorer.start, blocks, "shard long, is_scored boolean, block binary"
    )
    sums_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in _SUM_COLUMN_TYPES.items()
    )
    return (
        word_stats.apply(scorer.finish, forwarded, f"doc_id long, {sums_schema}")
        .groupBy("doc_id")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMN_TYPES))
        .withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))
    )


@dataclass(frozen=True)
class _Scorer:
    """Scores a shard in two stages. A word's statistics are its count, table counts and masses."""

    sampler: SamplerConfig
    shards: int
    common_masses: Broadcast
    base_total: int
    base_masses: np.ndarray
    parent_totals: np.ndarray

    @classmethod
    def of(cls, model: LanguageModel) -> "_Scorer":
        parent_prior = model.sampler.parent
        vocab_size = model.n_words + 1
        customer_counts, table_counts = np.array(model.parents, float).T
        return cls(
            model.sampler,
            model.sharding.shards,
            model.words.sparkSession.sparkContext.broadcast(
                _common_discounted_counts(model)
            ),
            base_total=model.n_tokens + vocab_size,
            base_masses=parent_prior.parent_weight(table_counts) / vocab_size,
            parent_totals=parent_prior.strength + customer_counts,
        )

    def start(self, blocks: pa.Table, words: WordStatsLookup) -> pa.Table:
        """Look up each token's bigram and context, and forward partial sums and deferred tokens."""
        is_model = blocks["is_model"].to_numpy()
        index, masses = self._seen_pairs(compress(blocks["block"], is_model))
        partial_sums, deferred_tokens = [], []
        for block in compress(blocks["block"], ~is_model):
            pairs = Pairs.from_block(block.as_py())
            mass = masses[index.get_indexer(pairs.keys)]
            common_idx = np.flatnonzero(pairs.rarer < _COMMON_WORDS)
            mass[common_idx] = self.common_masses.value[
                pairs.context[common_idx], pairs.word[common_idx]
            ]
            tokens = (*pairs.values, pairs.word, mass, words.of(pairs.context))
            deferred_idx = np.flatnonzero(
                np.minimum(pairs.context, pairs.word) >= END_TOKEN
            )
            partial_sums.append(self._sums(words, *tokens, skipped=deferred_idx))
            deferred_tokens.append(
                _to_records(
                    [column[deferred_idx] for column in tokens], self._token_type
                )
            )

        rows = []
        for is_scored, parts in (
            ((True, partial_sums), (False, deferred_tokens)) if partial_sums else ()
        ):
            records = np.concatenate(parts)
            shard_keys = _hash_ids(records["doc_id"]) if is_scored else records["word"]
            for shard, indices in group_indices(shard_keys % self.shards):
                block = records[indices].tobytes()
                rows.append({"shard": shard, "is_scored": is_scored, "block": block})
        return pa.Table.from_pylist(rows, _FORWARDED_SCHEMA)

    def finish(self, blocks: pa.Table, words: WordStatsLookup) -> pa.Table:
        """Score the deferred tokens and aggregate all partial sums by document."""

        def deserialize_blocks(mask: np.ndarray, dtype: list) -> np.ndarray:
            return np.frombuffer(
                b"".join(blocks["block"].filter(mask).to_pylist()), dtype
            )

        is_scored = blocks["is_scored"].to_numpy()
        tokens = deserialize_blocks(~is_scored, self._token_type)
        deferred_sums = self._sums(
            words, *(tokens[name] for name in tokens.dtype.names)
        )
        records = np.concatenate(
            [deserialize_blocks(is_scored, deferred_sums.dtype), deferred_sums]
        )
        ids = pa.array(records["doc_id"], mask=records["is_null"].copy())
        partial_sums = pa.table(
            {"doc_id": ids, **{name: records[name] for name in _SUM_COLUMN_TYPES}}
        )
        totals = partial_sums.group_by("doc_id", use_threads=False).aggregate(
            [(n, "sum") for n in _SUM_COLUMN_TYPES]
        )
        return totals.rename_columns(
            {f"{name}_sum": name for name in _SUM_COLUMN_TYPES}
        )

    def _seen_pairs(self, blocks: Iterable[pa.Scalar]) -> tuple[pd.Index, np.ndarray]:
        """Return a shard's bigram keys and discounted counts, with a trailing 0 for unseen keys."""
        keys, masses = [np.zeros(0, np.uint64)], []
        for block in blocks:
            pairs = Pairs.from_block(block.as_py())
            keys.append(pairs.keys)
            masses.append(_discounted_counts(pairs, self.sampler))
            del pairs
        return pd.Index(np.concatenate(keys), copy=False), np.concatenate(
            [*masses, [0.0]]
        )

    @property
    def _token_type(self) -> list:
        context_field = ("context", "f8", 1 + 2 * self.sampler.samples)
        return [
            ("doc_id", "i8"),
            ("is_null", "?"),
            ("word", "i8"),
            ("mass", "f8"),
            context_field,
        ]

    def _sums(
        self,
        words: WordStatsLookup,
        doc_id: np.ndarray,
        is_null: np.ndarray,
        word_ids: np.ndarray,
        mass: np.ndarray,
        context_stats: np.ndarray,
        skipped: np.ndarray | slice = slice(0),
    ) -> np.ndarray:
        """Sum counts and scores over consecutive tokens of each document, excluding ``skipped``."""
        prior = self.sampler.context
        n_samples = self.sampler.samples
        word_stats = words.of(word_ids)
        weight = mass * n_samples
        for sample in range(n_samples):
            parent_mass = (
                word_stats[:, 1 + n_samples + sample] + self.base_masses[sample]
            )
            backoff_weight = prior.parent_weight(context_stats[:, 1 + sample])
            weight += backoff_weight * parent_mass / self.parent_totals[sample]
        terms = [
            np.ones(len(word_ids), np.int64),
            (word_stats[:, 0] > 0).astype(np.int64),
            np.log10((word_stats[:, 0] + 1) / self.base_total),
            np.log10(weight / (n_samples * (prior.strength + context_stats[:, 0]))),
        ]
        for values in terms:
            values[skipped] = 0
        starts = run_starts(doc_id, is_null)
        totals = (np.add.reduceat(values, starts) for values in terms)
        dtype = [("doc_id", "i8"), ("is_null", "?"), *_SUM_COLUMN_TYPES.items()]
        return _to_records([doc_id[starts], is_null[starts], *totals], dtype)


def _to_records(columns: list[np.ndarray], dtype: list) -> np.ndarray:
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(records.dtype.names, columns, strict=True):
        records[name] = column
    return records


def _hash_ids(ids: np.ndarray) -> np.ndarray:
    return mix64(ids.astype(np.uint64)).view(np.int64)


def _discounted_counts(pairs: Pairs, sampler: SamplerConfig) -> np.ndarray:
    """Return each bigram's count minus the discount times its mean table count."""
    counts, existing_table_joins = pairs.values
    return counts - sampler.context.discount * (
        counts - existing_table_joins / sampler.samples
    )


def _common_discounted_counts(model: LanguageModel) -> np.ndarray:
    """Return discounted counts for common-word bigrams, indexed by context rank and word rank."""
    sampler = model.sampler

    def extract_common_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch["block"]):
            pairs = Pairs.from_block(block.as_py())
            pairs = pairs[
                np.flatnonzero(np.maximum(pairs.context, pairs.word) < _COMMON_WORDS)
            ]
            cells = pairs.context * _COMMON_WORDS + pairs.word
            yield pa.record_batch(
                {"cell": cells, "mass": _discounted_counts(pairs, sampler)}
            )

    cells = (
        model.pairs.select("block")
        .mapInArrow(extract_common_pairs, "cell long, mass double")
        .toArrow()
    )
    masses = np.zeros(_COMMON_WORDS**2)
    masses[cells["cell"].to_numpy()] = cells["mass"].to_numpy()
    return masses.reshape(_COMMON_WORDS, _COMMON_WORDS)
