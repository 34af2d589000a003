"""Sharding of bigrams, and co-location of word statistics with each shard.

A bounded number of *frequent* words is broadcast and encoded by rank. All *rare* words stay in a
DataFrame and are encoded by hash. Bigrams are sharded by their rarer word, which avoids skew by
spreading a very common context over all shards. Each shard is cogrouped with the rare words it
needs. Bigrams are shuffled as compressed blocks, a fifth of the size of one row per bigram.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log2

from tillbook.llm.common.arrays import (
    MULTIPLIER,
    group_indices,
    mix64,
    compress_columns,
    run_starts,
    segment_sums,
    decompress_columns,
)
from tillbook.llm.common.batches import MEBIBYTE, balanced_slices
from tillbook.llm.common.words import Words

# This bit is set in every word hash, so hashes sort above all ranks. On its own it is the
# end-of-text token, which also serves as the context of a text's first word.
END_TOKEN = 1 << 62
_BATCH_BYTES = 4 * MEBIBYTE
# Histogram buckets per doubling of the word count, used to find the frequent-word threshold.
_CLASSES_PER_DOUBLING = 16


def token_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield size-bounded batches, each with its flattened tokens and per-row token counts."""
    for input_batch in batches:
        for batch_slice in balanced_slices(input_batch["text"], _BATCH_BYTES):
            batch = input_batch[batch_slice]
            tokens = []
            counts = []
            for text_slice in balanced_slices(batch["text"], MEBIBYTE // 4):
                words = Words.of(batch["text"][text_slice])
                hashes = (words.hashes >> np.uint64(2)).view(np.int64) | END_TOKEN
                tokens.append(np.insert(hashes, words.bounds[1:], END_TOKEN))
                counts.append(words.counts + 1)
            yield batch, np.concatenate(tokens), np.concatenate(counts)


@dataclass(frozen=True)
class Pairs:
    """Encoded bigrams, with caller-defined integer columns in ``values``."""

    context: np.ndarray
    word: np.ndarray
    values: Sequence[np.ndarray]

    def __getitem__(self, index: np.ndarray | slice) -> "Pairs":
        values = [column[index] for column in self.values]
        return Pairs(self.context[index], self.word[index], values)

    @property
    def rarer(self) -> np.ndarray:
        """The code of each bigram's rarer word, or of its context if both words are rare."""
        return np.where(
            self.context >= END_TOKEN, self.context, np.maximum(self.context, self.word)
        )

    @property
    def keys(self) -> np.ndarray:
        """A 64-bit hash of each bigram."""
        return mix64(self.context.view(np.uint64) + MULTIPLIER) + self.word.view(
            np.uint64
        )

    @property
    def rare_words(self) -> np.ndarray:
        codes = np.concatenate([self.context, self.word])
        return pd.unique(codes[codes >= END_TOKEN])

    def summed(self) -> "Pairs":
        """Group by bigram and sum the values. The result is ordered by bigram hash."""
        keys = self.keys
        order = np.argsort(keys)
        starts = run_starts(keys[order])
        first_indices = order[starts]
        totals = [
            segment_sums(column[order], np.append(starts, len(order)))
            for column in self.values
        ]
        return Pairs(self.context[first_indices], self.word[first_indices], totals)

    def to_rows(self, shard_ids: np.ndarray) -> pa.RecordBatch:
        """Serialise to one ``block`` per ``shard``, preserving bigram order within each block."""
        rows = [
            {"shard": shard, "block": self[idx].to_block()}
            for shard, idx in group_indices(shard_ids)
        ]
        return pa.RecordBatch.from_pylist(rows)

    def to_block(self) -> bytes:
        """Compress to bytes, storing the few wide hashes separately from the many small ranks."""
        codes = np.concatenate([self.context, self.word])
        rare_indices = np.flatnonzero(codes >= END_TOKEN)
        hashes, codes[rare_indices] = codes[rare_indices], -1
        return compress_columns([codes + 1, hashes, *self.values])

    @classmethod
    def from_block(cls, block: bytes) -> "Pairs":
        codes, hashes, *values = decompress_columns(block)
        codes -= 1
        codes[np.flatnonzero(codes < 0)] = hashes
        return cls(*codes.reshape(2, len(codes) // 2), values)

    @classmethod
    def from_blocks(cls, blocks: Iterable[bytes]) -> "Pairs":
        """Deserialise and concatenate one or more ``blocks``."""
        parts = [
            (part.context, part.word, *part.values)
            for part in map(cls.from_block, blocks)
        ]
        context, word, *values = map(np.concatenate, zip(*parts, strict=True))
        return cls(context, word, values)


class WordStatsLookup:
    """Task-local lookup of statistics by word code. Unknown words map to a row of zeros."""

    def __init__(
        self, frequent: np.ndarray, rare_words: np.ndarray, rare_stats: np.ndarray
    ) -> None:
        self.rows = np.concatenate(
            [frequent, np.zeros((1, rare_stats.shape[1])), rare_stats]
        )
        self._rare = pd.Index(rare_words)
        self._first_rare = len(frequent) + 1

    def of(self, codes: np.ndarray) -> np.ndarray:
        row_indices = codes.copy()
        rare_indices = np.flatnonzero(codes >= END_TOKEN)
        row_indices[rare_indices] = self._first_rare + self._rare.get_indexer(
            codes[rare_indices]
        )
        return self.rows.take(row_indices, axis=0)


@dataclass(frozen=True)
class Sharding:
    """The number of ``shards`` and the ``frequent`` words, seen at least ``min_count`` times."""

    shards: int
    min_count: int
    frequent: Broadcast

    @classmethod
    def of(cls, words: DataFrame, n_shards: int, max_frequent: int) -> "Sharding":
        """Broadcast up to ``max_frequent`` top ``words`` (columns ``word`` and ``count``)."""
        count_bucket = floor(log2("count") * _CLASSES_PER_DOUBLING)
        histogram = (
            words.groupBy(count_bucket).agg(F.min("count"), count("*")).collect()
        )
        min_count, cumulative_size = END_TOKEN, 0
        for _, bucket_min, bucket_size in sorted(histogram, reverse=True):
            cumulative_size += bucket_size
            if cumulative_size <= max_frequent:
                min_count = bucket_min
        frequent = pd.Index(
            _rank_frequent_words(words, min_count, [])["word"].to_numpy()
        )
        return cls(
            n_shards, min_count, words.sparkSession.sparkContext.broadcast(frequent)
        )

    def pairs(self, tokens: np.ndarray, *values: np.ndarray) -> Pairs:
        """Encode complete texts as bigrams. A text's first word has the end token as context."""
        ranks = self.frequent.value.get_indexer(tokens)
        codes = np.where(ranks < 0, tokens, ranks)
        return Pairs(np.roll(codes, 1), codes, values)

    def hashes(self, codes: np.ndarray) -> np.ndarray:
        hashes = codes.copy()
        hashes[codes < END_TOKEN] = self.frequent.value.to_numpy()[
            codes[codes < END_TOKEN]
        ]
        return hashes


class ShardedWordStats:
    """Distributes numeric ``columns`` of the ``words`` DataFrame to per-shard tasks."""

    def __init__(
        self, sharding: Sharding, words: DataFrame, columns: list[str]
    ) -> None:
        frequent = _to_matrix(
            _rank_frequent_words(words, sharding.min_count, columns), columns
        )
        self._frequent = words.sparkSession.sparkContext.broadcast(frequent)
        self._rare = words.where(col("count") < sharding.min_count).select(
            "word", *columns
        )
        self._columns = columns
        self._shards = sharding.shards

    def apply(
        self,
        func: Callable[[pa.Table, WordStatsLookup], pa.Table],
        blocks: DataFrame,
        schema: str,
        required_words: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to the ``blocks`` of each ``shard`` and a lookup of its word statistics.

        The lookup covers all frequent words and each rare ``word`` that ``required_words`` lists
        for the shard. If that is omitted, it covers the rare words that hash to the shard.
        """
        frequent, columns = self._frequent, self._columns

        def process_shard(shard_blocks: pa.Table, rare: pa.Table) -> pa.Table:
            # Arrow's pool retains memory freed by earlier steps; release it so NumPy can use it.
            pa.default_memory_pool().release_unused()
            lookup = WordStatsLookup(
                frequent.value, rare["word"].to_numpy(), _to_matrix(rare, columns)
            )
            return func(shard_blocks, lookup)

        if required_words is None:
            rare_df = self._rare.withColumn("home", col("word") % self._shards)
        else:
            rare_df = self._rare.join(
                required_words.withColumnRenamed("shard", "home"), "word"
            )
        return (
            blocks.groupBy("shard")
            .cogroup(rare_df.groupBy("home"))
            .applyInArrow(process_shard, schema)
        )


def _to_matrix(table: pa.Table, columns: list[str]) -> np.ndarray:
    return np.stack([table[name].to_numpy() for name in columns], axis=1, dtype=float)


def _rank_frequent_words(
    words: DataFrame, min_count: int, columns: list[str]
) -> pa.Table:
    frequent = words.where(col("count") >= min_count)
    frequent = frequent.select(*dict.fromkeys(["word", "count", *columns])).toArrow()
    return frequent.sort_by([("count", "descending"), ("word", "ascending")])
