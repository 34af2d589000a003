"""Detect and remove benchmark contamination in training documents.

Texts are compared word by word, with A-Z lower-cased and ASCII punctuation ignored. A *window* is
a word n-gram from a benchmark item. The window hashes are broadcast, every n-gram in the corpus is
looked up against them, and each match is verified against the window's actual words to rule out
hash collisions. The corpus is never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import Literal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    get,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tillbook.llm.common.batches import MEBIBYTE, balanced_slices
from tillbook.llm.common.columns import bind, inclusive_range
from tillbook.llm.common.words import ALPHANUMERIC, Words, window_hashes
from tillbook.llm.common.workers import prepare_workers
from tillbook.sources.scratch import replace

_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_MATCH_RESULT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("item_ids", pa.list_(pa.string())),
        ("spans", pa.list_(_SPAN)),
    ]
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    broadcast_bytes: int = 4 * MEBIBYTE,
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark`` (``item_id``, ``text``).

    Each window has ``window`` words; a shorter item forms a single window. A word is *matched* if
    any occurrence of a window covers it. These columns are added, overwriting any of the same name:

    - ``n_words`` and ``n_hit``: the total and matched word counts.
    - ``item_ids``: the ids of items with a matching window, as sorted strings.
    - ``spans``: the matched spans, each with ``start`` and exclusive ``end`` in UTF-8 bytes.
    - ``contaminated``: true if at least one word and at least ``min_percent`` of all words match.

    About ``broadcast_bytes`` of benchmark text is broadcast at a time, using roughly 40 times that
    much memory per worker. A larger benchmark is split into chunks, with one pass per chunk.

    Null and empty texts in either table have no words. An item with a null id still matches but is
    omitted from ``item_ids``, and a duplicate item is listed once. Each row is evaluated in full
    and independently, so null and duplicate ids are allowed. An empty benchmark matches nothing.
    """
    scanned = _scan(docs, benchmark, window, broadcast_bytes)
    row = col("row")
    for name in _MATCH_RESULT_TYPE.names:
        row = row.withField(name, col("found")[name])
    row = row.withField("contaminated", _is_contaminated(min_percent))
    return scanned.select(row.alias("row")).select("row.*")


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: Literal["documents", "spans"] = "documents",
    window: int = 13,
    min_percent: int = 5,
    broadcast_bytes: int = 4 * MEBIBYTE,
) -> DataFrame:
    """Drop contaminated ``documents``, or keep all rows and remove the matched ``spans``.

    The columns are unchanged. See :func:`find_contamination` for the matching rules.
    """
    if remove not in ("documents", "spans"):
        raise ValueError("remove must be 'documents' or 'spans'")
    scanned = _scan(docs, benchmark, window, broadcast_bytes)
    if remove == "documents":
        return scanned.where(~_is_contaminated(min_percent)).select("row.*")
    spans = col("found.spans")

    def remove_spans(text: Column) -> Column:
        def extract_gap(index: Column) -> Column:
            start = coalesce(get(spans, index - 1)["end"], lit(0))
            end = coalesce(get(spans, index)["start"], F.length(text))
            return text.substr(start + 1, end - start).cast("string")

        return array_join(transform(inclusive_range(0, size(spans)), extract_gap), "")

    text = col("row.text")
    cleaned = when(size(spans) > 0, bind(text.cast("binary"), remove_spans)).otherwise(
        text
    )
    return scanned.select(col("row").withField("text", cleaned).alias("row")).select(
        "row.*"
    )


class _WindowIndex:
    """Lookup index of benchmark windows: hashes by window length, and item ids by phrase."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = Words.of(items["text"], ALPHANUMERIC)
        hashes = defaultdict(list)
        self._items = defaultdict(list)
        for item_id, (first, stop) in zip(
            items["item_id"].to_pylist(), pairwise(words.bounds)
        ):
            if length := int(min(window, stop - first)):
                hashes[length].append(window_hashes(words.hashes[first:stop], length))
                for start in range(first, stop - length + 1):
                    self._items[words.phrase(start, length)].append(item_id)
        self._hashes = {
            length: pd.Index(np.concatenate(arrays)).unique()
            for length, arrays in hashes.items()
        }

    def findings(self, texts: pa.Array, previous: pa.Array) -> pa.Array:
        """Match each text against the index and merge in its ``previous`` matches."""
        words = Words.of(texts, ALPHANUMERIC)
        spans = defaultdict(list)
        matched_ids = defaultdict(set)
        for row, result in enumerate(previous.to_pylist()):
            if result and result["spans"]:
                spans[row] += [(span["start"], span["end"]) for span in result["spans"]]
                matched_ids[row].update(result["item_ids"])
        for row, first, length in self._hash_hits(words):
            if item_ids := self._items.get(words.phrase(first, length)):
                offset = words.text_starts[row]
                last = first + length - 1
                spans[row].append(
                    (words.starts[first] - offset, words.ends[last] - offset)
                )
                matched_ids[row].update(item_ids)

        results = [(count, 0, [], []) for count in words.counts.tolist()]
        for row, row_spans in spans.items():
            merged = _merge_spans(row_spans)
            word_bounds = np.searchsorted(
                words.starts, np.array(merged) + words.text_starts[row]
            )
            n_hit = int(np.diff(word_bounds).sum())
            results[row] = (
                results[row][0],
                n_hit,
                sorted(matched_ids[row] - {None}),
                merged,
            )
        return pa.array(results, _MATCH_RESULT_TYPE)

    def _hash_hits(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Yield (row index, first word index, length) for each n-gram with an indexed hash."""
        for length, index in self._hashes.items():
            starts = np.flatnonzero(
                index.get_indexer(window_hashes(words.hashes, length)) >= 0
            )
            rows = np.searchsorted(words.bounds, starts, side="right") - 1
            in_bounds = starts + length <= words.bounds[rows + 1]
            for row, first in zip(rows[in_bounds].tolist(), starts[in_bounds].tolist()):
                yield row, first, length


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start < merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _scan(
    docs: DataFrame, benchmark: DataFrame, window: int, broadcast_bytes: int
) -> DataFrame:
    """Return each document as a ``row`` struct, with its benchmark matches in ``found``."""
    if window < 1:
        raise ValueError("window must be positive")
    prepare_workers(docs.sparkSession)
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    items = items.distinct()
    chunks = math.ceil(
        (items.agg(F.sum(octet_length("text"))).first()[0] or 1) / broadcast_bytes
    )
    null_result = lit(None).cast(from_arrow_type(_MATCH_RESULT_TYPE))
    scanned = pass_input = docs.select(
        struct("*").alias("row"), null_result.alias("found")
    )
    for chunk in range(chunks):
        if chunk:
            pass_input = replace(pass_input, scanned, "scanned")
        chunk_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(chunks)) == chunk
        )
        scanned = _match_windows(
            pass_input, _WindowIndex(chunk_items.toArrow(), window)
        )
    return scanned


def _match_windows(df: DataFrame, index: _WindowIndex) -> DataFrame:
    broadcast = df.sparkSession.sparkContext.broadcast(index)

    @arrow_udf(from_arrow_type(_MATCH_RESULT_TYPE))
    def match_batch(texts: pa.Array, previous: pa.Array) -> pa.Array:
        slices = balanced_slices(texts, MEBIBYTE)
        return pa.concat_arrays(
            [broadcast.value.findings(texts[s], previous[s]) for s in slices]
        )

    return df.withColumn("found", match_batch(col("row.text").cast("string"), "found"))


def _is_contaminated(min_percent: int) -> Column:
    n_hit = col("found.n_hit")
    return (n_hit > 0) & (100 * n_hit >= min_percent * col("found.n_words"))
