"""Deduplicate repeated line spans, such as licences, menus and footers, across a corpus.

Each text is split into multi-line *chunks* by content-defined chunking: a rolling hash is computed
over the line hashes, and a chunk ends at each local minimum. A boundary depends only on nearby
lines, so repeated content is split the same way wherever it appears. Only hashes are shuffled to
find candidate duplicates, which are then compared byte for byte.

Chunking can miss the first and last lines of repeated content, which share chunks with the
surrounding text, and short repeats that contain no complete chunk. A second pass therefore checks
each uncovered line using *passages*: the shortest spans that start or end at that line and exceed
a word-count threshold.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    exists,
    get,
    inline,
    inline_outer,
    least,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillbook.llm.common.batches import as_bytes, flatten, map_text_batches
from tillbook.llm.common.columns import bind, inclusive_range
from tillbook.sources.scratch import materialize, release, replace

_RUNS_TYPE = "array<struct<first: int, last: int>>"


def repeated_chunks(
    docs: DataFrame, window: int = 2, radius: int = 1, passage_words: int | None = 50
) -> DataFrame:
    """Return each duplicate line span with the position of its first occurrence.

    The result has ``doc_id``, ``text_hash``, ``kind``, ``line`` (1-based), ``n_lines``,
    ``first_doc_id`` and ``first_line``. There are two kinds of spans:

    - A ``chunk`` has at least two lines, and ``2 * radius + 1`` on average. The rolling hash at its
      end covers ``window`` lines and is lower than ``radius`` neighbours on each side.
    - A ``passage`` has just enough lines to exceed ``passage_words`` words, and is not fully
      covered by duplicate chunks. Passages overlap, so a span of whole lines with that many words,
      if new in one text, is matched in full in every later one. ``None`` disables passages.

    The first occurrence is chosen by lowest id (nulls last), then by position in the text. Texts
    that share an id are distinguished by ``text_hash``. Rows with the same id and text count as one
    document, not as duplicates of each other. Null and empty texts have no chunks. Single short
    lines and whitespace-only spans never count as duplicates.
    """
    if not 1 <= window <= 64 or radius < 1 or (passage_words or 0) < 0:
        raise ValueError(
            "window must be from 1 to 64, radius positive, passage_words not negative"
        )
    texts = docs.select(_document_key().alias("document"), "text")
    outlines = materialize(
        _build_outlines(texts, window, radius, passage_words), "outlines"
    )
    hash_matches = [
        _find_duplicate_spans(outlines.select("document", inline("chunks")), "hash")
    ]
    if passage_words is not None:
        hash_matches.append(
            _find_duplicate_spans(
                _find_uncovered_passages(
                    outlines, hash_matches[0].filter(_is_later_occurrence())
                ),
                "hash",
            )
        )

    def with_content(lines: Column) -> Column:
        return transform(
            "spans", lambda span: span.withField("content", _span_text(lines, span))
        )

    candidates = texts.join(
        _spans_by_document(reduce(DataFrame.unionByName, hash_matches)), "document"
    )
    candidates = candidates.select(
        "document", inline(bind(_split_lines(), with_content))
    )
    candidates = replace(outlines, candidates, "suspects")
    exact_matches = _find_duplicate_spans(candidates, "kind", "content")
    release(candidates, *hash_matches)
    duplicates = exact_matches.filter(_is_later_occurrence()).select(
        "document.*",
        "kind",
        "line",
        "n_lines",
        col("first.document.doc_id").alias("first_doc_id"),
        col("first.line").alias("first_line"),
    )
    return replace(exact_matches, duplicates, "repeated-chunks")


def remove_repeated_chunks(
    docs: DataFrame, window: int = 2, radius: int = 1, passage_words: int | None = 50
) -> DataFrame:
    """Remove the spans found by :func:`repeated_chunks` from ``text`` and add removal counts.

    ``removed_chunks`` counts chunks; ``removed_lines`` counts lines from both chunks and passages.

    All rows and other columns are preserved. Null texts and texts without duplicates are unchanged,
    and a fully duplicated text becomes empty. Long texts are never truncated. Existing columns with
    either name are overwritten. Empty input produces an empty result.
    """
    duplicates = repeated_chunks(docs, window, radius, passage_words)
    duplicates = _spans_by_document(
        duplicates.withColumn("document", struct("doc_id", "text_hash"))
    )
    spans = coalesce("spans", array())
    text = col("row.text")
    removed_lines = _line_numbers(spans)
    chunks = F.filter(spans, lambda span: span["kind"] == "chunk")
    deduped_text = bind(
        _split_lines("row.text"), lambda lines: _remove_lines(lines, removed_lines)
    )
    row = (
        col("row")
        .withField("text", when(size(spans) == 0, text).otherwise(deduped_text))
        .withField("removed_chunks", size(chunks).cast("long"))
        .withField("removed_lines", size(removed_lines).cast("long"))
    )
    rows = docs.select(struct("*").alias("row"), _document_key().alias("document"))
    return (
        rows.join(duplicates, "document", "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def _document_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def _split_lines(text_col: str = "text") -> Column:
    return split(col(text_col).cast("string"), "\n")


def _slice_span(line_values: Column, span: Column) -> Column:
    return F.slice(line_values, span["line"], span["n_lines"])


def _span_text(lines: Column, span: Column) -> Column:
    return array_join(_slice_span(lines, span), "\n")


def _make_span(kind: str, first: Column, last: Column) -> Column:
    n_lines = last - first + 1
    return struct(
        lit(kind).alias("kind"), first.alias("line"), n_lines.alias("n_lines")
    )


def _line_numbers(spans: Column) -> Column:
    """Return the distinct line numbers covered by ``spans``."""
    ranges = transform(
        spans, lambda span: sequence(span["line"], span["line"] + span["n_lines"] - 1)
    )
    return array_distinct(F.flatten(ranges))


def _position_key() -> Column:
    return struct(col("document.doc_id").isNull().alias("unnamed"), "document", "line")


def _is_later_occurrence() -> Column:
    return _position_key() != col("first")


def _find_duplicate_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Return all spans with non-unique ``keys``, each with the ``first`` position in its group."""
    groups = spans.groupBy(*keys).agg(
        F.min(_position_key()).alias("first"), count("*").alias("count")
    )
    # Both sides of the join are freshly shuffled, so Spark can split partitions skewed by hot keys.
    first_positions = materialize(groups.filter("count > 1").drop("count"), "firsts")
    joined = spans.join(first_positions, list(keys)).select(
        "document", "kind", "line", "n_lines", "first"
    )
    return replace(first_positions, joined, "recurring")


def _find_uncovered_passages(outlines: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return passages with a line outside ``chunks``, so full copies are compared only by chunk."""
    covered_lines = _line_numbers(coalesce("spans", array()))

    def flag_lines(lines: Column, is_uncovered: bool) -> Column:
        return transform(lines, lambda line: array(line, lit(int(is_uncovered))))

    def filter_passages(uncovered_mask: Column) -> Column:
        return F.filter(
            "passages",
            lambda span: array_contains(_slice_span(uncovered_mask, span), 1),
        )

    uncovered_lines = array_except(inclusive_range(1, col("size")), covered_lines)
    line_flags = sort_array(
        concat(flag_lines(uncovered_lines, True), flag_lines(covered_lines, False))
    )
    passages = bind(transform(line_flags, lambda pair: pair[1]), filter_passages)
    joined = outlines.join(_spans_by_document(chunks), "document", "left")
    return joined.select("document", inline(passages))


def _spans_by_document(chunks: DataFrame) -> DataFrame:
    spans = sort_array(collect_set(struct("kind", "line", "n_lines")))
    # The spans are small, so use them as the build side of a hash join to avoid sorting the texts.
    return chunks.groupBy("document").agg(spans.alias("spans")).hint("shuffle_hash")


def _build_outlines(
    texts: DataFrame, window: int, radius: int, passage_words: int | None
) -> DataFrame:
    """Return the line count (``size``) and hashed chunk and passage spans of each ``document``."""
    if passage_words is not None:
        runs = map_text_batches(
            texts, partial(_shortest_runs, words=passage_words), _RUNS_TYPE
        )
        texts = texts.withColumn("runs", runs)

    def build_outline(lines: Column) -> Column:
        def from_hashes(hashes: Column) -> Column:
            def make_passage(run: Column) -> Column:
                return _with_hash(
                    _make_span("passage", run["first"], run["last"]), hashes
                )

            fields = {
                "size": size(lines),
                "chunks": _chunks(lines, hashes, window, radius),
            }
            if passage_words is not None:
                fields["passages"] = transform("runs", make_passage)
            return struct(*(value.alias(name) for name, value in fields.items()))

        return bind(transform(lines, lambda line: xxhash64(line)), from_hashes)

    return texts.select(
        "document", inline_outer(transform(array(_split_lines()), build_outline))
    )


def _with_hash(span: Column, hashes: Column) -> Column:
    return span.withField("hash", xxhash64(_slice_span(hashes, span)))


def _chunks(lines: Column, hashes: Column, window: int, radius: int) -> Column:
    """Return the span and ``hash`` of each non-blank, multi-line chunk."""

    def to_spans(boundaries: Column) -> Column:
        end_indices = inclusive_range(1, size(boundaries) - 1)
        return transform(
            end_indices,
            lambda i: _make_span("chunk", boundaries[i - 1] + 1, boundaries[i]),
        )

    def is_eligible(span: Column) -> Column:
        return (span["n_lines"] > 1) & exists(
            _slice_span(lines, span), lambda line: line.rlike(r"\S")
        )

    cut_points = bind(
        _rolling_hashes(hashes, window), lambda values: _local_minima(values, radius)
    )
    spans = bind(concat(array(lit(0)), cut_points, array(size(lines))), to_spans)
    return transform(
        F.filter(spans, is_eligible), lambda span: _with_hash(span, hashes)
    )


def _shortest_runs(texts: pa.Array, words: int) -> pa.Array:
    """Return each text's shortest spans of over ``words`` words starting or ending at each line.

    Each span has 1-based ``first`` and ``last`` lines and never starts or ends on a blank line.
    """
    data, offsets = flatten(as_bytes(texts))
    data = np.insert(data, offsets[1:], ord("\n"))
    line_ends = np.flatnonzero(data == ord("\n"))
    text_bounds = np.searchsorted(line_ends, offsets + np.arange(len(offsets)))
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    word_ends = np.flatnonzero(is_space[1:] & ~is_space[:-1])
    words_before = np.append(0, np.searchsorted(word_ends, line_ends))

    nonblank = np.flatnonzero(np.diff(words_before))
    last_lines = (
        np.searchsorted(words_before, words_before[nonblank] + words, side="right") - 1
    )
    first_lines = np.searchsorted(words_before, words_before[nonblank + 1] - words) - 1
    span_keys = np.append(nonblank, first_lines) * len(words_before) + np.append(
        last_lines, nonblank
    )
    endpoints = np.stack(np.divmod(np.unique(span_keys), len(words_before)))
    text_idx, end_text_idx = np.searchsorted(text_bounds, endpoints, side="right") - 1
    endpoints, text_idx = (
        endpoints[:, text_idx == end_text_idx],
        text_idx[text_idx == end_text_idx],
    )
    columns = [
        pa.array(lines - text_bounds[text_idx] + 1, pa.int32()) for lines in endpoints
    ]
    list_offsets = pa.array(
        np.searchsorted(text_idx, np.arange(len(text_bounds))), pa.int32()
    )
    return pa.ListArray.from_arrays(
        list_offsets, pa.StructArray.from_arrays(columns, ["first", "last"])
    )


def _rolling_hashes(hashes: Column, window: int) -> Column:
    """Compute the cyclic polynomial hash (Buzhash) of the ``window`` lines ending at each line."""

    def hash_window(line_hash: Column, index: Column) -> Column:
        def rotate_lagged_hash(lag: int) -> Column:
            lagged_hash = coalesce(get(hashes, index - lag), lit(0))
            return shiftleft(lagged_hash, lag).bitwiseOR(
                shiftrightunsigned(lagged_hash, 64 - lag)
            )

        return reduce(
            lambda acc, lag: acc.bitwiseXOR(rotate_lagged_hash(lag)),
            range(1, window),
            line_hash,
        )

    return transform(hashes, hash_window)


def _local_minima(rolling_hashes: Column, radius: int) -> Column:
    """Return the 1-based lines that end a chunk, never leaving a single line at either end."""

    def is_local_minimum(line: Column) -> Column:
        offsets = (offset for offset in range(-radius, radius + 1) if offset)
        return rolling_hashes[line - 1] < least(
            *(get(rolling_hashes, line - 1 + offset) for offset in offsets)
        )

    return F.filter(inclusive_range(2, size(rolling_hashes) - 2), is_local_minimum)


def _remove_lines(lines: Column, line_numbers: Column) -> Column:
    """Drop the 1-based ``line_numbers`` and join the remaining lines into a string."""
    remaining = array_except(inclusive_range(1, size(lines)), line_numbers)
    return array_join(transform(remaining, lambda line: lines[line - 1]), "\n")
