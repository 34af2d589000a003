"""Test chunk deduplication against a Python reference that uses the same line hashes as Spark."""

import random
from itertools import accumulate
from unittest.mock import patch

import pytest
import xxhash
from pyspark.sql.functions import lit, transform

from tests.llm.support import random_text, table, with_conflicting_columns, split_words
from tests.support import assert_same_rows, rows
from tillbook.llm import line_chunks
from tillbook.llm.line_chunks import remove_repeated_chunks, repeated_chunks
from tillbook.llm.queries import deduplicated_lines, read_corpus_table


def random_lines(seed, count):
    return [random_text(seed * 100_000 + i, 4) for i in range(count)]


def expected_chunks(text, window, radius):
    lines = text.split("\n")
    hashes = [xxhash.xxh64_intdigest(line.encode(), 42) for line in lines]
    rolling_hashes = []
    for i in range(len(lines)):
        value = 0
        for lag in range(min(window, i + 1)):
            value ^= (hashes[i - lag] << lag | hashes[i - lag] >> 64 - lag) % 2**64
        rolling_hashes.append(value - (value >> 63 << 64))
    boundaries = [
        i
        for i in range(2, len(lines) - 1)
        if rolling_hashes[i - 1]
        < min(
            rolling_hashes[max(i - 1 - radius, 0) : i - 1]
            + rolling_hashes[i : i + radius]
        )
    ]
    return [
        lines[start:stop]
        for start, stop in zip([0, *boundaries], [*boundaries, len(lines)])
    ]


def expected_passages(lines, words):
    """Return inclusive bounds of the shortest runs over ``words`` words from and to each line."""
    word_counts = [len(split_words(line)) for line in lines]
    spans = set()
    for start in filter(word_counts.__getitem__, range(len(lines))):
        for indices in (range(start, len(lines)), range(start, -1, -1)):
            totals = zip(indices, accumulate(word_counts[i] for i in indices))
            if (
                end := next((i for i, total in totals if total > words), None)
            ) is not None:
                spans.add((min(start, end), max(start, end)))
    return sorted(spans)


def brute_force(data, window=2, radius=1, words=50):
    seen_chunks = set()
    seen_passages = set()
    results = []
    for doc_id, text in sorted(data):
        lines, in_duplicate_chunk, removed_chunks = text.split("\n"), [], 0
        for chunk in map(tuple, expected_chunks(text, window, radius)):
            is_duplicate = bool(
                len(chunk) > 1 and "".join(chunk).strip() and chunk in seen_chunks
            )
            in_duplicate_chunk += [is_duplicate] * len(chunk)
            removed_chunks += is_duplicate
            seen_chunks.add(chunk)
        removed_indices = {
            i for i, is_duplicate in enumerate(in_duplicate_chunk) if is_duplicate
        }
        for first, last in expected_passages(lines, words):
            if not all(in_duplicate_chunk[first : last + 1]):
                if (passage := tuple(lines[first : last + 1])) in seen_passages:
                    removed_indices.update(range(first, last + 1))
                seen_passages.add(passage)
        remaining_lines = [
            line for i, line in enumerate(lines) if i not in removed_indices
        ]
        results.append(
            (doc_id, "\n".join(remaining_lines), removed_chunks, len(removed_indices))
        )
    return results


def test_sample_matches_brute_force(spark, sample):
    expected = brute_force(
        rows(read_corpus_table(spark, sample, "documents"), "doc_id", "text")
    )
    assert any(removed_chunks for _, _, removed_chunks, _ in expected)
    assert_same_rows(rows(deduplicated_lines(spark, sample)), expected)


@pytest.mark.parametrize("settings", [(1, 1, 50), (3, 2, 50), (2, 1, 6)])
def test_texts_with_few_distinct_lines_match_brute_force(spark, settings):
    rng = random.Random(settings[0])
    choices = ["a", "b", "é\r", "", " ", "c d\te"]
    data = [
        (n, "\n".join(rng.choices(choices, k=rng.randint(1, 30)))) for n in range(80)
    ]
    result = remove_repeated_chunks(table(spark, data), *settings)
    assert_same_rows(rows(result), brute_force(data, *settings))


def test_removes_only_duplicate_passage_at_any_offset(spark):
    passage = random_lines(0, 60)
    data = [
        (n, "\n".join(random_lines(n, n) + passage + random_lines(n + 50, 5)))
        for n in range(1, 12)
    ]
    docs = table(spark, data)
    for doc_id, text, _, removed_lines in rows(remove_repeated_chunks(docs)):
        assert removed_lines == (0 if doc_id == 1 else 60)
        assert {*random_lines(doc_id, doc_id), *random_lines(doc_id + 50, 5)} <= set(
            text.split("\n")
        )
    assert all(
        first_doc_id < doc_id
        for doc_id, first_doc_id in rows(
            repeated_chunks(docs), "doc_id", "first_doc_id"
        )
    )


def test_removes_entire_passage_regardless_of_line_wrapping(spark):
    data, expected = [], []
    for layout_index, widths in enumerate(
        [(26, 25), (17, 17, 17), (1, 60, 1), (30, 0, 0, 21), (2,) * 26]
    ):
        passage = [
            random_text(1_000 * layout_index + i, width)
            for i, width in enumerate(widths)
        ]
        for copy_index in range(6):
            doc_id = 10 * layout_index + copy_index + 1
            prefix = random_lines(doc_id, copy_index)
            suffix = random_lines(doc_id + 100, 5 - copy_index)
            data.append((doc_id, "\n".join(prefix + passage + suffix)))
            expected.append(
                (doc_id, "\n".join(prefix + suffix)) if copy_index else data[-1]
            )
    result = remove_repeated_chunks(table(spark, data))
    assert_same_rows(rows(result, "doc_id", "text"), expected)


def test_single_line_over_fifty_words_counts_as_passage(spark):
    line_at_limit = random_text(0, 50)
    line_over_limit = random_text(1, 51)
    data = [
        (
            n,
            f"{random_text(n, 5)}\n{line_over_limit}\n{random_text(n, 6)}\n{line_at_limit}",
        )
        for n in (2, 3)
    ]
    docs = table(spark, data)
    deduplicated_row = (
        3,
        f"{random_text(3, 5)}\n{random_text(3, 6)}\n{line_at_limit}",
        0,
        1,
    )
    assert sorted(rows(remove_repeated_chunks(docs))) == [
        (*data[0], 0, 0),
        deduplicated_row,
    ]
    assert repeated_chunks(docs, passage_words=None).isEmpty()


def test_hash_collisions_do_not_remove_distinct_chunks(spark):
    original_chunks = line_chunks._chunks

    def build_colliding_chunks(*args):
        return transform(
            original_chunks(*args), lambda chunk: chunk.withField("hash", lit(0))
        )

    with patch.object(line_chunks, "_chunks", build_colliding_chunks):
        result = remove_repeated_chunks(
            table(spark, [(1, "a\nb"), (2, "a\nB"), (3, "a\nB")])
        )
    assert sorted(rows(result, "doc_id", "text")) == [(1, "a\nb"), (2, "a\nB"), (3, "")]


def test_edge_case_rows_produce_documented_results(spark):
    long_text = "\n".join(random_lines(1, 30_000))
    unchanged = [
        (1, None),
        (2, ""),
        (3, "one line"),
        (4, "one line"),
        (5, "a\nb"),
        (5, "a\nb"),
    ]
    unchanged += [(5, "c\nd"), (6, "\n\n"), (7, "\n\n"), (8, long_text)]
    docs = table(spark, [*unchanged, (None, "a\nb"), (9, long_text)])
    docs = with_conflicting_columns(
        docs, "removed_lines", "removed_chunks", "line", "hash"
    )
    result = remove_repeated_chunks(docs)
    assert result.columns == docs.columns
    expected = [(*row, 0, "mine") for row in unchanged]
    expected += [(None, "", 2, "mine"), (9, "", 30_000, "mine")]
    assert_same_rows(rows(result, "doc_id", "text", "removed_lines", "spans"), expected)
    assert remove_repeated_chunks(table(spark, [])).collect() == []
