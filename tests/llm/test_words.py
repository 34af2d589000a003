"""Test text splitting, hashing and batching against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import split_words
from tillbook.llm.common.batches import balanced_slices
from tillbook.llm.common.words import ALPHANUMERIC, NON_SPACE, Words

TEXTS = st.lists(
    st.none() | st.text("aAbÉé0 \t\n\x00\xa0.-", max_size=30), min_size=1, max_size=6
)


@pytest.mark.parametrize(
    "alphabet, pattern",
    [
        (NON_SPACE, r"[^\x20\x09-\x0D]+"),
        (ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
    ids=["non-space", "alphanumeric"],
)
@settings(deadline=None)
@given(TEXTS)
def test_words_match_regex_and_hash_without_collisions(alphabet, pattern, texts):
    words = Words.of(pa.array(["skipped", *texts])[1:], alphabet)
    expected = [split_words(text, pattern) for text in texts]
    actual = [words.phrase(index, 1).decode() for index in range(len(words.starts))]
    assert words.counts.tolist() == list(map(len, expected))
    assert actual == sum(expected, [])
    assert (
        len(set(zip(actual, words.hashes)))
        == len(set(actual))
        == len(set(words.hashes))
    )


def test_batches_cover_all_rows_with_balanced_byte_sizes():
    texts = pa.array(["x" * 900] * 10 + ["x" * 9] * 900 + [None])
    batches = list(balanced_slices(texts, 5_000))
    assert np.concatenate(
        [np.arange(911)[batch] for batch in batches]
    ).tolist() == list(range(911))
    sizes = [
        sum(len(text or "") + 1 for text in texts[batch].to_pylist())
        for batch in batches
    ]
    assert len(sizes) == 4 and max(sizes) - min(sizes) <= 901
