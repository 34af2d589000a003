"""Test token counts and IDs against the reference tokenizer libraries run on unsplit texts."""

import json
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    physical_plan,
    random_text,
    table,
    whole_text_encoder,
    with_conflicting_columns,
)
from tests.support import rows
from tillbook.llm.common.tokenizer import Encoder, Vocabulary
from tillbook.llm.queries import read_corpus_table, token_counts
from tillbook.llm.token_counts import count_tokens

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
FRAGMENTS = [
    *"   \n\r\t\x00\x85\xa0 　▁́aAΣİßé1.'中🥐",
    *["the", " The", " Größe", " ÉTÉ,", "'s", "<s>", "</s>", "<unk>", "<|endoftext|>"],
]


@cache
def segment_encoder(name):
    return Encoder(Vocabulary.read(name))


@pytest.mark.parametrize(
    "name", [SENTENCEPIECE_MODEL, "word_bpe_49k.json", "byte_bpe_50k.json"]
)
@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), max_size=5)
)
def test_splitting_at_safe_boundaries_preserves_token_ids(name, texts):
    encoder = segment_encoder(name)
    expected = list(map(whole_text_encoder(name), texts))
    assert encoder.cuts_texts
    ids, offsets = encoder.ids(pa.array(texts, pa.string()))
    assert [
        ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == expected
    assert encoder.lengths(pa.array(texts, pa.string())).tolist() == list(
        map(len, expected)
    )


def test_splitting_is_disabled_when_tokens_can_span_spaces():
    config = {
        **json.loads(Vocabulary.read("byte_bpe_50k.json").content),
        "pre_tokenizer": None,
    }
    assert not Encoder(Vocabulary(".json", json.dumps(config).encode())).cuts_texts


def test_sample_token_counts_match_reference_tokenizer(spark, sample):
    expected = []
    for doc_id, text in rows(
        read_corpus_table(spark, sample, "documents"), "doc_id", "text"
    ):
        count = len(whole_text_encoder(SENTENCEPIECE_MODEL)(text))
        expected.append((doc_id, len(text.encode()), count, count > 4_096))
    result = token_counts(spark, sample)
    assert "Exchange" not in physical_plan(result)
    assert sorted(rows(result)) == sorted(expected)


def test_counts_tokens_for_each_edge_case_row(spark):
    records = [
        (1, None),
        (2, ""),
        (None, "é a"),
        (None, "é a"),
        (3, random_text(0, 200_000)),
    ]
    records.append((4, "x" * 50_000))
    docs = with_conflicting_columns(table(spark, records), "n_tokens", "n_bytes")
    counts_df = count_tokens(docs, SENTENCEPIECE_MODEL, batch_bytes=100)
    assert counts_df.columns == docs.columns
    assert rows(counts_df, "doc_id", "n_bytes", "n_tokens", "row") == [
        (
            doc_id,
            len((text or "").encode()),
            len(whole_text_encoder(SENTENCEPIECE_MODEL)(text or "")),
            "mine",
        )
        for doc_id, text in records
    ]
    assert count_tokens(table(spark, []), SENTENCEPIECE_MODEL).collect() == []
