"""Round-trip tests for chat formatting. All conversations are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import random_text, table, with_conflicting_columns
from tests.support import rows
from tillbook.llm.chat import (
    CHAT_SPECIAL_TOKENS,
    ChatTemplate,
    format_conversations,
    decode_turns,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SPECIAL_TOKENS = [*CHAT_SPECIAL_TOKENS, "<|endoftext|>"]
FRAGMENTS = [*SPECIAL_TOKENS, *"\\<> \n\0é🥐", "turn>", "/turn>", "assistant"]


@pytest.fixture(scope="module")
def template():
    return ChatTemplate("byte_bpe_50k.json")


def decode_conversations(examples_df, template):
    conversations = {}
    for row in decode_turns(examples_df, template).orderBy("part").collect():
        conversations.setdefault(row.conv_id, []).extend(map(tuple, row.turns))
    return conversations


@settings(deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_escaping_covers_all_special_tokens_and_is_reversible(template, text):
    escaped = template.escape(text)
    assert not any(token in escaped for token in SPECIAL_TOKENS)
    assert template.unescape(escaped) == text


def test_special_tokens_delimit_segments_and_mask_selects_assistant_text(
    spark, template
):
    turns_df = table(
        spark, [(1, 1, "assistant", "Hello there"), (1, 0, "user", "Hi")], TURNS_SCHEMA
    )
    ((_, part, ids, mask, formatted),) = rows(format_conversations(turns_df, template))
    user_ids, prompt_ids, assistant_ids, response_ids = (
        template.decoder().encode(text).ids
        for text in ("user", "Hi", "assistant", "Hello there")
    )
    prefix_ids = [
        50257,
        *user_ids,
        50258,
        *prompt_ids,
        50259,
        50257,
        *assistant_ids,
        50258,
    ]
    assert (part, ids) == (0, [*prefix_ids, *response_ids, 50259])
    assert mask == [False] * len(prefix_ids) + [True] * len(response_ids) + [False]
    assert (
        formatted == "<turn>user<text>Hi</turn><turn>assistant<text>Hello there</turn>"
    )


def test_adversarial_text_round_trips_including_split_conversations(spark, template):
    rng, data, expected = random.Random(0), [], {}
    for conv_id, num_turns in enumerate([100, 1, 2, 7]):
        for turn in range(num_turns):
            role = rng.choice(["user", "assistant", "<text>assistant"])
            text = "".join(rng.choices(FRAGMENTS, k=rng.randrange(8)))
            data.append((conv_id, turn, role, text))
            expected.setdefault(conv_id, []).append(
                (role, text, text * (role == "assistant"))
            )
    rng.shuffle(data)
    examples_df = format_conversations(
        table(spark, data, TURNS_SCHEMA), template, turns_per_part=10
    )
    assert examples_df.count() == 13
    assert decode_conversations(examples_df, template) == expected


def test_duplicate_and_missing_turn_numbers_respect_part_size_limit(spark, template):
    data = [(None, n % 2, "user", random_text(n, 3)) for n in range(60)]
    data += [(1, None, "user", "again")] * 45 + [
        (1, 300, "user", "a"),
        (2, 0, "user", "b"),
    ]
    expected = {}
    for conv_id, _, role, text in sorted(data, key=lambda row: (row[1] or 0, row[3])):
        expected.setdefault(conv_id, []).append((role, text, ""))
    examples_df = format_conversations(
        table(spark, data, TURNS_SCHEMA), template, turns_per_part=10
    )
    assert (
        max(
            text.count(CHAT_SPECIAL_TOKENS[0])
            for (text,) in rows(examples_df, "formatted")
        )
        <= 10
    )
    assert decode_conversations(examples_df, template) == expected


def test_edge_case_rows_follow_documented_ordering(spark, template):
    long_text = random_text(0, 100_000)
    data = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, None, None, "z"),
    ]
    data += [
        (1, 1, "assistant", None),
        (None, 0, "assistant", long_text),
        (None, -1, "user", ""),
    ]
    turns_df = with_conflicting_columns(
        table(spark, data, TURNS_SCHEMA), "part", "turns", "input_ids"
    )
    assert decode_conversations(format_conversations(turns_df, template), template) == {
        1: [
            ("", "z", ""),
            *[("user", text, "") for text in "aab"],
            ("assistant", "", ""),
        ],
        None: [("user", "", ""), ("assistant", long_text, long_text)],
    }
    assert (
        format_conversations(table(spark, [], TURNS_SCHEMA), template).collect() == []
    )


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="give back"):
        ChatTemplate("word_bpe_49k.json")
