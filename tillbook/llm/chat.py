"""Format conversations as token IDs with a loss mask, assembled at the token level.

Each turn is ``<turn>`` role ``<text>`` text ``</turn>``. Roles and texts are tokenized separately,
and the three special tokens are inserted as reserved IDs above the vocabulary, so content cannot
inject a special token and no token spans a mask boundary. Special token strings in the content are
also escaped, which keeps the conversation unambiguous when it is serialized as text.
"""

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type
from tokenizers import Tokenizer

from tillbook.llm.common.arrays import lengths_to_offsets
from tillbook.llm.common.batches import MEBIBYTE, slices_by_size
from tillbook.llm.common.columns import text_or_empty
from tillbook.llm.common.tokenizer import Vocabulary
from tillbook.llm.common.workers import prepare_workers
from tillbook.sources.scratch import materialize, release

CHAT_SPECIAL_TOKENS = ("<turn>", "<text>", "</turn>")

_EXAMPLE_TYPE = pa.struct(
    [
        ("input_ids", pa.list_(pa.int32())),
        ("loss_mask", pa.list_(pa.bool_())),
        ("formatted", pa.string()),
    ]
)
_TURNS_TYPE = pa.list_(
    pa.struct([(name, pa.string()) for name in ("role", "text", "loss_text")])
)
_ROUND_TRIP_PROBE = " Two  Words\t\n\r é é \U0001f950"


class ChatTemplate:
    """Special token IDs and escaping rules for a lossless ``.json`` tokenizer."""

    def __init__(self, tokenizer_path: str, trained_role: str = "assistant") -> None:
        self.vocabulary = Vocabulary.read(tokenizer_path)
        self.trained_role = trained_role
        if self.vocabulary.suffix != ".json":
            raise ValueError("chat formatting needs a .json tokenizer")
        decoder = self.decoder()
        probe = decoder.encode(_ROUND_TRIP_PROBE, add_special_tokens=False)
        if decoder.decode(probe.ids) != _ROUND_TRIP_PROBE:
            raise ValueError(
                f"{tokenizer_path} does not give back the text that it encoded"
            )
        self.mark_ids = (
            np.arange(len(CHAT_SPECIAL_TOKENS), dtype=np.int32)
            + decoder.get_vocab_size()
        )
        added_tokens = (
            token.content for token in decoder.get_added_tokens_decoder().values()
        )
        special_tokens = (
            text for text in (*CHAT_SPECIAL_TOKENS, *added_tokens) if len(text) > 1
        )
        patterns = (
            f"{re.escape(text[0])}(?={re.escape(text[1:])})" for text in special_tokens
        )
        self._needs_escape = re.compile("|".join([r"\\", *patterns]))

    def decoder(self) -> Tokenizer:
        return Tokenizer.from_buffer(self.vocabulary.content)

    def escape(self, content: str) -> str:
        """Double each backslash and insert one after the first character of each special token."""
        return self._needs_escape.sub(r"\g<0>\\", content)

    @staticmethod
    def unescape(content: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", content)

    def assemble(self, conversations: pa.ListArray) -> pa.Array:
        """Build the token IDs, loss mask and formatted text for each list of turns."""
        turns = conversations.flatten()
        roles = turns.field("role").to_pylist()
        texts = turns.field("text").to_pylist()
        segments = [
            self.escape(content) for turn in zip(roles, texts) for content in turn
        ]
        ids, offsets = self.vocabulary.encoder().ids(
            pa.array(segments, pa.large_string())
        )

        # Insert each turn's special tokens before the role, before the text and after the text.
        positions = np.stack([offsets[:-1:2], offsets[1::2], offsets[2::2]], axis=1)
        ids = np.insert(ids, positions.ravel(), np.tile(self.mark_ids, len(roles)))
        positions += np.arange(positions.size).reshape(positions.shape)
        trained_positions = positions[
            np.array([role == self.trained_role for role in roles], bool)
        ]
        mask_deltas = np.zeros(len(ids), np.int8)
        mask_deltas[trained_positions[:, 1] + 1] += 1
        mask_deltas[trained_positions[:, 2]] -= 1

        turn_offsets = lengths_to_offsets(conversations.value_lengths().to_numpy())
        example_offsets = pa.array(
            np.append(positions[:, 0], len(ids))[turn_offsets], pa.int32()
        )
        formatted = [
            f"{CHAT_SPECIAL_TOKENS[0]}{role}{CHAT_SPECIAL_TOKENS[1]}{text}{CHAT_SPECIAL_TOKENS[2]}"
            for role, text in zip(segments[::2], segments[1::2])
        ]
        columns = [
            pa.ListArray.from_arrays(example_offsets, ids),
            pa.ListArray.from_arrays(
                example_offsets, np.cumsum(mask_deltas, dtype=np.int8) > 0
            ),
            pa.array(
                [
                    "".join(formatted[start:stop])
                    for start, stop in pairwise(turn_offsets)
                ]
            ),
        ]
        return pa.StructArray.from_arrays(columns, fields=list(_EXAMPLE_TYPE))

    def take_apart(
        self, ids: np.ndarray, loss_mask: np.ndarray, decoder: Tokenizer
    ) -> list[tuple]:
        """Decode each turn in ``ids`` into its role, text and the text selected by the mask."""

        def decode(token_ids: np.ndarray) -> str:
            return self.unescape(
                decoder.decode(token_ids.tolist(), skip_special_tokens=False)
            )

        positions = np.flatnonzero(ids >= self.mark_ids[0]).reshape(
            -1, len(CHAT_SPECIAL_TOKENS)
        )
        return [
            (
                decode(ids[start + 1 : separator]),
                decode(ids[separator + 1 : end]),
                decode(ids[start : end + 1][loss_mask[start : end + 1]]),
            )
            for start, separator, end in positions.tolist()
        ]


def format_conversations(
    turns: DataFrame, template: ChatTemplate, turns_per_part: int = 256
) -> DataFrame:
    """Assemble rows with ``conv_id``, ``turn``, ``role`` and ``text`` into training examples.

    Returns ``conv_id``, ``part``, ``input_ids``, ``loss_mask`` and the equivalent ``formatted``
    text. The mask is true exactly for the text tokens of the template's trained role. Each
    conversation produces one row (part 0) unless its turn numbers reach ``turns_per_part``. In that
    case it is split into parts that separate tasks assemble and that concatenate to the full
    conversation. No part exceeds ``turns_per_part`` turns: a conversation is renumbered if
    duplicate turn numbers would break that limit. Part numbers ascend but may have gaps.

    Null roles and texts are treated as empty, and long texts are not truncated. Turns are sorted by
    number (nulls first), then by role and text; duplicate rows are kept. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored, and empty input gives empty output.
    """
    prepare_workers(turns.sparkSession)

    @arrow_udf(from_arrow_type(_EXAMPLE_TYPE))
    def assemble(conversations: pa.Array, sizes: pa.Array) -> pa.Array:
        batches = slices_by_size(sizes.to_numpy(), 4 * MEBIBYTE)
        return pa.concat_arrays(
            [template.assemble(conversations[batch]) for batch in batches]
        )

    part = greatest(floor(col("turn") / turns_per_part), lit(0)).alias("part")
    text_cols = (text_or_empty(name).alias(name) for name in ("role", "text"))
    return (
        _renumber_oversized_conversations(
            turns.select("conv_id", "turn", *text_cols), part, turns_per_part
        )
        .select("conv_id", part, struct("turn", "role", "text").alias("turn"))
        .groupBy("conv_id", "part")
        .agg(
            sort_array(collect_list("turn")).alias("turns"),
            F.sum(octet_length("turn.text")).alias("size"),
        )
        .select("conv_id", "part", assemble("turns", "size").alias("assembled"))
        .select("conv_id", "part", "assembled.*")
    )


def decode_turns(examples: DataFrame, template: ChatTemplate) -> DataFrame:
    """Add ``turns``, decoded only from ``input_ids`` and ``loss_mask``, to audit the training data.

    Each turn has ``role``, ``text`` and ``loss_text`` (the text the mask selects), all unescaped.
    """
    prepare_workers(examples.sparkSession)

    @arrow_udf(from_arrow_type(_TURNS_TYPE))
    def decode_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        decoder = template.decoder()
        for batch in batches:
            rows = (
                [scalar.values.to_numpy(False) for scalar in row] for row in zip(*batch)
            )
            yield pa.array(
                [template.take_apart(ids, mask, decoder) for ids, mask in rows],
                _TURNS_TYPE,
            )

    return examples.withColumn("turns", decode_batches("input_ids", "loss_mask"))


def split_conversations(
    turns: DataFrame, ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split turns into (matched, unmatched) by a null-safe join to the single-column ``ids``."""
    listed_ids = ids.toDF("listed_id")
    condition = col("conv_id").eqNullSafe(col("listed_id"))
    return turns.join(listed_ids, condition, "left_semi"), turns.join(
        listed_ids, condition, "left_anti"
    )


def _renumber_oversized_conversations(
    turns: DataFrame, part: Column, turns_per_part: int
) -> DataFrame:
    """Assign unique, order-preserving turn numbers in conversations that have an oversized part.

    The sort is range-partitioned across tasks. The result is materialized so that task retries
    cannot change the numbers.
    """
    part_sizes = turns.groupBy("conv_id", part).count()
    oversized_ids = (
        part_sizes.where(col("count") > turns_per_part).select("conv_id").distinct()
    )
    oversized_ids = materialize(oversized_ids, "crowded-conversations")
    if oversized_ids.isEmpty():
        release(oversized_ids)
        return turns
    turns_to_renumber, other_turns = split_conversations(turns, oversized_ids)
    sorted_turns = turns_to_renumber.orderBy("conv_id", "turn", "role", "text")
    renumbered_turns = sorted_turns.withColumn("turn", monotonically_increasing_id())
    return other_turns.unionByName(materialize(renumbered_turns, "renumbered-turns"))
