"""Tokenize documents into pieces and assemble packed pieces into sequences."""

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, flatten, sort_array, struct

from tillbook.llm.common.arrays import lengths_to_offsets, parent_indices
from tillbook.llm.common.batches import MEBIBYTE, balanced_slices
from tillbook.llm.common.tokenizer import Vocabulary
from tillbook.llm.common.workers import prepare_workers

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 2_048,
    eos_id: int = 0,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split it only if it exceeds ``capacity`` tokens.

    Each piece has ``doc_id``, a 0-based ``piece`` index, its ``start`` offset in the document, its
    ``length``, ``ids_crc32`` (a checksum of its ids as little-endian 32-bit integers), and
    optionally the ``ids``. All but the last piece of a document have exactly ``capacity`` tokens.

    A null or empty text yields one piece containing only ``eos_id``. Rows are split independently,
    so ``doc_id`` may be null and duplicate rows yield duplicate pieces. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    prepare_workers(docs.sparkSession)
    vocabulary = Vocabulary.read(tokenizer)

    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, doc_offsets = vocabulary.encoder().ids(batch["text"])
        ids = np.insert(ids, doc_offsets[1:], eos_id).astype("<i4", copy=False)
        doc_offsets = doc_offsets + np.arange(len(doc_offsets))
        piece_bounds = lengths_to_offsets(-(-np.diff(doc_offsets) // capacity))
        doc_idx = parent_indices(piece_bounds)
        piece_idx = np.arange(len(doc_idx)) - piece_bounds[doc_idx]
        token_offsets = np.append(doc_offsets[doc_idx] + piece_idx * capacity, len(ids))
        columns = {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": np.diff(token_offsets),
            "ids_crc32": [
                zlib.crc32(ids[start:stop])
                for start, stop in pairwise(token_offsets.tolist())
            ],
        }
        if with_ids:
            columns["ids"] = pa.ListArray.from_arrays(
                token_offsets.astype(np.int32), ids
            )
        return pa.record_batch(columns)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in balanced_slices(batch["text"], 4 * MEBIBYTE):
                yield tokenize_batch(batch[row_slice])

    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    return texts.mapInArrow(
        tokenize_partition,
        f"{_PIECE_SCHEMA}, ids array<int>" if with_ids else _PIECE_SCHEMA,
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, with the ``doc_ids`` and ``offsets`` of its pieces.

    ``packed`` must include the ``ids`` column. Group size is bounded by the sequence capacity.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            flatten("pieces.ids").alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
