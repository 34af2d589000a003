"""Synthetic text generation and helpers for the text operator tests."""

import os
import random
import re
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterable
from functools import cache

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.support import rows
from tillbook.llm.queries import PACKING_TOKENIZER

DOCUMENTS_SCHEMA = "doc_id long, text string"
PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]


def table(
    spark: SparkSession, data: Iterable[tuple], schema_ddl: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in data]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the columns in ``names``, plus others likely to cause name collisions or quoting bugs."""
    extra_columns = dict.fromkeys(
        [*names, "row", "count", "document", "spans", "odd.name"]
    )
    return df.select("*", *(lit("mine").alias(name) for name in extra_columns))


def random_text(seed: int, num_words: int, vocab_size: int = 5_000) -> str:
    """Generate random words. Texts with different seeds rarely share a word sequence."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def query_duckdb(data_dir: str, query: str) -> list[tuple]:
    connection = duckdb.connect()
    connection.create_function(
        "crc32", lambda text: zlib.crc32(text.encode()), [str], int
    )
    for name in ("documents", "benchmark", "conversations"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.sql(query).fetchall()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@cache
def whole_text_encoder(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def expected_pieces(data, capacity):
    for doc_id, text in data:
        ids = [*whole_text_encoder(PACKING_TOKENIZER)(text or ""), 0]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            piece_ids = ids[start : start + capacity]
            yield doc_id, piece, start, len(piece_ids), zlib.crc32(
                struct.pack(f"<{len(piece_ids)}I", *piece_ids)
            )


def validate_sequence_lengths(packed_df, capacity):
    """Assert that sequences are contiguous and within capacity, and return their token counts."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        rows(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())
