"""Exact per-document token counts, for sizing a corpus and finding overlong documents."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from tillbook.llm.common.batches import MEBIBYTE, map_text_batches
from tillbook.llm.common.columns import text_or_empty
from tillbook.llm.common.tokenizer import Vocabulary


def count_tokens(
    docs: DataFrame, tokenizer_path: str, batch_bytes: int = 4 * MEBIBYTE
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens``, using the tokenizer file at ``tokenizer_path``.

    An Arrow UDF encodes batches of about ``batch_bytes``, splitting texts only at token boundaries,
    and returns just the lengths to Spark. No shuffle is needed. BOS and EOS tokens are not counted,
    and special-token strings in a text follow the tokenizer library's behaviour.

    Both counts are 0 for null or empty text, and long texts are not truncated. Rows are counted
    independently of their other columns and are not deduplicated. Existing ``n_bytes`` and
    ``n_tokens`` columns are replaced. Empty input gives an empty result.
    """
    vocabulary = Vocabulary.read(tokenizer_path)

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(vocabulary.encoder().lengths(texts), pa.int64())

    return docs.withColumns(
        {
            "n_bytes": octet_length(text_or_empty()).cast("long"),
            "n_tokens": map_text_batches(docs, count_batch_tokens, "long", batch_bytes),
        }
    )
