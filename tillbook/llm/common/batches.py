"""Batch Arrow text arrays by byte size rather than row count to limit task memory."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from tillbook.llm.common.workers import prepare_workers

MEBIBYTE = 1 << 20


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> pa.LargeBinaryArray:
    """Convert texts to a single UTF-8 binary array, replacing nulls with empty values."""
    encoded = pc.fill_null(texts.cast(pa.large_binary()), b"")
    return encoded.combine_chunks() if isinstance(encoded, pa.ChunkedArray) else encoded


def flatten(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes in ``values`` and the offsets delimiting each value."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def balanced_slices(texts: pa.Array, batch_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of similar byte size, each at most one text over ``batch_bytes``."""
    return slices_by_size(
        pc.fill_null(pc.binary_length(texts), 0).to_numpy(), batch_bytes
    )


def slices_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield consecutive slices of similar total size, each at most one row over ``target_size``."""
    if not len(sizes):
        return
    ends = np.cumsum(sizes.astype(np.int64) + 1)
    num_batches = -(-ends[-1] // target_size)
    boundaries = (
        np.searchsorted(ends, np.arange(1, num_batches + 1) * ends[-1] // num_batches)
        + 1
    )
    for start, stop in pairwise([0, *np.unique(boundaries).tolist()]):
        yield slice(start, stop)


def map_text_batches(
    docs: DataFrame,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    batch_bytes: int = MEBIBYTE,
) -> Column:
    """Return a column that applies ``func`` to size-balanced batches of the texts in ``docs``."""
    prepare_workers(docs.sparkSession)

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        batches = balanced_slices(texts, batch_bytes)
        return pa.concat_arrays([func(texts[batch]) for batch in batches])

    return arrow_udf(apply_in_batches, result_type)(col("text").cast("string"))
