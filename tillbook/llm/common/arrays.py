"""NumPy helpers for ragged arrays: many short lists stored in one flat array."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import zstandard

# An odd 64-bit multiplier: the fractional part of the golden ratio.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers. Empty lists sum to zero."""
    prefix_sums = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key with its ascending indices. Expects small, non-negative keys."""
    downcast_keys = keys.astype(np.min_scalar_type(keys.max(initial=0)))
    order = np.argsort(downcast_keys, kind="stable")
    for start, stop in pairwise([*run_starts(downcast_keys[order]), len(order)]):
        yield int(keys[order[start]]), order[start:stop]


def compress_columns(columns: Sequence[np.ndarray]) -> bytes:
    """Compress integer columns with Zstandard, grouping bytes by significance (byte shuffle)."""
    columns = [np.ascontiguousarray(column, "<i8") for column in columns]
    widths = [
        (int(column.view("<u8").max(initial=0)).bit_length() + 7) // 8
        for column in columns
    ]
    stream = zstandard.ZstdCompressor(level=1).compressobj()
    chunks = [
        stream.compress(
            np.array([len(columns), *map(len, columns), *widths], "<i8").data
        )
    ]
    for column, width in zip(columns, widths):
        for byte in range(width):
            chunks.append(stream.compress(column.view(np.uint8)[byte::8].copy().data))
            chunks.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, stream.flush()])


def decompress_columns(block: bytes) -> Iterator[np.ndarray]:
    """Yield the columns from a block produced by :func:`compress_columns`."""
    data = np.frombuffer(
        zstandard.ZstdDecompressor().decompressobj().decompress(block), np.uint8
    )
    offset = 8 + 16 * int(data[:8].view("<i8")[0])
    for length, width in data[8:offset].view("<i8").reshape(2, -1).T.tolist():
        column = np.zeros(length, "<i8")
        for byte in range(width):
            column.view(np.uint8)[byte::8] = data[offset : offset + length]
            offset += length
        yield column
