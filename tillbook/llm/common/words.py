"""Vectorized word splitting and hashing for batches of texts.

An *alphabet* maps each byte to a character class, with 0 for separators. A word is a maximal run of
bytes of the same class. Only A-Z are lowercased, and every non-ASCII character counts as a letter.
"""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tillbook.llm.common.arrays import (
    MULTIPLIER,
    lengths_to_offsets,
    mix64,
    parent_indices,
)
from tillbook.llm.common.batches import as_bytes, flatten

NON_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
# Like ALPHANUMERIC, but a run of punctuation also counts as a word.
WITH_PUNCTUATION = bytes(map(sum, zip(NON_SPACE, ALPHANUMERIC)))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``. The words of text ``t`` start at index ``bounds[t]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array | pa.ChunkedArray, alphabet: bytes = NON_SPACE
    ) -> "Words":
        raw, offsets = flatten(as_bytes(texts))
        data = raw.tobytes().lower()
        char_classes = np.frombuffer(data.translate(alphabet), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = char_classes[1:] != char_classes[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        runs = np.flatnonzero(char_classes[boundaries[:-1]] != 0)
        starts = boundaries[runs]
        return cls(
            data,
            starts,
            boundaries[runs + 1],
            np.searchsorted(starts, offsets),
            offsets,
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed by mixing and summing its eight-byte blocks."""
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        block_offsets = lengths_to_offsets((self.ends - self.starts + 7) >> 3)
        word_idx = parent_indices(block_offsets)
        pos = (self.starts - 8 * block_offsets[:-1])[word_idx] + np.arange(
            0, 8 * len(word_idx), 8
        )
        remaining = self.ends[word_idx] - pos
        blocks = uint64_view[pos] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return np.add.reduceat(
            mix64(blocks + remaining.view(np.uint64) * MULTIPLIER), block_offsets[:-1]
        )

    def phrase(self, start_index: int, length: int) -> bytes:
        """Return ``length`` words starting at word ``start_index``, joined by single spaces."""
        word_slice = slice(start_index, start_index + length)
        spans = zip(self.starts[word_slice].tolist(), self.ends[word_slice].tolist())
        return b" ".join([self.data[start:end] for start, end in spans])


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each n-gram of ``window_size`` words, indexed by the position of its first word."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    windows = hashes[:num_windows].copy()
    for shift in range(1, window_size):
        windows *= MULTIPLIER
        windows += hashes[shift : shift + num_windows]
    return mix64(windows)
