"""Compute shingle sets, and signatures such that any two similar sets share at least one."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillbook.llm.common.arrays import MULTIPLIER, mix64, run_starts, segment_sums
from tillbook.llm.common.words import Words, window_hashes


@dataclass(frozen=True)
class Similarity:
    """A Jaccard similarity threshold of ``percent`` over sets of ``width``-word shingles.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text shorter than ``width`` words
    forms a single shingle. Shingles are compared by their 64-bit hashes.
    """

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 1 <= self.percent <= 100:
            raise ValueError("width must be positive, and percent from 1 to 100")

    def sets(self, texts: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct shingle hashes of each text."""
        words = Words.of(texts)
        shingles = window_hashes(words.hashes, self.width)
        for start, stop in pairwise(words.bounds.tolist()):
            if stop - start < self.width:
                yield window_hashes(words.hashes[start:stop], max(stop - start, 1))
            else:
                sorted_shingles = np.sort(shingles[start : stop - self.width + 1])
                yield sorted_shingles[run_starts(sorted_shingles)]

    def smallest_partner(self, size: int) -> int:
        """Return the minimum size of a set that can be similar to one of ``size`` shingles."""
        return -(-size * self.percent // 100)

    def required_overlap(self, size: int, other_size: int) -> int:
        """Return the minimum overlap for two sets of these sizes to be similar."""
        return -(-(size + other_size) * self.percent // (100 + self.percent))

    def signatures(self, shingles: np.ndarray) -> np.ndarray:
        """Return signature hashes. Similar sets always share at least one; other sets rarely do.

        The hash space is split into equal buckets. Similar sets differ in at most ``slack``
        shingles, and so in at most that many buckets. The largest bucket on which they agree is
        therefore among the ``slack + 1`` largest of each. The larger set of a pair determines the
        bucket count, so a set emits signatures for its own count and any a larger match could use.
        """
        size = len(shingles)
        if not size:
            return shingles
        signatures = []
        for bits in range(
            self._part_bits(size), self._part_bits(size * 100 // self.percent) + 1
        ):
            buckets = np.arange(1 << bits, dtype=np.uint64)
            bounds = np.append(
                np.searchsorted(shingles, buckets << np.uint64(64 - bits)), size
            )
            largest_buckets = np.argsort(-np.diff(bounds), kind="stable")[
                : self._slack(size) + 1
            ]
            salts = (buckets + np.uint64(1 << bits)) * MULTIPLIER
            signatures.append((segment_sums(shingles, bounds) + salts)[largest_buckets])
        return mix64(np.concatenate(signatures))

    def _slack(self, size: int) -> int:
        return size * (100 - self.percent) // self.percent

    def _part_bits(self, size: int) -> int:
        """Return log2 of the bucket count, with 25% headroom so the sparsest get no signature."""
        return ((self._slack(size) + 1) * 5 // 4).bit_length()
