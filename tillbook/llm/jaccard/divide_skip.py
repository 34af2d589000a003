"""T-occurrence search: find the sets that appear in at least T of a query's posting lists.

Implements DivideSkip from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for
Approximate String Searches", 2008. The L longest lists are excluded from the merge. A candidate
must then appear in at least T - L of the short lists, which are merged with a heap (MergeSkip).
Only those candidates are looked up in the long lists, using binary search.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

from tillbook.llm.common.arrays import lengths_to_offsets, parent_indices
from tillbook.llm.jaccard.shingles import Similarity

# The paper's coefficient for the cost of a binary search relative to merging.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Maps each shingle to a sorted posting list of set indices. ``sets`` must be in size order."""

    def __init__(self, sets: Sequence[np.ndarray], similarity: Similarity) -> None:
        self._similarity = similarity
        self._sizes = [len(shingles) for shingles in sets]
        self._bounds = lengths_to_offsets(self._sizes)
        # All posting lists share one sorted array; each entry is encoded as list base + set index.
        self._bases = np.unique(np.concatenate(sets), return_inverse=True)[1] * len(
            sets
        )
        self._entries = np.sort(self._bases + parent_indices(self._bounds))
        self._members = memoryview(self._entries % len(sets))

    def similar_before(self, query: int, mask: bytearray) -> Iterator[tuple[int, int]]:
        """Yield (index, overlap) for each lower-indexed set that is similar to set ``query``.

        Only sets flagged 1 in ``mask`` are considered. The caller may clear flags while iterating.
        """
        size = self._sizes[query]
        first = bisect_left(self._sizes, self._similarity.smallest_partner(size))
        first = mask.find(1, first, query)
        if first < 0 or not size:
            return
        min_count = self._similarity.required_overlap(size, self._sizes[first])
        bases = self._bases[self._bounds[query] : self._bounds[query + 1]]
        starts = np.searchsorted(self._entries, bases + first)
        stops = np.searchsorted(self._entries, bases + mask.rfind(1, first, query) + 1)
        lengths = stops - starts
        longest_first = np.argsort(-lengths)[: np.count_nonzero(lengths)]
        if len(longest_first) < min_count:
            return

        n_long = min(
            min_count - 1, int(min_count / (_PROBE_COST * math.log2(lengths.max()) + 1))
        )
        long_bases = bases[longest_first[:n_long]]
        short_lists = longest_first[n_long:]
        cursors = zip(starts[short_lists].tolist(), stops[short_lists].tolist())
        for candidate, count in self._merge_skip(cursors, min_count - n_long, mask):
            required = self._similarity.required_overlap(size, self._sizes[candidate])
            if count + n_long >= required:
                probes = long_bases + candidate
                # The query's own entry comes later in every list, so probes stay in bounds.
                found = self._entries[np.searchsorted(self._entries, probes)]
                overlap = count + int(np.count_nonzero(found == probes))
                if overlap >= required:
                    yield candidate, overlap

    def _merge_skip(
        self, cursors: Iterator[tuple[int, int]], min_count: int, mask: bytearray
    ) -> Iterator[tuple[int, int]]:
        """Yield (index, count) for each flagged set that occurs in at least ``min_count`` lists."""
        postings = self._members
        heap = [(postings[pos], pos, stop) for pos, stop in cursors]
        heapify(heap)
        while len(heap) >= min_count:
            candidate, popped = heap[0][0], []
            while heap and heap[0][0] == candidate:
                popped.append(heappop(heap))
            if len(popped) >= min_count:
                if mask[candidate]:
                    yield candidate, len(popped)
                target = candidate + 1
            else:
                # Any index below the head of the next list occurs in too few lists to qualify.
                popped += [heappop(heap) for _ in range(min_count - 1 - len(popped))]
                target = heap[0][0]
            target = mask.find(1, target)
            if target < 0:
                return
            for _, pos, stop in popped:
                pos = bisect_left(postings, target, pos, stop)
                if pos < stop:
                    heappush(heap, (postings[pos], pos, stop))


def find_cross_group_links(
    sets: Sequence[np.ndarray],
    groups: np.ndarray,
    similarity: Similarity,
    spanning: bool,
) -> Iterator[tuple[int, int, int]]:
    """Yield both indices and the overlap for each pair of similar ``sets`` in different ``groups``.

    With ``spanning``, each link merges its two groups. This gives the same connected components as
    emitting every link, and a set with thousands of near-duplicates needs only its first match.
    """
    order = np.argsort([len(shingles) for shingles in sets], kind="stable").tolist()
    index = InvertedIndex([sets[i] for i in order], similarity)
    groups = groups[order]
    for query in range(1, len(order)):
        mask = bytearray((groups != groups[query]).tobytes())
        for match, overlap in index.similar_before(query, mask):
            yield order[query], order[match], overlap
            if spanning:
                groups[groups == groups[query]] = groups[match]
                mask[:] = (groups != groups[query]).tobytes()
