"""The T-occurrence search that a task runs on one cell of the similarity join.

See Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String Searches"
(2008).
"""

from __future__ import annotations

import math
from bisect import bisect_left
from heapq import heapify, heappop, heappush

import numpy as np

from pageworth.llm.batches import counts_to_offsets

# The paper's coefficient for the number of long lists.
_MU = 0.0085
# The merge advances by this many set ids at a time, so that counting can be vectorized in NumPy.
_STRIDE = 256


class InvertedIndex:
    """Maps each element to a posting list: the sorted ids of the sets that contain it."""

    def __init__(self, elements: np.ndarray, sizes: np.ndarray) -> None:
        """Index the sets concatenated in `elements`, whose lengths are given by `sizes`."""
        self._sets = len(sizes)
        self._offsets = counts_to_offsets(sizes)
        self._lists = np.unique(elements, return_inverse=True)[1] * self._sets
        # Store all posting lists in one sorted array. Each entry is its list's base plus a set id.
        self._entries = np.sort(self._lists + np.repeat(np.arange(self._sets), sizes))
        self._members = self._entries % self._sets

    def search(self, query_id: int, min_overlap: np.ndarray) -> np.ndarray:
        """Find sets `i < len(min_overlap)` that overlap set `query_id` by at least `min_overlap[i]`.

        Uses DivideSkip: merge the query's short posting lists to find candidates with enough
        occurrences, then probe the long lists for only those candidates by binary search.
        """
        list_bases = self._lists[self._offsets[query_id] : self._offsets[query_id + 1]]
        starts, ends = np.searchsorted(
            self._entries, [list_bases, list_bases + len(min_overlap)]
        )
        lengths = ends - starts
        by_length = np.argsort(-lengths)[: np.count_nonzero(lengths)]
        threshold = int(min_overlap.min())
        if len(by_length) < threshold:
            return np.empty(0, np.int64)

        n_long = min(
            threshold - 1, int(threshold / (_MU * math.log2(lengths.max()) + 1))
        )
        long_lists = by_length[:n_long]
        short_lists = by_length[n_long:]
        overlap = self._merge_skip(
            starts[short_lists], ends[short_lists], threshold - n_long
        )[: len(min_overlap)]
        candidates = np.flatnonzero(overlap + n_long >= min_overlap)
        probes = list_bases[long_lists, None] + candidates
        hits = self._entries[np.searchsorted(self._entries, probes)] == probes
        return candidates[
            overlap[candidates] + hits.sum(axis=0) >= min_overlap[candidates]
        ]

    def _merge_skip(
        self, starts: np.ndarray, ends: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Count each set's occurrences in these posting lists. Counts below `threshold` may be 0."""
        set_ids = memoryview(self._members)
        counts = np.zeros(self._sets, np.int64)
        heap = list(zip(self._members[starts].tolist(), starts.tolist(), ends.tolist()))
        heapify(heap)
        while len(heap) >= threshold:
            cursors = [heappop(heap) for _ in range(threshold)]
            # Skip sets with a lower id, since they occur in too few lists.
            min_id = cursors[-1][0]
            while heap and heap[0][0] < min_id + _STRIDE:
                cursors.append(heappop(heap))
            slices = []
            for _, position, end in cursors:
                stop = bisect_left(set_ids, min_id + _STRIDE, position, end)
                slices.append(
                    set_ids[bisect_left(set_ids, min_id, position, stop) : stop]
                )
                if stop < end:
                    heappush(heap, (set_ids[stop], stop, end))
            counts += np.bincount(
                np.frombuffer(b"".join(slices), np.int64), minlength=self._sets
            )
        return counts
