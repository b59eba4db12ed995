"""T-occurrence search: find the sets that contain at least T of a query's tokens.

Implements DivideSkip, from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for
Approximate String Searches" (2008). The query's posting lists are split into the L longest and the
rest. A match must occur in at least T - L of the short lists, which are merged with a heap,
skipping sets that can't reach that count. Only the remaining candidates are looked up in the long
lists, by binary search.
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np

# Cost of a binary search relative to a heap operation, from the paper. Determines L.
_SEARCH_WEIGHT = 0.0085

# (set id, number of posting lists that contain the set)
Match = tuple[int, int]


class InvertedIndex:
    """Inverted index over sets, each given as an array of distinct tokens."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self.sizes = np.array([len(tokens) for tokens in sets])
        self._tokens, list_ids = np.unique(np.concatenate(sets), return_inverse=True)
        # All posting lists share one sorted array, encoded as ``list_id * len(sets) + set_id``.
        self._entries = np.sort(
            list_ids * len(sets) + np.repeat(np.arange(len(sets)), self.sizes)
        )
        self._bounds = np.searchsorted(
            self._entries, np.arange(len(self._tokens) + 1) * len(sets)
        )

    def search(
        self, query: np.ndarray, min_count: int, mask: np.ndarray
    ) -> Iterator[Match]:
        """Yield ``(set_id, count)`` for sets in ``mask`` with at least ``min_count`` query tokens.

        Results are ordered by set id. The caller may clear entries of ``mask`` between results.
        """
        positions = np.searchsorted(self._tokens, query).clip(max=len(self._tokens) - 1)
        list_ids = positions[self._tokens[positions] == query]
        if len(list_ids) < min_count:
            return
        lengths = self._bounds[list_ids + 1] - self._bounds[list_ids]
        list_ids = list_ids[np.argsort(-lengths, kind="stable")]
        n_long = min(
            int(min_count / (_SEARCH_WEIGHT * math.log2(lengths.max()) + 1)),
            min_count - 1,
        )
        long_bases = np.sort(list_ids[:n_long]) * len(self.sizes)
        for set_id, count in self._merge_skip(
            list_ids[n_long:], min_count - n_long, mask
        ):
            targets = long_bases + set_id
            probed = self._entries.take(
                np.searchsorted(self._entries, targets), mode="clip"
            )
            count += np.count_nonzero(probed == targets)
            if count >= min_count:
                yield set_id, count

    def _merge_skip(
        self, list_ids: np.ndarray, min_count: int, mask: np.ndarray
    ) -> Iterator[Match]:
        entries = memoryview(self._entries)
        starts = self._bounds[list_ids]
        ends = self._bounds[list_ids + 1]
        bases = list_ids * len(self.sizes)
        cursors = (self._entries[starts] - bases, starts, ends, bases)
        heap = list(zip(*(column.tolist() for column in cursors)))
        heapq.heapify(heap)
        while len(heap) >= min_count:
            set_id, popped = heap[0][0], []
            while heap and heap[0][0] == set_id:
                popped.append(heapq.heappop(heap))
            if len(popped) >= min_count:
                if mask[set_id]:
                    yield set_id, len(popped)
                target = set_id + 1
            else:
                # Set ids below the ``min_count``-th smallest list head occur in too few lists.
                popped += [
                    heapq.heappop(heap) for _ in range(min_count - 1 - len(popped))
                ]
                target = heap[0][0]
            if not mask[target:].any():
                return
            target += int(mask[target:].argmax())
            for _, pos, end, base in popped:
                pos = bisect_left(entries, base + target, pos, end)
                if pos < end:
                    heapq.heappush(heap, (entries[pos] - base, pos, end, base))
