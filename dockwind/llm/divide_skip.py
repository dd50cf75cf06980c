"""T-occurrence search over the posting lists of one block of documents.

Implements DivideSkip (Li, Lu and Lu, ICDE 2008), extended to support weighted lists and an overlap
threshold that increases with the size of the candidate document.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from typing import Protocol

import numpy as np

# Cost of a binary search relative to one merge step, used in the paper's list-splitting formula.
PROBE_COST = 0.01

WeightedList = tuple[list[int], int]


class Document(Protocol):
    """A document's shingle set `size`, its shared posting `lists` and their `weights`."""

    size: int
    lists: np.ndarray
    weights: np.ndarray


class Block:
    """An in-memory inverted index over a block of documents sorted by ascending size."""

    def __init__(self, members: Iterable[Document], threshold_percent: int):
        self.members = sorted(members, key=lambda member: member.size)
        self._percent = threshold_percent
        self._sizes = np.array([member.size for member in self.members], np.int64)
        self._shared = np.array(
            [member.weights.sum() for member in self.members], np.int64
        )
        self._lists = defaultdict(list)
        for doc_index, member in enumerate(self.members):
            for list_id in member.lists.tolist():
                self._lists[list_id].append(doc_index)

    def similar_to(self, query: Document, candidate_mask: np.ndarray) -> Iterator[int]:
        """Yield the indices of candidates whose Jaccard similarity to `query` meets the threshold.

        `candidate_mask` is modified in place. The caller may also clear entries between results.
        """
        posting_lists = [
            (self._lists[list_id], weight)
            for list_id, weight in zip(query.lists.tolist(), query.weights.tolist())
            if list_id in self._lists
        ]
        min_overlap = -(
            -self._percent * (self._sizes + query.size) // (100 + self._percent)
        )
        candidate_mask &= min_overlap <= np.minimum(
            self._shared, sum(weight for _, weight in posting_lists)
        )
        return divide_skip(posting_lists, min_overlap, candidate_mask)


def divide_skip(
    posting_lists: list[WeightedList],
    min_overlap: np.ndarray,
    candidate_mask: np.ndarray,
) -> Iterator[int]:
    """Yield candidate indices `i`, ascending, whose total list weight is at least `min_overlap[i]`.

    `min_overlap` must be positive and non-decreasing. The longest lists, whose combined weight is
    below the threshold, are excluded from the merge. The short lists are heap-merged, skipping
    indices that cannot reach the threshold. Only the remaining candidates are looked up in the
    long lists.
    """
    target = _next_candidate(candidate_mask, 0)
    if target is None or not posting_lists:
        return
    short_lists = sorted(posting_lists, key=lambda entry: len(entry[0]))
    max_long_weight = (min_overlap[target] - 1) / (
        PROBE_COST * math.log2(len(short_lists[-1][0])) + 1
    )
    long_lists, long_weight = [], 0
    while short_lists and long_weight + short_lists[-1][1] <= max_long_weight:
        long_lists.append(short_lists.pop())
        long_weight += long_lists[-1][1]

    heap, popped = [], range(len(short_lists))
    while target is not None:
        for k in popped:
            postings = short_lists[k][0]
            if postings[-1] >= target:
                heappush(heap, (postings[bisect_left(postings, target)], k))
        if not heap:
            return
        min_index = pivot = heap[0][0]
        slack = long_weight - int(min_overlap[min_index])
        popped = []
        while heap and (slack < 0 or heap[0][0] == pivot):
            pivot, k = heappop(heap)
            popped.append(k)
            slack += short_lists[k][1]
        if slack < 0:
            return
        if (
            pivot == min_index
            and candidate_mask[pivot]
            and _meets_overlap_threshold(long_lists, pivot, slack)
        ):
            yield pivot
        target = _next_candidate(candidate_mask, max(pivot, min_index + 1))


def _meets_overlap_threshold(
    long_lists: list[WeightedList], doc_index: int, slack: int
) -> bool:
    """Return whether the lists missing `doc_index` have a total weight of at most `slack`.

    The shortest lists are checked first because they are the most likely to cause an early exit.
    """
    for postings, weight in reversed(long_lists):
        if (
            postings[-1] < doc_index
            or postings[bisect_left(postings, doc_index)] != doc_index
        ):
            slack -= weight
            if slack < 0:
                return False
    return True


def _next_candidate(candidate_mask: np.ndarray, start: int) -> int | None:
    if start == len(candidate_mask):
        return None
    doc_index = start + int(candidate_mask[start:].argmax())
    return doc_index if candidate_mask[doc_index] else None
