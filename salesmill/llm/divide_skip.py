"""T-occurrence search with DivideSkip (Li, Lu and Lu, 2008): find records in at least T sorted posting lists.

Lists are weighted because shingles with identical posting lists share a single list.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence

WeightedList = tuple[Sequence[int], int]

# The paper's coefficient for the cost of a probe relative to a merge step.
PROBE_COST = 0.0085


def divide_skip(
    posting_lists: Sequence[WeightedList], threshold: int, first: int = 0
) -> Iterator[tuple[int, int]]:
    """Yield ``(record_id, weight)`` for each ID >= ``first`` whose total list weight is at least ``threshold``.

    The longest lists are excluded from the merge while their combined weight stays below the threshold.
    The rest are merged to generate candidates, which are then looked up in the long lists by binary search.
    """
    short_lists = sorted(posting_lists, key=lambda weighted_list: len(weighted_list[0]))
    if not short_lists:
        return
    max_long_weight = min(
        threshold / (PROBE_COST * math.log2(len(short_lists[-1][0]) + 1) + 1),
        threshold - 1,
    )
    long_lists, long_weight = [], 0
    while short_lists and long_weight + short_lists[-1][1] <= max_long_weight:
        long_lists.append(short_lists.pop())
        long_weight += long_lists[-1][1]

    for record_id, short_weight in merge_skip(
        short_lists, threshold - long_weight, first
    ):
        upper_bound = short_weight + long_weight
        for record_ids, weight in reversed(long_lists):
            position = bisect_left(record_ids, record_id)
            if position == len(record_ids) or record_ids[position] != record_id:
                upper_bound -= weight
                if upper_bound < threshold:
                    break
        else:
            yield record_id, upper_bound


def merge_skip(
    posting_lists: Sequence[WeightedList], threshold: int, first: int = 0
) -> Iterator[tuple[int, int]]:
    """Run the T-occurrence search as a heap-based merge, skipping records that cannot reach the threshold."""
    heap: list[tuple[int, int]] = []
    lists_to_advance = list(range(len(posting_lists)))
    target_id = first
    while True:
        for list_idx in lists_to_advance:
            record_ids = posting_lists[list_idx][0]
            if (position := bisect_left(record_ids, target_id)) < len(record_ids):
                heapq.heappush(heap, (record_ids[position], list_idx))
        if not heap:
            return

        record_id = heap[0][0]
        lists_to_advance = []
        weight = 0
        while heap and (
            heap[0][0] == record_id or weight + posting_lists[heap[0][1]][1] < threshold
        ):
            lists_to_advance.append(heapq.heappop(heap)[1])
            weight += posting_lists[lists_to_advance[-1]][1]
        if weight >= threshold:
            yield record_id, weight
            target_id = record_id + 1
        elif heap:
            # Skip to the top of the heap: the popped lists are below the threshold, and no other has a smaller ID.
            target_id = heap[0][0]
        else:
            return
