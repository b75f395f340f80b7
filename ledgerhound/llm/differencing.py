"""Balanced multiway partitioning and bin packing of items into windows (Karmarkar and Karp, 1982)."""

import heapq
from collections.abc import Sequence
from math import ceil
from operator import itemgetter

Subset = tuple[int, list[int]]
"""A subset's total weight and the indices of its items."""

_weight = itemgetter(0)


def balanced_partition(weights: Sequence[int], num_windows: int) -> list[Subset]:
    """Split the items into at most ``num_windows`` subsets using the largest differencing method.

    Each item starts as its own partial partition. The two partitions with the largest spread
    are merged repeatedly until one remains, pairing the heaviest subset of one with the lightest
    of the other so that their imbalances cancel. Empty subsets are implicit. Ties are broken by
    the lowest item index.
    """
    partitions = [
        (-weight, index, [(weight, [index])]) for index, weight in enumerate(weights)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        priority, tiebreaker, merged = heapq.heappop(partitions)
        _, _, other = heapq.heappop(partitions)
        num_empty = num_windows - len(merged)
        if len(other) < num_empty:
            # Each subset is paired with an empty one and some stay empty, so the spread is unchanged.
            merged += other
        else:
            merged.sort(key=_weight)
            other.sort(key=_weight, reverse=True)
            for i, (weight, items) in enumerate(other[num_empty:]):
                merged[i] = (merged[i][0] + weight, merged[i][1] + items)
            merged += other[:num_empty]
            merged.sort(key=_weight)
            priority = merged[0][0] - merged[-1][0]
        heapq.heappush(partitions, (priority, tiebreaker, merged))
    return partitions[0][2] if partitions else []


def pack_into_windows(weights: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into as few windows as differencing allows and return each window's item indices.

    The window count starts at its lower bound. While any window exceeds ``capacity``, the count
    is increased by the number of windows needed to hold the total overflow.
    """
    if max(weights, default=0) > capacity:
        raise ValueError(f"An item weighs more than the capacity of {capacity}")
    num_windows = max(
        ceil(sum(weights) / capacity), sum(2 * weight > capacity for weight in weights)
    )
    while True:
        subsets = balanced_partition(weights, num_windows)
        overflow = sum(max(weight - capacity, 0) for weight, _ in subsets)
        if not overflow:
            return sorted(sorted(items) for _, items in subsets)
        num_windows += ceil(overflow / capacity)
