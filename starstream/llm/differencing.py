"""Multiway number partitioning using the Karmarkar-Karp largest differencing method."""

import heapq
import math
from collections.abc import Sequence
from operator import itemgetter

# A bin's total length and the indices of its items.
Bin = tuple[int, tuple[int, ...]]


def _merge_partitions(left: list[Bin], right: list[Bin], n_bins: int) -> list[Bin]:
    """Merge two partial partitions, pairing the largest bins of one with the smallest of the other.

    A partial partition stores only its non-empty bins, in ascending order of total length, so bins
    paired with an empty bin pass through unchanged.
    """
    n_paired = max(0, len(left) + len(right) - n_bins)
    merged = [
        (left_total + right_total, left_ids + right_ids)
        for (left_total, left_ids), (right_total, right_ids) in zip(
            left, reversed(right[:n_paired])
        )
    ]
    return sorted(merged + left[n_paired:] + right[n_paired:], key=itemgetter(0))


def partition(lengths: Sequence[int], n_bins: int) -> list[Bin]:
    """Partition items into at most ``n_bins`` balanced bins, in ascending order of total length.

    Each item starts as its own partial partition. The two with the greatest difference between
    their largest and smallest bins are merged to offset those differences, until only one remains.
    """
    heap = [
        (-length, index, [(length, (index,))]) for index, length in enumerate(lengths)
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tiebreaker, bins = heapq.heappop(heap)
        merged = _merge_partitions(bins, heap[0][2], n_bins)
        min_total = merged[0][0] if len(merged) == n_bins else 0
        heapq.heapreplace(heap, (min_total - merged[-1][0], tiebreaker, merged))
    return heap[0][2] if heap else []


def pack_bins(
    lengths: Sequence[int], capacity: int, slack: float = 1.0
) -> list[Bin] | None:
    """Pack items into bins, raising the bin count from its lower bound until none is over capacity.

    Return None if this requires more than ``ceil(slack * lower bound)`` extra bins.
    """
    if not all(0 < length <= capacity for length in lengths):
        raise ValueError("every item must have a length from 1 to the capacity")
    min_bins = -(-sum(lengths) // capacity)
    for n_bins in range(min_bins, min_bins + math.ceil(slack * min_bins) + 1):
        bins = partition(lengths, n_bins)
        if all(total <= capacity for total, _ in bins):
            return bins
    return None
