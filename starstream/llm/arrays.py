"""Array steps that the operators' tasks share.

Many short sequences are held as one array and its ``offsets``: sequence ``i`` is
``values[offsets[i]:offsets[i + 1]]``. Spans are half-open.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

HASH_BITS = 48
MAX_WINDOW = 1 << (64 - HASH_BITS)

# Odd 64-bit multipliers: the base of the rolling polynomial, and the one that scrambles its value.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each value, the number of its sequence."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_ids_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The number of the sequence that holds each of ``positions``."""
    return np.searchsorted(offsets, positions, side="right") - 1


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of each sequence, zero for an empty one."""
    sums = np.zeros(len(offsets) - 1, dtype)
    filled = np.diff(offsets) > 0
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=dtype)
    return sums


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Marks the first entry and each one where any of ``keys`` differs from the entry before."""
    heads = np.zeros(len(keys[0]), bool)
    heads[:1] = True
    for key in keys:
        heads[1:] |= key[1:] != key[:-1]
    return heads


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """A stable ``argsort`` of non-negative integers, several times faster if they leave room."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.int64, copy=False) << index_bits | np.arange(len(keys))
    packed.sort()
    return packed & ((1 << index_bits) - 1)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of spans, in order; spans that touch become one."""
    order = stable_argsort(starts)
    starts = starts[order]
    reach = np.maximum.accumulate(ends[order])
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > reach[:-1]
    return starts[opens], reach[np.roll(opens, -1)]


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Marks which of ``size`` positions lie in at least one span."""
    edges = np.column_stack(merge_spans(starts, ends)).ravel()
    lengths = np.diff(edges, prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def mask_to_spans(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the maximal runs of marked positions."""
    edges = np.flatnonzero(np.diff(marks, prepend=False, append=False))
    return edges[::2], edges[1::2]


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that each exceed ``limit`` by less than their last item."""
    heads = np.flatnonzero(run_start_mask(lengths_to_offsets(sizes)[:-1] // limit))
    return (slice(start, end) for start, end in pairwise([*heads.tolist(), len(sizes)]))


def rolling_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """The ``HASH_BITS``-bit Karp-Rabin hash of every ``width`` consecutive symbols.

    The polynomial of a longer gram is put together from those of two shorter ones, which rolls it
    over the whole array in a logarithmic number of steps.
    """
    hashes = single = symbols.astype(np.uint64)
    span = 1
    for bit in bin(width)[3:]:
        hashes = (
            hashes[:-span] * np.uint64(pow(_HASH_BASE, span, 2**64)) + hashes[span:]
        )
        span *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_HASH_BASE) + single[span:]
            span += 1
    hashes ^= hashes >> np.uint64(32)
    hashes *= _HASH_MIX_MULTIPLIER
    hashes >>= np.uint64(64 - HASH_BITS)
    return hashes


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """For every ``width`` consecutive hashes, the position of the rightmost smallest.

    The spare low bits count a hash's distance from the window's end, so a plain minimum both breaks
    the tie and tells the position.
    """
    best = hashes << np.uint64(64 - HASH_BITS)
    span = 1
    while span < width:
        step = min(span, width - span)
        best = np.minimum(best[:-step] + np.uint64(step), best[step:])
        span += step
    best &= np.uint64(MAX_WINDOW - 1)
    return np.arange(width - 1, width - 1 + len(best)) - best.view(np.int64)
