"""Build suffix arrays and find maximal repeats for a batch of strings within one task.

The strings are sequences of non-negative integers, stored as ``symbols`` and ``offsets``. Suffixes
never cross string boundaries.
"""

from typing import NamedTuple

import numpy as np

from starstream.llm.arrays import run_start_mask, stable_argsort


class Repeats(NamedTuple):
    """Occurrences of maximal repeats; ``examples`` holds one position for each distinct repeat."""

    starts: np.ndarray
    lengths: np.ndarray
    examples: np.ndarray


def suffix_lengths(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def suffix_ranks(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the inverse suffix array: for each position, one plus the number of smaller suffixes.

    Uses prefix doubling, where each round sorts only the suffixes that are still tied. Equal
    suffixes of different strings share a rank.
    """
    size = len(symbols)
    remaining = suffix_lengths(offsets)
    symbol_bits = (int(symbols.max(initial=0)) + 1).bit_length()
    prefix_len = max(1, (63 - size.bit_length()) // symbol_bits)
    padded = np.concatenate(
        [symbols.astype(np.int64) + 1, np.zeros(prefix_len, np.int64)]
    )
    keys = np.zeros(size, np.int64)
    for step in range(prefix_len):
        keys <<= symbol_bits
        keys |= padded[step : step + size] * (remaining > step)

    ranks = np.zeros(size + 1, np.int64)
    tied = np.arange(size)
    rank_slots = np.arange(1, size + 1)
    while len(tied):
        order = stable_argsort(keys)
        tied = tied[order]
        is_start = run_start_mask(keys[order])
        ranks[tied] = np.maximum.accumulate(rank_slots * is_start)
        unresolved = np.flatnonzero(
            ~(is_start & np.roll(is_start, -1)) & (remaining[tied] >= prefix_len)
        )
        tied = tied[unresolved]
        rank_slots = rank_slots[unresolved]
        keys = ranks[tied] * (size + 1) + ranks[tied + prefix_len] * (
            remaining[tied] > prefix_len
        )
        prefix_len *= 2
    return ranks[:size]


def _match_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the common prefix length for each position pair, doubling the lookahead each round."""
    lengths = np.zeros(len(left), np.int64)
    active, step = np.flatnonzero(limits > 0), 1
    while len(active):
        lookahead = lengths[active] + np.arange(step)[:, None]
        is_match = lookahead < limits[active]
        is_match &= symbols.take(left[active] + lookahead, mode="clip") == symbols.take(
            right[active] + lookahead, mode="clip"
        )
        num_matched = (
            np.logical_and.accumulate(is_match).sum(axis=0) if step > 1 else is_match[0]
        )
        lengths[active] += num_matched
        active = active[num_matched == step]
        step *= 2
    return lengths


def build_lcp_array(
    symbols: np.ndarray, offsets: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix length of each suffix in ``order`` and its predecessor.

    If a pair of adjacent suffixes is the previous position's pair without its first symbol, its LCP
    is one less than that pair's. Only the remaining (irreducible) pairs are compared directly.
    """
    positions = np.arange(len(symbols))
    remaining = np.append(suffix_lengths(offsets), 0)
    predecessors = np.full(len(symbols), len(symbols))
    predecessors[order[1:]] = order[:-1]
    limits = np.minimum(remaining[:-1], remaining[predecessors])
    limits *= symbols == symbols.take(predecessors, mode="clip")

    is_irreducible = np.ones(len(symbols), bool)
    is_irreducible[1:] = (limits[:-1] < 2) | (predecessors[1:] != predecessors[:-1] + 1)
    indices = np.flatnonzero(is_irreducible)
    match_ends = indices + _match_lengths(
        symbols, indices, predecessors[indices], limits[indices]
    )
    return (match_ends[np.cumsum(is_irreducible) - 1] - positions)[order]


def _next_smaller(depths: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """For each index, return the next one with a smaller depth; ``depths`` must end in zero."""
    minima = [depths]
    while minima[-1].any():
        minima.append(
            np.minimum(minima[-1], np.roll(minima[-1], -(1 << len(minima) - 1)))
        )
    next_indices = indices.copy()
    query_depths = depths[indices]
    for level in reversed(range(len(minima))):
        next_indices += (minima[level][next_indices] >= query_depths) * (1 << level)
    return next_indices


def maximal_repeats(
    symbols: np.ndarray,
    offsets: np.ndarray,
    order: np.ndarray,
    lcp: np.ndarray,
    min_length: int,
) -> Repeats:
    """Find repeats of at least ``min_length`` that cannot be extended without losing an occurrence.

    An LCP interval is a range of the suffix array whose suffixes share a longer prefix with each
    other than with those outside it: a right-maximal repeat. It is maximal if the symbols preceding
    its suffixes also differ. An occurrence that is a prefix of a longer repeat may be omitted, which
    keeps the output size linear while covering the same positions.
    """
    depths = np.append(lcp * (lcp >= min_length), 0).astype(np.int32)
    indices = np.flatnonzero(depths)
    ends = _next_smaller(depths, indices)
    starts = len(lcp) - _next_smaller(depths[::-1], len(lcp) - indices)

    prev_symbols = np.roll(symbols.astype(np.int64), 1)
    string_starts = offsets[:-1][np.diff(offsets) > 0]
    prev_symbols[string_starts] = -1 - string_starts
    left_contexts = np.cumsum(run_start_mask(prev_symbols[order]))
    is_maximal = left_contexts[ends - 1] > left_contexts[starts]

    indices = indices[is_maximal]
    intervals = (starts * (len(lcp) + 1) + ends)[is_maximal]
    return Repeats(
        starts=np.concatenate([order[indices - 1], order[indices]]),
        lengths=np.tile(lcp[indices], 2),
        examples=order[np.unique(intervals) // (len(lcp) + 1)],
    )
