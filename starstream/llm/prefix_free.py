"""Suffix sorting of repetitive texts using prefix-free parsing (Boucher et al., 2019).

A *trigger* is a short byte window whose rolling hash is below a threshold. A *phrase* runs from the
start of one trigger to the end of the next, so repeated text yields the same phrases wherever it
occurs. The distinct phrases form the *dictionary*, and the texts encoded as phrases form the
*parse*. Only these two are suffix-sorted, and both are much smaller than a repetitive input.
"""

from typing import NamedTuple

import numpy as np

from starstream.llm.arrays import (
    HASH_BITS,
    segment_ids_at,
    rolling_hashes,
    stable_argsort,
)
from starstream.llm.suffix_arrays import suffix_lengths, suffix_ranks
from starstream.llm.texts import flatten, substrings


class PrefixFreeParse(NamedTuple):
    """Texts encoded as sequences of dictionary phrases.

    ``phrases`` holds the dictionary index of each phrase occurrence, ``starts`` holds its start
    position in the texts, and ``offsets`` groups the occurrences by text.
    """

    dictionary: np.ndarray
    dictionary_offsets: np.ndarray
    phrases: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray


def parse_texts(
    data: np.ndarray, offsets: np.ndarray, trigger_bytes: int, period: int
) -> PrefixFreeParse:
    """Split texts into phrases at triggers, which occur about once every ``period`` bytes."""
    remaining = suffix_lengths(offsets)
    triggers = np.flatnonzero(
        rolling_hashes(data, trigger_bytes) < (1 << HASH_BITS) // period
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[triggers[remaining[triggers] >= trigger_bytes]] = is_boundary[
        offsets
    ] = True
    bounds = np.flatnonzero(is_boundary)
    starts = bounds[:-1]
    lengths = np.minimum(np.diff(bounds) + trigger_bytes, remaining[starts])
    phrases = substrings(data, starts, lengths).dictionary_encode()
    return PrefixFreeParse(
        *flatten(phrases.dictionary),
        phrases=phrases.indices.to_numpy(),
        starts=starts,
        offsets=np.searchsorted(starts, offsets),
    )


def sort_by_suffix(parse: PrefixFreeParse, positions: np.ndarray) -> np.ndarray:
    """Return ``positions`` sorted by the suffix that starts at each position.

    The phrase suffix at a position ends in a trigger and has none in its interior, so it cannot be
    a proper prefix of another such phrase suffix. Text suffixes are therefore ordered by the rank
    of their phrase suffix in the dictionary's suffix array, with ties broken by the rank of the
    following phrases in the parse's suffix array.
    """
    dictionary_ranks = suffix_ranks(parse.dictionary, parse.dictionary_offsets)
    entry_offsets = parse.dictionary_offsets[parse.phrases]
    parse_ranks = suffix_ranks(dictionary_ranks[entry_offsets], parse.offsets)
    next_ranks = np.roll(parse_ranks, -1) * (suffix_lengths(parse.offsets) > 1)

    phrase_indices = segment_ids_at(parse.starts, positions)
    phrase_suffix_ranks = dictionary_ranks[
        entry_offsets[phrase_indices] + positions - parse.starts[phrase_indices]
    ]
    return positions[
        stable_argsort(
            phrase_suffix_ranks * (len(next_ranks) + 1) + next_ranks[phrase_indices]
        )
    ]
