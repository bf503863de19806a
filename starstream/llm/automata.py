"""Compile multiple regular expressions into a single minimal DFA over bytes.

Patterns are parsed with Python's regex parser. Their character sets become the states of a position
(Glushkov) NFA, subset construction converts it to a DFA, and partition refinement merges equivalent
states. Sets of positions and sets of patterns are represented as integer bitmasks.
"""

from collections.abc import Iterable, Iterator, Sequence
from re import _compiler, _parser
from typing import NamedTuple

import numpy as np

# Safe as a document separator: this byte never occurs in UTF-8 and no pattern matches it.
SEPARATOR = 0xFF
MAX_PATTERNS = 63
MAX_STATES = 100_000

_LANE_BYTES = 64


class Automaton(NamedTuple):
    """A DFA with start state 0, where ``transitions[state, byte]`` is the next state.

    Bit ``i`` of ``accepts[state]`` is set if the state accepts pattern ``i``.
    """

    transitions: np.ndarray
    accepts: np.ndarray

    def run(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into vectorised lanes, each run speculatively from the start state. Each
        lane is then rerun from its true initial state until the runs converge, usually immediately.
        """
        table = self.transitions.ravel()
        lanes = np.append(data, np.full(-len(data) % _LANE_BYTES, SEPARATOR, np.uint8))
        lanes = lanes.reshape(-1, _LANE_BYTES).T.astype(np.int32, order="C")
        current = 0
        for step in lanes:
            current = step[:] = table.take(current << 8 | step)
        states = lanes.T.ravel()[: len(data)]

        pending = np.arange(_LANE_BYTES, len(data), _LANE_BYTES)
        while len(pending):
            actual = self.transitions[states[pending - 1], data[pending]]
            mismatched = actual != states[pending]
            states[pending] = actual
            pending = pending[mismatched & (pending + 1 < len(data))] + 1
        return states

    def match_ends(self, data: bytes, start: int) -> Iterator[tuple[int, int]]:
        """Yield (end offset, pattern bitmask) for each match beginning at ``start``."""
        state = 0
        dead_state = self.transitions[0, SEPARATOR]
        for end in range(start + 1, len(data) + 1):
            state = self.transitions[state, data[end - 1]]
            if state == dead_state:
                return
            if self.accepts[state]:
                yield end, int(self.accepts[state])


class _Fragment(NamedTuple):
    """A subexpression: whether it matches the empty string, and its first and last positions."""

    optional: bool = True
    first: int = 0
    last: int = 0


def _iter_set_bits(mask: int) -> Iterator[int]:
    while mask:
        yield (mask & -mask).bit_length() - 1
        mask &= mask - 1


class _PositionNFA:
    """A Glushkov NFA. Position 0 is the start state and matches no byte."""

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.byte_sets = [[False] * 256]
        self.follow = [0]

    def add_pattern(self, pattern: str) -> int:
        """Add a pattern and return the bitmask of its accepting positions."""
        parsed = _parser.parse(pattern.encode())
        fragment = self._sequence(parsed, parsed.state.flags)
        if fragment.optional:
            raise ValueError(f"{pattern!r} matches the empty text")
        self.follow[0] |= fragment.first
        return fragment.last

    def _link(self, sources: int, targets: int) -> None:
        for position in _iter_set_bits(sources):
            self.follow[position] |= targets

    def _chain(self, fragments: Iterable[_Fragment]) -> _Fragment:
        combined = _Fragment()
        for fragment in fragments:
            self._link(combined.last, fragment.first)
            combined = _Fragment(
                combined.optional and fragment.optional,
                combined.first | (fragment.first if combined.optional else 0),
                fragment.last | (combined.last if fragment.optional else 0),
            )
        return combined

    def _sequence(self, items: Sequence, flags: int) -> _Fragment:
        fragments = [self._item(item, flags) for item in items]
        return self._chain(reversed(fragments) if self.backwards else fragments)

    def _item(self, item: tuple, flags: int) -> _Fragment:
        opcode, args = item
        match opcode.name:
            case "LITERAL" | "NOT_LITERAL" | "ANY" | "IN":
                byte_regex = _compiler.compile(
                    _parser.SubPattern(_parser.State(), [item]), flags
                )
                matched = b"".join(byte_regex.findall(bytes(range(SEPARATOR))))
                self.byte_sets.append([byte in matched for byte in range(256)])
                self.follow.append(0)
                position_mask = 1 << len(self.follow) - 1
                return _Fragment(False, position_mask, position_mask)
            case "SUBPATTERN":
                _, add_flags, del_flags, items = args
                return self._sequence(items, (flags | add_flags) & ~del_flags)
            case "BRANCH":
                optional, first, last = zip(
                    *(self._sequence(branch, flags) for branch in args[1])
                )
                return _Fragment(any(optional), sum(first), sum(last))
            case "MAX_REPEAT":
                return self._repeat(*args, flags)
        raise ValueError(f"a finite automaton cannot express {opcode.name}")

    def _repeat(self, n_min: int, n_max: int, items: Sequence, flags: int) -> _Fragment:
        unbounded = n_max == _parser.MAXREPEAT
        copies = [
            self._sequence(items, flags)
            for _ in range(max(n_min, 1) if unbounded else n_max)
        ]
        if unbounded:
            self._link(copies[-1].last, copies[-1].first)
        return self._chain(
            copies[:n_min] + [c._replace(optional=True) for c in copies[n_min:]]
        )


def _determinise(
    follow: list[int], byte_classes: list[int], restart: int
) -> tuple[list[int], np.ndarray]:
    """Run subset construction, returning reachable subsets and their transitions by byte class."""
    subsets, state_ids, table = [1], {1: 0}, []
    for subset in subsets:
        reachable = 0
        for position in _iter_set_bits(subset):
            reachable |= follow[position]
        targets = [reachable & positions | restart for positions in byte_classes]
        for target in targets:
            if target not in state_ids:
                state_ids[target] = len(subsets)
                subsets.append(target)
        if len(subsets) > MAX_STATES:
            raise ValueError(
                "too many states; replace counted repeats by a minimum length"
            )
        table.append([state_ids[target] for target in targets])
    return subsets, np.array(table)


def _minimise(table: np.ndarray, accepts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Minimise the DFA by partition refinement on accepted patterns and successor groups."""
    groups, n_groups = accepts, 0
    while True:
        group_ids: dict[bytes, int] = {}
        signatures = map(np.ndarray.tobytes, np.column_stack([groups, groups[table]]))
        groups = np.array(
            [group_ids.setdefault(sig, len(group_ids)) for sig in signatures]
        )
        if len(group_ids) == n_groups:
            representatives = np.unique(groups, return_index=True)[1]
            return groups[table[representatives]], accepts[representatives]
        n_groups = len(group_ids)


def _compile(patterns: Sequence[str], searching_backwards: bool) -> Automaton:
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(f"one automaton takes at most {MAX_PATTERNS} patterns")
    nfa = _PositionNFA(searching_backwards)
    end_masks = [nfa.add_pattern(pattern) for pattern in patterns]
    columns, byte_to_class = np.unique(
        np.array(nfa.byte_sets).T, axis=0, return_inverse=True
    )
    byte_classes = [
        sum(1 << p for p in np.flatnonzero(column).tolist()) for column in columns
    ]
    subsets, table = _determinise(
        nfa.follow, byte_classes, restart=int(searching_backwards)
    )
    accepts = [
        sum(1 << i for i, mask in enumerate(end_masks) if mask & s) for s in subsets
    ]
    table, accepts = _minimise(table, np.array(accepts, np.int64))
    return Automaton(np.ascontiguousarray(table[:, byte_to_class], np.int32), accepts)


def compile_matcher(patterns: Sequence[str]) -> Automaton:
    """Compile an anchored DFA that scans forwards and accepts wherever a match ends."""
    return _compile(patterns, searching_backwards=False)


def compile_finder(patterns: Sequence[str]) -> Automaton:
    """Compile an unanchored DFA that scans backwards and accepts wherever a match starts."""
    return _compile(patterns, searching_backwards=True)
