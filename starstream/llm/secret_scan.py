"""Detect and redact credentials in text.

All rules are compiled into one automaton, so each text is scanned once regardless of the number of
rules. A reverse scan finds the start positions of each rule's matches; a second automaton then
scans forward from only those positions to find where each match ends. No shuffle is required.
"""

from collections.abc import Iterator, Sequence
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from starstream.llm import arrays, automata, corpus
from starstream.llm.texts import CHUNK_BYTES

PLACEHOLDER = "[REDACTED]"


class Rule(NamedTuple):
    """A detection rule: an optional ``label``, then a ``value`` of at least ``min_length`` bytes.

    Both are regular expressions over UTF-8 bytes, without anchors, lookaround or backreferences.
    """

    kind: str
    value: str
    min_length: int = 1
    label: str = ""


# Password and token assignments, cloud access key IDs, and long hexadecimal keys.
GENERIC_RULES = (
    Rule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        6,
        label=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Credentials identified by a documented prefix or delimiters.
FORMAT_RULES = (
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("google_key", r"AIza[A-Za-z0-9_-]+", 39),
    Rule("stripe_key", r"[rs]k_live_[A-Za-z0-9]+", 24),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 30),
    Rule("bearer", r"[A-Za-z0-9+/_.=-]+", 20, label=r"Authorization: Bearer\x20"),
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n]+(-----END [A-Z ]+-----)?",
        64,
    ),
)
RULES = GENERIC_RULES + FORMAT_RULES


class Match(NamedTuple):
    """A rule match as byte offsets; the secret itself begins at ``value_start``."""

    start: int
    rule: int
    value_start: int
    end: int


class Scanner:
    """Compiled rules. ``matcher`` holds the full rule patterns followed by their label patterns."""

    def __init__(self, rules: Sequence[Rule]):
        self.rules = tuple(rules)
        patterns = [f"(?:{rule.label})(?:{rule.value})" for rule in rules]
        labels = [rule.label or pattern for rule, pattern in zip(rules, patterns)]
        self.finder = automata.compile_finder(patterns)
        self.matcher = automata.compile_matcher(patterns + labels)

    def _longest(self, data: bytes, start: int, rule_idx: int) -> Match:
        label_bit = bool(self.rules[rule_idx].label) << len(self.rules) + rule_idx
        label_end = value_start = end = start
        for position, pattern_mask in self.matcher.match_ends(data, start):
            if pattern_mask >> rule_idx & 1:
                value_start, end = label_end, position
            if pattern_mask & label_bit:
                label_end = position
        return Match(start, rule_idx, value_start, end)

    def matches(self, data: bytes) -> Iterator[Match]:
        """Yield each rule's non-overlapping leftmost-longest matches that meet ``min_length``."""
        states = self.finder.run(np.frombuffer(data, np.uint8)[::-1])
        hits = np.flatnonzero((self.finder.accepts != 0).take(states))[::-1]
        starts = len(data) - 1 - hits
        rule_masks = self.finder.accepts[states[hits]]
        for rule_idx, rule in enumerate(self.rules):
            prev_end = 0
            for start in starts[rule_masks >> rule_idx & 1 == 1].tolist():
                if start >= prev_end:
                    match = self._longest(data, start, rule_idx)
                    prev_end = match.end
                    if match.end - match.value_start >= rule.min_length:
                        yield match


@cache
def _get_scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)


def _redact_matches(
    text: bytes, matches: list[Match], rules: Sequence[Rule]
) -> tuple[list[tuple], str]:
    """Return the findings as code point offsets, and the text with secret values redacted."""
    char_offsets = arrays.lengths_to_offsets(
        np.frombuffer(text, np.uint8) & 0xC0 != 0x80
    )
    starts, rule_indices, value_starts, ends = np.array(sorted(matches)).T
    kinds = [rules[rule_idx].kind for rule_idx in rule_indices]
    findings = list(
        zip(kinds, char_offsets[starts].tolist(), char_offsets[ends].tolist())
    )
    span_starts, span_ends = arrays.merge_spans(
        char_offsets[value_starts], char_offsets[ends]
    )
    decoded = text.decode()
    clean_parts = (
        decoded[start:end] for start, end in zip([0, *span_ends], [*span_starts, None])
    )
    return findings, PLACEHOLDER.join(clean_parts)


def _scan_batch(documents: pa.Array, scanner: Scanner) -> corpus.Columns:
    texts = documents.to_pylist()
    offsets = arrays.lengths_to_offsets([len(text) + 1 for text in texts])
    matches_by_row: dict[int, list[Match]] = {}
    for start, rule, value_start, end in scanner.matches(
        bytes([automata.SEPARATOR]).join(texts)
    ):
        row = int(arrays.segment_ids_at(offsets, start))
        row_offset = int(offsets[row])
        matches_by_row.setdefault(row, []).append(
            Match(start - row_offset, rule, value_start - row_offset, end - row_offset)
        )
    secrets = [[]] * len(texts)
    redacted = [None] * len(texts)
    for row, matches in matches_by_row.items():
        secrets[row], redacted[row] = _redact_matches(
            texts[row], matches, scanner.rules
        )
    return {"secrets": secrets, "redacted_text": redacted}


def scan_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``secrets``, a list of (kind, start, end) in code points, and ``redacted_text``.

    A span covers the whole match, including the label, while redaction replaces only the value.
    Spans of different kinds may overlap; they are sorted by start, with ties broken by rule order.

    Texts without secrets, including null and empty ones, get an empty list and a ``redacted_text``
    equal to the input. The package's conventions for edge-case input apply.
    """
    scanned = corpus.with_arrow_columns(
        docs,
        partial(_scan_batch, scanner=_get_scanner(tuple(rules))),
        [corpus.to_utf8_bytes()],
        "secrets array<struct<kind string, start long, end long>>, redacted_text string",
        portion_bytes=4 * CHUNK_BYTES,
    )
    return scanned.withColumn("redacted_text", coalesce("redacted_text", "text"))
