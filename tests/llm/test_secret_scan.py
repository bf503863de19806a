import hashlib
import random
import re

import numpy as np
import pytest

from starstream.llm import automata
from starstream.llm.queries import secret_findings
from starstream.llm.secret_scan import FORMAT_RULES, scan_secrets
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    read_texts,
)

KEYWORD = "(?ai:password|passwd|secret|token|api_?key)"
ASSIGNMENT = KEYWORD + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
GENERIC_PATTERNS = [
    ("assign", ASSIGNMENT, 6),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]

# All credentials in this file are dummy test values.
FRAGMENTS = [
    *(
        "token",
        "Secret",
        "PASSWD",
        "api_key",
        "apikey",
        "ſecret",
        "toKen",
        "AKIA",
        "EXAMPLE0",
    ),
    *("=", "=", ":", " ", " ", '"', "'", "\n", "é", "🙂", "0123456789ab", "abc", "x"),
]
PROVIDER_TOKENS = [
    "ghp_" + "X" * 36,
    "xoxb-" + "0-X" * 8,
    "AIza" + "X" * 35,
    "sk_live_" + "X" * 24,
    "eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXXXX",
    "Authorization: Bearer " + "X" * 20,
    "-----BEGIN RSA PRIVATE KEY-----\n" + "X" * 64 + "\n-----END RSA PRIVATE KEY-----",
]


def reference_regex_scan(text):
    findings = sorted(
        (match.start(), rule_idx, kind, match.end())
        for rule_idx, (kind, pattern, min_length) in enumerate(GENERIC_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    return [(kind, start, end) for start, _, kind, end in findings]


def test_findings_match_python_regex(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token: swallowed",
        "é" * 500_000 + "token" + " " * 1000 + "=" + "f" * 50_000,
        *("".join(rng.choices(FRAGMENTS, k=rng.randint(1, 60))) for _ in range(4000)),
    ]
    findings = [
        list(map(tuple, row.secrets))
        for row in collect_sorted_by_id(scan_secrets(documents(spark, texts)))
    ]
    assert findings == list(map(reference_regex_scan, texts))
    assert {kind for secrets in findings for kind, _, _ in secrets} == {
        "assign",
        "access",
        "hex",
    }


def test_detects_known_formats_and_redacts_only_values(spark):
    texts = [f"é {secret} é" for secret in PROVIDER_TOKENS]
    texts += [f'é token = "{"a" * 30}", ok', "fine", None]
    rows = collect_sorted_by_id(scan_secrets(documents(spark, texts)))
    for row, rule, secret in zip(rows, FORMAT_RULES, PROVIDER_TOKENS):
        assert row.secrets == [(rule.kind, 2, 2 + len(secret))]
        assert "X" not in row.redacted_text
    assert [row.redacted_text for row in rows[-3:]] == [
        'é token = "[REDACTED]", ok',
        "fine",
        None,
    ]


@pytest.mark.parametrize(
    "pattern", ["(a|b)*abb", "a{2,4}b?", "(ab|a)(c|bc)+", "[^a]\\d|(?i:C).", "a(bb)+"]
)
def test_finder_and_matcher_agree_with_python_regex(pattern):
    text = bytes(random.Random(1).choices(b"aabbbc1", k=300)) + b"a" + b"b" * 301
    finder = automata.compile_finder([pattern])
    matcher = automata.compile_matcher([pattern])
    is_match_start = finder.accepts[finder.run(np.frombuffer(text, np.uint8)[::-1])][
        ::-1
    ]
    compiled = re.compile(pattern.encode())
    for start in range(len(text)):
        ends = [
            end
            for end in range(start, len(text) + 1)
            if compiled.fullmatch(text, start, end)
        ]
        assert [end for end, _ in matcher.match_ends(text, start)] == ends
        assert is_match_start[start] == bool(ends)


def test_equivalent_patterns_minimize_to_same_state_count():
    for pattern in ("(a|b)*abb", "(a*b*)*a(b){2}|babb"):
        assert len(automata.compile_matcher([pattern]).transitions) == 5


@pytest.mark.parametrize("pattern", ["a*", r"(a)\1", "^a", "a+?"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        automata.compile_finder([pattern])


def test_query_reports_secrets_in_stored_documents(spark, corpus_dir):
    rows = collect_sorted_by_id(secret_findings(spark, corpus_dir))
    assert any(row.spans for row in rows)
    for row, text in zip(rows, read_texts(corpus_dir), strict=True):
        expected_spans = ",".join(
            "{}:{}:{}".format(*secret) for secret in reference_regex_scan(text)
        )
        assert (row.spans, row.base_sha256) == (
            expected_spans,
            hashlib.sha256(expected_spans.encode()).hexdigest(),
        )
        assert list(row[1:4]) == [
            expected_spans.count(kind) for kind, _, _ in GENERIC_PATTERNS
        ]
