import re
from collections import Counter

import pytest

from starstream.llm.corpus import WORD
from starstream.llm.queries import repetition_rules
from starstream.llm.repetition import RepetitionThresholds, evaluate_repetition
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
    read_texts,
)


def repeated_ngram_positions(words, ngram_size):
    ngrams = [
        tuple(words[n : n + ngram_size]) for n in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    return {
        n + k
        for n, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for k in range(ngram_size)
    }


def assert_repetition_metrics(row, text):
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    n_repeat_words = len(repeated_ngram_positions(words, 3))
    assert (row.n_words, row.word_chars) == (len(words), len("".join(words)))
    assert row.n_symbols == len(re.findall("[#*$%&|<>]", text))
    assert (row.n_dup_lines, row.n_repeat_words) == (
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    assert row.base_failed == (len(words) < 50 or 2 * n_repeat_words > len(words))
    covered_positions = repeated_ngram_positions(
        words, RepetitionThresholds.min_repeat_words
    )
    assert row.covered_fraction * row.word_chars == pytest.approx(
        sum(len(words[n]) for n in covered_positions)
    )


def test_metrics_match_brute_force_ngram_counts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "<b>|</b>\n\n<b>|</b>\n \n \n<b>|</b> ",
        "so " * 100_000,
        *[generate_prose("copy", 80)] * 2,
        *(generate_prose(n, 300, ["a", "é"]) for n in range(10)),
    ]
    for row, text in zip(
        collect_sorted_by_id(evaluate_repetition(documents(spark, texts))),
        texts,
        strict=True,
    ):
        assert_repetition_metrics(row, text or "")


def test_each_threshold_rejects_documents_that_pass_base_rules(spark):
    def make_repeated_text(repeat_words, filler_words):
        passage = " ".join(f"w{n}" for n in range(repeat_words))
        return f"{passage} {' '.join(f'x{n}' for n in range(filler_words))} {passage}"

    texts = [
        make_repeated_text(10, 200),
        make_repeated_text(45, 110),
        make_repeated_text(200, 4000),
    ]
    rows = collect_sorted_by_id(
        evaluate_repetition(documents(spark, [*texts, make_repeated_text(201, 4000)]))
    )
    assert not any(row.base_failed for row in rows)
    assert [(row.n_maximal_repeats, row.longest_repeat, row.kept) for row in rows] == [
        (1, 10, True),
        (1, 45, False),
        (1, 200, True),
        (1, 201, False),
    ]


def test_query_computes_metrics_for_stored_documents(spark, sample_dir):
    rows = collect_sorted_by_id(repetition_rules(spark, sample_dir))
    for row, text in zip(rows, read_texts(sample_dir), strict=True):
        assert_repetition_metrics(row, text)
    assert sum(row.kept for row in rows) > 0.95 * sum(
        not row.base_failed for row in rows
    )
