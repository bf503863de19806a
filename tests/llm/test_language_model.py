import random
import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql.functions import col

from starstream.llm import gru
from starstream.llm.arrays import lengths_to_offsets
from starstream.llm.corpus import WORD
from starstream.llm.language_model import ModelSettings, score_documents
from starstream.llm.queries import held_out, language_model_scores
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
    read_texts,
)


@pytest.fixture(scope="module")
def weights():
    template = gru.init_weights(np.ones((3, 4)), units=5, seed=0)
    return template.view(np.random.default_rng(1).normal(0, 0.5, template.flat().size))


def reference_log_probability(weights, inputs, targets, state):
    """Compute the log probability of ``targets`` using the standard GRU equations."""
    total = 0
    for symbol, target in zip(inputs, targets):
        state = state * (symbol != gru.END_SYMBOL)
        input_proj = (
            weights.input_gates @ weights.embedding[symbol] + weights.gate_bias[:, 0]
        )
        input_proj = input_proj.reshape(3, -1)
        state_proj = (weights.state_gates @ state).reshape(3, -1)
        update, reset = 1 / (1 + np.exp(-input_proj[:2] - state_proj[:2]))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * state_proj[2]
        )
        class_idx, member_idx = divmod(target, weights.members.shape[1])
        for layer, target_idx in (
            (weights.classes, class_idx),
            (weights.members[class_idx], member_idx),
        ):
            exp_logits = np.exp(layer @ np.append(state, 1))
            total += np.log(exp_logits[target_idx] / exp_logits.sum())
    return total


def test_backpropagation_matches_finite_differences(weights):
    rng = np.random.default_rng(2)
    inputs, targets = rng.integers(0, 12, (2, 6, 2))
    inputs[3, 0] = gru.END_SYMBOL
    state = rng.normal(0, 0.5, (5, 2))

    def loss(params):
        sequences = zip(inputs.T, targets.T, state.T)
        return -sum(
            reference_log_probability(weights.view(params), *sequence)
            for sequence in sequences
        )

    params = weights.flat()
    expected = [
        (loss(params + step) - loss(params - step)) / 2e-6
        for step in 1e-6 * np.eye(len(params))
    ]
    gradient, _ = gru.window_gradient(weights, inputs, targets, state)
    assert gradient.flat() == pytest.approx(expected, abs=1e-6)


def test_hidden_state_resets_only_at_document_boundaries(weights):
    rng = np.random.default_rng(3)
    lengths = [0, 9000, 3, 0, *[150] * 70]
    texts = [
        np.append(rng.integers(1, 12, length), gru.END_SYMBOL) for length in lengths
    ]
    scores = gru.log_likelihoods(
        weights, np.concatenate(texts), lengths_to_offsets(list(map(len, texts)))
    )
    assert scores[:6] == pytest.approx(
        [
            reference_log_probability(weights, np.roll(text, 1), text, np.zeros(5))
            for text in texts[:6]
        ]
    )


@pytest.mark.parametrize("scale", [1, 15, 150])
def test_large_output_weights_do_not_overflow_single_precision(weights, scale):
    scaled = weights._replace(
        classes=weights.classes * scale, members=weights.members * scale
    )
    scaled_fp32 = scaled.view(scaled.flat().astype(np.float32))
    text = np.append(np.random.default_rng(4).integers(1, 12, 200), gru.END_SYMBOL)
    (score,) = gru.log_likelihoods(scaled_fp32, text, lengths_to_offsets([len(text)]))
    expected = reference_log_probability(scaled, np.roll(text, 1), text, np.zeros(5))
    assert score == pytest.approx(expected, rel=1e-4)


def assert_counts_are_exact(rows, texts):
    tokenized_docs = [
        [*re.findall(WORD.encode(), (text or "").encode().lower()), None]
        for text in texts
    ]
    held_out_mask = [zlib.crc32(str(row.doc_id).encode()) % 10 == 0 for row in rows]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized_docs, held_out_mask)
        if not is_held_out
        for token in tokens
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    for row, tokens, is_held_out in zip(
        rows, tokenized_docs, held_out_mask, strict=True
    ):
        assert row[1:5] == (
            is_held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(log10((counts[t] + 0.1) / total) for t in tokens)
        )
        assert -np.inf < row.score < 0


def test_counts_are_exact_for_broadcast_and_joined_words(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "É é VO vo",
        *(generate_prose(n, 60) for n in range(60)),
        generate_prose("long", 20_000),
    ]
    result = score_documents(
        documents(spark, texts), held_out(10), ModelSettings(common_words=200)
    )
    assert_counts_are_exact(collect_sorted_by_id(result), texts)


def test_model_learns_dependencies_across_several_words(spark):
    rng = random.Random(0)

    def generate_sentences(matching):
        pairs = ((rng.randrange(6), rng.randrange(6)) for _ in range(20))
        return " ".join(
            f"open{a} then later close{a if matching else b}" for a, b in pairs
        )

    texts = [generate_sentences(matching=n != 1) for n in range(600)]
    result = score_documents(documents(spark, texts), col("doc_id") < 2)
    matched, mismatched, *_ = collect_sorted_by_id(result)
    assert matched.score > 0.35 * matched.base_score
    assert mismatched.score < 1.5 * matched.score


def test_query_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    rows = collect_sorted_by_id(language_model_scores(spark, sample_dir))
    assert_counts_are_exact(rows, read_texts(sample_dir))
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
