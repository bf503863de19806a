from itertools import pairwise, product

import numpy as np
import pytest

from starstream.llm import crf
from starstream.llm.corpus import read_labels
from starstream.llm.line_quality import (
    SamplingSettings,
    fit_quality_model,
    score_quality,
)
from starstream.llm.queries import quality_scores
from starstream.session import create_small_df
from tests.llm.samples import collect_sorted_by_id, documents, generate_prose

OFFSETS = np.array([0, 4, 4, 5, 8])
FEATURES = np.random.default_rng(0).normal(size=(8, 3))
LABELS = np.array([1, 1, 0, 1, 0, 0, 0, 1])
PARAMETERS = np.random.default_rng(1).normal(size=7)


def crf_from_parameters(params):
    return crf.LinearChainCRF(params[:3], params[3:].reshape(2, 2))


def enumerate_labellings(model):
    """Return every possible labelling of the rows and its probability."""
    labellings = np.array(list(product([0, 1], repeat=len(FEATURES))))
    scores = labellings @ (FEATURES @ model.emission)
    for start, end in pairwise(OFFSETS):
        for prev_row, row in pairwise(range(start, end)):
            scores += model.transition[labellings[:, prev_row], labellings[:, row]]
    return labellings, np.exp(scores) / np.exp(scores).sum()


def test_marginals_loss_and_gradient_match_brute_force():
    def reference_loss(params):
        labellings, probs = enumerate_labellings(crf_from_parameters(params))
        return -np.log(probs[(labellings == LABELS).all(axis=1)].item())

    labellings, probs = enumerate_labellings(crf_from_parameters(PARAMETERS))
    assert crf.marginals(
        crf_from_parameters(PARAMETERS), FEATURES, OFFSETS
    ) == pytest.approx(probs @ labellings)
    loss, gradient = crf.loss_and_gradient(
        crf_from_parameters(PARAMETERS), FEATURES, OFFSETS, LABELS
    )
    assert loss == pytest.approx(reference_loss(PARAMETERS))
    assert np.append(*gradient) == pytest.approx(
        [
            (reference_loss(PARAMETERS + step) - loss) / 1e-7
            for step in 1e-7 * np.eye(7)
        ],
        abs=1e-5,
    )


def generate_junk_text(seed, n_words):
    """Generate synthetic, deliberately low-quality text."""
    return generate_prose(seed, n_words).upper().replace(" ", "!! ")


def label_table(spark, pairs):
    rows = [{"doc_id": doc_id, "quality": quality} for doc_id, quality in pairs]
    return create_small_df(spark, rows, "doc_id long, quality int")


def test_lines_are_scored_individually_and_weighted_by_length(spark):
    texts = [
        *((generate_prose if n % 2 else generate_junk_text)(n, 150) for n in range(80)),
        None,
        generate_prose("long", 50_000),
    ]
    edge_case_labels = [(0, 1), (1, None), (3, 7), (None, 0), (999, 0), (5, 1)]
    labels = label_table(
        spark, [*((n, n % 2) for n in range(len(texts))), *edge_case_labels]
    )
    model = fit_quality_model(
        documents(spark, texts), labels, SamplingSettings(70, lines=8)
    )

    generators = [
        generate_prose,
        generate_prose,
        generate_junk_text,
        generate_junk_text,
    ] * 2
    lines = [
        generate(n, 30).replace("\n", " ") for n, generate in enumerate(generators)
    ]
    cases = [
        "\n\n".join(lines),
        generate_prose("new", 100_000),
        generate_junk_text("new", 100),
        None,
        " \n ",
    ]
    mixed, *others = collect_sorted_by_id(score_quality(documents(spark, cases), model))
    assert np.round(mixed.line_scores).tolist() == [1, 1, 0, 0] * 2
    assert mixed.score == pytest.approx(
        np.average(mixed.line_scores, weights=[*map(len, lines)])
    )
    assert [(round(row.score), row.predicted) for row in others] == [
        (1, 1),
        *[(0, 0)] * 3,
    ]


def test_model_fit_without_labels_accepts_all_documents_with_words(spark):
    docs = documents(spark, [generate_prose(1, 50), generate_junk_text(2, 50)])
    rows = score_quality(
        docs, fit_quality_model(docs, label_table(spark, []))
    ).collect()
    assert [(row.score, row.predicted) for row in rows] == [(0.5, 1)] * 2


def test_query_is_accurate_on_held_out_documents_of_both_classes(spark, corpus_dir):
    scores = quality_scores(spark, corpus_dir).filter("held_out")
    rows = scores.join(read_labels(spark, corpus_dir), "doc_id").collect()
    for quality in (0, 1):
        assert (
            np.mean(
                [row.predicted == quality for row in rows if row.quality == quality]
            )
            > 0.95
        )
