"""Score document quality by classifying each line as good or bad.

Each line is represented by language-independent surface features, plus those of the previous and
next lines. :mod:`starstream.llm.crf` gives the probability that a line is good, and the document
score is the mean of these probabilities, weighted by line length. The CRF is trained on a bounded
sample and applied to all documents without a shuffle.
"""

from dataclasses import dataclass
from functools import partial
from string import ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from starstream.llm import arrays, corpus, crf, texts

# Character classes whose relative frequency in a line is used as a feature.
_CHARACTER_CLASSES = (
    ascii_uppercase.encode(),
    digits.encode(),
    b".,;:",
    b"!?",
    b"#*$%&@^~",
    b"|<>{}[]\\/=_",
)
_SENTENCE_TERMINATORS = b'.!?"'
_NUM_FEATURES = len(_CHARACTER_CLASSES) + 7
_MEAN_PASSAGE_LINES = 4
_PASSAGES_PER_CHAIN = 3
_L2_PENALTY = 0.1
_ITERATIONS = 100


@dataclass(frozen=True)
class SamplingSettings:
    """Limits on the sample used for single-process training, regardless of corpus size.

    :param documents: maximum number of labelled documents, sampled by a hash of their ids.
    :param lines: maximum consecutive lines per document, from an offset derived from the same hash.
    """

    documents: int = 5000
    lines: int = 64
    seed: int = 0


def _compute_line_features(lines: pa.Array, is_duplicate: list[bool]) -> np.ndarray:
    """Return one row of ``_NUM_FEATURES`` features per line, each roughly between 0 and 1."""
    data, byte_offsets = texts.flatten(lines)
    vocabulary, word_ids, offsets = texts.split_words(lines)
    n_words = np.diff(offsets)
    line_ids = arrays.segment_ids(offsets)
    word_bytes = pc.binary_length(vocabulary).to_numpy()[word_ids]
    n_bytes = arrays.segment_sums(word_bytes, offsets)

    class_lookup = sum(
        n * texts.byte_lookup_table(chars)
        for n, chars in enumerate(_CHARACTER_CLASSES, 1)
    )
    classes = class_lookup.astype(np.uint8).take(data)
    match_positions = np.flatnonzero(classes > 0)
    classes, match_offsets = classes[match_positions], np.searchsorted(
        match_positions, byte_offsets
    )
    counts = [
        arrays.segment_sums(classes == n + 1, match_offsets)
        for n in range(len(_CHARACTER_CLASSES))
    ]

    line_word_keys = line_ids * len(vocabulary) + word_ids
    return np.column_stack(
        [
            *(np.sqrt(count / n_bytes) for count in counts),
            np.log(n_words).clip(max=5) / 5,
            np.log(n_bytes / n_words).clip(max=4) / 4,
            arrays.segment_sums((word_bytes == 2) | (word_bytes == 3), offsets)
            / n_words,
            arrays.segment_sums(~arrays.run_start_mask(line_word_keys), offsets)
            / n_words,
            arrays.segment_sums(
                ~arrays.run_start_mask(np.sort(line_word_keys)), offsets
            )
            / n_words,
            texts.byte_lookup_table(_SENTENCE_TERMINATORS)[data[byte_offsets[1:] - 1]],
            is_duplicate,
        ]
    )


def _featurize_documents(
    documents: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features and lengths of all non-blank lines, and their per-document offsets."""
    lines, is_duplicate, offsets = [], [], [0]
    for text in documents.to_pylist():
        seen = set()
        for line in map(bytes.strip, texts.non_blank_lines(text)):
            lines.append(line)
            is_duplicate.append(line in seen)
            seen.add(line)
        offsets.append(len(lines))
    lines = pa.array(lines, pa.binary())
    lengths = pc.utf8_length(lines.view(pa.string())).to_numpy()
    return _compute_line_features(lines, is_duplicate), lengths, np.array(offsets)


def _add_context_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append a bias term to each line, then the features of adjacent lines in the same document."""
    current = np.column_stack([features, np.ones(len(features))])
    same_doc = np.ones((len(current) + 1, 1))
    same_doc[offsets] = 0
    before = np.roll(current, 1, axis=0) * same_doc[:-1]
    after = np.roll(current, -1, axis=0) * same_doc[1:]
    return np.hstack([current, before, after])


def _sample_lines(documents: pa.Array, lucks: pa.Array, limit: int) -> corpus.Columns:
    features, _, offsets = _featurize_documents(documents)
    counts = np.minimum(np.diff(offsets), limit)
    starts = offsets[:-1] + lucks.to_numpy() % (np.diff(offsets) - counts + 1)
    sampled = features[arrays.expand_ranges(starts, counts)].astype(np.float32)
    return {
        "measures": texts.binary_array(
            sampled.ravel(), arrays.lengths_to_offsets(counts * _NUM_FEATURES)
        )
    }


def _collect_training_sample(
    docs: DataFrame, labels: DataFrame, sampling: SamplingSettings
) -> pa.Table:
    sampled_labels = corpus.stage(
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("long").alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn("luck", xxhash64(lit(sampling.seed), "doc_id"))
        .orderBy("luck")
        .limit(sampling.documents)
    )
    featurized = corpus.with_arrow_columns(
        docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id"),
        partial(_sample_lines, limit=sampling.lines),
        [corpus.to_utf8_bytes(), col("luck")],
        "measures binary",
    )
    deduplicated = featurized.groupBy("luck", "quality").agg(
        F.max("measures").alias("measures")
    )
    return deduplicated.toArrow().sort_by("luck")


def _splice_passages(offsets: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Shuffle short passages across documents and return the line order and chain offsets."""
    rng = np.random.default_rng(seed)
    is_boundary = rng.random(offsets[-1] + 1) < 1 / _MEAN_PASSAGE_LINES
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    shuffled = rng.permutation(len(bounds) - 1)
    starts = bounds[shuffled]
    lengths = np.diff(bounds)[shuffled]
    chain_offsets = np.append(
        arrays.lengths_to_offsets(lengths)[:-1:_PASSAGES_PER_CHAIN], offsets[-1]
    )
    return arrays.expand_ranges(starts, lengths), chain_offsets


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, sampling: SamplingSettings = SamplingSettings()
) -> crf.LinearChainCRF:
    """Train a CRF on ``labels`` (doc_id, quality 0 or 1); lines inherit their document's label.

    The label is constant within a document, so the CRF is trained on chains spliced from passages
    of different documents. The passage boundaries provide transitions between good and bad text.

    Labels that are null, invalid or have no matching document are ignored. A document with
    conflicting labels is treated as bad. With no labels, every line is good with probability 0.5.
    """
    sample = _collect_training_sample(docs, labels, sampling)
    data, offsets = texts.flatten(sample["measures"].combine_chunks())
    line_features = data.view(np.float32).reshape(-1, _NUM_FEATURES)
    offsets = offsets // (_NUM_FEATURES * line_features.itemsize)
    line_labels = np.repeat(sample["quality"].to_numpy(), np.diff(offsets))
    order, chain_offsets = _splice_passages(offsets, sampling.seed)
    features = _add_context_features(line_features[order], chain_offsets)
    return crf.fit(
        features, chain_offsets, line_labels[order], _L2_PENALTY, _ITERATIONS
    )


def _score_batch(documents: pa.Array, model: crf.LinearChainCRF) -> corpus.Columns:
    features, lengths, offsets = _featurize_documents(documents)
    line_scores = crf.marginals(
        model, _add_context_features(features, offsets), offsets
    )
    weighted_sums = arrays.segment_sums(line_scores * lengths, offsets, np.float64)
    return {
        "score": weighted_sums / np.maximum(arrays.segment_sums(lengths, offsets), 1),
        "line_scores": pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), line_scores
        ),
    }


def score_quality(
    docs: DataFrame, model: crf.LinearChainCRF, threshold: float = 0.3
) -> DataFrame:
    """Add ``score``, ``predicted`` and ``line_scores`` (one score per non-blank line).

    Scores depend only on the text. ``predicted`` is 1 if the score is at least ``threshold``, and 0
    otherwise. Text with no words, including null and empty text, scores 0. The package's rules for
    malformed input apply.
    """
    scored = corpus.with_arrow_columns(
        docs,
        partial(_score_batch, model=model),
        [corpus.to_utf8_bytes()],
        "score double, line_scores array<double>",
        portion_bytes=8 * texts.CHUNK_BYTES,
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
