"""Quality filters that reject repetitive documents.

A word-level suffix array is built for each document. Its longest-common-prefix (LCP) intervals give
the maximal repeated passages of any length, and the union of their occurrences is the repeated part
of the text. Documents are evaluated independently, so no shuffle is needed.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starstream.llm import arrays, corpus, suffix_arrays, texts

# Markup and decorative characters.
SYMBOLS = b"#*$%&|<>"
SHORT_REPEAT_WORDS = 3

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " n_maximal_repeats long, longest_repeat long, covered_fraction double"
)


@dataclass(frozen=True)
class RepetitionThresholds:
    """Thresholds a document must meet to be kept.

    :param min_words: minimum word count.
    :param max_repeat_percent: maximum percentage of words in repeated trigrams.
    :param min_repeat_words: minimum length, in words, for a maximal repeat to count as a passage.
    :param max_covered_fraction: maximum fraction of word characters in repeated passages.
    :param max_longest_repeat: maximum length, in words, of a repeated passage.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_repeat_words: int = 8
    max_covered_fraction: float = 0.3
    max_longest_repeat: int = 200


def _compute_metrics(documents: pa.Array, min_repeat_words: int) -> corpus.Columns:
    data, byte_offsets = texts.flatten(documents)
    vocabulary, word_ids, offsets = texts.split_words(documents)
    doc_indices = arrays.segment_ids(offsets)
    # Give each document a disjoint alphabet so the whole batch needs only one suffix sort.
    symbols = doc_indices * len(vocabulary) + word_ids
    suffix_array = np.empty(len(symbols), np.int64)
    suffix_array[suffix_arrays.suffix_ranks(symbols, offsets) - 1] = np.arange(
        len(symbols)
    )
    lcp = suffix_arrays.build_lcp_array(symbols, offsets, suffix_array)

    repeat_ranks = np.flatnonzero(lcp >= SHORT_REPEAT_WORDS)
    ngram_starts = np.concatenate(
        [suffix_array[repeat_ranks - 1], suffix_array[repeat_ranks]]
    )
    ngram_mask = arrays.spans_to_mask(
        ngram_starts, ngram_starts + SHORT_REPEAT_WORDS, len(symbols)
    )

    repeats = suffix_arrays.maximal_repeats(
        symbols, offsets, suffix_array, lcp, min_repeat_words
    )
    passage_mask = arrays.spans_to_mask(
        repeats.starts, repeats.starts + repeats.lengths, len(symbols)
    )
    longest_repeat = np.zeros(len(documents), np.int64)
    np.maximum.at(longest_repeat, doc_indices[repeats.starts], repeats.lengths)

    word_lengths = pc.utf8_length(vocabulary.view(pa.string())).to_numpy()[word_ids]
    word_chars = arrays.segment_sums(word_lengths, offsets)
    lines_by_doc = map(texts.non_blank_lines, documents.to_pylist())
    return {
        "n_words": np.diff(offsets),
        "word_chars": word_chars,
        "n_symbols": arrays.segment_sums(
            texts.byte_lookup_table(SYMBOLS).take(data), byte_offsets
        ),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_doc],
        "n_repeat_words": arrays.segment_sums(ngram_mask, offsets),
        "n_maximal_repeats": np.bincount(
            doc_indices[repeats.examples], minlength=len(documents)
        ),
        "longest_repeat": longest_repeat,
        "covered_fraction": arrays.segment_sums(word_lengths * passage_mask, offsets)
        / np.maximum(word_chars, 1),
    }


def evaluate_repetition(
    docs: DataFrame, limits: RepetitionThresholds = RepetitionThresholds()
) -> DataFrame:
    """Add repetition metrics and the ``base_failed`` and ``kept`` flags to each document.

    The base metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``; a document that is too short or has too many repeated words fails on these
    alone. The other metrics describe repeated passages: ``n_maximal_repeats``, ``longest_repeat``
    (in words) and ``covered_fraction``. Occurrences may overlap, and the first one is also counted.

    Null or empty text has all metrics set to zero and fails as too short. Thresholds are inclusive.
    The package's rules for malformed input apply.
    """
    with_metrics = corpus.with_arrow_columns(
        docs,
        partial(_compute_metrics, min_repeat_words=limits.min_repeat_words),
        [corpus.to_utf8_bytes()],
        _METRICS_SCHEMA,
        portion_bytes=2 * texts.CHUNK_BYTES,
    )
    base_failed = (col("n_words") < limits.min_words) | (
        100 * col("n_repeat_words") > limits.max_repeat_percent * col("n_words")
    )
    within_limits = (col("covered_fraction") <= limits.max_covered_fraction) & (
        col("longest_repeat") <= limits.max_longest_repeat
    )
    return with_metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_limits}
    )
