"""Exact corpus token counts and the fixed-size symbol vocabulary used as model input.

The most frequent words get dedicated symbols. Every other word is bucketed by its *shape*, a hash
of its first byte and last two bytes, and is distinguished within that bucket by its count.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, floor, log2

from starstream.llm import arrays, corpus, texts
from starstream.llm.gru import END_SYMBOL

# Additive smoothing applied to every count, including those of unseen words.
SMOOTHING = 0.1

# End-of-document token. Words are never empty, so it cannot collide with one.
_END_TOKEN = b""


class Vocabulary(NamedTuple):
    """The bounded subset of the token counts that is sent to every task.

    ``words`` holds the end token followed by the common words by descending ``counts``; the first
    ``own_symbols`` entries have dedicated symbols. ``masses`` holds each symbol's smoothed count.
    """

    words: pa.Array
    counts: np.ndarray
    own_symbols: int
    masses: np.ndarray
    n_tokens: int
    n_distinct: int


def _lower_case_words(documents: pa.Array) -> texts.Words:
    return texts.split_words(
        pc.ascii_lower(documents.cast(pa.binary()).view(pa.string()))
    )


def _hash_word_shapes(words: pa.Array, n_buckets: int) -> np.ndarray:
    data, offsets = texts.flatten(words)
    first_idx = offsets[:-1]
    last_idx = offsets[1:] - 1
    shape_bytes = data[
        np.column_stack([first_idx, np.maximum(last_idx - 1, first_idx), last_idx])
    ]
    return (
        arrays.rolling_hashes(shape_bytes.ravel(), 3)[::3] % np.uint64(n_buckets)
    ).astype(np.int32)


def _count_batches(
    batches: Iterator[pa.RecordBatch], shapes: int
) -> Iterator[corpus.Columns]:
    for batch in batches:
        distinct_words, codes, _ = _lower_case_words(batch["text"])
        yield {"word": [_END_TOKEN], "shape": [-1], "count": [len(batch)]}
        yield {
            "word": distinct_words,
            "shape": _hash_word_shapes(distinct_words, shapes),
            "count": np.bincount(codes),
        }


def count_tokens(docs: DataFrame, shapes: int) -> DataFrame:
    """Return (word, shape, count) for all tokens, pre-aggregating each batch before the shuffle."""
    partial_counts = corpus.map_batches(
        docs.select(corpus.to_utf8_bytes().alias("text")),
        partial(_count_batches, shapes=shapes),
        "word binary, shape int, count long",
    )
    return corpus.stage(
        partial_counts.groupBy("word", "shape").agg(F.sum("count").alias("count"))
    )


def _most_frequent_words(word_counts: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` of the most frequent words, using a histogram to avoid a full sort."""
    level = floor(8 * log2("count"))
    histogram = (
        word_counts.groupBy(level.alias("level"))
        .count()
        .orderBy(desc("level"))
        .collect()
    )
    remaining, cutoff_level = limit, -1
    for row in histogram:
        remaining -= row["count"]
        if remaining < 0:
            cutoff_level = row["level"]
            break
    top_words = word_counts.filter(level > cutoff_level).toArrow()
    return top_words.sort_by([("count", "descending"), ("word", "ascending")])


def build_vocabulary(
    counts: DataFrame, n_word_symbols: int, shapes: int, max_common_words: int
) -> Vocabulary:
    """Build the vocabulary. The data collected is bounded by the arguments, not by corpus size."""
    shape_totals = counts.groupBy("shape").agg(F.sum("count"), count("*")).collect()
    top_words = _most_frequent_words(counts.filter("shape >= 0"), max_common_words)
    # Each shape reserves one pseudocount for unseen words.
    masses = np.full(n_word_symbols + shapes, SMOOTHING)
    n_end_tokens = 0
    for shape, n_tokens, n_distinct in shape_totals:
        if shape < 0:
            n_end_tokens = n_tokens
        else:
            masses[n_word_symbols + shape] += n_tokens + SMOOTHING * n_distinct

    common_counts = np.append(n_end_tokens, top_words["count"].to_numpy())
    word_masses = common_counts[:n_word_symbols] + SMOOTHING
    masses[: len(word_masses)] = word_masses
    np.subtract.at(
        masses,
        n_word_symbols + top_words["shape"].to_numpy()[: len(word_masses) - 1],
        word_masses[1:],
    )
    return Vocabulary(
        words=pa.concat_arrays(
            [pa.array([_END_TOKEN]), *top_words["word"].cast(pa.binary()).chunks]
        ),
        counts=common_counts,
        own_symbols=n_word_symbols,
        masses=masses,
        n_tokens=sum(n_tokens for _, n_tokens, _ in shape_totals),
        n_distinct=sum(n_distinct for _, _, n_distinct in shape_totals),
    )


ENCODED_SCHEMA = (
    "symbols binary, n_tokens long, log_masses double,"
    " n_known long, log_counts double, rare_words array<binary>"
)


def encode(documents: pa.Array, vocabulary: Vocabulary) -> corpus.Columns:
    """Encode each document as 16-bit symbols and sum their log10 masses.

    ``n_known`` and ``log_counts`` cover the end token and the common words. ``rare_words`` must be
    looked up separately in the full token count table.
    """
    distinct_words, codes, offsets = _lower_case_words(documents)
    ranks = (
        pc.index_in(distinct_words, value_set=vocabulary.words).fill_null(-1).to_numpy()
    )
    n_word_symbols = vocabulary.own_symbols
    is_common = ranks >= 0
    shapes = _hash_word_shapes(distinct_words, len(vocabulary.masses) - n_word_symbols)
    symbols = np.where(
        is_common & (ranks < n_word_symbols), ranks, n_word_symbols + shapes
    ).astype(np.uint16)

    def sum_logs_per_document(values: np.ndarray) -> np.ndarray:
        word_log_sums = arrays.segment_sums(
            np.log10(values)[codes], offsets, np.float64
        )
        return word_log_sums + np.log10(vocabulary.masses[END_SYMBOL])

    rare_indices = np.flatnonzero(~is_common[codes])
    rare_offsets = np.searchsorted(rare_indices, offsets)
    symbol_offsets = offsets + np.arange(len(offsets))
    return {
        "symbols": texts.binary_array(
            np.insert(symbols[codes], offsets[1:], END_SYMBOL), symbol_offsets
        ),
        "n_tokens": np.diff(symbol_offsets),
        "log_masses": sum_logs_per_document(vocabulary.masses[symbols]),
        "n_known": np.diff(offsets - rare_offsets)
        + (vocabulary.counts[END_SYMBOL] > 0),
        "log_counts": sum_logs_per_document(
            np.where(is_common, vocabulary.counts[ranks] + SMOOTHING, 1)
        ),
        "rare_words": pa.ListArray.from_arrays(
            pa.array(rare_offsets, pa.int32()), distinct_words.take(codes[rare_indices])
        ),
    }
