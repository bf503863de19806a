"""Score documents with a recurrent language model trained on the corpus itself.

The network in :mod:`starstream.llm.gru` predicts the next symbol, and the exact counts from
:mod:`starstream.llm.vocabulary` give each word's probability within that symbol. Training is one
epoch split into a few rounds. In each round, every task trains a model replica on its partition and
the replicas' weights are averaged. A failed task is retried from the round's initial weights.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from starstream.llm import corpus, gru, texts
from starstream.llm.vocabulary import (
    ENCODED_SCHEMA,
    SMOOTHING,
    Vocabulary,
    count_tokens,
    encode,
    build_vocabulary,
)

_WEIGHTED_SUM_SCHEMA = "tokens long, weights binary"
_NUM_PARTIAL_SUMS = 16


@dataclass(frozen=True)
class ModelSettings:
    """Model and training hyperparameters.

    :param units: the hidden state and embedding dimension.
    :param classes: the number of classes in the output layer.
    :param class_size: the number of symbols per class.
    :param shapes: the number of symbols reserved for rarer words.
    :param common_words: the maximum number of word counts to broadcast; the rest are joined.
    :param steps: the window length for truncated backpropagation.
    :param rounds: the number of weight averaging rounds in the single epoch.
    :param learning_rate: the initial learning rate, which decays linearly across rounds.
    """

    units: int = 16
    classes: int = 32
    class_size: int = 64
    shapes: int = 1024
    common_words: int = 2**18
    steps: int = 16
    rounds: int = 4
    learning_rate: float = 0.02
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.shapes < self.classes * self.class_size <= 2**16:
            raise ValueError("need 0 < shapes < classes * class_size <= 65536")


def _unpack_symbols(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = texts.flatten(packed)
    return data.view(np.uint16), offsets // 2


def _train_partition(
    batches: Iterator[pa.RecordBatch], weights: gru.Weights, steps: int, rate: float
) -> Iterator[corpus.Columns]:
    """Train on one partition and yield its token count and the weights scaled by that count."""
    n_tokens = 0

    def iter_streams() -> Iterator[np.ndarray]:
        nonlocal n_tokens
        for batch in batches:
            symbols, _ = _unpack_symbols(batch["symbols"])
            n_tokens += len(symbols)
            yield symbols

    trained_weights = (
        gru.train(weights, iter_streams(), steps, rate).flat().astype(np.float64)
    )
    if n_tokens:
        yield {
            "tokens": [n_tokens],
            "weights": [(trained_weights * n_tokens).tobytes()],
        }


def _sum_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[corpus.Columns]:
    n_tokens, total = 0, 0.0
    for batch in batches:
        for row in batch.to_pylist():
            n_tokens = n_tokens + row["tokens"]
            total = total + np.frombuffer(row["weights"])
    if n_tokens:
        yield {"tokens": [n_tokens], "weights": [total.tobytes()]}


def _fit(
    train_df: DataFrame, symbol_counts: np.ndarray, settings: ModelSettings
) -> gru.Weights:
    frequencies = symbol_counts.reshape(settings.classes, settings.class_size)
    weights = gru.init_weights(frequencies, settings.units, settings.seed)
    for round_index in range(settings.rounds):
        rate = settings.learning_rate * (1 - round_index / settings.rounds)
        replicas_df = corpus.map_batches(
            train_df.filter(col("round") == round_index).select("symbols"),
            partial(_train_partition, weights=weights, steps=settings.steps, rate=rate),
            _WEIGHTED_SUM_SCHEMA,
        )
        sums = corpus.map_batches(
            replicas_df.repartition(_NUM_PARTIAL_SUMS),
            _sum_weights,
            _WEIGHTED_SUM_SCHEMA,
        ).collect()
        if sums:
            mean = sum(np.frombuffer(row.weights) for row in sums) / sum(
                row.tokens for row in sums
            )
            weights = weights.view(mean.astype(np.float32))
    return weights


def _rare_word_counts(encoded_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Aggregate the counts of non-broadcast words per row. Frequent words are not looked up here."""
    return (
        encoded_df.select("row", explode("rare_words").alias("word"))
        .join(counts_df.select("word", "count"), "word", "left")
        .groupBy("row")
        .agg(
            count("count").alias("rare_known"),
            F.sum(log10(coalesce("count", lit(0)) + SMOOTHING)).alias(
                "rare_log_counts"
            ),
        )
    )


def _score_batch(packed: pa.Array, weights: gru.Weights) -> corpus.Columns:
    return {
        "log_symbols": gru.log_likelihoods(weights, *_unpack_symbols(packed))
        / np.log(10)
    }


def score_documents(
    docs: DataFrame, held_out: Column, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train on all documents that are not ``held_out``, then score every document in full.

    Tokens are the ASCII-lowercased words plus one end token. The result contains doc_id, held_out,
    n_tokens, n_known (seen in training), train_tokens, the model's perplexity, and two log10
    probabilities: ``base_score`` from smoothed unigram counts and ``score`` from the model.

    A null or empty text yields only the end token. Training includes rows where ``held_out`` is
    null and does not deduplicate rows. With no training data, all symbols are equally likely.
    When assigning symbols, ties in word count are broken by byte order. The package's conventions
    for irregular input apply.
    """
    df = docs.select("doc_id", "text", coalesce(held_out, lit(False)).alias("held_out"))
    counts_df = count_tokens(df.filter("NOT held_out"), settings.shapes)
    n_dedicated_symbols = settings.classes * settings.class_size - settings.shapes
    vocab = build_vocabulary(
        counts_df, n_dedicated_symbols, settings.shapes, settings.common_words
    )
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(tuple(vocab))
    encoded_df = corpus.with_arrow_columns(
        df,
        lambda documents: encode(documents, Vocabulary(*vocab_broadcast.value)),
        [corpus.to_utf8_bytes()],
        ENCODED_SCHEMA,
        portion_bytes=None,
    )
    encoded_df = corpus.stage(
        encoded_df.drop("text")
        .withColumn("row", monotonically_increasing_id())
        .withColumn("round", pmod(xxhash64("doc_id"), lit(settings.rounds)))
    )

    weights = _fit(encoded_df.filter("NOT held_out"), vocab.masses, settings)
    scored_df = corpus.with_arrow_columns(
        encoded_df,
        partial(_score_batch, weights=weights),
        [col("symbols")],
        "log_symbols double",
        portion_bytes=None,
    )
    log_counts = col("log_counts") + coalesce("rare_log_counts", lit(0.0))
    log_total = float(np.log10(vocab.n_tokens + SMOOTHING * (vocab.n_distinct + 1)))
    score = col("log_symbols") + log_counts - col("log_masses")
    return scored_df.join(
        _rare_word_counts(encoded_df, counts_df), "row", "left"
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("n_known") + coalesce("rare_known", lit(0))).alias("n_known"),
        lit(vocab.n_tokens).cast("long").alias("train_tokens"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
    )
