"""Query functions ``(spark, data_dir) -> DataFrame`` that run the operators with default settings.

Each runs over the whole table and returns one narrow row per document or piece, with digests in
place of texts, so that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from starstream.llm import crf
from starstream.llm.corpus import read_documents, read_labels
from starstream.llm.language_model import score_documents
from starstream.llm.line_quality import fit_quality_model, score_quality
from starstream.llm.mixing import plan_mix
from starstream.llm.packing import pack_documents
from starstream.llm.repetition import evaluate_repetition
from starstream.llm.secret_scan import GENERIC_RULES, scan_secrets
from starstream.llm.simhash import near_duplicate_groups
from starstream.llm.substring_dedup import remove_repeated_passages


def held_out(n_buckets: int) -> Column:
    """Flag one in ``n_buckets`` documents by id hash, deterministically across runs and engines."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_buckets == 0, lit(False))


def standard_weights() -> Column:
    """Return weights that cycle through 1, 2, 3 over the sources in name order."""
    return col("source_rank") % 3 + 1


def standard_quality_model(docs: DataFrame, data_dir: str) -> crf.LinearChainCRF:
    """Train a quality model on the labels in ``data_dir``, holding out 20% for evaluation."""
    return fit_quality_model(
        docs, read_labels(docs.sparkSession, data_dir).filter(~held_out(5))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of at least 200 bytes and summarize the result per document."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the filters."""
    return evaluate_repetition(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_maximal_repeats",
        "longest_repeat",
        "covered_fraction",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized mix and return each document's sampled word count and placements."""
    plan = plan_mix(read_documents(spark, data_dir), standard_weights())
    placements = transform(
        "placements", lambda p: concat_ws(":", p["shard"], p["position"])
    )
    return plan.withColumn("placements", array_join(placements, ","))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the secrets in each document; the digest covers only generic rule matches."""
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_spans(filter_secrets(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on 90% of the documents and score all documents."""
    return score_documents(read_documents(spark, data_dir), held_out(10))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the location of each piece."""
    return pack_documents(read_documents(spark, data_dir)).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on 80% of the labelled documents and score all documents."""
    docs = read_documents(spark, data_dir)
    return score_quality(docs, standard_quality_model(docs, data_dir)).select(
        "doc_id", held_out(5).alias("held_out"), "score", "predicted"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))
