"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages but the last pass their input columns
through, regardless of column names. Empty input produces empty output; for other edge cases, see
the docstring of the stage's operator.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, size, struct, when

from starstream.llm import corpus
from starstream.llm.line_quality import score_quality
from starstream.llm.mixing import mix_sources
from starstream.llm.packing import pack_documents
from starstream.llm.queries import standard_quality_model, standard_weights
from starstream.llm.secret_scan import scan_secrets
from starstream.llm.simhash import drop_near_duplicates


def _select_with_original_row(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as a struct, so operator output cannot overwrite it."""
    return docs.select(*columns, struct("*").alias("document"))


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and empty texts."""
    scored = score_quality(
        _select_with_original_row(docs, "text"), standard_quality_model(docs, sf_dir)
    )
    return scored.filter("predicted = 1").select("document.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id from each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``; other rows are unchanged."""
    redacted = col("document").withField("text", col("redacted_text"))
    if "n_chars" in docs.columns:
        length = F.length("redacted_text").cast(docs.schema["n_chars"].dataType)
        redacted = redacted.withField("n_chars", length)
    document = when(size("secrets") > 0, redacted).otherwise(col("document"))
    scanned = scan_secrets(_select_with_original_row(docs, "text"))
    return scanned.select(document.alias("document")).select("document.*")


def resample_by_source_weight(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents by source weight into shuffled shards, with up to three copies of each."""
    mixed = mix_sources(
        _select_with_original_row(docs, "doc_id", "text", "source"), standard_weights()
    )
    return mixed.select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences, with token ids and their checksum per segment."""
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", deduplicate_documents),
    ("secret_scans", redact_secrets),
    ("source_mixing", resample_by_source_weight),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, staging each result in the shared folder."""
    docs = corpus.read_documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = corpus.stage(stage_fn(spark, docs, sf_dir))
    return docs
