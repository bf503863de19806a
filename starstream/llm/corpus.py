"""Corpus table readers and Spark helpers shared by the operators."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starstream.llm.memory import with_memory_reuse
from starstream.llm.texts import CHUNK_BYTES, chunk_batch
from starstream.sources import scratch
from starstream.sources.inputs import repartition_for_parsing

Columns = Mapping[str, Any]

WORD = r"[^\x20\x09-\x0D]+"

# Default size limit for Arrow batches sent to a Python worker.
BATCH_BYTES = 8 * 2**20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table (doc_id, text, lang, source, n_chars)."""
    return repartition_for_parsing(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table (doc_id, quality, toxic), which covers a subset of the documents."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations table (conv_id, turn, role, text)."""
    return spark.read.parquet(f"{data_dir}/conversations.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with the empty string."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def to_utf8_bytes(column: str = "text") -> Column:
    return sanitize_text(column).cast("binary")


def document_key(*extra_columns: str) -> Column:
    """Build a non-null join key whose content hash distinguishes rows with the same ``doc_id``."""
    digest = xxhash64(sanitize_text(), *extra_columns)
    return struct(col("doc_id").cast("long").alias("doc_id"), digest.alias("digest"))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def stage(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` to shared storage and let Spark clean up the upstream shuffle files.

    An explicit shuffle cleanup setting on the session takes precedence.
    """
    conf = rows.sparkSession.conf
    if conf.get(_CLEANUP_SETTING, None) is not None:
        return scratch.stage(rows)
    conf.set(_CLEANUP_SETTING, "true")
    try:
        return scratch.stage(rows)
    finally:
        conf.unset(_CLEANUP_SETTING)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size to limit Python worker memory, unless it is already configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [columns[name] for name in schema.names], schema=schema
    )


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's size-limited Arrow batches; the row count may change."""
    _limit_arrow_batch_size(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return with_memory_reuse(
            _to_record_batch(cols, arrow_schema) for cols in func(batches)
        )

    return rows.mapInArrow(map_partition, schema)


def with_arrow_columns(
    rows: DataFrame,
    func: Callable[..., Columns],
    inputs: list[Column],
    schema: str,
    portion_bytes: int | None = CHUNK_BYTES,
) -> DataFrame:
    """Add columns computed by ``func`` from Arrow arrays of ``inputs``, one value per input row.

    Only ``inputs`` are sent to Python. If ``portion_bytes`` is None, batches are not chunked.
    """
    _limit_arrow_batch_size(rows.sparkSession)
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in map(pa.RecordBatch.from_struct_array, batches):
            for chunk in (
                chunk_batch(batch, portion_bytes) if portion_bytes else [batch]
            ):
                yield _to_record_batch(
                    func(*chunk.columns), arrow_schema
                ).to_struct_array()

    @arrow_udf(result_type)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return with_memory_reuse(process_batches(batches))

    temp_col = temp_column_name()
    input_struct = struct(
        *(column.alias(f"input_{n}") for n, column in enumerate(inputs))
    )
    # Mark the UDF nondeterministic so Spark does not inline it into a later filter and run it twice.
    rows = rows.withColumn(temp_col, compute_columns.asNondeterministic()(input_struct))
    return rows.withColumns({c: col(temp_col)[c] for c in arrow_schema.names}).drop(
        temp_col
    )
