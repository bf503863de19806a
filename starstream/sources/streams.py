"""Streaming sources: a Kafka cluster or a landing directory of Parquet files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from starstream.functions import times
from starstream.model import TableSpec
from starstream.operators.rows import project

# By default, Spark skips files more than a week older than the newest file.
_MAX_FILE_AGE = "365000d"


def read_folder_stream(
    spark: SparkSession, folder: str, table: TableSpec, max_batch_bytes: int = 0
) -> DataFrame:
    """Stream Parquet files recursively from ``folder``, regardless of file age.

    Each micro-batch reads the oldest unprocessed files, up to about ``max_batch_bytes``
    (0 means no limit).
    """
    options = {"recursiveFileLookup": True, "maxFileAge": _MAX_FILE_AGE}
    if max_batch_bytes:
        options["maxBytesPerTrigger"] = max_batch_bytes
    return spark.readStream.schema(table.schema).options(**options).parquet(folder)


def from_kafka(records: DataFrame) -> DataFrame:
    """Map records from Spark's Kafka source to the change log schema."""
    return project(
        records,
        "topic",
        msg_partition="partition",
        msg_offset="offset",
        msg_key="key",
        msg_value="value",
        arrived_at=times.from_epoch_millis("unix_millis(timestamp)"),
    )


def kafka_options(
    bootstrap_servers: str, topics: Sequence[str] | None
) -> dict[str, str]:
    """Build options to read only committed messages, starting from the earliest offsets.

    Subscribes to all non-internal topics if no ``topics`` are given.
    """
    # Kafka's internal topics start with two underscores.
    subscription = (
        {"subscribe": ",".join(topics)} if topics else {"subscribePattern": "(?!__).*"}
    )
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "kafka.isolation.level": "read_committed",
        "startingOffsets": "earliest",
        **subscription,
    }


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Sequence[str] | None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the topics as one change log stream. Requires Spark's Kafka connector on the classpath.

    ``options`` are passed to the connector, e.g. ``maxOffsetsPerTrigger`` or a security protocol.
    """
    reader = spark.readStream.format("kafka").options(
        **kafka_options(bootstrap_servers, topics)
    )
    return from_kafka(reader.options(**(options or {})).load())
