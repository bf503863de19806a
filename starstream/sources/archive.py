"""File archive of the raw change log, for rebuilding tables after log retention expires."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from starstream.model import ARRIVAL_DAY, MESSAGE_ID, TableSpec
from starstream.operators.rows import extend, merge_duplicates, project
from starstream.sources.inputs import CHANGE_LOG
from starstream.sources.scratch import stage
from starstream.sources.table import Table

_ARCHIVE = TableSpec(
    name="log_archive",
    columns={**CHANGE_LOG.columns, "arrival_day": "date"},
    key=MESSAGE_ID,
    partition_by=("topic", "arrival_day"),
    cluster_by=("msg_partition", "msg_offset"),
)
_PARTITION_STRUCT = f"struct({', '.join(_ARCHIVE.partition_by)})"


def _filter_changed_partitions(messages: DataFrame, existing: DataFrame) -> DataFrame:
    """Filter to the topic/day partitions that contain new messages, without shuffling payloads.

    Messages are identified by log position. The content hash detects reused offsets.
    """
    content_hash = "xxhash64(arrived_at, msg_key, msg_key IS NULL, msg_value)"
    join_key = f"struct({_PARTITION_STRUCT} AS folder, msg_partition, msg_offset, {content_hash} AS content)"
    incoming_keys, existing_keys = (
        project(df, message=join_key) for df in (messages, existing)
    )
    new_keys = incoming_keys.join(existing_keys.hint("merge"), "message", "left_anti")
    changed_partitions = stage(new_keys.select("message.folder").distinct())
    return messages.join(
        broadcast(changed_partitions),
        expr(f"{_PARTITION_STRUCT} = folder"),
        "left_semi",
    )


class LogArchive:
    """Deduplicated archive of unmodified messages, partitioned by topic and arrival day."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._table = Table(spark, path, _ARCHIVE)

    def write(self, log: DataFrame) -> None:
        """Archive the log, rewriting partitions with new messages and preserving existing rows."""
        messages = extend(log, arrival_day=ARRIVAL_DAY).selectExpr(*_ARCHIVE.columns)
        if self._table.exists():
            messages = _filter_changed_partitions(
                messages, self._table.read(touching=messages)
            )

        def merge_messages(existing: DataFrame) -> DataFrame:
            return merge_duplicates(
                existing.union(messages), MESSAGE_ID, lambda df: df.distinct()
            )

        self._table.transform(merge_messages, touching=messages)

    def read(self) -> DataFrame:
        """Read the archive with the change log schema plus ``arrival_day`` for partition pruning."""
        if not self._table.exists():
            raise FileNotFoundError(f"nothing is archived in {self._path}")
        return self._table.read()
