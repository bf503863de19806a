"""Tracking of the change log offsets a job has consumed, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession

from starstream.model import TableSpec
from starstream.operators.rows import extend, project, aggregate_by
from starstream.sources.table import Table

_OFFSET_BITMAPS = TableSpec(
    name="consumed_offsets",
    columns={
        "topic": "string",
        "msg_partition": "int",
        **dict.fromkeys(("stretch", "word", "bits"), "bigint"),
    },
    key=("topic", "msg_partition", "stretch", "word"),
    partition_by=("stretch",),
)
# Each `stretch` covers about a million offsets. The value wraps around to cap the partition count.
_BITMAP_INDEX_EXPRS = {
    "stretch": "shiftright(msg_offset, 20) & 16383",
    "word": "shiftright(msg_offset, 6)",
}
_BIT_MASK = "shiftleft(1L, CAST(msg_offset & 63 AS INT))"


class ConsumedOffsets:
    """Bitmap of consumed offsets, 64 per row. A batch reads only the partitions for its offsets."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, _OFFSET_BITMAPS)

    def without(self, log: DataFrame) -> DataFrame:
        """Filter out messages that are already marked as consumed."""
        if not self._table.exists():
            return log
        indexed = extend(log, **_BITMAP_INDEX_EXPRS)
        joined = indexed.join(
            self._table.read(touching=indexed), list(_OFFSET_BITMAPS.key), "left"
        )
        return joined.filter(f"coalesce(bits, 0) & {_BIT_MASK} = 0").selectExpr(
            *log.columns
        )

    def record(self, messages: DataFrame) -> None:
        """Mark the messages as consumed. This operation is idempotent."""
        new_bits = project(
            messages, "topic", "msg_partition", **_BITMAP_INDEX_EXPRS, bits=_BIT_MASK
        )
        self._table.transform(
            lambda existing: aggregate_by(
                existing.union(new_bits), *_OFFSET_BITMAPS.key, bits="bit_or(bits)"
            ),
            new_bits,
        )
