"""Convert exported source rows to snapshot events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starstream.functions import times
from starstream.functions.text import quote
from starstream.operators.rows import project, union_all

# The `source` field that holds the log position for each database engine.
POSITION_FIELD_BY_ENGINE = {
    "postgres": "lsn",
    "mysql": "pos",
    "oracle": "scn",
    "mongo": "ord",
}


def get_collection_topic(collection: str, topics: Sequence[str]) -> str:
    """Return the unique ``<prefix>.<engine>.<collection>`` topic for a collection."""
    matching_topics = [topic for topic in topics if topic.endswith(f".{collection}")]
    if "." not in collection or len(matching_topics) != 1:
        raise ValueError(
            f"{collection!r} is not carried by exactly one subscribed topic"
        )
    return matching_topics[0]


def _build_collection_snapshot(
    source_rows: DataFrame, collection: str, topic: str
) -> DataFrame:
    engine = topic.removesuffix(f".{collection}").rpartition(".")[2]
    position_field = POSITION_FIELD_BY_ENGINE.get(engine, "lsn")
    table = quote(collection.partition(".")[2])
    envelope_sql = f"""named_struct(
        'op', 'r',
        'after', row_json,
        'source', named_struct('table', {table}, '{position_field}', log_position),
        'ts_ms', {times.epoch_millis("exported_at")})"""
    return project(
        source_rows.filter(f"data_collection = {quote(collection)}"),
        topic=quote(topic),
        msg_partition="hash(row_key) & 2147483647",
        msg_offset="shiftrightunsigned(xxhash64(row_key), 1)",
        msg_key="CAST(to_json(struct(row_key)) AS BINARY)",
        msg_value=f"CAST(to_json({envelope_sql}) AS BINARY)",
        arrived_at="exported_at",
    )


def build_snapshot_messages(
    source_rows: DataFrame, collections: Sequence[str], topics: Sequence[str]
) -> DataFrame:
    """Build one snapshot read event, in the log's schema, for each row of the collections.

    These messages never pass through a broker. Their partition and offset are hashes of the row
    key, so they are stable across runs and can trace a dead letter back to its source row.
    """
    if not collections:
        raise ValueError("name at least one collection to snapshot")
    return union_all(
        _build_collection_snapshot(
            source_rows, collection, get_collection_topic(collection, topics)
        )
        for collection in dict.fromkeys(collections)
    )
