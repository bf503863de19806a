"""Jobs on the raw log: compaction, delivery audits, capture lag and sizing."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starstream.functions import json_values as js
from starstream.functions import times
from starstream.functions.text import first_non_empty
from starstream.model import ARRIVAL_DAY, ARRIVAL_ORDER, MESSAGE_ID
from starstream.operators.envelope import decode, decode_events
from starstream.operators.rows import (
    count_distinct_messages,
    extend,
    block_filter_pushdown,
    get_latest_per_key,
    project,
    aggregate_by,
    union_all,
    with_preceding_aggregate,
)
from starstream.sources.inputs import CHANGE_LOG
from starstream.sources.scratch import stage
from starstream.sources.warehouse import Warehouse

COMPACTED_LOG = replace(CHANGE_LOG, name="compacted_log")

OFFSETS_PER_SLICE = 50_000
# The relative rank error of approx_percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
# 2^14 registers give a standard error of 0.8 percent.
HLL_PRECISION_BITS = 14


def describe_envelopes(log: DataFrame) -> DataFrame:
    """Return one row per message with its kind and, for events, source metadata and field names."""
    event_columns = {
        "source_database": first_non_empty("body.source.db", "body.source.database"),
        "source_schema": "body.source.schema",
        **{
            name: name for name in ("source_table", "op", "event_ts", "source_position")
        },
        "image_fields": "sort_array(array_distinct(map_keys(fields)))",
    }
    output_columns = {
        name: f"IF(kind = 'event', {sql}, NULL)" for name, sql in event_columns.items()
    }
    return project(
        decode(log, js.STRING_MAP_TYPE), *MESSAGE_ID, "kind", **output_columns
    ).distinct()


def compact(log: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the latest message per topic and key, unless it is a tombstone, and return a summary.

    ``superseded`` counts the key's other messages. Messages without a key are excluded.
    """
    key_columns = ["topic", "msg_key"]
    keyed_messages = log.filter("msg_key IS NOT NULL")
    latest = get_latest_per_key(keyed_messages, key_columns).filter(
        "msg_value IS NOT NULL"
    )
    compacted = warehouse.table(COMPACTED_LOG).rewrite(latest)
    with_size = extend(compacted, value_bytes="CAST(octet_length(msg_value) AS BIGINT)")
    return project(
        with_size.join(
            count_distinct_messages(keyed_messages, key_columns, {"messages": "true"}),
            key_columns,
        ),
        *MESSAGE_ID,
        "arrived_at",
        "value_bytes",
        superseded="messages - 1",
    )


def describe_archive(archived: DataFrame) -> DataFrame:
    """Summarize messages, tombstones, bytes and offset range by topic, day and partition."""
    return aggregate_by(
        archived,
        "topic",
        "arrival_day",
        "msg_partition",
        messages="count(*)",
        tombstones="count_if(msg_value IS NULL)",
        value_bytes="coalesce(sum(octet_length(msg_value)), 0)",
        first_offset="min(msg_offset)",
        last_offset="max(msg_offset)",
    )


def audit_delivery(log: DataFrame) -> DataFrame:
    """Count delivered rows, distinct messages, resent values and out-of-order events per topic.

    An event is out of order if one with the same key and a later event time arrived before it.
    Values are compared by SHA-256 digest to avoid shuffling the full payloads.
    """
    hashed = project(
        decode(log),
        *ARRIVAL_ORDER,
        "msg_key",
        digest="unhex(sha2(msg_value, 256))",
        event_ts="IF(kind = 'event', event_ts, NULL)",
    )
    messages = stage(aggregate_by(hashed, *hashed.columns, copies="count(*)"))
    delivery_counts = aggregate_by(
        messages,
        "topic",
        delivered_rows="sum(copies)",
        messages="count(*)",
        resent_messages="count(digest) - count(DISTINCT digest)",
    )
    events = messages.filter("msg_key IS NOT NULL AND event_ts IS NOT NULL")
    out_of_order_counts = aggregate_by(
        with_preceding_aggregate(
            events, "newest", F.max, "event_ts", ["topic", "msg_key"]
        ),
        "topic",
        out_of_order_events="count_if(event_ts < newest)",
    )
    all_counts = union_all([delivery_counts, out_of_order_counts])
    totals = {
        name: f"coalesce(sum({name}), 0)"
        for name in all_counts.columns
        if name != "topic"
    }
    return aggregate_by(all_counts, "topic", **totals)


def find_offset_gaps(log: DataFrame) -> DataFrame:
    """Find missing offset ranges per partition, with the arrival times before and after each gap.

    Transaction markers and compaction also leave gaps, so a gap does not prove data loss.
    The two timestamps bound the range to replay from another copy of the log.
    """
    with_previous = with_preceding_aggregate(
        log.select(*ARRIVAL_ORDER).distinct(),
        "previous",
        F.max,
        "struct(msg_offset, arrived_at)",
        keys=["topic", "msg_partition"],
        order=["msg_offset"],
        slice_by=f"msg_offset DIV {OFFSETS_PER_SLICE}",
    )
    return project(
        with_previous.filter("msg_offset > previous.msg_offset + 1"),
        "topic",
        "msg_partition",
        first_missing_offset="previous.msg_offset + 1",
        last_missing_offset="msg_offset - 1",
        arrived_before="previous.arrived_at",
        arrived_after="arrived_at",
    )


def compute_capture_lag(log: DataFrame) -> DataFrame:
    """Compute percentile and maximum commit-to-arrival lag in milliseconds per topic and day."""
    commit_millis = f"nullif({js.as_strict_integer('body.source.ts_ms')}, 0)"
    lag_sql = f"try_subtract({times.epoch_millis('arrived_at')}, {commit_millis})"
    lags = project(
        decode_events(log), *MESSAGE_ID, arrival_day=ARRIVAL_DAY, lag_ms=lag_sql
    )
    percentiles = (
        f"approx_percentile(lag_ms, array(0.5, 0.95, 0.99), {PERCENTILE_ACCURACY})"
    )
    return aggregate_by(
        block_filter_pushdown(lags, "lag_ms").filter("lag_ms IS NOT NULL").distinct(),
        "topic",
        "arrival_day",
        event_count="count(*)",
        p50_lag_ms=f"{percentiles}[0]",
        p95_lag_ms=f"{percentiles}[1]",
        p99_lag_ms=f"{percentiles}[2]",
        max_lag_ms="max(lag_ms)",
    )


def estimate_distinct_keys(log: DataFrame) -> DataFrame:
    """Count messages and estimate daily and cumulative distinct keys per topic and day.

    The cumulative estimate is the union of the daily HyperLogLog sketches, avoiding another scan.
    """
    group_keys = ["topic", "arrival_day"]
    with_day = extend(log, arrival_day=ARRIVAL_DAY)
    # The sketch ignores empty input, so prepend a byte to count empty keys too.
    sketches = aggregate_by(
        with_day,
        *group_keys,
        keys=f"hll_sketch_agg(concat(X'00', msg_key), {HLL_PRECISION_BITS})",
    )
    cumulative_sketch = (
        "hll_union_agg(keys) OVER (PARTITION BY topic ORDER BY arrival_day)"
    )
    return project(
        count_distinct_messages(with_day, group_keys, {"messages": "true"}).join(
            sketches, group_keys
        ),
        *group_keys,
        "messages",
        keys_that_day="hll_sketch_estimate(keys)",
        keys_to_date=f"hll_sketch_estimate({cumulative_sketch})",
    )
