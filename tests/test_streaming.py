"""Streaming job tests with edge-case micro-batch boundaries and a restart before each batch."""

import os
from datetime import datetime, timedelta
from functools import partial
from itertools import count

import pytest

from starstream.model import PAYMENTS
from starstream.operators import mapping
from starstream.operators.dead_letters import DEAD_LETTERS
from starstream.settings import LoadSettings
from starstream.sources import streams
from starstream.sources.inputs import CHANGE_LOG, METRIC_SAMPLES
from starstream.sources.table import Table
from starstream.streaming import aggregates, lag_notices, legacy, runner, star
from tests.awkward_data import write_table
from tests.messages import (
    column,
    order_line_event,
    log_from_changes,
    log_rows,
    payment_event,
    raw_message,
)

BILLING_SETTINGS = LoadSettings(mappings=(mapping.ORDER_ITEMS, mapping.PAYMENTS))


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes rows to the source directory and runs a job until caught up."""
    batch_ids = count()

    def run_batch(job, rows, table=CHANGE_LOG, age=timedelta()):
        batch_dir = tmp_path / "inbox" / str(next(batch_ids))
        batch_dir.mkdir(parents=True)
        write_table(batch_dir, table, rows)
        for path in batch_dir.iterdir():
            os.utime(path, ((datetime.now() - age).timestamp(),) * 2)
        runner.await_all(
            job(streams.read_folder_stream(spark, str(batch_dir.parent), table))
        )

    return run_batch


def test_redelivered_messages_are_deduplicated(warehouse, deliver):
    job = partial(star.load_stream, warehouse=warehouse, settings=BILLING_SETTINGS)
    rows = log_rows(
        order_line_event(),
        raw_message(b"?"),
        order_line_event(cents=100),
        payment_event("over"),
        payment_event("fine", cents=100),
    )
    for batch in (rows[:3], rows[:2], rows[2:]):
        deliver(job, batch)
    assert column(warehouse.read(PAYMENTS), "payment_id") == ["fine"]
    assert warehouse.read(DEAD_LETTERS).count() == 2


def test_stream_runs_until_stopped_when_drain_is_disabled(spark, warehouse, tmp_path):
    (tmp_path / "inbox").mkdir()
    write_table(tmp_path / "inbox", CHANGE_LOG, log_rows(payment_event()))
    log = streams.read_folder_stream(spark, str(tmp_path / "inbox"), CHANGE_LOG)
    query = star.load_stream(log, warehouse, BILLING_SETTINGS, drain=False)
    try:
        while not query.lastProgress:
            assert not query.awaitTermination(1)
        assert query.isActive and warehouse.read(PAYMENTS).count() == 1
    finally:
        query.stop()


def test_revenue_updates_when_replacement_fact_has_earlier_timestamp_and_lower_amount(
    warehouse, deliver
):
    job = partial(aggregates.revenue_stream, warehouse=warehouse)
    original, replacement = log_rows(
        order_line_event(cents=900, position=7, ts_ms=2_000),
        order_line_event(cents=400, position=7, ts_ms=1_000),
    )
    totals = []
    for row in (original, replacement, original):
        deliver(job, [row])
        (daily_revenue,) = warehouse.read(aggregates.DAILY_REVENUE).collect()
        totals.append(
            (
                daily_revenue.order_lines,
                daily_revenue.gross_revenue,
                daily_revenue.last_event_ts.second,
            )
        )
    assert totals == [(1, 9, 2), (1, 4, 1), (1, 4, 1)]


def test_revenue_does_not_rewrite_earlier_state_partitions_of_same_day(
    spark, warehouse, deliver
):
    job = partial(aggregates.revenue_stream, warehouse=warehouse)
    state_dir = warehouse.job_folder(aggregates.DAILY_REVENUE.name)
    state_table = Table(
        spark, f"{state_dir}/{aggregates.COUNTED_LINES.name}", aggregates.COUNTED_LINES
    )
    earlier_row, later_row, corrected_row = log_rows(
        order_line_event("I1", cents=900, position=7),
        order_line_event("I2", cents=400, position=2**30),
        order_line_event("I2", cents=100, position=2**30),
    )
    deliver(job, [earlier_row])
    (earlier_partition,) = state_table.folders()
    for row, expected_revenue in ((later_row, 13), (corrected_row, 10)):
        deliver(job, [row])
        (daily_revenue,) = warehouse.read(aggregates.DAILY_REVENUE).collect()
        assert (daily_revenue.order_lines, daily_revenue.gross_revenue) == (
            2,
            expected_revenue,
        )
        assert earlier_partition in state_table.folders()


def test_throughput_handles_out_of_order_and_late_data(warehouse, deliver):
    job = partial(aggregates.throughput_stream, warehouse=warehouse)
    rows = log_rows(
        order_line_event(ts_ms=1),
        order_line_event(op="d", ts_ms=299_999),
        order_line_event(),
    )
    deliver(job, rows[1:])
    deliver(job, rows[:2], age=timedelta(days=8))
    throughput_df = warehouse.read(aggregates.TOPIC_THROUGHPUT).sort("period_start")
    assert [row[2:5] for row in throughput_df.collect()] == [(2, 1, 2), (1, 0, 0)]


@pytest.fixture
def notices_after(warehouse, deliver):
    """Return a helper that ingests high-lag samples by minute and lists all (notice, minute) pairs."""
    start = datetime(2026, 3, 1, 1, 53)

    def ingest_and_collect_notices(
        *minutes, metric="source_lag_milliseconds", deployment="east"
    ):
        base_sample = {
            "deployment": deployment,
            "metric_name": metric,
            "sample_value": 9e4,
        }
        samples = [
            base_sample
            | {
                "label_json": '{"connector":"a"}',
                "scraped_at": start + timedelta(minutes=n),
            }
            for n in minutes
        ]
        deliver(
            partial(lag_notices.notice_stream, warehouse=warehouse),
            samples,
            METRIC_SAMPLES,
        )
        notices = warehouse.read(lag_notices.LAG_NOTICES).collect()
        return sorted(
            (row.notice, (row.notice_at - start).seconds / 60) for row in notices
        )

    return ingest_and_collect_notices


def test_pending_alert_survives_restarts_and_fires_before_resolving(notices_after):
    assert notices_after(0) == notices_after(4) == []
    assert notices_after(8) == [("firing", 5)]
    assert notices_after(20, metric="up") == [("firing", 5), ("resolved", 13)]


def test_emits_notices_for_deployment_with_late_samples(notices_after):
    assert notices_after(27, metric="up") == []
    assert notices_after(0, 4, 7, deployment="west") == [("firing", 5)]
    assert notices_after(900, metric="up", deployment="west") == [
        ("firing", 5),
        ("resolved", 12),
    ]
    assert notices_after(10, deployment="west") == [("firing", 5), ("resolved", 15)]


def test_legacy_version_with_invalid_timestamp_is_quarantined(warehouse, deliver):
    versions = [
        order_line_event(ts_ms=ts_ms)
        for ts_ms in (1_772_323_200_000, 1_772_323_200_000_000)
    ]
    rows = log_rows(
        *(event | {"topic": "legacy.public.his_drugs"} for event in versions)
    )
    deliver(partial(legacy.product_streams, warehouse=warehouse), rows)
    assert column(warehouse.read(legacy.PRODUCT_HISTORY), "ts_ms") == [
        datetime(2026, 3, 1)
    ]
    assert column(warehouse.read(legacy.UNDATED_PRODUCTS), "msg_offset") == [1]


def test_replay_as_stream_orders_batches_by_time_and_preserves_session_config(
    spark, warehouse
):
    batches, original_conf = [], spark.conf.getAll

    def record_offsets(batch_df, batch_id):
        batches.append(column(batch_df, "msg_offset"))

    def start_query(log):
        return runner.start(
            log.writeStream.foreachBatch(record_offsets), warehouse, "rehearsal", True
        )

    runner.replay_as_stream(
        log_from_changes(spark, *[order_line_event()] * 6),
        CHANGE_LOG,
        "arrived_at",
        start_query,
    )
    assert batches == [[0, 1], [2, 3], [4, 5]]
    assert spark.conf.getAll == original_conf


def test_kafka_records_are_mapped_to_change_log_schema(spark):
    kafka_df = spark.sql(
        """SELECT X'01' AS key, X'02' AS value, 't' AS topic, 3 AS partition, 4L AS offset,
        timestamp_millis(7000) AS timestamp"""
    )
    log = streams.from_kafka(kafka_df)
    assert dict(log.dtypes) == CHANGE_LOG.columns
    assert tuple(log.first()) == (
        "t",
        3,
        4,
        b"\x01",
        b"\x02",
        datetime(1970, 1, 1, 0, 0, 7),
    )


def test_kafka_options_subscribe_to_given_topics_or_default_to_all():
    assert streams.kafka_options("broker", ["a", "b"])["subscribe"] == "a,b"
    assert "subscribePattern" in streams.kafka_options("broker", None)
