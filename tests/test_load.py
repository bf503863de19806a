"""Test the one-off batch load and the resumable consumer."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starstream.model import CUSTOMERS, MOVEMENTS, ORDER_LINES, PAYMENTS, SERVING_TABLES
from starstream.operators import mapping
from starstream.operators.dead_letters import DEAD_LETTERS
from starstream.plans import load
from starstream.plans.consumer import ServingTableConsumer
from starstream.plans.load_metrics import publish_counters
from starstream.queries.loads import read_all_serving_rows
from starstream.settings import LoadSettings
from starstream.sources.inputs import read_change_log
from starstream.sources.table import Table
from tests.brute_force import loading
from tests.brute_force.reading import InputFolder
from tests.comparing import assert_same_rows
from tests.messages import (
    log_from_rows,
    column,
    customer_event,
    order_line_event,
    log_from_changes,
    log_rows,
    movement_event,
    payment_event,
    raw_message,
)

BILLING_MAPPINGS = (mapping.ORDER_ITEMS, mapping.PAYMENTS)


def collect_error_codes(spark, changes, **settings):
    """Return the error codes for each message, in arrival order."""
    evaluated_df = load.evaluate_messages(
        log_from_changes(spark, *changes), LoadSettings(**settings)
    )
    return [
        [issue.error_code for issue in row.issues]
        for row in evaluated_df.sort("msg_offset").collect()
    ]


@pytest.mark.parametrize(
    "settings",
    [
        {"topics": ()},
        {"topics": "one.topic"},
        {"topics": (" ",)},
        {"max_payment_cents": -1},
        {"max_payment_cents": "5"},
        {"overpay_tolerance_cents": 0.5},
        {"reference_mode": "lenient"},
    ],
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        LoadSettings(**settings)


def test_payment_limit_and_overpay_tolerance_are_inclusive(spark):
    payments = [
        payment_event(cents=cents) for cents in (5_000, 10_100, 10_101, 20_000, 20_001)
    ]
    error_codes = collect_error_codes(
        spark,
        [order_line_event(), *payments],
        max_payment_cents=20_000,
        overpay_tolerance_cents=100,
    )
    overpaid = ["payment_amount_exceeds_order_total"]
    assert error_codes == [
        [],
        [],
        [],
        overpaid,
        overpaid,
        ["payment_amount_exceeds_configured_max"],
    ]


def test_strict_mode_requires_existing_order_and_customer(spark):
    changes = [
        customer_event(op="d"),
        payment_event(),
        customer_event(),
        payment_event(),
        order_line_event(),
        payment_event(),
    ]
    assert collect_error_codes(spark, changes) == [[]] * 6
    reference_errors = ["unknown_order_reference", "unknown_customer_reference"]
    assert collect_error_codes(spark, changes, reference_mode="strict") == [
        [],
        reference_errors,
        [],
        reference_errors[:1],
        [],
        [],
    ]


def test_load_is_idempotent(spark, warehouse, sample_dir):
    warehouse.adopt(sample_dir, SERVING_TABLES)
    for _ in range(2):
        load.load(read_change_log(spark, sample_dir), warehouse)
    assert_same_rows(
        read_all_serving_rows(warehouse),
        loading.star_load_batch(InputFolder(sample_dir)),
    )


def test_load_partitions_and_sorts_serving_tables(spark, warehouse):
    movements = [
        movement_event(f"M{n}", product_id=f"P{n % 2}", movement_ts=f"2026-03-0{n}")
        for n in (1, 2, 3, 4)
    ]
    late_evening_order = order_line_event(
        ordered_at="2026-05-07T23:30:00-05:00", quantity=3, cents=2_500
    )
    load.load(
        log_from_changes(
            spark,
            late_evening_order,
            customer_event(),
            customer_event(op="d"),
            *movements,
        ),
        warehouse,
    )

    fact = warehouse.read(ORDER_LINES).first()
    assert (fact.order_day, fact.gross_amount_cents) == (date(2026, 5, 7), 7_500)
    assert Path(*warehouse.table(ORDER_LINES).folders()).name == "order_day=2026-05-07"
    buckets = map(pq.read_table, warehouse.table(MOVEMENTS).folders())
    stored_ids = [
        movement_id
        for bucket in buckets
        for movement_id in bucket["movement_id"].to_pylist()
    ]
    assert sorted([stored_ids[:2], stored_ids[2:]]) == [["M3", "M1"], ["M4", "M2"]]
    assert column(warehouse.read(CUSTOMERS), "deleted") == [True]
    report = json.loads(Path(*warehouse.report_paths("load")).read_text())
    assert report["counters"]["rows_written_total"] == {"": 7}


def test_dead_letters_are_redacted_unless_keep_payloads_is_set(spark, warehouse):
    log_df = log_from_changes(
        spark,
        payment_event("", None, -1, payment_status="private", payment_method="cash"),
    )
    load.load(log_df, warehouse, LoadSettings(mappings=BILLING_MAPPINGS))
    (redacted,) = warehouse.read(DEAD_LETTERS).collect()
    load.load(
        log_df, warehouse, LoadSettings(mappings=BILLING_MAPPINGS, keep_payloads=True)
    )
    (unredacted,) = warehouse.read(DEAD_LETTERS).collect()

    record = json.loads(redacted.value)
    assert redacted.key is None and "private" not in redacted.value
    assert list(record) == sorted(record) and record["failed_at"].endswith("Z")
    assert record["error_text"] == "; ".join([*record["issues"][:3], "+2 more"])
    assert (
        unredacted.key == b"k0"
        and "private" in json.loads(unredacted.value)["msg_value"]
    )


def test_bounded_runs_share_progress_and_reference_state(spark, warehouse):
    rows = log_rows(
        order_line_event(),
        raw_message(None),
        order_line_event(order="O2"),
        payment_event("over"),
        payment_event("fine", "O2"),
    )
    log_df = log_from_rows(spark, rows + rows)
    settings = LoadSettings(mappings=BILLING_MAPPINGS)
    for limit in (2, 1, 0, 0):
        progress = ServingTableConsumer(warehouse, settings).consume(log_df, limit)

    consumed_df = (
        ServingTableConsumer(warehouse, settings).messages().sort("msg_offset")
    )
    assert [row.batch for row in consumed_df.collect()] == [1, 1, 2, 3, 3]
    assert column(warehouse.read(PAYMENTS), "payment_id") == ["fine"]
    assert warehouse.read(DEAD_LETTERS).count() == 2
    assert progress.counters["messages_processed_total"] == {"success": 3, "dlq": 2}
    latency = progress.write_latency_seconds
    assert 0 < latency["max"] <= latency["sum"] <= latency["max"] * latency["count"]


def test_partially_failed_batch_is_applied_exactly_once(spark, warehouse, monkeypatch):
    early_payment = payment_event("early", cents=500)
    late_payment = payment_event("late", cents=101)
    rows = log_rows(
        early_payment, order_line_event(cents=100), raw_message(b"?"), late_payment
    )
    settings = LoadSettings(mappings=BILLING_MAPPINGS)
    original_upsert = Table.upsert

    def failing_upsert(table, *args):
        if table.spec is PAYMENTS:
            raise OSError("storage is down")
        return original_upsert(table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "upsert", failing_upsert)
        ServingTableConsumer(warehouse, settings).consume(
            log_from_rows(spark, rows[:3])
        )
    assert ServingTableConsumer(warehouse, settings).progress().pending

    progress = ServingTableConsumer(warehouse, settings).consume(
        log_from_rows(spark, rows)
    )
    assert column(warehouse.read(PAYMENTS), "payment_id") == ["early"]
    assert warehouse.read(DEAD_LETTERS).count() == 2
    assert progress.counters["messages_processed_total"] == {"success": 2, "dlq": 2}


def test_later_offset_with_earlier_timestamp_is_not_skipped(spark, warehouse):
    first, second = log_rows(order_line_event("I1"), order_line_event("I2"))
    first["arrived_at"], second["arrived_at"] = (
        second["arrived_at"],
        first["arrived_at"],
    )
    consumer = ServingTableConsumer(warehouse, LoadSettings(mappings=BILLING_MAPPINGS))
    for row in (first, second):
        consumer.consume(log_from_rows(spark, [row]))
    assert column(warehouse.read(ORDER_LINES), "order_item_id") == ["I1", "I2"]


def test_out_of_order_offsets_are_processed_exactly_once(spark, warehouse):
    rows = log_rows(*(payment_event(f"PAY-{n}") for n in range(3)))
    consumer = ServingTableConsumer(warehouse, LoadSettings(mappings=BILLING_MAPPINGS))
    for batch in (rows[::2], rows[1:]):
        progress = consumer.consume(log_from_rows(spark, batch))
    assert column(warehouse.read(PAYMENTS), "payment_id") == ["PAY-0", "PAY-1", "PAY-2"]
    assert progress.counters["messages_processed_total"] == {"success": 3, "dlq": 0}


def test_publish_counters_is_idempotent(spark, warehouse):
    evaluated_df = load.evaluate_messages(
        log_from_changes(spark, raw_message(None)),
        LoadSettings(mappings=BILLING_MAPPINGS[:1]),
    )
    for _ in range(2):
        samples_df = publish_counters(evaluated_df, warehouse)
    assert column(samples_df, "sample_value") == [0, 0, 0, 1, 1, 1]
    alerts_df = spark.read.parquet(warehouse.report_paths("load_alerts")[-1])
    assert column(alerts_df, "alert_name") == ["dlq_records", "dlq_spike"]


@pytest.mark.parametrize("source", [mapping.CUSTOMERS, mapping.PAYMENTS])
def test_consumer_supports_subset_of_mappings(spark, warehouse, source):
    settings = LoadSettings(mappings=(source,), reference_mode="strict")
    progress = ServingTableConsumer(warehouse, settings).consume(
        log_from_changes(spark, customer_event(), payment_event())
    )
    assert sum(progress.counters["messages_processed_total"].values()) == 2
