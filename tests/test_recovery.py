"""Safeguard and idempotency tests for purges, replays, snapshots and backfills."""

import json
from dataclasses import replace
from datetime import timedelta

import pytest

from starstream.model import FACT_TABLES, ORDER_LINES, PAYMENTS
from starstream.operators import mapping
from starstream.operators.dead_letters import DEAD_LETTERS, parse_dead_letter_records
from starstream.plans import acceptance, purge, redrive, replay, source_repair
from starstream.plans.checks import QualitySettings
from starstream.plans.consumer import ServingTableConsumer
from starstream.plans.load import load
from starstream.session import create_small_df
from starstream.settings import LoadSettings
from starstream.sources.archive import LogArchive
from starstream.sources.inputs import SOURCE_ROWS
from tests.messages import (
    START,
    column,
    order_line_event,
    log_from_changes,
    payment_event,
    raw_message,
)

BILLING_SETTINGS = LoadSettings(mappings=(mapping.ORDER_ITEMS, mapping.PAYMENTS))
TEST_PAYMENTS = purge.PurgeScope(prefixes={PAYMENTS.name: "TEST_%"})


def make_source_rows(spark, *rows):
    export_metadata = {"log_position": 99, "exported_at": START}
    records = [
        dict(zip(("data_collection", "row_key", "row_json"), row)) | export_metadata
        for row in rows
    ]
    return create_small_df(spark, records, SOURCE_ROWS.schema)


@pytest.mark.parametrize(
    "scope",
    [
        {},
        {"prefixes": {PAYMENTS.name: "PAY-A"}},
        {"prefixes": {"dim_customer_by_id": "CUSTOMER-"}},
        {"positions": ("",)},
        {"positions": "lsn:1"},
    ],
)
def test_purge_rejects_empty_or_overly_broad_scope(scope):
    with pytest.raises(ValueError):
        purge.PurgeScope(**scope)


def test_purge_requires_confirmation_and_is_reversible(spark, warehouse):
    ids = ["TEST_%1", "TESTx%1", "test_%1"]
    load(
        log_from_changes(
            spark,
            *(payment_event(payment_id, cents=1) for payment_id in ids),
            order_line_event(cents=2)
        ),
        warehouse,
    )
    quality_settings = QualitySettings(as_of=START)
    with pytest.raises(ValueError, match="confirmed"):
        purge.purge(warehouse, TEST_PAYMENTS)
    dry_run_result = purge.purge(warehouse, TEST_PAYMENTS, confirm=True, dry_run=True)[
        PAYMENTS
    ]
    assert (dry_run_result.matching_before, warehouse.read(PAYMENTS).count()) == (1, 3)

    report = purge.purge_and_report(
        warehouse, TEST_PAYMENTS, quality_settings, confirm=True
    )
    assert (report["status"], report["gate_failures"]) == ("passed", [])
    assert column(warehouse.read(PAYMENTS), "payment_id") == ids[1:]
    assert (
        purge.purge(warehouse, TEST_PAYMENTS, confirm=True)[PAYMENTS].matching_before
        == 0
    )

    warehouse.table(PAYMENTS).upsert(dry_run_result.plan)
    assert column(warehouse.read(PAYMENTS), "payment_id") == ids


def test_replay_scope_filters_by_time_topic_and_key(spark):
    log = log_from_changes(
        spark, order_line_event(), payment_event(), order_line_event(), payment_event()
    )
    two_minutes = timedelta(minutes=2)
    cases = [
        (
            replay.ReplayScope(
                since=START + two_minutes, until=START + 3 * two_minutes
            ),
            [1, 2],
        ),
        (replay.ReplayScope(topics=(order_line_event()["topic"],)), [0, 2]),
        (replay.ReplayScope(msg_key=b"k3"), [3]),
        (replay.ReplayScope(since=START + two_minutes, max_messages=2), [1, 2]),
    ]
    for scope, expected_offsets in cases:
        assert column(scope.select(log), "msg_offset") == expected_offsets
    with pytest.raises(ValueError):
        replay.ReplayScope(since=START, until=START)


def test_replay_does_not_affect_live_consumer_progress(spark, warehouse):
    log = log_from_changes(spark, order_line_event("I1"), order_line_event("I2"))
    progress = ServingTableConsumer(warehouse, BILLING_SETTINGS).consume(
        log, max_messages=1
    )
    for _ in range(2):
        replay.replay(log, warehouse, settings=BILLING_SETTINGS)
    assert column(warehouse.read(ORDER_LINES), "order_item_id") == ["I1", "I2"]
    assert ServingTableConsumer(warehouse, BILLING_SETTINGS).progress() == progress


def test_redrive_loads_only_newly_valid_messages_and_is_idempotent(spark, warehouse):
    amounts = {"fits": 300, "overpays": 450, "huge": 501}
    log = log_from_changes(
        spark,
        *(
            payment_event(payment_id, cents=cents)
            for payment_id, cents in amounts.items()
        ),
        order_line_event(cents=400)
    )
    load(log, warehouse, replace(BILLING_SETTINGS, max_payment_cents=100))
    dead_letter_folders = []
    for queue_size in (3, 2):
        report, _ = redrive.redrive(
            log, warehouse, replace(BILLING_SETTINGS, max_payment_cents=500)
        )
        assert (report["queue_before"], report["queue_after"]) == (queue_size, 2)
        assert column(warehouse.read(PAYMENTS), "payment_id") == ["fits"]
        dead_letter_folders.append(warehouse.table(DEAD_LETTERS).folders())
    assert dead_letter_folders[0] == dead_letter_folders[1]
    stages = column(parse_dead_letter_records(warehouse.read(DEAD_LETTERS)), "stage")
    assert stages == ["guardrail", "validation"]


def test_verification_fails_when_archive_differs_from_log(spark, warehouse, tmp_path):
    archive = LogArchive(spark, str(tmp_path / "archive"))
    archive.write(
        log_from_changes(
            spark,
            order_line_event("same"),
            order_line_event("differs"),
            order_line_event("archive_only"),
        )
    )
    log = log_from_changes(
        spark,
        order_line_event("same"),
        order_line_event("differs", channel="edi"),
        order_line_event("log_only"),
        raw_message(None),
    )
    report, comparison_df = acceptance.verify_archive(archive, log, warehouse)
    assert [row.comparison for row in comparison_df.collect()] == [
        row.business_id for row in comparison_df.collect()
    ]
    differences = {
        table["target_table"]: table["differences"] for table in report["tables"]
    }
    assert (report["status"], differences) == (
        "failed",
        {ORDER_LINES.name: 3, "dead_letters": 1},
    )


def test_resnapshot_adds_one_version_and_compaction_deduplicates(spark, warehouse):
    load(
        log_from_changes(spark, order_line_event(ts_ms=1)), warehouse, BILLING_SETTINGS
    )
    item_json = json.dumps(order_line_event()["body"]["after"])
    source_df = make_source_rows(
        spark,
        ("public.order_items", "I1", item_json),
        ("public.order_items", "I2", "{}"),
    )
    for _ in range(2):
        replay.resnapshot(source_df, warehouse, ["public.order_items"])
    assert column(warehouse.read(ORDER_LINES), "source_position") == ["lsn:0", "lsn:99"]
    assert warehouse.read(DEAD_LETTERS).count() == 1

    for expected_versions in (2, 1):
        compacted = purge.compact_fact_tables(warehouse, FACT_TABLES[:1])
        assert column(compacted[ORDER_LINES], "versions") == [expected_versions]
        assert column(warehouse.read(ORDER_LINES), "source_position") == ["lsn:99"]


@pytest.mark.parametrize("collections", [[], ["public.orders"], ["order_items"]])
def test_resnapshot_requires_subscribed_collections(spark, warehouse, collections):
    with pytest.raises(ValueError):
        replay.resnapshot(make_source_rows(spark), warehouse, collections)


def test_backfill_preserves_other_fields_and_is_idempotent(spark, warehouse):
    source_df = make_source_rows(
        spark,
        ("billing.invoices", "V1", '{"order_id": "O1", "customer_id": 7}'),
        (
            "billing.payments",
            "A",
            '{"invoice_id": "V1", "order_id": "", "fee": 2.0, "x": [null]}',
        ),
        ("billing.payments", "B", '{"invoice_id": "V2"}'),
        ("billing.payments", "C", "[]"),
    )
    warehouse.table(SOURCE_ROWS).rewrite(source_df)
    for backfilled_ids in (["A"], []):
        result_df = source_repair.backfill(warehouse, source_repair.PAYMENT_BACKFILL)
        assert column(result_df.filter("backfilled"), "payment_id") == backfilled_ids
        assert dict(
            warehouse.read(SOURCE_ROWS).select("row_key", "row_json").collect()
        ) == {
            "V1": '{"order_id": "O1", "customer_id": 7}',
            "A": '{"invoice_id":"V1","fee":2.0,"x":[null],"order_id":"","customer_id":7}',
            "B": '{"invoice_id":"V2","order_id":null,"customer_id":null}',
            "C": "[]",
        }
