"""Test change history, current state, log compaction and archiving across repeated runs."""

from datetime import timedelta

import pytest

from starstream.plans import history, log_audit, source_sync
from starstream.session import create_small_df
from starstream.sources.archive import LogArchive
from starstream.sources.inputs import (
    CHANGE_LOG,
    SOURCE_CONTRACTS,
    SOURCE_ROWS,
    read_table,
)
from tests.brute_force import auditing
from tests.brute_force.reading import InputFolder
from tests.comparing import assert_same_rows, collect_dicts
from tests.messages import (
    START,
    log_from_rows,
    order_line_event,
    log_from_changes,
    log_rows,
    raw_message,
)


@pytest.fixture
def contracts(spark, sample_dir):
    return read_table(spark, sample_dir, SOURCE_CONTRACTS)


def test_log_batches_merge_in_any_order(spark, warehouse, sample_dir, contracts):
    log_df = read_table(spark, sample_dir, CHANGE_LOG)
    for batch_df in (
        log_df.filter("msg_offset % 2 = 1"),
        log_df.filter("msg_offset % 2 = 0"),
        log_df,
    ):
        history_df = history.record_history(batch_df, contracts, warehouse)
        state_df = history.merge_current_state(batch_df, contracts, warehouse)
    assert_same_rows(history_df, auditing.change_history(InputFolder(sample_dir)))
    assert_same_rows(state_df, auditing.current_state(InputFolder(sample_dir)))


def test_record_history_does_not_rewrite_other_partitions(spark, warehouse, contracts):
    first, second = log_rows(
        order_line_event(), order_line_event(), gap=timedelta(days=1)
    )
    history.record_history(log_from_rows(spark, [first]), contracts, warehouse)
    (first_partition,) = warehouse.table(history.CHANGE_HISTORY).folders()
    assert (
        history.record_history(
            log_from_rows(spark, [second]), contracts, warehouse
        ).count()
        == 2
    )
    assert first_partition in warehouse.table(history.CHANGE_HISTORY).folders()


def make_item_history(item_id):
    """Build a gap-free history with identical ``ts_ms`` and LSNs that go from one digit to two."""
    changes, before = [], None
    for i, op in enumerate("cuudcu"):
        change = order_line_event(item_id, cents=i, position=8 + i, ts_ms=1)
        after = None if op == "d" else change["body"]["after"]
        change["body"] |= {"op": op, "before": before, "after": after}
        changes.append(change)
        before = after
    return changes


def test_detects_sequence_gaps_without_false_positives(spark, contracts):
    changes = [
        *make_item_history("sound"),
        *make_item_history("shuffled")[::-1],
        *make_item_history("resent"),
    ]
    changes.append(make_item_history("resent")[1])
    for item_id, removed_index in {"update": 1, "delete": 3, "create": 4}.items():
        changes += [
            change
            for i, change in enumerate(make_item_history(item_id))
            if i != removed_index
        ]
    gaps_df = history.find_change_sequence_gaps(
        log_from_changes(spark, *changes), contracts
    )
    gaps_df = gaps_df.select("row_key", "lost", "source_position", "differing_fields")
    assert sorted(gaps_df.collect()) == [
        ("create", "create", "lsn:13", []),
        ("delete", "delete", "lsn:12", []),
        ("update", "update", "lsn:10", ["unit_price_cents"]),
    ]


def test_repair_skips_only_rows_changed_after_export(spark, warehouse, contracts):
    log_df = log_from_changes(
        spark,
        order_line_event("vanished"),
        order_line_event("stale"),
        order_line_event("newer"),
    )
    history.merge_current_state(log_df, contracts, warehouse)
    export_fields = {
        "row_json": "{}",
        "log_position": 9,
        "exported_at": START + timedelta(minutes=2),
    }
    rows = [
        export_fields | {"data_collection": collection, "row_key": key}
        for collection in ("public.order_items", "public.orders")
        for key in ("stale", "newer", "unseen")
    ]
    export_df = create_small_df(spark, rows, SOURCE_ROWS.schema)
    report, state_df = source_sync.repair_state(
        export_df, contracts, warehouse, ["public.order_items"]
    )
    assert sorted(state_df.select("row_key", "last_op", "repaired").collect()) == [
        ("newer", "c", False),
        ("stale", "r", True),
        ("unseen", "r", True),
        ("vanished", "d", True),
    ]
    assert [summary["findings"] for summary in report["before"] + report["after"]] == [
        4,
        1,
    ]


def test_compaction_preserves_message_content_and_is_idempotent(
    spark, warehouse, sample_dir
):
    log_df = read_table(spark, sample_dir, CHANGE_LOG)
    log_audit.compact(log_df, warehouse)
    compacted_df = warehouse.read(log_audit.COMPACTED_LOG)
    assert compacted_df.exceptAll(log_df).isEmpty()
    log_audit.compact(compacted_df, warehouse)
    assert_same_rows(
        warehouse.read(log_audit.COMPACTED_LOG), collect_dicts(compacted_df)
    )


def test_rearchiving_partial_day_does_not_drop_or_duplicate_rows(spark, tmp_path):
    # The invalid bytes are synthetic test data.
    rows = log_rows(
        raw_message(None),
        raw_message(b""),
        raw_message(b"\xff\x00"),
        order_line_event(),
        gap=timedelta(hours=7),
    )
    archive = LogArchive(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        archive.read()
    archive.write(log_from_rows(spark, rows + rows))
    assert_same_rows(archive.read().drop("arrival_day"), rows)
    assert len(list(tmp_path.glob("data/*/topic=*/arrival_day=2026-03-0[12]"))) == 3
    archive.write(log_from_rows(spark, rows[1:2]))
    assert_same_rows(archive.read().drop("arrival_day"), rows)
