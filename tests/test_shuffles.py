"""Tests that full rows are shuffled only when necessary, using large synthetic payloads."""

import random
from datetime import timedelta

import pytest

from starstream.model import ORDER_LINES, TableSpec
from starstream.operators import rows as row_sets
from starstream.plans import acceptance
from starstream.plans.load import stage_messages
from starstream.session import create_small_df
from starstream.settings import LoadSettings
from starstream.sources.archive import LogArchive
from starstream.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows
from tests.messages import (
    START,
    log_from_rows,
    column,
    customer_event,
    log_rows,
    raw_message,
)
from tests.plans import measure_shuffle_bytes

VALUES = [random.Random(seed).randbytes(5000).hex() for seed in range(100)]
TOTAL_PAYLOAD_BYTES = sum(map(len, VALUES))


def test_overlapping_archive_writes_shuffle_each_message_about_once(spark, tmp_path):
    rows = log_rows(
        *(raw_message(value.encode()) for value in VALUES), gap=timedelta(hours=5)
    )
    archive = LogArchive(spark, str(tmp_path))
    batches = [
        log_from_rows(spark, batch_rows)
        for batch_rows in (rows[:82], rows[10:], rows[10:])
    ]
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: list(map(archive.write, batches)))
        < 1.5 * TOTAL_PAYLOAD_BYTES
    )
    reused_offset_row = rows[0] | {"msg_value": None}
    archive.write(log_from_rows(spark, [reused_offset_row]))
    assert_same_rows(archive.read().drop("arrival_day"), [*rows, reused_offset_row])


def test_deduplication_does_not_shuffle_unique_messages(spark):
    rows = log_rows(*(customer_event(city=value) for value in VALUES))
    staged_dfs = []
    log = log_from_rows(spark, rows + rows[:2])
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: staged_dfs.append(stage_messages(log, LoadSettings()))
    )
    assert 0 < shuffle_bytes < 0.2 * TOTAL_PAYLOAD_BYTES
    assert column(staged_dfs[0], "msg_offset") == list(range(len(rows)))


def test_upsert_with_few_duplicate_keys_shuffles_each_row_about_once(spark, warehouse):
    columns = {"id": "int", "turn": "int", "value": "string"}
    table = warehouse.table(TableSpec(name="wide", columns=columns, key=("id",)))
    rows = [{"id": n % 98, "turn": n, "value": value} for n, value in enumerate(VALUES)]
    updates_df = create_small_df(spark, rows, table.spec.schema)
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: table.upsert(updates_df, ["turn"]))
        < 1.5 * TOTAL_PAYLOAD_BYTES
    )
    assert_same_rows(table.read(), rows[2:])


def test_rebuild_comparison_shuffles_only_potential_mismatches(spark, warehouse):
    base_row = dict.fromkeys(ORDER_LINES.columns) | {
        "order_day": START.date(),
        "event_ts": START,
    }
    matching_rows = [
        base_row | {"fact_id": str(n), "channel": value}
        for n, value in enumerate(VALUES)
    ]
    control_warehouse = Warehouse.sandbox(spark)
    results = []
    for microseconds, target_warehouse in enumerate((warehouse, control_warehouse)):
        mismatched_row = base_row | {
            "fact_id": "near",
            "event_ts": START + timedelta(microseconds=microseconds),
        }
        df = create_small_df(
            spark, [*matching_rows, mismatched_row, base_row], ORDER_LINES.schema
        )
        target_warehouse.table(ORDER_LINES).rewrite(df)

    def run_comparison():
        results.extend(
            column(
                acceptance._compare_rebuilds(ORDER_LINES, warehouse, control_warehouse),
                "comparison",
            )
        )

    assert 0 < measure_shuffle_bytes(spark, run_comparison) < 0.2 * TOTAL_PAYLOAD_BYTES
    assert results == [
        "archive_only",
        "differs",
        "log_only",
        *["same"] * len(matching_rows),
    ]


@pytest.mark.parametrize("words", [1, 100], ids=["crowded bitmap", "sparse bitmap"])
def test_merges_duplicates_regardless_of_count_or_hash_collisions(
    spark, monkeypatch, words
):
    monkeypatch.setattr(row_sets, "BITMAP_WORDS", words)
    # Spark skips nulls when hashing, so the first two keys collide.
    keys = [(1, None), (None, 1), (None, None), (None, None), (2, 2), (2, 2), (3, 3)]
    keys += [(9, n % 80) for n in range(120)]
    records = [{"a": a, "b": b, "turn": index} for index, (a, b) in enumerate(keys)]
    merged_df = row_sets.merge_duplicates(
        create_small_df(spark, records, "a int, b int, turn int"),
        ["a", "b"],
        lambda df: row_sets.get_latest_per_key(df, ["a", "b"], ["turn"]),
    )
    assert column(merged_df, "turn") == [0, 1, 3, 5, 6, *range(47, 127)]
