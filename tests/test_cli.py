import json

import pytest

from starstream.cli import main
from starstream.sources.inputs import CHANGE_LOG, METRIC_SAMPLES
from tests.awkward_data import write_table
from tests.brute_force.reading import InputFolder
from tests.messages import (
    order_line_event,
    log_rows,
    movement_event,
    payment_event,
    ticket_event,
)

RELAXED_FRESHNESS_ARGS = ("--max-event-age-seconds", str(10**10))


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        captured = capsys.readouterr()
        return (
            json.loads(captured.out)
            if captured.out.startswith("{")
            else captured.out + captured.err
        )

    return run_command


def test_lists_and_runs_queries(run, spark, sample_dir, tmp_path):
    assert "gross revenue per day" in run("queries")
    assert "gross_revenue" in run("query", "revenue_by_day", "--data", sample_dir)
    run("query", "top_open_orders", "--data", sample_dir, "--output", tmp_path / "top")
    assert spark.read.parquet(str(tmp_path / "top")).count() == 20


def test_incident_detection_and_recovery(run, tmp_path):
    early_overpayment = payment_event("PAY-ANOM-1", cents=50_000)
    write_table(
        tmp_path,
        CHANGE_LOG,
        log_rows(
            early_overpayment, order_line_event(), movement_event(), ticket_event()
        ),
    )
    warehouse_args = ("--warehouse", tmp_path / "w")
    archive_args = ("--archive", tmp_path / "a")
    run("archive", "--data", tmp_path, *archive_args)
    rebuild_report = run(
        "rebuild", *archive_args, *warehouse_args, *RELAXED_FRESHNESS_ARGS, status=1
    )
    assert rebuild_report["gate_failures"] == [
        "overall_fail",
        "failed:order_payment_reconciliation",
    ]
    assert "empty warehouse" in run("rebuild", *archive_args, *warehouse_args, status=2)
    run(
        "gate",
        "--snapshot",
        run("dashboard", *warehouse_args, *RELAXED_FRESHNESS_ARGS)["path"],
        status=1,
    )

    purge_args = ("--prefix", "fact_payment_by_day=PAY-ANOM-", *RELAXED_FRESHNESS_ARGS)
    assert "confirmed" in run("purge", *warehouse_args, *purge_args, status=2)
    assert run("purge", *warehouse_args, *purge_args, "--yes")["status"] == "passed"
    run(
        "gate",
        "--snapshot",
        run("dashboard", *warehouse_args, *RELAXED_FRESHNESS_ARGS)["path"],
    )
    assert run("settlement", *warehouse_args)["overdue"] == 0
    folders = run("resize", *warehouse_args)["fact_payment_by_day"]
    assert (len(folders["used"]), len(folders["unused"])) == (0, 1)


def test_stream_resumes_from_bounded_run(run, tmp_path):
    (tmp_path / "log").mkdir()
    write_table(
        tmp_path / "log",
        CHANGE_LOG,
        log_rows(order_line_event(), payment_event(cents=10_001), payment_event()),
    )
    warehouse_args = ("--warehouse", tmp_path / "w")
    run("consume", "--data", tmp_path / "log", *warehouse_args, "--max-messages", 1)
    totals = run("stream", "--folder", tmp_path / "log", *warehouse_args, "--drain")
    assert totals["counters"]["messages_processed_total"] == {"success": 2, "dlq": 1}
    assert run("status", *warehouse_args) == totals
    assert "10000" in run(
        "sql", "SELECT sum(amount_cents) FROM fact_payment_by_day", *warehouse_args
    )


@pytest.mark.parametrize(
    ("command", "table", "written"),
    [
        ("stream-verdicts", CHANGE_LOG, {"payment_verdicts"}),
        ("stream-totals", CHANGE_LOG, {"daily_revenue", "topic_throughput"}),
        ("stream-legacy", CHANGE_LOG, {"legacy_product_history", "legacy_users"}),
        ("stream-notices", METRIC_SAMPLES, {"lag_notices"}),
    ],
)
def test_stream_commands_write_expected_tables(
    run, sample_dir, tmp_path, command, table, written
):
    (tmp_path / "inbox").mkdir()
    write_table(tmp_path / "inbox", table, InputFolder(sample_dir).rows(table.name))
    region_args = ("--data", sample_dir) if command == "stream-legacy" else ()
    run(
        command,
        "--folder",
        tmp_path / "inbox",
        "--warehouse",
        tmp_path,
        "--drain",
        *region_args,
    )
    assert {path.name for path in (tmp_path / "tables").iterdir()} == written


def test_adopted_tables_can_be_checked_and_repaired(run, sample_dir, tmp_path):
    data_args = ("--data", sample_dir)
    warehouse_args = ("--warehouse", tmp_path)
    run("adopt", *data_args, *warehouse_args)
    checks = run("quality", *warehouse_args, "--metrics", sample_dir, status=1)[
        "checks"
    ]
    assert checks[0]["status"] == "pass" and checks[6]["details"]["telemetryAvailable"]
    counters = run(
        "resnapshot", *data_args, *warehouse_args, "--collection", "ERP.PRODUCTS"
    )
    assert counters["rows_written_total"][""] > 0
    assert 0 < run("gate", *data_args, status=1)["refused"]


@pytest.mark.parametrize(
    "arguments",
    [
        ("load", "--max-payment-cents", "-1"),
        ("consume", "--max-messages", "-5"),
        ("replay", "--since", "2026-03-02", "--until", "2026-03-01"),
        ("redrive", "--overpay-tolerance-cents", "-1"),
        ("resnapshot",),
        ("repair-payments", "--yes"),
    ],
)
def test_rejects_invalid_settings_before_writing(run, sample_dir, tmp_path, arguments):
    run(*arguments, "--data", sample_dir, "--warehouse", tmp_path, status=2)
    assert list(tmp_path.iterdir()) == []
