"""Test the data quality checks, dashboard snapshot and quality gate."""

import json
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from starstream.model import SERVING_TABLES, SUPPORT_CASES
from starstream.plans import checks, dashboard, quality, saved_snapshots
from starstream.plans.checks import ReportMetrics, QualitySettings, Telemetry
from starstream.queries import STORED_AS_OF
from starstream.session import create_small_df
from starstream.sources.inputs import DASHBOARD_SNAPSHOTS
from tests.messages import START

CONSISTENT_METRICS = {
    "gross_revenue": Decimal(100),
    "captured_amount": Decimal(80),
    "newest_payment": START,
}


def get_status_and_failures(metric_overrides=(), telemetry=Telemetry(), **settings):
    """Return the overall status and the names of checks that did not pass."""
    metrics = ReportMetrics(CONSISTENT_METRICS | dict(metric_overrides))
    report = checks.run_quality_checks(
        metrics, {}, telemetry, QualitySettings(as_of=START, **settings)
    )
    statuses = {check["name"]: check["status"] for check in report["checks"]}
    return report["overallStatus"], [
        name for name in statuses if statuses[name] != "pass"
    ]


@pytest.mark.parametrize(
    ("figures", "failing"),
    [
        ({}, None),
        ({"captured_amount": Decimal("100.01")}, None),
        ({"captured_amount": Decimal("100.02")}, "order_payment_reconciliation"),
        ({"refunded_amount": Decimal("-80.02")}, "order_payment_reconciliation"),
        ({"overpaid_orders": 1}, "order_payment_reconciliation"),
        ({"negative_days": 1}, "non_negative_row_counts"),
        ({"negative_refund_facts": 1}, "serving_payment_amounts_valid"),
        ({"null_order_dimensions": 2}, "serving_required_dimensions_present"),
        ({"unknown_support_enums": 3}, "serving_enum_values_known"),
        ({"newest_payment": START - timedelta(seconds=86_400.9)}, None),
        (
            {"newest_payment": START - timedelta(seconds=86_401)},
            "pipeline_event_freshness",
        ),
    ],
)
def test_metric_violation_fails_only_corresponding_check(figures, failing):
    assert get_status_and_failures(figures) == (
        ("fail", [failing]) if failing else ("pass", [])
    )


def test_freshness_check_warns_without_events():
    assert get_status_and_failures({"newest_payment": None}) == (
        "warn",
        ["pipeline_event_freshness"],
    )


def test_thresholds_apply_independently_and_can_be_downgraded_to_warnings():
    check_name = "dlq_quarantine_thresholds"
    telemetry = Telemetry(dead_letters=3, rejects=2)
    assert get_status_and_failures(telemetry=telemetry, max_dead_letters=9) == (
        "fail",
        [check_name],
    )
    assert get_status_and_failures(
        telemetry=telemetry, max_dead_letters=3, max_rejects=2
    ) == ("pass", [])
    assert get_status_and_failures(
        telemetry=telemetry, warning_checks=(check_name,)
    ) == ("warn", [check_name])
    with pytest.raises(ValueError, match="unknown checks"):
        QualitySettings(warning_checks=("typo",))


def test_report_failure_does_not_affect_other_reports(warehouse, sample_dir, tmp_path):
    # Simulate a corrupt Parquet file.
    (tmp_path / f"{SUPPORT_CASES.name}.parquet").write_text("not Parquet")
    warehouse.adopt(
        sample_dir, [table for table in SERVING_TABLES if table is not SUPPORT_CASES]
    )
    warehouse.adopt(str(tmp_path), [SUPPORT_CASES])
    dashboard.write_snapshot(warehouse, QualitySettings(as_of=STORED_AS_OF))

    snapshot = json.loads(Path(*warehouse.report_paths("dashboard")).read_text())
    assert (
        list(snapshot["supportRisk"][0])
        == list(snapshot["qualityFindings"][0])
        == ["error"]
    )
    assert snapshot["dataQuality"]["checks"][0]["observed"] == 2
    daily_revenue = snapshot["revenueByDay"]
    assert (
        snapshot["summary"]["orderLines"]
        == sum(row["order_lines"] for row in daily_revenue)
        > 0
    )
    amounts = [order["open_amount"] for order in snapshot["orderToCash"]]
    assert len(amounts) == 20 and amounts == sorted(amounts, reverse=True)


def test_snapshot_does_not_truncate_large_reports(spark, warehouse):
    statuses_df = spark.range(60_000).selectExpr(
        "DATE'2026-03-01' AS opened_day",
        "string(id) AS fact_id",
        "string(id) AS status",
    )
    cases_table = warehouse.table(SUPPORT_CASES)
    cases_table.rewrite(
        statuses_df.unionByName(cases_table.read(), allowMissingColumns=True)
    )
    report_rows = dashboard.write_snapshot(warehouse, QualitySettings())["supportRisk"]
    assert [row["ticket_count"] for row in report_rows] == [1] * 60_000


def test_empty_warehouse_fails_quality_checks(warehouse):
    report = quality.write_quality_report(warehouse, QualitySettings())
    assert (report["overallStatus"], report["checks"][0]["observed"]) == ("fail", 5)


def test_quality_gate_respects_max_age_and_allow_warnings(spark):
    report = {"overallStatus": "warn", "checks": [{"name": "queue", "status": "warn"}]}
    body = json.dumps({"generatedAt": 1_772_366_400 - 120, "dataQuality": report})
    snapshot = {"fetched_at": START, "body_json": body}
    snapshots_df = create_small_df(spark, [snapshot], DASHBOARD_SNAPSHOTS.schema)

    def get_failures(**settings):
        return (
            saved_snapshots.apply_quality_gate(snapshots_df, **settings)
            .first()
            .failures
        )

    assert get_failures() == ["overall_warn", "warning:queue"]
    assert get_failures(allow_warnings=True, max_age_seconds=120) == []
    assert get_failures(allow_warnings=True, max_age_seconds=119) == ["stale"]


def test_quality_gate_accepts_duplicate_json_keys_regardless_of_session_config(spark):
    strict_session = spark.newSession()
    strict_session.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    report = (
        '{"overallStatus":"fail","overallStatus":"pass","checks":[{"status":"pass"}]}'
    )
    body = (
        f'{{"generatedAt":1772366400,"summary":{{"a":1,"a":2}},"dataQuality":{report}}}'
    )
    snapshot = {"fetched_at": START, "body_json": body}
    snapshots_df = create_small_df(
        strict_session, [snapshot], DASHBOARD_SNAPSHOTS.schema
    )
    assert saved_snapshots.apply_quality_gate(snapshots_df).first().passed
    assert (
        saved_snapshots.extract_snapshot_metrics(snapshots_df)
        .filter("label = 'a'")
        .first()
        .metric_value
        == 2
    )
