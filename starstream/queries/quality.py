"""Data quality findings, checks, dashboard snapshots and the quality gate for saved snapshots."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starstream.functions import times
from starstream.model import ORDER_LINES, PAYMENTS, REFUNDS, SERVING_TABLES
from starstream.operators.rows import project
from starstream.plans import dashboard, findings, quality, saved_snapshots, settlement
from starstream.plans.checks import QualitySettings, Telemetry, to_camel_case
from starstream.queries import STORED_AS_OF
from starstream.sources.inputs import (
    DASHBOARD_SNAPSHOTS,
    METRIC_SAMPLES,
    folder_reader,
    read_for_parsing,
    read_table,
)
from starstream.sources.warehouse import Warehouse

_SETTINGS = QualitySettings(
    as_of=STORED_AS_OF, warning_checks=("dlq_quarantine_thresholds",)
)


def _telemetry_loader(spark: SparkSession, data_dir: str) -> Callable[[], Telemetry]:
    return lambda: quality.telemetry_from_samples(
        read_table(spark, data_dir, METRIC_SAMPLES)
    )


def quality_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative amounts, missing dimensions and unknown codes in the serving tables."""
    return findings.quality_findings(folder_reader(spark, data_dir))


def order_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile captured payments, net of refunds, against gross order revenue."""
    warehouse = Warehouse.sandbox(spark).adopt(
        data_dir, [ORDER_LINES, PAYMENTS, REFUNDS]
    )
    quality.write_reconciliation(warehouse)
    schema = """observed int, status string, details struct<grossRevenue double,
        capturedPayments double, refunds double, netCapturedPayments double,
        negativeOpenOrders bigint>"""
    return project(
        warehouse.read_report("reconciliation", schema),
        gross_revenue="details.grossRevenue",
        captured_payments="details.capturedPayments",
        refunds="details.refunds",
        net_captured="details.netCapturedPayments",
        negative_open_orders="details.negativeOpenOrders",
        failure_count="observed",
        status="status",
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quality report and return its eight check results and overall status."""
    warehouse = Warehouse.sandbox(spark).adopt(data_dir, SERVING_TABLES)
    quality.write_quality_report(
        warehouse, _SETTINGS, _telemetry_loader(spark, data_dir)
    )
    schema = """overallStatus string,
        checks array<struct<name string, status string, observed bigint>>"""
    return warehouse.read_report("quality", schema).selectExpr(
        "inline(checks) AS (check_name, status, observed)",
        "overallStatus AS overall_status",
    )


def quality_offending_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return listings of the serving rows, days and orders that failed quality checks."""
    warehouse = Warehouse.sandbox(spark).adopt(data_dir, SERVING_TABLES)
    quality.write_quality_report(warehouse, _SETTINGS)
    _, offending_rows = quality.write_offending_rows(warehouse)
    return offending_rows.selectExpr(
        "check_name", "* EXCEPT (check_name, is_delete, primary_key)"
    )


def settlement_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overpaid orders and over-refunded payments, classified as pending or overdue."""
    warehouse = Warehouse.sandbox(spark).adopt(
        data_dir, [ORDER_LINES, PAYMENTS, REFUNDS]
    )
    _, exceptions = settlement.check_settlement(warehouse, STORED_AS_OF)
    return exceptions


def dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a dashboard snapshot and return its headline metrics and overall quality status."""
    warehouse = Warehouse.sandbox(spark).adopt(data_dir, SERVING_TABLES)
    dashboard.write_snapshot(warehouse, _SETTINGS, _telemetry_loader(spark, data_dir))
    schema = """generatedAt bigint, dataQuality struct<overallStatus string>,
        summary struct<grossRevenue double, orderLines bigint, paymentAmount double,
        paymentCount bigint, supportCases bigint, openAmount double>"""
    return project(
        warehouse.read_report("dashboard", schema),
        generated_at=times.from_epoch_seconds("generatedAt"),
        **{
            name: f"summary.{to_camel_case(name)}"
            for name in dashboard.HEADLINE_METRICS
        },
        overall_status="dataQuality.overallStatus",
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each saved dashboard snapshot as of its fetch time and report failure reasons."""
    return saved_snapshots.apply_quality_gate(
        read_for_parsing(spark, data_dir, DASHBOARD_SNAPSHOTS)
    )


def snapshot_metrics_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the saved dashboard snapshots into metric rows."""
    return saved_snapshots.extract_snapshot_metrics(
        read_for_parsing(spark, data_dir, DASHBOARD_SNAPSHOTS)
    )
