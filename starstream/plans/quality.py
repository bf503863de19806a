"""Run reports and data quality checks on the serving tables."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from starstream.functions import money
from starstream.functions.text import case_when, quote
from starstream.model import (
    ORDER_LINES,
    PAYMENTS,
    REFUNDS,
    SERVING_TABLES,
    SUPPORT_CASES,
    ServingTable,
)
from starstream.operators.rows import extend, project, aggregate_by, union_all
from starstream.operators.series import IS_USABLE, SERIES_KEY, filter_metrics
from starstream.plans import checks, findings, order_to_cash, reports
from starstream.plans.checks import ReportMetrics, QualitySettings, Telemetry
from starstream.session import run_concurrently
from starstream.sources.inputs import TableReader
from starstream.sources.warehouse import Warehouse

TELEMETRY_METRICS = ("dlq_records_total", "validation_rejects_total")


@dataclass(frozen=True)
class Report:
    """A report's input ``tables``, builder, and metrics (``figures``) for checks and totals.

    The metrics are SQL aggregates over the report's rows or, for a top-N report, over the rows
    returned by ``summary``.
    """

    tables: Sequence[ServingTable]
    build: Callable[..., DataFrame]
    figures: dict[str, str]
    summary: Callable[..., DataFrame] | None = None

    def measure(
        self,
        read_table: TableReader,
        materialize: Callable[[DataFrame], DataFrame] | None = None,
    ) -> dict[str, Any]:
        input_dfs = [read_table(table) for table in self.tables]
        materialized_df = materialize(self.build(*input_dfs)) if materialize else None
        df = (
            materialized_df
            if materialize and not self.summary
            else (self.summary or self.build)(*input_dfs)
        )
        return aggregate_by(df, **self.figures).first().asDict()


REPORTS = {
    "revenueByDay": Report(
        (ORDER_LINES,),
        reports.revenue_by_day,
        {
            "gross_revenue": "sum(gross_revenue)",
            "order_lines": "sum(order_lines)",
            "negative_days": "count_if(units_ordered < 0)",
            "newest_order_line": "max(last_event_ts)",
        },
    ),
    "paymentHealth": Report(
        (PAYMENTS, REFUNDS),
        reports.payment_health_by_day,
        {
            "payment_amount": "sum(amount)",
            "payment_count": "sum(payment_count)",
            "captured_amount": "sum(amount) FILTER (WHERE payment_status = 'captured')",
            "refunded_amount": "sum(amount) FILTER (WHERE payment_status = 'refunded')",
            "newest_payment": "max(last_event_ts)",
        },
    ),
    "supportRisk": Report(
        (SUPPORT_CASES,),
        reports.support_risk_by_day,
        {
            "support_cases": "sum(ticket_count)",
            "newest_support_case": "max(last_event_ts)",
        },
    ),
    "orderToCash": Report(
        (ORDER_LINES, PAYMENTS),
        order_to_cash.top_open_orders,
        {"open_amount": "sum(open_amount)", "overpaid_orders": "sum(overpaid_rows)"},
        summary=order_to_cash.compute_order_totals,
    ),
}


def _get_reports_for_tables(tables: Sequence[ServingTable]) -> dict[str, Report]:
    """Return the reports that read any of ``tables``, plus a findings report for those tables."""

    def count_findings(*dfs: DataFrame) -> DataFrame:
        return findings.quality_findings(dict(zip(tables, dfs)).get, tables)

    count_exprs = {
        name: f"sum({name})"
        for table in tables
        for name in findings.get_finding_conditions(table)
    }
    affected_reports = {
        name: report
        for name, report in REPORTS.items()
        if set(report.tables) & set(tables)
    }
    return affected_reports | {
        "qualityFindings": Report(tables, count_findings, count_exprs)
    }


def no_telemetry() -> Telemetry:
    return Telemetry(error="no source of metrics was given")


def telemetry_from_load(counters: Mapping[str, Mapping[str, int]]) -> Telemetry:
    """Build telemetry from a load's counters, keyed by metric and label."""
    return Telemetry(
        *(sum(counters.get(metric, {}).values()) for metric in TELEMETRY_METRICS)
    )


def telemetry_from_samples(samples: DataFrame) -> Telemetry:
    """Build telemetry by summing the latest valid sample of each series, per counter."""
    valid_samples = filter_metrics(samples, TELEMETRY_METRICS).filter(IS_USABLE)
    latest_samples = aggregate_by(
        valid_samples, *SERIES_KEY, value="max_by(sample_value, scraped_at)"
    )
    totals = dict(
        aggregate_by(latest_samples, "metric_name", total="sum(value)").collect()
    )
    return Telemetry(*(totals.get(metric, 0) for metric in TELEMETRY_METRICS))


@dataclass(frozen=True)
class InspectionResult:
    """The metrics and errors from running all reports, and the resulting quality report."""

    figures: ReportMetrics
    errors: dict[str, str]
    quality: dict[str, Any]


def inspect_warehouse(
    warehouse: Warehouse,
    settings: QualitySettings,
    get_telemetry: Callable[[], Telemetry] = no_telemetry,
    materialize: Callable[[str, DataFrame], DataFrame] | None = None,
    earlier: InspectionResult | None = None,
    changed: Sequence[ServingTable] = SERVING_TABLES,
) -> InspectionResult:
    """Run all reports concurrently and check quality; a failed report does not stop the others.

    ``materialize`` receives each report's name and DataFrame, and may persist it before metrics are
    computed. Given an ``earlier`` inspection without errors, only reports that read the ``changed``
    tables are rerun.
    """
    is_incremental = earlier is not None and not earlier.errors
    selected_reports = _get_reports_for_tables(
        changed if is_incremental else SERVING_TABLES
    )
    metrics = ReportMetrics(earlier.figures if is_incremental else {})
    errors = {}

    def collect_metrics(name: str) -> None:
        metrics.update(
            selected_reports[name].measure(
                warehouse.read, materialize and partial(materialize, name)
            )
        )

    def run_capturing_errors(name: str, action: Callable[[], Any]) -> Any:
        try:
            return action()
        except (PySparkException, Py4JJavaError, FileNotFoundError) as error:
            cause = error.java_exception if isinstance(error, Py4JJavaError) else error
            errors[name] = f"{name}: {str(cause).strip().splitlines()[0]}"
            return None

    actions = {name: partial(collect_metrics, name) for name in selected_reports} | {
        "telemetry": get_telemetry
    }
    results = run_concurrently(
        warehouse.spark,
        {
            name: partial(run_capturing_errors, name, action)
            for name, action in actions.items()
        },
    )
    telemetry = results["telemetry"] or Telemetry(error=errors["telemetry"])
    report_errors = {name: errors[name] for name in selected_reports if name in errors}
    return InspectionResult(
        metrics,
        report_errors,
        checks.run_quality_checks(metrics, report_errors, telemetry, settings),
    )


def write_quality_report(
    warehouse: Warehouse,
    settings: QualitySettings,
    get_telemetry: Callable[[], Telemetry] = no_telemetry,
) -> dict[str, Any]:
    """Check the warehouse's serving tables and write a detailed ``quality`` report."""
    report = inspect_warehouse(warehouse, settings, get_telemetry).quality
    warehouse.write_report("quality", report)
    return report


def offending_rows(read_table: TableReader) -> DataFrame:
    """Return the stored rows, days and orders that violate quality checks."""
    check_name_sql = case_when(
        (f"startswith(finding, {quote(prefix)})", quote(name))
        for name, prefix in checks.FINDING_PREFIXES.items()
    )
    negative_unit_days = project(
        reports.revenue_by_day(read_table(ORDER_LINES)).filter("units_ordered < 0"),
        check_name="'non_negative_row_counts'",
        finding="'negative_units'",
        row_day="order_day",
        measure="units_ordered",
    )
    overpaid_orders = project(
        order_to_cash.overpaid_orders(read_table(ORDER_LINES), read_table(PAYMENTS)),
        check_name="'order_payment_reconciliation'",
        finding="'negative_open_amount'",
        business_id="order_id",
        row_day="first_order_day",
        measure=money.as_cents("lowest_open_cents"),
    )
    flagged_rows = extend(
        findings.get_rows_with_findings(read_table), check_name=check_name_sql
    )
    return union_all([flagged_rows, negative_unit_days, overpaid_orders])


def write_offending_rows(warehouse: Warehouse) -> tuple[str, DataFrame]:
    """Write the ``offending_rows`` listing, partitioned by the name of the failed check."""
    return warehouse.write_listing(
        "offending_rows", offending_rows(warehouse.read), "check_name"
    )


def write_reconciliation(warehouse: Warehouse) -> dict[str, Any]:
    """Reconcile orders with payments; write a ``reconciliation`` report and the overpaid orders."""

    def compute_metrics(name: str) -> dict[str, Any]:
        return REPORTS[name].measure(warehouse.read)

    def write_overpaid_orders() -> dict[str, Any]:
        overpaid_orders = order_to_cash.overpaid_orders(
            *map(warehouse.read, (ORDER_LINES, PAYMENTS))
        )
        return {
            "listing": warehouse.write_listing("overpaid_orders", overpaid_orders)[0]
        }

    report_names = ("revenueByDay", "paymentHealth", "orderToCash")
    actions = {name: partial(compute_metrics, name) for name in report_names}
    metrics = ReportMetrics()
    for result in run_concurrently(
        warehouse.spark, {**actions, "overpaid": write_overpaid_orders}
    ).values():
        metrics.update(result)
    report = {
        **vars(checks.check_reconciliation(metrics)),
        "overpaidOrders": metrics["listing"],
    }
    warehouse.write_report("reconciliation", report)
    return report
