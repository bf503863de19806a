"""The eight data quality checks, evaluated against aggregate report metrics."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta
from decimal import Decimal
from typing import Any

from starstream.functions import times
from starstream.plans.findings import FINDINGS
from starstream.settings import require_whole_number

# Ordered by increasing severity.
STATUSES = ("pass", "warn", "fail")
CENT = Decimal("0.01")

CHECKS = {
    "dashboard_queries_ok": "Every report can be computed.",
    "non_negative_row_counts": "No day has a negative number of units ordered.",
    "order_payment_reconciliation": "Money captured, less refunds, fits what was ordered.",
    "serving_payment_amounts_valid": "No payment or refund has a negative amount.",
    "serving_required_dimensions_present": "The columns that reports group by are filled.",
    "serving_enum_values_known": "Coded columns hold allowed values only.",
    "dlq_quarantine_thresholds": "Dead letters and rejects stay within their limits.",
    "pipeline_event_freshness": "The newest stored event is recent enough.",
}
# Maps each findings-based check to the name prefix of the findings it sums.
FINDING_PREFIXES = {
    "serving_payment_amounts_valid": "negative_",
    "serving_required_dimensions_present": "null_",
    "serving_enum_values_known": "unknown_",
}


@dataclass(frozen=True, kw_only=True)
class QualitySettings:
    """Evaluation time and thresholds for the checks; ``warning_checks`` warn instead of failing."""

    as_of: datetime = field(default_factory=times.as_utc)
    max_event_age_seconds: int = 86_400
    max_dead_letters: int = 0
    max_rejects: int = 0
    warning_checks: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        require_whole_number(
            "max_event_age_seconds", self.max_event_age_seconds, minimum=1
        )
        require_whole_number("max_dead_letters", self.max_dead_letters)
        require_whole_number("max_rejects", self.max_rejects)
        if unknown := set(self.warning_checks) - set(CHECKS):
            raise ValueError(f"unknown checks: {', '.join(sorted(unknown))}")


class ReportMetrics(dict):
    """Aggregate metrics from all reports; a metric defaults to 0 if it is null or its report failed."""

    def __getitem__(self, name: str) -> Any:
        return self.get(name) or 0


@dataclass(frozen=True)
class Telemetry:
    """The load's cumulative dead-letter and validation reject counts, or an error if unavailable."""

    dead_letters: float = 0
    rejects: float = 0
    error: str | None = None


@dataclass(frozen=True)
class Verdict:
    """The result of a single check: its ``observed`` value, status and details."""

    observed: int | None
    status: str
    details: dict[str, Any]

    @classmethod
    def of_count(cls, observed: int, **details: Any) -> "Verdict":
        return cls(observed, "fail" if observed > 0 else "pass", details)


def to_camel_case(name: str) -> str:
    first, *rest = name.split("_")
    return first + "".join(map(str.capitalize, rest))


def check_reconciliation(metrics: ReportMetrics) -> Verdict:
    """Reconcile payments against orders with a one-cent tolerance and count the failed conditions."""
    gross_revenue = metrics["gross_revenue"]
    refunds = abs(metrics["refunded_amount"])
    net_captured = metrics["captured_amount"] - refunds
    failure_flags = {
        "negative_revenue": gross_revenue < -CENT,
        "refunded_more_than_captured": net_captured < -CENT,
        "captured_more_than_ordered": net_captured > gross_revenue + CENT,
        "overpaid_orders": metrics["overpaid_orders"] > 0,
    }
    return Verdict.of_count(
        sum(failure_flags.values()),
        grossRevenue=gross_revenue,
        capturedPayments=metrics["captured_amount"],
        refunds=refunds,
        netCapturedPayments=net_captured,
        negativeOpenOrders=metrics["overpaid_orders"],
        failures=[name for name, failed in failure_flags.items() if failed],
    )


def _check_findings(metrics: ReportMetrics, prefix: str) -> Verdict:
    counts = {
        to_camel_case(name): metrics[name]
        for name in FINDINGS
        if name.startswith(prefix)
    }
    total = sum(counts.values())
    return Verdict.of_count(total, totalInvalidFacts=total, **counts)


def _check_thresholds(telemetry: Telemetry, settings: QualitySettings) -> Verdict:
    observed = int(telemetry.dead_letters + telemetry.rejects)
    exceeds_threshold = (
        telemetry.dead_letters > settings.max_dead_letters
        or telemetry.rejects > settings.max_rejects
    )
    details = {
        "dlqRecordCount": int(telemetry.dead_letters),
        "dlqMaxRecords": settings.max_dead_letters,
        "quarantineRecordCount": int(telemetry.rejects),
        "quarantineMaxRecords": settings.max_rejects,
        "telemetryAvailable": telemetry.error is None,
        "metricsError": telemetry.error,
    }
    return Verdict(
        observed, "fail" if exceeds_threshold and observed > 0 else "pass", details
    )


def _check_freshness(metrics: ReportMetrics, settings: QualitySettings) -> Verdict:
    timestamps = [
        value for name, value in metrics.items() if name.startswith("newest_") and value
    ]
    if not timestamps:
        return Verdict(None, "warn", {"newestEventTs": None})
    age_seconds = max(
        (times.as_utc(settings.as_of) - max(timestamps)) // timedelta(seconds=1), 0
    )
    status = "fail" if age_seconds > settings.max_event_age_seconds else "pass"
    return Verdict(
        age_seconds,
        status,
        {"newestEventTs": max(timestamps), "ageSeconds": age_seconds},
    )


def run_quality_checks(
    metrics: ReportMetrics,
    errors: Mapping[str, str],
    telemetry: Telemetry,
    settings: QualitySettings,
) -> dict[str, Any]:
    """Run all eight checks and return a report of their results and the most severe status."""
    results = {
        "dashboard_queries_ok": Verdict.of_count(
            len(errors), errors=list(errors.values())
        ),
        "non_negative_row_counts": Verdict.of_count(
            metrics["negative_days"], negativeDays=metrics["negative_days"]
        ),
        "order_payment_reconciliation": check_reconciliation(metrics),
        **{
            name: _check_findings(metrics, prefix)
            for name, prefix in FINDING_PREFIXES.items()
        },
        "dlq_quarantine_thresholds": _check_thresholds(telemetry, settings),
        "pipeline_event_freshness": _check_freshness(metrics, settings),
    }
    for name in settings.warning_checks:
        if results[name].status == "fail":
            details = results[name].details | {"configuredAsWarning": True}
            results[name] = replace(results[name], status="warn", details=details)
    return {
        "overallStatus": max(
            (result.status for result in results.values()), key=STATUSES.index
        ),
        "maxEventAgeSeconds": settings.max_event_age_seconds,
        "checks": [
            {"name": name, "description": CHECKS[name], **vars(result)}
            for name, result in results.items()
        ],
    }
