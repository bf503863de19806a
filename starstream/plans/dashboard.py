"""Build the dashboard snapshot: headline metrics, data quality results and each report's rows."""

from collections.abc import Callable
from datetime import timezone
from typing import Any

from pyspark.sql import DataFrame

from starstream.functions import times
from starstream.plans import quality, reports
from starstream.plans.checks import QualitySettings, Telemetry, to_camel_case
from starstream.sources.warehouse import Warehouse

HEADLINE_METRICS = (
    "gross_revenue",
    "order_lines",
    "payment_amount",
    "payment_count",
    "support_cases",
    "open_amount",
)


def write_snapshot(
    warehouse: Warehouse,
    settings: QualitySettings,
    telemetry: Callable[[], Telemetry] = quality.no_telemetry,
) -> dict[str, Any]:
    """Write the warehouse's ``dashboard`` report as a single JSON document and return it.

    The document contains the top twenty orders by open amount and the full daily reports, which
    have only a few rows per day. Each report is also stored as a listing. The totals cover all
    orders. A failed report is recorded as an error entry.
    """
    listings, report_rows = {}, {}

    def store_report(name: str, df: DataFrame) -> DataFrame:
        listings[name], stored = warehouse.write_listing(name, df)
        report_rows[name] = [
            row.asDict() for row in reports.sort_report(stored, name).collect()
        ]
        return stored

    inspection = quality.inspect_warehouse(warehouse, settings, telemetry, store_report)
    snapshot = {
        "generatedAt": int(
            times.as_utc(settings.as_of).replace(tzinfo=timezone.utc).timestamp()
        ),
        "summary": {
            to_camel_case(name): inspection.figures[name] for name in HEADLINE_METRICS
        },
        "dataQuality": inspection.quality,
        "listings": listings,
        **report_rows,
        **{name: [{"error": error}] for name, error in inspection.errors.items()},
    }
    warehouse.write_report("dashboard", snapshot)
    return snapshot
