"""Reconcile payments with orders and refunds with payments, allowing for a settlement window.

Orders, payments and refunds arrive from different databases at different times, so a recent
mismatch may be due to late-arriving data. Only those older than the tolerance window fail the check.
"""

from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame

from starstream.functions import money, times
from starstream.functions.text import quote
from starstream.model import ORDER_LINES, PAYMENTS, REFUNDS
from starstream.operators.rows import project, aggregate_by, union_all
from starstream.operators.versions import get_current_facts
from starstream.plans.order_to_cash import TOLERANCE_CENTS
from starstream.settings import require_whole_number
from starstream.sources.inputs import TableReader
from starstream.sources.warehouse import Warehouse

TOLERANCE_HOURS = 72


def _entry(
    check_name: str, subject_column: str, moved: str = "NULL", covered: str = "NULL"
) -> str:
    """Build the SQL struct for one ledger entry in a check; omitted amounts are null."""
    return f"""struct({quote(check_name)} AS check_name, {subject_column} AS subject_id,
        {money.widen_cents(moved)} AS moved, {money.widen_cents(covered)} AS covered, event_ts)"""


def _build_ledger_entries(read_table: TableReader) -> DataFrame:
    lines = get_current_facts(
        read_table(ORDER_LINES), ORDER_LINES, "order_id", "gross_amount_cents"
    )
    payments = get_current_facts(
        read_table(PAYMENTS), PAYMENTS, "order_id", "payment_status", "amount_cents"
    )
    captured_payments = project(
        payments.filter("payment_status = 'captured'"),
        "payment_id",
        "order_id",
        "event_ts",
        paid="coalesce(amount_cents, 0)",
        alone=f"IF(payment_id IS NULL, struct({', '.join(PAYMENTS.key)}), NULL)",
    )
    refunds = get_current_facts(
        read_table(REFUNDS), REFUNDS, "payment_id", "amount_cents"
    )
    refunds = project(
        refunds, "payment_id", "event_ts", refunded="coalesce(amount_cents, 0)"
    )
    payment_totals = aggregate_by(
        union_all([captured_payments, refunds.filter("payment_id IS NOT NULL")]),
        "payment_id",
        "alone",
        **{name: f"max({name})" for name in ("order_id", "paid", "event_ts")},
        refunded=money.total("refunded"),
    )
    payment_entry_exprs = [
        _entry("payment_over_order", "order_id", moved="paid - coalesce(refunded, 0)"),
        _entry("refund_over_payment", "payment_id", moved="refunded", covered="paid"),
    ]
    line_entry_sql = _entry(
        "payment_over_order", "order_id", covered="coalesce(gross_amount_cents, 0)"
    )
    return payment_totals.selectExpr(
        f"inline(array({', '.join(payment_entry_exprs)}))"
    ).union(lines.selectExpr(f"inline(array({line_entry_sql}))"))


def settlement_exceptions(
    read_table: TableReader, as_of: datetime, tolerance_hours: int = TOLERANCE_HOURS
) -> DataFrame:
    """Return overpaid orders and over-refunded payments, each marked pending or overdue."""
    require_whole_number("tolerance_hours", tolerance_hours)
    balances = aggregate_by(
        _build_ledger_entries(read_table).filter("subject_id IS NOT NULL"),
        "check_name",
        "subject_id",
        moved="sum(moved)",
        covered="coalesce(sum(covered), 0)",
        counterpart_missing="count(covered) = 0",
        last_event_ts="max(event_ts)",
    )
    within_window_sql = (
        f"last_event_ts >= {times.literal(as_of - timedelta(hours=tolerance_hours))}"
    )
    return project(
        balances.filter(f"moved - covered > {TOLERANCE_CENTS}"),
        "check_name",
        "subject_id",
        moved_cents=money.as_cents("moved"),
        covered_cents=money.as_cents("covered"),
        excess_cents=money.as_cents("moved - covered"),
        counterpart_missing="counterpart_missing",
        last_event_ts="last_event_ts",
        status=f"IF({within_window_sql}, 'pending', 'overdue')",
    )


def check_settlement(
    warehouse: Warehouse, as_of: datetime, tolerance_hours: int = TOLERANCE_HOURS
) -> tuple[dict[str, Any], DataFrame]:
    """Write the exceptions and a ``settlement`` report, and return both."""
    exceptions = settlement_exceptions(warehouse.read, as_of, tolerance_hours)
    path, stored_exceptions = warehouse.write_listing(
        "settlement_exceptions", exceptions
    )
    status_counts = {"pending": 0, "overdue": 0} | dict(
        stored_exceptions.groupBy("status").count().collect()
    )
    report = {
        "status": "failed" if status_counts["overdue"] else "passed",
        "as_of": as_of,
        "tolerance_hours": tolerance_hours,
        "listing": path,
        **status_counts,
    }
    warehouse.write_report("settlement", report)
    return report, stored_exceptions
