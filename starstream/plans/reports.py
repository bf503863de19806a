"""Dashboard report queries.

Reports count every stored fact: each update, delete and snapshot of a source row is a separate
fact. Pass ``get_current_facts(...)`` instead of the full table to count each source row once.
Amounts are exact decimals in currency units. Rows are unordered; use ``sort_report`` to sort them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from starstream.functions import money
from starstream.functions.text import case_when, is_one_of
from starstream.model import INBOUND_MOVEMENTS, OUTBOUND_MOVEMENTS
from starstream.operators.rows import project, aggregate_by, rank_top_n, union_all

STATUS_ROWS_LIMIT = 8

_IS_INBOUND = is_one_of("movement_type", INBOUND_MOVEMENTS)
_IS_OUTBOUND = is_one_of("movement_type", OUTBOUND_MOVEMENTS)
NET_UNITS_SQL = case_when(
    [(_IS_INBOUND, "quantity"), (_IS_OUTBOUND, "0L - quantity")], default="0"
)

# Sort keys per report: descending columns first, then ascending columns.
REPORT_SORT_ORDERS = {
    "revenueByDay": (("order_day",), ()),
    "paymentHealth": (("payment_day",), ("payment_status",)),
    "supportRisk": (("opened_day", "ticket_count"), ("priority", "status")),
    "supportByCustomer": (
        ("opened_day", "ticket_count"),
        ("customer_id", "priority", "status"),
    ),
    "inventory": ((), ("net_units", "product_id")),
    "orderToCash": (
        ("open_amount", "first_order_day"),
        ("order_id", "customer_id", "ordered_amount"),
    ),
}


def get_report_sort_order(report_name: str) -> list[Column]:
    descending, ascending = REPORT_SORT_ORDERS[report_name]
    return [*map(desc_nulls_last, descending), *map(asc_nulls_last, ascending)]


def sort_report(df: DataFrame, report_name: str) -> DataFrame:
    """Sort a report in its display order, if one is defined, with nulls last."""
    return (
        df.orderBy(*get_report_sort_order(report_name))
        if report_name in REPORT_SORT_ORDERS
        else df
    )


def _total_amount_sql(cents_sql: str) -> str:
    return money.as_currency(money.total(cents_sql))


def revenue_by_day(lines: DataFrame, *split_by: str) -> DataFrame:
    """Aggregate lines, units, gross revenue and latest event time by order day and ``split_by``."""
    return aggregate_by(
        lines,
        "order_day",
        *split_by,
        order_lines="count(*)",
        units_ordered="sum(quantity)",
        gross_revenue=_total_amount_sql("gross_amount_cents"),
        last_event_ts="max(event_ts)",
    )


def payment_health_by_day(payments: DataFrame, refunds: DataFrame) -> DataFrame:
    """Aggregate payments by day and status, treating refunds as negative ``refunded`` payments."""
    refund_payments = project(
        refunds,
        "event_ts",
        payment_day="refund_day",
        payment_status="'refunded'",
        amount_cents=f"-{money.widen_cents('amount_cents')}",
    )
    return aggregate_by(
        union_all([payments, refund_payments]),
        "payment_day",
        "payment_status",
        payment_count="count(*)",
        amount=_total_amount_sql("amount_cents"),
        last_event_ts="max(event_ts)",
    )


def support_risk_by_customer(cases: DataFrame) -> DataFrame:
    """Count support facts by customer, day, priority and status."""
    return aggregate_by(
        cases,
        "customer_id",
        "opened_day",
        "priority",
        "status",
        ticket_count="count(*)",
    )


def support_risk_by_day(cases: DataFrame) -> DataFrame:
    """Return the support fact count and latest event time by day, priority and status."""
    return aggregate_by(
        cases,
        "opened_day",
        "priority",
        "status",
        ticket_count="count(*)",
        last_event_ts="max(event_ts)",
    )


def inventory_by_product(movements: DataFrame, products: DataFrame) -> DataFrame:
    """Sum inbound, outbound and net units for each product with inventory movements.

    Movements are aggregated before the join to avoid skew from high-volume products.
    """
    unit_exprs = {
        "inbound_units": f"sum(IF({_IS_INBOUND}, quantity, 0))",
        "outbound_units": f"sum(IF({_IS_OUTBOUND}, quantity, 0))",
        "net_units": f"sum({NET_UNITS_SQL})",
    }
    return (
        aggregate_by(movements, "product_id", **unit_exprs)
        .join(products, "product_id", "left")
        .selectExpr(
            "product_id", "sku", "product_name", "product_category", *unit_exprs
        )
    )


def get_latest_status_rows(
    payment_health: DataFrame, support_risk: DataFrame, limit: int = STATUS_ROWS_LIMIT
) -> DataFrame:
    """Return the latest rows of :func:`payment_health_by_day` and :func:`support_risk_by_day`."""
    payment_rows = project(
        rank_top_n(
            payment_health, limit, get_report_sort_order("paymentHealth"), "list_rank"
        ),
        list_name="'payments'",
        list_rank="list_rank",
        report_day="payment_day",
        status="payment_status",
        priority="CAST(NULL AS STRING)",
        fact_count="payment_count",
        amount="amount",
    )
    support_rows = project(
        rank_top_n(
            support_risk, limit, get_report_sort_order("supportRisk"), "list_rank"
        ),
        "list_rank",
        "status",
        "priority",
        list_name="'support'",
        report_day="opened_day",
        fact_count="ticket_count",
    )
    return union_all([payment_rows, support_rows])
