"""Business analytics on the current facts, in which each source row is counted once."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starstream.functions import money, times
from starstream.functions.text import all_matches, is_one_of, quote
from starstream.model import (
    CUSTOMERS,
    MOVEMENTS,
    ORDER_LINES,
    PAYMENTS,
    PRODUCTS,
    REFUNDS,
    SUPPORT_CASES,
    UNRESOLVED_STATUSES,
    ServingTable,
    TableSpec,
)
from starstream.operators.rows import (
    extend,
    join_aggregate,
    project,
    aggregate_by,
    union_all,
    with_preceding_aggregate,
)
from starstream.operators.versions import get_current_facts
from starstream.plans.reports import NET_UNITS_SQL
from starstream.sources.inputs import TableReader
from starstream.sources.scratch import stage

_HEALTH_METRICS = (
    "ordered_cents",
    "backordered_lines",
    "captured_cents",
    "failed_payments",
    "tickets_opened",
    "unresolved_tickets",
)
CUSTOMER_HEALTH = TableSpec(
    name="fact_customer_health_by_day",
    columns={
        "customer_id": "string",
        "health_day": "date",
        **dict.fromkeys(_HEALTH_METRICS, "bigint"),
    },
    key=("health_day", "customer_id"),
    partition_by=("health_day",),
)

# Each risk indicator is a rate, defined as (incident count column, total count column).
RISK_INDICATORS = {
    "backorders": ("backordered_lines", "order_lines"),
    "failed_payments": ("failed_payments", "payments"),
    "refunds": ("refunded_payments", "payments"),
    "missed_deadlines": ("late_tickets", "tickets"),
    "unresolved_tickets": ("unresolved_tickets", "tickets"),
}
# Pseudo-count that smooths a customer's rates toward the average, so one incident cannot dominate.
PRIOR_CASES = 5


def _read_current_facts(
    read: TableReader, table: ServingTable, *columns: str
) -> DataFrame:
    return get_current_facts(read(table), table, *columns)


def _revenue_sql(cents: str) -> str:
    return money.as_currency(money.sum_or_zero(cents))


def _flag_sql(condition: str) -> str:
    return f"IF({condition}, 1, 0)"


def _ticket_end_sql(as_of: datetime) -> str:
    return f"coalesce(closed_at, {times.literal(as_of)})"


def revenue_by_period(read: TableReader) -> DataFrame:
    """Aggregate revenue by day, week (from Monday) and month, for all and for current versions."""
    all_versions = project(
        read(ORDER_LINES), "order_day", stored_cents="gross_amount_cents"
    )
    current = project(
        _read_current_facts(read, ORDER_LINES, "quantity", "gross_amount_cents"),
        "order_day",
        lines="1",
        units="quantity",
        cents="gross_amount_cents",
    )
    totals = {
        name: money.total(name) for name in ("stored_cents", "lines", "units", "cents")
    }
    periods = aggregate_by(
        union_all([all_versions, current]), "order_day", **totals
    ).selectExpr(
        "*",
        """stack(3, 'day', order_day, 'week', trunc(order_day, 'week'),
            'month', trunc(order_day, 'month')) AS (grain, period_start)""",
    )
    return aggregate_by(
        periods,
        "grain",
        "period_start",
        all_versions_revenue=_revenue_sql("stored_cents"),
        current_lines=money.sum_as_bigint("lines"),
        current_units=money.sum_as_bigint("units"),
        current_revenue=_revenue_sql("cents"),
    )


def revenue_by_segment(read: TableReader) -> DataFrame:
    """Aggregate lines, orders and revenue by month, customer segment, product category and channel."""
    lines = _read_current_facts(
        read,
        ORDER_LINES,
        "order_id",
        "customer_id",
        "product_id",
        "channel",
        "gross_amount_cents",
    )
    enriched_lines = (
        extend(lines, month_start="trunc(order_day, 'month')")
        .join(read(CUSTOMERS).select("customer_id", "segment"), "customer_id", "left")
        .join(
            read(PRODUCTS).select("product_id", "product_category"),
            "product_id",
            "left",
        )
    )
    return aggregate_by(
        enriched_lines,
        "month_start",
        "segment",
        "product_category",
        "channel",
        order_lines="count(*)",
        order_count="count(DISTINCT order_id)",
        revenue=_revenue_sql("gross_amount_cents"),
    )


def _with_refunds(payments: DataFrame, read: TableReader) -> DataFrame:
    refunds = _read_current_facts(read, REFUNDS, "payment_id", "amount_cents")
    totals = aggregate_by(
        refunds, "payment_id", refunded_cents=money.sum_or_zero("amount_cents")
    )
    return join_aggregate(payments, totals, "payment_id")


def order_to_cash_cycle_time(read: TableReader) -> DataFrame:
    """Compute each order's days to first captured payment and its open balance net of refunds."""
    lines = _read_current_facts(read, ORDER_LINES, "order_id", "gross_amount_cents")
    payments = _read_current_facts(
        read, PAYMENTS, "order_id", "payment_status", "amount_cents"
    )
    captured_payments = _with_refunds(
        payments.filter("payment_status = 'captured'"), read
    )
    orders = aggregate_by(
        union_all([lines, captured_payments]),
        "order_id",
        first_order_day="min(order_day)",
        first_captured_day="min(payment_day)",
        ordered=money.sum_or_zero("gross_amount_cents"),
        captured=money.sum_or_zero("amount_cents"),
        refunded=money.sum_or_zero("refunded_cents"),
    )
    return project(
        orders.filter("order_id IS NOT NULL AND first_order_day IS NOT NULL"),
        "order_id",
        "first_order_day",
        "first_captured_day",
        cycle_days="datediff(first_captured_day, first_order_day)",
        ordered_cents=money.as_cents("ordered"),
        captured_cents=money.as_cents("captured"),
        refunded_cents=money.as_cents("refunded"),
        open_cents=money.as_cents("ordered - captured + refunded"),
    )


def sla_breaches(read: TableReader, as_of: datetime) -> DataFrame:
    """Find tickets that were closed after their SLA deadline or are open past it at ``as_of``."""
    columns = (
        "ticket_id",
        "customer_id",
        "priority",
        "status",
        "sla_due_at",
        "closed_at",
    )
    tickets = _read_current_facts(read, SUPPORT_CASES, *columns)
    end_time = _ticket_end_sql(as_of)
    return project(
        tickets.filter(f"ticket_id IS NOT NULL AND {end_time} > sla_due_at"),
        *columns,
        overdue_seconds=times.whole_seconds_between("sla_due_at", end_time),
        still_open="closed_at IS NULL",
    )


def products_at_risk(read: TableReader, today: date, days: int = 7) -> DataFrame:
    """Find products whose recent demand exceeds both the previous period's demand and stock.

    Each period is ``days`` long, and the recent one ends the day before ``today``.
    """
    recent_start, previous_start = (
        today - timedelta(days=days * periods) for periods in (1, 2)
    )
    lines = _read_current_facts(read, ORDER_LINES, "product_id", "quantity")
    demand = project(
        lines.filter(
            f"order_day >= DATE'{previous_start}' AND order_day < DATE'{today}'"
        ),
        "product_id",
        recent_units=f"IF(order_day >= DATE'{recent_start}', quantity, 0)",
        previous_units=f"IF(order_day < DATE'{recent_start}', quantity, 0)",
    )
    movements = _read_current_facts(read, MOVEMENTS, "movement_type", "quantity")
    stock = project(movements, "product_id", stock_units=NET_UNITS_SQL)
    unit_totals = {
        name: f"coalesce(sum({name}), 0)"
        for name in ("recent_units", "previous_units", "stock_units")
    }
    return (
        aggregate_by(union_all([demand, stock]), "product_id", **unit_totals)
        .filter(
            "product_id IS NOT NULL AND recent_units > greatest(0, previous_units, stock_units)"
        )
        .join(read(PRODUCTS), "product_id", "left")
        .select("product_id", "product_name", *unit_totals)
    )


def customer_health_by_day(read: TableReader) -> DataFrame:
    """Aggregate order, payment and support health metrics by customer and day."""
    order_metrics = project(
        _read_current_facts(
            read, ORDER_LINES, "customer_id", "order_status", "gross_amount_cents"
        ),
        "customer_id",
        health_day="order_day",
        ordered_cents="gross_amount_cents",
        backordered_lines=_flag_sql("order_status = 'backordered'"),
    )
    payment_metrics = project(
        _read_current_facts(
            read, PAYMENTS, "customer_id", "payment_status", "amount_cents"
        ),
        "customer_id",
        health_day="payment_day",
        captured_cents="IF(payment_status = 'captured', amount_cents, 0)",
        failed_payments=_flag_sql("payment_status = 'failed'"),
    )
    support_metrics = project(
        _read_current_facts(read, SUPPORT_CASES, "status"),
        "customer_id",
        health_day="opened_day",
        tickets_opened="1",
        unresolved_tickets=_flag_sql(is_one_of("status", UNRESOLVED_STATUSES)),
    )
    activity = union_all([order_metrics, payment_metrics, support_metrics]).filter(
        "customer_id IS NOT NULL"
    )
    totals = {name: money.sum_as_bigint(name) for name in _HEALTH_METRICS}
    return aggregate_by(activity, "customer_id", "health_day", **totals)


def _aggregate_customer_risk_counts(read: TableReader, as_of: datetime) -> DataFrame:
    """Aggregate ``ordered_cents`` and the counts for each risk indicator by customer."""
    order_metrics = project(
        _read_current_facts(
            read, ORDER_LINES, "customer_id", "order_status", "gross_amount_cents"
        ),
        "customer_id",
        ordered_cents="gross_amount_cents",
        order_lines="1",
        backordered_lines=_flag_sql("order_status = 'backordered'"),
    )
    payment_metrics = project(
        _with_refunds(
            _read_current_facts(read, PAYMENTS, "customer_id", "payment_status"), read
        ),
        "customer_id",
        payments="1",
        failed_payments=_flag_sql("payment_status = 'failed'"),
        refunded_payments=_flag_sql("refunded_cents IS NOT NULL"),
    )
    support_metrics = project(
        _read_current_facts(read, SUPPORT_CASES, "status", "sla_due_at", "closed_at"),
        "customer_id",
        tickets="1",
        late_tickets=_flag_sql(f"{_ticket_end_sql(as_of)} > sla_due_at"),
        unresolved_tickets=_flag_sql(is_one_of("status", UNRESOLVED_STATUSES)),
    )
    activity = union_all([order_metrics, payment_metrics, support_metrics]).filter(
        "customer_id IS NOT NULL"
    )
    totals = {
        name: money.sum_as_bigint(name)
        for name in activity.columns
        if name != "customer_id"
    }
    return aggregate_by(activity, "customer_id", **totals)


def _rank_by_risk(customers: DataFrame) -> DataFrame:
    """Rank by descending value at risk, bucketing by value to avoid a single-partition window."""
    with_counts = with_preceding_aggregate(
        extend(customers, safety="-value_at_risk"),
        "riskier",
        F.sum,
        "1",
        keys=[],
        order=["safety", "customer_id"],
        slice_by="-floor(100 * log1p(value_at_risk))",
    )
    ranked = with_counts.selectExpr(
        "coalesce(riskier, 0) + 1 AS risk_rank", *customers.columns
    )
    return ranked.orderBy("risk_rank")


def unhealthy_key_customers(
    read: TableReader,
    as_of: datetime,
    top_fraction: float = 0.2,
    threshold: float = 1.25,
) -> DataFrame:
    """Rank the highest-value customers whose risk indicators are well above average.

    Key customers are the ``top_fraction`` of customers with orders, by order value.
    For each risk indicator, a customer's smoothed rate is divided by the overall rate, so 1 is
    average. ``trouble_index`` is the mean of these ratios and ``reasons`` lists those above
    ``threshold``. Non-deleted key customers with at least one reason and an index above 1 are
    ranked by ``value_at_risk``: order value times ``1 - 1 / trouble_index``.
    """
    customers = stage(_aggregate_customer_risk_counts(read, as_of))
    order_value = "IF(ordered_cents > 0, ordered_cents, NULL)"
    baseline = aggregate_by(
        customers,
        key_value=f"approx_percentile({order_value}, {1 - top_fraction}D)",
        **{
            name: f"try_divide(sum({incidents}), sum({total}))"
            for name, (incidents, total) in RISK_INDICATORS.items()
        },
    ).first()

    def ratio_sql(indicator: str) -> str:
        incidents, total = RISK_INDICATORS[indicator]
        if not baseline[indicator]:
            return "1D"
        return f"({incidents} / {baseline[indicator]}D + {PRIOR_CASES}) / ({total} + {PRIOR_CASES})"

    scored = extend(
        customers.filter(f"ordered_cents >= {baseline.key_value or 1}"),
        order_value=money.as_currency("ordered_cents"),
        trouble_index=f"({' + '.join(map(ratio_sql, RISK_INDICATORS))}) / {len(RISK_INDICATORS)}",
        reasons=all_matches(
            (f"{ratio_sql(name)} > {threshold}", quote(name))
            for name in RISK_INDICATORS
        ),
    )
    at_risk_customers = project(
        scored.filter("trouble_index > 1 AND size(reasons) > 0")
        .join(read(CUSTOMERS), "customer_id", "left")
        .filter("deleted IS NOT TRUE"),
        "customer_id",
        "hospital_name",
        "segment",
        "order_value",
        *(incidents for incidents, _ in RISK_INDICATORS.values()),
        "reasons",
        "trouble_index",
        value_at_risk="round(order_value * (1 - 1 / trouble_index), 2)",
    )
    return _rank_by_risk(at_risk_customers)
