"""DuckDB reference SQL for the data quality queries on the serving tables."""

from starstream.model import ALLOWED_VALUES, SERVING_TABLES
from starstream.queries.reports_sql import (
    CURRENT_LINES,
    CURRENT_PAYMENTS,
    CURRENT_REFUNDS,
    ORDER_BALANCES,
    PAYMENTS_AND_REFUNDS,
    REVENUE_BY_DAY,
)


def _rows_failing(table: str, predicate: str) -> str:
    return f"{table} WHERE ({predicate}) IS NOT TRUE"


def _rows_with_nulls(table: str, columns: str) -> str:
    return _rows_failing(
        table, " AND ".join(f"{name} IS NOT NULL" for name in columns.split())
    )


def _rows_with_unknown_codes(table: str, columns: str) -> str:
    predicates = (f"{name} IN {ALLOWED_VALUES[name]}" for name in columns.split())
    return _rows_failing(table, " AND ".join(predicates))


_LINES = "fact_order_line_by_day"
_PAYMENTS = "fact_payment_by_day"
_REFUNDS = "fact_refund_by_day"
_MOVEMENTS = "fact_inventory_movement_by_product"
_CASES = "fact_support_case_by_customer"
_OFFENDERS = {
    "negative_payment_facts": _rows_failing(
        _PAYMENTS, "coalesce(amount_cents, 0) >= 0"
    ),
    "negative_refund_facts": _rows_failing(_REFUNDS, "coalesce(amount_cents, 0) >= 0"),
    "null_customer_dimensions": _rows_with_nulls(
        "dim_customer_by_id", "hospital_name segment city country"
    ),
    "null_product_dimensions": _rows_with_nulls(
        "dim_product_by_id", "sku product_name product_category supplier_id"
    ),
    "null_order_dimensions": _rows_with_nulls(
        _LINES, "order_id order_item_id customer_id product_id"
    ),
    "null_payment_dimensions": _rows_with_nulls(
        _PAYMENTS, "payment_id invoice_id order_id customer_id"
    ),
    "null_support_dimensions": _rows_with_nulls(_CASES, "ticket_id priority status"),
    "null_inventory_dimensions": _rows_with_nulls(
        _MOVEMENTS, "movement_id warehouse_id"
    ),
    "unknown_order_enums": _rows_with_unknown_codes(_LINES, "order_status channel"),
    "unknown_payment_enums": _rows_with_unknown_codes(
        _PAYMENTS, "payment_status payment_method"
    ),
    "unknown_refund_enums": _rows_with_unknown_codes(_REFUNDS, "refund_reason"),
    "unknown_support_enums": _rows_with_unknown_codes(_CASES, "priority status"),
    "unknown_inventory_enums": _rows_with_unknown_codes(_MOVEMENTS, "movement_type"),
}
_COUNTERS = {
    name: f"(SELECT count(*) FROM {rows})" for name, rows in _OFFENDERS.items()
}

QUALITY_FINDINGS = "SELECT " + ",\n".join(
    f"{sql} AS {name}" for name, sql in _COUNTERS.items()
)

ORDER_PAYMENT_RECONCILIATION = f"""
WITH totals AS (
    SELECT (SELECT coalesce(sum(gross_amount_cents), 0) FROM {_LINES}) AS ordered,
        coalesce(sum(cents) FILTER (payment_status = 'captured'), 0) AS captured,
        abs(coalesce(sum(cents) FILTER (payment_status = 'refunded'), 0)) AS refunded,
        (SELECT count(*) FROM {ORDER_BALANCES} WHERE outstanding < -1) AS overpaid
    FROM {PAYMENTS_AND_REFUNDS})
SELECT ordered::DOUBLE / 100 AS gross_revenue, captured::DOUBLE / 100 AS captured_payments,
    refunded::DOUBLE / 100 AS refunds, (captured - refunded)::DOUBLE / 100 AS net_captured,
    overpaid AS negative_open_orders,
    (ordered < -1)::INT + (captured - refunded < -1)::INT
        + (captured - refunded - ordered > 1)::INT + (overpaid > 0)::INT AS failure_count,
    if(failure_count > 0, 'fail', 'pass') AS status
FROM totals
"""


def _total(prefix: str) -> str:
    return " + ".join(sql for name, sql in _COUNTERS.items() if name.startswith(prefix))


QUALITY_REPORT = f"""
WITH latest_samples AS (
        SELECT arg_max(sample_value, scraped_at) AS latest FROM metric_samples
        WHERE metric_name IN ('dlq_records_total', 'validation_rejects_total')
            AND isfinite(sample_value)
        GROUP BY deployment, metric_name, label_json),
    ages AS (
        SELECT greatest(epoch_us(TIMESTAMP '2026-03-03') - epoch_us(event_ts), 0) // 1000000 AS age
        FROM (
            SELECT event_ts FROM {_LINES}
            UNION ALL SELECT event_ts FROM {PAYMENTS_AND_REFUNDS}
            UNION ALL SELECT event_ts FROM {_CASES})
        WHERE event_ts IS NOT NULL),
    observations(check_name, observed, allowed, if_exceeded) AS (
        SELECT 'dashboard_queries_ok', 0, 0, 'fail'
        UNION ALL SELECT 'non_negative_row_counts', count(*), 0, 'fail'
            FROM ({REVENUE_BY_DAY}) WHERE units_ordered < 0
        UNION ALL SELECT 'order_payment_reconciliation', failure_count, 0, 'fail'
            FROM ({ORDER_PAYMENT_RECONCILIATION})
        UNION ALL SELECT 'serving_payment_amounts_valid', {_total("negative_")}, 0, 'fail'
        UNION ALL SELECT 'serving_required_dimensions_present', {_total("null_")}, 0, 'fail'
        UNION ALL SELECT 'serving_enum_values_known', {_total("unknown_")}, 0, 'fail'
        UNION ALL SELECT 'dlq_quarantine_thresholds', trunc(coalesce(sum(latest), 0))::BIGINT,
            0, 'warn' FROM latest_samples
        UNION ALL SELECT 'pipeline_event_freshness', min(age), 86400, 'fail' FROM ages),
    judged AS (
        SELECT check_name, observed::BIGINT AS observed, CASE WHEN observed IS NULL THEN 'warn'
            WHEN observed > allowed THEN if_exceeded ELSE 'pass' END AS status
        FROM observations)
SELECT check_name, status, observed,
    arg_max(status, list_position(['pass', 'warn', 'fail'], status)) OVER () AS overall_status
FROM judged
"""

DASHBOARD_SNAPSHOT = f"""
SELECT TIMESTAMP '2026-03-03' AS generated_at,
    (SELECT coalesce(sum(gross_amount_cents), 0)::DOUBLE / 100 FROM {_LINES}) AS gross_revenue,
    (SELECT count(*) FROM {_LINES}) AS order_lines,
    (SELECT coalesce(sum(cents), 0)::DOUBLE / 100 FROM {PAYMENTS_AND_REFUNDS}) AS payment_amount,
    (SELECT count(*) FROM {PAYMENTS_AND_REFUNDS}) AS payment_count,
    (SELECT count(*) FROM {_CASES}) AS support_cases,
    (SELECT coalesce(sum(outstanding), 0)::DOUBLE / 100 FROM {ORDER_BALANCES}) AS open_amount,
    (SELECT min(overall_status) FROM ({QUALITY_REPORT})) AS overall_status
"""


def _select_offending_rows(finding: str, rows: str) -> str:
    check_name = {
        "negative": "serving_payment_amounts_valid",
        "null": "serving_required_dimensions_present",
        "unknown": "serving_enum_values_known",
    }[finding.partition("_")[0]]
    table = next(table for table in SERVING_TABLES if rows.startswith(table.name))
    return f"""
    SELECT '{check_name}' AS check_name, '{finding}' AS finding, '{table.name}' AS target_table,
        {table.key[-1]} AS row_id, {table.business_id} AS business_id,
        {table.row_day}::DATE AS row_day, {table.measure}::BIGINT AS measure, source_position
    FROM {rows}"""


QUALITY_OFFENDING_ROWS = f"""
{" UNION ALL ".join(_select_offending_rows(name, rows) for name, rows in _OFFENDERS.items())}
UNION ALL
SELECT 'non_negative_row_counts', 'negative_units', NULL, NULL, NULL, order_day, units_ordered, NULL
FROM ({REVENUE_BY_DAY}) WHERE units_ordered < 0
UNION ALL
SELECT 'order_payment_reconciliation', 'negative_open_amount', NULL, NULL, order_id,
    min(first_order_day), try_cast(min(outstanding) AS BIGINT), NULL
FROM {ORDER_BALANCES} WHERE outstanding < -1 GROUP BY order_id
"""

SETTLEMENT_EXCEPTIONS = f"""
WITH captured AS (SELECT * FROM {CURRENT_PAYMENTS} WHERE payment_status = 'captured'),
moves AS (
    SELECT check_name, subject_id, coalesce(sum(cents), 0) AS moved, max(event_ts) AS moved_at
    FROM (
        SELECT 'payment_over_order', order_id, amount_cents::HUGEINT, event_ts FROM captured
        UNION ALL
        SELECT 'payment_over_order', order_id, -(r.amount_cents::HUGEINT), r.event_ts
        FROM {CURRENT_REFUNDS} r JOIN captured USING (payment_id)
        UNION ALL
        SELECT 'refund_over_payment', payment_id, amount_cents, event_ts FROM {CURRENT_REFUNDS}
    ) AS facts (check_name, subject_id, cents, event_ts)
    WHERE subject_id IS NOT NULL GROUP BY ALL),
covers (check_name, subject_id, covered, covered_at) AS (
    SELECT 'payment_over_order', order_id, coalesce(sum(gross_amount_cents), 0), max(event_ts)
    FROM {CURRENT_LINES} GROUP BY order_id
    UNION ALL
    SELECT 'refund_over_payment', payment_id, coalesce(amount_cents, 0), event_ts FROM captured)
SELECT check_name, subject_id, try_cast(moved AS BIGINT) AS moved_cents,
    try_cast(coalesce(covered, 0) AS BIGINT) AS covered_cents,
    try_cast(moved - coalesce(covered, 0) AS BIGINT) AS excess_cents,
    covered IS NULL AS counterpart_missing, greatest(moved_at, covered_at) AS last_event_ts,
    if(last_event_ts >= TIMESTAMP '2026-02-28', 'pending', 'overdue') AS status
FROM moves LEFT JOIN covers USING (check_name, subject_id)
WHERE moved - coalesce(covered, 0) > 1
"""
