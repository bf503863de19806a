"""DuckDB SQL equivalents of the report queries."""


def current_facts_sql(table: str, business_id: str, *key: str) -> str:
    """Build a subquery for a table's current facts, each with its version count in ``versions``."""
    tiebreakers = ", ".join(f"{column} DESC" for column in key)
    return f"""(
        SELECT * FROM (
            SELECT *, CASE WHEN {business_id} IS NULL THEN 1
                ELSE count(*) OVER (PARTITION BY {business_id}) END AS versions
            FROM {table}
            QUALIFY {business_id} IS NULL OR 1 = row_number() OVER (
                PARTITION BY {business_id} ORDER BY event_ts DESC NULLS LAST, {tiebreakers})
        ) WHERE op IS DISTINCT FROM 'd')"""


CURRENT_LINES = current_facts_sql(
    "fact_order_line_by_day", "order_item_id", "order_day", "fact_id"
)
CURRENT_PAYMENTS = current_facts_sql(
    "fact_payment_by_day", "payment_id", "payment_day", "fact_id"
)
CURRENT_REFUNDS = current_facts_sql(
    "fact_refund_by_day", "refund_id", "refund_day", "fact_id"
)
CURRENT_MOVEMENTS = current_facts_sql(
    "fact_inventory_movement_by_product",
    "movement_id",
    "product_id",
    "movement_ts",
    "fact_id",
)
CURRENT_CASES = current_facts_sql(
    "fact_support_case_by_customer", "ticket_id", "customer_id", "opened_day", "fact_id"
)

REVENUE_BY_DAY = """
SELECT order_day, count(*) AS order_lines, sum(quantity)::BIGINT AS units_ordered,
    sum(gross_amount_cents)::DOUBLE / 100 AS gross_revenue, max(event_ts) AS last_event_ts
FROM fact_order_line_by_day
GROUP BY order_day
ORDER BY order_day DESC
"""

PAYMENTS_AND_REFUNDS = """(
    SELECT payment_day, payment_status, amount_cents::HUGEINT AS cents, event_ts
    FROM fact_payment_by_day
    UNION ALL
    SELECT refund_day, 'refunded', -(amount_cents::HUGEINT), event_ts FROM fact_refund_by_day)"""

PAYMENT_HEALTH_BY_DAY = f"""
SELECT payment_day, payment_status, count(*) AS payment_count,
    sum(cents)::DOUBLE / 100 AS amount, max(event_ts) AS last_event_ts
FROM {PAYMENTS_AND_REFUNDS}
GROUP BY payment_day, payment_status
ORDER BY payment_day DESC, payment_status NULLS LAST
"""

SUPPORT_RISK_BY_CUSTOMER = """
SELECT customer_id, opened_day, priority, status, count(*) AS ticket_count
FROM fact_support_case_by_customer
GROUP BY customer_id, opened_day, priority, status
ORDER BY opened_day DESC, ticket_count DESC
"""

SUPPORT_RISK_BY_DAY = """
SELECT opened_day, priority, status, count(*) AS ticket_count, max(event_ts) AS last_event_ts
FROM fact_support_case_by_customer
GROUP BY opened_day, priority, status
ORDER BY opened_day DESC, ticket_count DESC
"""

_INBOUND = "movement_type IN ('receipt', 'adjustment_in')"
_OUTBOUND = "movement_type IN ('shipment', 'adjustment_out')"
_SIGNED = f"CASE WHEN {_INBOUND} THEN quantity WHEN {_OUTBOUND} THEN -(quantity::BIGINT) ELSE 0 END"

INVENTORY_BY_PRODUCT = f"""
SELECT product_id, sku, product_name, product_category,
    sum(CASE WHEN {_INBOUND} THEN quantity ELSE 0 END)::BIGINT AS inbound_units,
    sum(CASE WHEN {_OUTBOUND} THEN quantity ELSE 0 END)::BIGINT AS outbound_units,
    sum({_SIGNED})::BIGINT AS net_units
FROM fact_inventory_movement_by_product LEFT JOIN dim_product_by_id USING (product_id)
GROUP BY product_id, sku, product_name, product_category
ORDER BY net_units NULLS LAST, product_id
"""

ORDER_BALANCES = """(
    SELECT o.order_id, coalesce(o.customer_id, p.customer_id) AS customer_id,
        o.first_day AS first_order_day, p.first_day AS first_payment_day,
        ordered, captured, failed, ordered - coalesce(captured, 0) AS outstanding,
        greatest(o.newest, p.newest, TIMESTAMP '1970-01-01') AS last_event_ts
    FROM (
        SELECT order_id, customer_id, min(order_day) AS first_day, max(event_ts) AS newest,
            sum(gross_amount_cents) AS ordered
        FROM fact_order_line_by_day GROUP BY ALL) o
    LEFT JOIN (
        SELECT order_id, customer_id, min(payment_day) AS first_day, max(event_ts) AS newest,
            sum(if(payment_status = 'captured', amount_cents, 0)) AS captured,
            sum(if(payment_status = 'failed', amount_cents, 0)) AS failed
        FROM fact_payment_by_day GROUP BY ALL) p USING (order_id))"""

ORDER_TO_CASH = f"""
SELECT order_id, customer_id, first_order_day, first_payment_day,
    ordered::DOUBLE / 100 AS ordered_amount, captured::DOUBLE / 100 AS captured_amount,
    failed::DOUBLE / 100 AS failed_amount, outstanding::DOUBLE / 100 AS open_amount, last_event_ts
FROM {ORDER_BALANCES}
ORDER BY outstanding DESC NULLS LAST
"""

TOP_OPEN_ORDERS = f"""
SELECT (row_number() OVER (ORDER BY outstanding DESC NULLS LAST, first_order_day DESC,
        order_id NULLS LAST, customer_id NULLS LAST, ordered NULLS LAST))::INT AS list_rank,
    order_id, customer_id, first_order_day,
    ordered::DOUBLE / 100 AS ordered_amount, outstanding::DOUBLE / 100 AS open_amount
FROM {ORDER_BALANCES}
ORDER BY list_rank
LIMIT 20
"""

DASHBOARD_STATUS_LISTS = f"""
SELECT * FROM (
    SELECT 'payments' AS list_name,
        (row_number() OVER (ORDER BY payment_day DESC, payment_status NULLS LAST))::INT
            AS list_rank,
        payment_day AS report_day, payment_status AS status, NULL::VARCHAR AS priority,
        payment_count AS fact_count, amount
    FROM ({PAYMENT_HEALTH_BY_DAY})
    UNION ALL
    SELECT 'support',
        (row_number() OVER (ORDER BY opened_day DESC, ticket_count DESC,
            priority NULLS LAST, status NULLS LAST))::INT,
        opened_day, status, priority, ticket_count, NULL
    FROM ({SUPPORT_RISK_BY_DAY}))
WHERE list_rank <= 8
"""

REVENUE_BY_PERIOD = f"""
WITH facts AS (
    SELECT order_day, quantity, gross_amount_cents AS cents, false AS is_current
    FROM fact_order_line_by_day
    UNION ALL
    SELECT order_day, quantity, gross_amount_cents, true FROM {CURRENT_LINES})
SELECT grain, date_trunc(grain, order_day)::DATE AS period_start,
    coalesce(sum(cents) FILTER (NOT is_current), 0)::DOUBLE / 100 AS all_versions_revenue,
    count(*) FILTER (is_current) AS current_lines,
    coalesce(sum(quantity) FILTER (is_current), 0)::BIGINT AS current_units,
    coalesce(sum(cents) FILTER (is_current), 0)::DOUBLE / 100 AS current_revenue
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM facts)
GROUP BY 1, 2
"""

CURRENT_REVENUE_BY_SEGMENT = f"""
SELECT date_trunc('month', order_day)::DATE AS month_start, segment, product_category, channel,
    count(*) AS order_lines, count(DISTINCT order_id) AS order_count,
    coalesce(sum(gross_amount_cents), 0)::DOUBLE / 100 AS revenue
FROM {CURRENT_LINES} lines
LEFT JOIN dim_customer_by_id USING (customer_id)
LEFT JOIN dim_product_by_id USING (product_id)
GROUP BY 1, 2, 3, 4
"""

ORDER_TO_CASH_CYCLE_TIME = f"""
WITH captures AS (SELECT * FROM {CURRENT_PAYMENTS} WHERE payment_status = 'captured'),
    o AS (
        SELECT order_id, min(order_day) AS first_order_day, sum(gross_amount_cents) AS cents
        FROM {CURRENT_LINES} WHERE order_id IS NOT NULL GROUP BY 1),
    c AS (
        SELECT order_id, min(payment_day) AS first_captured_day, sum(amount_cents) AS cents
        FROM captures GROUP BY 1),
    r AS (
        SELECT order_id, sum(refunds.amount_cents) AS cents
        FROM captures JOIN {CURRENT_REFUNDS} refunds USING (payment_id) GROUP BY 1)
SELECT order_id, first_order_day, first_captured_day,
    (first_captured_day - first_order_day)::INT AS cycle_days,
    coalesce(o.cents, 0)::BIGINT AS ordered_cents, coalesce(c.cents, 0)::BIGINT AS captured_cents,
    coalesce(r.cents, 0)::BIGINT AS refunded_cents,
    ordered_cents - captured_cents + refunded_cents AS open_cents
FROM o LEFT JOIN c USING (order_id) LEFT JOIN r USING (order_id)
"""

SLA_BREACHES = f"""
SELECT ticket_id, customer_id, priority, status, sla_due_at, closed_at,
    (epoch_us(ended) - epoch_us(sla_due_at)) // 1000000 AS overdue_seconds,
    closed_at IS NULL AS still_open
FROM (SELECT *, coalesce(closed_at, TIMESTAMP '2026-03-03') AS ended FROM {CURRENT_CASES})
WHERE ticket_id IS NOT NULL AND ended > sla_due_at
"""

PRODUCTS_AT_RISK = f"""
WITH demand AS (
        SELECT product_id,
            sum(quantity) FILTER (order_day BETWEEN '2026-02-24' AND '2026-03-02') AS recent,
            sum(quantity) FILTER (order_day BETWEEN '2026-02-17' AND '2026-02-23') AS earlier
        FROM {CURRENT_LINES} WHERE product_id IS NOT NULL GROUP BY 1),
    stock AS (SELECT product_id, sum({_SIGNED}) AS units FROM {CURRENT_MOVEMENTS} GROUP BY 1)
SELECT product_id, product_name, recent::BIGINT AS recent_units,
    coalesce(earlier, 0)::BIGINT AS previous_units, coalesce(units, 0)::BIGINT AS stock_units
FROM demand LEFT JOIN stock USING (product_id) LEFT JOIN dim_product_by_id USING (product_id)
WHERE recent > 0 AND recent > coalesce(earlier, 0) AND recent > coalesce(units, 0)
"""

CUSTOMER_HEALTH_BY_DAY = f"""
WITH activity AS (
    SELECT customer_id, order_day AS health_day, 'line' AS kind, order_status AS status,
        gross_amount_cents AS cents
    FROM {CURRENT_LINES}
    UNION ALL
    SELECT customer_id, payment_day, 'payment', payment_status, amount_cents FROM {CURRENT_PAYMENTS}
    UNION ALL
    SELECT customer_id, opened_day, 'ticket', status, NULL FROM {CURRENT_CASES})
SELECT customer_id, health_day,
    coalesce(sum(cents) FILTER (kind = 'line'), 0)::BIGINT AS ordered_cents,
    count(*) FILTER (kind = 'line' AND status = 'backordered') AS backordered_lines,
    coalesce(sum(cents) FILTER (kind = 'payment' AND status = 'captured'), 0)::BIGINT
        AS captured_cents,
    count(*) FILTER (kind = 'payment' AND status = 'failed') AS failed_payments,
    count(*) FILTER (kind = 'ticket') AS tickets_opened,
    count(*) FILTER (kind = 'ticket' AND status IN ('open', 'waiting_customer'))
        AS unresolved_tickets
FROM activity
WHERE customer_id IS NOT NULL
GROUP BY 1, 2
"""
