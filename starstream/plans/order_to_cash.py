"""Order-to-cash reconciliation of ordered amounts against payments.

Both sides are aggregated by order and customer but joined on the order alone, so a payment booked
under the wrong customer still appears as an additional row for its order. The full report therefore
has one row per buyer-payer pair of an order; the summaries avoid materializing all of those pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starstream.functions import money, times
from starstream.operators.rows import (
    extend,
    join_aggregate,
    project,
    aggregate_by,
    rank_top_n,
    union_all,
    with_preceding_aggregate,
)
from starstream.plans.reports import get_report_sort_order

OPEN_ORDERS_LIMIT = 20
PAYERS_PER_TASK = 64
# An order is overpaid when payments exceed its amount by more than this tolerance.
TOLERANCE_CENTS = 1


def _aggregate_buyers(lines: DataFrame) -> DataFrame:
    return aggregate_by(
        lines,
        "order_id",
        "customer_id",
        first_order_day="min(order_day)",
        ordered_cents=money.total("gross_amount_cents"),
        last_line_ts="max(event_ts)",
    )


def _aggregate_payers(payments: DataFrame) -> DataFrame:
    return aggregate_by(
        payments.filter("order_id IS NOT NULL").withColumnRenamed(
            "customer_id", "payer_id"
        ),
        "order_id",
        "payer_id",
        first_payment_day="min(payment_day)",
        captured_cents=money.total("IF(payment_status = 'captured', amount_cents, 0)"),
        failed_cents=money.total("IF(payment_status = 'failed', amount_cents, 0)"),
        last_payment_ts="max(event_ts)",
    )


def _join_buyers_to_payers(buyers: DataFrame, payers: DataFrame) -> DataFrame:
    """Build report rows by left-joining buyers to payers on ``order_id`` and ``part``."""
    return project(
        buyers.join(payers, ["order_id", "part"], "left"),
        "order_id",
        customer_id="coalesce(customer_id, payer_id)",
        first_order_day="first_order_day",
        first_payment_day="first_payment_day",
        ordered_amount=money.as_currency("ordered_cents"),
        captured_amount=money.as_currency("captured_cents"),
        failed_amount=money.as_currency("failed_cents"),
        open_amount=money.as_currency("ordered_cents - coalesce(captured_cents, 0)"),
        last_event_ts=f"greatest(last_line_ts, last_payment_ts, {times.EPOCH})",
    )


def order_to_cash(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Build the full report, salting the join key of orders with many payers to mitigate skew."""
    payers = _aggregate_payers(payments)
    salt_counts = aggregate_by(
        payers, "order_id", parts=f"ceil(count(*) / {PAYERS_PER_TASK})"
    )
    payers = extend(
        join_aggregate(payers, salt_counts.filter("parts > 1"), "order_id"),
        part="coalesce(pmod(xxhash64(payer_id), parts), 0)",
    )
    salts = payers.filter("parts > 1").select("order_id", "part").distinct()
    return _join_buyers_to_payers(
        join_aggregate(_aggregate_buyers(lines), salts, "order_id").fillna({"part": 0}),
        payers,
    )


def top_open_orders(
    lines: DataFrame, payments: DataFrame, limit: int = OPEN_ORDERS_LIMIT
) -> DataFrame:
    """Return the report rows with the largest outstanding amounts, with their rank.

    Only an order's largest buyers and smallest payers can qualify, so both sides are pruned before
    the join. A buyer with a null ID sorts by its payer's ID and is always retained; a buyer with a
    null amount is joined to the payers that sort first by ID.
    """

    def take_top_n_per_order(df: DataFrame, order_by: str, n: int) -> DataFrame:
        rank_sql = (
            f"row_number() OVER (PARTITION BY order_id, part ORDER BY {order_by})"
        )
        return extend(df, rank=rank_sql).filter(f"rank <= {n}").drop("rank")

    buyers = take_top_n_per_order(
        extend(_aggregate_buyers(lines), part="ordered_cents IS NOT NULL"),
        "customer_id IS NOT NULL, ordered_cents DESC, first_order_day DESC, customer_id",
        limit + 1,
    )
    payers = take_top_n_per_order(
        _aggregate_payers(payments).selectExpr(
            "*", "explode(array(true, false)) AS part"
        ),
        "IF(part, coalesce(captured_cents, 0), 0), payer_id NULLS LAST",
        limit,
    )
    return rank_top_n(
        _join_buyers_to_payers(buyers, payers),
        limit,
        get_report_sort_order("orderToCash"),
        "list_rank",
    )


def compute_order_totals(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute each order's total ``open_amount`` and ``overpaid_rows`` over its report rows.

    Buyers and payers are unioned and ordered by descending amount. Every payer that precedes a
    buyer has overpaid that buyer's amount, so a running count replaces the many-to-many join.
    """
    billed_buyers = _aggregate_buyers(lines).filter("ordered_cents IS NOT NULL")
    threshold_sql = f"-(ordered_cents + {TOLERANCE_CENTS})"
    level_dfs = [
        project(billed_buyers, "order_id", level=threshold_sql, buyers="1", payers="0"),
        project(
            _aggregate_payers(payments),
            "order_id",
            level="-coalesce(captured_cents, 0)",
            buyers="0",
            payers="1",
        ),
    ]
    level_counts = aggregate_by(
        union_all(level_dfs),
        "order_id",
        "level",
        buyers="sum(buyers)",
        payers="sum(payers)",
    )
    bucket_sql = "floor(16 * signum(level) * log1p(abs(level)))"
    running_counts = with_preceding_aggregate(
        level_counts, "above", F.sum, "payers", ["order_id"], ["level"], bucket_sql
    )
    ordered_cents_sql = f"sum((-level - {TOLERANCE_CENTS}) * buyers)"
    return aggregate_by(
        running_counts,
        "order_id",
        open_amount=money.as_currency(
            f"{ordered_cents_sql} * greatest(sum(payers), 1) + sum(level * payers) * sum(buyers)"
        ),
        overpaid_rows="""IF(sum(payers) > 0,
            sum(buyers * coalesce(above, 0)), sum(IF(level > 0, buyers, 0)))""",
    )


def overpaid_orders(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Return overpaid orders with the earliest day and lowest open amount of their overpaid rows."""
    max_paid = aggregate_by(
        _aggregate_payers(payments), "order_id", paid="max(coalesce(captured_cents, 0))"
    )
    balances = extend(
        join_aggregate(_aggregate_buyers(lines), max_paid, "order_id"),
        open_cents="ordered_cents - coalesce(paid, 0)",
    )
    return aggregate_by(
        balances.filter(f"open_cents < -{TOLERANCE_CENTS}"),
        "order_id",
        first_order_day="min(first_order_day)",
        lowest_open_cents="min(open_cents)",
    )
