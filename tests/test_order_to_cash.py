"""Test the summaries that avoid the many-to-many join against the full order-to-cash report."""

import random
from datetime import date

import pytest

from starstream.model import ORDER_LINES, PAYMENTS
from starstream.operators.rows import aggregate_by
from starstream.plans import order_to_cash as cash
from starstream.plans.reports import sort_report
from starstream.session import create_small_df

REPORT_COLUMNS = [
    "order_id",
    "customer_id",
    "first_order_day",
    "ordered_amount",
    "open_amount",
]


@pytest.fixture(scope="module")
def tables(spark):
    """Build order lines and payments with one hot key, and ties and nulls in the sort columns."""
    rng = random.Random(3)
    amounts = [None, None, -5, -2, -1, 0, 1, 2, 3, 4, 900]
    dfs = []
    for table, hot_key_count in ((ORDER_LINES, 40), (PAYMENTS, 150)):
        customers_per_order = {"hot": hot_key_count, None: 3} | {
            f"O{n}": rng.randrange(4) for n in range(60)
        }
        facts = [
            {
                "order_id": order_id,
                "customer_id": f"C{i}" if i else None,
                table.row_day: date(2026, 3, rng.randint(1, 2)),
                table.measure: rng.choice(amounts),
                "payment_status": rng.choice(["captured", "captured", "failed"]),
            }
            for order_id, customer_count in customers_per_order.items()
            for i in range(customer_count)
        ]
        dfs.append(create_small_df(spark, facts, table.schema))
    return dfs


def test_skewed_join_emits_each_pair_once(tables):
    assert cash.order_to_cash(*tables).filter("order_id = 'hot'").count() == 40 * 150


@pytest.mark.parametrize(
    "only", ["true", "gross_amount_cents IS NULL", "customer_id IS NULL"]
)
def test_top_open_orders_match_full_report(tables, only):
    lines_df = tables[0].filter(only)
    payments_df = tables[1]
    report_df = sort_report(
        cash.order_to_cash(lines_df, payments_df), "orderToCash"
    ).select(REPORT_COLUMNS)
    assert cash.top_open_orders(lines_df, payments_df).select(
        REPORT_COLUMNS
    ).collect() == report_df.take(20)


def test_totals_and_overpaid_orders_match_full_report(tables):
    report_df = cash.order_to_cash(*tables).filter("open_amount IS NOT NULL")
    totals_df = aggregate_by(
        report_df, "order_id", sum="sum(open_amount)", n="count_if(open_amount < -0.01)"
    )
    expected = {order_id: (total, n) for order_id, total, n in totals_df.collect()}
    actual = {
        order_id: (total, n)
        for order_id, total, n in cash.compute_order_totals(*tables).collect()
    }
    assert actual == dict.fromkeys(actual, (0, 0)) | expected

    overpaid_df = report_df.filter("open_amount < -0.01")
    expected_overpaid_df = aggregate_by(
        overpaid_df, "order_id", day="min(first_order_day)", c="100 * min(open_amount)"
    )
    assert set(cash.overpaid_orders(*tables).collect()) == set(
        expected_overpaid_df.collect()
    )
