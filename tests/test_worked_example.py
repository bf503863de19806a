"""Tests of report queries against hand-calculated results for a small dataset."""

from collections import Counter
from datetime import date, datetime

import pytest

from starstream import model
from starstream.queries.catalog import all_queries
from tests.awkward_data import write_empty_folder, write_table

SATURDAY = date(2026, 2, 28)
MONDAY = date(2026, 3, 2)
HOURLY_TIMESTAMPS = [datetime(2026, 3, 2, hour) for hour in range(24)]


def lineage(hour, op_or_deleted="c", position="lsn:1"):
    return "topic", position, HOURLY_TIMESTAMPS[hour], op_or_deleted


# Item I1's quantity was updated from 1 to 3, I2 was deleted, and order O1 is overpaid.
SERVING_ROWS = {
    model.CUSTOMERS: [("C1", "North", "public", "Aby", "XA", *lineage(0, False))],
    model.PRODUCTS: [("P1", "S1", "Gauze", "wound", "V1", *lineage(0, True))],
    model.ORDER_LINES: [
        (
            SATURDAY,
            "a",
            "O1",
            "I1",
            "C1",
            "P1",
            "edi",
            1,
            1000,
            1000,
            "confirmed",
            *lineage(1),
        ),
        (
            MONDAY,
            "b",
            "O1",
            "I1",
            "C1",
            "P1",
            "edi",
            3,
            1000,
            3000,
            "backordered",
            *lineage(2),
        ),
        (
            MONDAY,
            "c",
            "O2",
            "I2",
            "C2",
            "P2",
            "edi",
            2,
            250,
            500,
            "confirmed",
            *lineage(3, "d"),
        ),
    ],
    model.PAYMENTS: [
        (MONDAY, "d", "PAY-1", "V1", "O1", "C1", "captured", "card", 4500, *lineage(4)),
        (
            MONDAY,
            "e",
            "PAY-ANOM-1",
            "V1",
            "O1",
            "C2",
            "failed",
            "card",
            700,
            *lineage(5),
        ),
    ],
    model.REFUNDS: [
        (
            MONDAY,
            "f",
            "R1",
            "PAY-1",
            "returned_goods",
            200,
            *lineage(6, position="unknown"),
        )
    ],
    model.MOVEMENTS: [
        ("P1", HOURLY_TIMESTAMPS[1], "g", "M1", "W1", "receipt", 5, *lineage(1)),
        ("P1", HOURLY_TIMESTAMPS[2], "h", "M2", "W1", "shipment", 4, *lineage(2)),
        ("P2", HOURLY_TIMESTAMPS[3], "i", "M3", "W1", "mislaid", 9, *lineage(3)),
    ],
    model.SUPPORT_CASES: [
        (
            "C1",
            SATURDAY,
            "j",
            "TCK-1",
            "high",
            "open",
            HOURLY_TIMESTAMPS[22],
            None,
            *lineage(1),
        ),
        (
            "C1",
            SATURDAY,
            "k",
            "TCK-2",
            "high",
            "open",
            HOURLY_TIMESTAMPS[5],
            HOURLY_TIMESTAMPS[5],
            *lineage(2),
        ),
    ],
}
EXPECTED = {
    "revenue_by_day": [
        (MONDAY, 2, 5, 35, HOURLY_TIMESTAMPS[3]),
        (SATURDAY, 1, 1, 10, HOURLY_TIMESTAMPS[1]),
    ],
    "payment_health_by_day": [
        (MONDAY, "captured", 1, 45, HOURLY_TIMESTAMPS[4]),
        (MONDAY, "failed", 1, 7, HOURLY_TIMESTAMPS[5]),
        (MONDAY, "refunded", 1, -2, HOURLY_TIMESTAMPS[6]),
    ],
    "support_risk_by_customer": [("C1", SATURDAY, "high", "open", 2)],
    "support_risk_by_day": [(SATURDAY, "high", "open", 2, HOURLY_TIMESTAMPS[2])],
    "dashboard_status_lists": [
        ("payments", 1, MONDAY, "captured", None, 1, 45),
        ("payments", 2, MONDAY, "failed", None, 1, 7),
        ("payments", 3, MONDAY, "refunded", None, 1, -2),
        ("support", 1, SATURDAY, "open", "high", 2, None),
    ],
    "inventory_by_product": [
        ("P2", None, None, None, 0, 0, 0),
        ("P1", "S1", "Gauze", "wound", 5, 4, 1),
    ],
    "order_to_cash": [
        ("O1", "C1", SATURDAY, MONDAY, 40, 0, 7, 40, HOURLY_TIMESTAMPS[5]),
        ("O2", "C2", MONDAY, None, 5, None, None, 5, HOURLY_TIMESTAMPS[3]),
        ("O1", "C1", SATURDAY, MONDAY, 40, 45, 0, -5, HOURLY_TIMESTAMPS[4]),
    ],
    "top_open_orders": [
        (1, "O1", "C1", SATURDAY, 40, 40),
        (2, "O2", "C2", MONDAY, 5, 5),
        (3, "O1", "C1", SATURDAY, 40, -5),
    ],
    "revenue_by_period": [
        ("day", SATURDAY, 10, 0, 0, 0),
        ("week", date(2026, 2, 23), 10, 0, 0, 0),
        ("month", date(2026, 2, 1), 10, 0, 0, 0),
        ("day", MONDAY, 35, 1, 3, 30),
        ("week", MONDAY, 35, 1, 3, 30),
        ("month", date(2026, 3, 1), 35, 1, 3, 30),
    ],
    "current_revenue_by_segment": [
        (date(2026, 3, 1), "public", "wound", "edi", 1, 1, 30)
    ],
    "order_to_cash_cycle_time": [("O1", MONDAY, MONDAY, 0, 3000, 4500, 200, -1300)],
    "sla_breaches": [
        ("TCK-1", "C1", "high", "open", HOURLY_TIMESTAMPS[22], None, 7200, True)
    ],
    "products_at_risk": [("P1", "Gauze", 3, 0, 1)],
    "customer_health_by_day": [
        ("C1", SATURDAY, 0, 0, 0, 0, 2, 2),
        ("C1", MONDAY, 3000, 1, 4500, 0, 0, 0),
        ("C2", MONDAY, 0, 0, 0, 1, 0, 0),
    ],
    "order_payment_reconciliation": [(45, 45, 2, 43, 1, 1, "fail")],
    "settlement_exceptions": [
        (
            "payment_over_order",
            "O1",
            4300,
            3000,
            1300,
            False,
            HOURLY_TIMESTAMPS[6],
            "pending",
        )
    ],
    "quality_findings": [(*[0] * 12, 1)],
    "dashboard_snapshot": [(datetime(2026, 3, 3), 45, 3, 50, 3, 2, 40, "fail")],
    "purge_facts_by_position": [
        ("fact_refund_by_day", "f", MONDAY, "R1", 200, "unknown")
    ],
}


@pytest.fixture(scope="module")
def store(tmp_path_factory):
    path = str(tmp_path_factory.mktemp("worked_example"))
    write_empty_folder(path)
    for table, rows in SERVING_ROWS.items():
        write_table(
            path, table, (dict(zip(table.columns, row, strict=True)) for row in rows)
        )
    return path


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_hand_calculated_result(spark, store, query):
    rows = all_queries()[query](spark, store).collect()
    assert Counter(map(tuple, rows)) == Counter(EXPECTED[query])
