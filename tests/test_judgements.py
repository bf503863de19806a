"""Test that the two heuristic queries detect anomalies injected into synthetic data."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta

from starstream.model import CUSTOMERS, ORDER_LINES, PAYMENTS, SUPPORT_CASES
from starstream.plans import dead_letter_trends, insights
from starstream.session import create_small_df

DAY = date(2026, 3, 1)


def test_baseline_detects_injected_incidents_with_few_false_positives(spark):
    rng, rows, incidents = random.Random(7), [], set()
    base_rates = {"clean": 0.002, "ordinary": 0.02, "noisy": 0.2}
    for topic, base_rate in base_rates.items():
        for day_offset in range(100):
            day, rate = DAY + timedelta(days=day_offset), base_rate
            if day_offset in (20, 21, 22, 60):
                incidents.add((topic, day))
                rate = base_rate * 1.5 + 0.03
            failure_count = sum(rng.random() < rate for _ in range(2000))
            counts = {"messages": 2000, "dead_letters": failure_count}
            rows.append({"topic": topic, "arrival_day": day, **counts})
    rows.append({"topic": "new", "arrival_day": DAY, "messages": 5, "dead_letters": 5})
    schema = "topic string, arrival_day date, messages bigint, dead_letters bigint"

    results = dead_letter_trends.compare_rate_to_baseline(
        create_small_df(spark, rows, schema)
    ).collect()
    alerts = {(row.topic, row.arrival_day) for row in results if row.is_alert}
    assert incidents <= alerts and len(alerts - incidents) <= 2
    for row in results:
        if row.history_days == 14:
            assert 0.5 < row.baseline_rate / base_rates[row.topic] < 1.6


def test_ranks_only_high_value_at_risk_customers(spark):
    tables = defaultdict(list)

    def add_customer(customer_id, cents, issue_count, deleted=False):
        tables[CUSTOMERS].append({"customer_id": customer_id, "deleted": deleted})
        for i in range(20):
            has_issue = i < issue_count
            key = f"{customer_id}-{i}"
            fact = dict.fromkeys(
                ("fact_id", "order_item_id", "payment_id", "ticket_id"), key
            )
            fact |= dict.fromkeys(("order_day", "payment_day", "opened_day"), DAY)
            fact |= {
                "customer_id": customer_id,
                "gross_amount_cents": cents,
                "payment_status": "failed" if has_issue else "captured",
                "status": "open" if has_issue else "resolved",
            }
            for table in (ORDER_LINES, PAYMENTS, SUPPORT_CASES):
                tables[table].append(fact)

    for i in range(30):
        add_customer(f"ordinary-{i}", 100 + i, issue_count=1)
    add_customer("large and healthy", 90_000, issue_count=1)
    add_customer("large and failing", 50_000, issue_count=15)
    add_customer("large and strained", 50_000, issue_count=6)
    add_customer("small and failing", 5, issue_count=20)
    add_customer("gone", 70_000, issue_count=15, deleted=True)

    ranked = insights.unhealthy_key_customers(
        lambda table: create_small_df(spark, tables[table], table.schema),
        datetime(2026, 3, 3),
    ).collect()
    assert [row.customer_id for row in ranked] == [
        "large and failing",
        "large and strained",
    ]
    assert ranked[0].reasons == ["failed_payments", "unresolved_tickets"]
