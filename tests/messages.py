"""Builders for small synthetic CDC logs."""

import json
from datetime import datetime, timedelta

from starstream.session import create_small_df
from starstream.settings import SUBSCRIBED_TOPICS
from starstream.sources.inputs import CHANGE_LOG

START = datetime(2026, 3, 1, 12)


def change_event(table, row, op="c", position=None, ts_ms=None):
    topic = next(topic for topic in SUBSCRIBED_TOPICS if topic.endswith(table))
    body = {"op": op, "ts_ms": ts_ms, "before" if op == "d" else "after": row}
    return {"topic": topic, "body": body, "source": {"table": table, "lsn": position}}


def customer_event(customer_id="C1", op="c", **fields):
    row = {
        "hospital_name": "North",
        "segment": "public",
        "city": "Aby",
        "country": "XA",
    }
    return change_event("customers", {"customer_id": customer_id, **row, **fields}, op)


def order_line_event(
    item_id="I1", order="O1", cents=10_000, op="c", position=None, ts_ms=None, **fields
):
    row = {
        "order_item_id": item_id,
        "order_id": order,
        "customer_id": "C1",
        "product_id": "P1",
        "channel": "portal",
        "order_status": "confirmed",
        "ordered_at": "2026-03-01T09:00:00Z",
        "quantity": 1,
        "unit_price_cents": cents,
    }
    return change_event("order_items", row | fields, op, position, ts_ms)


def payment_event(
    payment_id="PAY-1", order="O1", cents=10_000, position=None, **fields
):
    row = {
        "payment_id": payment_id,
        "invoice_id": "INV-1",
        "order_id": order,
        "customer_id": "C1",
        "payment_status": "captured",
        "payment_method": "card",
        "amount_cents": cents,
        "paid_at": "2026-03-01T10:00:00Z",
    }
    return change_event("payments", row | fields, position=position)


def ticket_event(ticket_id="TCK-1", **fields):
    row = {
        "customer_id": "C1",
        "priority": "high",
        "status": "open",
        "opened_at": "2026-03-01",
    }
    return change_event(
        "support_tickets", json.dumps({"ticket_id": ticket_id, **row, **fields})
    )


def movement_event(movement_id="M1", **fields):
    row = {
        "product_id": "P1",
        "warehouse_id": "W1",
        "movement_type": "receipt",
        "quantity": 5,
    }
    return change_event(
        "stock_movements", {"movement_id": movement_id, **row, **fields}
    )


def raw_message(value):
    return {"topic": SUBSCRIBED_TOPICS[0], "value": value}


def log_rows(*changes, gap=timedelta(minutes=2)):
    """Convert changes to log rows in arrival order. Offsets and default LSNs start at 0."""
    rows = []
    for offset, change in enumerate(changes):
        value = change.get("value")
        if "body" in change:
            source = change["source"] | {"lsn": change["source"]["lsn"] or offset}
            value = json.dumps(
                {"payload": change["body"] | {"source": source}}
            ).encode()
        metadata = {
            "msg_partition": 0,
            "msg_offset": offset,
            "arrived_at": START + offset * gap,
        }
        message = {
            "topic": change["topic"],
            "msg_key": b"k%d" % offset,
            "msg_value": value,
        }
        rows.append(message | metadata)
    return rows


def log_from_rows(spark, rows):
    return create_small_df(spark, rows, CHANGE_LOG.schema)


def log_from_changes(spark, *changes):
    return log_from_rows(spark, log_rows(*changes))


def column(df, name):
    """Collect the values of a column as a sorted list."""
    return sorted(row[name] for row in df.collect())
