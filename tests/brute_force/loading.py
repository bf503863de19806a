"""Row-by-row reference implementation of the star schema load and its derived queries."""

import math
from bisect import bisect
from collections import Counter, defaultdict, namedtuple
from datetime import datetime, timedelta
from functools import cache, partial
from hashlib import sha256

from tests.brute_force.reading import (
    CODES,
    blank,
    group_rows,
    to_utc,
    coerce_integer,
    parse_json_object,
    keep_last_by_key,
    text,
    parse_timestamp,
)

SUBSCRIBED = {
    f"cdc.prod.shop.{name}"
    for name in """postgres.public.customers postgres.public.order_items postgres.public.products
        postgres.public.stock_movements mysql.billing.payments mysql.billing.refunds
        oracle.ERP.PRODUCTS oracle.ERP.STOCK_MOVEMENTS mongo.engagement.support_tickets""".split()
}
LINES = "fact_order_line_by_day"
PAYMENTS = "fact_payment_by_day"
REFUNDS = "fact_refund_by_day"
MOVEMENTS = "fact_inventory_movement_by_product"
CASES = "fact_support_case_by_customer"
CUSTOMERS = "dim_customer_by_id"
PRODUCTS = "dim_product_by_id"
OVERPAID = "payment_amount_exceeds_order_total"

Target = namedtuple(
    "Target", "name key id texts examined prefix measure", defaults=("", "", "")
)
TARGETS = {
    "customers": Target(
        CUSTOMERS,
        "customer_id",
        "customer_id",
        "customer_id hospital_name segment city country",
    ),
    "products": Target(
        PRODUCTS,
        "product_id",
        "product_id",
        "product_id sku product_name product_category supplier_id",
    ),
    "order_items": Target(
        LINES,
        "order_day fact_id",
        "order_item_id",
        "order_id order_item_id customer_id product_id channel order_status",
        "quantity unit_price_cents ordered_at order_item_id order_id product_id",
        "order_line",
        "gross_amount_cents",
    ),
    "payments": Target(
        PAYMENTS,
        "payment_day fact_id",
        "payment_id",
        "payment_id invoice_id order_id customer_id payment_status payment_method",
        "paid_at payment_id invoice_id amount_cents",
        "payment",
        "amount_cents",
    ),
    "refunds": Target(
        REFUNDS,
        "refund_day fact_id",
        "refund_id",
        "refund_id payment_id refund_reason",
        "refunded_at refund_id payment_id amount_cents",
        "refund",
        "amount_cents",
    ),
    "stock_movements": Target(
        MOVEMENTS,
        "product_id movement_ts fact_id",
        "movement_id",
        "product_id movement_id warehouse_id movement_type",
        "movement_ts movement_id product_id warehouse_id quantity",
        "inventory",
        "quantity",
    ),
    "support_tickets": Target(
        CASES,
        "opened_day customer_id fact_id",
        "ticket_id",
        "customer_id ticket_id priority status",
        "opened_at ticket_id customer_id sla_due_at closed_at",
        "support",
    ),
}
SUPPLIERS = Target(
    "suppliers", "supplier_id", "supplier_id", "supplier_id supplier_name country"
)
BY_NAME = {target.name: target for target in TARGETS.values()}


def _map_event(event, target):
    """Map an event to its serving row. Return the row and any mapping errors, in field order."""
    image, errors = event["image"], []
    row = {name: text(image.get(name)) for name in target.texts.split()}
    for name in (target.examined or target.id).split():
        if name.endswith(("_at", "_ts")):
            use_fallback = name in ("paid_at", "refunded_at") and image.get(name) in (
                None,
                "",
            )
            source_field = "updated_at" if use_fallback else name
            timestamp = parse_timestamp(image.get(source_field))
            if timestamp is None and image.get(source_field) is not None:
                errors.append((source_field, "bad_time"))
            if name in ("sla_due_at", "closed_at"):
                row[name] = to_utc(timestamp)
            elif name == "movement_ts":
                row[name] = to_utc(timestamp) or event["event_ts"]
            else:
                row[target.key.split()[0]] = (timestamp or event["event_ts"]).date()
        elif name not in image:
            errors.append((name, "missing_field"))
        elif name not in row:
            row[name] = coerce_integer(image[name])
            if row[name] is None:
                errors.append((name, "bad_integer"))
    if target.name == LINES and not errors:
        row["gross_amount_cents"] = row["quantity"] * row["unit_price_cents"]
    fact_key = ":".join([target.prefix, row[target.id] or "", event["source_position"]])
    row |= {name: event[name] for name in ("source_position", "event_ts", "op")}
    row |= {"source_topic": event["topic"], "deleted": event["op"] == "d"}
    return row | {"fact_id": sha256(fact_key.encode()).hexdigest()}, errors


def _find_validation_issues(row, target, cap):
    required = (
        [target.id] if row["deleted"] and not target.prefix else target.texts.split()
    )
    yield from (
        (name, "required_field_missing") for name in required if blank(row[name])
    )
    for name in ("quantity", "unit_price_cents", "gross_amount_cents", "amount_cents"):
        limit, min_value = (2**31, 1) if name == "quantity" else (2**63, 0)
        if name in row and not -limit <= row[name] < limit:
            yield name, "invalid_integer"
        elif name in row and row[name] < min_value:
            yield name, "non_positive_number" if min_value else "negative_number"
    for name, allowed in CODES.items():
        if not blank(row.get(name)) and row[name] not in allowed:
            yield name, "unknown_enum_value"
    if target.name == PAYMENTS and row["amount_cents"] > cap:
        yield "amount_cents", "payment_amount_exceeds_configured_max"


def _check_message(message, targets, cap=10_000_000):
    result = message | {"target_table": None, "issues": [], "row": {}}
    if message["kind"] in ("tombstone", "undecodable"):
        return result | {"stage": "decode"}
    if message.get("image") is None or message["source_table"] not in targets:
        return result | {"stage": "routing"}
    target = targets[message["source_table"]]
    row, errors = _map_event(message, target)
    result |= {"target_table": target.name, "row": row}
    if errors:
        return result | {
            "stage": "mapping",
            "field_name": errors[0][0],
            "error_code": errors[0][1],
        }
    issues = list(_find_validation_issues(row, target, cap))
    return result | {"stage": "validation" if issues else "write", "issues": issues}


def simulate_load(messages, targets=TARGETS):
    """Return each message with its outcome, recomputing order totals from items at every step."""
    results = []
    item_order = {}
    orders = defaultdict(dict)
    customers = set()
    for message in (_check_message(message, targets) for message in messages):
        row = message["row"]
        write_table = message["target_table"] if message["stage"] == "write" else None
        if write_table == LINES or write_table == CUSTOMERS and not row["deleted"]:
            customers.add(row["customer_id"])
        if write_table == LINES:
            item, order = row["order_item_id"], row["order_id"]
            before = {
                o: sum(orders[o].values()) for o in (order, item_order.get(item, order))
            }
            orders[item_order.get(item, order)].pop(item, None)
            item_order[item], orders[order][item] = order, row["gross_amount_cents"]
            message["totals"] = {
                o: (old, sum(orders[o].values())) for o, old in before.items()
            }
        if write_table == PAYMENTS:
            order_known = row["order_id"] in orders
            total = sum(orders[row["order_id"]].values()) if order_known else None
            check_overpayment = order_known and row["payment_status"] == "captured"
            message["excess"] = row["amount_cents"] - total if check_overpayment else 0
            message["order_total_cents"] = total
            message["customer_known"] = row["customer_id"] in customers
            if message["excess"] > 0:
                message |= {
                    "stage": "guardrail",
                    "issues": [("amount_cents", OVERPAID)],
                }
        outcomes = {"write": "written", "routing": "ignored"}
        results.append(
            message | {"outcome": outcomes.get(message["stage"], "dead_letter")}
        )
    return results


def _subscribed_messages(folder):
    return [message for message in folder.messages if message["topic"] in SUBSCRIBED]


@cache
def message_outcomes(folder):
    return simulate_load(_subscribed_messages(folder))


def _upsert_rows(judged, table, stored=()):
    rows = [
        m["row"] for m in judged if m["stage"] == "write" and m["target_table"] == table
    ]
    return keep_last_by_key(
        [*stored, *rows], *BY_NAME.get(table, SUPPLIERS).key.split()
    )


def _load_table(folder, table):
    return _upsert_rows(message_outcomes(folder), table, folder.rows(table))


def _valid_payments(folder):
    return [m | m["row"] for m in message_outcomes(folder) if "excess" in m]


def _filter_dead_letters(judged):
    return [message for message in judged if message["outcome"] == "dead_letter"]


def _total(rows, name):
    return sum(row.get(name) or 0 for row in rows)


def mapping_errors(folder):
    return [
        message for message in message_outcomes(folder) if message["stage"] == "mapping"
    ]


def validation_issues(folder):
    return [
        message | {"issue_no": issue_no, "field_name": name, "error_code": code}
        for message in message_outcomes(folder)
        if message["stage"] == "validation"
        for issue_no, (name, code) in enumerate(message["issues"], 1)
    ]


def upsert_customers(folder):
    return _load_table(folder, CUSTOMERS)


def upsert_products(folder):
    return _load_table(folder, PRODUCTS)


def supplier_dimension(folder):
    messages = [
        m for m in folder.messages if m["topic"] == "cdc.prod.shop.oracle.ERP.SUPPLIERS"
    ]
    return _upsert_rows(simulate_load(messages, {"suppliers": SUPPLIERS}), "suppliers")


def order_line_facts(folder):
    return _upsert_rows(message_outcomes(folder), LINES)


def payment_facts(folder):
    return _upsert_rows(message_outcomes(folder), PAYMENTS)


def refund_facts(folder):
    return _upsert_rows(message_outcomes(folder), REFUNDS)


def inventory_movement_facts(folder):
    return _upsert_rows(message_outcomes(folder), MOVEMENTS)


def support_case_facts(folder):
    return _upsert_rows(message_outcomes(folder), CASES)


def order_running_totals(folder):
    return [
        message
        | message["row"]
        | {"order_id": order, "delta_cents": new - old, "total_cents": new}
        for message in message_outcomes(folder)
        for order, (old, new) in message.get("totals", {}).items()
    ]


def overpay_rejects(folder):
    return [payment for payment in _valid_payments(folder) if payment["excess"] > 0]


def strict_reference_rejects(folder):
    return [
        payment | {"error_code": code}
        for payment in _valid_payments(folder)
        for code, violated in (
            ("unknown_order_reference", payment["order_total_cents"] is None),
            ("unknown_customer_reference", not payment["customer_known"]),
            (OVERPAID, payment["excess"] > 100),
        )
        if violated
    ]


def stream_payment_guardrails(folder):
    for payment in _valid_payments(folder):
        references_exist = (
            payment["customer_known"] and payment["order_total_cents"] is not None
        )
        passes = payment["excess"] <= 0
        yield payment | {
            "passes_deferred": passes,
            "passes_strict": passes and references_exist,
        }


def deferred_payment_recheck(folder):
    final_totals = {
        row["order_id"]: row["total_cents"] for row in order_running_totals(folder)
    }
    for payment in _valid_payments(folder):
        if (
            payment["payment_status"] == "captured"
            and payment["order_total_cents"] is None
        ):
            total = final_totals.get(payment["order_id"])
            verdict = "order_missing"
            if total is not None:
                verdict = "overpaid" if payment["amount_cents"] > total else "ok"
            yield payment | {"final_total_cents": total, "verdict": verdict}


def _with_payloads(message, format_payload):
    payload_fields = (
        name for name in ("msg_key", "msg_value") if message[name] is not None
    )
    return message | {name: format_payload(message[name]) for name in payload_fields}


def dead_letters_redacted(folder):
    for message in _filter_dead_letters(message_outcomes(folder)):
        name, code = [*message["issues"], (None, None)][0]
        table = message["target_table"] if code else None
        yield _with_payloads(message, lambda raw: "[redacted]") | {
            "issues": [f"{code} {table}.{name}" for name, code in message["issues"]],
            "error_code": code,
            "target_table": table,
            "field_name": name,
        }


def dead_letters_with_payloads(folder):
    dead_letters = _filter_dead_letters(message_outcomes(folder))
    return [
        _with_payloads(m, lambda raw: raw.decode(errors="replace"))
        for m in dead_letters
    ]


def transformer_counters(folder):
    outcomes = message_outcomes(folder)
    dead_letters = _filter_dead_letters(outcomes)
    totals = Counter(
        ("dlq_records_total", message["topic"]) for message in dead_letters
    )
    totals.update(
        (
            "validation_rejects_total",
            f"{message['topic']}|{message['target_table']}|{code}",
        )
        for message in dead_letters
        for _, code in message["issues"]
    )
    totals["messages_processed_total", "dlq"] = len(dead_letters)
    totals["messages_processed_total", "success"] = len(outcomes) - len(dead_letters)
    totals["rows_written_total", ""] = sum(
        message["stage"] == "write" for message in outcomes
    )
    return [
        {"metric_name": m, "label_text": label, "total": n}
        for (m, label), n in totals.items()
    ]


def dead_letters_by_day(folder):
    queue_sizes = Counter()
    for daily_messages in group_rows(message_outcomes(folder), "topic", "arrival_day"):
        topic = daily_messages[0]["topic"]
        dlq_count = len(_filter_dead_letters(daily_messages))
        queue_sizes[topic] += dlq_count
        yield daily_messages[0] | {
            "messages": len(daily_messages),
            "dead_letters": dlq_count,
            "tombstones": sum(
                message["kind"] == "tombstone" for message in daily_messages
            ),
            "queue_before": queue_sizes[topic] - dlq_count,
            "queue_after": queue_sizes[topic],
        }


def _summarize_rows(get_table_rows):
    for target in TARGETS.values():
        for row in get_table_rows(target.name):
            days = [value for name, value in row.items() if name.endswith("_day")]
            days += [row["movement_ts"].date()] if target.name == MOVEMENTS else [None]
            yield row | {
                "target_table": target.name,
                "row_id": row["fact_id" if target.prefix else target.id],
                "business_id": row[target.id],
                "row_day": days[0],
                "measure": row.get(target.measure),
                "is_delete": row.get("op") == "d" or bool(row.get("deleted")),
            }


def star_load_batch(folder):
    return _summarize_rows(partial(_load_table, folder))


star_load_stream = star_load_batch


def rebuild_from_archive(folder):
    rows = _summarize_rows(partial(_upsert_rows, message_outcomes(folder)))
    return [row | {"comparison": "same"} for row in rows]


def dead_letter_redrive(folder):
    final_totals = {
        row["order_id"]: row["total_cents"] for row in order_running_totals(folder)
    }
    for dead_letter in _filter_dead_letters(message_outcomes(folder)):
        retried = _check_message(dead_letter, TARGETS, cap=25_000_000)
        row = retried["row"]
        is_captured = (
            retried["stage"] == "write" and row["payment_status"] == "captured"
        )
        if (
            is_captured
            and row["amount_cents"] > final_totals.get(row["order_id"], math.inf) + 500
        ):
            retried |= {"stage": "guardrail", "issues": [("amount_cents", OVERPAID)]}
        fact = row if retried["stage"] == "write" else {}
        yield retried | {
            "first_stage": dead_letter["stage"],
            "outcome": "written" if fact else "dead_letter",
            "error_code": next((code for _, code in retried["issues"]), None),
            **{
                name: fact.get(name)
                for name in ("payment_day", "fact_id", "amount_cents")
            },
        }


def _incremented_series(message):
    is_dead_letter = message["outcome"] == "dead_letter"
    topic = {"source_topic": message["topic"]}
    yield "messages_processed_total", {"result": "dlq" if is_dead_letter else "success"}
    if message["outcome"] == "written":
        yield "rows_written_total", {}
    if is_dead_letter:
        yield from [("dlq_records_total", topic), ("quality_dlq_records_total", {})]
    for _, code in message["issues"]:
        labels = {"error_code": code, **topic, "target_table": message["target_table"]}
        yield from [
            ("validation_rejects_total", labels),
            ("quality_quarantine_records_total", {}),
        ]


def load_metric_samples(folder):
    tick = timedelta(seconds=15)
    increment_times = defaultdict(list)
    for message in message_outcomes(folder):
        ts = message["arrived_at"] + (datetime.min - message["arrived_at"]) % tick
        for metric, labels in _incremented_series(message):
            increment_times[metric, text(labels)].append(ts)
    for (metric, labels), timestamps in increment_times.items():
        series = {
            "deployment": "star-load",
            "metric_name": metric,
            "label_json": labels,
        }
        for ts in {*timestamps, *(t - tick for t in timestamps)}:
            yield series | {
                "scraped_at": ts,
                "sample_value": float(bisect(timestamps, ts)),
            }


def bounded_run_resume(folder):
    return [
        m | {"run_no": 1 + (n >= 500)} for n, m in enumerate(message_outcomes(folder))
    ]


def stream_revenue_by_day(folder):
    for daily_lines in group_rows(order_line_facts(folder), "order_day"):
        yield {
            "order_day": daily_lines[0]["order_day"],
            "order_lines": len(daily_lines),
            "units_ordered": _total(daily_lines, "quantity"),
            "gross_revenue": _total(daily_lines, "gross_amount_cents") / 100,
            "last_event_ts": max(row["event_ts"] for row in daily_lines),
        }


def _sum_captured_cents(payments):
    return _total(
        (row for row in payments if row["payment_status"] == "captured"), "amount_cents"
    )


def rebuild_and_verify(folder):
    outcomes = message_outcomes(folder)
    tables = {table: _upsert_rows(outcomes, table) for table in BY_NAME}
    captured_by_order = defaultdict(list)
    for group in group_rows(tables[PAYMENTS], "order_id", "customer_id"):
        captured_by_order[group[0]["order_id"]].append(_sum_captured_cents(group))
    outstanding_cents = sum(
        _total(group, "gross_amount_cents") - captured
        for group in group_rows(tables[LINES], "order_id", "customer_id")
        for captured in captured_by_order[group[0]["order_id"]] or [0]
    )
    net_cents = _total(tables[PAYMENTS], "amount_cents") - _total(
        tables[REFUNDS], "amount_cents"
    )
    names = "customers products order_lines payments refunds inventory_movements support_cases"
    yield dict(zip(names.split(), map(len, tables.values()))) | {
        "dead_letters": len(_filter_dead_letters(outcomes)),
        "gross_revenue": _total(tables[LINES], "gross_amount_cents") / 100,
        "payment_amount": net_cents / 100,
        "open_amount": outstanding_cents / 100,
        "tables_filled": all(
            tables[table] for table in (LINES, PAYMENTS, MOVEMENTS, CASES)
        ),
    }


def anomaly_acceptance(folder):
    outcomes = message_outcomes(folder)
    for table, prefix in ((PAYMENTS, "PAY-ANOM-"), (CASES, "TCK-ANOM-")):
        id_column = BY_NAME[table].id
        fact_counts = Counter(row[id_column] for row in _upsert_rows(outcomes, table))
        for group in group_rows(
            (m | m["row"] for m in outcomes if m["target_table"] == table), id_column
        ):
            probe_id = group[0][id_column] or ""
            if probe_id.startswith(prefix):
                expected = int(probe_id.startswith("PAY-ANOM-NULLPAID-"))
                yield {
                    "probe_id": probe_id,
                    "target_table": table,
                    "expected_facts": expected,
                    "facts": fact_counts[probe_id],
                    "dead_letters": len(_filter_dead_letters(group)),
                    "passed": fact_counts[probe_id] == expected,
                }


def _replay_payments(folder, stored):
    messages = [
        m
        for m in folder.messages
        if m["topic"] == "cdc.prod.shop.mysql.billing.payments"
    ]
    return _upsert_rows(
        simulate_load(messages, {"payments": TARGETS["payments"]}), PAYMENTS, stored
    )


def replay_topic(folder):
    return _replay_payments(folder, folder.rows(PAYMENTS))


def replay_time_range(folder):
    start = datetime(2026, 3, 1)
    end = datetime(2026, 3, 3)
    outcomes = simulate_load(
        m for m in _subscribed_messages(folder) if start <= m["arrived_at"] < end
    )
    for table, target in BY_NAME.items():
        before = folder.rows(table)
        after = _upsert_rows(outcomes, table, before)
        existing_keys, replayed_keys = (
            {tuple(row[name] for name in target.key.split()) for row in rows}
            for rows in (before, _upsert_rows(outcomes, table))
        )
        yield {
            "target_table": table,
            "rows_before": len(before),
            "inserted_rows": len(replayed_keys - existing_keys),
            "replaced_rows": len(replayed_keys & existing_keys),
            "rows_after": len(after),
            "measure_before": _total(before, target.measure),
            "measure_after": _total(after, target.measure),
        }


def resnapshot_order_items(folder):
    events = [
        {
            "kind": "event",
            "topic": "cdc.prod.shop.postgres.public.order_items",
            "source_table": "order_items",
            "op": "r",
            "image": parse_json_object(row["row_json"]),
            "source_position": f"lsn:{row['log_position']}",
            "event_ts": datetime.fromisoformat(
                row["exported_at"].isoformat("T", "milliseconds")
            ),
        }
        for row in sorted(
            folder.rows("source_rows"), key=lambda row: row["exported_at"]
        )
        if row["data_collection"] == "public.order_items"
    ]
    return _upsert_rows(simulate_load(events), LINES, folder.rows(LINES))


def purge_replay_recheck(folder):
    stages = {"before": folder.rows(PAYMENTS)}
    stages["purged"] = [
        row
        for row in stages["before"]
        if not (row["payment_id"] or "").startswith("PAY-ANOM-")
        and row["source_position"] != "file:binlog.000007|pos:4821"
    ]
    stages["replayed"] = _replay_payments(folder, stages["purged"])
    *id_columns, status, method = TARGETS["payments"].texts.split()
    for stage, rows in stages.items():
        violation_counts = {
            "negative_payment_facts": sum(
                (row["amount_cents"] or 0) < 0 for row in rows
            ),
            "null_payment_dimensions": sum(
                None in map(row.get, id_columns) for row in rows
            ),
            "unknown_payment_enums": sum(
                row[status] not in CODES[status] or row[method] not in CODES[method]
                for row in rows
            ),
        }
        yield violation_counts | {
            "stage": stage,
            "payment_facts": len(rows),
            "captured_cents": _sum_captured_cents(rows),
            "clean": not any(violation_counts.values()),
        }


def log_serving_reconciliation(folder):
    lineage = ("source_topic", "source_position", "event_ts")
    for table in (LINES, PAYMENTS, REFUNDS, MOVEMENTS, CASES):
        key = BY_NAME[table].key.split()
        stored = {tuple(map(row.get, key)): row for row in folder.rows(table)}
        expected = [
            row
            | {
                "event_day": row["event_ts"].date(),
                "old": stored.get(tuple(map(row.get, key))),
            }
            for row in _upsert_rows(message_outcomes(folder), table)
        ]
        for daily_rows in group_rows(expected, "source_topic", "event_day"):
            matched_rows = [row for row in daily_rows if row["old"]]
            yield daily_rows[0] | {
                "target_table": table,
                "expected_facts": len(daily_rows),
                "stored_facts": len(matched_rows),
                "missing_facts": len(daily_rows) - len(matched_rows),
                "wrong_facts": sum(
                    any(
                        row[name] != old
                        for name, old in row["old"].items()
                        if name not in lineage
                    )
                    for row in matched_rows
                ),
            }
