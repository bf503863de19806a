"""Reference implementations of the queries on the raw change log, source contracts and source exports."""

import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import pairwise

from tests.brute_force.reading import (
    CODES,
    EPOCH,
    arrival_sort_key,
    as_dict,
    blank,
    from_millis,
    group_rows,
    coerce_integer,
    json_integer,
    parse_json_object,
    keep_last_by_key,
    text,
    parse_timestamp,
)

PRODUCT_TOPICS = {
    f"legacy.public.his_{name}" for name in "drugs devices medicals sundries".split()
}
DECLARED_FIELDS = {
    table: fields
    for table, *fields in map(
        str.split,
        """customers customer_id hospital_name segment city country;
        products product_id sku product_name product_category supplier_id;
        suppliers supplier_id supplier_name country;
        orders order_id customer_id order_status channel ordered_at;
        order_items order_item_id order_id customer_id product_id channel order_status ordered_at
            quantity unit_price_cents;
        invoices invoice_id order_id customer_id invoice_status amount_cents issued_at;
        payments payment_id invoice_id order_id customer_id payment_status payment_method
            amount_cents paid_at;
        refunds refund_id payment_id refund_reason amount_cents refunded_at;
        stock_movements movement_id product_id warehouse_id movement_type quantity movement_ts;
        customer_events event_id;
        support_tickets ticket_id customer_id priority status opened_at sla_due_at closed_at
        """.split(";"),
    )
}


def decode_envelopes(folder):
    null_columns = "source_database source_schema source_table op event_ts source_position image_fields"
    for message in folder.messages:
        if message["kind"] != "event":
            yield message | dict.fromkeys(null_columns.split())
            continue
        source = message["source"]
        image = message["image"]
        yield message | {
            "source_database": text(source.get("db")) or text(source.get("database")),
            "source_schema": text(source.get("schema")),
            "image_fields": None if image is None else sorted(image),
        }


def _messages_for_contract(messages, contract):
    prefixes = [prefix for prefix in contract["topic_prefixes"] if prefix is not None]
    topics = {f"{prefix}.{contract['data_collection']}" for prefix in prefixes}
    return [
        m | {"source_id": contract["source_id"]}
        for m in messages
        if m["topic"] in topics
    ]


def _required_fields(contract):
    return sorted(set(contract["required_after_fields"]) - {None})


def _violations(message, contract):
    if message["kind"] == "undecodable":
        yield "undecodable", ""
    if message["kind"] != "event":
        return
    body = message["body"]
    after = message["images"].get("after", {})
    missing_fields = {"before", "after", "op", "source", "ts_ms"} - set(body)
    yield from (("missing_body_field", name) for name in missing_fields)
    if message["source"].get("db") is None:
        yield "missing_source_field", "db"
    if body.get("op") in ("c", "r", "u"):
        yield from (
            ("missing_after_field", f)
            for f in _required_fields(contract)
            if after.get(f) is None
        )
    elif body.get("op") != "d":
        yield "bad_operation", "op"


def event_contract_conformance(folder):
    for contract in folder.rows("source_contracts"):
        messages = _messages_for_contract(folder.messages, contract)
        counts = Counter(
            finding
            for message in messages
            for finding in _violations(message, contract)
        )
        for (violation, name), count in counts.items():
            yield contract | {
                "violation": violation,
                "field_name": name,
                "messages": count,
            }


def _is_wrapped_time(value):
    return isinstance(value, dict) and parse_timestamp(value) is not None


def _at_least(value, least):
    return coerce_integer(value) is not None and coerce_integer(value) >= least


def _satisfies_rule(value, rule):
    type_checks = {
        "string": isinstance(value, str) and value != "",
        "date": _is_wrapped_time(value),
    }
    rule_checks = {
        "non_negative": _at_least(value, 0),
        "enum": text(value) in (rule["allowed_values"] or []),
        "required": type_checks.get(rule["value_type"], True),
    }
    return (
        rule["rule_kind"] not in rule_checks
        or value is not None
        and rule_checks[rule["rule_kind"]]
    )


def source_rule_violations(folder):
    for contract in folder.rows("source_contracts"):
        events = _messages_for_contract(folder.events, contract)
        images = [
            e["image"] for e in events if e["op"] != "d" and e["image"] is not None
        ]
        for rule in {
            str(rule): rule for rule in contract["quality_rules"] or [] if rule
        }.values():
            violation_count = sum(
                not _satisfies_rule(image.get(rule["field_name"]), rule)
                for image in images
            )
            yield contract | rule | {
                "checked": len(images),
                "violations": violation_count,
            }


def schema_drift(folder):
    json_type_names = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        dict: "object",
    }
    json_type_names |= {list: "array", type(None): "null"}
    for contract in folder.rows("source_contracts"):
        arrivals_by_field = defaultdict(lambda: defaultdict(list))
        for event in _messages_for_contract(folder.events, contract):
            for name, value in (event["image"] or {}).items():
                arrivals_by_field[name][json_type_names[type(value)]].append(
                    event["arrived_at"]
                )
        for name, arrivals_by_type in arrivals_by_field.items():
            for json_type, arrival_times in arrivals_by_type.items():
                yield contract | {
                    "field_name": name,
                    "json_type": json_type,
                    "event_count": len(arrival_times),
                    "first_seen": min(arrival_times),
                    "last_seen": max(arrival_times),
                    "is_required": name in _required_fields(contract),
                    "type_conflict": len(set(arrivals_by_type) - {"null"}) > 1,
                }


def source_freshness(folder):
    for contract in folder.rows("source_contracts"):
        events = _messages_for_contract(folder.events, contract)
        latest_event_ts = max((event["event_ts"] for event in events), default=None)
        age_seconds, status = None, "warn"
        if events:
            age_seconds = max(
                (datetime(2026, 4, 1) - latest_event_ts) // timedelta(seconds=1), 0
            )
            status = "fail" if age_seconds > 86400 else "pass"
        yield contract | {
            "event_count": len(events),
            "newest_event_ts": latest_event_ts,
            "last_arrived_at": events[-1]["arrived_at"] if events else None,
            "age_seconds": age_seconds,
            "status": status,
        }


def _row_changes(folder):
    for contract in folder.rows("source_contracts"):
        for event in _messages_for_contract(folder.events, contract):
            key = text((event["image"] or {}).get(contract["key_field"]))
            if key is not None:
                yield event | {"row_key": key, "image_json": text(event["image"])}


def _differing_fields(names, row, other):
    return sorted(
        name for name in names if text(row.get(name)) != text(other.get(name))
    )


def change_history(folder):
    dedup_key = ("source_id", "row_key", "event_ts", "source_position")
    for change in keep_last_by_key(_row_changes(folder), *dedup_key):
        images = list(change["images"].values())
        names = {name for image in images for name in image}
        yield change | {
            "changed_fields": _differing_fields(names, *images) if images[1:] else None
        }


def _change_sort_key(change):
    position_parts = [
        int(part) for part in re.findall("[0-9]+", change["source_position"])
    ]
    return change["event_ts"], position_parts, arrival_sort_key(change)


def lost_changes(folder):
    """Detect missing CDC events by replaying each row's changes and checking them against the prior state."""
    required_by_source = {
        row["source_id"]: _required_fields(row)
        for row in folder.rows("source_contracts")
    }
    change_groups = group_rows(
        _row_changes(folder), "source_id", "row_key", "event_ts", "source_position"
    )
    for history in group_rows(
        sorted((g[0] for g in change_groups), key=_change_sort_key),
        "source_id",
        "row_key",
    ):
        names = required_by_source[history[0]["source_id"]]
        for previous, change in pairwise(history):
            previous_image = previous["images"].get("after")
            missing_op = None
            fields = []
            if previous["op"] == "d":
                missing_op = change["op"] != "c" and "create"
            elif change["op"] == "c":
                is_new = previous["op"] != "r" or _differing_fields(
                    names, previous_image, change["image"]
                )
                missing_op = is_new and "delete"
            if (
                not missing_op
                and previous_image is not None
                and "before" in change["images"]
            ):
                fields = _differing_fields(
                    names, previous_image, change["images"]["before"]
                )
                missing_op = fields and "update"
            if missing_op:
                yield change | {
                    "lost": missing_op,
                    "previous_event_ts": previous["event_ts"],
                    "previous_position": previous["source_position"],
                    "differing_fields": fields,
                }


def _latest_event(events):
    return sorted(events, key=lambda event: event["event_ts"])[-1]


def _as_state(event):
    last_event_fields = {
        f"last_{name}": event[name] for name in ("op", "event_ts", "source_position")
    }
    return event | last_event_fields | {"deleted": event["op"] == "d"}


def current_state(folder):
    for changes in group_rows(_row_changes(folder), "source_id", "row_key"):
        latest = _latest_event(changes)
        yield _as_state(latest) | {
            "stale_arrival": changes[-1]["event_ts"] < latest["event_ts"]
        }


def _read_collections(folder):
    collections = defaultdict(dict)
    for row in folder.rows("source_rows"):
        collections[row["data_collection"]][row["row_key"]] = (
            parse_json_object(row["row_json"]) or {}
        )
    return collections


def source_log_reconciliation(folder):
    collections = _read_collections(folder)
    states = list(current_state(folder))
    for contract in folder.rows("source_contracts"):
        source_rows = collections[contract["data_collection"]]
        log_states = {
            s["row_key"]: s for s in states if s["source_id"] == contract["source_id"]
        }
        for key in {*source_rows, *log_states} if source_rows else ():
            diff_fields = []
            if key not in log_states:
                finding = "missing_in_log"
            elif log_states[key]["deleted"]:
                finding = key in source_rows and "deleted_in_log"
            elif key not in source_rows:
                finding = "missing_in_source"
            else:
                diff_fields = _differing_fields(
                    _required_fields(contract),
                    source_rows[key],
                    log_states[key]["image"],
                )
                finding = diff_fields and "differs"
            if finding:
                yield contract | {
                    "row_key": key,
                    "finding": finding,
                    "differing_fields": diff_fields,
                }


def repair_state_from_source(folder):
    defaults = {"finding": None, "repaired": False}
    states = {
        (row["source_id"], row["row_key"]): row | defaults
        for row in current_state(folder)
    }
    exports = defaultdict(dict)
    for row in folder.rows("source_rows"):
        exports[row["data_collection"]][row["row_key"]] = row
    for mismatch in source_log_reconciliation(folder):
        key = (mismatch["source_id"], mismatch["row_key"])
        export = exports[mismatch["data_collection"]]
        missing_in_source = mismatch["finding"] == "missing_in_source"
        rows = export.values() if missing_in_source else [export[mismatch["row_key"]]]
        exported_at = min(row["exported_at"] for row in rows)
        event = {
            "op": "d" if missing_in_source else "r",
            "event_ts": exported_at.replace(
                microsecond=exported_at.microsecond // 1000 * 1000
            ),
            "source_position": f"lsn:{min(row['log_position'] for row in rows)}",
        }
        if key in states and states[key]["event_ts"] > event["event_ts"]:
            states[key] |= {"finding": mismatch["finding"]}
        else:
            states[key] = mismatch | _as_state(event) | {"repaired": True}
    return states.values()


def source_constraint_report(folder):
    counts = Counter()
    for collection, rows in _read_collections(folder).items():
        table = collection.partition(".")[2].lower()
        for name in DECLARED_FIELDS.get(table, []):
            values = [row[name] for row in rows.values() if row.get(name) is not None]
            if name not in ("paid_at", "sla_due_at", "closed_at"):
                counts[collection, name, "not_null"] = len(rows) - len(values)
            if name == "quantity" and collection.startswith("public."):
                kind = "positive"
                valid = [_at_least(value, 1) for value in values]
            elif name.endswith("_cents"):
                kind = "non_negative"
                valid = [_at_least(value, 0) for value in values]
            elif name in CODES and name not in (
                "order_status",
                "channel",
                "movement_type",
            ):
                kind = "enum"
                valid = [value in CODES[name] for value in values]
            elif table == "support_tickets" and name.endswith("_id"):
                kind = "non_empty"
                valid = [isinstance(v, str) and v != "" for v in values]
            elif table == "support_tickets":
                kind = "date_type"
                valid = [_is_wrapped_time(value) for value in values]
            else:
                continue
            counts[collection, name, kind] = valid.count(False)
    columns = ("data_collection", "field_name", "constraint_kind", "bad_rows")
    return [dict(zip(columns, (*key, count))) for key, count in counts.items() if count]


def source_orphan_rows(folder):
    collections = _read_collections(folder)
    for child, foreign_key, parent in (
        ("public.orders", "customer_id", "public.customers"),
        ("public.order_items", "customer_id", "public.customers"),
        ("public.order_items", "order_id", "public.orders"),
        ("public.stock_movements", "product_id", "public.products"),
        ("billing.payments", "invoice_id", "billing.invoices"),
        ("billing.refunds", "payment_id", "billing.payments"),
    ):
        relationship = {
            "data_collection": child,
            "field_name": foreign_key,
            "parent_collection": parent,
        }
        for key, row in collections[child].items():
            if (
                row.get(foreign_key) is not None
                and text(row[foreign_key]) not in collections[parent]
            ):
                yield relationship | {
                    "row_key": key,
                    "missing_key": text(row[foreign_key]),
                }


def _text_fields(row, names):
    return {name: text(row.get(name)) for name in names.split()}


def backfill_order_item_context(folder):
    collections = _read_collections(folder)
    context_fields = "customer_id channel order_status ordered_at"
    for key, item in collections["public.order_items"].items():
        order = collections["public.orders"].get(text(item.get("order_id")))
        backfilled = (
            order is not None and None in _text_fields(item, context_fields).values()
        )
        context = _text_fields(item, "order_id") | _text_fields(
            order if backfilled else item, context_fields
        )
        yield context | {"order_item_id": key, "backfilled": backfilled}


def backfill_payment_context(folder):
    collections = _read_collections(folder)
    for key, payment in collections["billing.payments"].items():
        original = _text_fields(payment, "invoice_id order_id customer_id")
        invoice = collections["billing.invoices"].get(original["invoice_id"], {})
        invoice_context = _text_fields(invoice, "order_id customer_id")
        merged = original | {
            name: value
            for name, value in invoice_context.items()
            if original[name] is None
        }
        yield merged | {"payment_id": key, "backfilled": merged != original}


def customers_with_payment_trouble(folder):
    metric_names = (
        "unpaid_invoices overdue_invoices unpaid_cents failed_payments failed_cents"
    )
    customer_totals = defaultdict(
        lambda: Counter(dict.fromkeys(metric_names.split(), 0))
    )
    for kind in ("invoice", "payment"):
        events = [
            event | {"id": text(event["image"].get(f"{kind}_id"))}
            for event in folder.events
            if event["topic"] == f"cdc.prod.shop.mysql.billing.{kind}s"
            and event["image"]
        ]
        for event in map(_latest_event, group_rows(events, "id")):
            row = event["image"]
            if (
                event["id"] is None
                or event["op"] == "d"
                or blank(row.get("customer_id"))
            ):
                continue
            status = row.get(f"{kind}_status")
            cents = coerce_integer(row.get("amount_cents")) or 0
            if kind == "invoice" and status in ("issued", "overdue"):
                customer_totals[text(row["customer_id"])].update(
                    unpaid_invoices=1,
                    overdue_invoices=status == "overdue",
                    unpaid_cents=cents,
                )
            if kind == "payment" and status == "failed":
                customer_totals[text(row["customer_id"])].update(
                    failed_payments=1, failed_cents=cents
                )
    return [
        {"customer_id": customer_id, **totals}
        for customer_id, totals in customer_totals.items()
    ]


def _legacy_rows(folder, topics):
    for message in folder.messages:
        if message["topic"] in topics:
            payload = (
                as_dict((parse_json_object(message["msg_value"]) or {}).get("payload"))
                or {}
            )
            if isinstance(payload.get("after"), dict):
                metadata = {
                    "op": text(payload.get("op")),
                    "ts_ms": json_integer(payload.get("ts_ms")),
                }
                yield message["topic"], payload["after"], metadata


def legacy_product_streams(folder):
    versions = [
        _text_fields(after, "product_id description")
        | _text_fields(
            after if topic.endswith("drugs") else {}, "dci_code dci_description"
        )
        | {"op": metadata["op"], "ts_ms": from_millis(metadata["ts_ms"])}
        for topic, after, metadata in _legacy_rows(folder, PRODUCT_TOPICS)
    ]
    valid_versions = [
        row for row in versions if row["product_id"] is not None and row["ts_ms"]
    ]
    return keep_last_by_key(valid_versions, "product_id", "ts_ms")


def legacy_user_stream(folder):
    regions = {row["r_regionkey"]: row["r_name"] for row in folder.rows("region")}
    for _, after, metadata in _legacy_rows(folder, {"legacy.public.users"}):
        yield metadata | {
            "user_id": json_integer(after.get("user_id")),
            "username": text(after.get("user_name")),
            "genre": {"F": "Female", "M": "Male"}.get(
                text(after.get("genre")), "Unknown"
            ),
            "region": regions.get(json_integer(after.get("region_id"))),
        }


def legacy_product_current(folder):
    states = [
        _as_state(event)
        | _text_fields(
            event["image"] or {}, "product_id description dci_code dci_description"
        )
        | {"product_type": event["topic"].partition("his_")[2]}
        for event in folder.events
        if event["topic"] in PRODUCT_TOPICS
    ]
    return keep_last_by_key(
        (row for row in states if row["product_id"] is not None), "product_id"
    )


def late_and_repeated_events(folder):
    delivery_counts = Counter(row["topic"] for row in folder.rows("change_log"))
    for messages in group_rows(folder.messages, "topic"):
        values = [m["msg_value"] for m in messages if m["msg_value"] is not None]
        max_ts_by_key, out_of_order = {}, 0
        for event in messages:
            if event["kind"] == "event" and event["msg_key"] is not None:
                key = event["msg_key"]
                event_ts = event["event_ts"]
                max_ts_by_key[key] = max(max_ts_by_key.get(key, event_ts), event_ts)
                out_of_order += event_ts < max_ts_by_key[key]
        yield messages[0] | {
            "delivered_rows": delivery_counts[messages[0]["topic"]],
            "messages": len(messages),
            "resent_messages": len(values) - len(set(values)),
            "out_of_order_events": out_of_order,
        }


def stream_topic_throughput(folder):
    window_size = timedelta(minutes=5)
    late_threshold = timedelta(seconds=60)
    events = [
        event
        | {
            "period_start": event["event_ts"]
            - (event["event_ts"] - EPOCH) % window_size
        }
        for event in folder.events
    ]
    for group in group_rows(events, "topic", "period_start"):
        yield group[0] | {
            "event_count": len(group),
            "delete_count": sum(event["op"] == "d" for event in group),
            "late_count": sum(
                event["arrived_at"] - event["event_ts"] > late_threshold
                for event in group
            ),
        }


def capture_lags(folder):
    """Return the sorted capture lags in milliseconds for each topic and arrival day."""
    lags = defaultdict(list)
    for event in folder.events:
        if commit_ms := json_integer(event["source"].get("ts_ms")):
            arrival_ms = (event["arrived_at"] - EPOCH) // timedelta(milliseconds=1)
            lags[event["topic"], event["arrival_day"]].append(arrival_ms - commit_ms)
    return {key: sorted(values) for key, values in lags.items()}


def key_counts(folder):
    """Count messages, distinct keys and cumulative distinct keys for each topic and arrival day."""
    counts, cumulative_keys = {}, defaultdict(set)
    for messages in group_rows(folder.messages, "topic", "arrival_day"):
        topic = messages[0]["topic"]
        keys = {message["msg_key"] for message in messages} - {None}
        cumulative_keys[topic] |= keys
        counts[topic, messages[0]["arrival_day"]] = (
            len(messages),
            len(keys),
            len(cumulative_keys[topic]),
        )
    return counts
