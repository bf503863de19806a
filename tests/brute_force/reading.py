"""Helpers for loading input tables into memory and parsing CDC message fields."""

import json
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from functools import cached_property

import pyarrow.parquet as pq

EPOCH = datetime(1970, 1, 1)
WHITESPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)
ISO_TIME = re.compile(
    r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?)?", re.ASCII
)
CODES = {
    "order_status": "confirmed allocated shipped backordered".split(),
    "channel": "portal edi sales_rep".split(),
    "invoice_status": "issued paid overdue".split(),
    "payment_status": "captured failed pending".split(),
    "payment_method": "card wire insurance".split(),
    "refund_reason": "duplicate_charge returned_goods contract_adjustment".split(),
    "movement_type": "receipt adjustment_in shipment adjustment_out".split(),
    "priority": "low medium high critical".split(),
    "status": "open waiting_customer resolved".split(),
}


def group_rows(rows, *names):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in names)].append(row)
    return list(groups.values())


def keep_last_by_key(rows, *names):
    return [group[-1] for group in group_rows(rows, *names)]


def parse_json_object(raw):
    """Parse a string or UTF-8 bytes as a JSON object, returning None if it is not one."""
    try:
        value = json.loads(
            raw.decode() if isinstance(raw, bytes) else raw, parse_constant=int
        )
    except (TypeError, ValueError):
        return None
    return as_dict(value)


def as_dict(value):
    return value if isinstance(value, dict) else None


def text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def blank(value):
    return (text(value) or "").strip(WHITESPACE).lower() in ("", "none", "null")


def json_integer(value):
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def coerce_integer(value):
    if isinstance(value, str) and re.fullmatch("[+-]?[0-9]+", value.strip(WHITESPACE)):
        return json_integer(int(value))
    return json_integer(int(value)) if isinstance(value, (int, float)) else None


def from_millis(millis):
    try:
        return None if millis is None else EPOCH + timedelta(milliseconds=int(millis))
    except OverflowError:
        return None


def parse_timestamp(value):
    """Parse a timestamp, preserving its UTC offset. Return None if it is invalid."""
    if isinstance(value, dict):
        value = value.get("$date")
        if type(value) in (int, float):
            return from_millis(value)
    try:
        return datetime.fromisoformat(value) if ISO_TIME.fullmatch(value) else None
    except (TypeError, ValueError):
        return None


def to_utc(timestamp):
    if timestamp and timestamp.tzinfo:
        return timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return timestamp


def decode_message(message):
    """Return the message with its ``kind`` and, for change events, the parsed envelope fields."""
    root = parse_json_object(message["msg_value"])
    if root is None:
        return message | {
            "kind": "tombstone" if message["msg_value"] is None else "undecodable"
        }
    if root.get("payload", root) is None:
        return message | {"kind": "empty"}
    body = as_dict(root.get("payload", root)) or {}
    source = as_dict(body.get("source")) or {}
    raw_images = {
        side: body[side] for side in ("before", "after") if body.get(side) is not None
    }
    images = {
        side: row if type(row) is dict else parse_json_object(row)
        for side, row in raw_images.items()
    }
    table_names = [
        name for name in map(text, map(source.get, ("table", "collection"))) if name
    ]
    if not table_names or None in images.values():
        return message | {"kind": "undecodable"}

    op = text(body.get("op")) or "u"
    timestamps = (
        from_millis(json_integer(part.get("ts_ms")) or None) for part in (body, source)
    )
    aliases = {"rs_id": "rs", "txId": "tx", "tx_id": "tx"}
    position = {}
    for field in "lsn scn file pos rs_id ord txId tx_id".split():
        if source.get(field) is not None:
            position.setdefault(aliases.get(field, field), text(source[field]))
    return message | {
        "kind": "event",
        "body": body,
        "source": source,
        "images": images,
        "image": images.get("before" if op == "d" else "after"),
        "source_table": table_names[0].lower(),
        "op": op,
        "event_ts": next(filter(None, timestamps), message["arrived_at"]),
        "source_position": "|".join(map(":".join, position.items())) or "unknown",
    }


def arrival_sort_key(message):
    return tuple(
        message[name] for name in ("arrived_at", "topic", "msg_partition", "msg_offset")
    )


class InputFolder:
    def __init__(self, path):
        self.path = path

    def rows(self, table):
        return pq.read_table(f"{self.path}/{table}.parquet").to_pylist()

    @cached_property
    def messages(self):
        """Deduplicated, decoded messages in arrival order."""
        distinct = {arrival_sort_key(row): row for row in self.rows("change_log")}
        return [
            decode_message(distinct[key]) | {"arrival_day": key[0].date()}
            for key in sorted(distinct)
        ]

    @cached_property
    def events(self):
        return [message for message in self.messages if message["kind"] == "event"]
