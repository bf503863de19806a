"""Generate a small input folder of edge-case data that still conforms to the table schemas.

All data is synthetic, including the corrupted JSON and bytes. IDs are drawn from small pools to
produce key collisions, items that move between orders and timestamp ties.
"""

import json
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starstream.model import SERVING_TABLES
from starstream.sources import inputs
from tests.brute_force import loading
from tests.brute_force.auditing import DECLARED_FIELDS
from tests.brute_force.reading import CODES, EPOCH, InputFolder, keep_last_by_key

INPUT_TABLES = (
    inputs.CHANGE_LOG,
    inputs.SOURCE_ROWS,
    inputs.SOURCE_CONTRACTS,
    inputs.METRIC_SAMPLES,
    inputs.DASHBOARD_SNAPSHOTS,
    inputs.REGIONS,
    *SERVING_TABLES,
)
START = datetime(2026, 3, 1)
ABSENT = object()

EDGE_CASE_TEXTS = [
    *(
        ABSENT,
        None,
        "",
        " ",
        "None",
        " nULL\u2003",
        "\u00a0",
        "x\n",
        " portal",
        "CAPTURED",
    ),
    *('it\'s \\ "ß" 😀', "payload", 7, 7.0, 2.5, True, [1, "é"], {"b": 1.0, "a": None}),
]
EDGE_CASE_INTEGERS = [
    *(ABSENT, None, "", "12", " +7\u00a0", "-3", "1.5", "1_0", "٣", "true", "9" * 30),
    *(
        0,
        -1,
        2.9,
        -0.9,
        3.0,
        1e2,
        True,
        False,
        2**31,
        -(2**31) - 1,
        2**63,
        10_000_001,
        [],
        {},
    ),
]
EDGE_CASE_TIMES = [
    *(
        ABSENT,
        None,
        "",
        "2026",
        "10:15",
        "20260301",
        "2026-3-1",
        "2026-02-30",
        "2026-03-01Z",
    ),
    *(
        "2026-03-08",
        "2026-03-08 02:30:00",
        "2026-03-01T23:30:00-05:00",
        "2026-03-01T24:00:00",
    ),
    *(
        "2026-03-02T00:10:00.1234567+23:59",
        "2026-03-01T10:00:00+24:00",
        "2026-03-01T10:00Z",
    ),
    *(
        "2026-03-01\n",
        " 2026-03-01",
        "0000-01-01",
        "1969-12-31T23:59:59.5Z",
        '{"$date":5}',
    ),
    *(
        1772323200000,
        True,
        False,
        0,
        [],
        {},
        {"$date": None},
        {"$date": True},
        {"$date": -1},
    ),
    *(
        {"$date": "2026-03-01T23:30:00-05:00"},
        {"$date": "1772323200000"},
        {"$date": 10**17},
    ),
    {"$date": {"$numberLong": "1772323200000"}},
]
EDGE_CASE_IMAGES = [ABSENT, None, {}, "{}", "", "null", '{"half": ', "{} x", [], 3]
EDGE_CASE_MILLIS = [ABSENT, None, 0, "1772323200000", 1772323200000.0, True, -5, 10**17]
EDGE_CASE_KEYS = [None, b"", b"\xff\x00"]
EDGE_CASE_VALUES = [
    *(
        None,
        b"",
        b" ",
        b"null",
        b"5",
        b'"text"',
        b"[]",
        b"{}",
        b"\xff\xfe",
        b"\xf0\x9f\x98",
    ),
    *(
        b'{"payload":null}',
        b'{"payload":[]}',
        b'{"payload":""}',
        b'{"payload":{}}',
        b"{'a':1}",
    ),
    b'{"payload":null,"source":{"table":"customers"}}',
    b'{"source":"x","p\\u0061yload":{"source":{"table":"t"}}}',
    b'{"source":{"table":"t"},"weight":NaN}',
]
TOPICS = {
    "cdc.prod.shop.postgres.public.customers": 2,
    "cdc.prod.shop.postgres.public.orders": 1,
    "cdc.prod.shop.postgres.public.order_items": 8,
    "cdc.prod.shop.postgres.public.products": 1,
    "cdc.prod.shop.postgres.public.stock_movements": 2,
    "cdc.prod.shop.mysql.billing.invoices": 2,
    "cdc.prod.shop.mysql.billing.payments": 8,
    "cdc.prod.shop.mysql.billing.refunds": 3,
    "cdc.prod.shop.oracle.ERP.PRODUCTS": 1,
    "cdc.prod.shop.oracle.ERP.STOCK_MOVEMENTS": 2,
    "cdc.prod.shop.oracle.ERP.SUPPLIERS": 1,
    "cdc.prod.shop.mongo.engagement.support_tickets": 4,
    "cdc.test.shop.mysql.billing.payments": 0.3,
    "stray topic/with=odd%name.x": 0.1,
    "legacy.public.his_drugs": 1,
    "legacy.public.his_devices": 1,
    "legacy.public.his_sundries": 1,
    "legacy.public.users": 2,
}
LEGACY_FIELDS = ["product_id", "description", "dci_code", "dci_description"]
POSITIONS = [
    "lsn:7004821|tx:700",
    "lsn:7004821",
    "file:binlog.000007|pos:4821",
    "unknown",
    "ord:1",
]


def write_table(folder, table, rows):
    schema = to_arrow_schema(StructType.fromDDL(table.schema))
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), inputs.table_path(folder, table)
    )


def write_empty_folder(folder):
    for table in INPUT_TABLES:
        write_table(folder, table, [])


def _drop_absent(fields):
    return {name: value for name, value in fields.items() if value is not ABSENT}


def _to_epoch_millis(timestamp):
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


class EdgeCaseGenerator(random.Random):
    def sometimes(self, default, alternatives, probability=0.06):
        return self.choice(alternatives) if self.random() < probability else default

    def moment(self):
        """Return a random timestamp in a nine-day range spanning a DST change; many are equal or close."""
        seconds = self.choice([0, 0, 0.000001, 1.5, 60, 299, 300, 1800])
        return START + timedelta(hours=2 * self.randrange(108), seconds=seconds)

    def usual(self, name):
        if name in CODES:
            return self.choice([CODES[name][0], *CODES[name]])
        if name in ("quantity", "user_id", "region_id"):
            return self.randint(1, 6)
        if name.endswith("_cents"):
            return 50 * self.randrange(
                30 if name == "amount_cents" else 4
            ) + self.choice([0, 0, 1])
        if name == "genre":
            return self.choice("FMf")
        probe_prefixes = {
            "payment_id": ["PAY-ANOM-", "PAY-ANOM-NULLPAID-"],
            "ticket_id": ["TCK-ANOM-"],
        }
        pool_size = {"order_item_id": 70, "customer_id": 45, "payment_id": 60}.get(
            name, 25
        )
        return (
            self.sometimes("", probe_prefixes.get(name, [""]), 0.2)
            + f"{name[0]}{self.randrange(pool_size)}"
        )

    def field(self, name):
        if name.endswith(("_at", "_ts")):
            timestamp = self.moment()
            default = self.choice(
                [
                    f"{timestamp.isoformat()}Z",
                    {"$date": _to_epoch_millis(timestamp)},
                    None,
                ]
            )
            return self.sometimes(default, EDGE_CASE_TIMES, 0.25)
        is_integer = name == "quantity" or name.endswith("_cents")
        return self.sometimes(
            self.usual(name),
            EDGE_CASE_INTEGERS if is_integer else EDGE_CASE_TEXTS,
            0.2 if is_integer else 0.05,
        )

    def image(self, table):
        user_fields = (
            ["user_id", "user_name", "genre", "region_id"] if table == "users" else None
        )
        names = [
            *DECLARED_FIELDS.get(table, user_fields or LEGACY_FIELDS),
            "updated_at",
        ]
        row = {name: self.field(name) for name in self.sample(names, len(names))}
        if table == "order_items":
            row |= self.sometimes(
                {}, [{"quantity": 5, "unit_price_cents": 2**62}], 0.02
            )
        null_overrides = {
            name: None for name in names if name.endswith(("_id", "status"))
        }
        return _drop_absent(row | self.sometimes({}, [null_overrides], 0.02))

    def value(self, topic, arrived_at):
        table = self.sometimes(
            topic.rpartition(".")[2], ["Payments", "order_items", "other"], 0.03
        )
        op = self.sometimes(self.choice("ccuurd"), [ABSENT, None, "", "t", "D", 1])
        before = self.image(table.lower())
        after = self.image(table.lower())
        if self.random() < 0.5:
            before = after | dict(list(before.items())[:2])
        images = {
            "before": None if op == "c" else before,
            "after": None if op == "d" else after,
        }
        edge_case_images = [*EDGE_CASE_IMAGES, json.dumps(after)]
        commit_ms = _to_epoch_millis(arrived_at) - self.choice(
            [0, 900, 60_000, 60_001, 7_200_000 * 12]
        )
        source = {
            self.choice(["table", "collection"]): self.sometimes(
                table, [None, "", 5], 0.02
            ),
            self.sometimes("db", ["database"]): self.sometimes("shop", [None, ""]),
            "ts_ms": self.sometimes(commit_ms, EDGE_CASE_MILLIS, 0.15),
        }
        for name in self.sample(
            "lsn scn file pos rs_id ord txId tx_id".split(), self.randrange(3)
        ):
            source[name] = self.sometimes(1, [None, 0, "", "a|b", 1.5], 0.3)
        body = {
            side: self.sometimes(image, edge_case_images)
            for side, image in images.items()
        }
        if "mongo" in topic:
            body = {side: image and json.dumps(image) for side, image in images.items()}
        body |= {"op": op, "ts_ms": self.sometimes(commit_ms, EDGE_CASE_MILLIS, 0.15)}
        body |= {
            "source": self.sometimes(
                _drop_absent(source), [ABSENT, None, "x", []], 0.02
            )
        }
        envelope = {"schema": {"payload": 1}, "payload": _drop_absent(body)}
        encoded = json.dumps(
            self.sometimes(envelope, [_drop_absent(body)], 0.25),
            indent=self.choice([None, 1]),
            ensure_ascii=self.random() < 0.5,
        ).encode()
        corrupted = [
            encoded[:-1],
            encoded + b"}",
            encoded + encoded,
            b"[%s]" % encoded,
            encoded + b"," + encoded,
        ]
        corrupted += [
            encoded.replace(b"shop", b"sh\xe9p"),
            b"\xef\xbb\xbf" + encoded,
            b"\n %s\t" % encoded,
        ]
        return self.sometimes(encoded, EDGE_CASE_VALUES + corrupted, 0.1)

    def change_log(self):
        rows = []
        for offset in self.sample(range(2500), 2000):
            topic = self.choices(list(TOPICS), TOPICS.values())[0]
            arrived_at = self.moment()
            new_message = {
                "topic": topic,
                "msg_key": self.sometimes(
                    b"k%d" % self.randrange(9), EDGE_CASE_KEYS, 0.2
                ),
                "msg_value": self.value(topic, arrived_at),
            }
            message = self.sometimes(new_message, rows or [new_message])
            position = {"msg_partition": self.randrange(3), "msg_offset": offset}
            rows += [message | position | {"arrived_at": arrived_at}] * self.sometimes(
                1, [2, 3]
            )
        return self.sample(rows, len(rows))

    def stored_value(self, name, data_type):
        if data_type == "date":
            return date(2026, 2, 14) + timedelta(days=self.randrange(20))
        if data_type == "timestamp_ntz":
            return START + timedelta(
                days=self.randrange(-2, 4), microseconds=self.randrange(2)
            )
        metadata_choices = {
            "op": "ccurd",
            "deleted": [False, False, True],
            "source_topic": list(TOPICS),
            "source_position": POSITIONS,
        }
        if name in metadata_choices:
            return self.choice(metadata_choices[name])
        edge_cases = (
            [0, -1, -900]
            if data_type != "string"
            else ["", "\u2003", "None", "refunded", "Open"]
        )
        return self.sometimes(self.usual(name), edge_cases)

    def serving_rows(self, table, outcomes):
        def generate_value(name):
            value = self.stored_value(name, table.columns[name])
            return value if name in table.key else self.sometimes(value, [None], 0.1)

        rows = [
            {name: generate_value(name) for name in table.columns} for _ in range(150)
        ]
        writes = [
            m
            for m in outcomes
            if m["stage"] == "write" and m["target_table"] == table.name
        ]
        for message in writes[::3]:
            mutated_column = self.choice(list(table.columns))
            rows.append(
                message["row"] | {mutated_column: generate_value(mutated_column)}
            )
        return keep_last_by_key(rows if table.is_fact else rows[-25:], *table.key)

    def source_rows(self):
        collections = {
            topic.split(".", 4)[4] for topic in TOPICS if topic.startswith("cdc")
        }
        rows = []
        for collection in sorted(collections - {"ERP.SUPPLIERS"}):
            table = collection.partition(".")[2].lower()
            for _ in range(50):
                key_field = DECLARED_FIELDS[table][0]
                row = self.image(table) | self.sometimes(
                    {}, [{"customer_id": ABSENT}], 0.3
                )
                row = _drop_absent(row | {key_field: self.usual(key_field)})
                rows.append(
                    {
                        "data_collection": collection,
                        "row_key": row[key_field],
                        "row_json": self.sometimes(
                            json.dumps(row), ["", "[]", "{}", "null", "{"]
                        ),
                        "log_position": self.randrange(3),
                        "exported_at": START
                        + timedelta(days=31, microseconds=777 * len(rows)),
                    }
                )
        return keep_last_by_key(rows, "data_collection", "row_key")

    def source_contracts(self):
        topics = [topic for topic in TOPICS if topic.startswith("cdc.prod")]
        duplicate_topic = topics[6]
        empty_topic = "cdc.prod.shop.mongo.engagement.customer_events"
        for index, topic in enumerate([*topics, duplicate_topic, empty_topic]):
            *prefix, collection = topic.split(".", 4)
            table = collection.partition(".")[2].lower()
            fields, target = DECLARED_FIELDS[table], loading.TARGETS.get(table)
            rules = [
                {"field_name": name, "rule_kind": kind, "value_type": value_type}
                | {"allowed_values": [None, *CODES[name]] if name in CODES else None}
                for name in fields
                for kind, value_type in self.sample(
                    [("non_negative", None), ("enum", None), ("pattern", None)]
                    + [
                        ("required", required_type)
                        for required_type in ("string", "date", None)
                    ],
                    3,
                )
            ]
            yield {
                "source_id": f"source{index}",
                "owner_application": f"team{index % 3}",
                "source_engine": prefix[-1],
                "data_collection": collection,
                "topic_prefixes": [".".join(prefix)] * 2
                + [None, "cdc.local.shop.mysql"],
                "key_field": fields[0],
                "required_after_fields": [*fields, None, fields[0]],
                "quality_rules": self.sometimes(
                    [*rules, None, rules[0]], [None, []], 0.2
                ),
                "materialization": "fact" if target else "captured-only",
                "target_table": target and target.name,
                "pii_classes": [
                    None,
                    "customer_reference" if table != "order_items" else "place",
                ],
            }

    def metric_samples(self):
        """Yield 30 minutes of samples around 02:00 on a date when some time zones skip that hour for DST."""
        start_time = datetime(2026, 3, 8, 1, 45)
        connector_labels = [
            '{"connector":"a","task":"0"}',
            '{"task":"1","connector":"a"}',
            "not json",
        ]
        gauges = {
            "up": (['{"job":"transformer"}', '{"job":"log-exporter"}', "{}"], [0, 1]),
            **dict.fromkeys(("connect_up", "capture_metrics_up"), (["{}"], [0, 1])),
            "dashboard_api_up": (["{}"], [0, 1, 1]),
            "connector_running": (connector_labels, [0, 0, 1]),
            "connector_task_running": (connector_labels, [0, 0, 1]),
            "source_lag_milliseconds": (connector_labels, [-1, 60_000, 60_001]),
            "consumergroup_lag": (
                [f'{{"consumergroup":"transformer","topic":"{t}"}}' for t in "ab"]
                + ["[]"],
                [0, 500, 501, 2000],
            ),
            "summary_value": (
                ['{"metric":"orderLines"}', '{"metric":null}'],
                [0, 0, 0, 5],
            ),
            "data_quality_overall_status": (
                ['{"status":"fail"}', '{"status":"warn"}'],
                [0, 1],
            ),
            "snapshot_generated_at_seconds": (
                ["{}"],
                [_to_epoch_millis(start_time) / 1000, 2e9],
            ),
            "write_latency_seconds_max": (["{}", '{"pod":"b"}'], [0.1, 2.5]),
        }
        counters = {
            "dlq_records_total": (connector_labels, [0, 0, 0, 1]),
            "validation_rejects_total": (["{}"], [0, 0, 0.25]),
            "quality_dlq_records_total": (["{}"], [0, 0, 1]),
            "quality_quarantine_records_total": (["{}"], [0, 0, 1]),
            "write_latency_seconds_sum": (["{}", '{"pod":"b"}'], [1, 2, 2.5, 3]),
            "write_latency_seconds_count": (["{}"], [0, 2, 2, 2]),
        }
        for deployment in ("east", "west", "north"):
            for metric, (label_sets, choices) in (gauges | counters).items():
                for labels in label_sets:
                    series = {
                        "deployment": deployment,
                        "metric_name": metric,
                        "label_json": labels,
                    }
                    scraped_at = start_time
                    level = self.choice(choices)
                    total = 0
                    while scraped_at < start_time + timedelta(minutes=30):
                        level = self.sometimes(level, choices)
                        total = self.sometimes(total + level, [0, -1], 0.01)
                        value = total if metric in counters else level
                        value = self.sometimes(
                            value, [None, float("nan"), float("-inf")]
                        )
                        sample = series | {
                            "scraped_at": scraped_at,
                            "sample_value": value,
                        }
                        yield from [sample] * self.sometimes(1, [2])
                        interval_seconds = self.sometimes(
                            15, [0.001, 7, 14.999, 285, 300, 301], 0.04
                        )
                        scraped_at += timedelta(seconds=interval_seconds)

    def dashboard_snapshots(self):
        edge_cases = [
            ABSENT,
            None,
            "",
            "PASS",
            "12",
            " 1e2 ",
            "5d",
            "n/a",
            0,
            2.5,
            True,
            [],
            [3],
            {},
        ]

        def fuzz(value):
            return self.sometimes(
                _drop_absent(value) if isinstance(value, dict) else value,
                edge_cases,
                0.12,
            )

        def generate_status():
            return fuzz(self.choice(["pass"] * 5 + ["warn", "fail"]))

        for snapshot_id in range(250):
            fetched_at = self.moment()
            age_seconds = self.choice([-5, 0, 300, 300.5, 301])
            checks = [
                fuzz(
                    {
                        "name": fuzz("c"),
                        "status": generate_status(),
                        "details": fuzz({"n": fuzz(1)}),
                    }
                )
                for _ in range(self.randrange(4))
            ]
            quality = {"overallStatus": generate_status()}
            quality["checks"] = fuzz([check for check in checks if check is not ABSENT])
            document = {
                "generatedAt": fuzz(_to_epoch_millis(fetched_at) // 1000 - age_seconds),
                "summary": fuzz({"orderLines": fuzz(3), "grossRevenue": fuzz(10.25)}),
                "dataQuality": fuzz(quality),
            }
            body = self.sometimes(
                json.dumps(_drop_absent(document)), [None, "", "[]", "<p>", "{} {}"]
            )
            yield {
                "snapshot_id": snapshot_id,
                "deployment": "east",
                "fetched_at": fetched_at,
            } | {"body_json": body}


def write_edge_case_folder(folder, seed=1):
    generator = EdgeCaseGenerator(seed)
    write_table(folder, inputs.CHANGE_LOG, generator.change_log())
    write_table(folder, inputs.SOURCE_ROWS, generator.source_rows())
    write_table(folder, inputs.SOURCE_CONTRACTS, generator.source_contracts())
    write_table(folder, inputs.METRIC_SAMPLES, generator.metric_samples())
    write_table(folder, inputs.DASHBOARD_SNAPSHOTS, generator.dashboard_snapshots())
    write_table(
        folder,
        inputs.REGIONS,
        ({"r_regionkey": n, "r_name": f"R{n}"} for n in range(5)),
    )
    outcomes = loading.message_outcomes(InputFolder(folder))
    for table in SERVING_TABLES:
        write_table(folder, table, generator.serving_rows(table, outcomes))
