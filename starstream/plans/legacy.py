"""Transformations for the legacy system's topics: four product tables and the users table.

These streams validate the envelope more strictly than the star load: the body must be wrapped in
``payload`` and the after image must be an object. The ``source`` field is ignored.
"""

from pyspark.sql import DataFrame

from starstream.functions import json_values as js
from starstream.functions import times
from starstream.functions.text import strict_utf8
from starstream.model import (
    ARRIVAL_DAY,
    ARRIVAL_ORDER,
    MESSAGE_ID,
    TableSpec,
    string_columns,
)
from starstream.operators.envelope import decode_events
from starstream.operators.rows import (
    extend,
    block_filter_pushdown,
    get_latest_per_key,
    project,
)
from starstream.session import allow_duplicate_json_keys

PRODUCT_TOPIC_PREFIX = "legacy.public.his_"
USERS_TOPIC = "legacy.public.users"

PRODUCT_FIELDS = ("product_id", "description")
DRUG_FIELDS = (*PRODUCT_FIELDS, "dci_code", "dci_description")
PRODUCT_TYPES = {
    "drugs": DRUG_FIELDS,
    "devices": PRODUCT_FIELDS,
    "medicals": PRODUCT_FIELDS,
    "sundries": PRODUCT_FIELDS,
}
PRODUCT_TOPICS = tuple(
    PRODUCT_TOPIC_PREFIX + product_type for product_type in PRODUCT_TYPES
)
_USER_FIELDS = {
    "user_id": "variant",
    **string_columns("user_name", "genre"),
    "region_id": "variant",
}

CURRENT_PRODUCTS = TableSpec(
    name="legacy_product_current",
    columns={
        **string_columns(
            "product_id", "product_type", "description", "dci_code", "dci_description"
        ),
        "deleted": "boolean",
        "last_op": "string",
        "last_event_ts": "timestamp_ntz",
        "last_source_position": "string",
    },
    key=("product_id",),
)


def _extract_after_images(
    log: DataFrame, topic: str, fields: dict[str, str]
) -> DataFrame:
    """Extract ``after``, ``op`` and ``ts_ms`` from a topic's messages that have an after image."""
    allow_duplicate_json_keys(log.sparkSession)
    payload_schema = js.struct_type(
        {"after": js.struct_type(fields), "op": "string", "ts_ms": "variant"}
    )
    envelope = js.parse(
        strict_utf8("msg_value"), js.struct_type({"payload": payload_schema})
    )
    parsed = block_filter_pushdown(
        extend(log.filter(log.topic == topic), payload=f"{envelope}.payload"), "payload"
    )
    return project(
        parsed.filter("payload.after IS NOT NULL"),
        *ARRIVAL_ORDER,
        "payload.after",
        "payload.op",
        ts_ms=js.as_strict_integer("payload.ts_ms"),
    )


def extract_product_versions(log: DataFrame, product_type: str) -> DataFrame:
    """Extract the timestamped versions of one product type, in the schema shared by all four.

    ``ts_ms`` is null if ``stated_millis`` is out of range, e.g. when microseconds were sent.
    """
    fields = PRODUCT_TYPES[product_type]
    after_images = _extract_after_images(
        log, PRODUCT_TOPIC_PREFIX + product_type, string_columns(*fields)
    )
    shared_columns = {
        name: f"after.{name}" if name in fields else "CAST(NULL AS STRING)"
        for name in DRUG_FIELDS
    }
    timestamp_columns = {
        "stated_millis": "ts_ms",
        "ts_ms": times.from_epoch_millis("ts_ms"),
    }
    versions = project(
        after_images, *ARRIVAL_ORDER, "op", **timestamp_columns, **shared_columns
    )
    return versions.filter("product_id IS NOT NULL AND stated_millis IS NOT NULL")


def extract_user_versions(log: DataFrame, regions: DataFrame) -> DataFrame:
    """Extract user versions, mapping gender codes to labels and region IDs to names."""
    users = project(
        _extract_after_images(log, USERS_TOPIC, _USER_FIELDS),
        *MESSAGE_ID,
        "ts_ms",
        "op",
        user_id=js.as_strict_integer("after.user_id"),
        username="after.user_name",
        genre="CASE after.genre WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'Unknown' END",
        r_regionkey=js.as_strict_integer("after.region_id"),
        arrival_day=ARRIVAL_DAY,
    )
    enriched_users = users.join(regions, "r_regionkey", "left")
    return enriched_users.drop("r_regionkey").withColumnRenamed("r_name", "region")


def get_current_products(log: DataFrame) -> DataFrame:
    """Return the latest state of each product across all product tables, with soft deletes."""
    messages = log.filter(log.topic.isin(*PRODUCT_TOPICS))
    states = project(
        decode_events(messages, js.struct_type(string_columns(*DRUG_FIELDS))),
        *ARRIVAL_ORDER,
        "fields.*",
        product_type=f"substring(topic, {len(PRODUCT_TOPIC_PREFIX) + 1})",
        deleted="op = 'd'",
        last_op="op",
        last_event_ts="event_ts",
        last_source_position="source_position",
    )
    keyed_states = block_filter_pushdown(states, "product_id").filter(
        "product_id IS NOT NULL"
    )
    return get_latest_per_key(keyed_states, CURRENT_PRODUCTS.key).selectExpr(
        *CURRENT_PRODUCTS.columns
    )
