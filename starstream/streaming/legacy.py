"""Streaming jobs for the legacy system's topics."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starstream.model import (
    ARRIVAL_COLUMNS,
    ARRIVAL_ORDER,
    MESSAGE_COLUMNS,
    MESSAGE_ID,
    TableSpec,
    string_columns,
)
from starstream.plans.legacy import (
    DRUG_FIELDS,
    PRODUCT_TYPES,
    extract_product_versions,
    extract_user_versions,
)
from starstream.sources.warehouse import Warehouse
from starstream.streaming import runner

# Four streams write here independently, so conflicts resolve by arrival order, not write order.
PRODUCT_HISTORY = TableSpec(
    name="legacy_product_history",
    columns={
        "product_id": "string",
        "ts_ms": "timestamp_ntz",
        **string_columns("description", "dci_code", "dci_description", "op"),
        **ARRIVAL_COLUMNS,
    },
    key=("product_id", "ts_ms"),
    precedence=ARRIVAL_ORDER,
)
# Versions without a valid timestamp (years 1 to 9999), stored with the raw epoch value.
UNDATED_PRODUCTS = TableSpec(
    name="legacy_undated_products",
    columns={
        **string_columns(*DRUG_FIELDS, "op"),
        "stated_millis": "bigint",
        **ARRIVAL_COLUMNS,
    },
    key=MESSAGE_ID,
)
USERS = TableSpec(
    name="legacy_users",
    columns={
        "user_id": "bigint",
        **string_columns("username", "genre", "region"),
        "ts_ms": "bigint",
        "op": "string",
        **MESSAGE_COLUMNS,
        "arrival_day": "date",
    },
    key=("arrival_day", *MESSAGE_ID),
    partition_by=("arrival_day",),
)


def product_streams(
    log: DataFrame, warehouse: Warehouse, drain: bool = True
) -> list[StreamingQuery]:
    """Start one concurrent stream per product type, all writing to the product history table.

    Versions without a valid timestamp are quarantined in a separate table.
    """

    def upsert_products(batch: DataFrame) -> None:
        warehouse.table(PRODUCT_HISTORY).upsert(batch.filter("ts_ms IS NOT NULL"))
        if not (undated := batch.filter("ts_ms IS NULL")).isEmpty():
            warehouse.table(UNDATED_PRODUCTS).upsert(undated.distinct())

    def start_query(product_type: str) -> StreamingQuery:
        versions = extract_product_versions(log, product_type)
        return runner.start_foreach_batch(
            versions, upsert_products, warehouse, f"legacy_{product_type}", drain
        )

    return [start_query(product_type) for product_type in PRODUCT_TYPES]


def user_stream(
    log: DataFrame, regions: DataFrame, warehouse: Warehouse, drain: bool = True
) -> StreamingQuery:
    """Upsert every user version into the users table, enriched with the static ``regions`` lookup.

    A redelivered message overwrites its own row, so the stream needs no deduplication state.
    """

    def upsert_users(batch: DataFrame) -> None:
        warehouse.table(USERS).upsert(batch.distinct())

    return runner.start_foreach_batch(
        extract_user_versions(log, regions), upsert_users, warehouse, USERS.name, drain
    )
