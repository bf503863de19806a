"""The star schema: serving tables, their keys and storage layout, and allowed enum values."""

from dataclasses import dataclass

# Allowed values of the enum fields, in validation order.
ALLOWED_VALUES = {
    "order_status": ("confirmed", "allocated", "shipped", "backordered"),
    "channel": ("portal", "edi", "sales_rep"),
    "invoice_status": ("issued", "paid", "overdue"),
    "payment_status": ("captured", "failed", "pending"),
    "payment_method": ("card", "wire", "insurance"),
    "refund_reason": ("duplicate_charge", "returned_goods", "contract_adjustment"),
    "movement_type": ("receipt", "adjustment_in", "shipment", "adjustment_out"),
    "priority": ("low", "medium", "high", "critical"),
    "status": ("open", "waiting_customer", "resolved"),
}
INBOUND_MOVEMENTS = ("receipt", "adjustment_in")
OUTBOUND_MOVEMENTS = ("shipment", "adjustment_out")
UNRESOLVED_STATUSES = ("open", "waiting_customer")

# Columns that identify a change log message and define the order in which messages are applied.
MESSAGE_COLUMNS = {"topic": "string", "msg_partition": "int", "msg_offset": "bigint"}
ARRIVAL_COLUMNS = {"arrived_at": "timestamp_ntz", **MESSAGE_COLUMNS}
MESSAGE_ID = tuple(MESSAGE_COLUMNS)
ARRIVAL_ORDER = tuple(ARRIVAL_COLUMNS)
ARRIVAL_DAY = "CAST(arrived_at AS DATE)"

LINEAGE_COLUMNS = {
    "source_topic": "string",
    "source_position": "string",
    "event_ts": "timestamp_ntz",
}


def string_columns(*names: str) -> dict[str, str]:
    """Return column definitions that map each name to the string type."""
    return dict.fromkeys(names, "string")


@dataclass(frozen=True, eq=False, kw_only=True)
class TableSpec:
    """A table's columns, primary key and storage layout.

    ``partition_by`` columns become directories, and a key must always map to the same partition.
    ``cluster_by`` columns are key columns whose cardinality is too high for partitioning: their
    rows are colocated within files, sorted by ``newest_first`` descending. For duplicate keys, the
    row with the highest ``precedence`` is kept, with ties resolved by the latest write.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    newest_first: str | None = None
    precedence: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


@dataclass(frozen=True, eq=False, kw_only=True)
class ServingTable(TableSpec):
    """A dimension (one row per id, with soft deletes) or a fact table (one row per version).

    ``business_id`` is the column that identifies the source row. ``row_day`` and ``measure`` are
    SQL expressions over the table's columns.
    """

    business_id: str
    row_day: str = "NULL"
    measure: str = "NULL"

    @property
    def is_fact(self) -> bool:
        return "fact_id" in self.columns

    @property
    def common_columns(self) -> dict[str, str]:
        """SQL expressions that project a row onto the schema shared by all serving tables."""
        return {
            "target_table": f"'{self.name}'",
            "row_id": "fact_id" if self.is_fact else self.business_id,
            "business_id": self.business_id,
            "row_day": f"CAST({self.row_day} AS DATE)",
            "measure": f"CAST({self.measure} AS BIGINT)",
            "is_delete": "op <=> 'd'" if self.is_fact else "deleted <=> true",
        }

    @property
    def source_columns(self) -> list[str]:
        """The columns that come from the source row rather than from its change event."""
        event_columns = {"fact_id", "op", "deleted", *LINEAGE_COLUMNS}
        return [name for name in self.columns if name not in event_columns]

    @property
    def text_columns(self) -> list[str]:
        return [name for name in self.source_columns if self.columns[name] == "string"]


def _dimension_table(name: str, business_id: str, *attributes: str) -> ServingTable:
    columns = {
        **string_columns(business_id, *attributes),
        **LINEAGE_COLUMNS,
        "deleted": "boolean",
    }
    return ServingTable(
        name=name, columns=columns, key=(business_id,), business_id=business_id
    )


CUSTOMERS = _dimension_table(
    "dim_customer_by_id", "customer_id", "hospital_name", "segment", "city", "country"
)
PRODUCTS = _dimension_table(
    "dim_product_by_id",
    "product_id",
    "sku",
    "product_name",
    "product_category",
    "supplier_id",
)
SUPPLIERS = _dimension_table(
    "dim_supplier_by_id", "supplier_id", "supplier_name", "country"
)

ORDER_LINES = ServingTable(
    name="fact_order_line_by_day",
    columns={
        "order_day": "date",
        **string_columns(
            "fact_id",
            "order_id",
            "order_item_id",
            "customer_id",
            "product_id",
            "channel",
        ),
        "quantity": "int",
        "unit_price_cents": "bigint",
        "gross_amount_cents": "bigint",
        "order_status": "string",
        **LINEAGE_COLUMNS,
        "op": "string",
    },
    key=("order_day", "fact_id"),
    partition_by=("order_day",),
    business_id="order_item_id",
    row_day="order_day",
    measure="gross_amount_cents",
)
PAYMENTS = ServingTable(
    name="fact_payment_by_day",
    columns={
        "payment_day": "date",
        **string_columns(
            "fact_id", "payment_id", "invoice_id", "order_id", "customer_id"
        ),
        **string_columns("payment_status", "payment_method"),
        "amount_cents": "bigint",
        **LINEAGE_COLUMNS,
        "op": "string",
    },
    key=("payment_day", "fact_id"),
    partition_by=("payment_day",),
    business_id="payment_id",
    row_day="payment_day",
    measure="amount_cents",
)
REFUNDS = ServingTable(
    name="fact_refund_by_day",
    columns={
        "refund_day": "date",
        **string_columns("fact_id", "refund_id", "payment_id", "refund_reason"),
        "amount_cents": "bigint",
        **LINEAGE_COLUMNS,
        "op": "string",
    },
    key=("refund_day", "fact_id"),
    partition_by=("refund_day",),
    business_id="refund_id",
    row_day="refund_day",
    measure="amount_cents",
)
MOVEMENTS = ServingTable(
    name="fact_inventory_movement_by_product",
    columns={
        "product_id": "string",
        "movement_ts": "timestamp_ntz",
        **string_columns("fact_id", "movement_id", "warehouse_id", "movement_type"),
        "quantity": "int",
        **LINEAGE_COLUMNS,
        "op": "string",
    },
    key=("product_id", "movement_ts", "fact_id"),
    cluster_by=("product_id",),
    newest_first="movement_ts",
    business_id="movement_id",
    row_day="movement_ts",
    measure="quantity",
)
SUPPORT_CASES = ServingTable(
    name="fact_support_case_by_customer",
    columns={
        "customer_id": "string",
        "opened_day": "date",
        **string_columns("fact_id", "ticket_id", "priority", "status"),
        "sla_due_at": "timestamp_ntz",
        "closed_at": "timestamp_ntz",
        **LINEAGE_COLUMNS,
        "op": "string",
    },
    key=("customer_id", "opened_day", "fact_id"),
    cluster_by=("customer_id",),
    newest_first="opened_day",
    business_id="ticket_id",
    row_day="opened_day",
)

FACT_TABLES = (ORDER_LINES, PAYMENTS, REFUNDS, MOVEMENTS, SUPPORT_CASES)
SERVING_TABLES = (CUSTOMERS, PRODUCTS, *FACT_TABLES)
