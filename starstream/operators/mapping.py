"""Mapping change events to typed serving rows.

Every source table is declared as a :class:`TableMapping`. All mappings compile into one projection,
so the log is read and parsed once regardless of how many tables it feeds.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from starstream import model
from starstream.functions import json_values as js
from starstream.functions.text import all_matches, case_when, is_one_of, quote
from starstream.model import ARRIVAL_ORDER, ServingTable, string_columns
from starstream.operators.envelope import raw_text_sql, decode
from starstream.operators.rows import extend, get_latest_per_key, project


def issue_sql(error_code: str, field_name: str) -> str:
    """Return SQL for an issue struct with an error code and field name."""
    return f"named_struct('error_code', {quote(error_code)}, 'field_name', {quote(field_name)})"


@dataclass(frozen=True)
class IdField:
    """A required string field. Explicit nulls are reported later, during validation."""

    name: str

    def members(self) -> dict[str, str]:
        return {self.name: "string"}

    def columns(self, target: ServingTable) -> dict[str, str]:
        return {self.name: raw_text_sql(f"fields.{self.name}")}

    def errors(self) -> list[tuple[str, str]]:
        is_missing = f"{self.name} IS NULL AND NOT {js.has_key('image', self.name)}"
        return [(is_missing, issue_sql("missing_field", self.name))]


@dataclass(frozen=True)
class IntegerField:
    """A required field that must parse as a 64-bit integer."""

    name: str

    def members(self) -> dict[str, str]:
        return {self.name: "variant"}

    def columns(self, target: ServingTable) -> dict[str, str]:
        return {self.name: js.as_integer(f"fields.{self.name}")}

    def errors(self) -> list[tuple[str, str]]:
        return [
            (f"fields.{self.name} IS NULL", issue_sql("missing_field", self.name)),
            (f"{self.name} IS NULL", issue_sql("bad_integer", self.name)),
        ]


@dataclass(frozen=True)
class TimestampField:
    """An optional timestamp mapped to ``column``; ``fallback`` is used if it is null or empty."""

    name: str
    column: str
    fallback: str | None = None

    def _falls_back(self) -> str:
        return f"coalesce({js.as_text(f'fields.{self.name}')}, '') = ''"

    def _value(self) -> str:
        primary = f"fields.{self.name}"
        return (
            f"IF({self._falls_back()}, fields.{self.fallback}, {primary})"
            if self.fallback
            else primary
        )

    def members(self) -> dict[str, str]:
        return {name: "variant" for name in (self.name, self.fallback) if name}

    def columns(self, target: ServingTable) -> dict[str, str]:
        parse = (
            js.as_date if target.columns[self.column] == "date" else js.as_utc_timestamp
        )
        return {self.column: parse(self._value())}

    def errors(self) -> list[tuple[str, str]]:
        error = issue_sql("bad_time", self.name)
        if self.fallback:
            error = f"IF({self._falls_back()}, {issue_sql('bad_time', self.fallback)}, {error})"
        return [(f"{self.column} IS NULL AND NOT {js.is_null(self._value())}", error)]


@dataclass(frozen=True, eq=False, kw_only=True)
class TableMapping:
    """A source-to-target mapping from one source table to a serving table.

    ``reads`` lists the fields that can cause a mapping error; only the first error is reported.
    The target's other text columns are copied from the fields of the same name. ``computed`` holds
    SQL templates over other ``{columns}``, and ``minimums`` holds the minimum valid values.
    """

    source_table: str
    target: ServingTable
    reads: tuple[IdField | IntegerField | TimestampField, ...]
    fact_prefix: str = ""
    computed: dict[str, str] = field(default_factory=dict)
    minimums: dict[str, int] = field(default_factory=dict)

    def members(self) -> dict[str, str]:
        """Return the names and data types of the fields to parse from the row image."""
        field_types = string_columns(*self.target.text_columns)
        for spec in self.reads:
            field_types.update(spec.members())
        return field_types

    def columns(self) -> dict[str, str]:
        """Return SQL for the target columns derived from the parsed row image, ``fields``."""
        columns = {
            name: raw_text_sql(f"fields.{name}") for name in self.target.text_columns
        }
        for spec in self.reads:
            columns.update(spec.columns(self.target))
        return columns | {
            name: sql.format(**columns) for name, sql in self.computed.items()
        }

    def first_error(self) -> str:
        return f"get({all_matches(error for spec in self.reads for error in spec.errors())}, 0)"


CUSTOMERS = TableMapping(
    source_table="customers", target=model.CUSTOMERS, reads=(IdField("customer_id"),)
)
PRODUCTS = TableMapping(
    source_table="products", target=model.PRODUCTS, reads=(IdField("product_id"),)
)
SUPPLIERS = TableMapping(
    source_table="suppliers", target=model.SUPPLIERS, reads=(IdField("supplier_id"),)
)
ORDER_ITEMS = TableMapping(
    source_table="order_items",
    target=model.ORDER_LINES,
    fact_prefix="order_line",
    reads=(
        IntegerField("quantity"),
        IntegerField("unit_price_cents"),
        TimestampField("ordered_at", "order_day"),
        IdField("order_item_id"),
        IdField("order_id"),
        IdField("product_id"),
    ),
    computed={"gross_amount_cents": "try_multiply({quantity}, {unit_price_cents})"},
    minimums={"quantity": 1, "unit_price_cents": 0, "gross_amount_cents": 0},
)
PAYMENTS = TableMapping(
    source_table="payments",
    target=model.PAYMENTS,
    fact_prefix="payment",
    reads=(
        TimestampField("paid_at", "payment_day", fallback="updated_at"),
        IdField("payment_id"),
        IdField("invoice_id"),
        IntegerField("amount_cents"),
    ),
    minimums={"amount_cents": 0},
)
REFUNDS = TableMapping(
    source_table="refunds",
    target=model.REFUNDS,
    fact_prefix="refund",
    reads=(
        TimestampField("refunded_at", "refund_day", fallback="updated_at"),
        IdField("refund_id"),
        IdField("payment_id"),
        IntegerField("amount_cents"),
    ),
    minimums={"amount_cents": 0},
)
STOCK_MOVEMENTS = TableMapping(
    source_table="stock_movements",
    target=model.MOVEMENTS,
    fact_prefix="inventory",
    reads=(
        TimestampField("movement_ts", "movement_ts"),
        IdField("movement_id"),
        IdField("product_id"),
        IdField("warehouse_id"),
        IntegerField("quantity"),
    ),
    minimums={"quantity": 1},
)
SUPPORT_TICKETS = TableMapping(
    source_table="support_tickets",
    target=model.SUPPORT_CASES,
    fact_prefix="support",
    reads=(
        TimestampField("opened_at", "opened_day"),
        IdField("ticket_id"),
        IdField("customer_id"),
        TimestampField("sla_due_at", "sla_due_at"),
        TimestampField("closed_at", "closed_at"),
    ),
)

STAR_MAPPINGS = (
    CUSTOMERS,
    PRODUCTS,
    ORDER_ITEMS,
    PAYMENTS,
    REFUNDS,
    STOCK_MOVEMENTS,
    SUPPORT_TICKETS,
)


def merge_columns_by_target(
    definitions: dict[TableMapping, dict[str, str]],
) -> dict[str, str]:
    """Merge each mapping's column definitions into CASE expressions on ``target_table``."""
    targets = defaultdict(lambda: defaultdict(list))
    for mapping, columns in definitions.items():
        for name, sql in columns.items():
            targets[name][sql].append(mapping.target.name)
    return {
        name: case_when(
            (is_one_of("target_table", names), sql) for sql, names in cases.items()
        )
        for name, cases in targets.items()
    }


def map_messages(
    log: DataFrame, mappings: Sequence[TableMapping] = STAR_MAPPINGS
) -> DataFrame:
    """Decode the log and add ``target_table``, its typed columns and the first ``mapping_error``.

    Events are routed by source table, regardless of topic. ``target_table`` is null if the source
    table has no mapping or the event has no row image.
    """
    field_types = {
        name: data_type
        for mapping in mappings
        for name, data_type in mapping.members().items()
    }
    routing_sql = case_when(
        (f"source_table = {quote(mapping.source_table)}", quote(mapping.target.name))
        for mapping in mappings
    )
    rows = decode(log, js.struct_type(field_types))
    rows = extend(
        rows,
        target_table=f"IF(kind = 'event' AND image IS NOT NULL, {routing_sql}, NULL)",
    )
    rows = extend(
        rows,
        **merge_columns_by_target({mapping: mapping.columns() for mapping in mappings}),
    )
    errors = merge_columns_by_target(
        {mapping: {"mapping_error": mapping.first_error()} for mapping in mappings}
    )
    return extend(rows, **errors)


def is_accepted_sql(table: ServingTable) -> str:
    """Return a SQL predicate matching validated messages to be written to ``table``."""
    return f"(stage = 'write' AND target_table = {quote(table.name)})"


def build_serving_rows(messages: DataFrame, mapping: TableMapping) -> DataFrame:
    """Build a serving row, with arrival-order columns, for each message accepted for a table.

    A fact's id is a hash of its business id and source position: a redelivered change maps to the
    same row, while each update, delete or snapshot adds a version. Null dates and timestamps in
    the primary key default to the event time.
    """
    table = mapping.target
    hash_inputs = f"{quote(mapping.fact_prefix)}, {table.business_id}, source_position"
    temporal_keys = [name for name in table.key if table.columns[name] != "string"]
    derived_columns = {
        **{name: f"coalesce({name}, event_ts)" for name in temporal_keys},
        "fact_id": f"sha2(concat_ws(':', {hash_inputs}), 256)",
        "source_topic": "topic",
        "deleted": "op = 'd'",
    }
    columns = {
        name: f"CAST({derived_columns.get(name, name)} AS {data_type})"
        for name, data_type in table.columns.items()
    }
    return project(messages.filter(is_accepted_sql(table)), *ARRIVAL_ORDER, **columns)


def serving_rows(messages: DataFrame, mapping: TableMapping) -> DataFrame:
    """Return a table's accepted rows, deduplicated by key to keep the latest arrival."""
    table = mapping.target
    return get_latest_per_key(
        build_serving_rows(messages, mapping), table.key
    ).selectExpr(*table.columns)
