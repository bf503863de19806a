"""Find and count stored rows that violate the load's validation rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starstream.functions.text import all_matches, is_one_of, quote
from starstream.model import (
    ALLOWED_VALUES,
    CUSTOMERS,
    MOVEMENTS,
    ORDER_LINES,
    PAYMENTS,
    PRODUCTS,
    REFUNDS,
    SERVING_TABLES,
    SUPPORT_CASES,
    ServingTable,
)
from starstream.operators.rows import project, aggregate_by, union_all
from starstream.sources.inputs import TableReader


def _any_null_sql(*columns: str) -> str:
    return " OR ".join(f"{name} IS NULL" for name in columns)


def _any_invalid_value_sql(*columns: str) -> str:
    return " OR ".join(
        f"NOT {is_one_of(name, ALLOWED_VALUES[name])}" for name in columns
    )


# Each finding counts the rows of one table that meet a condition.
FINDINGS = {
    "negative_payment_facts": (PAYMENTS, "amount_cents < 0"),
    "negative_refund_facts": (REFUNDS, "amount_cents < 0"),
    "null_customer_dimensions": (
        CUSTOMERS,
        _any_null_sql("hospital_name", "segment", "city", "country"),
    ),
    "null_product_dimensions": (
        PRODUCTS,
        _any_null_sql("sku", "product_name", "product_category", "supplier_id"),
    ),
    "null_order_dimensions": (
        ORDER_LINES,
        _any_null_sql("order_id", "order_item_id", "customer_id", "product_id"),
    ),
    "null_payment_dimensions": (
        PAYMENTS,
        _any_null_sql("payment_id", "invoice_id", "order_id", "customer_id"),
    ),
    "null_support_dimensions": (
        SUPPORT_CASES,
        _any_null_sql("ticket_id", "priority", "status"),
    ),
    "null_inventory_dimensions": (
        MOVEMENTS,
        _any_null_sql("movement_id", "warehouse_id"),
    ),
    "unknown_order_enums": (
        ORDER_LINES,
        _any_invalid_value_sql("order_status", "channel"),
    ),
    "unknown_payment_enums": (
        PAYMENTS,
        _any_invalid_value_sql("payment_status", "payment_method"),
    ),
    "unknown_refund_enums": (REFUNDS, _any_invalid_value_sql("refund_reason")),
    "unknown_support_enums": (
        SUPPORT_CASES,
        _any_invalid_value_sql("priority", "status"),
    ),
    "unknown_inventory_enums": (MOVEMENTS, _any_invalid_value_sql("movement_type")),
}


def get_finding_conditions(table: ServingTable) -> dict[str, str]:
    """Return the SQL condition for each finding on ``table``, keyed by finding name."""
    return {
        name: condition
        for name, (target_table, condition) in FINDINGS.items()
        if target_table is table
    }


def quality_findings(
    read_table: TableReader, tables: Sequence[ServingTable] = SERVING_TABLES
) -> DataFrame:
    """Return one row with the count of each finding on ``tables``, computed in a single pass."""
    flags = union_all(
        project(read_table(table), **get_finding_conditions(table)) for table in tables
    )
    finding_names = [
        name for name, (target_table, _) in FINDINGS.items() if target_table in tables
    ]
    return aggregate_by(flags, **{name: f"count_if({name})" for name in finding_names})


def get_rows_with_findings(read_table: TableReader) -> DataFrame:
    """Return each stored row once per matching ``finding``, with its full ``primary_key``."""

    def get_table_findings(table: ServingTable) -> DataFrame:
        findings_sql = all_matches(
            (sql, quote(name)) for name, sql in get_finding_conditions(table).items()
        )
        key_columns_sql = ", ".join(f"string({name}) AS {name}" for name in table.key)
        return project(
            read_table(table),
            f"explode({findings_sql}) AS finding",
            **table.common_columns,
            source_position="source_position",
            primary_key=f"to_json(struct({key_columns_sql}))",
        )

    return union_all(map(get_table_findings, SERVING_TABLES))
