"""Governance of the serving tables: completeness, lineage and masked exports."""

from functools import partial

from pyspark.sql import DataFrame

from starstream.functions.text import is_blank, is_one_of, quote
from starstream.model import (
    ALLOWED_VALUES,
    ORDER_LINES,
    PAYMENTS,
    SERVING_TABLES,
    SUPPORT_CASES,
    ServingTable,
    TableSpec,
    string_columns,
)
from starstream.operators.contracts import explode_contract_topics
from starstream.operators.rows import extend, project, aggregate_by, union_all
from starstream.operators.versions import union_serving_tables
from starstream.session import run_concurrently, create_small_df
from starstream.sources.inputs import TableReader
from starstream.sources.warehouse import Warehouse

OPTIONAL_COLUMNS = {ORDER_LINES: ("channel", "order_status")}
MASKED_CLASS = "customer_reference"
EXPORTED_TABLES = (ORDER_LINES, PAYMENTS, SUPPORT_CASES)
# Session config key for the masking salt. Spark redacts values whose key contains "secret".
SALT_CONFIG_KEY = "spark.starstream.masking.secret"


def _compute_table_completeness(df: DataFrame, table: ServingTable) -> DataFrame:
    required = [
        name for name in table.columns if name not in OPTIONAL_COLUMNS.get(table, ())
    ]
    if missing := [name for name in required if name not in df.columns]:
        raise ValueError(
            f"{table.name} lacks the required columns {', '.join(missing)}"
        )

    def column_stats_sql(name: str) -> str:
        is_string = table.columns[name] == "string"
        blank_rows = (
            f"count_if({name} IS NOT NULL AND {is_blank(name)})" if is_string else "0L"
        )
        return f"""struct('{name}' AS column_name, {name in table.key} AS is_key,
            count(*) AS total_rows, count(*) - count({name}) AS null_rows,
            {blank_rows} AS blank_rows)"""

    column_stats = aggregate_by(
        df, columns=f"array({', '.join(map(column_stats_sql, required))})"
    )
    return column_stats.selectExpr(
        f"{quote(table.name)} AS target_table", "inline(columns)"
    )


def compute_target_completeness(read_table: TableReader) -> DataFrame:
    """Count null and blank values per required serving column, and duplicate keys per table.

    ``read_table`` must return the columns actually stored, or missing columns will go undetected.
    """
    tables = {table: read_table(table) for table in SERVING_TABLES}
    column_stats = union_all(
        _compute_table_completeness(df, table) for table, df in tables.items()
    )
    keys = union_all(
        project(df, *table.key, target_table=quote(table.name))
        for table, df in tables.items()
    )
    key_counts = aggregate_by(keys, *keys.columns, copies="count(*)")
    duplicate_counts = aggregate_by(
        key_counts, "target_table", repeated_keys="count_if(copies > 1)"
    )
    return extend(
        column_stats.join(duplicate_counts, "target_table", "left"),
        repeated_keys="coalesce(repeated_keys, 0)",
    )


def build_serving_lineage(read_table: TableReader, contracts: DataFrame) -> DataFrame:
    """Count rows per serving table and source topic, joined to the topic's contract and owner."""
    tables = {table: read_table(table) for table in SERVING_TABLES}
    topic_stats = aggregate_by(
        union_serving_tables(tables, "target_table", "source_topic", "event_ts"),
        "target_table",
        "source_topic",
        row_count="count(*)",
        first_event_ts="min(event_ts)",
        last_event_ts="max(event_ts)",
    )
    owners = project(
        explode_contract_topics(contracts),
        "source_id",
        "owner_application",
        source_topic="topic",
        contracted_table="target_table",
    )
    return project(
        topic_stats.join(owners, "source_topic", "left"),
        "target_table",
        "source_topic",
        "source_id",
        "owner_application",
        "row_count",
        "first_event_ts",
        "last_event_ts",
        as_contracted="contracted_table <=> target_table",
    )


def get_export_table_spec(table: ServingTable) -> TableSpec:
    """Return the table spec for a fact table's export."""
    columns = {
        **string_columns("target_table", "fact_id"),
        "row_day": "date",
        "measure": "bigint",
        **string_columns("customer_token", "payment_method"),
    }
    return TableSpec(name=f"export_{table.name}", columns=columns)


def export_masked_facts(
    read_table: TableReader, contracts: DataFrame, salt: str, destination: Warehouse
) -> DataFrame:
    """Export masked fact tables for broad access and return the written rows.

    If a contract classifies a table's customer IDs as PII, each is replaced with a salted hash.
    Tokens are deterministic, so the exports can still be joined. The salt is not stored with the
    exports. Payment methods outside the allowed values may contain free text and are set to null.
    """
    if not salt:
        raise ValueError(f"masking needs a salt; set {SALT_CONFIG_KEY}")
    pii_contracts = contracts.filter(f"array_contains(pii_classes, '{MASKED_CLASS}')")
    masked_tables = {name for (name,) in pii_contracts.select("target_table").collect()}
    # Pass the salt as a scalar subquery rather than a literal to keep it out of logged query plans.
    salt_subquery = create_small_df(
        destination.spark, [{"salt": salt}], "salt string"
    ).scalar()
    token_sql = "sha2(concat(salt, customer_id), 256)"
    is_allowed_method = is_one_of("payment_method", ALLOWED_VALUES["payment_method"])

    def export_table(table: ServingTable) -> DataFrame:
        method_sql = (
            f"IF({is_allowed_method}, payment_method, NULL)"
            if table is PAYMENTS
            else "NULL"
        )
        export_rows = project(
            read_table(table).withColumn("salt", salt_subquery),
            "fact_id",
            **table.common_columns,
            customer_token=token_sql if table.name in masked_tables else "customer_id",
            payment_method=f"CAST({method_sql} AS STRING)",
        )
        return destination.table(get_export_table_spec(table)).rewrite(export_rows)

    export_tasks = {table: partial(export_table, table) for table in EXPORTED_TABLES}
    return union_all(run_concurrently(destination.spark, export_tasks).values())
