"""DuckDB SQL equivalents of the purge queries."""

from starstream.model import FACT_TABLES, ServingTable
from starstream.queries.reports_sql import current_facts_sql

_TEST_ROWS = {
    "fact_payment_by_day": "starts_with(payment_id, 'PAY-ANOM-')",
    "fact_support_case_by_customer": "starts_with(ticket_id, 'TCK-ANOM-')",
}

PURGE_FACTS_BY_PREFIX = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS target_table, count(*) AS rows_before,
        count(*) FILTER ({_TEST_ROWS.get(table.name, "false")}) AS deleted_rows,
        rows_before - deleted_rows AS rows_after, 0::BIGINT AS matching_after
    FROM {table.name}""" for table in FACT_TABLES)

PURGE_FACTS_BY_POSITION = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS target_table, fact_id, {table.row_day}::DATE AS row_day,
        {table.business_id} AS business_id, {table.measure}::BIGINT AS measure, source_position
    FROM {table.name}
    WHERE source_position IN ('lsn:7004821|tx:700', 'file:binlog.000007|pos:4821', 'unknown')"""
    for table in FACT_TABLES
)


def _select_retained_facts(table: ServingTable) -> str:
    return f"""
    SELECT '{table.name}' AS target_table, fact_id, {table.business_id} AS business_id,
        {table.row_day}::DATE AS row_day, {table.measure}::BIGINT AS measure, event_ts, versions
    FROM {current_facts_sql(table.name, table.business_id, *table.key)}"""


DEDUPE_FACT_VERSIONS = " UNION ALL ".join(map(_select_retained_facts, FACT_TABLES))

PURGE_SOURCE_TEST_ROWS = """
SELECT data_collection, count(*) AS rows_before,
    count(*) FILTER (
        data_collection = 'billing.payments' AND starts_with(row_key, 'PAY-ANOM-')
        OR data_collection = 'engagement.support_tickets' AND starts_with(row_key, 'TCK-ANOM-')
    ) AS deleted_rows,
    rows_before - deleted_rows AS rows_after
FROM source_rows
GROUP BY data_collection
"""
