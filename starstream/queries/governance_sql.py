"""DuckDB reference SQL for the governance queries that do not parse JSON."""

from starstream.model import (
    ORDER_LINES,
    PAYMENTS,
    SERVING_TABLES,
    SUPPORT_CASES,
    ServingTable,
)

_COVERAGE = """(
    SELECT DISTINCT source_id, owner_application, materialization, target_table AS feeds,
        prefix || '.' || data_collection AS topic
    FROM (SELECT *, unnest(topic_prefixes) AS prefix FROM source_contracts))"""

TOPIC_CONTRACT_MATCH = rf"""
WITH topics AS (
    SELECT topic, source_id, materialization,
        if(source_id IS NULL, 'no_contract', 'matched') AS status, messages,
        regexp_matches(topic, '^cdc\.(local|prod)\.shop\.(postgres|mysql|mongo|oracle)\.')
            AS well_named
    FROM (
        SELECT topic, count(DISTINCT (msg_partition, msg_offset)) AS messages
        FROM change_log GROUP BY topic) traffic
    LEFT JOIN {_COVERAGE} coverage USING (topic))
SELECT * FROM topics
UNION ALL
SELECT NULL, source_id, materialization, 'no_traffic', 0, NULL
FROM source_contracts ANTI JOIN topics USING (source_id)
"""

_SPACE = r"[\pZ\x{09}-\x{0d}\x{85}]*"


def _column_completeness_sql(table: ServingTable, column: str) -> str:
    is_blank = f"regexp_full_match(lower({column}), '{_SPACE}(none|null)?{_SPACE}')"
    duplicate_keys_sql = f"SELECT 1 FROM {table.name} GROUP BY {', '.join(table.key)} HAVING count(*) > 1"
    return f"""
    SELECT '{table.name}' AS target_table, '{column}' AS column_name,
        {column in table.key} AS is_key, count(*) AS total_rows,
        count(*) FILTER ({column} IS NULL) AS null_rows,
        count(*) FILTER ({is_blank if table.columns[column] == "string" else "false"}) AS blank_rows,
        (SELECT count(*) FROM ({duplicate_keys_sql})) AS repeated_keys
    FROM {table.name}"""


TARGET_COMPLETENESS = " UNION ALL ".join(
    _column_completeness_sql(table, column)
    for table in SERVING_TABLES
    for column in table.columns
    if column not in ("channel", "order_status")
)

_LINEAGE = " UNION ALL ".join(
    f"SELECT '{table.name}' AS target_table, source_topic, event_ts FROM {table.name}"
    for table in SERVING_TABLES
)
SERVING_LINEAGE = f"""
SELECT target_table, source_topic, source_id, owner_application, count(*) AS row_count,
    min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts,
    coalesce(bool_or(feeds = target_table), false) AS as_contracted
FROM ({_LINEAGE}) stored LEFT JOIN {_COVERAGE} coverage ON source_topic = topic
GROUP BY 1, 2, 3, 4
"""

_KNOWN_METHOD = (
    "if(payment_method IN ('card', 'wire', 'insurance'), payment_method, NULL)"
)
MASKED_FACT_EXPORT = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS target_table, fact_id, {table.row_day} AS row_day,
        {table.measure}::BIGINT AS measure,
        CASE WHEN EXISTS (
            SELECT 1 FROM source_contracts c WHERE c.target_table = '{table.name}'
                AND list_contains(pii_classes, 'customer_reference'))
        THEN sha256('export-v1:' || customer_id) ELSE customer_id END AS customer_token,
        {_KNOWN_METHOD if table is PAYMENTS else "NULL::VARCHAR"} AS payment_method
    FROM {table.name}""" for table in (ORDER_LINES, PAYMENTS, SUPPORT_CASES))
