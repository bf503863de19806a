"""DuckDB reference SQL for the log queries that do not parse JSON."""

COMPACT_LOG = """
SELECT topic, msg_partition, msg_offset, arrived_at, octet_length(msg_value) AS value_bytes,
    count(*) OVER (PARTITION BY topic, msg_key) - 1 AS superseded
FROM (SELECT DISTINCT * FROM change_log WHERE msg_key IS NOT NULL)
QUALIFY msg_value IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY topic, msg_key ORDER BY arrived_at DESC, msg_partition DESC, msg_offset DESC)
"""

ARCHIVE_RAW_LOG = """
SELECT topic, arrived_at::DATE AS arrival_day, msg_partition, count(*) AS messages,
    count(*) - count(msg_value) AS tombstones,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM (SELECT DISTINCT * FROM change_log)
GROUP BY 1, 2, 3
"""

LOG_OFFSET_GAPS = """
SELECT topic, msg_partition, lag(msg_offset) OVER along + 1 AS first_missing_offset,
    msg_offset - 1 AS last_missing_offset,
    lag(arrived_at) OVER along AS arrived_before, arrived_at AS arrived_after
FROM change_log
WINDOW along AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
QUALIFY first_missing_offset <= last_missing_offset
"""
