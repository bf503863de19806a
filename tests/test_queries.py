"""Test each query against its SQL or brute-force reference. ``--data`` selects input folders."""

import math
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from starstream.queries import (
    governance_sql,
    log_sql,
    quality_sql,
    recovery_sql,
    reports_sql,
)
from starstream.queries.catalog import all_queries
from starstream.sources.inputs import table_path
from tests.awkward_data import INPUT_TABLES
from tests.brute_force import auditing, loading, monitoring
from tests.comparing import CollectedFrame, assert_same_rows, collect_dicts

QUERIES = all_queries()
SQL_REFERENCES = {
    name: getattr(module, name.upper())
    for module in (governance_sql, log_sql, quality_sql, recovery_sql, reports_sql)
    for name in QUERIES
    if hasattr(module, name.upper())
}
BRUTE_FORCE_REFERENCES = {
    name: getattr(module, name)
    for module in (auditing, loading, monitoring)
    for name in QUERIES
    if hasattr(module, name)
}
# Approximate or heuristic queries, covered by dedicated tests.
INEXACT_QUERIES = {
    "capture_lag_percentiles",
    "distinct_changed_keys",
    "dead_letter_rate_baseline",
    "unhealthy_key_customers",
}
# Leading sort columns of each sorted report.
SORT_COLUMNS = {
    "revenue_by_day": ["order_day"],
    "payment_health_by_day": ["payment_day", "payment_status"],
    "support_risk_by_customer": ["opened_day", "ticket_count"],
    "support_risk_by_day": ["opened_day", "ticket_count"],
    "inventory_by_product": ["net_units", "product_id"],
    "order_to_cash": ["open_amount"],
    "top_open_orders": ["list_rank"],
}


def run_sql(folder, sql):
    with duckdb.connect() as conn:
        for table in INPUT_TABLES:
            path = table_path(folder.path, table)
            conn.execute(f"CREATE VIEW {table.name} AS SELECT * FROM '{path}'")
        result = conn.execute(sql)
        columns = [column[0] for column in result.description]
        return columns, [dict(zip(columns, row)) for row in result.fetchall()]


@pytest.fixture(scope="module")
def run_query(request, spark, folder):
    """Yield a query runner, precomputing results for the selected tests in a thread pool."""

    def execute_query(name):
        result = QUERIES[name](spark, folder.path)
        return CollectedFrame(result.columns, result.collect())

    selected_queries = [
        item.callspec.params.get("name")
        for item in request.session.items
        if "run_query" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=3)
    futures = {
        name: pool.submit(execute_query, name)
        for name in dict.fromkeys(selected_queries)
        if name
    }
    yield lambda name: (
        futures[name].result() if name in futures else execute_query(name)
    )
    pool.shutdown(cancel_futures=True)


def test_every_query_has_test_coverage():
    assert set(QUERIES) == {*SQL_REFERENCES, *BRUTE_FORCE_REFERENCES, *INEXACT_QUERIES}


@pytest.mark.parametrize("name", SQL_REFERENCES)
def test_query_matches_reference_sql(run_query, folder, name):
    result = run_query(name)
    columns, expected = run_sql(folder, SQL_REFERENCES[name])
    assert result.columns == columns
    assert_same_rows(result, expected)
    if name in SORT_COLUMNS:
        actual = collect_dicts(result)
        for column in SORT_COLUMNS[name]:
            assert [row[column] for row in actual] == [row[column] for row in expected]


@pytest.mark.parametrize("name", BRUTE_FORCE_REFERENCES)
def test_query_matches_brute_force(run_query, folder, name):
    result = run_query(name)
    compared_columns = [column for column in result.columns if column != "error_text"]
    assert_same_rows(result, BRUTE_FORCE_REFERENCES[name](folder), compared_columns)


def test_lag_percentile_rank_error_is_within_half_percent(run_query, folder):
    exact_lags = auditing.capture_lags(folder)
    rows = collect_dicts(run_query("capture_lag_percentiles"))
    assert len(rows) == len(exact_lags)
    for row in rows:
        lags = exact_lags[row["topic"], row["arrival_day"]]
        assert (row["event_count"], row["max_lag_ms"]) == (len(lags), lags[-1])
        for percentile in (50, 95, 99):
            min_rank = max(math.floor((percentile - 0.5) / 100 * len(lags)), 1)
            max_rank = math.ceil((percentile + 0.5) / 100 * len(lags))
            assert row[f"p{percentile}_lag_ms"] in lags[min_rank - 1 : max_rank]


def test_distinct_key_estimates_are_within_five_percent(run_query, folder):
    exact_counts = auditing.key_counts(folder)
    rows = collect_dicts(run_query("distinct_changed_keys"))
    assert len(rows) == len(exact_counts)
    for row in rows:
        message_count, daily_keys, cumulative_keys = exact_counts[
            row["topic"], row["arrival_day"]
        ]
        assert row["messages"] == message_count
        assert row["keys_that_day"] == pytest.approx(daily_keys, rel=0.05)
        assert row["keys_to_date"] == pytest.approx(cumulative_keys, rel=0.05)


def test_baseline_counts_match_daily_dead_letter_counts(run_query, folder):
    result = run_query("dead_letter_rate_baseline")
    compared_columns = ["topic", "arrival_day", "messages", "dead_letters"]
    assert_same_rows(result, loading.dead_letters_by_day(folder), compared_columns)
    for row in collect_dicts(result):
        assert not row["is_alert"] or row["dead_letter_rate"] > row["baseline_rate"]


def test_key_customers_are_ranked_by_value_at_risk(run_query):
    rows = collect_dicts(run_query("unhealthy_key_customers"))
    assert [row["risk_rank"] for row in rows] == list(range(1, len(rows) + 1))
    values_at_risk = [row["value_at_risk"] for row in rows]
    assert values_at_risk == sorted(values_at_risk, reverse=True)
    assert all(
        row["reasons"] and row["value_at_risk"] <= row["order_value"] for row in rows
    )
