"""Validate and flatten saved dashboard snapshots, which may be stale, partial or invalid JSON."""

import time
from collections.abc import Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starstream.functions import json_values as js
from starstream.functions import times
from starstream.functions.text import all_matches, case_when, first_non_empty, quote
from starstream.operators.rows import extend, block_filter_pushdown, project
from starstream.plans.checks import STATUSES
from starstream.session import allow_duplicate_json_keys, create_small_df
from starstream.settings import require_whole_number
from starstream.sources import files
from starstream.sources.inputs import DASHBOARD_SNAPSHOTS

MAX_SNAPSHOT_AGE_SECONDS = 300

_SNAPSHOT_SCHEMA = js.struct_type(
    dict.fromkeys(("generatedAt", "summary", "dataQuality"), "variant")
)


def read_snapshot_files(
    spark: SparkSession, paths: Sequence[str], now: datetime
) -> DataFrame:
    """Read one snapshot per file, using the path as its ID and ``now`` as its fetch time."""
    return project(
        spark.read.text(list(paths), wholetext=True),
        snapshot_id="_metadata.file_path",
        fetched_at=times.literal(now),
        body_json="value",
    )


def _field_or_unknown_sql(object_sql: str, field_name: str) -> str:
    return first_non_empty(js.as_text(f"{object_sql}['{field_name}']"), "'unknown'")


def _parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """Add ``document``, ``quality``, ``overall`` and ``checks``; type mismatches become null."""
    allow_duplicate_json_keys(snapshots.sparkSession)
    check_sql = f"""IF(entry IS NULL, NULL, struct(
        {_field_or_unknown_sql("entry", "name")} AS name,
        {_field_or_unknown_sql("entry", "status")} AS status,
        entry['details'] AS details))"""
    entries_sql = f"""transform({js.as_list("quality['checks']")}, item -> {js.as_object("item")})"""
    parsed_df = block_filter_pushdown(
        extend(snapshots, document=js.parse("body_json", _SNAPSHOT_SCHEMA)), "document"
    )
    parsed_df = extend(parsed_df, quality=js.as_object("document.dataQuality"))
    return extend(
        parsed_df,
        overall=_field_or_unknown_sql("quality", "overallStatus"),
        checks=f"transform({entries_sql}, entry -> {check_sql})",
    )


def apply_quality_gate(
    snapshots: DataFrame,
    max_age_seconds: int = MAX_SNAPSHOT_AGE_SECONDS,
    allow_warnings: bool = False,
) -> DataFrame:
    """Validate each snapshot as of its fetch time, returning ``passed`` and its ``failures``."""
    require_whole_number("max_age_seconds", max_age_seconds)
    accepted_statuses_sql = "('pass', 'warn')" if allow_warnings else "('pass')"
    has_timestamp_sql = js.is_number("document.generatedAt")
    age_sql = f"{times.epoch_micros('fetched_at')} / 1e6 - try_cast(document.generatedAt AS DOUBLE)"
    document_failures_sql = all_matches(
        [
            (f"NOT {has_timestamp_sql}", "'no_generated_at'"),
            (f"{has_timestamp_sql} AND {age_sql} >= {max_age_seconds + 1}", "'stale'"),
            ("quality IS NULL", "'no_quality_report'"),
            (
                f"quality IS NOT NULL AND overall NOT IN {accepted_statuses_sql}",
                "concat('overall_', IF(overall IN ('fail', 'warn'), overall, 'invalid'))",
            ),
            (
                "quality IS NOT NULL AND coalesce(array_size(checks), 0) = 0",
                "'no_checks'",
            ),
        ]
    )
    failure_reason_sql = case_when(
        [
            ("entry IS NULL", "'bad_entry'"),
            (f"entry.status IN {accepted_statuses_sql}", "NULL"),
            ("entry.status = 'fail'", "concat('failed:', entry.name)"),
            ("entry.status = 'warn'", "concat('warning:', entry.name)"),
        ],
        default="concat('invalid:', entry.name)",
    )
    check_failures_sql = f"coalesce(array_compact(transform(checks, entry -> {failure_reason_sql})), array())"
    failures_sql = f"IF(document IS NULL, array('not_an_object'), concat({document_failures_sql}, {check_failures_sql}))"
    results_df = project(
        _parse_snapshots(snapshots), "snapshot_id", failures=failures_sql
    )
    return results_df.selectExpr(
        "snapshot_id", "size(failures) = 0 AS passed", "failures"
    )


def get_quality_gate_failures(
    spark: SparkSession, quality_report: dict[str, Any]
) -> list[str]:
    """Return the quality gate failures for a fresh snapshot of this report; empty if it passes."""
    body = files.to_json({"generatedAt": time.time(), "dataQuality": quality_report})
    snapshot = {"fetched_at": times.as_utc(), "body_json": body}
    return (
        apply_quality_gate(
            create_small_df(spark, [snapshot], DASHBOARD_SNAPSHOTS.schema)
        )
        .first()
        .failures
    )


def _metric_sql(
    name: str, value: str, label: str = "''", check_name: str = "''"
) -> str:
    return f"""struct('{name}' AS metric_name, {check_name} AS check_name, {label} AS label,
        CAST({value} AS DOUBLE) AS metric_value)"""


def _status_metrics_sql(name: str, status: str, check_name: str = "''") -> str:
    metric_exprs = (
        _metric_sql(name, f"{status} = {status_literal}", status_literal, check_name)
        for status_literal in map(quote, STATUSES)
    )
    return f"array({', '.join(metric_exprs)})"


def _object_entries_sql(value: str) -> str:
    return f"coalesce(map_entries({js.as_object(value)}), array())"


def extract_snapshot_metrics(snapshots: DataFrame) -> DataFrame:
    """Flatten snapshot timestamps, totals, statuses and numeric check details into metric rows."""
    field_value_sql = f"coalesce({js.as_number('member.value')}, 0)"
    generated_at_sql = f"coalesce({js.as_number('document.generatedAt')}, 0)"
    summary_metric_sql = _metric_sql("summary_value", field_value_sql, "member.key")
    passed_metric_sql = _metric_sql(
        "data_quality_check_passed",
        "entry.status = 'pass'",
        "entry.status",
        "entry.name",
    )
    detail_metric_sql = _metric_sql(
        "data_quality_check_detail_value", field_value_sql, "member.key", "entry.name"
    )
    numeric_details_sql = f"filter({_object_entries_sql('entry.details')}, member -> {js.is_number('member.value')})"
    check_metrics_sql = f"""concat(
        array({passed_metric_sql}),
        {_status_metrics_sql("data_quality_check_status", "entry.status", "entry.name")},
        transform({numeric_details_sql}, member -> {detail_metric_sql}))"""
    document_metrics_sql = f"""concat(
        array({_metric_sql("snapshot_generated_at_seconds", generated_at_sql)}),
        transform({_object_entries_sql("document.summary")}, member -> {summary_metric_sql}),
        {_status_metrics_sql("data_quality_overall_status", "overall")},
        coalesce(flatten(transform(array_compact(checks), entry -> {check_metrics_sql})), array()))"""
    api_up_metric_sql = _metric_sql("dashboard_api_up", "document IS NOT NULL")
    return _parse_snapshots(snapshots).selectExpr(
        "snapshot_id",
        f"inline(concat(array({api_up_metric_sql}), IF(document IS NULL, array(), {document_metrics_sql})))",
    )
