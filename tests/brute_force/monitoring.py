"""Reference queries on metric samples and dashboard snapshots, evaluated per tick or document."""

import math
from collections import defaultdict
from datetime import timedelta
from functools import cache
from itertools import groupby, pairwise

from tests.brute_force.reading import (
    EPOCH,
    as_dict,
    group_rows,
    parse_json_object,
    text,
)

TICK = timedelta(seconds=15)
RANGE = timedelta(minutes=5)
STATUSES = ("pass", "warn", "fail")


def _read_series(folder):
    """Yield each series with its finite samples, deduplicated and sorted by time."""
    rows = folder.rows("metric_samples")
    valid = [
        r
        for r in rows
        if r["sample_value"] is not None and math.isfinite(r["sample_value"])
    ]
    for group in group_rows(valid, "deployment", "metric_name", "label_json"):
        yield group[0], sorted(
            {(row["scraped_at"], row["sample_value"]) for row in group}
        )


def _increase(values):
    return sum((new if new < old else new - old for old, new in pairwise(values)), 0.0)


def _is_counter(series):
    return series["metric_name"].endswith(("_total", "_sum", "_count"))


@cache
def _tick_points(folder):
    """Return one point per series and tick that has a sample in its lookback window."""
    points = []
    for series, samples in _read_series(folder):
        labels = defaultdict(str)
        for name, value in (parse_json_object(series["label_json"]) or {}).items():
            labels[name] = text(value) or ""
        tick = samples[0][0] - (samples[0][0] - EPOCH) % TICK
        while tick - RANGE < samples[-1][0]:
            if values := [value for ts, value in samples if tick - RANGE < ts <= tick]:
                point = {"tick_at": tick, "labels": labels, "value": values[-1]}
                point |= {"sample_count": len(values), "increase": _increase(values)}
                points.append(series | point)
            tick += TICK
    return points


def _metric_values_by_tick(folder, metric, /, by="", **matching):
    """Group a metric's values by (deployment, label text, tick)."""
    values_by_key = defaultdict(list)
    for point in _tick_points(folder):
        labels = point["labels"]
        if point["metric_name"] == metric and all(
            labels[k] == v for k, v in matching.items()
        ):
            label_text = "|".join(labels[name] for name in by.split())
            values_by_key[point["deployment"], label_text, point["tick_at"]].append(
                point["value"]
            )
    return values_by_key


def _increases(folder, metric):
    return {
        (point["deployment"], point["label_json"], point["tick_at"]): point["increase"]
        for point in _tick_points(folder)
        if point["metric_name"] == metric and point["sample_count"] > 1
    }


def _build_alerts(name, active_keys, hold_minutes, severity="warning"):
    indexed_keys = enumerate(sorted(active_keys))
    for _, run in groupby(
        indexed_keys, lambda item: (*item[1][:2], item[1][2] - item[0] * TICK)
    ):
        keys = [key for _, key in run]
        deployment, label_text, active_from = keys[0]
        fired_at = active_from + timedelta(minutes=hold_minutes)
        last_active_at = keys[-1][2]
        if fired_at <= last_active_at:
            yield {
                "deployment": deployment,
                "alert_name": name,
                "label_text": label_text,
                "severity": severity,
                "active_from": active_from,
                "fired_at": fired_at,
                "last_active_at": last_active_at,
                "cells": keys,
            }


def counter_rates(folder):
    return [
        point | {"rate_per_second": point["increase"] / 300}
        for point in _tick_points(folder)
        if _is_counter(point)
        and point["tick_at"].second == 0
        and point["sample_count"] > 1
    ]


def counter_totals(folder):
    counters = [
        series | {"values": [value for _, value in samples]}
        for series, samples in _read_series(folder)
        if _is_counter(series)
    ]
    for group in group_rows(counters, "deployment", "metric_name"):
        histories = [series["values"] for series in group]
        yield group[0] | {
            "series_count": len(group),
            "latest_total": sum(values[-1] for values in histories),
            "total_increase": sum(map(_increase, histories)),
            "restarts": sum(
                new < old for values in histories for old, new in pairwise(values)
            ),
        }


def monitoring_panels(folder):
    for panel, metric, by, aggregate in (
        ("connectors_running", "connector_running", "", min),
        ("consumer_lag", "consumergroup_lag", "consumergroup topic", sum),
        ("source_lag", "source_lag_milliseconds", "connector", max),
        ("write_latency_max", "write_latency_seconds_max", "", max),
    ):
        for key, values in _metric_values_by_tick(folder, metric, by).items():
            key_fields = dict(zip(("deployment", "label_text", "tick_at"), key))
            if key_fields["tick_at"].second == 0:
                yield key_fields | {"panel": panel, "panel_value": aggregate(values)}


def counter_growth_alerts(folder):
    for name, metric in (
        ("dlq_records", "dlq_records_total"),
        ("validation_rejects", "validation_rejects_total"),
        ("dlq_spike", "quality_dlq_records_total"),
        ("quarantine_spike", "quality_quarantine_records_total"),
    ):
        growing = [
            key for key, increase in _increases(folder, metric).items() if increase > 0
        ]
        yield from _build_alerts(name, growing, 0)


def mean_write_latency(folder):
    writes = _increases(folder, "write_latency_seconds_count")
    for key, seconds in _increases(folder, "write_latency_seconds_sum").items():
        key_fields = dict(zip(("deployment", "label_json", "tick_at"), key))
        if key_fields["tick_at"].second == 0 and writes.get(key, 0) > 0:
            yield key_fields | {
                "writes": writes[key],
                "mean_seconds": seconds / writes[key],
            }


def write_latency_alerts(folder):
    writes = _increases(folder, "write_latency_seconds_count")
    high_latencies = {
        key: seconds / writes[key]
        for key, seconds in _increases(folder, "write_latency_seconds_sum").items()
        if seconds > writes.get(key, 0) > 0
    }
    for alert in _build_alerts("write_latency_high", high_latencies, 5):
        yield alert | {"peak_seconds": max(map(high_latencies.get, alert["cells"]))}


def availability_alerts(folder):
    for name, metric, selector, hold_minutes, severity in (
        ("connect_down", "connect_up", {}, 1, "critical"),
        (
            "connector_not_running",
            "connector_running",
            {"by": "connector"},
            2,
            "critical",
        ),
        (
            "connector_task_not_running",
            "connector_task_running",
            {"by": "connector task"},
            2,
            "critical",
        ),
        ("transformer_down", "up", {"job": "transformer"}, 2, "critical"),
        ("log_exporter_down", "up", {"job": "log-exporter"}, 2, "critical"),
        ("dashboard_api_down", "dashboard_api_up", {}, 1, "warning"),
        ("capture_metrics_down", "capture_metrics_up", {}, 2, "warning"),
    ):
        values = _metric_values_by_tick(folder, metric, **selector)
        yield from _build_alerts(
            name,
            [key for key in values if max(values[key]) == 0],
            hold_minutes,
            severity,
        )


def _source_lag_alerts(folder):
    lags = _metric_values_by_tick(folder, "source_lag_milliseconds", "connector")
    return _build_alerts(
        "source_lag_high", [key for key in lags if max(lags[key]) > 60000], 5
    )


def lag_alerts(folder):
    lags = _metric_values_by_tick(
        folder, "consumergroup_lag", "consumergroup", consumergroup="transformer"
    )
    yield from _build_alerts(
        "consumer_lag_high", [key for key in lags if sum(lags[key]) > 1000], 5
    )
    yield from _source_lag_alerts(folder)


def lag_growth_alerts(folder):
    values_by_key = _metric_values_by_tick(
        folder, "consumergroup_lag", by="consumergroup"
    )
    lags = {key: math.fsum(values) for key, values in values_by_key.items()}
    growing = [
        key
        for key in lags
        if lags[key] > lags.get((*key[:2], key[2] - RANGE), math.inf)
    ]
    for alert in _build_alerts("consumer_lag_growing", growing, 0):
        pending_until = alert["active_from"] + timedelta(minutes=15)
        fired_at = pending_until if pending_until <= alert["last_active_at"] else None
        yield alert | {
            "fired_at": fired_at,
            "peak_lag": max(map(lags.get, alert["cells"])),
        }


def status_panels(folder):
    minute_points = [
        point for point in _tick_points(folder) if point["tick_at"].second == 0
    ]
    for points in group_rows(minute_points, "deployment", "metric_name", "label_json"):
        labels = points[0]["labels"]
        match points[0]["metric_name"], labels["metric"]:
            case "dashboard_api_up", _:
                panel, label_text = "dashboard_api", ""
            case "connector_task_running", _:
                panel = "connector_tasks"
                label_text = f"{labels['connector']}|{labels['task']}"
            case (
                "summary_value",
                "grossRevenue" | "orderLines" | "paymentAmount" | "openAmount",
            ):
                panel, label_text = "headline", labels["metric"]
            case _:
                continue
        for point in points:
            panel_fields = {
                "panel": panel,
                "label_text": label_text,
                "panel_value": point["value"],
            }
            yield point | panel_fields | {"is_latest": point is points[-1]}


def stream_lag_alerts(folder):
    for alert in _source_lag_alerts(folder):
        key_fields = {
            "deployment": alert["deployment"],
            "connector": alert["label_text"],
        }
        yield key_fields | {"notice": "firing", "notice_at": alert["fired_at"]}
        yield key_fields | {
            "notice": "resolved",
            "notice_at": alert["last_active_at"] + TICK,
        }


def dashboard_alerts(folder):
    def keys_with_value(value, metric, /, **matching):
        return {
            key
            for key, values in _metric_values_by_tick(
                folder, metric, **matching
            ).items()
            if value in values
        }

    generated_at = _metric_values_by_tick(folder, "snapshot_generated_at_seconds")
    stale = {
        k
        for k, v in generated_at.items()
        if (k[2] - EPOCH).total_seconds() - min(v) > 300
    }
    status_metric = "data_quality_overall_status"
    yield from _build_alerts(
        "snapshot_stale", stale & keys_with_value(1, "dashboard_api_up"), 2
    )
    yield from _build_alerts(
        "no_order_line_facts",
        keys_with_value(0, "summary_value", metric="orderLines"),
        10,
    )
    yield from _build_alerts(
        "quality_gate_failed",
        keys_with_value(1, status_metric, status="fail"),
        1,
        "critical",
    )
    yield from _build_alerts(
        "quality_gate_warning", keys_with_value(1, status_metric, status="warn"), 5
    )


def _text_or_unknown(record, name):
    return text(record.get(name)) or "unknown"


def _as_list(value):
    return value if isinstance(value, list) else []


def _gate_failures(document, fetched_at):
    generated_at = document.get("generatedAt")
    quality = as_dict(document.get("dataQuality"))
    if type(generated_at) not in (int, float):
        yield "no_generated_at"
    elif (fetched_at - EPOCH).total_seconds() - generated_at >= 301:
        yield "stale"
    if quality is None:
        yield "no_quality_report"
        return
    overall = _text_or_unknown(quality, "overallStatus")
    checks = _as_list(quality.get("checks"))
    if overall != "pass":
        yield f"overall_{overall if overall in STATUSES else 'invalid'}"
    if not checks:
        yield "no_checks"
    for check in map(as_dict, checks):
        if check is None:
            yield "bad_entry"
        elif check.get("status") != "pass":
            reason = {"fail": "failed", "warn": "warning"}.get(
                _text_or_unknown(check, "status"), "invalid"
            )
            yield f"{reason}:{_text_or_unknown(check, 'name')}"


def quality_gate(folder):
    for snapshot in folder.rows("dashboard_snapshots"):
        document = parse_json_object(snapshot["body_json"])
        failures = ["not_an_object"]
        if document is not None:
            failures = list(_gate_failures(document, snapshot["fetched_at"]))
        yield snapshot | {"passed": not failures, "failures": failures}


def _number_or_zero(value):
    try:
        return float(value) if math.isfinite(float(value)) else 0
    except (TypeError, ValueError):
        return 0


def _extract_metrics(document):
    yield "dashboard_api_up", "", "", document is not None
    if document is None:
        return
    yield "snapshot_generated_at_seconds", "", "", _number_or_zero(
        document.get("generatedAt")
    )
    for name, value in (as_dict(document.get("summary")) or {}).items():
        yield "summary_value", "", name, _number_or_zero(value)
    quality = as_dict(document.get("dataQuality")) or {}
    for overall in STATUSES:
        yield "data_quality_overall_status", "", overall, quality.get(
            "overallStatus"
        ) == overall
    for check in _as_list(quality.get("checks")):
        if isinstance(check, dict):
            name, status = _text_or_unknown(check, "name"), _text_or_unknown(
                check, "status"
            )
            yield "data_quality_check_passed", name, status, status == "pass"
            yield from (
                ("data_quality_check_status", name, s, s == status) for s in STATUSES
            )
            for detail, value in (as_dict(check.get("details")) or {}).items():
                if type(value) in (int, float):
                    yield "data_quality_check_detail_value", name, detail, value


def snapshot_metrics_export(folder):
    for snapshot in folder.rows("dashboard_snapshots"):
        for *names, value in _extract_metrics(parse_json_object(snapshot["body_json"])):
            metric = dict(zip(("metric_name", "check_name", "label"), names))
            yield snapshot | metric | {"metric_value": float(value)}
