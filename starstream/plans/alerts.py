"""Alert rules over metric samples.

An alert is a run of consecutive ticks at which a rule's condition is true. It fires once the run
has lasted for the rule's hold duration; shorter runs do not fire.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starstream.functions.text import case_when, quote
from starstream.operators import series
from starstream.operators.rows import extend, project, aggregate_by
from starstream.operators.series import (
    TICK_SECONDS,
    TICKS_PER_MINUTE,
    MetricExpression,
    tick_timestamp_sql,
)
from starstream.plans.monitoring import compute_write_durations
from starstream.plans.saved_snapshots import MAX_SNAPSHOT_AGE_SECONDS

MAX_CONSUMER_LAG = 1_000
MAX_SOURCE_LAG_MS = 60_000
MAX_WRITE_LATENCY_SECONDS = 1
WRITE_LATENCY_HOLD_MINUTES = 5
LAG_GROWTH_HOLD_MINUTES = 15


@dataclass(frozen=True, kw_only=True)
class AlertRule(MetricExpression):
    """A boolean metric expression that defines an alert condition."""

    hold_minutes: int
    severity: str = "warning"


def _build_availability_rule(
    name: str, metric: str, hold_minutes: int, severity: str, **rule_kwargs
) -> AlertRule:
    return AlertRule(
        name,
        (metric,),
        "max(value) = 0",
        hold_minutes=hold_minutes,
        severity=severity,
        **rule_kwargs,
    )


AVAILABILITY_RULES = (
    _build_availability_rule("connect_down", "connect_up", 1, "critical"),
    _build_availability_rule(
        "connector_not_running", "connector_running", 2, "critical", by=("connector",)
    ),
    _build_availability_rule(
        "connector_task_not_running",
        "connector_task_running",
        2,
        "critical",
        by=("connector", "task"),
    ),
    _build_availability_rule(
        "transformer_down", "up", 2, "critical", matching={"job": "transformer"}
    ),
    _build_availability_rule(
        "log_exporter_down", "up", 2, "critical", matching={"job": "log-exporter"}
    ),
    _build_availability_rule("dashboard_api_down", "dashboard_api_up", 1, "warning"),
    _build_availability_rule(
        "capture_metrics_down", "capture_metrics_up", 2, "warning"
    ),
)
SOURCE_LAG_RULE = AlertRule(
    "source_lag_high",
    ("source_lag_milliseconds",),
    f"max(value) > {MAX_SOURCE_LAG_MS}",
    by=("connector",),
    hold_minutes=5,
)
LAG_RULES = (
    AlertRule(
        "consumer_lag_high",
        ("consumergroup_lag",),
        f"sum(value) > {MAX_CONSUMER_LAG}",
        by=("consumergroup",),
        matching={"consumergroup": "transformer"},
        hold_minutes=5,
    ),
    SOURCE_LAG_RULE,
)
DASHBOARD_RULES = (
    AlertRule(
        "snapshot_stale",
        ("snapshot_generated_at_seconds", "dashboard_api_up"),
        f"""bool_or(metric_name = 'dashboard_api_up' AND value = 1)
            AND bool_or(metric_name = 'snapshot_generated_at_seconds'
                AND tick * {TICK_SECONDS} - value > {MAX_SNAPSHOT_AGE_SECONDS})""",
        hold_minutes=2,
    ),
    AlertRule(
        "no_order_line_facts",
        ("summary_value",),
        "bool_or(value = 0)",
        matching={"metric": "orderLines"},
        hold_minutes=10,
    ),
    AlertRule(
        "quality_gate_failed",
        ("data_quality_overall_status",),
        "bool_or(value = 1)",
        matching={"status": "fail"},
        hold_minutes=1,
        severity="critical",
    ),
    AlertRule(
        "quality_gate_warning",
        ("data_quality_overall_status",),
        "bool_or(value = 1)",
        matching={"status": "warn"},
        hold_minutes=5,
    ),
)
# Maps each counter that must never increase to the alert it raises.
GROWTH_ALERTS = {
    "dlq_records_total": "dlq_records",
    "validation_rejects_total": "validation_rejects",
    "quality_dlq_records_total": "dlq_spike",
    "quality_quarantine_records_total": "quarantine_spike",
}


def _find_alert_periods(
    active_ticks: DataFrame,
    hold_minutes_sql: str,
    severity_sql: str,
    *peak_columns: str,
) -> DataFrame:
    """Group each alert's consecutive active ticks into periods; hold duration and severity are SQL."""
    keys = ("deployment", "alert_name", "label_text")
    firing_tick = f"first_tick + {hold_minutes_sql} * {TICKS_PER_MINUTE}"
    return project(
        series.find_consecutive_runs(active_ticks, keys, peak_columns),
        *keys,
        severity=severity_sql,
        active_from=tick_timestamp_sql("first_tick"),
        fired_at=f"IF(last_tick >= {firing_tick}, {tick_timestamp_sql(firing_tick)}, NULL)",
        last_active_at=tick_timestamp_sql("last_tick"),
        **{name: name for name in peak_columns},
    )


def _find_fired_alerts(
    active_ticks: DataFrame,
    hold_minutes_sql: str,
    severity_sql: str,
    *peak_columns: str,
) -> DataFrame:
    return _find_alert_periods(
        active_ticks, hold_minutes_sql, severity_sql, *peak_columns
    ).filter("fired_at IS NOT NULL")


def evaluate_alert_rules(samples: DataFrame, rules: Sequence[AlertRule]) -> DataFrame:
    """Evaluate all ``rules`` in a single pass over the samples and return the fired alerts."""
    active_ticks = extend(
        series.evaluate_expressions(samples, rules).filter("result"), alert_name="name"
    )
    rules_by_condition = {f"alert_name = {quote(rule.name)}": rule for rule in rules}
    hold_minutes_sql = case_when(
        (condition, str(rule.hold_minutes))
        for condition, rule in rules_by_condition.items()
    )
    severity_sql = case_when(
        (condition, quote(rule.severity))
        for condition, rule in rules_by_condition.items()
    )
    return _find_fired_alerts(active_ticks, hold_minutes_sql, severity_sql)


def evaluate_counter_growth_alerts(samples: DataFrame) -> DataFrame:
    """Return alerts that fire immediately and last while a dead-letter or reject counter increases."""
    counters = series.filter_metrics(samples, list(GROWTH_ALERTS))
    increases = series.compute_counter_increases(counters).filter("increase > 0")
    alert_name = case_when(
        (f"metric_name = {quote(metric)}", quote(alert))
        for metric, alert in GROWTH_ALERTS.items()
    )
    active_ticks = extend(increases, alert_name=alert_name, label_text="label_json")
    return _find_fired_alerts(active_ticks, "0", "'warning'")


def evaluate_lag_growth_alerts(samples: DataFrame) -> DataFrame:
    """Return the periods in which a consumer group's lag was higher than five minutes earlier.

    A period that ended before the hold duration stayed pending and has a null ``fired_at``.
    """
    # Sum in sorted order so that floating-point rounding cannot make a constant lag appear to grow.
    total_lag_sql = (
        "aggregate(sort_array(collect_list(value)), 0D, (total, part) -> total + part)"
    )
    lag = MetricExpression(
        "consumer_lag_growing",
        ("consumergroup_lag",),
        total_lag_sql,
        by=("consumergroup",),
    )
    keys = ("deployment", "alert_name", "label_text")
    current_and_shifted = extend(
        series.evaluate_expressions(samples, [lag]), alert_name="name"
    ).selectExpr(
        *keys,
        f"""stack(2, tick, result, NULL, tick + {series.RANGE_TICKS}, NULL, result)
            AS (tick, now, earlier)""",
    )
    lag_pairs = aggregate_by(
        current_and_shifted, *keys, "tick", peak_lag="max(now)", earlier="max(earlier)"
    )
    active_ticks = lag_pairs.filter("peak_lag > earlier")
    return _find_alert_periods(
        active_ticks, str(LAG_GROWTH_HOLD_MINUTES), "'warning'", "peak_lag"
    )


def evaluate_write_latency_alerts(samples: DataFrame) -> DataFrame:
    """Return serving store latency alerts; ``peak_seconds`` is the highest average write time."""
    active_ticks = extend(
        compute_write_durations(samples).filter(
            f"seconds > writes * {MAX_WRITE_LATENCY_SECONDS}"
        ),
        alert_name="'write_latency_high'",
        label_text="label_json",
        peak_seconds="seconds / writes",
    )
    return _find_fired_alerts(
        active_ticks, str(WRITE_LATENCY_HOLD_MINUTES), "'warning'", "peak_seconds"
    )
