"""Rates, totals and dashboard panels from scraped metric samples."""

from pyspark.sql import DataFrame

from starstream.functions import json_values as js
from starstream.functions import times
from starstream.functions.text import case_when, is_one_of, quote
from starstream.operators import series
from starstream.operators.rows import (
    extend,
    block_filter_pushdown,
    join_aggregate,
    project,
    aggregate_by,
)
from starstream.operators.series import SERIES_KEY, TICKS_PER_MINUTE, MetricExpression

PANELS = (
    MetricExpression("connectors_running", ("connector_running",), "min(value)"),
    MetricExpression(
        "consumer_lag",
        ("consumergroup_lag",),
        "sum(value)",
        by=("consumergroup", "topic"),
    ),
    MetricExpression(
        "source_lag", ("source_lag_milliseconds",), "max(value)", by=("connector",)
    ),
    MetricExpression("write_latency_max", ("write_latency_seconds_max",), "max(value)"),
)
# Panels that show unaggregated series, as (metric name, labels that identify a series).
STATUS_PANELS = {
    "dashboard_api": ("dashboard_api_up", ()),
    "connector_tasks": ("connector_task_running", ("connector", "task")),
    "headline": ("summary_value", ("metric",)),
}
HEADLINE_METRICS = ("grossRevenue", "orderLines", "paymentAmount", "openAmount")


def compute_counter_rates(samples: DataFrame) -> DataFrame:
    """Compute each counter's five-minute increase and rate at every minute, handling resets."""
    increases = series.compute_counter_increases(
        samples.filter(series.IS_COUNTER), TICKS_PER_MINUTE
    )
    return increases.selectExpr(
        *SERIES_KEY,
        f"{series.tick_timestamp_sql('tick')} AS tick_at",
        "sample_count",
        "increase",
        f"increase / {series.RANGE_SECONDS} AS rate_per_second",
    )


def compute_counter_totals(samples: DataFrame) -> DataFrame:
    """Compute each counter's latest value and total increase across resets, summed over labels.

    Each series is aggregated per time block, then the deltas between blocks are added.
    """
    series_columns = ", ".join(SERIES_KEY)
    block = times.period_index("scraped_at", series.BLOCK_TICKS * series.TICK_SECONDS)
    valid_samples = samples.filter(
        f"{series.IS_COUNTER} AND {series.IS_USABLE}"
    ).distinct()
    with_previous = extend(
        extend(valid_samples, block=block),
        previous=f"lag(sample_value) OVER (PARTITION BY {series_columns}, block ORDER BY scraped_at)",
    )
    blocks = aggregate_by(
        with_previous,
        *SERIES_KEY,
        "block",
        opening="min_by(sample_value, scraped_at)",
        closing="max_by(sample_value, scraped_at)",
        increase=f"coalesce(sum({series.counter_delta_sql('previous')}), 0)",
        restarts="count_if(sample_value < previous)",
    )
    window = f"OVER (PARTITION BY {series_columns} ORDER BY block)"
    return aggregate_by(
        extend(
            blocks,
            previous=f"lag(closing) {window}",
            is_last=f"lead(block) {window} IS NULL",
        ),
        "deployment",
        "metric_name",
        series_count="count_if(is_last)",
        latest_total="sum(closing) FILTER (WHERE is_last)",
        total_increase=f"sum(increase + coalesce({series.counter_delta_sql('previous', 'opening')}, 0))",
        restarts="sum(restarts) + count_if(opening < previous)",
    )


def compute_write_durations(samples: DataFrame, step_ticks: int = 1) -> DataFrame:
    """Compute the write count and total duration per writer and tick, for windows with writes."""
    sum_metric = "write_latency_seconds_sum"
    count_metric = "write_latency_seconds_count"
    return aggregate_by(
        series.compute_counter_increases(
            series.filter_metrics(samples, [sum_metric, count_metric]), step_ticks
        ),
        "deployment",
        "label_json",
        "tick",
        seconds=f"max(increase) FILTER (WHERE metric_name = '{sum_metric}')",
        writes=f"max(increase) FILTER (WHERE metric_name = '{count_metric}')",
    ).filter("writes > 0 AND seconds IS NOT NULL")


def compute_mean_write_latency(samples: DataFrame) -> DataFrame:
    """Compute the five-minute mean latency of serving writes, in seconds, at every minute."""
    return project(
        compute_write_durations(samples, TICKS_PER_MINUTE),
        "deployment",
        "label_json",
        tick_at=series.tick_timestamp_sql("tick"),
        writes="writes",
        mean_seconds="seconds / writes",
    )


def evaluate_panels(samples: DataFrame) -> DataFrame:
    """Evaluate the operations dashboard's time series at one-minute resolution."""
    return project(
        series.evaluate_expressions(samples, PANELS, TICKS_PER_MINUTE),
        "deployment",
        panel="name",
        label_text="label_text",
        tick_at=series.tick_timestamp_sql("tick"),
        panel_value="result",
    )


def evaluate_status_panels(samples: DataFrame) -> DataFrame:
    """Resample each status panel series to one point per minute; ``is_latest`` flags the last."""
    resampled = series.resample_to_ticks(
        series.filter_metrics(
            samples, [metric for metric, _ in STATUS_PANELS.values()]
        ),
        TICKS_PER_MINUTE,
    )
    last_ticks = aggregate_by(resampled, *SERIES_KEY, last_tick="max(tick)")
    panel_sql = case_when(
        (
            f"metric_name = {quote(metric)}",
            f"struct({quote(name)} AS panel, {series.label_text(labels)} AS label_text)",
        )
        for name, (metric, labels) in STATUS_PANELS.items()
    )
    with_labels = block_filter_pushdown(
        extend(last_ticks, labels=js.parse("label_json", js.STRING_MAP_TYPE)), "labels"
    )
    panel_series = with_labels.selectExpr(
        *SERIES_KEY, "last_tick", f"inline(array({panel_sql}))"
    ).filter(f"panel != 'headline' OR {is_one_of('label_text', HEADLINE_METRICS)}")
    return project(
        join_aggregate(resampled, panel_series, *SERIES_KEY, how="inner"),
        "deployment",
        "panel",
        "label_json",
        "label_text",
        tick_at=series.tick_timestamp_sql("tick"),
        panel_value="value",
        is_latest="tick = last_tick",
    )
