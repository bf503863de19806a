"""Export a load's counters as metric samples for rate calculations and alerting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starstream.functions import times
from starstream.functions.text import all_matches, quote
from starstream.operators import series
from starstream.operators.rows import project, aggregate_by, with_preceding_aggregate
from starstream.operators.validation import IS_DEAD_LETTER
from starstream.plans.alerts import evaluate_counter_growth_alerts
from starstream.sources.inputs import METRIC_SAMPLES
from starstream.sources.scratch import stage
from starstream.sources.warehouse import Warehouse

DEPLOYMENT = "star-load"

_SERIES_KEY = ["metric_name", "label_json"]


def _series_sql(metric_name: str, **labels: str) -> str:
    label_fields = ", ".join(
        f"{value} AS {name}" for name, value in sorted(labels.items())
    )
    label_json = f"to_json(struct({label_fields}))" if labels else "'{}'"
    return f"struct({quote(metric_name)} AS metric_name, {label_json} AS label_json)"


def _incremented_series_sql() -> str:
    """Return SQL for the series that an evaluated message increments, one entry per increment."""
    result = f"IF({IS_DEAD_LETTER}, 'dlq', 'success')"
    message_series = all_matches(
        [
            ("true", _series_sql("messages_processed_total", result=result)),
            ("stage = 'write'", _series_sql("rows_written_total")),
            (IS_DEAD_LETTER, _series_sql("dlq_records_total", source_topic="topic")),
            (IS_DEAD_LETTER, _series_sql("quality_dlq_records_total")),
        ]
    )
    reject_series = _series_sql(
        "validation_rejects_total",
        error_code="issue.error_code",
        source_topic="topic",
        target_table="target_table",
    )
    issue_series = (
        f"array({reject_series}, {_series_sql('quality_quarantine_records_total')})"
    )
    return (
        f"concat({message_series}, flatten(transform(issues, issue -> {issue_series})))"
    )


def build_counter_samples(
    messages: DataFrame, deployment: str = DEPLOYMENT
) -> DataFrame:
    """Sample each counter's running total at every tick where it increases and the tick before."""
    increments = messages.selectExpr(
        f"{series.first_tick('arrived_at')} AS tick",
        f"inline({_incremented_series_sql()})",
    )
    increases = aggregate_by(increments, *_SERIES_KEY, "tick", rise="count(*)")
    with_previous_ticks = increases.selectExpr(
        *_SERIES_KEY, "stack(2, tick - 1, 0L, tick, rise) AS (tick, rise)"
    )
    points = aggregate_by(with_previous_ticks, *_SERIES_KEY, "tick", rise="sum(rise)")
    block = times.floor_divide("tick", series.BLOCK_TICKS)
    return project(
        with_preceding_aggregate(
            points, "earlier", F.sum, "rise", _SERIES_KEY, ["tick"], block
        ),
        deployment=quote(deployment),
        **{name: name for name in _SERIES_KEY},
        scraped_at=series.tick_timestamp_sql("tick"),
        sample_value="double(coalesce(earlier, 0) + rise)",
    )


def publish_counters(
    messages: DataFrame, warehouse: Warehouse, deployment: str = DEPLOYMENT
) -> DataFrame:
    """Upsert a load's samples, write the ``load_alerts`` listing and return the samples table."""
    warehouse.table(METRIC_SAMPLES).upsert(
        stage(build_counter_samples(messages, deployment))
    )
    samples = warehouse.read(METRIC_SAMPLES)
    warehouse.write_listing("load_alerts", evaluate_counter_growth_alerts(samples))
    return samples
