"""Metric time series operations: resampling, counter increases and runs of consecutive ticks.

A *tick* is a multiple of 15 seconds, stored as its index since the epoch. Its *lookback window* is
the five minutes up to and including it. No calculation looks further back, so every series is
partitioned into time blocks that are processed independently; no task ever holds a whole series.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from starstream.functions import json_values as js
from starstream.functions import times
from starstream.functions.text import all_matches, case_when, is_one_of, quote
from starstream.operators.rows import extend, block_filter_pushdown, aggregate_by

SERIES_KEY = ("deployment", "metric_name", "label_json")
TICK_SECONDS = 15
TICKS_PER_MINUTE = 60 // TICK_SECONDS
RANGE_SECONDS = 300
RANGE_TICKS = RANGE_SECONDS // TICK_SECONDS
BLOCK_TICKS = 120 * TICKS_PER_MINUTE

IS_USABLE = "abs(sample_value) < double('infinity')"
IS_COUNTER = r"metric_name RLIKE r'_(total|sum|count)\z'"


def first_tick(timestamp: str) -> str:
    """Return SQL for the first tick at or after ``timestamp``."""
    return "-" + times.floor_divide(
        f"-{times.epoch_micros(timestamp)}", TICK_SECONDS * 10**6
    )


def tick_timestamp_sql(tick: str) -> str:
    """Return SQL that converts a tick index to a timestamp."""
    return times.from_epoch_seconds(f"({tick}) * {TICK_SECONDS}")


def label(name: str, labels: str = "labels") -> str:
    """Return SQL for a parsed label's value, or an empty string if missing or unparseable."""
    return f"coalesce({labels}[{quote(name)}], '')"


def label_text(names: Sequence[str]) -> str:
    """Return SQL that concatenates the named labels' values into a pipe-delimited string."""
    return f"concat_ws({', '.join([quote('|'), *map(label, names)])})"


def _block_index_sql(tick: str) -> str:
    return times.floor_divide(tick, BLOCK_TICKS)


def _assign_blocks(samples: DataFrame) -> DataFrame:
    """Assign each sample to the one or two blocks whose lookback windows contain it."""
    blocks_sql = f"sequence({_block_index_sql('sample_tick')}, {_block_index_sql(f'(sample_tick + {RANGE_TICKS - 1})')})"
    return samples.selectExpr("*", f"explode({blocks_sql}) AS block")


def _explode_ticks(rows: DataFrame, last_tick: str, tick_step: int) -> DataFrame:
    """Explode rows to their block's ``tick_step`` multiples in ``[sample_tick, last_tick]``."""
    start_tick = f"greatest(sample_tick, block * {BLOCK_TICKS})"
    spans = extend(
        rows,
        _first=f"{start_tick} + pmod(-{start_tick}, {tick_step})",
        _last=f"least({last_tick}, (block + 1) * {BLOCK_TICKS} - 1)",
    )
    ticks_sql = f"IF(_first <= _last, sequence(_first, _last, {tick_step}), NULL)"
    return spans.selectExpr("*", f"explode({ticks_sql}) AS tick")


def _series_window_sql(order: str) -> str:
    return f"OVER (PARTITION BY {', '.join(SERIES_KEY)}, block ORDER BY {order})"


def counter_delta_sql(previous: str, value: str = "sample_value") -> str:
    """Return SQL for a counter's delta between two samples; a decrease means a reset to zero."""
    return f"IF({value} < {previous}, {value}, {value} - {previous})"


def resample_to_ticks(samples: DataFrame, tick_step: int = 1) -> DataFrame:
    """Return each series' latest finite ``value`` in each tick's lookback window, if any."""
    finite_samples = extend(
        samples.filter(IS_USABLE), sample_tick=first_tick("scraped_at")
    )
    latest = aggregate_by(
        finite_samples,
        *SERIES_KEY,
        "sample_tick",
        value="max_by(sample_value, scraped_at)",
    )
    next_tick = f"lead(sample_tick) {_series_window_sql('sample_tick')}"
    with_next_tick = extend(_assign_blocks(latest), next_tick=next_tick)
    last_tick = f"least(next_tick, sample_tick + {RANGE_TICKS}) - 1"
    return _explode_ticks(with_next_tick, last_tick, tick_step).select(
        *SERIES_KEY, "tick", "value"
    )


def compute_counter_increases(samples: DataFrame, tick_step: int = 1) -> DataFrame:
    """Compute ``sample_count`` and ``increase`` per series and ``tick``.

    Ticks with fewer than two samples in their lookback window are omitted. The increase is the sum
    of the deltas within the window, with no extrapolation to its boundaries.
    """
    finite_samples = extend(
        samples.filter(IS_USABLE).distinct(), sample_tick=first_tick("scraped_at")
    )
    with_previous = extend(
        _assign_blocks(finite_samples),
        previous=f"lag(struct(sample_tick, sample_value)) {_series_window_sql('scraped_at')}",
    )
    deltas = extend(
        with_previous.filter("previous IS NOT NULL"),
        step=counter_delta_sql("previous.sample_value"),
    )
    exploded = _explode_ticks(
        deltas, f"previous.sample_tick + {RANGE_TICKS - 1}", tick_step
    )
    # Including the block in the grouping keys reuses the window's partitioning.
    totals = aggregate_by(
        exploded,
        *SERIES_KEY,
        "block",
        "tick",
        sample_count="count(*) + 1",
        increase="sum(step)",
    )
    return totals.drop("block")


@dataclass(frozen=True)
class MetricExpression:
    """A per-tick aggregation over selected series of a deployment.

    Selects the series of ``metrics`` with the ``matching`` labels and groups them by the labels in
    ``by``. ``aggregate`` is a SQL expression over ``value``, ``metric_name`` and ``tick``.
    """

    name: str
    metrics: tuple[str, ...]
    aggregate: str
    by: tuple[str, ...] = ()
    matching: dict[str, str] = field(default_factory=dict)

    def selects(self) -> str:
        label_filters = (
            f"{label(name)} = {quote(value)}" for name, value in self.matching.items()
        )
        return " AND ".join([is_one_of("metric_name", self.metrics), *label_filters])

    def group(self) -> str:
        return (
            f"struct({quote(self.name)} AS name, {label_text(self.by)} AS label_text)"
        )


def filter_metrics(samples: DataFrame, metrics: Sequence[str]) -> DataFrame:
    return samples.filter(samples.metric_name.isin(*metrics))


def evaluate_expressions(
    samples: DataFrame, expressions: Sequence[MetricExpression], tick_step: int = 1
) -> DataFrame:
    """Compute ``result`` per deployment, expression name, ``label_text`` and tick in one pass."""
    metrics = sorted({metric for expr in expressions for metric in expr.metrics})
    resampled = resample_to_ticks(filter_metrics(samples, metrics), tick_step)
    with_labels = block_filter_pushdown(
        extend(resampled, labels=js.parse("label_json", js.STRING_MAP_TYPE)), "labels"
    )
    groups_sql = all_matches((expr.selects(), expr.group()) for expr in expressions)
    result_sql = case_when(
        (f"name = {quote(expr.name)}", expr.aggregate) for expr in expressions
    )
    exploded = with_labels.selectExpr("*", f"inline({groups_sql})")
    return aggregate_by(
        exploded, "deployment", "name", "label_text", "tick", result=result_sql
    )


def find_consecutive_runs(
    ticks: DataFrame, keys: Sequence[str], peak_columns: Sequence[str] = ()
) -> DataFrame:
    """Return each consecutive run's ``first_tick``, ``last_tick`` and max of ``peak_columns``.

    Gaps-and-islands detection runs within each block first. Only segments that touch a block
    boundary, at most two per block, are then brought together by key and merged across blocks.
    """
    key_list = ", ".join(keys)
    max_aggs = {name: f"max({name})" for name in peak_columns}
    with_segment_id = extend(
        extend(ticks, block=_block_index_sql("tick")),
        piece=f"tick - row_number() OVER (PARTITION BY {key_list}, block ORDER BY tick)",
    )
    segments = aggregate_by(
        with_segment_id,
        *keys,
        "block",
        "piece",
        first_tick="min(tick)",
        last_tick="max(tick)",
        **max_aggs,
    )
    is_at_boundary = (
        f"pmod(first_tick, {BLOCK_TICKS}) = 0 OR pmod(last_tick + 1, {BLOCK_TICKS}) = 0"
    )
    with_run_id = extend(
        extend(segments, apart=f"IF({is_at_boundary}, NULL, first_tick)"),
        run=f"""last_tick - sum(last_tick - first_tick + 1)
            OVER (PARTITION BY {key_list}, apart ORDER BY first_tick)""",
    )
    run_bounds = {"first_tick": "min(first_tick)", "last_tick": "max(last_tick)"}
    return aggregate_by(
        with_run_id, *keys, "apart", "run", **run_bounds, **max_aggs
    ).drop("apart", "run")
