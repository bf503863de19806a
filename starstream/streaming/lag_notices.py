"""Firing and resolved notices for source lag, computed from streaming metric samples.

Each deployment has its own event-time clock (its latest sample of any metric), so a deployment with
delayed data still gets its notices. Late samples are never dropped: lag samples are persisted, and
each batch re-evaluates the time blocks it affects using the same rule as the batch alert.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starstream.functions import times
from starstream.model import TableSpec, string_columns
from starstream.operators import series
from starstream.operators.rows import (
    extend,
    join_aggregate,
    project,
    aggregate_by,
    union_all,
)
from starstream.operators.series import RANGE_SECONDS, TICK_SECONDS
from starstream.plans.alerts import SOURCE_LAG_RULE, evaluate_alert_rules
from starstream.sources.inputs import METRIC_SAMPLES
from starstream.sources.table import Table
from starstream.sources.warehouse import Warehouse
from starstream.streaming import runner

LAG_NOTICES = TableSpec(
    name="lag_notices",
    columns={
        **string_columns("deployment", "connector", "notice"),
        "notice_at": "timestamp_ntz",
        "block": "bigint",
    },
    key=("deployment", "connector", "notice_at"),
    partition_by=("block",),
)
# Grace period for late samples before emitting a notice. Samples after that correct the table.
ALLOWED_DELAY_SECONDS = 60

_LAG_SAMPLES = TableSpec(
    name="lag_samples",
    columns={**METRIC_SAMPLES.columns, "block": "bigint"},
    key=METRIC_SAMPLES.key,
    partition_by=("block",),
)
_EVENT_CLOCKS = TableSpec(
    name="clocks",
    columns={"deployment": "string", "clock": "timestamp_ntz"},
    key=("deployment",),
)
# Maximum time between a sample and a notice that depends on it.
_LOOKBACK_SECONDS = RANGE_SECONDS + 60 * SOURCE_LAG_RULE.hold_minutes + 2 * TICK_SECONDS
_SCOPE_COLUMNS = ["deployment", "block"]


def _block_number(ts_expr: str, offset_seconds: int = 0) -> str:
    shifted = f"timestampadd(SECOND, {offset_seconds}, {ts_expr})"
    return times.period_index(shifted, series.BLOCK_TICKS * TICK_SECONDS)


def lag_notices(samples: DataFrame) -> DataFrame:
    """Compute firing and resolved notices from stored samples, assuming no more will arrive."""
    return evaluate_alert_rules(samples, [SOURCE_LAG_RULE]).selectExpr(
        "deployment",
        "label_text AS connector",
        f"""stack(2, 'firing', fired_at,
            'resolved', timestampadd(SECOND, {TICK_SECONDS}, last_active_at))
            AS (notice, notice_at)""",
    )


def with_end_of_input(samples: DataFrame) -> DataFrame:
    """Append a null-valued sentinel sample per deployment to resolve all open alerts."""
    gap_seconds = RANGE_SECONDS + ALLOWED_DELAY_SECONDS + 2 * TICK_SECONDS
    sentinel_ts = f"timestampadd(SECOND, {gap_seconds}, max(scraped_at))"
    return union_all(
        [samples, aggregate_by(samples, "deployment", scraped_at=sentinel_ts)]
    )


def _process_batch(
    batch: DataFrame, samples_table: Table, clocks_table: Table, notices_table: Table
) -> None:
    """Store the batch's lag samples and recompute the affected notices.

    Clocks are updated last, so a batch retried after a failure has the same scope.
    """
    lag_samples = series.filter_metrics(batch, SOURCE_LAG_RULE.metrics).filter(
        series.IS_USABLE
    )
    samples_table.upsert(
        extend(lag_samples.distinct(), block=_block_number("scraped_at"))
    )

    batch_times = project(batch, "deployment", clock="scraped_at")
    old_clocks = clocks_table.read().join(
        batch_times.select("deployment").distinct(), "deployment", "left_semi"
    )
    new_clocks = aggregate_by(
        batch_times.union(old_clocks), "deployment", clock="max(clock)"
    )
    # Notices shortly after a new sample may change, and those near the old clock may now be due.
    block_range = f"{_block_number('clock', -ALLOWED_DELAY_SECONDS)}, {_block_number('clock', _LOOKBACK_SECONDS)}"
    timestamps = project(lag_samples, "deployment", clock="scraped_at").union(
        old_clocks
    )
    scope = project(
        timestamps, "deployment", block=f"explode(sequence({block_range}))"
    ).distinct()

    with runner.cached(
        runner.coalesce_to_cores(scope.join(new_clocks, "deployment"))
    ) as scope:
        read_scope = project(
            scope, "deployment", block="explode(array(block - 1, block))"
        )
        samples = (
            samples_table.read(touching=read_scope)
            .join(read_scope, _SCOPE_COLUMNS, "left_semi")
            .drop("block")
        )
        candidates = extend(lag_notices(samples), block=_block_number("notice_at"))
        due_notices = join_aggregate(
            candidates, scope, *_SCOPE_COLUMNS, how="inner"
        ).filter(f"timestampadd(SECOND, {ALLOWED_DELAY_SECONDS}, notice_at) <= clock")
        notices_table.transform(
            lambda existing: union_all(
                [existing.join(scope, _SCOPE_COLUMNS, "left_anti"), due_notices]
            ),
            touching=scope,
        )
    clocks_table.upsert(new_clocks)


def notice_stream(
    samples: DataFrame, warehouse: Warehouse, drain: bool = True
) -> StreamingQuery:
    """Write each notice once. Samples are persisted, so pending alerts survive a restart."""
    state_dir = warehouse.job_folder(LAG_NOTICES.name)
    samples_table = Table(warehouse.spark, f"{state_dir}/samples", _LAG_SAMPLES)
    clocks_table = Table(warehouse.spark, f"{state_dir}/clocks", _EVENT_CLOCKS)

    def update_notices(batch: DataFrame) -> None:
        _process_batch(batch, samples_table, clocks_table, warehouse.table(LAG_NOTICES))

    return runner.start_foreach_batch(
        samples, update_notices, warehouse, LAG_NOTICES.name, drain
    )
