"""Incremental aggregates over the change stream: daily revenue and throughput per topic."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starstream.functions import times
from starstream.model import (
    ARRIVAL_COLUMNS,
    ARRIVAL_ORDER,
    MESSAGE_ID,
    ORDER_LINES,
    TableSpec,
)
from starstream.operators.envelope import decode_events
from starstream.operators.mapping import ORDER_ITEMS, build_serving_rows
from starstream.operators.rows import extend, project, aggregate_by
from starstream.plans.consumer import Consumer, JournalEntry, ConsumerProgress
from starstream.plans.load import prefilter_mapped_tables, validate_messages
from starstream.plans.reports import revenue_by_day
from starstream.settings import LoadSettings
from starstream.sources.table import Table
from starstream.sources.warehouse import Warehouse
from starstream.streaming import runner
from starstream.streaming.star import follow

PERIOD_SECONDS = 300
LATE_AFTER_SECONDS = 60

DAILY_REVENUE = TableSpec(
    name="daily_revenue",
    columns={
        "order_day": "date",
        "order_lines": "bigint",
        "units_ordered": "bigint",
        "gross_revenue": "decimal(38, 2)",
        "last_event_ts": "timestamp_ntz",
    },
    key=("order_day",),
)
TOPIC_THROUGHPUT = TableSpec(
    name="topic_throughput",
    columns={
        "topic": "string",
        "period_start": "timestamp_ntz",
        "event_count": "bigint",
        "delete_count": "bigint",
        "late_count": "bigint",
        "event_week": "date",
    },
    key=("event_week", "topic", "period_start"),
    partition_by=("event_week",),
)
_COUNTED_COLUMNS = (*ORDER_LINES.key, "quantity", "gross_amount_cents", "event_ts")
COUNTED_LINES = TableSpec(
    name="counted_lines",
    columns={
        **{name: ORDER_LINES.columns[name] for name in _COUNTED_COLUMNS},
        **ARRIVAL_COLUMNS,
        "log_stretch": "bigint",
    },
    key=ORDER_LINES.key,
    partition_by=("order_day", "log_stretch"),
    precedence=ARRIVAL_ORDER,
)
_SUBTOTALS = TableSpec(
    name="revenue_subtotals",
    columns=DAILY_REVENUE.columns | {"log_stretch": "bigint"},
    key=("order_day", "log_stretch"),
    cluster_by=("order_day",),
)
_ROLLUP_EXPRS = {
    **{
        name: f"sum({name})"
        for name in ("order_lines", "units_ordered", "gross_revenue")
    },
    "last_event_ts": "max(last_event_ts)",
}
# Each LSN bucket (`log_stretch`) covers 1 GiB of the source database's log. The value wraps around
# to cap the partition count. The LSN is parsed from the same text that is hashed into the fact ID,
# so a fact never moves between buckets.
_LSN_EXPR = (
    r"regexp_extract(concat_ws(':', order_item_id, source_position), r'lsn:(\d+)', 1)"
)
_LSN_BUCKET_EXPR = (
    f"coalesce(shiftright(try_cast({_LSN_EXPR} AS BIGINT), 30) & 16383, 0)"
)


def revenue_stream(
    log: DataFrame,
    warehouse: Warehouse,
    settings: LoadSettings = LoadSettings(mappings=(ORDER_ITEMS,)),
    drain: bool = True,
) -> StreamingQuery:
    """Incrementally update the daily revenue table, deduplicating redelivered changes.

    A later arrival can replace a fact with a smaller or older one, and a running total cannot
    retract the previous value. Facts are therefore partitioned by day and log sequence number (LSN)
    bucket, with a subtotal for each. A batch spans few buckets, and only those are merged and
    re-aggregated, regardless of daily volume. Changes without an LSN share one bucket.
    """
    job_name = DAILY_REVENUE.name
    lines_table, subtotals_table = (
        Table(warehouse.spark, f"{warehouse.job_folder(job_name)}/{spec.name}", spec)
        for spec in (COUNTED_LINES, _SUBTOTALS)
    )

    def update_revenue(batch: DataFrame) -> None:
        lines_table.upsert(batch)
        subtotals = runner.coalesce_to_cores(
            revenue_by_day(lines_table.read(touching=batch), "log_stretch")
        )
        with runner.cached(subtotals):
            subtotals_table.upsert(subtotals)
            totals = aggregate_by(
                subtotals_table.read(touching=subtotals), "order_day", **_ROLLUP_EXPRS
            )
        warehouse.table(DAILY_REVENUE).upsert(totals)

    lines = build_serving_rows(
        validate_messages(prefilter_mapped_tables(log, settings), settings), ORDER_ITEMS
    )
    lines = extend(lines, log_stretch=_LSN_BUCKET_EXPR).selectExpr(
        *COUNTED_LINES.columns
    )
    return runner.start_foreach_batch(lines, update_revenue, warehouse, job_name, drain)


class ThroughputCounter(Consumer):
    """Adds each batch's new events to the counts for their event-time windows.

    Updated counts are journalled before they are upserted, so retrying a batch is idempotent.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, TOPIC_THROUGHPUT.name)
        self._counts = warehouse.table(TOPIC_THROUGHPUT)

    def prepare(self, new_messages: DataFrame, entry: JournalEntry) -> None:
        key_cols = list(TOPIC_THROUGHPUT.key)
        period = times.period_index("event_ts", PERIOD_SECONDS)
        count_exprs = {
            "event_count": "1L",
            "delete_count": "bigint(op = 'd')",
            "late_count": f"bigint(arrived_at - event_ts > INTERVAL {LATE_AFTER_SECONDS} SECONDS)",
        }
        events = project(
            decode_events(new_messages),
            *MESSAGE_ID,
            period_start=times.from_epoch_seconds(f"{period} * {PERIOD_SECONDS}"),
            **count_exprs,
        )
        events = extend(
            events.distinct(), event_week="trunc(CAST(period_start AS DATE), 'week')"
        )
        deltas = entry.store("messages", events).select(*key_cols, *count_exprs)
        existing = self._counts.read(touching=deltas).join(
            deltas.select(key_cols).distinct(), key_cols, "left_semi"
        )
        sum_exprs = {name: f"sum({name})" for name in count_exprs}
        entry.store(
            "counts", aggregate_by(deltas.unionByName(existing), *key_cols, **sum_exprs)
        )

    def apply(
        self, entry: JournalEntry, progress: ConsumerProgress
    ) -> ConsumerProgress:
        self._counts.upsert(entry.read("counts"))
        return progress


def throughput_stream(
    log: DataFrame, warehouse: Warehouse, drain: bool = True
) -> StreamingQuery:
    """Count events, deletes and late events per topic and event-time window.

    There is no watermark: late events are always counted and duplicates are always ignored.
    """
    return follow(ThroughputCounter(warehouse), log, drain)
