"""Repair serving tables by replaying part of the log or loading a new snapshot."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame

from starstream.functions import money, times
from starstream.functions.text import quote
from starstream.model import LINEAGE_COLUMNS, ServingTable
from starstream.operators.mapping import TableMapping, serving_rows
from starstream.operators.rows import extend, project, aggregate_by, union_all
from starstream.operators.snapshots import build_snapshot_messages
from starstream.operators.versions import union_serving_tables
from starstream.plans.load import (
    LoadResult,
    take_first_messages,
    evaluate_messages,
    load,
    filter_subscribed_topics,
)
from starstream.settings import LoadSettings, require_whole_number
from starstream.sources.inputs import TableReader
from starstream.sources.warehouse import Warehouse


@dataclass(frozen=True, kw_only=True)
class ReplayScope:
    """Filters for the messages to replay. Unset filters are ignored; ``until`` is exclusive."""

    topics: tuple[str, ...] = ()
    since: datetime | None = None
    until: datetime | None = None
    msg_key: bytes | None = None
    max_messages: int = 0

    def __post_init__(self) -> None:
        require_whole_number("max_messages", self.max_messages)
        if (
            self.since
            and self.until
            and times.as_utc(self.since) >= times.as_utc(self.until)
        ):
            raise ValueError("the time range of a replay must end after it starts")

    def select(self, log: DataFrame) -> DataFrame:
        """Filter the log to this scope, pruning ``arrival_day`` partitions of an archived log."""
        if self.topics:
            log = log.filter(log.topic.isin(*self.topics))
        for bound, time_op, day_op in (
            (self.since, ">=", ">="),
            (self.until, "<", "<="),
        ):
            if bound:
                log = log.filter(f"arrived_at {time_op} {times.literal(bound)}")
            if bound and "arrival_day" in log.columns:
                log = log.filter(
                    f"arrival_day {day_op} DATE'{times.as_utc(bound).date()}'"
                )
        if self.msg_key is not None:
            log = log.filter(f"msg_key = X'{self.msg_key.hex()}'")
        return take_first_messages(log, self.max_messages) if self.max_messages else log


def replay(
    log: DataFrame,
    warehouse: Warehouse,
    scope: ReplayScope = ReplayScope(),
    settings: LoadSettings = LoadSettings(),
) -> LoadResult:
    """Reload the messages in ``scope``, starting from the earliest.

    Fact IDs are deterministic, so correct rows are unchanged. The guardrails see only the order
    lines within the scope, and no job's checkpoint is modified.
    """
    settings = replace(settings, topics=scope.topics or settings.topics)
    return load(
        scope.select(filter_subscribed_topics(log, settings)), warehouse, settings
    )


def _read_measures(
    warehouse: Warehouse, tables: Iterable[ServingTable], phase: str
) -> DataFrame:
    dfs_by_table = {table: warehouse.table(table).read() for table in tables}
    return extend(
        union_serving_tables(dfs_by_table, "target_table", "measure"), seen=quote(phase)
    )


def replay_and_compare(
    log: DataFrame,
    warehouse: Warehouse,
    scope: ReplayScope = ReplayScope(),
    settings: LoadSettings = LoadSettings(),
) -> DataFrame:
    """Replay and write a ``replay`` listing of before/after row counts and measures per table."""
    tables = [mapping.target for mapping in settings.mappings]
    measures_before = _read_measures(warehouse, tables, "before")
    messages = replay(log, warehouse, scope, settings).messages
    written_rows = union_serving_tables(
        {
            mapping.target: serving_rows(messages, mapping)
            for mapping in settings.mappings
        },
        "target_table",
    )
    table_names_sql = ", ".join(quote(table.name) for table in tables)
    table_names_df = warehouse.spark.sql(
        f"SELECT explode(array({table_names_sql})) AS target_table"
    )
    phase_dfs = [
        measures_before,
        extend(written_rows, seen="'written'"),
        _read_measures(warehouse, tables, "after"),
    ]
    counts = aggregate_by(
        union_all([*phase_dfs, table_names_df]),
        "target_table",
        rows_before="count_if(seen = 'before')",
        rows_written="count_if(seen = 'written')",
        rows_after="count_if(seen = 'after')",
        measure_before=money.sum_as_bigint("IF(seen = 'before', measure, NULL)"),
        measure_after=money.sum_as_bigint("IF(seen = 'after', measure, NULL)"),
    )
    comparison = counts.selectExpr(
        "target_table",
        "rows_before",
        "rows_after - rows_before AS inserted_rows",
        "rows_written - (rows_after - rows_before) AS replaced_rows",
        "rows_after",
        "measure_before",
        "measure_after",
    )
    return warehouse.write_listing("replay", comparison)[1]


def resnapshot(
    source_rows: DataFrame,
    warehouse: Warehouse,
    collections: Sequence[str],
    settings: LoadSettings = LoadSettings(),
) -> LoadResult:
    """Load an export of source collections as snapshot events.

    Use this to recover when the log position is lost. The snapshot has a new position, so existing
    rows gain a new version; ``purge.compact_fact_tables`` removes the superseded versions.
    """
    messages = build_snapshot_messages(source_rows, collections, settings.topics)
    source_tables = {collection.partition(".")[2].lower() for collection in collections}
    mappings = tuple(
        mapping
        for mapping in settings.mappings
        if mapping.source_table in source_tables
    )
    return load(messages, warehouse, replace(settings, mappings=mappings))


def find_replay_candidates(
    log: DataFrame, read_table: TableReader, settings: LoadSettings = LoadSettings()
) -> DataFrame:
    """Count the log's facts that are missing or mismatched, per fact table, topic and event day.

    A stored fact is mismatched if it differs from the expected fact in any non-lineage column.
    """
    messages = evaluate_messages(log, settings)

    def compare_facts(mapping: TableMapping) -> DataFrame:
        table = mapping.target
        value_columns = (
            name for name in table.columns if name not in (*LINEAGE_COLUMNS, *table.key)
        )
        values_sql = f"struct({', '.join(value_columns)})"
        stored_facts = project(read_table(table), *table.key, stored=values_sql)
        return project(
            serving_rows(messages, mapping).join(stored_facts, list(table.key), "left"),
            "source_topic",
            target_table=quote(table.name),
            event_day="CAST(event_ts AS DATE)",
            is_stored="stored IS NOT NULL",
            is_right=f"stored <=> {values_sql}",
        )

    return aggregate_by(
        union_all(
            compare_facts(mapping)
            for mapping in settings.mappings
            if mapping.target.is_fact
        ),
        "target_table",
        "source_topic",
        "event_day",
        expected_facts="count(*)",
        stored_facts="count_if(is_stored)",
        missing_facts="count_if(NOT is_stored)",
        wrong_facts="count_if(is_stored AND NOT is_right)",
    )
