"""Unvalidated change history and latest state of every source row, for audits and rebuilds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starstream.functions import json_values as js
from starstream.functions.text import bind, case_when
from starstream.model import ARRIVAL_COLUMNS, ARRIVAL_ORDER, TableSpec, string_columns
from starstream.operators.contracts import decode_contract_events, with_required_fields
from starstream.operators.envelope import OTHER_IMAGE_SQL, raw_text_sql
from starstream.operators.rows import (
    extend,
    block_filter_pushdown,
    get_latest_per_key,
    project,
    aggregate_by,
    union_all,
    with_preceding_aggregate,
)
from starstream.sources.scratch import stage
from starstream.sources.warehouse import Warehouse

SOURCE_ROW_KEY = ("source_id", "row_key")

CHANGE_HISTORY = TableSpec(
    name="change_history",
    columns={
        **string_columns(*SOURCE_ROW_KEY),
        "event_ts": "timestamp_ntz",
        **string_columns("source_position", "op"),
        "changed_fields": "array<string>",
        "image_json": "string",
        **ARRIVAL_COLUMNS,
        "event_day": "date",
    },
    key=(*SOURCE_ROW_KEY, "event_ts", "source_position"),
    partition_by=("event_day",),
    cluster_by=SOURCE_ROW_KEY,
    newest_first="event_ts",
    precedence=ARRIVAL_ORDER,
)
CURRENT_STATE = TableSpec(
    name="current_state",
    columns={
        **string_columns(*SOURCE_ROW_KEY, "op"),
        "event_ts": "timestamp_ntz",
        **string_columns("source_position", "image_json"),
        **ARRIVAL_COLUMNS,
        "last_arrival": js.struct_type(
            {**ARRIVAL_COLUMNS, "event_ts": "timestamp_ntz"}
        ),
    },
    key=SOURCE_ROW_KEY,
)
# Zero-pad the numeric parts of a source position so that they sort correctly as strings.
_POSITION_SORT_KEY_SQL = r"""array_join(transform(
    regexp_extract_all(source_position, r'\d+', 0), number -> lpad(number, 40, '0')), '')"""


def _extract_row_changes(log: DataFrame, contracts: DataFrame) -> DataFrame:
    events = decode_contract_events(log, contracts, js.STRING_MAP_TYPE)
    keyed_events = extend(
        events, row_key=raw_text_sql("fields[key_field]"), image_json="image"
    )
    return block_filter_pushdown(keyed_events, "row_key").filter("row_key IS NOT NULL")


def differing_fields(names: str, left: str, right: str) -> str:
    """Return SQL for the keys in ``names`` whose values differ between two maps (null-safe)."""
    return f"filter({names}, name -> NOT {left}[name] <=> {right}[name])"


def record_history(
    log: DataFrame, contracts: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Upsert the log's changes into the history table and return the full history.

    Changes are keyed by source row, event time and source position, and the latest arrival is kept,
    so replays are idempotent. Only the event-day partitions in the log are read and written.
    """
    field_names = "sort_array(array_union(map_keys(fields), map_keys(other)))"
    other_image = js.parse(OTHER_IMAGE_SQL, js.STRING_MAP_TYPE)
    changes = extend(
        _extract_row_changes(log, contracts),
        changed_fields=bind(
            "other", other_image, differing_fields(field_names, "fields", "other")
        ),
        event_day="CAST(event_ts AS DATE)",
    )
    table = warehouse.table(CHANGE_HISTORY)
    table.upsert(stage(changes.selectExpr(*CHANGE_HISTORY.columns)))
    return table.read().drop(*ARRIVAL_ORDER, "event_day")


def find_change_sequence_gaps(log: DataFrame, contracts: DataFrame) -> DataFrame:
    """Find changes that are inconsistent with the previous change to the same row.

    ``lost`` names the missing operation: a create if a delete is followed by anything but a create,
    a delete if a row is created twice, or an update if the before image differs from the previous
    after image. A create that only repeats a snapshot is not a gap. Changes are deduplicated and
    ordered by event time, source position and first arrival. Only the contract's required fields
    are compared.
    """

    def required_values_sql(image: str) -> str:
        values = "transform(required_after_fields, name -> members[name])"
        return bind(
            "members",
            js.parse(image, js.STRING_MAP_TYPE),
            f"nvl2(members, {values}, NULL)",
        )

    arrival_columns = ", ".join(ARRIVAL_ORDER)
    images = f"{required_values_sql('body.before')} AS found, {required_values_sql('body.after')} AS left_behind"
    first_arrivals = aggregate_by(
        _extract_row_changes(log, contracts),
        *CHANGE_HISTORY.key,
        first=f"min(struct({arrival_columns}, op, {images}))",
    )
    deduplicated = stage(
        project(
            first_arrivals, *CHANGE_HISTORY.key, "first.*", place=_POSITION_SORT_KEY_SQL
        )
    )
    order = ("event_ts", "place", *ARRIVAL_ORDER)
    change_struct = f"struct({', '.join(order)}, source_position, op, left_behind)"
    repeats_snapshot = "previous.op = 'r' AND left_behind <=> previous.left_behind"
    missing_op = case_when(
        [
            ("previous.op = 'd' AND op != 'c'", "'create'"),
            (
                f"previous.op != 'd' AND op = 'c' AND NOT ({repeats_snapshot})",
                "'delete'",
            ),
            ("found != previous.left_behind", "'update'"),
        ]
    )
    with_previous = extend(
        with_preceding_aggregate(
            deduplicated, "previous", F.max, change_struct, SOURCE_ROW_KEY, order
        ),
        lost=missing_op,
    )
    required_fields = with_required_fields(contracts).select(
        "source_id", "required_after_fields"
    )
    return project(
        with_previous.filter("lost IS NOT NULL").join(required_fields, "source_id"),
        *CHANGE_HISTORY.key,
        "lost",
        previous_event_ts="previous.event_ts",
        previous_position="previous.source_position",
        differing_fields="""filter(required_after_fields, (name, place) ->
            lost = 'update' AND NOT found[place] <=> previous.left_behind[place])""",
    )


def to_state_rows(changes: DataFrame) -> DataFrame:
    """Project decoded events, which must have a source and row key, to the current-state schema."""
    last_arrival = f"struct({', '.join(ARRIVAL_ORDER)}, event_ts)"
    states = extend(changes, last_arrival=last_arrival, image_json="image")
    return states.selectExpr(*CURRENT_STATE.columns)


def _reduce_to_latest_state(states: DataFrame) -> DataFrame:
    """Keep the latest state per source row. The result can be reduced again with later states."""
    order = ("event_ts", *ARRIVAL_ORDER)
    return get_latest_per_key(
        states, SOURCE_ROW_KEY, order, last_arrival="max(last_arrival)"
    )


def get_latest_states(log: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return each source row's latest change by event time, breaking ties by latest arrival."""
    return _reduce_to_latest_state(to_state_rows(_extract_row_changes(log, contracts)))


def describe_states(states: DataFrame) -> DataFrame:
    """Summarize states. ``stale_arrival`` flags rows that a last-write-wins store would get wrong."""
    return project(
        states,
        *SOURCE_ROW_KEY,
        last_op="op",
        last_event_ts="event_ts",
        last_source_position="source_position",
        deleted="op = 'd'",
        stale_arrival="last_arrival.event_ts < event_ts",
        image_json="image_json",
    )


def merge_current_state(
    log: DataFrame, contracts: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Merge the log into the current-state table and return the full state.

    The merge is idempotent, and batches of the log can be merged in any order.
    """
    table, states = warehouse.table(CURRENT_STATE), get_latest_states(log, contracts)
    if table.exists():
        states = stage(states)
        table.transform(
            lambda existing: _reduce_to_latest_state(union_all([states, existing])),
            touching=states,
        )
    else:
        table.rewrite(states)
    return describe_states(table.read())
