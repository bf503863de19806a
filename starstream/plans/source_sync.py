"""Reconcile the change log's latest state with a source export and repair discrepancies."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame

from starstream.functions import json_values as js
from starstream.functions import times
from starstream.functions.text import bind, case_when
from starstream.model import string_columns
from starstream.operators.contracts import with_required_fields
from starstream.operators.envelope import decode_events
from starstream.operators.rows import extend, project, aggregate_by, union_all
from starstream.plans import history
from starstream.plans.history import CURRENT_STATE, SOURCE_ROW_KEY, differing_fields
from starstream.sources.scratch import stage
from starstream.sources.warehouse import Warehouse

FINDINGS = ("missing_in_log", "missing_in_source", "deleted_in_log", "differs")
CORRECTIONS_TOPIC_PREFIX = "corrections"


def _get_exported_contracts(contracts: DataFrame, source_rows: DataFrame) -> DataFrame:
    """Return contracts for exported collections, with each export's start log position and time."""
    export_starts = aggregate_by(
        source_rows,
        "data_collection",
        began_from="min(log_position)",
        began_at="min(exported_at)",
    )
    return stage(with_required_fields(contracts).join(export_starts, "data_collection"))


def _with_source_ids(
    source_rows: DataFrame, exported_contracts: DataFrame
) -> DataFrame:
    sources = exported_contracts.select(
        "data_collection", "source_id", "required_after_fields"
    )
    return source_rows.join(sources, "data_collection")


def _compare_state_to_source(
    states: DataFrame, source_rows: DataFrame, exported_contracts: DataFrame
) -> DataFrame:
    """Full outer join state and export rows of exported sources, setting ``finding`` on mismatches."""
    source_df = _with_source_ids(source_rows, exported_contracts)
    log_df = project(
        states.join(exported_contracts, "source_id", "left_semi"),
        *SOURCE_ROW_KEY,
        "image_json",
        deleted="op = 'd'",
    )
    diff_sql = differing_fields("required_after_fields", "exported", "logged")
    diff_sql = bind("exported", js.parse("row_json", js.STRING_MAP_TYPE), diff_sql)
    diff_sql = bind("logged", js.parse("image_json", js.STRING_MAP_TYPE), diff_sql)
    joined_df = extend(
        source_df.join(log_df, list(SOURCE_ROW_KEY), "full"),
        differing_fields=f"IF(row_json != image_json AND NOT deleted, {diff_sql}, array())",
    )
    finding_sql = case_when(
        [
            ("deleted IS NULL", "'missing_in_log'"),
            ("row_json IS NULL", "IF(deleted, NULL, 'missing_in_source')"),
            ("deleted", "'deleted_in_log'"),
            ("size(differing_fields) > 0", "'differs'"),
        ]
    )
    presence_flags = {
        "in_source": "row_json IS NOT NULL",
        "in_log": "deleted IS NOT NULL",
    }
    return project(
        joined_df,
        *SOURCE_ROW_KEY,
        "differing_fields",
        finding=finding_sql,
        **presence_flags,
    )


def _counts(comparison: DataFrame) -> DataFrame:
    return aggregate_by(
        comparison,
        "source_id",
        source_rows="count_if(in_source)",
        log_keys="count_if(in_log)",
        findings="count(finding)",
        **{name: f"count_if(finding = '{name}')" for name in FINDINGS},
    )


def reconcile_with_sources(
    log: DataFrame, source_rows: DataFrame, contracts: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Return the rows that differ between a source export and the log's latest state.

    Sources that were not exported are excluded. Per-source counts are written to the
    ``source_reconciliation`` listing.
    """
    exported_contracts = _get_exported_contracts(contracts, source_rows)
    comparison = stage(
        _compare_state_to_source(
            history.get_latest_states(log, exported_contracts),
            source_rows,
            exported_contracts,
        )
    )
    warehouse.write_listing("source_reconciliation", _counts(comparison))
    return comparison.filter("finding IS NOT NULL").select(
        *SOURCE_ROW_KEY, "finding", "differing_fields"
    )


def _build_correction_events(
    findings: DataFrame,
    states: DataFrame,
    source_rows: DataFrame,
    exported_contracts: DataFrame,
) -> DataFrame:
    """Build one change log event per finding: a delete if the source row is gone, else a snapshot."""
    missing_in_source = states.join(
        findings.filter("finding = 'missing_in_source'"),
        list(SOURCE_ROW_KEY),
        "left_semi",
    )
    deletes = project(
        missing_in_source.join(exported_contracts, "source_id"),
        *SOURCE_ROW_KEY,
        "data_collection",
        op="'d'",
        before="image_json",
        log_position="began_from",
        exported_at="began_at",
    )
    present_in_source = _with_source_ids(source_rows, exported_contracts).join(
        findings, list(SOURCE_ROW_KEY), "left_semi"
    )
    snapshots = extend(
        present_in_source,
        op="'r'",
        after=f"IF({js.is_object('row_json')}, row_json, '{{}}')",
    )
    source_struct = "named_struct('table', substring_index(data_collection, '.', -1), 'lsn', log_position)"
    return project(
        extend(
            union_all([deletes, snapshots]), ts_ms=times.epoch_millis("exported_at")
        ),
        topic=f"'{CORRECTIONS_TOPIC_PREFIX}.' || data_collection",
        msg_partition="0",
        msg_offset=f"shiftrightunsigned(xxhash64({', '.join(SOURCE_ROW_KEY)}), 1)",
        msg_key=f"CAST(to_json(struct({', '.join(SOURCE_ROW_KEY)})) AS BINARY)",
        msg_value=f"CAST(to_json(struct(op, before, after, {source_struct} AS source, ts_ms)) AS BINARY)",
        arrived_at=times.from_epoch_millis("ts_ms"),
    )


def repair_state(
    source_rows: DataFrame,
    contracts: DataFrame,
    warehouse: Warehouse,
    collections: Sequence[str] = (),
) -> tuple[dict[str, Any], DataFrame]:
    """Upsert corrections from a source export into the current-state table, then reconcile again.

    Repairs only ``collections`` if given, otherwise all exported collections. Rows updated since
    the export are skipped. Returns the written ``state_repair`` report and the full state with each
    row's ``finding`` and ``repaired`` flag.
    """
    if collections:
        source_rows = source_rows.filter(source_rows.data_collection.isin(*collections))
    table = warehouse.table(CURRENT_STATE)
    states = warehouse.read(CURRENT_STATE)
    join_keys = list(SOURCE_ROW_KEY)
    exported_contracts = _get_exported_contracts(contracts, source_rows)
    comparison = stage(
        _compare_state_to_source(states, source_rows, exported_contracts)
    )
    findings = comparison.filter("finding IS NOT NULL").select(*join_keys, "finding")
    path, events = warehouse.write_listing(
        "state_corrections",
        _build_correction_events(findings, states, source_rows, exported_contracts),
    )

    key_struct = js.parse(
        "CAST(msg_key AS STRING)", js.struct_type(string_columns(*SOURCE_ROW_KEY))
    )
    corrections = history.to_state_rows(
        decode_events(events).selectExpr("*", f"inline(array({key_struct}))")
    )
    with_stored_ts = corrections.join(
        project(states, *join_keys, stored_ts="event_ts"), join_keys, "left"
    )
    updates = stage(with_stored_ts.filter("stored_ts IS NULL OR stored_ts <= event_ts"))
    table.upsert(updates)

    comparisons = {
        "before": comparison,
        "after": _compare_state_to_source(
            table.read(), source_rows, exported_contracts
        ),
    }
    report = {
        name: _counts(df).toArrow().to_pylist() for name, df in comparisons.items()
    }
    report["corrections"] = path
    warehouse.write_report("state_repair", report)
    repair_status = findings.join(
        project(updates, *join_keys, repaired="true"), join_keys, "left"
    )
    return report, history.describe_states(table.read()).join(
        repair_status, join_keys, "left"
    ).fillna(False)
