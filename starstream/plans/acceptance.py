"""End-to-end acceptance checks for rebuilds, archives and the rejection of invalid rows."""

from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from starstream import model
from starstream.functions.text import case_when, quote
from starstream.model import PAYMENTS, SUPPORT_CASES, TableSpec
from starstream.operators.dead_letters import DEAD_LETTERS, parse_dead_letter_records
from starstream.operators.rows import (
    extend,
    key_hash,
    project,
    aggregate_by,
    split_and_transform,
    union_all,
)
from starstream.operators.validation import OUTCOME_SQL
from starstream.operators.versions import COMMON_COLUMNS, union_serving_tables
from starstream.plans import dashboard, saved_snapshots
from starstream.plans.checks import QualitySettings
from starstream.plans.load import load
from starstream.plans.quality import telemetry_from_load
from starstream.session import run_concurrently
from starstream.settings import LoadSettings
from starstream.sources.archive import LogArchive
from starstream.sources.warehouse import Warehouse

COUNTED_TABLES = {
    "customers": model.CUSTOMERS,
    "products": model.PRODUCTS,
    "order_lines": model.ORDER_LINES,
    "payments": PAYMENTS,
    "refunds": model.REFUNDS,
    "inventory_movements": model.MOVEMENTS,
    "support_cases": SUPPORT_CASES,
    "dead_letters": DEAD_LETTERS,
}
REQUIRED_NON_EMPTY_TABLES = (
    "order_lines",
    "payments",
    "inventory_movements",
    "support_cases",
)

# Id prefixes of probe (test) rows. All are invalid except the payment that only lacks paid_at.
PROBE_PREFIXES = {PAYMENTS: "PAY-ANOM-", SUPPORT_CASES: "TCK-ANOM-"}
VALID_PROBE_PREFIX = "PAY-ANOM-NULLPAID-"


def count_table_rows(warehouse: Warehouse, *names: str) -> dict[str, int]:
    """Return row counts for the named ``COUNTED_TABLES``, or for all of them by default."""

    def count_rows(table: TableSpec) -> int:
        return warehouse.table(table).read().count()

    count_jobs = {
        name: partial(count_rows, COUNTED_TABLES[name])
        for name in names or COUNTED_TABLES
    }
    return run_concurrently(warehouse.spark, count_jobs)


def _require_empty(warehouse: Warehouse) -> None:
    existing_tables = [
        table.name
        for table in COUNTED_TABLES.values()
        if warehouse.table(table).exists()
    ]
    if existing_tables:
        raise ValueError(
            f"a rebuild needs an empty warehouse, but it has {', '.join(existing_tables)}"
        )


def rebuild_and_verify(
    log: DataFrame,
    warehouse: Warehouse,
    quality: QualitySettings,
    settings: LoadSettings = LoadSettings(),
) -> dict[str, Any]:
    """Load the log into an empty warehouse, gate its dashboard and write a ``rebuild`` report."""
    _require_empty(warehouse)
    telemetry = partial(telemetry_from_load, load(log, warehouse, settings).counters)
    results = run_concurrently(
        warehouse.spark,
        {
            "counts": partial(count_table_rows, warehouse),
            "snapshot": partial(
                dashboard.write_snapshot, warehouse, quality, telemetry
            ),
        },
    )
    latest_snapshot = saved_snapshots.read_snapshot_files(
        warehouse.spark, warehouse.report_paths("dashboard")[-1:], quality.as_of
    )
    failures = saved_snapshots.apply_quality_gate(latest_snapshot).first().failures
    tables_populated = all(
        results["counts"][name] for name in REQUIRED_NON_EMPTY_TABLES
    )
    report = {
        "status": "passed" if tables_populated and not failures else "failed",
        "counts": results["counts"],
        "tables_filled": tables_populated,
        "summary": results["snapshot"]["summary"],
        "quality": results["snapshot"]["dataQuality"],
        "gate_failures": failures,
    }
    warehouse.write_report("rebuild", report)
    return report


def _find_unverified_key_hashes(table: TableSpec, both: DataFrame) -> DataFrame:
    """Return each ``key_hash`` that needs a full row comparison.

    A hash is verified if it has one row per side, no null key columns and equal SHA-256 digests.
    """
    columns = [name for name in both.columns if name != "is_archived"]
    # Cast to binary, since JSON would lose timestamp precision and replace malformed UTF-8.
    binary_columns = ", ".join(f"binary(string({name})) AS {name}" for name in columns)
    has_key = " AND ".join(f"{name} IS NOT NULL" for name in table.key)
    digest = f"IF({has_key}, unhex(sha2(to_json(struct({binary_columns})), 256)), NULL)"
    digests_by_hash = aggregate_by(
        project(both, "is_archived", key_hash=key_hash(table.key), digest=digest),
        "key_hash",
        rows="count(*)",
        archived="max(IF(is_archived, digest, NULL))",
        logged="max(IF(is_archived, NULL, digest))",
    )
    return digests_by_hash.filter("(rows = 2 AND archived = logged) IS NOT TRUE")


def _compare_full_rows(table: TableSpec, both: DataFrame) -> DataFrame:
    row_struct = "struct(* EXCEPT (is_archived))"
    archive_rows = project(both.filter("is_archived"), *table.key, archived=row_struct)
    log_rows = project(both.filter("NOT is_archived"), *table.key, logged=row_struct)
    comparison = case_when(
        [
            ("logged IS NULL", "'archive_only'"),
            ("archived IS NULL", "'log_only'"),
            ("archived <=> logged", "'same'"),
        ],
        default="'differs'",
    )
    joined = archive_rows.join(log_rows, list(table.key), "full")
    rows = project(joined, row="coalesce(archived, logged)", comparison=comparison)
    return rows.select("row.*", "comparison")


def _compare_rebuilds(
    table: TableSpec, from_archive: Warehouse, from_log: Warehouse
) -> DataFrame:
    """Return a row and ``comparison`` for each key in either rebuild, preferring the archive row.

    Row digests are compared first, so full rows are shuffled only for keys that remain unverified.
    """

    def read_rebuild(warehouse: Warehouse, is_archived: str) -> DataFrame:
        rows = warehouse.read(table)
        rows = (
            parse_dead_letter_records(rows).drop("failed_at")
            if table is DEAD_LETTERS
            else rows
        )
        return extend(rows, is_archived=is_archived)

    def mark_identical(rows: DataFrame) -> DataFrame:
        return project(
            rows.filter("is_archived"), "* EXCEPT (is_archived)", comparison="'same'"
        )

    combined = read_rebuild(from_archive, "true").union(read_rebuild(from_log, "false"))
    unverified_hashes = _find_unverified_key_hashes(table, combined)
    return split_and_transform(
        combined,
        table.key,
        unverified_hashes,
        mark_identical,
        partial(_compare_full_rows, table),
    )


def verify_archive(
    archive: LogArchive,
    log: DataFrame,
    warehouse: Warehouse,
    settings: LoadSettings = LoadSettings(),
) -> tuple[dict[str, Any], DataFrame]:
    """Rebuild an empty warehouse from the archive, and compare it with a rebuild from the log.

    Returns the written ``archive_check`` report, which covers the dead letters too, and the
    comparison of every serving row.
    """
    _require_empty(warehouse)
    baseline = Warehouse.sandbox(warehouse.spark)
    rebuild_jobs = {
        "archive": partial(load, archive.read(), warehouse, settings),
        "log": partial(load, log, baseline, settings),
    }
    run_concurrently(warehouse.spark, rebuild_jobs)
    tables = (*model.SERVING_TABLES, DEAD_LETTERS)
    comparisons = run_concurrently(
        warehouse.spark,
        {
            table: partial(_compare_rebuilds, table, warehouse, baseline)
            for table in tables
        },
    )
    dead_letters = comparisons.pop(DEAD_LETTERS)
    path, rows = warehouse.write_listing(
        "archive_comparison",
        union_serving_tables(comparisons, *COMMON_COLUMNS, "comparison"),
    )
    counts = aggregate_by(
        union_all([rows, extend(dead_letters, target_table=quote(DEAD_LETTERS.name))]),
        "target_table",
        rows="count(*)",
        differences="count_if(comparison != 'same')",
    ).collect()
    report = {
        "status": "failed" if any(row.differences for row in counts) else "passed",
        "tables": [row.asDict() for row in counts],
        "listing": path,
    }
    warehouse.write_report("archive_check", report)
    return report, rows


def _evaluate_probes(messages: DataFrame, warehouse: Warehouse) -> DataFrame:
    traces = []
    for table, prefix in PROBE_PREFIXES.items():
        is_probe = f"startswith({table.business_id}, {quote(prefix)})"
        probe_columns = {
            "probe_id": table.business_id,
            "target_table": quote(table.name),
        }
        probe_messages = messages.filter(
            f"target_table = {quote(table.name)} AND {is_probe}"
        )
        traces.append(project(probe_messages, **probe_columns, trace=OUTCOME_SQL))
        traces.append(
            project(
                warehouse.read(table).filter(is_probe), **probe_columns, trace="'fact'"
            )
        )
    probes = aggregate_by(
        union_all(traces),
        "probe_id",
        "target_table",
        expected_facts=f"IF(startswith(probe_id, {quote(VALID_PROBE_PREFIX)}), 1L, 0L)",
        facts="count_if(trace = 'fact')",
        dead_letters="count_if(trace = 'dead_letter')",
        was_sent="bool_or(trace != 'fact')",
    )
    return project(
        probes.filter("was_sent"),
        "* EXCEPT (was_sent)",
        passed="facts = expected_facts",
    )


def run_anomaly_probes(
    log: DataFrame, warehouse: Warehouse, settings: LoadSettings = LoadSettings()
) -> tuple[dict[str, Any], DataFrame]:
    """Load a log containing probe rows and verify that each is written or rejected as expected.

    Returns the written ``anomaly`` report, with the overall status and the changes in row counts,
    and the result for each probe id.
    """
    get_row_counts = partial(
        count_table_rows, warehouse, "payments", "support_cases", "dead_letters"
    )
    counts_before = get_row_counts()
    messages = load(log, warehouse, settings).messages
    counts_after = get_row_counts()
    path, probes = warehouse.write_listing(
        "anomaly_probes", _evaluate_probes(messages, warehouse)
    )
    total, failed = aggregate_by(
        probes, total="count(*)", failed="count_if(NOT passed)"
    ).first()
    report = {
        "status": "passed" if total and not failed else "failed",
        "probes": {"total": total, "failed": failed, "listing": path},
        "before": counts_before,
        "after": counts_after,
        "differences": {
            name: counts_after[name] - counts_before[name] for name in counts_after
        },
    }
    warehouse.write_report("anomaly", report)
    return report, probes
