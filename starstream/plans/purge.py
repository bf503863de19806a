"""Delete invalid or superseded facts from the serving tables."""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from starstream.functions import money
from starstream.functions.text import quote
from starstream.model import FACT_TABLES, PAYMENTS, ServingTable
from starstream.operators import mapping
from starstream.operators.rows import aggregate_by
from starstream.operators.versions import get_current_facts
from starstream.plans import findings, quality
from starstream.plans.checks import QualitySettings
from starstream.plans.replay import ReplayScope, replay
from starstream.plans.saved_snapshots import get_quality_gate_failures
from starstream.session import run_concurrently
from starstream.settings import PAYMENTS_TOPIC, LoadSettings
from starstream.sources.scratch import stage
from starstream.sources.warehouse import Warehouse

MIN_PREFIX_LENGTH = 6


def require_narrow_prefix(prefix: str) -> None:
    if len(prefix) < MIN_PREFIX_LENGTH:
        raise ValueError(
            f"prefix {prefix!r} is too broad: it needs {MIN_PREFIX_LENGTH} characters"
        )


@dataclass(frozen=True, kw_only=True)
class PurgeScope:
    """Filter for facts to delete, by business ID prefix (keyed by table name) or source position."""

    prefixes: dict[str, str] = field(default_factory=dict)
    positions: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not self.prefixes and not self.positions:
            raise ValueError("a purge needs at least one prefix or source position")
        if isinstance(self.positions, str) or not all(self.positions):
            raise ValueError("positions must be a list of non-empty source positions")
        if unknown_tables := set(self.prefixes) - {table.name for table in FACT_TABLES}:
            raise ValueError(f"not fact tables: {', '.join(sorted(unknown_tables))}")
        for prefix in self.prefixes.values():
            require_narrow_prefix(prefix)

    def touches(self, table: ServingTable) -> bool:
        return bool(self.positions) or table.name in self.prefixes

    def matches(self, table: ServingTable) -> str:
        """Return a SQL predicate that matches the in-scope facts of ``table``."""
        predicates = []
        if table.name in self.prefixes:
            predicates.append(
                f"startswith({table.business_id}, {quote(self.prefixes[table.name])})"
            )
        if self.positions:
            predicates.append(
                f"source_position IN ({', '.join(map(quote, self.positions))})"
            )
        return " OR ".join(predicates) or "false"


@dataclass(frozen=True)
class PurgeResult:
    """Result of purging one table; ``plan`` holds the in-scope facts, stored at ``plan_path``."""

    plan_path: str | None
    plan: DataFrame
    rows_before: int
    matching_before: int
    rows_after: int
    matching_after: int

    def summary(self) -> dict[str, Any]:
        counts = {name: value for name, value in vars(self).items() if name != "plan"}
        return {**counts, "deleted_rows": self.rows_before - self.rows_after}


def _require_confirmation(confirmed: bool) -> None:
    if not confirmed:
        raise ValueError("deleting facts has to be confirmed; try a dry run first")


def _purge_table(
    warehouse: Warehouse, spec: ServingTable, scope: PurgeScope, dry_run: bool
) -> PurgeResult:
    table = warehouse.table(spec)
    predicate = scope.matches(spec)

    def count_rows(facts: DataFrame) -> tuple[int, int]:
        return tuple(
            aggregate_by(
                facts, total="count(*)", matching=f"count_if({predicate})"
            ).first()
        )

    stored_facts = table.read()
    row_count, match_count = counts_before = count_rows(stored_facts)
    if not scope.touches(spec):
        return PurgeResult(None, stored_facts.limit(0), *counts_before, *counts_before)
    path, plan = warehouse.write_listing(
        f"purge_plan/{spec.name}", stored_facts.filter(predicate)
    )
    if match_count and not dry_run:
        table.delete(plan)
        row_count, match_count = count_rows(table.read())
    return PurgeResult(path, plan, *counts_before, row_count, match_count)


def purge(
    warehouse: Warehouse,
    scope: PurgeScope,
    *,
    confirm: bool = False,
    dry_run: bool = False,
    tables: Sequence[ServingTable] = FACT_TABLES,
) -> dict[ServingTable, PurgeResult]:
    """Delete all versions of the facts in ``scope``; a dry run only writes the plan.

    The plan contains the full rows to be deleted, so upserting it rolls back the purge.
    """
    _require_confirmation(confirm or dry_run)
    results = run_concurrently(
        warehouse.spark,
        {
            table: partial(_purge_table, warehouse, table, scope, dry_run)
            for table in tables
        },
    )
    unpurged_tables = [
        table.name for table, result in results.items() if result.matching_after
    ]
    if unpurged_tables and not dry_run:
        raise RuntimeError(
            f"matching facts remain in {', '.join(unpurged_tables)}; is a load running?"
        )
    return results


def purge_and_report(
    warehouse: Warehouse,
    scope: PurgeScope,
    settings: QualitySettings,
    *,
    confirm: bool = False,
    dry_run: bool = False,
) -> dict[str, Any]:
    """Purge facts, checking data quality before and after, and write a ``recovery`` report.

    The recovery passes if the tables pass the quality gate after the purge.
    """
    _require_confirmation(confirm or dry_run)
    before = after = quality.inspect_warehouse(warehouse, settings)
    results = purge(warehouse, scope, confirm=confirm, dry_run=dry_run)
    if changed_tables := [
        spec
        for spec, result in results.items()
        if result.rows_after != result.rows_before
    ]:
        after = quality.inspect_warehouse(
            warehouse, settings, earlier=before, changed=changed_tables
        )
    failures = get_quality_gate_failures(warehouse.spark, after.quality)
    gate_status = "failed" if failures else "passed"
    report = {
        "status": "dry_run" if dry_run else gate_status,
        "scope": vars(scope),
        "tables": [
            {"target_table": spec.name, **result.summary()}
            for spec, result in results.items()
        ],
        "quality_before": before.quality,
        "quality_after": after.quality,
        "gate_failures": failures,
    }
    warehouse.write_report("recovery", report)
    return report


def _measure_payments(payments: DataFrame) -> dict[str, Any]:
    conditions = findings.get_finding_conditions(PAYMENTS)
    metrics = aggregate_by(
        payments,
        payment_facts="count(*)",
        captured_cents=money.sum_as_bigint(
            "IF(payment_status = 'captured', amount_cents, NULL)"
        ),
        **{name: f"count_if({condition})" for name, condition in conditions.items()},
    ).first()
    return {**metrics.asDict(), "clean": not any(metrics[name] for name in conditions)}


def repair_payments(
    log: DataFrame,
    warehouse: Warehouse,
    scope: PurgeScope,
    settings: LoadSettings = LoadSettings(topics=(PAYMENTS_TOPIC,)),
    *,
    confirm: bool = False,
) -> dict[str, Any]:
    """Purge payment facts, replay their topic, and write a ``payment_repair`` report.

    Metrics cover the table before the purge, after the purge and after the replay. The replay
    restores any purged payments that have valid messages in the log.
    """
    stages = {"before": warehouse.read(PAYMENTS)}
    purge(warehouse, scope, confirm=confirm, tables=[PAYMENTS])
    stages["purged"] = warehouse.read(PAYMENTS)
    replay(
        log, warehouse, ReplayScope(), replace(settings, mappings=(mapping.PAYMENTS,))
    )
    stages["replayed"] = warehouse.read(PAYMENTS)
    metrics_by_stage = run_concurrently(
        warehouse.spark,
        {name: partial(_measure_payments, df) for name, df in stages.items()},
    )
    report = {
        "status": "passed" if metrics_by_stage["replayed"]["clean"] else "failed",
        "scope": vars(scope),
        "stages": [
            {"stage": name, **metrics} for name, metrics in metrics_by_stage.items()
        ],
    }
    warehouse.write_report("payment_repair", report)
    return report


def compact_fact_tables(
    warehouse: Warehouse, tables: Sequence[ServingTable] = FACT_TABLES
) -> dict[ServingTable, DataFrame]:
    """Deduplicate facts to one version per source row; return retained rows with ``versions``."""
    current_facts = {}

    def stage_current_facts(table: ServingTable, facts: DataFrame) -> DataFrame:
        current_facts[table] = stage(get_current_facts(facts, table))
        return current_facts[table]

    def compact_table(table: ServingTable) -> DataFrame:
        warehouse.table(table).transform(partial(stage_current_facts, table))
        return current_facts[table]

    return run_concurrently(
        warehouse.spark, {table: partial(compact_table, table) for table in tables}
    )
