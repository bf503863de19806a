"""CLI command handlers. Each returns a report to print, or None."""

from collections.abc import Callable
from typing import Any

from starstream.cli import options
from starstream.cli.options import (
    DATA,
    QUALITY_OPTIONS,
    LOAD_OPTIONS,
    LOG_SOURCE,
    PURGE_OPTIONS,
    WAREHOUSE,
    CommandContext,
    Option,
)
from starstream.functions import times
from starstream.model import SERVING_TABLES
from starstream.operators.dead_letters import DEAD_LETTERS
from starstream.operators.rows import aggregate_by
from starstream.plans import (
    acceptance,
    dashboard,
    governance,
    history,
    load,
    load_metrics,
    purge,
    quality,
    redrive,
    replay,
    saved_snapshots,
    settlement,
    source_repair,
    source_sync,
)
from starstream.plans.consumer import ServingTableConsumer
from starstream.plans.legacy import PRODUCT_TOPICS, USERS_TOPIC
from starstream.queries.catalog import all_queries
from starstream.settings import PAYMENTS_TOPIC, SUBSCRIBED_TOPICS, require_whole_number
from starstream.sources import inputs
from starstream.sources.archive import LogArchive
from starstream.sources.warehouse import Warehouse
from starstream.streaming import aggregates, lag_notices, legacy, runner, star

MAX_REJECTIONS_SHOWN = 20

Report = dict[str, Any]
Command = Callable[[CommandContext], Report | None]

COMMANDS: dict[str, tuple[Command, tuple[Option, ...]]] = {}


def command(name: str, *command_options: Option) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        COMMANDS[name] = handler, command_options
        return handler

    return register


@command(
    "query",
    options.option(
        "name", "a name that `queries` lists", choices=all_queries(), metavar="NAME"
    ),
    DATA,
    options.OUTPUT,
)
def run_query(call: CommandContext) -> None:
    """Run a named query and show its first rows, or write the full result."""
    call.present(all_queries()[call.args.name](call.spark, call.args.data))


@command(
    "sql", options.option("statement", "a Spark SQL query"), WAREHOUSE, options.OUTPUT
)
def run_sql(call: CommandContext) -> None:
    """Run a Spark SQL query against the serving tables."""
    call.warehouse.create_views()
    call.present(call.spark.sql(call.args.statement))


@command("adopt", DATA, WAREHOUSE)
def run_adopt(call: CommandContext) -> None:
    """Initialize a warehouse from existing serving tables without copying or modifying them."""
    call.warehouse.adopt(call.args.data, SERVING_TABLES)


@command(
    "load",
    LOG_SOURCE,
    *LOAD_OPTIONS,
    options.flag_option("--publish", "store the counters as metric samples"),
)
def run_load(call: CommandContext) -> Report:
    """Apply the full change log to the serving tables in one run."""
    result = load.load(call.log(), call.warehouse, call.load_settings())
    if call.args.publish:
        load_metrics.publish_counters(result.messages, call.warehouse)
    return result.counters


@command("consume", LOG_SOURCE, *LOAD_OPTIONS, options.MAX_MESSAGES)
def run_consume(call: CommandContext) -> Report:
    """Incrementally load unprocessed messages and checkpoint progress."""
    consumer = ServingTableConsumer(call.warehouse, call.load_settings())
    return consumer.consume(call.log(), call.args.max_messages).totals()


@command("stream", *options.STREAM_OPTIONS, *LOAD_OPTIONS)
def run_stream(call: CommandContext) -> Report:
    """Keep the serving tables up to date from the live change stream."""
    settings = call.load_settings()
    log = call.live_log(settings.topics)
    runner.await_all(star.load_stream(log, call.warehouse, settings, call.args.drain))
    return run_status(call)


@command("status", WAREHOUSE)
def run_status(call: CommandContext) -> Report:
    """Show the counters and write latency published by `consume` and `stream`."""
    return ServingTableConsumer(call.warehouse).progress().totals()


@command("stream-verdicts", *options.STREAM_OPTIONS, *LOAD_OPTIONS)
def run_stream_verdicts(call: CommandContext) -> None:
    """Record each payment's validation result in deferred and strict mode, without loading it."""
    settings = call.load_settings()
    log = call.live_log(settings.topics)
    runner.await_all(
        star.payment_verdict_stream(log, call.warehouse, settings, call.args.drain)
    )


@command("stream-totals", *options.STREAM_OPTIONS, WAREHOUSE)
def run_stream_totals(call: CommandContext) -> None:
    """Maintain streaming aggregates of daily revenue and per-topic throughput."""
    warehouse, drain = call.warehouse, call.args.drain
    revenue_query = aggregates.revenue_stream(
        call.live_log(SUBSCRIBED_TOPICS), warehouse, drain=drain
    )
    runner.await_all(
        [revenue_query, aggregates.throughput_stream(call.live_log(), warehouse, drain)]
    )


@command("stream-legacy", *options.STREAM_OPTIONS, DATA, WAREHOUSE)
def run_stream_legacy(call: CommandContext) -> None:
    """Consume the legacy system's product and user topics."""
    log = call.live_log((*PRODUCT_TOPICS, USERS_TOPIC))
    drain = call.args.drain
    user_query = legacy.user_stream(
        log, call.read(inputs.REGIONS), call.warehouse, drain
    )
    runner.await_all([user_query, *legacy.product_streams(log, call.warehouse, drain)])


@command(
    "stream-notices",
    options.option(
        "--folder", "folder into which metric samples are dropped", required=True
    ),
    options.MAX_BATCH_BYTES,
    options.DRAIN,
    WAREHOUSE,
)
def run_stream_notices(call: CommandContext) -> None:
    """Append firing and resolved alert notifications for source lag."""
    samples = call.folder_stream(inputs.METRIC_SAMPLES)
    runner.await_all(
        lag_notices.notice_stream(samples, call.warehouse, call.args.drain)
    )


@command(
    "replay",
    LOG_SOURCE,
    *LOAD_OPTIONS,
    options.moment("--since", "first arrival time"),
    options.moment("--until", "arrival time to stop before"),
    options.option("--key", "only messages with this key", type=str.encode),
    options.MAX_MESSAGES,
)
def run_replay(call: CommandContext) -> Report:
    """Replay messages by topic, time range or key, and compare the tables before and after."""
    args = call.args
    scope = replay.ReplayScope(
        since=args.since,
        until=args.until,
        msg_key=args.key,
        max_messages=args.max_messages,
    )
    comparison = replay.replay_and_compare(
        call.log(), call.warehouse, scope, call.load_settings()
    )
    return {"tables": [row.asDict() for row in comparison.collect()]}


@command("redrive", LOG_SOURCE, *LOAD_OPTIONS)
def run_redrive(call: CommandContext) -> Report:
    """Revalidate dead letters against new limits and load those that now pass."""
    settings = call.load_settings()
    report, _ = redrive.redrive(call.log(), call.warehouse, settings)
    return report


@command(
    "resnapshot",
    DATA,
    *LOAD_OPTIONS,
    options.repeatable_option("--collection", "such as public.products"),
)
def run_resnapshot(call: CommandContext) -> Report:
    """Load exported source rows as snapshot events."""
    source_rows = call.read(inputs.SOURCE_ROWS)
    settings = call.load_settings()
    return replay.resnapshot(
        source_rows, call.warehouse, call.args.collection, settings
    ).counters


@command("rebuild", LOG_SOURCE, *LOAD_OPTIONS, *QUALITY_OPTIONS)
def run_rebuild(call: CommandContext) -> Report:
    """Fill an empty warehouse from the log alone and verify the result."""
    settings = call.quality_settings(), call.load_settings()
    return acceptance.rebuild_and_verify(call.log(), call.warehouse, *settings)


@command("probe", LOG_SOURCE, *LOAD_OPTIONS)
def run_probe(call: CommandContext) -> Report:
    """Load a log containing deliberately invalid test rows and verify that they are rejected."""
    report, _ = acceptance.run_anomaly_probes(
        call.log(), call.warehouse, call.load_settings()
    )
    return report


@command(
    "purge",
    WAREHOUSE,
    *PURGE_OPTIONS,
    options.flag_option("--dry-run", "only write the plan"),
    *QUALITY_OPTIONS,
)
def run_purge(call: CommandContext) -> Report:
    """Delete invalid fact rows by business-id prefix or source position."""
    return purge.purge_and_report(
        call.warehouse,
        call.purge_scope(),
        call.quality_settings(),
        confirm=call.args.yes,
        dry_run=call.args.dry_run,
    )


@command("repair-payments", LOG_SOURCE, *LOAD_OPTIONS, *PURGE_OPTIONS)
def run_repair_payments(call: CommandContext) -> Report:
    """Purge payment facts, replay their topic and check the result."""
    scope = call.purge_scope()
    settings = call.load_settings((PAYMENTS_TOPIC,))
    return purge.repair_payments(
        call.log(), call.warehouse, scope, settings, confirm=call.args.yes
    )


@command(
    "dedupe",
    WAREHOUSE,
    options.flag_option("--yes", "confirm dropping the older versions"),
)
def run_dedupe(call: CommandContext) -> None:
    """Deduplicate the fact tables, keeping one version per source row."""
    if not call.args.yes:
        raise ValueError("dropping versions has to be confirmed with --yes")
    purge.compact_fact_tables(call.warehouse)


@command("backfill", DATA, WAREHOUSE)
def run_backfill(call: CommandContext) -> Report:
    """Backfill missing order item and payment fields in the warehouse's copy of the source rows."""
    if not call.warehouse.table(inputs.SOURCE_ROWS).exists():
        call.warehouse.adopt(call.args.data, [inputs.SOURCE_ROWS])
    return {
        rule.collection: source_repair.backfill(call.warehouse, rule)
        .filter("backfilled")
        .count()
        for rule in (source_repair.ORDER_ITEM_BACKFILL, source_repair.PAYMENT_BACKFILL)
    }


@command(
    "resize",
    WAREHOUSE,
    options.number("--rows-per-bucket", "size to aim at", 1_000_000),
)
def run_resize(call: CommandContext) -> Report:
    """Rebucket the tables to match their size and list the replaced folders that can be expired."""
    require_whole_number("rows_per_bucket", call.args.rows_per_bucket, minimum=1)
    tables = map(
        call.warehouse.table, (*SERVING_TABLES, DEAD_LETTERS, history.CURRENT_STATE)
    )
    report = {}
    for table in (*tables, ServingTableConsumer(call.warehouse).knowledge):
        table.resize(call.args.rows_per_bucket)
        report[table.spec.name] = {
            "used": table.folders(),
            "unused": table.unused_folders(),
        }
    return report


@command(
    "quality",
    WAREHOUSE,
    options.METRICS,
    *QUALITY_OPTIONS,
    options.flag_option(
        "--list-rows", "also write the rows, days and orders behind failed checks"
    ),
)
def run_quality(call: CommandContext) -> Report:
    """Run the eight quality checks."""
    report = quality.write_quality_report(
        call.warehouse, call.quality_settings(), call.telemetry
    )
    if call.args.list_rows:
        report["offendingRows"], _ = quality.write_offending_rows(call.warehouse)
    return {
        "status": "failed" if report["overallStatus"] == "fail" else "passed",
        **report,
    }


@command(
    "settlement",
    WAREHOUSE,
    options.AS_OF,
    options.number("--tolerance-hours", "time to settle", settlement.TOLERANCE_HOURS),
)
def run_settlement(call: CommandContext) -> Report:
    """Fail if an order remains overpaid, or a payment over-refunded, past the tolerance window."""
    as_of = times.as_utc(call.args.as_of)
    tolerance_hours = call.args.tolerance_hours
    report, _ = settlement.check_settlement(call.warehouse, as_of, tolerance_hours)
    return report


@command("dashboard", WAREHOUSE, options.METRICS, *QUALITY_OPTIONS)
def run_dashboard(call: CommandContext) -> Report:
    """Write a dashboard snapshot."""
    snapshot = dashboard.write_snapshot(
        call.warehouse, call.quality_settings(), call.telemetry
    )
    return {
        "path": call.warehouse.report_paths("dashboard")[-1],
        "summary": snapshot["summary"],
    }


@command(
    "gate",
    options.mutually_exclusive(
        options.option("--snapshot", "dashboard documents to judge now", nargs="+"),
        options.option("--data", "folder with dashboard_snapshots.parquet"),
    ),
    options.number(
        "--max-age-seconds", "age limit", saved_snapshots.MAX_SNAPSHOT_AGE_SECONDS
    ),
    options.flag_option("--allow-warnings", "accept checks that only warn"),
)
def run_gate(call: CommandContext) -> Report:
    """Reject dashboard snapshots that are stale, malformed or failing quality checks."""
    args = call.args
    if args.snapshot:
        snapshots = saved_snapshots.read_snapshot_files(
            call.spark, args.snapshot, times.as_utc()
        )
    else:
        snapshots = call.read(inputs.DASHBOARD_SNAPSHOTS)
    results = saved_snapshots.apply_quality_gate(
        snapshots, args.max_age_seconds, args.allow_warnings
    )
    total, rejected = aggregate_by(
        results, total="count(*)", refused="count_if(NOT passed)"
    ).first()
    return {
        "status": "passed" if total and not rejected else "failed",
        "snapshots": total,
        "refused": rejected,
        "examples": [
            row.asDict()
            for row in results.filter("NOT passed").take(MAX_REJECTIONS_SHOWN)
        ],
    }


@command("history", DATA, WAREHOUSE)
def run_history(call: CommandContext) -> None:
    """Merge the log into the change-history and current-state tables."""
    for merge in (history.record_history, history.merge_current_state):
        merge(call.log(), call.read(inputs.SOURCE_CONTRACTS), call.warehouse)


@command(
    "repair-state",
    DATA,
    WAREHOUSE,
    options.repeatable_option("--collection", "instead of all"),
)
def run_repair_state(call: CommandContext) -> Report:
    """Reconcile the current-state table with a source export and repair any mismatches."""
    source_rows = call.read(inputs.SOURCE_ROWS)
    contracts = call.read(inputs.SOURCE_CONTRACTS)
    report, _ = source_sync.repair_state(
        source_rows, contracts, call.warehouse, call.args.collection
    )
    return report


@command("archive", DATA, options.ARCHIVE)
def run_archive(call: CommandContext) -> None:
    """Archive the raw log by topic and day."""
    LogArchive(call.spark, call.args.archive).write(call.read(inputs.CHANGE_LOG))


@command("verify-archive", DATA, options.ARCHIVE, *LOAD_OPTIONS)
def run_verify_archive(call: CommandContext) -> Report:
    """Fill an empty warehouse from the archive, and compare it with a rebuild from the log."""
    archive = LogArchive(call.spark, call.args.archive)
    settings = call.load_settings()
    report, _ = acceptance.verify_archive(archive, call.log(), call.warehouse, settings)
    return report


@command(
    "export",
    DATA,
    WAREHOUSE,
    options.option("--to", "folder for the exports", required=True),
)
def run_export(call: CommandContext) -> None:
    """Export facts with masked customer ids, using the salt from the Spark session config."""
    governance.export_masked_facts(
        call.warehouse.read,
        call.read(inputs.SOURCE_CONTRACTS),
        call.spark.conf.get(governance.SALT_CONFIG_KEY, ""),
        Warehouse(call.spark, call.args.to),
    )
