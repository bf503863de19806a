"""Recovery queries run on sandbox copies of the stored tables: replays, purges and backfills."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starstream.model import (
    FACT_TABLES,
    MESSAGE_ID,
    ORDER_LINES,
    PAYMENTS,
    SERVING_TABLES,
    SUPPORT_CASES,
)
from starstream.operators import mapping
from starstream.operators.validation import OUTCOME_SQL
from starstream.operators.versions import union_serving_tables
from starstream.plans import purge, redrive, replay, source_repair
from starstream.plans.acceptance import PROBE_PREFIXES
from starstream.plans.checks import QualitySettings
from starstream.plans.load import load
from starstream.queries import STORED_AS_OF
from starstream.settings import PAYMENTS_TOPIC, LoadSettings
from starstream.sources.inputs import (
    SOURCE_ROWS,
    folder_reader,
    read_change_log,
    read_for_parsing,
)
from starstream.sources.warehouse import Warehouse

# The incident to recover from: a faulty release's time range and the source positions it wrote.
FAULTY_RELEASE = replay.ReplayScope(
    since=datetime(2026, 3, 1), until=datetime(2026, 3, 3)
)
BAD_BILLING_POSITION = "file:binlog.000007|pos:4821"
BAD_POSITIONS = ("lsn:7004821|tx:700", BAD_BILLING_POSITION, "unknown")
RAISED_LIMITS = LoadSettings(max_payment_cents=25_000_000, overpay_tolerance_cents=500)


def log_serving_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the facts expected from the change log with stored facts, per topic and day."""
    return replay.find_replay_candidates(
        read_change_log(spark, data_dir), folder_reader(spark, data_dir)
    )


def replay_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the entire payments topic into the stored table and return the payment facts."""
    warehouse = Warehouse.sandbox(spark).adopt(data_dir, [PAYMENTS])
    scope = replay.ReplayScope(topics=(PAYMENTS_TOPIC,))
    settings = LoadSettings(mappings=(mapping.PAYMENTS,))
    replay.replay(read_change_log(spark, data_dir), warehouse, scope, settings)
    return warehouse.read(PAYMENTS)


def replay_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the faulty release's two-day range and report the changes per serving table."""
    warehouse = Warehouse.sandbox(spark).adopt(data_dir, SERVING_TABLES)
    return replay.replay_and_compare(
        read_change_log(spark, data_dir), warehouse, FAULTY_RELEASE
    )


def dead_letter_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redrive a load's dead letters with raised limits and return the outcome of each."""
    warehouse = Warehouse.sandbox(spark)
    log = read_change_log(spark, data_dir)
    load(log, warehouse)
    _, evaluated = redrive.redrive(log, warehouse, RAISED_LIMITS)
    outcomes = evaluated.selectExpr(
        *MESSAGE_ID,
        "first_stage",
        f"{OUTCOME_SQL} AS outcome",
        "stage",
        "get(issues, 0).error_code AS error_code",
    )
    payment_rows = mapping.build_serving_rows(evaluated, mapping.PAYMENTS)
    facts = payment_rows.select(*MESSAGE_ID, "payment_day", "fact_id", "amount_cents")
    return outcomes.join(facts, list(MESSAGE_ID), "left")


def resnapshot_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a fresh snapshot of the source table and return the order-line facts."""
    warehouse = Warehouse.sandbox(spark).adopt(data_dir, [ORDER_LINES])
    source_rows = read_for_parsing(spark, data_dir, SOURCE_ROWS)
    replay.resnapshot(source_rows, warehouse, ["public.order_items"])
    return warehouse.read(ORDER_LINES)


def purge_facts_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge test payments and tickets and return before/after row counts per fact table."""
    warehouse = Warehouse.sandbox(spark).adopt(data_dir, SERVING_TABLES)
    scope = purge.PurgeScope(
        prefixes={table.name: prefix for table, prefix in PROBE_PREFIXES.items()}
    )
    purge.purge_and_report(
        warehouse, scope, QualitySettings(as_of=STORED_AS_OF), confirm=True
    )
    schema = """tables array<struct<target_table string, rows_before bigint, deleted_rows bigint,
        rows_after bigint, matching_after bigint>>"""
    return warehouse.read_report("recovery", schema).selectExpr("inline(tables)")


def purge_facts_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge facts with a bad or unknown source position and return the deleted rows."""
    warehouse = Warehouse.sandbox(spark).adopt(data_dir, FACT_TABLES)
    purge_results = purge.purge(
        warehouse, purge.PurgeScope(positions=BAD_POSITIONS), confirm=True
    )
    deleted_by_table = {table: result.plan for table, result in purge_results.items()}
    return union_serving_tables(
        deleted_by_table,
        "target_table",
        "fact_id",
        "row_day",
        "business_id",
        "measure",
        "source_position",
    )


def purge_replay_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment fact quality metrics before a purge, after it, and after the replay."""
    warehouse = Warehouse.sandbox(spark).adopt(data_dir, [PAYMENTS])
    scope = purge.PurgeScope(
        prefixes={PAYMENTS.name: PROBE_PREFIXES[PAYMENTS]},
        positions=(BAD_BILLING_POSITION,),
    )
    purge.repair_payments(
        read_change_log(spark, data_dir), warehouse, scope, confirm=True
    )
    schema = """stages array<struct<stage string, payment_facts bigint, captured_cents bigint,
        negative_payment_facts bigint, null_payment_dimensions bigint,
        unknown_payment_enums bigint, clean boolean>>"""
    return warehouse.read_report("payment_repair", schema).selectExpr("inline(stages)")


def dedupe_fact_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each fact table to one version per source row and return the retained facts."""
    retained_by_table = purge.compact_fact_tables(
        Warehouse.sandbox(spark).adopt(data_dir, FACT_TABLES)
    )
    return union_serving_tables(
        retained_by_table,
        "target_table",
        "fact_id",
        "business_id",
        "row_day",
        "measure",
        "event_ts",
        "versions",
    )


def backfill_order_item_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source order items after backfilling older items with their order's fields."""
    warehouse = Warehouse.sandbox(spark).adopt(data_dir, [SOURCE_ROWS])
    return source_repair.backfill(warehouse, source_repair.ORDER_ITEM_BACKFILL)


def backfill_payment_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source payments after backfilling missing order and customer IDs from invoices."""
    warehouse = Warehouse.sandbox(spark).adopt(data_dir, [SOURCE_ROWS])
    return source_repair.backfill(warehouse, source_repair.PAYMENT_BACKFILL)


def purge_source_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge leftover test rows and return before/after row counts per source collection."""
    warehouse = Warehouse.sandbox(spark).adopt(data_dir, [SOURCE_ROWS])
    prefixes = {
        "billing.payments": PROBE_PREFIXES[PAYMENTS],
        "engagement.support_tickets": PROBE_PREFIXES[SUPPORT_CASES],
    }
    return source_repair.purge_source_rows(warehouse, prefixes)
