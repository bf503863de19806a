"""Tables derived directly from the raw change log, and message delivery audits."""

from pyspark.sql import DataFrame, SparkSession

from starstream.plans import history, legacy, log_audit, source_sync
from starstream.sources import scratch
from starstream.sources.archive import LogArchive
from starstream.sources.inputs import (
    CHANGE_LOG,
    SOURCE_CONTRACTS,
    SOURCE_ROWS,
    read_change_log,
    read_table,
)
from starstream.sources.warehouse import Warehouse


def change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the audit table of what changed and when for each source row covered by a contract."""
    log = read_change_log(spark, data_dir)
    contracts = read_table(spark, data_dir, SOURCE_CONTRACTS)
    return history.record_history(log, contracts, Warehouse.sandbox(spark))


def current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each source row with a contract, handling late and resent events."""
    log = read_change_log(spark, data_dir)
    contracts = read_table(spark, data_dir, SOURCE_CONTRACTS)
    return history.merge_current_state(log, contracts, Warehouse.sandbox(spark))


def lost_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each source row's change sequence that indicate a lost event."""
    log = read_change_log(spark, data_dir)
    contracts = read_table(spark, data_dir, SOURCE_CONTRACTS)
    return history.find_change_sequence_gaps(log, contracts)


def source_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that differ between the source databases and the change log."""
    return source_sync.reconcile_with_sources(
        read_change_log(spark, data_dir),
        read_table(spark, data_dir, SOURCE_ROWS),
        read_table(spark, data_dir, SOURCE_CONTRACTS),
        Warehouse.sandbox(spark),
    )


def repair_state_from_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each source row after applying corrections from the export."""
    warehouse = Warehouse.sandbox(spark)
    contracts = read_table(spark, data_dir, SOURCE_CONTRACTS)
    history.merge_current_state(read_change_log(spark, data_dir), contracts, warehouse)
    source_rows = read_table(spark, data_dir, SOURCE_ROWS)
    _, state = source_sync.repair_state(source_rows, contracts, warehouse)
    return state.drop("stale_arrival", "image_json")


def legacy_product_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current row for each product in the legacy system, with deletes applied."""
    products = legacy.get_current_products(read_change_log(spark, data_dir))
    return Warehouse.sandbox(spark).table(legacy.CURRENT_PRODUCTS).rewrite(products)


def compact_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the log, keeping only the latest message for each key."""
    return log_audit.compact(
        read_table(spark, data_dir, CHANGE_LOG), Warehouse.sandbox(spark)
    )


def archive_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the full log, read it back and summarize it by topic, day and partition."""
    archive = LogArchive(spark, scratch.new_scratch_path(spark))
    archive.write(read_table(spark, data_dir, CHANGE_LOG))
    return log_audit.describe_archive(archive.read())


def late_and_repeated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redelivered messages, resent changes and out-of-order changes per topic."""
    return log_audit.audit_delivery(read_change_log(spark, data_dir))


def log_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offset ranges in each log partition."""
    return log_audit.find_offset_gaps(read_table(spark, data_dir, CHANGE_LOG))


def capture_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical and worst-case lag from source commit to arrival, per topic and day."""
    return log_audit.compute_capture_lag(read_change_log(spark, data_dir))


def distinct_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative number of distinct changed keys per topic."""
    return log_audit.estimate_distinct_keys(read_table(spark, data_dir, CHANGE_LOG))
