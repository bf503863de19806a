"""Full loads of the change log: single-batch loads, bounded runs and verified rebuilds."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starstream.model import MESSAGE_ID, SERVING_TABLES
from starstream.operators.validation import OUTCOME_SQL
from starstream.operators.versions import COMMON_COLUMNS, union_serving_tables
from starstream.plans import acceptance, load_metrics
from starstream.plans.checks import QualitySettings
from starstream.plans.consumer import ServingTableConsumer
from starstream.plans.load import load
from starstream.plans.replay import ReplayScope
from starstream.queries import LOG_ENDS_AT
from starstream.sources import scratch
from starstream.sources.archive import LogArchive
from starstream.sources.inputs import read_change_log
from starstream.sources.warehouse import Warehouse

FIRST_RUN_MESSAGES = 500
# The range of the log still retained at each of the two archive runs.
ARCHIVE_RUNS = (
    ReplayScope(until=datetime(2026, 3, 20, 12)),
    ReplayScope(since=datetime(2026, 3, 10, 12)),
)


def read_all_serving_rows(warehouse: Warehouse) -> DataFrame:
    """Union all seven serving tables on their common columns."""
    serving_dfs = {table: warehouse.read(table) for table in SERVING_TABLES}
    return union_serving_tables(serving_dfs, *COMMON_COLUMNS)


def star_load_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the full change log to the serving tables in one batch and return their rows."""
    warehouse = Warehouse.sandbox(spark).adopt(data_dir, SERVING_TABLES)
    load(read_change_log(spark, data_dir), warehouse)
    return read_all_serving_rows(warehouse)


def bounded_run_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume 500 messages, resume in a second run, and return each message's run and outcome."""
    warehouse = Warehouse.sandbox(spark)
    log = read_change_log(spark, data_dir)
    ServingTableConsumer(warehouse).consume(log, max_messages=FIRST_RUN_MESSAGES)
    resumed_consumer = ServingTableConsumer(warehouse)
    resumed_consumer.consume(log)
    return resumed_consumer.messages().selectExpr(
        *MESSAGE_ID, "batch AS run_no", f"{OUTCOME_SQL} AS outcome"
    )


def rebuild_and_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the serving tables from the log alone and return row counts and summary totals."""
    warehouse = Warehouse.sandbox(spark)
    quality_settings = QualitySettings(as_of=LOG_ENDS_AT)
    acceptance.rebuild_and_verify(
        read_change_log(spark, data_dir), warehouse, quality_settings
    )
    count_fields = ", ".join(f"{name} bigint" for name in acceptance.COUNTED_TABLES)
    summary_fields = "grossRevenue double, paymentAmount double, openAmount double"
    schema = f"counts struct<{count_fields}>, summary struct<{summary_fields}>, tables_filled boolean"
    return warehouse.read_report("rebuild", schema).selectExpr(
        "counts.*",
        "summary.grossRevenue AS gross_revenue",
        "summary.paymentAmount AS payment_amount",
        "summary.openAmount AS open_amount",
        "tables_filled",
    )


def anomaly_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the load rejects each test row in the log or, if benign, stores it exactly once."""
    log = read_change_log(spark, data_dir)
    _, probes = acceptance.run_anomaly_probes(log, Warehouse.sandbox(spark))
    return probes


def rebuild_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the log in two runs and compare serving rows rebuilt from the archive and the log."""
    log = read_change_log(spark, data_dir)
    archive = LogArchive(spark, scratch.new_scratch_path(spark))
    for scope in ARCHIVE_RUNS:
        archive.write(scope.select(log))
    _, comparison = acceptance.verify_archive(archive, log, Warehouse.sandbox(spark))
    return comparison


def load_metric_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full change log and return the published counters as metric samples."""
    warehouse = Warehouse.sandbox(spark)
    messages = load(read_change_log(spark, data_dir), warehouse).messages
    return load_metrics.publish_counters(messages, warehouse)
