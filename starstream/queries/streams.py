"""Streaming queries that replay a stored table in batches, restarting the job between batches."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starstream.model import ARRIVAL_ORDER, SERVING_TABLES
from starstream.operators.rows import cast_amounts_to_double
from starstream.plans.consumer import PAYMENT_VERDICTS
from starstream.plans.legacy import PRODUCT_TOPICS, USERS_TOPIC
from starstream.queries.loads import read_all_serving_rows
from starstream.settings import SUBSCRIBED_TOPICS
from starstream.sources.inputs import (
    CHANGE_LOG,
    METRIC_SAMPLES,
    REGIONS,
    read_change_log,
    read_table,
)
from starstream.sources.warehouse import Warehouse
from starstream.streaming import aggregates, lag_notices, legacy, runner, star


def _replay_log(
    spark: SparkSession, data_dir: str, job: runner.Job, topics: Sequence[str] = ()
) -> None:
    """Stream ``topics`` (default: all) to the job, simulating a broker subscription."""
    log = read_change_log(spark, data_dir)
    messages = log.filter(log.topic.isin(*topics)) if topics else log
    runner.replay_as_stream(messages, CHANGE_LOG, "arrived_at", job)


def star_load_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming load on the change log and return all serving table rows."""
    warehouse = Warehouse.sandbox(spark).adopt(data_dir, SERVING_TABLES)
    _replay_log(
        spark,
        data_dir,
        partial(star.load_stream, warehouse=warehouse),
        SUBSCRIBED_TOPICS,
    )
    return read_all_serving_rows(warehouse)


def stream_payment_guardrails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming guardrail results for each valid payment, in deferred and strict mode."""
    warehouse = Warehouse.sandbox(spark)
    _replay_log(
        spark,
        data_dir,
        partial(star.payment_verdict_stream, warehouse=warehouse),
        SUBSCRIBED_TOPICS,
    )
    return warehouse.read(PAYMENT_VERDICTS).drop("arrival_day")


def stream_revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming revenue aggregation and return the daily revenue table."""
    warehouse = Warehouse.sandbox(spark)
    job = partial(aggregates.revenue_stream, warehouse=warehouse)
    _replay_log(spark, data_dir, job, SUBSCRIBED_TOPICS)
    return cast_amounts_to_double(warehouse.read(aggregates.DAILY_REVENUE))


def stream_topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stream's events, deletes and late events per topic and five-minute window."""
    warehouse = Warehouse.sandbox(spark)
    _replay_log(
        spark, data_dir, partial(aggregates.throughput_stream, warehouse=warehouse)
    )
    return warehouse.read(aggregates.TOPIC_THROUGHPUT).drop("event_week")


def stream_lag_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the metric samples and return firing and resolved notifications for source lag."""
    warehouse = Warehouse.sandbox(spark)
    samples = lag_notices.with_end_of_input(read_table(spark, data_dir, METRIC_SAMPLES))
    job = partial(lag_notices.notice_stream, warehouse=warehouse)
    runner.replay_as_stream(samples, METRIC_SAMPLES, "scraped_at", job)
    return warehouse.read(lag_notices.LAG_NOTICES).drop("block")


def legacy_product_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the four legacy product streams into a single history table and return it."""
    warehouse = Warehouse.sandbox(spark)
    _replay_log(
        spark,
        data_dir,
        partial(legacy.product_streams, warehouse=warehouse),
        PRODUCT_TOPICS,
    )
    return warehouse.read(legacy.PRODUCT_HISTORY).drop(*ARRIVAL_ORDER)


def legacy_user_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the legacy user stream with gender labels and region names."""
    warehouse = Warehouse.sandbox(spark)
    regions = read_table(spark, data_dir, REGIONS)
    job = partial(legacy.user_stream, regions=regions, warehouse=warehouse)
    _replay_log(spark, data_dir, job, [USERS_TOPIC])
    return warehouse.read(legacy.USERS).drop(*legacy.USERS.key)
