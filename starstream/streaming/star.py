"""Streaming jobs that load the serving tables and record payment verdicts."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starstream.plans.consumer import (
    Consumer,
    ShadowPaymentConsumer,
    ServingTableConsumer,
)
from starstream.plans.load import prefilter_mapped_tables
from starstream.settings import LoadSettings
from starstream.sources.warehouse import Warehouse
from starstream.streaming import runner


def follow(consumer: Consumer, log: DataFrame, drain: bool = True) -> StreamingQuery:
    """Start a query that passes each micro-batch of the change stream to ``consumer``.

    Spark commits the checkpoint only after the consumer has stored the batch and its own progress.
    The consumer skips messages it has already consumed, so a redelivered batch is applied once.
    """

    def consume(batch: DataFrame, batch_id: int) -> None:
        consumer.consume(batch)

    writer = log.writeStream.foreachBatch(consume)
    return runner.start(writer, consumer.warehouse, consumer.job, drain)


def load_stream(
    log: DataFrame,
    warehouse: Warehouse,
    settings: LoadSettings = LoadSettings(),
    drain: bool = True,
) -> StreamingQuery:
    """Keep the serving tables, dead letters and counters up to date from the change stream."""
    return follow(ServingTableConsumer(warehouse, settings), log, drain)


def payment_verdict_stream(
    log: DataFrame,
    warehouse: Warehouse,
    settings: LoadSettings = LoadSettings(),
    drain: bool = True,
) -> StreamingQuery:
    """Record a verdict for each valid payment in the micro-batch in which it arrives."""
    consumer = ShadowPaymentConsumer(warehouse, settings)
    return follow(consumer, prefilter_mapped_tables(log, consumer.settings), drain)
