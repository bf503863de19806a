"""Helpers for starting streaming jobs and replaying stored tables through them."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starstream.functions import times
from starstream.functions.text import case_when
from starstream.model import TableSpec
from starstream.operators.rows import extend
from starstream.sources import files, scratch
from starstream.sources.streams import read_folder_stream
from starstream.sources.warehouse import Warehouse

TRIGGER_INTERVAL = "30 seconds"

# Starts one or more streaming queries on a streaming DataFrame.
Job = Callable[[DataFrame], StreamingQuery | Sequence[StreamingQuery]]


def start(
    writer: DataStreamWriter, warehouse: Warehouse, job_name: str, drain: bool
) -> StreamingQuery:
    """Start from the job's checkpoint and run indefinitely or, with ``drain``, until caught up."""
    trigger = {"availableNow": True} if drain else {"processingTime": TRIGGER_INTERVAL}
    checkpoint = f"{warehouse.job_folder(job_name)}/checkpoint"
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def coalesce_to_cores(rows: DataFrame) -> DataFrame:
    """Coalesce a small result to one partition per core; AQE does not coalesce cached results."""
    return rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the ``with`` block and unpersist on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def start_foreach_batch(
    rows: DataFrame,
    process_batch: Callable[[DataFrame], None],
    warehouse: Warehouse,
    job_name: str,
    drain: bool,
) -> StreamingQuery:
    """Start a query that caches each micro-batch and passes it to ``process_batch``.

    ``process_batch`` must be idempotent.
    """

    def process_cached_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            process_batch(batch)

    return start(
        rows.writeStream.foreachBatch(process_cached_batch), warehouse, job_name, drain
    )


def await_all(queries: StreamingQuery | Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. On a failure or interrupt, stop the remaining ones."""
    running = [queries] if isinstance(queries, StreamingQuery) else list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()


def replay_as_stream(
    rows: DataFrame, table: TableSpec, time_col: str, job: Job, num_batches: int = 3
) -> None:
    """Simulate live input by replaying stored rows through a new job that runs in drain mode.

    Rows are split into equal time intervals on ``time_col`` and delivered in order. The job is
    restarted for each interval, so every batch after the first also exercises checkpoint recovery.
    """
    spark = rows.sparkSession
    temp_dir = files.make_temporary_folder(spark, scratch.get_scratch_root(spark))
    staging_dir = f"{temp_dir}/waiting"
    input_dir = f"{temp_dir}/inbox"
    min_ts, max_ts = rows.selectExpr(f"min({time_col})", f"max({time_col})").first()
    if min_ts is None:
        rows.write.parquet(f"{staging_dir}/delivery=0")
    else:
        cutoffs = (
            min_ts + (max_ts - min_ts) * (i / num_batches)
            for i in range(1, num_batches)
        )
        batch_index_expr = case_when(
            (
                (f"{time_col} < {times.literal(cutoff)}", str(i))
                for i, cutoff in enumerate(cutoffs)
            ),
            default=str(num_batches - 1),
        )
        extend(rows, delivery=batch_index_expr).write.partitionBy("delivery").parquet(
            staging_dir
        )
    files.make_folder(spark, input_dir)
    for i in range(num_batches):
        if files.exists(spark, f"{staging_dir}/delivery={i}"):
            files.publish(spark, f"{staging_dir}/delivery={i}", f"{input_dir}/{i}")
            await_all(job(read_folder_stream(spark, input_dir, table)))
