"""Load the change log into the serving tables."""

import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starstream.functions import times
from starstream.functions.text import quote
from starstream.model import ARRIVAL_ORDER, MESSAGE_ID, ORDER_LINES, PAYMENTS
from starstream.operators import guardrails
from starstream.operators.dead_letters import (
    DEAD_LETTERS,
    count_outcomes,
    build_dead_letter_records,
    redacted_payload_sql,
)
from starstream.operators.envelope import table_prefilter_sql
from starstream.operators.mapping import (
    TableMapping,
    is_accepted_sql,
    map_messages,
    build_serving_rows,
)
from starstream.operators.rows import (
    merge_duplicates,
    project,
    with_preceding_aggregate,
)
from starstream.operators.validation import IS_DEAD_LETTER, validate
from starstream.session import run_concurrently
from starstream.settings import LoadSettings
from starstream.sources.scratch import stage
from starstream.sources.warehouse import Warehouse

_VALIDATION_RESULT_COLUMNS = (
    "source_table",
    "op",
    "target_table",
    "stage",
    "mapping_error",
    "issues",
)


def filter_subscribed_topics(log: DataFrame, settings: LoadSettings) -> DataFrame:
    return log.filter(log.topic.isin(*settings.topics))


def take_first_messages(log: DataFrame, count: int) -> DataFrame:
    """Return the rows of the first ``count`` distinct messages by arrival order."""
    arrival_key = f"struct({', '.join(ARRIVAL_ORDER)})"
    positions = stage(log.select(*ARRIVAL_ORDER).distinct())
    numbered = with_preceding_aggregate(positions, "earlier", F.sum, "1", keys=[])
    cutoff = numbered.filter(f"coalesce(earlier, 0) = {count - 1}").first()
    if cutoff is None:
        return log
    cutoff_id = f"{quote(cutoff.topic)}, {cutoff.msg_partition}, {cutoff.msg_offset}L"
    return log.filter(
        f"{arrival_key} <= struct({times.literal(cutoff.arrived_at)}, {cutoff_id})"
    )


def validate_messages(
    log: DataFrame, settings: LoadSettings, whole_rows: bool = True
) -> DataFrame:
    """Decode, map and validate each row of the subscribed topics independently, without a shuffle.

    The raw key and value are redacted unless ``keep_payloads`` is set and the message may be
    dead-lettered. If ``whole_rows`` is false, only the columns needed for validation are kept.
    """
    mapped = map_messages(filter_subscribed_topics(log, settings), settings.mappings)
    validated = validate(mapped, settings.mappings, settings.max_payment_cents)
    source_columns = [
        name for mapping in settings.mappings for name in mapping.target.source_columns
    ]
    output_columns = {
        name: name if name in source_columns else f"CAST(NULL AS {data_type})"
        for name, data_type in guardrails.GUARDRAIL_COLUMNS.items()
    }
    if whole_rows:
        output_columns |= {
            name: name for name in ("event_ts", "source_position", *source_columns)
        }
    keep_payload = f"{settings.keep_payloads} AND ({IS_DEAD_LETTER} OR {is_accepted_sql(PAYMENTS)})"
    return project(
        validated,
        *ARRIVAL_ORDER,
        *_VALIDATION_RESULT_COLUMNS,
        **output_columns,
        msg_key=f"IF({keep_payload}, msg_key, {redacted_payload_sql('msg_key IS NULL')})",
        msg_value=f"""IF({keep_payload}, msg_value, {redacted_payload_sql("kind = 'tombstone'")})""",
    )


def prefilter_mapped_tables(log: DataFrame, settings: LoadSettings) -> DataFrame:
    """Filter out messages that cannot be accepted, for jobs that do not need to report on them."""
    tables = [mapping.source_table for mapping in settings.mappings]
    return filter_subscribed_topics(log, settings).filter(table_prefilter_sql(tables))


def _sort_by_target_table(validated: DataFrame) -> DataFrame:
    return validated.sortWithinPartitions("target_table", "stage")


def deduplicate_messages(validated: DataFrame) -> DataFrame:
    """Deduplicate messages and sort each partition by target table to enable data skipping."""
    return _sort_by_target_table(validated.distinct())


def stage_messages(
    log: DataFrame, settings: LoadSettings, whole_rows: bool = True
) -> DataFrame:
    """Materialize the validated messages so that the log is parsed once for all downstream steps."""
    validate_fn = partial(validate_messages, settings=settings, whole_rows=whole_rows)
    validated = merge_duplicates(
        filter_subscribed_topics(log, settings),
        MESSAGE_ID,
        lambda df: df.distinct(),
        prepare=validate_fn,
    )
    return stage(_sort_by_target_table(validated))


def stage_accepted(log: DataFrame, settings: LoadSettings) -> DataFrame:
    """Like :func:`stage_messages`, but keep only the rows and columns that the guardrails need."""
    candidates = prefilter_mapped_tables(log, settings)
    accepted = validate_messages(candidates, settings, whole_rows=False).filter(
        "stage = 'write'"
    )
    return stage(
        deduplicate_messages(
            accepted.drop("msg_key", "msg_value", "mapping_error", "issues")
        )
    )


def _can_reject_payments(settings: LoadSettings) -> bool:
    targets = {mapping.target for mapping in settings.mappings}
    return PAYMENTS in targets and (ORDER_LINES in targets or settings.is_strict)


def evaluate_messages(
    log: DataFrame, settings: LoadSettings, whole_rows: bool = True
) -> DataFrame:
    """Return each subscribed message with its final ``stage`` and ``issues``, without loading it."""
    validated = stage_messages(log, settings, whole_rows)
    if not _can_reject_payments(settings):
        return validated
    return guardrails.merge_payment_results(
        validated, guardrails.apply_payment_guardrails(validated, settings)
    )


def time_write(write: Callable[[], Any]) -> float:
    """Run ``write`` and return the elapsed time in seconds."""
    start_time = time.perf_counter()
    write()
    return time.perf_counter() - start_time


def write_messages(
    messages: DataFrame, warehouse: Warehouse, settings: LoadSettings
) -> list[float]:
    """Upsert evaluated messages into the serving and dead-letter tables concurrently.

    Returns each serving table's write latency in seconds. A storage error fails the job instead of
    dead-lettering the messages, since the writes are safe to retry.
    """

    def write_serving_rows(mapping: TableMapping) -> None:
        warehouse.table(mapping.target).upsert(
            build_serving_rows(messages, mapping), ARRIVAL_ORDER
        )

    def write_dead_letters() -> None:
        records = build_dead_letter_records(messages, settings.keep_payloads)
        warehouse.table(DEAD_LETTERS).upsert(records)

    writes = {
        mapping: partial(time_write, partial(write_serving_rows, mapping))
        for mapping in settings.mappings
    }
    results = run_concurrently(
        warehouse.spark, {**writes, DEAD_LETTERS: write_dead_letters}
    )
    return [results[mapping] for mapping in writes]


def collect_counters(messages: DataFrame) -> dict[str, dict[str, int]]:
    """Collect totals by metric and label to the driver; there is at most one per topic and rule."""
    counters: dict[str, dict[str, int]] = {}
    for metric_name, label_text, total in count_outcomes(messages).collect():
        counters.setdefault(metric_name, {})[label_text] = total
    return counters


def summarize_latencies(
    seconds: list[float], previous: dict[str, float] | None = None
) -> dict[str, float]:
    """Return the count, sum and maximum of write latencies, merged with any previous summary."""
    previous = previous or {"count": 0, "sum": 0.0, "max": 0.0}
    return {
        "count": previous["count"] + len(seconds),
        "sum": previous["sum"] + sum(seconds),
        "max": max([previous["max"], *seconds]),
    }


@dataclass(frozen=True)
class LoadResult:
    """The evaluated messages of a load and its totals by metric and label."""

    messages: DataFrame
    counters: dict[str, dict[str, int]]


def load(
    log: DataFrame, warehouse: Warehouse, settings: LoadSettings = LoadSettings()
) -> LoadResult:
    """Load a range of the log into the warehouse as a single batch.

    The run starts with no order state and writes no checkpoint, so it does not interfere with a
    streaming job. Counters are written to a ``load`` report.
    """
    messages = stage_messages(log, settings)
    if _can_reject_payments(settings):
        payment_results = stage(guardrails.apply_payment_guardrails(messages, settings))
        messages = guardrails.merge_payment_results(messages, payment_results)
    report = run_concurrently(
        warehouse.spark,
        {
            "counters": partial(collect_counters, messages),
            "write_latency_seconds": lambda: summarize_latencies(
                write_messages(messages, warehouse, settings)
            ),
        },
    )
    warehouse.write_report("load", {"topics": settings.topics, **report})
    return LoadResult(messages, report["counters"])
