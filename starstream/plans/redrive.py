"""Reprocess messages from the dead-letter queue (DLQ) with updated validation limits."""

from typing import Any

from pyspark.sql import DataFrame

from starstream.model import ARRIVAL_ORDER, MESSAGE_ID
from starstream.operators import guardrails
from starstream.operators.dead_letters import (
    DEAD_LETTERS,
    build_dead_letter_records,
    parse_dead_letter_records,
)
from starstream.operators.mapping import build_serving_rows
from starstream.operators.rows import project, union_all
from starstream.plans import load
from starstream.settings import LoadSettings
from starstream.sources.scratch import stage
from starstream.sources.warehouse import Warehouse

_MESSAGE_KEY = list(MESSAGE_ID)


def _reevaluate_dead_letters(
    log: DataFrame, dlq_records: DataFrame, settings: LoadSettings
) -> DataFrame:
    """Revalidate dead-lettered messages against order and customer state from the full log."""
    staged_messages = load.stage_messages(
        log.join(dlq_records, _MESSAGE_KEY, "left_semi"), settings
    )
    final_state = stage(
        guardrails.compute_final_state(load.stage_accepted(log, settings))
    )
    evaluated_messages = guardrails.merge_payment_results(
        staged_messages,
        guardrails.apply_payment_guardrails(staged_messages, settings, final_state),
    )
    return stage(
        evaluated_messages.join(
            project(
                parse_dead_letter_records(dlq_records),
                *_MESSAGE_KEY,
                first_stage="stage"
            ),
            _MESSAGE_KEY,
        )
    )


def redrive(
    log: DataFrame, warehouse: Warehouse, settings: LoadSettings
) -> tuple[dict[str, Any], DataFrame]:
    """Revalidate the DLQ's original messages, load those that pass and remove them from the DLQ.

    A record is removed only after its serving row is written, and is replaced only if its message
    now fails for a different reason. Records whose messages are no longer in the log are retained.
    Returns the written ``redrive`` report and the revalidated messages with their ``first_stage``.
    """
    dlq_table = warehouse.table(DEAD_LETTERS)
    dlq_records = warehouse.read(DEAD_LETTERS)
    messages = _reevaluate_dead_letters(log, dlq_records, settings)
    for mapping in settings.mappings:
        warehouse.table(mapping.target).upsert(
            build_serving_rows(messages, mapping), ARRIVAL_ORDER
        )

    failed_records = build_dead_letter_records(messages, settings.keep_payloads)
    unchanged_records = parse_dead_letter_records(failed_records).join(
        parse_dead_letter_records(dlq_records), [*_MESSAGE_KEY, "stage", "error_text"]
    )
    changed_keys = stage(
        messages.select(_MESSAGE_KEY).join(
            unchanged_records.select(_MESSAGE_KEY), _MESSAGE_KEY, "left_anti"
        )
    )
    updated_records = failed_records.join(changed_keys, _MESSAGE_KEY, "left_semi")
    dlq_table.transform(
        lambda existing: union_all(
            [existing.join(changed_keys, _MESSAGE_KEY, "left_anti"), updated_records]
        ),
        changed_keys,
    )

    report = {
        "max_payment_cents": settings.max_payment_cents,
        "overpay_tolerance_cents": settings.overpay_tolerance_cents,
        "queue_before": dlq_records.count(),
        "judged_again": messages.count(),
        "queue_after": dlq_table.read().count(),
    }
    warehouse.write_report("redrive", report)
    return report, messages
