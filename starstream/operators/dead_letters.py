"""Dead-letter records and counters that track the load outcome of each message."""

from pyspark.sql import DataFrame

from starstream.functions import json_values as js
from starstream.functions.text import all_matches, case_when, lossy_utf8
from starstream.model import MESSAGE_COLUMNS, MESSAGE_ID, TableSpec, string_columns
from starstream.operators.rows import extend, project, aggregate_by
from starstream.operators.validation import IS_DEAD_LETTER

REDACTED = "[redacted]"
MAX_ISSUES_IN_ERROR_TEXT = 3

# One record per failed message, even if it is reloaded. `key` and `value` can be written directly
# to Spark's Kafka sink.
DEAD_LETTERS = TableSpec(
    name="dead_letters",
    columns={**MESSAGE_COLUMNS, "key": "binary", "value": "string"},
    key=MESSAGE_ID,
)

# Record fields in addition to the message id columns.
_RECORD_FIELDS = {
    **string_columns(
        "msg_key", "msg_value", "stage", "error_code", "target_table", "field_name"
    ),
    "issues": "array<string>",
    "error_text": "string",
    "failed_at": "timestamp",
}


def redacted_payload_sql(is_null: str) -> str:
    """Return SQL for the binary placeholder of a redacted key or value, preserving nulls."""
    return f"IF({is_null}, NULL, CAST('{REDACTED}' AS BINARY))"


def _error_text_sql() -> str:
    """Return SQL for the error text, using only codes and field names so payloads cannot leak."""
    n_omitted = f"size(issues) - {MAX_ISSUES_IN_ERROR_TEXT}"
    issue_summary = f"""concat_ws('; ', slice(issues, 1, {MAX_ISSUES_IN_ERROR_TEXT}),
        IF({n_omitted} > 0, concat('+', {n_omitted}, ' more'), NULL))"""
    mapping_error_text = """concat(
        mapping_error.error_code, ' ', source_table, '.', mapping_error.field_name)"""
    return case_when(
        [
            ("msg_value IS NULL", "'tombstone: the message has no value'"),
            ("stage = 'decode'", "'undecodable: the value is not a change event'"),
            ("stage = 'mapping'", mapping_error_text),
        ],
        default=issue_summary,
    )


def build_dead_letter_records(
    messages: DataFrame, keep_payloads: bool = False
) -> DataFrame:
    """Build one JSON record per failed message, with its fields sorted by name.

    ``key`` is null unless ``keep_payloads`` is set.
    """
    failed = extend(
        messages.filter(IS_DEAD_LETTER),
        first_issue="get(issues, 0)",
        issues="transform(issues, i -> concat(i.error_code, ' ', target_table, '.', i.field_name))",
    )
    field_exprs = {
        "error_code": "first_issue.error_code",
        "error_text": _error_text_sql(),
        "failed_at": "current_timestamp()",
        "field_name": "first_issue.field_name",
        "target_table": "IF(first_issue IS NULL, NULL, target_table)",
    }
    for name in ("msg_key", "msg_value"):
        field_exprs[name] = lossy_utf8(
            name if keep_payloads else redacted_payload_sql(f"{name} IS NULL")
        )
    field_names = sorted([*MESSAGE_ID, *_RECORD_FIELDS])
    record = ", ".join(
        f"{field_exprs.get(name, name)} AS {name}" for name in field_names
    )
    return project(
        failed,
        *MESSAGE_ID,
        key="msg_key" if keep_payloads else "CAST(NULL AS BINARY)",
        value=f"to_json(struct({record}), map('ignoreNullFields', 'false', 'timeZone', 'UTC'))",
    )


def parse_dead_letter_records(records: DataFrame) -> DataFrame:
    """Parse the JSON value of stored dead-letter records into columns."""
    parsed_value = f"from_json(value, '{js.struct_type(_RECORD_FIELDS)}')"
    return records.selectExpr(*MESSAGE_ID, f"inline(array({parsed_value}))")


def _counter_sql(metric_name: str, label: str) -> str:
    return f"struct('{metric_name}' AS metric_name, {label} AS label_text, 1 AS total)"


def count_outcomes(messages: DataFrame) -> DataFrame:
    """Compute ``total`` per ``metric_name`` and ``label_text`` in one pass over the messages."""
    processed_metric = "messages_processed_total"
    written_metric = "rows_written_total"
    message_counters = all_matches(
        [
            (
                "true",
                _counter_sql(
                    processed_metric, f"IF({IS_DEAD_LETTER}, 'dlq', 'success')"
                ),
            ),
            ("stage = 'write'", _counter_sql(written_metric, "''")),
            (IS_DEAD_LETTER, _counter_sql("dlq_records_total", "topic")),
        ]
    )
    reject_label = "concat_ws('|', topic, target_table, issue.error_code)"
    issue_counters = f"transform(issues, issue -> {_counter_sql('validation_rejects_total', reject_label)})"
    increments = messages.selectExpr(
        f"inline(concat({message_counters}, {issue_counters}))"
    )
    default_counters = messages.sparkSession.sql(
        f"VALUES ('{processed_metric}', 'success', 0), ('{processed_metric}', 'dlq', 0), ('{written_metric}', '', 0)"
    )
    return aggregate_by(
        increments.union(default_counters),
        "metric_name",
        "label_text",
        total="sum(total)",
    )
