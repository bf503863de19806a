"""Queries for each load stage: decoding, mapping, validation, guardrails and dead-lettering."""

from pyspark.sql import DataFrame, SparkSession

from starstream.functions import money
from starstream.model import MESSAGE_ID
from starstream.operators import dead_letters, guardrails, mapping
from starstream.operators.mapping import TableMapping, serving_rows
from starstream.operators.rows import block_filter_pushdown, project
from starstream.operators.validation import OUTCOME_SQL
from starstream.plans import dead_letter_trends, load, log_audit
from starstream.settings import SUPPLIERS_TOPIC, LoadSettings
from starstream.sources.inputs import read_change_log
from starstream.sources.warehouse import Warehouse

_LINES = LoadSettings(mappings=(mapping.ORDER_ITEMS,))
_LINES_AND_PAYMENTS = LoadSettings(mappings=(mapping.ORDER_ITEMS, mapping.PAYMENTS))
_STRICT = LoadSettings(
    mappings=(mapping.CUSTOMERS, mapping.ORDER_ITEMS, mapping.PAYMENTS),
    reference_mode="strict",
    overpay_tolerance_cents=100,
)


def _rows_without_guardrails(
    spark: SparkSession, data_dir: str, source: TableMapping
) -> DataFrame:
    settings = LoadSettings(mappings=(source,))
    log = load.prefilter_mapped_tables(read_change_log(spark, data_dir), settings)
    return serving_rows(load.validate_messages(log, settings), source)


def _upsert_dimension(
    spark: SparkSession, data_dir: str, source: TableMapping
) -> DataFrame:
    table = (
        Warehouse.sandbox(spark).adopt(data_dir, [source.target]).table(source.target)
    )
    table.upsert(_rows_without_guardrails(spark, data_dir, source))
    return table.read()


def _stage_accepted_messages(
    spark: SparkSession, data_dir: str, settings: LoadSettings
) -> DataFrame:
    return load.stage_accepted(read_change_log(spark, data_dir), settings)


def _evaluate_messages(
    spark: SparkSession, data_dir: str, keep_payloads: bool = False
) -> DataFrame:
    settings = LoadSettings(keep_payloads=keep_payloads)
    return load.evaluate_messages(
        read_change_log(spark, data_dir), settings, whole_rows=False
    )


def _write_and_read_dead_letters(
    spark: SparkSession, data_dir: str, keep_payloads: bool
) -> DataFrame:
    dlq_table = Warehouse.sandbox(spark).table(dead_letters.DEAD_LETTERS)
    messages = _evaluate_messages(spark, data_dir, keep_payloads)
    dlq_table.upsert(dead_letters.build_dead_letter_records(messages, keep_payloads))
    return dead_letters.parse_dead_letter_records(dlq_table.read())


def decode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the messages of all topics into the event schema shared by all database engines."""
    return log_audit.describe_envelopes(read_change_log(spark, data_dir))


def mapping_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that cannot be mapped to a serving row, each with its first failing field."""
    mapped = mapping.map_messages(
        load.filter_subscribed_topics(read_change_log(spark, data_dir), LoadSettings())
    )
    failed = block_filter_pushdown(mapped, "mapping_error").filter(
        "mapping_error IS NOT NULL"
    )
    return failed.select(
        *MESSAGE_ID,
        "source_table",
        "mapping_error.field_name",
        "mapping_error.error_code",
    ).distinct()


def validation_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mapped event's row-level rule violations, numbered in reporting order."""
    validated = load.validate_messages(read_change_log(spark, data_dir), LoadSettings())
    rejected = validated.filter("stage = 'validation'").select(
        *MESSAGE_ID, "target_table", "issues"
    )
    issues = rejected.distinct().selectExpr("*", "posexplode(issues) AS (place, issue)")
    return issues.selectExpr(
        *MESSAGE_ID,
        "place + 1 AS issue_no",
        "target_table",
        "issue.field_name",
        "issue.error_code",
    )


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert change events into the customer dimension, using soft deletes, and return it."""
    return _upsert_dimension(spark, data_dir, mapping.CUSTOMERS)


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert changes from both source databases into the product dimension and return it."""
    return _upsert_dimension(spark, data_dir, mapping.PRODUCTS)


def supplier_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an eighth serving table by running the standard job on the supplier mapping and topic."""
    warehouse = Warehouse.sandbox(spark)
    settings = LoadSettings(topics=(SUPPLIERS_TOPIC,), mappings=(mapping.SUPPLIERS,))
    load.load(read_change_log(spark, data_dir), warehouse, settings)
    return warehouse.read(mapping.SUPPLIERS.target)


def order_line_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build order-line facts from the change log, one per item version."""
    return _rows_without_guardrails(spark, data_dir, mapping.ORDER_ITEMS)


def payment_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build payment facts from the change log, excluding invalid, over-limit and overpaid ones."""
    log = load.prefilter_mapped_tables(
        read_change_log(spark, data_dir), _LINES_AND_PAYMENTS
    )
    return serving_rows(
        load.evaluate_messages(log, _LINES_AND_PAYMENTS), mapping.PAYMENTS
    )


def refund_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build refund facts from the change log."""
    return _rows_without_guardrails(spark, data_dir, mapping.REFUNDS)


def inventory_movement_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine stock movements from both source databases into one fact table."""
    return _rows_without_guardrails(spark, data_dir, mapping.STOCK_MOVEMENTS)


def support_case_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build support-case facts from the help desk's ticket documents."""
    return _rows_without_guardrails(spark, data_dir, mapping.SUPPORT_TICKETS)


def order_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's running total as its lines are added, updated or removed."""
    return guardrails.compute_running_order_totals(
        _stage_accepted_messages(spark, data_dir, _LINES)
    ).select(*MESSAGE_ID, "order_id", "order_item_id", "delta_cents", "total_cents")


def overpay_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return captured payments that exceeded the order total as of their arrival."""
    accepted = _stage_accepted_messages(spark, data_dir, _LINES_AND_PAYMENTS)
    return project(
        guardrails.enrich_payments_with_order_totals(accepted).filter(
            guardrails.is_overpaid_sql()
        ),
        *MESSAGE_ID,
        "payment_id",
        "order_id",
        "amount_cents",
        order_total_cents=money.as_cents("order_total_cents"),
    )


def strict_reference_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's strict-mode violations, with a 100-cent overpayment tolerance."""
    evaluated = guardrails.apply_payment_guardrails(
        _stage_accepted_messages(spark, data_dir, _STRICT), _STRICT
    )
    return evaluated.selectExpr(
        *MESSAGE_ID,
        "explode(issues.error_code) AS error_code",
        "payment_id",
        "order_id",
        "customer_id",
    )


def deferred_payment_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recheck captured payments that passed only because they arrived before their order."""
    accepted = _stage_accepted_messages(spark, data_dir, _LINES_AND_PAYMENTS)
    return guardrails.recheck_deferred_payments(accepted).select(
        *MESSAGE_ID,
        "payment_id",
        "order_id",
        "amount_cents",
        "final_total_cents",
        "verdict",
    )


def message_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscribed message's outcome (written, ignored or dead-lettered) and stage."""
    return _evaluate_messages(spark, data_dir).selectExpr(
        *MESSAGE_ID, f"{OUTCOME_SQL} AS outcome", "stage", "target_table"
    )


def dead_letters_redacted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dead letters in the default format: error details with the payload redacted."""
    return _write_and_read_dead_letters(spark, data_dir, keep_payloads=False).drop(
        "failed_at"
    )


def dead_letters_with_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dead letters with the opt-in message key and value for operators to inspect."""
    dlq_records = _write_and_read_dead_letters(spark, data_dir, keep_payloads=True)
    return dlq_records.select(*MESSAGE_ID, "stage", "msg_key", "msg_value")


def transformer_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load's counters: messages by result, rows written, dead letters and rejects."""
    return dead_letters.count_outcomes(_evaluate_messages(spark, data_dir))


def dead_letters_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dead-letter queue growth per topic and day."""
    daily_counts = dead_letter_trends.count_daily_outcomes(
        _evaluate_messages(spark, data_dir)
    )
    return dead_letter_trends.compute_queue_growth(daily_counts)


def dead_letter_rate_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each topic's daily dead-letter rate to its learned baseline and flag alerts."""
    daily_counts = dead_letter_trends.count_daily_outcomes(
        _evaluate_messages(spark, data_dir)
    )
    return dead_letter_trends.compare_rate_to_baseline(daily_counts)
