"""Queries that read the billing streams directly, since invoices have no serving table."""

from pyspark.sql import DataFrame

from starstream.functions import json_values as js
from starstream.functions import money
from starstream.functions.text import is_blank, quote
from starstream.model import ARRIVAL_ORDER, string_columns
from starstream.operators.envelope import decode_events
from starstream.operators.rows import (
    block_filter_pushdown,
    get_latest_per_key,
    project,
    aggregate_by,
)
from starstream.settings import INVOICES_TOPIC, PAYMENTS_TOPIC

_FIELDS = {
    **string_columns(
        "invoice_id", "payment_id", "customer_id", "invoice_status", "payment_status"
    ),
    "amount_cents": "variant",
}


def summarize_billing_issues(log: DataFrame) -> DataFrame:
    """Summarize unpaid invoices and failed payments for each customer that has any.

    Uses the latest event for each invoice and payment, whether or not it passes validation.
    """
    is_invoice = f"topic = {quote(INVOICES_TOPIC)}"
    billing_log = log.filter(log.topic.isin(INVOICES_TOPIC, PAYMENTS_TOPIC))
    changes = project(
        decode_events(billing_log, js.struct_type(_FIELDS)),
        *ARRIVAL_ORDER,
        "event_ts",
        "op",
        "fields.customer_id",
        id=f"IF({is_invoice}, fields.invoice_id, fields.payment_id)",
        status=f"IF({is_invoice}, fields.invoice_status, fields.payment_status)",
        cents=js.as_integer("fields.amount_cents"),
    )
    keyed_changes = block_filter_pushdown(changes, "id").filter("id IS NOT NULL")
    latest = get_latest_per_key(
        keyed_changes, ["topic", "id"], ("event_ts", *ARRIVAL_ORDER)
    )
    is_unpaid = f"({is_invoice} AND status IN ('issued', 'overdue'))"
    is_failed = f"(NOT {is_invoice} AND status = 'failed')"
    return aggregate_by(
        latest.filter(
            f"op != 'd' AND NOT {is_blank('customer_id')} AND ({is_unpaid} OR {is_failed})"
        ),
        "customer_id",
        unpaid_invoices=f"count_if({is_unpaid})",
        overdue_invoices=f"count_if({is_unpaid} AND status = 'overdue')",
        unpaid_cents=money.sum_as_bigint(f"IF({is_unpaid}, cents, NULL)"),
        failed_payments=f"count_if({is_failed})",
        failed_cents=money.sum_as_bigint(f"IF({is_failed}, cents, NULL)"),
    )
