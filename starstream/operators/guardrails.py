"""Validate payments against order and customer state as of their arrival.

All functions take deduplicated, checked messages and read them more than once, so the input should
be materialized. ``prior_state`` holds the ``GUARDRAIL_STATE`` rows that the messages depend on.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starstream.functions import money
from starstream.functions.text import all_matches, quote
from starstream.model import (
    ARRIVAL_ORDER,
    CUSTOMERS,
    ORDER_LINES,
    PAYMENTS,
    SERVING_TABLES,
    TableSpec,
    string_columns,
)
from starstream.operators.mapping import is_accepted_sql, issue_sql
from starstream.operators.rows import (
    extend,
    get_latest_per_key,
    join_aggregate,
    project,
    aggregate_by,
    union_all,
    with_preceding_aggregate,
)
from starstream.settings import LoadSettings
from starstream.sources.scratch import stage

# Materializes a DataFrame that is read more than once and returns the stored result.
Materializer = Callable[[DataFrame], DataFrame]

# Typed columns of a checked message used by the guardrails and their reports.
GUARDRAIL_COLUMNS = {
    **string_columns(
        "order_item_id", "order_id", "customer_id", "payment_id", "payment_status"
    ),
    "gross_amount_cents": "bigint",
    "amount_cents": "bigint",
}
# One row per item, order and customer seen so far. Items store their order and amount, orders
# store their total, and every row records the batch that last updated it.
GUARDRAIL_STATE = TableSpec(
    name="knowledge",
    columns={
        **string_columns("kind", "id", "order_id"),
        "cents": "decimal(38, 0)",
        "batch": "int",
    },
    key=("kind", "id"),
)

_NON_PAYMENT_COLUMNS = sorted(
    {name for table in SERVING_TABLES for name in table.source_columns}
    - set(PAYMENTS.columns)
)
_ITEM_KEY_SQL = "struct('item' AS kind, order_item_id AS id)"
_ORDER_KEY_SQL = "struct('order' AS kind, order_id AS id)"
_CUSTOMER_KEY_SQL = "struct('customer' AS kind, customer_id AS id)"
_REFERENCES_CUSTOMER = (
    f"{is_accepted_sql(ORDER_LINES)} OR ({is_accepted_sql(CUSTOMERS)} AND op != 'd')"
)


def is_overpaid_sql(tolerance_cents: int = 0) -> str:
    """Return SQL that checks whether a captured payment exceeds its known order total."""
    exceeds_total = f"amount_cents > order_total_cents + {tolerance_cents}"
    return f"coalesce(payment_status = 'captured' AND {exceeds_total}, false)"


def _select_accepted_order_lines(checked: DataFrame) -> DataFrame:
    lines = checked.filter(is_accepted_sql(ORDER_LINES))
    return project(
        lines, *ARRIVAL_ORDER, "order_item_id", "order_id", cents="gross_amount_cents"
    )


def order_changes(
    checked: DataFrame, prior_state: DataFrame | None = None
) -> DataFrame:
    """Compute ``delta_cents`` per accepted order line and affected order.

    Each line supersedes its item's previous version. If the item moved to another order, an
    offsetting row is also emitted for the previous order.
    """
    lines = _select_accepted_order_lines(checked)
    if prior_state is not None:
        items = prior_state.filter("kind = 'item'")
        prior_lines = project(
            items, "order_id", order_item_id="id", cents=money.as_cents("cents")
        )
        lines = union_all([lines, prior_lines])
    version = f"struct({', '.join(ARRIVAL_ORDER)}, order_id, cents)"
    return with_preceding_aggregate(
        lines, "old", F.max, version, ["order_item_id"]
    ).selectExpr(
        *ARRIVAL_ORDER,
        "order_item_id",
        """inline(IF(old.order_id != order_id,
            array(struct(order_id, cents AS delta_cents),
                  struct(old.order_id AS order_id, -old.cents AS delta_cents)),
            array(struct(order_id, cents - coalesce(old.cents, 0) AS delta_cents))))""",
    )


def _with_running_order_total(df: DataFrame) -> DataFrame:
    return with_preceding_aggregate(
        df, "order_total_cents", F.sum, money.widen_cents("delta_cents"), ["order_id"]
    )


def compute_running_order_totals(checked: DataFrame) -> DataFrame:
    """Return :func:`order_changes` with ``total_cents``, the order total after each row."""
    running_total = money.as_cents("coalesce(order_total_cents, 0) + delta_cents")
    totals = extend(
        _with_running_order_total(stage(order_changes(checked))),
        total_cents=running_total,
    )
    return totals.drop("order_total_cents")


def enrich_payments_with_order_totals(
    checked: DataFrame,
    prior_state: DataFrame | None = None,
    store: Materializer = stage,
) -> DataFrame:
    """Return valid payments with ``order_total_cents`` as of arrival (null for unknown orders)."""
    payments = checked.filter(is_accepted_sql(PAYMENTS)).drop(*_NON_PAYMENT_COLUMNS)
    timeline = [
        payments,
        store(order_changes(checked, prior_state).drop("order_item_id")),
    ]
    if prior_state is not None:
        orders = prior_state.filter("kind = 'order'")
        timeline.append(project(orders, order_id="id", delta_cents="cents"))
    enriched = _with_running_order_total(union_all(timeline)).filter(
        "delta_cents IS NULL"
    )
    return enriched.selectExpr(*payments.columns, "order_total_cents")


def with_known_customers(
    payments: DataFrame, checked: DataFrame, prior_state: DataFrame | None = None
) -> DataFrame:
    """Add ``customer_known``: whether an earlier order line or non-deleted customer row matches."""
    references = project(
        checked.filter(_REFERENCES_CUSTOMER), "customer_id", *ARRIVAL_ORDER
    )
    if prior_state is not None:
        prior_customers = project(
            prior_state.filter("kind = 'customer'"), customer_id="id"
        )
        references = union_all([references, prior_customers])
    arrival = f"struct({', '.join(ARRIVAL_ORDER)})"
    first_seen = aggregate_by(references, "customer_id", first_seen=f"min({arrival})")
    return extend(
        join_aggregate(payments, first_seen, "customer_id"),
        customer_known=f"coalesce(first_seen < {arrival}, false)",
    ).drop("first_seen")


def apply_payment_guardrails(
    checked: DataFrame,
    settings: LoadSettings,
    prior_state: DataFrame | None = None,
    store: Materializer = stage,
) -> DataFrame:
    """Apply guardrails to valid payments, setting ``issues`` and ``stage`` (guardrail or write).

    Payments never modify the state, so each one is evaluated independently of the others.
    """
    payments = enrich_payments_with_order_totals(checked, prior_state, store)
    rules = []
    if settings.is_strict:
        payments = with_known_customers(payments, checked, prior_state)
        rules.append(
            (
                "order_total_cents IS NULL",
                issue_sql("unknown_order_reference", "order_id"),
            )
        )
        rules.append(
            (
                "NOT customer_known",
                issue_sql("unknown_customer_reference", "customer_id"),
            )
        )
    overpaid_issue = issue_sql("payment_amount_exceeds_order_total", "amount_cents")
    rules.append((is_overpaid_sql(settings.overpay_tolerance_cents), overpaid_issue))
    results = extend(payments, issues=all_matches(rules))
    return extend(results, stage="IF(size(issues) > 0, 'guardrail', 'write')")


def merge_payment_results(checked: DataFrame, payment_results: DataFrame) -> DataFrame:
    """Return all messages, replacing valid payments with their guardrail results."""
    other_messages = checked.filter(f"NOT {is_accepted_sql(PAYMENTS)}")
    # A literal table name lets Spark prune this union branch from queries on other tables.
    payments = extend(payment_results, target_table=quote(PAYMENTS.name))
    return union_all(
        [other_messages, payments.drop("order_total_cents", "customer_known")]
    )


def get_required_state_keys(checked: DataFrame) -> DataFrame:
    """Return the state keys of the order lines' items and the payments' orders and customers."""
    is_line = is_accepted_sql(ORDER_LINES)
    is_payment = is_accepted_sql(PAYMENTS)
    state_keys = all_matches(
        [
            (is_line, _ITEM_KEY_SQL),
            (is_payment, _ORDER_KEY_SQL),
            (is_payment, _CUSTOMER_KEY_SQL),
        ]
    )
    return checked.selectExpr(f"inline({state_keys})").distinct()


def _get_referenced_customers(checked: DataFrame) -> DataFrame:
    return project(
        checked.filter(_REFERENCES_CUSTOMER), kind="'customer'", id="customer_id"
    )


def build_state_updates(checked: DataFrame, order_deltas: DataFrame) -> DataFrame:
    """Build item, order and customer updates from a batch and its :func:`order_changes`."""
    items = extend(
        _select_accepted_order_lines(checked), kind="'item'"
    ).withColumnRenamed("order_item_id", "id")
    orders = project(order_deltas, kind="'order'", id="order_id", cents="delta_cents")
    return union_all([items, orders, _get_referenced_customers(checked)])


def apply_state_updates(known: DataFrame, news: DataFrame, batch: int) -> DataFrame:
    """Merge ``news``, the output of :func:`build_state_updates`, into the ``known`` state.

    The merge is idempotent: rows already updated by this batch are left unchanged.
    """
    combined = union_all(
        [extend(known, is_known="true"), extend(news, batch=str(batch))]
    )
    sort_key = f"struct(batch, is_known, {', '.join(ARRIVAL_ORDER)})"
    should_sum = f"kind = 'order' AND count_if(is_known AND batch = {batch}) = 0"
    return aggregate_by(
        combined,
        *GUARDRAIL_STATE.key,
        order_id=f"max_by(order_id, {sort_key})",
        cents=f"IF({should_sum}, sum(cents), max_by(cents, {sort_key}))",
        batch="max(batch)",
    )


def compute_final_state(checked: DataFrame) -> DataFrame:
    """Return the order totals and known customers after all messages are applied."""
    lines = _select_accepted_order_lines(checked)
    # Zero-amount rows keep an order in the state even if all its items moved to other orders.
    amounts = [
        get_latest_per_key(lines, ["order_item_id"]),
        project(lines, "order_id", cents="0L"),
    ]
    totals = aggregate_by(union_all(amounts), "order_id", cents=money.total("cents"))
    orders = extend(totals, kind="'order'", id="order_id")
    return union_all([orders, _get_referenced_customers(checked).distinct()])


def recheck_deferred_payments(checked: DataFrame) -> DataFrame:
    """Validate captured payments that arrived before their order against its final total."""
    deferred_payments = enrich_payments_with_order_totals(checked).filter(
        "payment_status = 'captured' AND order_total_cents IS NULL"
    )
    orders = compute_final_state(checked).filter("kind = 'order'")
    totals = project(orders, order_id="id", final_total="cents")
    return extend(
        join_aggregate(deferred_payments, totals, "order_id"),
        final_total_cents=money.as_cents("final_total"),
        verdict="""CASE WHEN final_total IS NULL THEN 'order_missing'
            WHEN amount_cents > final_total THEN 'overpaid' ELSE 'ok' END""",
    )
