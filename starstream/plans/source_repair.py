"""Repair exported source rows by backfilling denormalized fields and purging test rows."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starstream.functions import json_values as js
from starstream.functions.text import bind, is_one_of, quote
from starstream.model import string_columns
from starstream.operators.rows import (
    extend,
    block_filter_pushdown,
    project,
    aggregate_by,
    union_all,
)
from starstream.plans.purge import require_narrow_prefix
from starstream.sources.inputs import SOURCE_ROWS
from starstream.sources.warehouse import Warehouse


@dataclass(frozen=True, kw_only=True)
class BackfillRule:
    """Rule for backfilling ``fields`` in ``collection`` from ``parent`` via foreign key ``link``.

    If ``as_a_group`` is true, a row missing any field has all of them overwritten, so that they
    come from the same version of the parent. Otherwise only null fields are filled.
    """

    collection: str
    key: str
    link: str
    parent: str
    fields: tuple[str, ...]
    as_a_group: bool

    def takes(self, name: str) -> str:
        """Return a SQL predicate for whether to backfill field ``name`` from the parent.

        The ``own`` column holds the child's fields and ``offered`` holds the parent's.
        """
        if self.as_a_group:
            any_missing = " OR ".join(
                f"own['{field}'] IS NULL" for field in self.fields
            )
            return f"(parent_json IS NOT NULL AND ({any_missing}))"
        return f"(own['{name}'] IS NULL AND offered.{name} IS NOT NULL)"


ORDER_ITEM_BACKFILL = BackfillRule(
    collection="public.order_items",
    key="order_item_id",
    link="order_id",
    parent="public.orders",
    fields=("customer_id", "channel", "order_status", "ordered_at"),
    as_a_group=True,
)
PAYMENT_BACKFILL = BackfillRule(
    collection="billing.payments",
    key="payment_id",
    link="invoice_id",
    parent="billing.invoices",
    fields=("order_id", "customer_id"),
    as_a_group=False,
)


def _filter_collection(source_rows: DataFrame, collection: str) -> DataFrame:
    return source_rows.filter(f"data_collection = {quote(collection)}")


def _backfilled_json_sql(rule: BackfillRule) -> str:
    def entry_sql(name: str) -> str:
        matches = f"filter(IF({rule.takes(name)}, theirs, mine), member -> member.key = '{name}')"
        return f"struct('{name}' AS key, coalesce(get({matches}, 0).value, 'null') AS value)"

    other_entries = (
        f"filter(mine, member -> NOT {is_one_of('member.key', rule.fields)})"
    )
    merged_json = js.object_from_entries(
        f"concat({other_entries}, array({', '.join(map(entry_sql, rule.fields))}))"
    )
    with_parent = bind("theirs", js.object_entries("parent_json"), merged_json)
    return bind("mine", js.object_entries("row_json"), with_parent)


def fill_from_parents(source_rows: DataFrame, rule: BackfillRule) -> DataFrame:
    """Backfill the collection from its parent rows, adding ``backfilled`` and ``rewritten`` flags.

    Missing fields are added as nulls when no parent value is available. Rows that need no change
    or are not JSON objects keep their original ``row_json``.
    """
    children = extend(
        _filter_collection(source_rows, rule.collection),
        own=js.parse("row_json", js.STRING_MAP_TYPE),
    )
    parents = project(
        _filter_collection(source_rows, rule.parent),
        parent_key="row_key",
        parent_json="row_json",
        offered=js.parse("row_json", js.struct_type(string_columns(*rule.fields))),
    )
    keyed_children = extend(
        block_filter_pushdown(children, "own"), parent_key=f"own['{rule.link}']"
    )
    needs_backfill = " OR ".join(dict.fromkeys(map(rule.takes, rule.fields)))
    has_all_fields = " AND ".join(
        f"map_contains_key(own, '{name}')" for name in rule.fields
    )
    needs_rewrite = f"own IS NOT NULL AND ({needs_backfill} OR NOT ({has_all_fields}))"
    return extend(
        keyed_children.join(parents, "parent_key", "left"),
        backfilled=needs_backfill,
        rewritten=needs_rewrite,
        row_json=f"coalesce(IF({needs_rewrite}, {_backfilled_json_sql(rule)}, NULL), row_json)",
    ).select(*SOURCE_ROWS.columns, "backfilled", "rewritten")


def backfill(warehouse: Warehouse, rule: BackfillRule) -> DataFrame:
    """Backfill the warehouse's source rows and return the resulting context fields as strings.

    Only changed rows are upserted. The ``backfill`` listing contains every row in the collection.
    """
    table = warehouse.table(SOURCE_ROWS)
    _, rows = warehouse.write_listing("backfill", fill_from_parents(table.read(), rule))
    table.upsert(rows.filter("rewritten"))
    context = js.parse(
        "row_json", js.struct_type(string_columns(rule.link, *rule.fields))
    )
    return extend(rows, context=context).selectExpr(
        f"row_key AS {rule.key}", "context.*", "backfilled"
    )


def purge_source_rows(warehouse: Warehouse, prefixes: Mapping[str, str]) -> DataFrame:
    """Delete source rows matching their collection's key prefix and return counts per collection."""
    if not prefixes:
        raise ValueError("a purge needs at least one prefix")
    for prefix in prefixes.values():
        require_narrow_prefix(prefix)
    purge_condition = " OR ".join(
        f"(data_collection = {quote(collection)} AND startswith(row_key, {quote(prefix)}))"
        for collection, prefix in prefixes.items()
    )
    table = warehouse.table(SOURCE_ROWS)
    before_purge = table.read()
    table.transform(lambda df: df.filter(f"NOT ({purge_condition})"))
    return aggregate_by(
        union_all(
            [
                extend(before_purge, remains="false"),
                extend(table.read(), remains="true"),
            ]
        ),
        "data_collection",
        rows_before="count_if(NOT remains)",
        deleted_rows="count_if(NOT remains) - count_if(remains)",
        rows_after="count_if(remains)",
    )
