"""Views of the serving tables: current facts, and the columns that all tables share."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from starstream.model import ServingTable
from starstream.operators.rows import extend, get_latest_per_key, project, union_all

# Common schema for rows from any serving table.
COMMON_COLUMNS = (
    "target_table",
    "row_id",
    "business_id",
    "row_day",
    "measure",
    "source_position",
    "event_ts",
    "is_delete",
)


def get_current_facts(
    facts: DataFrame, table: ServingTable, *columns: str
) -> DataFrame:
    """Return each source row's latest version, unless it is a delete, with a ``versions`` count.

    Versions are ordered by event time, with ties broken by primary key. Facts with a null business
    id are treated as separate source rows. Pass ``columns`` to prune the rest before the shuffle.
    """
    order = ("event_ts", *table.key)
    required_columns = dict.fromkeys(
        [*(columns or table.columns), table.business_id, "op", *order]
    )
    fallback_key = (
        f"IF({table.business_id} IS NULL, struct({', '.join(table.key)}), NULL)"
    )
    versions = extend(facts.selectExpr(*required_columns), _alone=fallback_key)
    latest = get_latest_per_key(
        versions, [table.business_id, "_alone"], order, versions="count(*)"
    )
    return latest.filter("NOT op <=> 'd'").drop("_alone")


def union_serving_tables(
    tables: Mapping[ServingTable, DataFrame], *columns: str
) -> DataFrame:
    """Union serving tables, resolving ``columns`` as common columns or else selecting by name."""
    return union_all(
        project(
            rows, **{name: table.common_columns.get(name, name) for name in columns}
        )
        for table, rows in tables.items()
    )
