"""Row-level validation: required fields, numeric ranges, allowed values and the payment cap."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from starstream.functions.text import all_matches, case_when, is_blank, is_one_of
from starstream.model import ALLOWED_VALUES, PAYMENTS
from starstream.operators.mapping import (
    TableMapping,
    merge_columns_by_target,
    issue_sql,
)
from starstream.operators.rows import extend, block_filter_pushdown

# A message's outcome is determined by the last pipeline stage it reaches.
IS_DEAD_LETTER = "stage NOT IN ('write', 'routing')"
OUTCOME_SQL = (
    f"IF({IS_DEAD_LETTER}, 'dead_letter', IF(stage = 'write', 'written', 'ignored'))"
)

_STAGE_SQL = case_when(
    [
        ("kind IN ('tombstone', 'undecodable')", "'decode'"),
        ("target_table IS NULL", "'routing'"),
        ("mapping_error IS NOT NULL", "'mapping'"),
        ("size(issues) > 0", "'validation'"),
    ],
    default="'write'",
)


def _iter_validation_rules(
    mapping: TableMapping, max_payment_cents: int
) -> Iterator[tuple[str, str]]:
    """Yield a table's rules as (violation predicate, issue) SQL pairs, in reporting order."""
    table = mapping.target
    for name in table.text_columns:
        is_required = "true" if table.is_fact or name in table.key else "op != 'd'"
        yield f"{is_required} AND {is_blank(name)}", issue_sql(
            "required_field_missing", name
        )
    for name, minimum in mapping.minimums.items():
        cast_sql = f"try_cast({name} AS {table.columns[name]})"
        error_code = "non_positive_number" if minimum > 0 else "negative_number"
        yield f"{cast_sql} IS NULL", issue_sql("invalid_integer", name)
        yield f"{cast_sql} IS NOT NULL AND {name} < {minimum}", issue_sql(
            error_code, name
        )
    for name, values in ALLOWED_VALUES.items():
        if name in table.columns:
            is_unknown = f"NOT {is_one_of(name, values)} AND NOT {is_blank(name)}"
            yield is_unknown, issue_sql("unknown_enum_value", name)
    if table is PAYMENTS:
        max_amount_issue = issue_sql(
            "payment_amount_exceeds_configured_max", "amount_cents"
        )
        yield f"amount_cents > {max_payment_cents}", max_amount_issue


def validate(
    mapped: DataFrame, mappings: Sequence[TableMapping], max_payment_cents: int
) -> DataFrame:
    """Add each mapped event's rule violations as ``issues``, and the last ``stage`` it reached.

    ``stage`` is decode, routing, mapping or validation for a message that stops there, and write
    for one that passes all checks.
    """
    issue_columns = merge_columns_by_target(
        {
            mapping: {
                "issues": all_matches(
                    _iter_validation_rules(mapping, max_payment_cents)
                )
            }
            for mapping in mappings
        }
    )
    validated = extend(
        extend(mapped, **issue_columns),
        stage=_STAGE_SQL,
        issues="IF(issues IS NOT NULL AND mapping_error IS NULL, issues, array())",
    )
    return block_filter_pushdown(validated, "target_table", "stage", "issues")
