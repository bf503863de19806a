"""Helpers for comparing query results as multisets of rows."""

import json
import math
from dataclasses import dataclass


@dataclass(frozen=True)
class CollectedFrame:
    """A DataFrame stub backed by rows that have already been collected."""

    columns: list
    rows: list

    def collect(self):
        return self.rows


def collect_dicts(df):
    return [row.asDict(recursive=True) for row in df.collect()]


def _normalize_value(name, value):
    if name == "image_json":
        return json.dumps(json.loads(value), sort_keys=True)
    return value


def _sort_rows(rows, columns):
    def sort_key(row):
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), [value for value in row if isinstance(value, float)]

    return sorted(
        ([_normalize_value(name, row[name]) for name in columns] for row in rows),
        key=sort_key,
    )


def _values_equal(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12, abs_tol=1e-9)
    return type(one) is type(other) and one == other


def assert_same_rows(df, expected, columns=None):
    """Assert that ``df`` matches the ``expected`` dicts in any order (all columns by default)."""
    columns = columns or df.columns
    actual_rows, expected_rows = (
        _sort_rows(rows, columns) for rows in (collect_dicts(df), expected)
    )
    if len(actual_rows) == len(expected_rows) and all(
        all(map(_values_equal, *pair)) for pair in zip(actual_rows, expected_rows)
    ):
        return
    actual_set = set(map(repr, actual_rows))
    expected_set = set(map(repr, expected_rows))
    raise AssertionError(
        f"{len(actual_rows)} rows, expected {len(expected_rows)}, of {columns}"
        f"\nunexpected: {sorted(actual_set - expected_set)[:3]}\nmissing: {sorted(expected_set - actual_set)[:3]}"
    )
