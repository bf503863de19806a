"""Test the JSON scalar parsers against their brute-force references on edge-case values."""

import json

import pytest

from starstream.functions import json_values as js
from starstream.functions.text import is_blank, quote
from starstream.operators.mapping import map_messages
from starstream.operators.rows import extend
from starstream.session import create_small_df
from tests.awkward_data import (
    ABSENT,
    EDGE_CASE_INTEGERS,
    EDGE_CASE_TEXTS,
    EDGE_CASE_TIMES,
)
from tests.brute_force import reading
from tests.messages import log_from_changes, payment_event

VALUES = [
    value
    for value in (*EDGE_CASE_TEXTS, *EDGE_CASE_INTEGERS, *EDGE_CASE_TIMES)
    if value is not ABSENT
]


def _day(value):
    timestamp = reading.parse_timestamp(value)
    return timestamp and timestamp.date()


@pytest.mark.parametrize(
    ("member_type", "read", "expected"),
    [
        ("string", str, reading.text),
        ("string", is_blank, reading.blank),
        ("variant", js.as_integer, reading.coerce_integer),
        ("variant", js.as_strict_integer, reading.json_integer),
        ("variant", js.as_date, _day),
        (
            "variant",
            js.as_utc_timestamp,
            lambda value: reading.to_utc(reading.parse_timestamp(value)),
        ),
    ],
)
def test_scalar_parser_matches_brute_force(spark, member_type, read, expected):
    json_df = create_small_df(
        spark, [{"doc": json.dumps({"v": v})} for v in VALUES], "doc string"
    )
    field_expr = js.parse("doc", js.struct_type({"v": member_type})) + ".v"
    results = dict(extend(json_df, result=read(field_expr)).collect())
    assert results == {json.dumps({"v": value}): expected(value) for value in VALUES}


def test_is_object_requires_single_complete_object(spark):
    # Synthetic, deliberately malformed JSON.
    invalid_docs = [
        "",
        "null",
        "[{}]",
        '{"a":1',
        "{'a':1}",
        "{}}",
        "{}]}",
        "{} {}",
        "{},{}",
        '{},"b":2',
    ]
    invalid_docs += [
        '{}],"x":[1',
        '{}],"end_of_frame":true} junk',
        '{},"b":null}} x',
        '{}},"b":{"":{}',
    ]
    invalid_docs += ['{},"":{}', '{},"b":{', '{"a":{', "5", '""']
    json_df = create_small_df(
        spark, [{"doc": doc} for doc in [*invalid_docs, " {} "]], "doc string"
    )
    assert [row.doc for row in json_df.filter(js.is_object("doc")).collect()] == [
        " {} "
    ]


@pytest.mark.parametrize(
    "shape", [js.struct_type({"a": "string"}), js.STRING_MAP_TYPE, js.VARIANT_MAP_TYPE]
)
def test_duplicate_keys_keep_last_value(spark, shape):
    parsed = js.parse(quote('{"a":"old","b":1,"a":"new"}'), shape)
    assert spark.sql(f"SELECT string({parsed}.a)").first()[0] == "new"


def test_numeric_ids_and_positions_preserve_plain_notation(spark):
    values = [12345678.5, -1e15, 0.00025, 7.0, "1.5E7"]
    log_df = log_from_changes(
        spark, *(payment_event(value, position=value) for value in values)
    )
    rows = (
        map_messages(log_df)
        .sort("msg_offset")
        .select("payment_id", "source_position")
        .collect()
    )
    assert rows == [(str(value), f"lsn:{value}") for value in values]


def test_object_entries_round_trip(spark):
    text = '{"n":5.0,"q\\"":"é\\n","z":null,"o":{"k":[1.0],"a":true},"d":0.12345678901234567891}'
    round_trip_expr = js.object_from_entries(js.object_entries(quote(text)))
    assert spark.range(1).selectExpr(round_trip_expr).first()[0] == text


@pytest.mark.parametrize(
    "text", ["it's", "back\\slash", "${spark.master}", "a\nb", "100%_"]
)
def test_quote_preserves_special_characters(spark, text):
    assert spark.range(1).selectExpr(quote(text)).first()[0] == text
