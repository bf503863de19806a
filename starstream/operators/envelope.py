"""Decode CDC envelopes from all source engines into a common event schema."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from starstream.functions import json_values as js
from starstream.functions import times
from starstream.functions.text import (
    bind,
    case_when,
    first_non_empty,
    quote,
    strict_utf8,
)
from starstream.model import string_columns
from starstream.operators.rows import extend, block_filter_pushdown
from starstream.session import allow_duplicate_json_keys

# The components of a source position, in order, and the `source` fields that can hold each.
POSITION_PARTS = {
    "lsn": ("lsn",),
    "scn": ("scn",),
    "file": ("file",),
    "pos": ("pos",),
    "rs": ("rs_id",),
    "ord": ("ord",),
    "tx": ("txId", "tx_id"),
}

_SOURCE_SCHEMA = js.struct_type(
    {
        **string_columns("db", "database", "schema", "table", "collection"),
        **string_columns(
            *(field for fields in POSITION_PARTS.values() for field in fields)
        ),
        "ts_ms": "variant",
    }
)
# Read row images as strings so that JSON objects and JSON-encoded strings are handled alike.
_BODY_SCHEMA = js.struct_type(
    {
        **string_columns("before", "after", "op"),
        "source": _SOURCE_SCHEMA,
        "ts_ms": "variant",
    }
)
_ROW_IMAGE_SQL = "IF(body.op = 'd', body.before, body.after)"
OTHER_IMAGE_SQL = "IF(body.op = 'd', body.after, body.before)"


def raw_text_sql(text: str) -> str:
    """Return SQL for a message field read as a string, keeping numbers in their plain notation."""
    return js.expand_scientific_notation(text, "CAST(msg_value AS STRING)")


def _may_contain_sql(text: str, names: Iterable[str]) -> str:
    """Return SQL that is false only if the JSON cannot contain any of ``names``, even escaped."""
    conditions = (
        f"contains({text}, {quote(substring)})" for substring in (*names, r"\u")
    )
    return f"({' OR '.join(conditions)})"


def table_prefilter_sql(tables: Iterable[str]) -> str:
    """Return SQL that filters out most messages for other tables far more cheaply than parsing."""
    return bind(
        "lowered",
        "lower(CAST(msg_value AS STRING))",
        _may_contain_sql("lowered", tables),
    )


def _parse_envelope_sql() -> str:
    """Return SQL for the message ``body`` and an ``is_empty`` flag that marks a null body.

    A well-formed message is parsed once, with or without a ``payload`` wrapper.
    """

    def payload_sql(schema: str) -> str:
        return f"{js.parse('text', js.struct_type({'payload': schema}))}.payload"

    def envelope_sql(body: str, is_empty: str = "false") -> str:
        return f"struct({body} AS body, {is_empty} AS is_empty)"

    may_be_wrapped = _may_contain_sql("text", ["payload"])
    fallback = bind(
        "odd",
        f"IF({may_be_wrapped}, {payload_sql('VARIANT')}, NULL)",
        envelope_sql(
            f"IF(odd IS NULL, {js.parse('text', _BODY_SCHEMA)}, NULL)",
            "is_variant_null(odd)",
        ),
    )
    envelope = bind(
        "wrapped",
        f"IF({may_be_wrapped}, {payload_sql(_BODY_SCHEMA)}, NULL)",
        f"IF(wrapped IS NULL, {fallback}, {envelope_sql('wrapped')})",
    )
    return bind("text", strict_utf8("msg_value"), envelope)


def _source_position_sql() -> str:
    prefixes = ", ".join(quote(f"{name}:") for name in POSITION_PARTS)
    values = ", ".join(
        f"coalesce({', '.join(f'body.source.{field}' for field in fields)})"
        for fields in POSITION_PARTS.values()
    )
    parts = f"zip_with(array({prefixes}), array({values}), (part, at) -> part || {raw_text_sql('at')})"
    return first_non_empty(f"concat_ws('|', {parts})", "'unknown'")


def _parse_ts_ms_sql(value: str) -> str:
    """Return SQL that converts ``ts_ms`` to a timestamp if it is a non-zero JSON integer."""
    timestamp = f"IF(millis != 0, {times.from_epoch_millis('millis')}, NULL)"
    return bind("millis", js.as_strict_integer(value), timestamp)


def _message_kind_sql() -> str:
    has_valid_images = f"""(image IS NULL OR fields IS NOT NULL)
        AND ({OTHER_IMAGE_SQL} IS NULL OR {js.is_object(OTHER_IMAGE_SQL)})"""
    return case_when(
        [
            ("_is_tombstone", "'tombstone'"),
            ("is_empty", "'empty'"),
            (f"source_table != '' AND {has_valid_images}", "'event'"),
        ],
        default="'undecodable'",
    )


def decode(log: DataFrame, image_schema: str = js.EMPTY_STRUCT_TYPE) -> DataFrame:
    """Decode the raw log, in batch or streaming mode, without dropping any rows.

    ``kind`` is tombstone, undecodable, empty (a null body) or event. The other added columns are
    only meaningful for events: the original ``body``, ``source_table``, ``op``, ``event_ts``,
    ``source_position``, ``image`` (the JSON before image for deletes, otherwise the after image)
    and ``fields`` (the image parsed with ``image_schema``). Events without a timestamp fall back to
    their arrival time, which keeps replays deterministic.
    """
    allow_duplicate_json_keys(log.sparkSession)
    capture_ts = _parse_ts_ms_sql("body.ts_ms")
    commit_ts = _parse_ts_ms_sql("body.source.ts_ms")
    envelopes = extend(
        log, _is_tombstone="msg_value IS NULL", _envelope=_parse_envelope_sql()
    )
    flattened = extend(
        envelopes.selectExpr("* EXCEPT (_envelope)", "_envelope.*"),
        source_table=f"lower({first_non_empty('body.source.table', 'body.source.collection')})",
        op=first_non_empty("body.op", "'u'"),
        event_ts=f"coalesce({capture_ts}, {commit_ts}, arrived_at)",
        source_position=_source_position_sql(),
        image=_ROW_IMAGE_SQL,
        fields=js.parse(_ROW_IMAGE_SQL, image_schema),
    )
    decoded = flattened.selectExpr(
        "* EXCEPT (_is_tombstone, is_empty)", f"{_message_kind_sql()} AS kind"
    )
    return block_filter_pushdown(decoded, "kind", "source_table")


def decode_events(
    log: DataFrame, image_schema: str = js.EMPTY_STRUCT_TYPE
) -> DataFrame:
    """Decode the log and return only the change events."""
    return decode(log, image_schema).filter("kind = 'event'")


def body_field_names_sql() -> str:
    """Return SQL for all field names in an event's body, including fields with null values."""
    text = "CAST(msg_value AS STRING)"
    wrapper = js.parse(text, js.struct_type({"payload": js.STRING_MAP_TYPE}))
    return f"coalesce(map_keys({wrapper}.payload), json_object_keys({text}))"
