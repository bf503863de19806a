"""SQL expressions for parsing loosely typed JSON.

Fields are parsed as either STRING or VARIANT. With STRING, strings are unchanged, null or missing
fields become null, and anything else becomes compact JSON. VARIANT (the ``value`` parameters below)
preserves the distinctions in the source data: a missing field is SQL null, a JSON null is a variant
null, and ``5``, ``5.0`` and ``"5"`` are all distinct.
"""

import secrets
from collections.abc import Mapping

from starstream.functions import times
from starstream.functions.text import WHITESPACE_PATTERN, bind, quote

EMPTY_STRUCT_TYPE = "STRUCT<>"
STRING_MAP_TYPE = "MAP<STRING, STRING>"
VARIANT_MAP_TYPE = "MAP<STRING, VARIANT>"

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'flaw')"
)
_WRAPPER_KEY = f"frame_{secrets.token_hex(8)}"
_DEDUPLICATE_KEYS_SQL = """IF(size(array_distinct(map_keys(members))) < size(members),
    map_from_entries(filter(map_entries(members), (member, place) ->
        NOT array_contains(slice(map_keys(members), place + 2, size(members)), member.key))),
    members)"""
# Spark's scientific notation for numbers from 0.0001 to 1e16, which JSON writers emit as decimals.
_SCIENTIFIC_PATTERN = r"^-?\d\.\d{1,17}E(-4|[7-9]|1[0-5])\z"
_INTEGER_PATTERN = rf"^{WHITESPACE_PATTERN}([+-]?\d++){WHITESPACE_PATTERN}\z"
_NUMBER_PATTERN = rf"^{WHITESPACE_PATTERN}([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?){WHITESPACE_PATTERN}\z"
_UTC_OFFSET_PATTERN = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"
_LOCAL_TIME_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d"
    rf"(?:\z|[T ]\d\d:\d\d:\d\d(?:\.\d++)?(?=(?:Z|{_UTC_OFFSET_PATTERN})?\z))"
)
_LOCAL_TIMESTAMP_SQL = (
    f"try_cast(regexp_extract(iso, r'{_LOCAL_TIME_PATTERN}', 0) AS TIMESTAMP_NTZ)"
)
# An integer of up to 18 digits is typed as DECIMAL only if it was written with a fractional part.
_INTEGRAL_DECIMAL_PATTERN = r"^DECIMAL\((?:\d|1[0-8]),0\)"


def struct_type(fields: Mapping[str, str]) -> str:
    """Build a STRUCT type string from a mapping of field names to types."""
    return f"STRUCT<{', '.join(f'`{name}`: {data_type}' for name, data_type in fields.items())}>"


def parse(text: str, schema: str) -> str:
    """Parse JSON with a struct or map ``schema``; null unless it is a single well-formed object.

    ``from_json`` alone ignores trailing content and returns partial results for malformed input.
    To detect both, the text is embedded as the first field of a wrapper object, and is accepted
    only if a sentinel field directly follows it and the record is not corrupt. The wrapper key is
    random, so input cannot close or reopen the wrapper. For duplicate keys, the last value is kept.
    """
    wrapped = (
        f"""concat('{{"{_WRAPPER_KEY}":{{"":', {text}, ',"{_WRAPPER_KEY}":null}}}}')"""
    )
    parsed = f"from_json({wrapped}, '{_WRAPPER_KEY} MAP<STRING, {schema}>, flaw STRING', {_STRICT_JSON_OPTIONS})"
    is_valid = f"frame.flaw IS NULL AND map_keys(frame.{_WRAPPER_KEY}) = array('', '{_WRAPPER_KEY}')"
    value = bind("frame", parsed, f"IF({is_valid}, frame.{_WRAPPER_KEY}[''], NULL)")
    return (
        bind("members", value, _DEDUPLICATE_KEYS_SQL)
        if schema.startswith("MAP")
        else value
    )


def expand_scientific_notation(text: str, document: str) -> str:
    """Undo scientific notation that Spark added when reading a field of ``document`` as a string.

    Spark formats 12345678.5 as ``1.23456785E7``; in an id or a position, that changes the fact id.
    """
    # Check for a decimal point first so that most fields skip the regex.
    is_scientific = f"contains({text}, '.') AND {text} RLIKE r'{_SCIENTIFIC_PATTERN}'"
    is_reformatted = f"{is_scientific} AND NOT contains({document}, {text})"
    digits = f"CAST(CAST({text} AS DECIMAL(38, 21)) AS STRING)"
    return (
        rf"IF({is_reformatted}, regexp_replace({digits}, r'(?<!\.)0+\z', ''), {text})"
    )


def is_object(text: str) -> str:
    """Check whether ``text`` is a single well-formed JSON object."""
    return f"({parse(text, EMPTY_STRUCT_TYPE)} IS NOT NULL)"


def has_key(text: str, key: str) -> str:
    """Check whether the JSON object in ``text`` contains ``key``, even if its value is null."""
    return f"array_contains(json_object_keys({text}), {quote(key)})"


def object_entries(text: str) -> str:
    """Return an object's fields as an array of ``key``/``value`` structs with JSON-encoded values.

    Avoids Spark's variant serialization behavior of sorting keys and writing ``5.0`` as ``5``.
    """
    value_type = "schema_of_variant(value)"
    decimal_suffix = f"IF({value_type} RLIKE r'{_INTEGRAL_DECIMAL_PATTERN}', '.0', '')"
    value_json = f"IF(contains({value_type}, '<'), text, coalesce(to_json(value), 'null') || {decimal_suffix})"
    parsed_maps = f"{parse(text, STRING_MAP_TYPE)}, {parse(text, VARIANT_MAP_TYPE)}"
    return (
        f"map_entries(map_zip_with({parsed_maps}, (name, text, value) -> {value_json}))"
    )


def object_from_entries(entries: str) -> str:
    """Build a JSON object string from the output of :func:`object_entries`."""
    pairs = f"transform({entries}, m -> concat(to_json(CAST(m.key AS VARIANT)), ':', m.value))"
    return f"concat('{{', array_join({pairs}, ','), '}}')"


def is_null(value: str) -> str:
    """Check whether a variant is missing or a JSON null."""
    return f"({value} IS NULL OR is_variant_null({value}))"


def is_string(value: str) -> str:
    """Check whether a variant is a JSON string."""
    return f"(schema_of_variant({value}) <=> 'STRING')"


def is_non_empty_string(value: str) -> str:
    """Check whether a variant is a non-empty JSON string."""
    return f"({is_string(value)} AND {as_text(value)} != '')"


def is_number(value: str) -> str:
    """Check whether a variant is a JSON number."""
    return (
        f"coalesce(schema_of_variant({value}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)', false)"
    )


def type_name(value: str) -> str:
    """Return a non-missing variant's JSON type: string, number, boolean, object, array or null."""
    return f"""CASE substring_index(schema_of_variant({value}), '<', 1)
        WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VOID' THEN 'null'
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END"""


def as_text(value: str) -> str:
    """Cast a variant to a string."""
    return f"CAST({value} AS STRING)"


def as_object(value: str) -> str:
    """Cast a JSON object to a map of variants; null for anything else."""
    return f"try_cast({value} AS {VARIANT_MAP_TYPE})"


def as_list(value: str) -> str:
    """Cast a JSON array to an array of variants; null for anything else."""
    return f"try_cast({value} AS ARRAY<VARIANT>)"


def as_strict_integer(value: str) -> str:
    """Cast a JSON integer that fits in 64 bits to BIGINT; null for anything else."""
    return (
        f"IF(schema_of_variant({value}) = 'BIGINT', try_cast({value} AS BIGINT), NULL)"
    )


def as_integer(value: str) -> str:
    """Coerce a number (truncated), integer string or boolean (1 or 0) to BIGINT; otherwise null."""
    digits = f"regexp_extract({as_text(value)}, r'{_INTEGER_PATTERN}', 1)"
    return f"IF({is_string(value)}, try_cast({digits} AS BIGINT), try_cast({value} AS BIGINT))"


def as_number(value: str) -> str:
    """Coerce a number, numeric string or boolean (1 or 0) to DOUBLE; otherwise null."""
    digits = f"regexp_extract({as_text(value)}, r'{_NUMBER_PATTERN}', 1)"
    return f"IF({is_string(value)}, try_cast({digits} AS DOUBLE), try_cast({value} AS DOUBLE))"


def _parse_timestamp(value: str, parse_iso_sql: str) -> str:
    """Parse an ISO string or ``{"$date": ISO string or epoch milliseconds}`` as a timestamp.

    ``parse_iso_sql`` is a SQL expression that refers to the string as ``iso``.
    """
    unwrapped = (
        f"""IF({is_string("sent")}, sent, try_variant_get(sent, '$["$date"]'))"""
    )
    from_millis = bind(
        "millis", "try_cast(time AS BIGINT)", times.from_epoch_millis("millis")
    )
    from_iso = bind("iso", as_text("time"), parse_iso_sql)
    timestamp = bind(
        "time", unwrapped, f"IF({is_number('time')}, {from_millis}, {from_iso})"
    )
    return bind("sent", value, timestamp)


def as_date(value: str) -> str:
    """Return a timestamp's date in its original UTC offset; null if it cannot be parsed."""
    return f"CAST({_parse_timestamp(value, _LOCAL_TIMESTAMP_SQL)} AS DATE)"


def as_utc_timestamp(value: str) -> str:
    """Parse a timestamp and convert it to UTC; null if it cannot be parsed."""
    offset_text = rf"regexp_substr(right(iso, 6), r'{_UTC_OFFSET_PATTERN}')"
    offset = f"coalesce(try_cast({offset_text} AS INTERVAL HOUR TO MINUTE), INTERVAL '0' MINUTE)"
    return _parse_timestamp(value, f"{_LOCAL_TIMESTAMP_SQL} - {offset}")


def is_extended_json_date(value: str) -> str:
    """Check whether a variant is a valid Extended JSON date (``{"$date": ...}``)."""
    return f"(NOT {is_string(value)} AND {as_date(value)} IS NOT NULL)"
