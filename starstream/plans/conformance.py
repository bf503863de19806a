"""Validate the change log against the source contracts.

Contracts are defined as data, so adding a source, required field or rule needs no code change here.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from starstream.functions import json_values as js
from starstream.functions import times
from starstream.functions.text import all_matches, case_when, is_one_of, quote
from starstream.operators.contracts import (
    distinct_non_null,
    decode_contract_events,
    join_messages_to_contracts,
    explode_contract_topics,
)
from starstream.operators.envelope import body_field_names_sql, decode
from starstream.operators.rows import count_distinct_messages, extend, project

TOPIC_NAME_PATTERN = r"^cdc\.(local|prod)\.shop\.(postgres|mysql|mongo|oracle)\."
# Fields required in every envelope, and the operations that include an after image.
REQUIRED_ENVELOPE_FIELDS = ("before", "after", "op", "source", "ts_ms")
UPSERT_OPERATIONS = ("c", "r", "u")


def match_topics(log: DataFrame, contracts: DataFrame) -> DataFrame:
    """Full outer join topics to their contracts, flagging unmatched rows on either side."""
    topic_counts = count_distinct_messages(log, ["topic"], {"messages": "true"})
    topic_sources = topic_counts.join(
        explode_contract_topics(contracts).select("topic", "source_id"), "topic", "left"
    )
    return project(
        topic_sources.join(contracts, "source_id", "full"),
        "topic",
        "source_id",
        "materialization",
        status=case_when(
            [("topic IS NULL", "'no_traffic'"), ("source_id IS NULL", "'no_contract'")],
            default="'matched'",
        ),
        messages="coalesce(messages, 0)",
        well_named=f"topic RLIKE r'{TOPIC_NAME_PATTERN}'",
    )


def _violation_sql(name: str, field_name: str = "''") -> str:
    return f"struct('{name}' AS violation, {field_name} AS field_name)"


def count_envelope_violations(log: DataFrame, contracts: DataFrame) -> DataFrame:
    """Count messages per source that are undecodable, lack a required field or have an invalid ``op``."""
    required_fields = ", ".join(map(quote, REQUIRED_ENVELOPE_FIELDS))
    is_upsert = is_one_of("body.op", UPSERT_OPERATIONS)
    header_violations = all_matches(
        [
            ("body.source.db IS NULL", _violation_sql("missing_source_field", "'db'")),
            (
                f"NOT ({is_upsert} OR body.op <=> 'd')",
                _violation_sql("bad_operation", "'op'"),
            ),
        ]
    )
    event_violations = f"""concat(
        {header_violations},
        transform(array_except(array({required_fields}), {body_field_names_sql()}),
            name -> {_violation_sql("missing_body_field", "name")}),
        transform(filter(required_after_fields, name -> {is_upsert} AND fields[name] IS NULL),
            name -> {_violation_sql("missing_after_field", "name")}))"""
    violations = case_when(
        [
            ("kind = 'event'", event_violations),
            ("kind = 'undecodable'", f"array({_violation_sql('undecodable')})"),
        ]
    )
    decoded = decode(join_messages_to_contracts(log, contracts), js.STRING_MAP_TYPE)
    violation_rows = decoded.selectExpr("*", f"inline({violations})")
    return count_distinct_messages(
        violation_rows, ["source_id", "violation", "field_name"], {"messages": "true"}
    )


def _violates_rule_sql() -> str:
    """Build a SQL predicate for whether ``value`` violates ``rule``; unknown rule kinds always pass."""
    violates_required = case_when(
        [
            ("rule.value_type = 'string'", f"NOT {js.is_non_empty_string('value')}"),
            ("rule.value_type = 'date'", f"NOT {js.is_extended_json_date('value')}"),
        ],
        default=js.is_null("value"),
    )
    return f"""CASE rule.rule_kind
        WHEN 'non_negative' THEN ({js.as_integer("value")} >= 0) IS NOT TRUE
        WHEN 'enum' THEN array_contains(rule.allowed_values, {js.as_text("value")}) IS NOT TRUE
        WHEN 'required' THEN {violates_required}
        ELSE false END"""


def count_rule_violations(log: DataFrame, contracts: DataFrame) -> DataFrame:
    """Count the after images ``checked`` and the ``violations`` for each contract quality rule."""
    contracts_with_rules = extend(
        contracts, rules=distinct_non_null("quality_rules")
    ).filter("size(rules) > 0")
    explode_rules_sql = "posexplode(rules) AS (rule_no, rule)"
    events = decode_contract_events(log, contracts_with_rules, js.VARIANT_MAP_TYPE)
    field_values = extend(
        events.selectExpr("*", explode_rules_sql), value="fields[rule.field_name]"
    )
    has_after_image = "op != 'd' AND fields IS NOT NULL"
    counts = count_distinct_messages(
        field_values,
        ["source_id", "rule_no"],
        {
            "checked": has_after_image,
            "violations": f"{has_after_image} AND {_violates_rule_sql()}",
        },
    )
    return project(
        contracts_with_rules.selectExpr("source_id", explode_rules_sql).join(
            counts, ["source_id", "rule_no"], "left"
        ),
        "source_id",
        "rule.field_name",
        "rule.rule_kind",
        checked="coalesce(checked, 0)",
        violations="coalesce(violations, 0)",
    )


def detect_schema_drift(log: DataFrame, contracts: DataFrame) -> DataFrame:
    """Profile each source's observed fields and JSON types, with counts and first/last seen times."""
    field_types_sql = (
        f"transform_values(fields, (name, value) -> {js.type_name('value')})"
    )
    observed_fields = decode_contract_events(
        log, contracts, js.VARIANT_MAP_TYPE
    ).selectExpr("*", f"explode({field_types_sql}) AS (field_name, json_type)")
    field_stats = count_distinct_messages(
        extend(
            observed_fields,
            is_required="array_contains(required_after_fields, field_name)",
        ),
        ["source_id", "field_name", "json_type", "is_required"],
        {"event_count": "true"},
        least={"first_seen": "arrived_at"},
        greatest={"last_seen": "arrived_at"},
    )
    type_count = (
        "count_if(json_type != 'null') OVER (PARTITION BY source_id, field_name)"
    )
    return project(
        field_stats,
        "* EXCEPT (is_required)",
        "is_required",
        type_conflict=f"{type_count} > 1",
    )


def check_source_freshness(
    log: DataFrame, contracts: DataFrame, as_of: datetime, max_age_seconds: int = 86_400
) -> DataFrame:
    """Check the age of each source's latest event; sources with no events get a warning."""
    source_stats = count_distinct_messages(
        decode_contract_events(log, contracts),
        ["source_id"],
        {"event_count": "true"},
        greatest={"newest_event_ts": "event_ts", "last_arrived_at": "arrived_at"},
    )
    age_seconds = times.whole_seconds_between("newest_event_ts", times.literal(as_of))
    return extend(
        contracts.select("source_id").join(source_stats, "source_id", "left"),
        event_count="coalesce(event_count, 0)",
        age_seconds=f"IF({age_seconds} < 0, 0, {age_seconds})",
        status=case_when(
            [
                ("newest_event_ts IS NULL", "'warn'"),
                (f"{age_seconds} > {max_age_seconds}", "'fail'"),
            ],
            default="'pass'",
        ),
    )
