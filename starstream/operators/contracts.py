"""Join log messages to the source contracts that cover their topics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from starstream.functions import json_values as js
from starstream.operators.envelope import decode_events
from starstream.operators.rows import extend

MAX_BROADCAST_TOPICS = 5_000


def distinct_non_null(entries: str) -> str:
    """Return SQL that removes nulls and duplicates from a contract's array column."""
    return f"array_distinct(array_compact({entries}))"


def with_required_fields(contracts: DataFrame) -> DataFrame:
    """Normalize ``required_after_fields`` to a sorted array of distinct, non-null values."""
    return extend(
        contracts,
        required_after_fields=f"sort_array({distinct_non_null('required_after_fields')})",
    )


def explode_contract_topics(contracts: DataFrame) -> DataFrame:
    """Return one row per contract and covered ``topic``, named ``<prefix>.<data_collection>``."""
    topics = f"transform({distinct_non_null('topic_prefixes')}, prefix -> prefix || '.' || data_collection)"
    return with_required_fields(contracts).selectExpr(
        "*", f"explode({topics}) AS topic"
    )


def join_messages_to_contracts(log: DataFrame, contracts: DataFrame) -> DataFrame:
    """Join each log row to every contract that covers its topic.

    Up to ``MAX_BROADCAST_TOPICS``, the contract topics are broadcast and also filter the scan.
    """
    contract_topics = explode_contract_topics(contracts)
    topics = [
        topic
        for (topic,) in contract_topics.select("topic").take(MAX_BROADCAST_TOPICS + 1)
    ]
    if len(topics) > MAX_BROADCAST_TOPICS:
        return log.join(contract_topics, "topic")
    return log.filter(log.topic.isin(topics)).join(broadcast(contract_topics), "topic")


def decode_contract_events(
    log: DataFrame, contracts: DataFrame, image_schema: str = js.EMPTY_STRUCT_TYPE
) -> DataFrame:
    """Return decoded events joined to their contracts. Topics without a contract are not parsed."""
    return decode_events(join_messages_to_contracts(log, contracts), image_schema)
