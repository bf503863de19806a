"""Scalability tests for query plan properties that results on small inputs do not reveal."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from starstream.model import ORDER_LINES
from starstream.operators import contracts, mapping, series
from starstream.operators.rows import (
    join_aggregate,
    aggregate_by,
    with_preceding_aggregate,
)
from starstream.plans.consumer import ServingTableConsumer
from starstream.plans.load import validate_messages, load
from starstream.plans.replay import ReplayScope
from starstream.queries import reports, transform
from starstream.settings import LoadSettings
from starstream.sources import scratch
from starstream.sources.archive import LogArchive
from starstream.sources.inputs import CHANGE_LOG, SOURCE_CONTRACTS, read_table
from starstream.sources.offsets import ConsumedOffsets
from tests.messages import (
    START,
    log_from_rows,
    column,
    order_line_event,
    log_from_changes,
    log_rows,
)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def configure(spark):
    """Yield a setter for Spark session options and unset them on teardown."""
    changed_options = []

    def set_option(name, value):
        changed_options.append(name)
        spark.conf.set(name, value)

    set_option("spark.sql.debug.maxToStringFields", "1000")
    set_option("spark.sql.maxMetadataStringLength", "1000")
    yield set_option
    for name in changed_options:
        spark.conf.unset(name)


def test_message_validation_avoids_shuffles_and_python_udfs(
    spark, sample_dir, configure
):
    plan = get_executed_plan(
        validate_messages(read_table(spark, sample_dir, CHANGE_LOG), LoadSettings())
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert "PushedFilters: [In(topic" in plan


@pytest.mark.parametrize(
    "query",
    [
        transform.order_line_facts,
        transform.mapping_errors,
        transform.validation_issues,
        reports.customers_with_payment_trouble,
    ],
)
def test_filters_do_not_duplicate_json_parsing(spark, sample_dir, configure, query):
    baseline_parse_count = get_executed_plan(
        transform.decode_envelopes(spark, sample_dir)
    ).count("from_json(")
    assert (
        get_executed_plan(query(spark, sample_dir)).count("from_json(")
        <= baseline_parse_count
    )


def test_day_filter_prunes_partitions_after_incremental_loads(
    spark, warehouse, configure
):
    settings = LoadSettings(mappings=(mapping.ORDER_ITEMS,))
    for day in ("2026-03-01", "2026-03-02", "2026-03-01"):
        load(
            log_from_changes(spark, order_line_event(ordered_at=day)),
            warehouse,
            settings,
        )
    plan = get_executed_plan(
        warehouse.read(ORDER_LINES).filter("order_day = DATE'2026-03-01'")
    )
    partition_filters = re.findall(r"PartitionFilters: \[(.*?)\]", plan)
    assert partition_filters and all(
        "2026-03-01" in predicate for predicate in partition_filters
    )


def test_archive_replay_prunes_day_partitions(spark, tmp_path, configure):
    archive = LogArchive(spark, str(tmp_path))
    archive.write(
        log_from_rows(
            spark, log_rows(*[order_line_event()] * 4, gap=timedelta(hours=12))
        )
    )
    scope = ReplayScope(
        since=START + timedelta(hours=12), until=START + timedelta(hours=25)
    )
    selected_df = scope.select(archive.read())
    assert column(selected_df, "msg_offset") == [1, 2]
    assert re.search(
        r"PartitionFilters: \[.*>= 2026-03-02.*<= 2026-03-02",
        get_executed_plan(selected_df),
    )


def test_contract_topic_filter_is_pushed_down_only_within_topic_limit(
    spark, sample_dir, monkeypatch
):
    inputs = [
        read_table(spark, sample_dir, table) for table in (CHANGE_LOG, SOURCE_CONTRACTS)
    ]
    pushdown_df = contracts.join_messages_to_contracts(*inputs)
    monkeypatch.setattr(contracts, "MAX_BROADCAST_TOPICS", 1)
    fallback_df = contracts.join_messages_to_contracts(*inputs)
    assert "In(topic" in get_executed_plan(
        pushdown_df
    ) and "In(topic" not in get_executed_plan(fallback_df)
    assert pushdown_df.count() == fallback_df.count() > 0


@pytest.mark.parametrize("seconds", ["id", "0"], ids=["steady", "burst"])
def test_preceding_aggregate_distributes_hot_key_across_tasks(
    spark, configure, seconds
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(30_000).selectExpr(
        "id",
        "'hot' AS key",
        f"timestampadd(SECOND, {seconds}, TIMESTAMP_NTZ'{START}') AS moment",
    )
    running_count_df = with_preceding_aggregate(
        df, "earlier", F.sum, "1", ["key"], ["moment", "id"]
    )
    task_stats = aggregate_by(
        running_count_df.withColumn("task", spark_partition_id()),
        "task",
        rows="count(*)",
        wrong="count_if(coalesce(earlier, 0) != id)",
    ).collect()
    assert sum(row.rows for row in task_stats) == 30_000
    assert all(row.rows < 15_000 and row.wrong == 0 for row in task_stats)


def test_state_rows_read_per_batch_stay_bounded_as_history_grows(spark, warehouse):
    rows_read = []
    for num_items in (300, 30_000):
        state_df = spark.range(num_items).selectExpr(
            "'item' AS kind",
            "string(id) AS id",
            "'O1' AS order_id",
            "1BD AS cents",
            "1 AS batch",
        )
        table = ServingTableConsumer(warehouse, job=f"after_{num_items}").knowledge
        table.rewrite(state_df)
        table.resize(rows_per_bucket=200)
        rows_read.append(table.read(touching=state_df.filter("id = '7'")).count())
    assert 0 < rows_read[1] < 2 * rows_read[0]


def test_consumed_offsets_are_packed_64_per_row(spark, tmp_path):
    offsets_df = spark.range(-64, 6400)
    log = offsets_df.selectExpr(
        "'t' AS topic", "0 AS msg_partition", "id AS msg_offset"
    )
    consumed = ConsumedOffsets(spark, str(tmp_path))
    consumed.record(log.filter("msg_offset NOT IN (-1, 63, 64)"))
    assert column(consumed.without(log), "msg_offset") == [-1, 63, 64]
    assert spark.read.parquet(f"{tmp_path}/data").count() == 101


def test_join_aggregate_splits_skewed_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_df = spark.range(50_000).selectExpr("id", "IF(id % 10 = 0, id, 0) AS key")
    joined_df = join_aggregate(
        skewed_df, aggregate_by(skewed_df, "key", size="count(*)"), "key"
    )
    assert len(joined_df.collect()) == 50_000
    assert "skew=true" in get_executed_plan(joined_df)


def test_consecutive_runs_are_merged_across_multiple_blocks(spark):
    block_size = series.BLOCK_TICKS
    expected_runs = [
        (-5, -1),
        (1, 1),
        (3, 3 * block_size - 1),
        (3 * block_size + 1, 3 * block_size + 2),
        (5 * block_size,) * 2,
    ]
    predicate = " OR ".join(
        f"id BETWEEN {first} AND {last}" for first, last in expected_runs
    )
    ticks_df = (
        spark.range(-9, 6 * block_size)
        .filter(predicate)
        .selectExpr("'k' AS key", "id AS tick")
    )
    actual_runs = series.find_consecutive_runs(ticks_df, ["key"]).collect()
    assert (
        sorted((row.first_tick, row.last_tick) for row in actual_runs) == expected_runs
    )


def test_intermediate_results_are_staged_in_shared_checkpoint_dir(spark):
    staged_df = scratch.stage(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in staged_df.inputFiles()
    )
