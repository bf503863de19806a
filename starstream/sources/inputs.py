"""Input table definitions and readers that apply their declared schemas."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starstream.model import MESSAGE_ID, TableSpec, string_columns

# Multi-table jobs take a reader so they can run against either a directory or a warehouse.
TableReader = Callable[[TableSpec], DataFrame]

CHANGE_LOG = TableSpec(
    name="change_log",
    columns={
        "topic": "string",
        "msg_partition": "int",
        "msg_offset": "bigint",
        "msg_key": "binary",
        "msg_value": "binary",
        "arrived_at": "timestamp_ntz",
    },
    key=MESSAGE_ID,
)
SOURCE_ROWS = TableSpec(
    name="source_rows",
    columns={
        **string_columns("data_collection", "row_key", "row_json"),
        "log_position": "bigint",
        "exported_at": "timestamp_ntz",
    },
    key=("data_collection", "row_key"),
    partition_by=("data_collection",),
)
SOURCE_CONTRACTS = TableSpec(
    name="source_contracts",
    columns={
        **string_columns(
            "source_id", "owner_application", "source_engine", "data_collection"
        ),
        "topic_prefixes": "array<string>",
        "key_field": "string",
        "required_after_fields": "array<string>",
        "quality_rules": (
            "array<struct<field_name string, rule_kind string,"
            " allowed_values array<string>, value_type string>>"
        ),
        **string_columns("materialization", "target_table"),
        "pii_classes": "array<string>",
    },
    key=("source_id",),
)
METRIC_SAMPLES = TableSpec(
    name="metric_samples",
    columns={
        **string_columns("deployment", "metric_name", "label_json"),
        "scraped_at": "timestamp_ntz",
        "sample_value": "double",
    },
    key=("deployment", "metric_name", "label_json", "scraped_at"),
)
DASHBOARD_SNAPSHOTS = TableSpec(
    name="dashboard_snapshots",
    columns={
        "snapshot_id": "bigint",
        "deployment": "string",
        "fetched_at": "timestamp_ntz",
        "body_json": "string",
    },
    key=("snapshot_id",),
)
REGIONS = TableSpec(name="region", columns={"r_regionkey": "int", "r_name": "string"})

PARSE_TASKS_SETTING = "spark.starstream.parse.tasks"


def table_path(data_dir: str, table: TableSpec) -> str:
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: TableSpec) -> DataFrame:
    """Read ``<data_dir>/<table name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(table.schema).parquet(table_path(data_dir, table))


def repartition_for_parsing(df: DataFrame, *key_cols: str) -> DataFrame:
    """Optionally repartition before parsing, which is far more expensive than reading.

    By default, rows are parsed in their input partitions, without a shuffle. If there are too few
    files or row groups to use all cores, set ``PARSE_TASKS_SETTING`` to the desired task count.
    """
    num_tasks = df.sparkSession.conf.get(PARSE_TASKS_SETTING, None)
    return df.repartition(int(num_tasks), *key_cols) if num_tasks else df


def read_for_parsing(spark: SparkSession, data_dir: str, table: TableSpec) -> DataFrame:
    """Read a table and, if configured, repartition it for JSON parsing."""
    return repartition_for_parsing(read_table(spark, data_dir, table), *table.key)


def read_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw change log for decoding."""
    return read_for_parsing(spark, data_dir, CHANGE_LOG)


def folder_reader(spark: SparkSession, data_dir: str) -> TableReader:
    """Return a reader for the tables in ``data_dir``."""
    return partial(read_table, spark, data_dir)
