"""Shared CLI options, and the context that resolves them into inputs and settings."""

import argparse
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starstream.functions import times
from starstream.model import TableSpec
from starstream.plans import quality
from starstream.plans.checks import CHECKS, QualitySettings, Telemetry
from starstream.plans.consumer import ServingTableConsumer
from starstream.plans.purge import PurgeScope
from starstream.settings import REFERENCE_MODES, SUBSCRIBED_TOPICS, LoadSettings
from starstream.sources import inputs, streams
from starstream.sources.archive import LogArchive
from starstream.sources.warehouse import Warehouse

# A callable that adds arguments to a command's parser.
Option = Callable[[argparse.ArgumentParser], Any]


def option(flag: str, description: str, **details: Any) -> Option:
    return lambda parser: parser.add_argument(flag, help=description, **details)


def flag_option(flag: str, description: str) -> Option:
    return option(flag, description, action="store_true")


def number(flag: str, description: str, default: int) -> Option:
    return option(flag, f"{description} (default {default})", type=int, default=default)


def moment(flag: str, description: str) -> Option:
    return option(
        flag, f"{description}; ISO format, UTC by default", type=datetime.fromisoformat
    )


def repeatable_option(flag: str, description: str, **details: Any) -> Option:
    return option(
        flag, f"{description}; repeatable", action="append", default=[], **details
    )


def key_value_option(flag: str, description: str, metavar: str) -> Option:
    def parse_key_value(text: str) -> tuple[str, str]:
        name, separator, value = text.partition("=")
        if not separator:
            raise argparse.ArgumentTypeError(f"expected {metavar}")
        return name, value

    return repeatable_option(flag, description, type=parse_key_value, metavar=metavar)


def mutually_exclusive(*options: Option) -> Option:
    def add_group(parser: argparse.ArgumentParser) -> None:
        group = parser.add_mutually_exclusive_group(required=True)
        for add_option in options:
            add_option(group)

    return add_group


_DATA_HELP = "folder of input tables, each named <table>.parquet"
DATA = option("--data", _DATA_HELP, required=True)
LOG_SOURCE = mutually_exclusive(
    option("--data", _DATA_HELP), option("--archive", "log archive to read instead")
)
WAREHOUSE = option(
    "--warehouse", "folder of the tables, reports and job state", required=True
)
METRICS = option(
    "--metrics", "folder with metric_samples.parquet; else the live job's totals"
)
ARCHIVE = option("--archive", "folder of the archive", required=True)
AS_OF = moment("--as-of", "the time to judge at instead of now")
OUTPUT = option("--output", "new folder for the whole result as Parquet")
MAX_MESSAGES = number(
    "--max-messages", "stop after this many messages; 0 for no limit", 0
)
MAX_BATCH_BYTES = number(
    "--max-batch-bytes", "files to take at once; 0 for all", 16 * 2**30
)
DRAIN = flag_option("--drain", "stop when caught up instead of running for ever")
STREAM_OPTIONS = (
    mutually_exclusive(
        option("--kafka", "bootstrap servers"),
        option("--folder", "folder into which Parquet files of the log are dropped"),
    ),
    key_value_option("--kafka-option", "an option of the Kafka source", "NAME=VALUE"),
    MAX_BATCH_BYTES,
    DRAIN,
)
LOAD_OPTIONS = (
    WAREHOUSE,
    repeatable_option("--topic", "a topic to take instead of all subscribed ones"),
    number(
        "--max-payment-cents",
        "largest plausible payment",
        LoadSettings.max_payment_cents,
    ),
    number("--overpay-tolerance-cents", "how far a payment may exceed its order", 0),
    option(
        "--reference-mode",
        "whether a payment's order and customer have to be known",
        choices=REFERENCE_MODES,
        default=LoadSettings.reference_mode,
    ),
    flag_option("--keep-payloads", "keep keys and values in dead letters"),
)
QUALITY_OPTIONS = (
    AS_OF,
    number(
        "--max-event-age-seconds",
        "freshness window",
        QualitySettings.max_event_age_seconds,
    ),
    number("--max-dead-letters", "dead letters tolerated", 0),
    number("--max-rejects", "validation rejects tolerated", 0),
    repeatable_option(
        "--warn-only", "a check that warns instead of failing", choices=CHECKS
    ),
)
PURGE_OPTIONS = (
    key_value_option("--prefix", "business ids to delete", "FACT_TABLE=PREFIX"),
    repeatable_option("--position", "a source position whose facts to delete"),
    flag_option("--yes", "confirm the deletion"),
)


@dataclass(frozen=True)
class CommandContext:
    """The Spark session and parsed arguments for one command invocation."""

    spark: SparkSession
    args: argparse.Namespace

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.warehouse)

    def read(self, table: TableSpec) -> DataFrame:
        return inputs.read_table(self.spark, self.args.data, table)

    def log(self) -> DataFrame:
        if self.args.data:
            return inputs.read_change_log(self.spark, self.args.data)
        return LogArchive(self.spark, self.args.archive).read()

    def folder_stream(self, table: TableSpec) -> DataFrame:
        args = self.args
        return streams.read_folder_stream(
            self.spark, args.folder, table, args.max_batch_bytes
        )

    def live_log(self, topics: tuple[str, ...] | None = None) -> DataFrame:
        if self.args.folder:
            return self.folder_stream(inputs.CHANGE_LOG)
        connector_options = dict(self.args.kafka_option)
        return streams.read_kafka_stream(
            self.spark, self.args.kafka, topics, connector_options
        )

    def present(self, result: DataFrame) -> None:
        if self.args.output:
            result.write.parquet(self.args.output)
        else:
            result.show()

    def load_settings(
        self, topics: tuple[str, ...] = SUBSCRIBED_TOPICS
    ) -> LoadSettings:
        return LoadSettings(
            topics=tuple(self.args.topic) or topics,
            max_payment_cents=self.args.max_payment_cents,
            overpay_tolerance_cents=self.args.overpay_tolerance_cents,
            reference_mode=self.args.reference_mode,
            keep_payloads=self.args.keep_payloads,
        )

    def quality_settings(self) -> QualitySettings:
        return QualitySettings(
            as_of=times.as_utc(self.args.as_of),
            max_event_age_seconds=self.args.max_event_age_seconds,
            max_dead_letters=self.args.max_dead_letters,
            max_rejects=self.args.max_rejects,
            warning_checks=tuple(self.args.warn_only),
        )

    def purge_scope(self) -> PurgeScope:
        prefixes = dict(self.args.prefix)
        if len(prefixes) < len(self.args.prefix):
            raise ValueError("give at most one prefix per fact table")
        return PurgeScope(prefixes=prefixes, positions=tuple(self.args.position))

    def telemetry(self) -> Telemetry:
        if self.args.metrics:
            samples = inputs.read_table(
                self.spark, self.args.metrics, inputs.METRIC_SAMPLES
            )
            return quality.telemetry_from_samples(samples)
        counters = ServingTableConsumer(self.warehouse).progress().counters
        return (
            quality.telemetry_from_load(counters)
            if counters
            else quality.no_telemetry()
        )
