"""The warehouse directory where jobs store their tables, reports and progress."""

import uuid
from collections.abc import Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starstream.functions import times
from starstream.model import SERVING_TABLES, TableSpec
from starstream.sources import files, inputs, scratch
from starstream.sources.table import Table


class Warehouse:
    """Manages ``<root>/tables/<table>``, ``<root>/reports/<kind>`` and ``<root>/jobs/<job>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def sandbox(cls, spark: SparkSession) -> "Warehouse":
        """A new, empty warehouse in the shared checkpoint folder."""
        return cls(spark, scratch.new_scratch_path(spark))

    def adopt(self, data_dir: str, specs: Iterable[TableSpec]) -> "Warehouse":
        """Initialize the given tables from ``data_dir`` without modifying the source data."""
        for spec in specs:
            self.table(spec).adopt(inputs.table_path(data_dir, spec))
        return self

    def table_folder(self, spec: TableSpec) -> str:
        return f"{self.root}/tables/{spec.name}"

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, self.table_folder(spec), spec)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table, raising if it is missing so a wrong path is not mistaken for clean data."""
        table = self.table(spec)
        if not table.exists():
            raise FileNotFoundError(f"{self.root} has no table {spec.name}")
        return table.read()

    def create_views(self, specs: Iterable[TableSpec] = SERVING_TABLES) -> None:
        """Register each table's current snapshot as a temporary view with the same name."""
        for spec in specs:
            self.read(spec).createOrReplaceTempView(spec.name)

    def job_folder(self, job_name: str) -> str:
        """Return the directory for a resumable job's checkpoint and state."""
        return f"{self.root}/jobs/{job_name}"

    def _new_report_path(self, kind: str) -> str:
        timestamp = times.as_utc().strftime("%Y%m%dT%H%M%S%f")
        return f"{self.root}/reports/{kind}/{timestamp}-{uuid.uuid4().hex[:8]}"

    def write_report(self, kind: str, document: dict[str, Any]) -> str:
        """Write a new JSON report and return its path."""
        path = f"{self._new_report_path(kind)}.json"
        files.write_json(self.spark, path, document)
        return path

    def write_listing(
        self, kind: str, df: DataFrame, *partition_cols: str
    ) -> tuple[str, DataFrame]:
        """Write results as Parquet, since they may be too large for a JSON report.

        Returns the output path and the written rows.
        """
        path = self._new_report_path(kind)
        df.write.partitionBy(*partition_cols).parquet(path)
        return path, self.spark.read.schema(df.schema).parquet(path)

    def report_paths(self, kind: str) -> list[str]:
        """Return the paths of the reports or listings of the given kind, oldest first."""
        folder = f"{self.root}/reports/{kind}"
        return [f"{folder}/{name}" for name in files.list_names(self.spark, folder)]

    def read_report(self, kind: str, schema: str) -> DataFrame:
        """Read the latest report of the given kind as one row with the fields in ``schema``."""
        return self.spark.read.schema(schema).json(self.report_paths(kind)[-1])
