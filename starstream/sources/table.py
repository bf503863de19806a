"""Keyed tables stored as plain Parquet and updated by replacing whole partitions.

All jobs write through ``Table``, so moving to a table format with MERGE only affects that class.
"""

import threading
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from starstream.model import TableSpec
from starstream.operators.rows import (
    Transform,
    extend,
    get_latest_per_key,
    merge_duplicates,
    union_all,
)
from starstream.session import create_small_df
from starstream.sources import files

# Spark's directory name for a null or empty partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_write_locks: dict[str, threading.RLock] = {}


@dataclass(frozen=True)
class _Manifest:
    """Maps each partition to its write directory, or points to adopted data holding all rows."""

    buckets: int
    number: int = 0
    writes: dict[str, str] = field(default_factory=dict)
    adopted: str | None = None


class Table:
    """A copy-on-write table partitioned by ``partition_by``, or by hash bucket if that is empty.

    A write replaces only the affected partitions. Data goes to new directories and is committed
    through a small manifest, so writes are atomic and never delete files.
    Writes within a process are serialized by a lock. A write from another process fails if the
    table was modified concurrently.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spec = spec
        self._spark = spark
        self._data = f"{path}/data"
        self._listings = files.VersionedJsonStore(spark, f"{path}/listings")
        self._writing = _write_locks.setdefault(path, threading.RLock())

    def exists(self) -> bool:
        return self._listings.last_number() > 0

    def read(self, touching: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, pruned to the partitions of ``touching`` if it is given."""
        manifest = self._listing()
        return self._scan(manifest, self._touched(manifest, touching) or [])

    def adopt(self, parquet_path: str) -> None:
        """Initialize from existing Parquet data. It is copied on first write and never modified."""
        if self.exists():
            raise ValueError(f"{self.spec.name} already has rows")
        source_path = files.qualify_path(self._spark, parquet_path)
        self._listings.write(
            1, asdict(replace(self._listing(), number=1, adopted=source_path))
        )

    def transform(
        self,
        func: Transform,
        touching: DataFrame | None = None,
        buckets: int | None = None,
    ) -> None:
        """Replace the rows returned by :meth:`read` with the result of applying ``func`` to them.

        The result must stay within the selected partitions. ``touching`` is evaluated an extra time
        to find them, so it should be cached or materialized. A full-table rewrite may also set a
        new number of ``buckets``.
        """
        with self._writing:
            manifest = self._listing()
            if (affected := self._touched(manifest, touching)) is None:
                return
            buckets = buckets or manifest.buckets
            written = self._write(func(self._scan(manifest, affected)), buckets)
            unchanged = {
                name: manifest.writes[name]
                for name in manifest.writes.keys() - set(affected)
            }
            new_manifest = _Manifest(buckets, manifest.number + 1, unchanged | written)
            self._listings.write(new_manifest.number, asdict(new_manifest))

    def rewrite(self, df: DataFrame) -> DataFrame:
        """Overwrite the whole table with ``df`` and return the written rows."""
        self.transform(lambda existing: df)
        return self.read()

    def upsert(self, updates: DataFrame, order: Sequence[str] = ()) -> None:
        """Upsert ``updates`` by primary key.

        Duplicate keys are allowed only if ``order`` is given; the last row in that order is kept.
        """
        key_cols = list(self.spec.key)
        precedence = self.spec.precedence

        def merge(existing: DataFrame) -> DataFrame:
            if precedence:
                combined = union_all([extend(updates, _is_new="true"), existing])
                return get_latest_per_key(
                    combined, key_cols, (*precedence, "_is_new", *order)
                )
            keep_latest = partial(get_latest_per_key, keys=key_cols, order=order)
            latest = (
                merge_duplicates(updates, key_cols, keep_latest) if order else updates
            )
            return union_all(
                [latest, existing.join(updates.select(key_cols), key_cols, "left_anti")]
            )

        self.transform(merge, touching=updates)

    def delete(self, keys: DataFrame) -> None:
        """Delete the rows with the given primary keys."""
        key_cols = list(self.spec.key)
        self.transform(
            lambda existing: existing.join(
                keys.select(key_cols), key_cols, "left_anti"
            ),
            keys,
        )

    def resize(self, rows_per_bucket: int) -> None:
        """Rebucket the table for its current row count to keep key lookups cheap as it grows."""
        if self.exists() and not self.spec.partition_by:
            self.transform(
                lambda df: df, buckets=self.read().count() // rows_per_bucket + 1
            )

    def folders(self) -> list[str]:
        """Return the Parquet directories in the current snapshot."""
        manifest = self._listing()
        return self._paths(manifest, manifest.writes)

    def unused_folders(self) -> list[str]:
        """Return unreferenced directories, which are safe to delete while no job uses the table."""
        all_dirs = self._subfolders(self._data, 1 + len(self._layout(buckets=1)))
        return sorted(
            {f"{self._data}/{folder}" for folder in all_dirs} - set(self.folders())
        )

    def _listing(self) -> _Manifest:
        defaults = {"buckets": self._spark.sparkContext.defaultParallelism}
        return _Manifest(**defaults | self._listings.read(self._listings.last_number()))

    def _layout(self, buckets: int) -> dict[str, str]:
        """Return the SQL expression for each partition column."""
        spec = self.spec
        hash_inputs = (
            f"CAST({name} AS {spec.columns[name]})"
            for name in spec.cluster_by or spec.key
        )
        bucket_layout = {
            "bucket": f"pmod(xxhash64({', '.join(['0', *hash_inputs])}), {buckets})"
        }
        return {name: name for name in spec.partition_by} or bucket_layout

    def _touched(self, manifest: _Manifest, df: DataFrame | None) -> list[str] | None:
        """Return the existing partitions that ``df`` maps to, or None if it is found to be empty."""
        if df is None or not manifest.number or manifest.adopted:
            return list(manifest.writes)
        partition_exprs = self._layout(manifest.buckets).values()
        values = (
            df.selectExpr(*(f"CAST({sql} AS STRING)" for sql in partition_exprs))
            .distinct()
            .collect()
        )
        affected = {tuple(value or _NULL_PARTITION for value in row) for row in values}

        def is_affected(folder: str) -> bool:
            return (
                tuple(
                    unquote(segment.partition("=")[2]) for segment in folder.split("/")
                )
                in affected
            )

        return list(filter(is_affected, manifest.writes)) if affected else None

    def _paths(self, manifest: _Manifest, partitions: Iterable[str]) -> list[str]:
        paths = [
            f"{self._data}/{manifest.writes[name]}/{name}"
            for name in sorted(partitions)
        ]
        return [manifest.adopted] if manifest.adopted else paths

    def _scan(self, manifest: _Manifest, partitions: Iterable[str]) -> DataFrame:
        if not (paths := self._paths(manifest, partitions)):
            return create_small_df(self._spark, [], self.spec.schema)
        options = {} if manifest.adopted else {"basePath": self._data}
        reader = self._spark.read.schema(self.spec.schema).options(**options)
        return reader.parquet(*paths).selectExpr(*self.spec.columns)

    def _subfolders(self, folder: str, depth: int) -> list[str]:
        names = files.list_names(self._spark, folder)
        if depth == 1:
            return names
        return [
            f"{n}/{sub}"
            for n in names
            for sub in self._subfolders(f"{folder}/{n}", depth - 1)
        ]

    def _write(self, df: DataFrame, buckets: int) -> dict[str, str]:
        spec = self.spec
        layout = self._layout(buckets)
        write_dir = f"write=w{uuid.uuid4().hex}"
        newest_first = [desc(spec.newest_first)] if spec.newest_first else []
        # Unlike repartitioning, rebalancing splits a skewed day or product across multiple tasks.
        rebalanced = extend(df.selectExpr(*spec.columns), **layout).hint(
            "rebalance", *layout
        )
        ordered = rebalanced.sortWithinPartitions(
            *layout, *spec.cluster_by, *newest_first
        )
        ordered.write.partitionBy(*layout).parquet(f"{self._data}/{write_dir}")
        return dict.fromkeys(
            self._subfolders(f"{self._data}/{write_dir}", len(layout)), write_dir
        )
