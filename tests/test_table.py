from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from starstream.model import TableSpec
from starstream.session import create_small_df
from starstream.sources.files import VersionedJsonStore

KEYED_SPEC = TableSpec(
    name="keyed", columns={"id": "string", "value": "int"}, key=("id",)
)


def rows(spark, **values):
    return create_small_df(
        spark, [{"id": k, "value": v} for k, v in values.items()], KEYED_SPEC.schema
    )


def read_sorted_rows(table):
    return sorted(map(tuple, table.read().collect()))


def test_upsert_replaces_entire_rows_and_reinserts_deleted_keys(spark, warehouse):
    table = warehouse.table(KEYED_SPEC)
    assert read_sorted_rows(table) == []
    table.rewrite(rows(spark, a=1, b=2, c=3))
    snapshot_df = table.read()
    table.upsert(rows(spark, a=None, d=4))
    table.delete(rows(spark, b=0, d=0))
    assert read_sorted_rows(table) == [("a", None), ("c", 3)]
    table.upsert(rows(spark, b=5))
    assert read_sorted_rows(table) == [("a", None), ("b", 5), ("c", 3)]
    assert snapshot_df.count() == 3


def test_precedence_overrides_write_order(spark, warehouse):
    table = warehouse.table(replace(KEYED_SPEC, precedence=("value",)))
    table.rewrite(rows(spark, a=5, b=1))
    table.upsert(rows(spark, a=3, b=9))
    table.upsert(rows(spark, b=2))
    assert read_sorted_rows(table) == [("a", 5), ("b", 9)]


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table(KEYED_SPEC)
    table.upsert(rows(spark, a=1))
    failing_df = spark.range(9).selectExpr(
        "string(id) AS id", "int(8 / (8 - id)) AS value"
    )
    with pytest.raises(PySparkException):
        table.upsert(failing_df)
    assert read_sorted_rows(table) == [("a", 1)]


def test_adopted_source_files_are_not_modified(spark, warehouse, tmp_path):
    source_dir = tmp_path / "original"
    rows(spark, a=1, b=2).write.parquet(str(source_dir))
    original_contents = {path: path.read_bytes() for path in source_dir.iterdir()}
    table = warehouse.table(KEYED_SPEC)
    table.adopt(str(source_dir))
    table.delete(rows(spark, a=0))
    assert read_sorted_rows(table) == [("b", 2)]
    assert {
        path: path.read_bytes() for path in source_dir.iterdir()
    } == original_contents
    with pytest.raises(ValueError, match="already"):
        table.adopt(str(source_dir))


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    table = warehouse.table(replace(KEYED_SPEC, partition_by=("id",)))
    special_char_key = "a/b=c %41é"
    table.rewrite(rows(spark, other=1, **{special_char_key: 2}))
    affected_partition, unaffected_partition = table.folders()
    table.upsert(rows(spark))
    assert table.folders() == [affected_partition, unaffected_partition]
    table.upsert(rows(spark, **{special_char_key: 3}))
    assert unaffected_partition in table.folders() and table.unused_folders() == [
        affected_partition
    ]
    assert read_sorted_rows(table) == [(special_char_key, 3), ("other", 1)]
    assert "Join" not in table.read()._jdf.queryExecution().executedPlan().toString()


def test_current_files_are_plain_parquet_without_deleted_rows(spark, warehouse):
    table = warehouse.table(KEYED_SPEC)
    table.upsert(rows(spark, a=1, b=2))
    table.upsert(rows(spark, a=2))
    table.delete(rows(spark, b=0))
    stored_rows = [
        row for folder in table.folders() for row in pq.read_table(folder).to_pylist()
    ]
    assert stored_rows == [{"id": "a", "value": 2}]


def test_write_fails_on_concurrent_modification(spark, warehouse):
    table = warehouse.table(KEYED_SPEC)
    table.upsert(rows(spark, a=1))

    def filter_with_concurrent_write(current_df):
        warehouse.table(KEYED_SPEC).upsert(rows(spark, c=3))
        return current_df.filter("id != 'a'")

    with pytest.raises(FileExistsError):
        table.transform(filter_with_concurrent_write)
    table.upsert(rows(spark, d=4))
    assert read_sorted_rows(table) == [("a", 1), ("c", 3), ("d", 4)]


def test_json_store_never_overwrites_existing_version(spark, tmp_path):
    store = VersionedJsonStore(spark, str(tmp_path))
    for version in range(1, 10):
        assert store.last_number() == version - 1
        store.write(version, {"n": version})
    with pytest.raises(FileExistsError):
        store.write(9, {"n": 0})
    assert store.read(store.last_number()) == {"n": 9}
    assert len(list(Path(tmp_path).glob("*.json"))) == 9
    (tmp_path / "_0000000010.json").touch()
    with pytest.raises(FileExistsError, match="another writer"):
        store.write(10, {"n": 0})
