"""Directory listing and small JSON file utilities for any file system configured in Spark."""

import bisect
import json
import uuid
from contextlib import closing
from datetime import date
from decimal import Decimal
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, independent of the working directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a directory under ``parent`` that is deleted when the application exits."""
    folder = f"{parent}/staged-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def publish(spark: SparkSession, temp_path: str, path: str) -> None:
    """Rename a fully written file or directory to its final path, which must not exist yet."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    if not fs.rename(_get_fs_and_path(spark, temp_path)[1], hadoop_path):
        raise OSError(f"could not publish {temp_path} as {path}")


def _json_default(value: Any) -> Any:
    if isinstance(value, date):
        return value.isoformat()
    if isinstance(value, Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    raise TypeError(f"{type(value).__name__} has no JSON form")


def to_json(document: Any) -> str:
    """Serialize ``document`` as single-line JSON with sorted keys."""
    return json.dumps(document, sort_keys=True, default=_json_default)


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a new JSON file atomically.

    The temporary file has a fixed name and is created exclusively, so only one of two concurrent
    writers succeeds, even on file systems where a rename overwrites the destination.
    """
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/_{name}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    try:
        stream = fs.create(hadoop_path, False)
    except Py4JJavaError as error:
        if not fs.exists(hadoop_path):
            raise
        raise FileExistsError(
            f"another writer holds {temp_path}; remove it if that died"
        ) from error
    try:
        with closing(stream):
            stream.write(f"{to_json(document)}\n".encode())
        publish(spark, temp_path, path)
    except BaseException:
        fs.delete(hadoop_path, False)
        raise


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


class VersionedJsonStore:
    """State stored as versioned JSON documents, where the highest version is current.

    Documents are immutable, so if two writers start from the same version, the second fails.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"

    def _is_free(self, version: int) -> bool:
        return not exists(self._spark, self._path(version))

    def last_number(self) -> int:
        """Return the latest version, or 0 if there is none, without listing the directory."""
        upper = 1
        while not self._is_free(upper):
            upper *= 2
        return (
            bisect.bisect_left(range(upper), True, lo=upper // 2 + 1, key=self._is_free)
            - 1
        )

    def read(self, version: int) -> dict[str, Any]:
        """Read the document at ``version``. Version 0 is the empty initial state."""
        return read_json(self._spark, self._path(version)) if version else {}

    def write(self, version: int, document: dict[str, Any]) -> None:
        write_json(self._spark, self._path(version), document)
