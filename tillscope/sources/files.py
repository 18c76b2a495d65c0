"""Helpers for folders and small table metadata files on any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_SCHEMA_FILE = "_schema"


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified with the scheme of the file system Spark resolves it to."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def total_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files and folders matching ``path``, which may be a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return sum(
        fs.getContentSummary(status.getPath()).getLength()
        for status in fs.globStatus(hadoop_path)
    )


class TemporaryFolder:
    """A new, uniquely named folder under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.path = f"{parent}/{label}-{uuid.uuid4().hex}"
        self._file_system, self._location = _get_filesystem_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting any existing one."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_metadata(spark: SparkSession, path: str, metadata: Any) -> None:
    """Write ``metadata`` to a small JSON file, overwriting any existing one."""
    write_bytes(spark, path, json.dumps(metadata).encode())


def read_metadata(spark: SparkSession, path: str) -> Any:
    """Return the value written by ``write_metadata``, or None if the file is missing or partially written."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except ValueError:
        return None
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() in (
            "ChecksumException",
            "EOFException",
        ):
            return None
        raise
    finally:
        stream.close()


class VersionedMetadata:
    """A small JSON value with crash-safe updates.

    Numbered versions alternate between two files, so the latest complete version is never overwritten.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._paths = [f"{folder}/even.json", f"{folder}/odd.json"]

    def _newest(self) -> list:
        return max(
            filter(None, (read_metadata(self._spark, path) for path in self._paths)),
            default=[0, None],
        )

    def read(self) -> Any:
        """Return the latest fully written value, or None if there is none."""
        return self._newest()[1]

    def write(self, value: Any) -> None:
        """Write ``value`` as the next version."""
        version = self._newest()[0] + 1
        write_metadata(self._spark, self._paths[version % 2], [version, value])


def write_schema(df: DataFrame, folder: str) -> None:
    """Write the schema of ``df`` to a sidecar file in its output folder. Spark's readers ignore this file."""
    write_metadata(df.sparkSession, f"{folder}/{_SCHEMA_FILE}", df.schema.jsonValue())


def read_schema(spark: SparkSession, folder: str) -> StructType | None:
    """Return the schema from the sidecar file in ``folder``, if any."""
    schema_json = read_metadata(spark, f"{folder}/{_SCHEMA_FILE}")
    return StructType.fromJson(schema_json) if schema_json else None
