"""Hadoop FileSystem helpers that work on any file system Spark is configured for."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def join(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI that resolves the same way on every node."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.isDirectory(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def input_files(rows: DataFrame) -> list[str]:
    """Return the sorted URIs of `rows.inputFiles()`, avoiding a JVM round trip per file."""
    string_utils = rows.sparkSession._jvm.org.apache.hadoop.util.StringUtils
    return sorted(
        filter(None, string_utils.join("\n", rows._jdf.inputFiles()).split("\n"))
    )


def sizes_and_times(spark: SparkSession, folder: str) -> dict[str, tuple[int, int]]:
    """Map the name of each direct child of `folder` to its size in bytes and modification time."""
    fs, hadoop_path = _resolve(spark, folder)
    return {
        status.getPath().getName(): (status.getLen(), status.getModificationTime())
        for status in fs.listStatus(hadoop_path)
    }


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under `folder` that match the glob `pattern`."""
    return sorted(
        status.getPath().toString() for status in _glob_status(spark, folder, pattern)
    )


def holds(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Check whether any path under `folder` matches, without fetching the paths from the JVM."""
    return len(_glob_status(spark, folder, pattern)) > 0


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


class TemporaryFolder:
    """A newly created directory that is deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = join(parent, f"pageworth-{uuid.uuid4().hex}")
        self._system, self._target = _resolve(spark, self.path)
        if self._system.exists(self._target):
            raise FileExistsError(self.path)
        self._system.mkdirs(self._target)
        self._system.deleteOnExit(self._target)

    def remove(self) -> None:
        self._system.delete(self._target, True)
        self._system.cancelDeleteOnExit(self._target)


def _glob_status(spark: SparkSession, folder: str, pattern: str):
    fs, hadoop_path = _resolve(spark, join(escape_glob(folder), pattern))
    return fs.globStatus(hadoop_path) or ()


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
