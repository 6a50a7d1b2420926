"""Utilities for any Hadoop-compatible file system available to the Spark session.

This module only deletes paths that the current process created through it, and their contents.
"""

from contextlib import closing
from datetime import datetime, timezone

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_created_paths: set[str] = set()


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_local(spark: SparkSession, path: str) -> bool:
    return _resolve(spark, path)[0].getUri().getScheme() == "file"


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in ``path``, or an empty list if it is not a directory."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.isDirectory(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_modification_time(spark: SparkSession, path: str) -> datetime:
    fs, hadoop_path = _resolve(spark, path)
    millis = fs.getFileStatus(hadoop_path).getModificationTime()
    return datetime.fromtimestamp(millis / 1_000, timezone.utc)


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files under ``path``, or zero if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    _track_created_path(path)


def create_file_if_absent(spark: SparkSession, path: str) -> bool:
    """Atomically create an empty file if absent, and return whether this call created it."""
    fs, hadoop_path = _resolve(spark, path)
    if is_local(spark, path):
        # Hadoop's check-then-create is not atomic on local disk, so two callers could both succeed.
        fs.mkdirs(hadoop_path.getParent())
        created = fs.pathToFile(hadoop_path).createNewFile()
    else:
        try:
            created = fs.createNewFile(hadoop_path)
        except Py4JJavaError:
            if not fs.exists(hadoop_path):
                raise
            created = False
    if created:
        _track_created_path(path)
    return created


def ensure_dir(spark: SparkSession, path: str) -> None:
    """Create a directory if absent. It is tracked as owned only if this call created it."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path) and fs.mkdirs(hadoop_path):
        _track_created_path(path)


def _is_own(path: str) -> bool:
    parts = path.split("/")
    for length in range(len(parts), 0, -1):
        if "/".join(parts[:length]) in _created_paths:
            return ".." not in parts[length:]
    return False


def _track_created_path(path: str) -> None:
    if not _is_own(path):
        _created_paths.add(path)


def remove_own(spark: SparkSession, path: str) -> bool:
    """Delete a path if this process created it or an ancestor. Return whether it was deleted."""
    if not _is_own(path):
        return False
    fs, hadoop_path = _resolve(spark, path)
    _created_paths.discard(path)
    return fs.delete(hadoop_path, True)


def delete_created_path_on_exit(spark: SparkSession, path: str) -> None:
    """Mark a path created by this process for deletion on JVM exit."""
    if _is_own(path):
        fs, hadoop_path = _resolve(spark, path)
        fs.deleteOnExit(hadoop_path)
