"""File system operations that the DataFrame API lacks, using the session's Hadoop configuration."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import datetime
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

_run: ContextVar[str] = ContextVar("run", default=uuid.uuid4().hex)


def run_id() -> str:
    """Return the ID that tags directories created by this run. Nothing outside those directories is ever deleted."""
    return _run.get()


@contextmanager
def independent_run() -> Iterator[None]:
    """Use a new run ID within the block so that, like a separate application, it owns no previously created paths."""
    token = _run.set(uuid.uuid4().hex)
    try:
        yield
    finally:
        _run.reset(token)


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def _glob(spark: SparkSession, pattern: str):
    file_system, hadoop_path = _resolve_path(spark, pattern)
    return file_system.globStatus(hadoop_path) or []


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a Hadoop glob, or an empty list if it does not exist."""
    return sorted(
        status.getPath().toString() for status in _glob(spark, f"{folder}/{pattern}")
    )


def find_last(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the last matching path in sort order, or None if there are no matches."""
    matches = _glob(spark, f"{folder}/{pattern}")
    return matches[len(matches) - 1].getPath().toString() if matches else None


def find_older(
    spark: SparkSession, folder: str, pattern: str, moment: datetime
) -> list[str]:
    """Return the sorted matching paths last modified before ``moment``."""
    cutoff_ms = 1000 * moment.timestamp()
    matches = _glob(spark, f"{folder}/{pattern}")
    return sorted(
        status.getPath().toString()
        for status in matches
        if status.getModificationTime() < cutoff_ms
    )


def scheme(spark: SparkSession, path: str) -> str:
    """Return the URI scheme of the path's file system, such as ``hdfs``."""
    return (
        urlsplit(path).scheme
        or urlsplit(spark._jsc.hadoopConfiguration().get("fs.defaultFS")).scheme
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the file or directory exists."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning ``''`` if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def is_own(path: str) -> bool:
    """Return whether this run created the file or directory."""
    return run_id() in path


def _resolve_owned_path(spark: SparkSession, path: str):
    if not is_own(path):
        raise ValueError(f"refusing to touch {path}: this run did not make it")
    return _resolve_path(spark, path)


def rename_own(spark: SparkSession, path: str, target: str) -> None:
    """Try to rename a directory owned by this run. If ``target`` exists, Hadoop refuses or nests the source in it."""
    file_system, hadoop_path = _resolve_owned_path(spark, path)
    file_system.rename(hadoop_path, _resolve_path(spark, target)[1])


def remove_owned_path(spark: SparkSession, path: str, at_exit: bool = False) -> None:
    """Delete a file or directory owned by this run, either immediately or on application exit."""
    file_system, hadoop_path = _resolve_owned_path(spark, path)
    if at_exit:
        file_system.deleteOnExit(hadoop_path)
    elif not file_system.delete(hadoop_path, True) and file_system.exists(hadoop_path):
        raise OSError(f"could not remove {path}")
