"""File utilities for any Hadoop-compatible file system."""

import time
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def join(base: str, *segments: str) -> str:
    """Append segments to a path or URI."""
    return "/".join((str(base).rstrip("/"), *segments))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_flat_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a single file or a directory with top-level Parquet files."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, pattern = _get_fs_and_path(spark, join(path, "*.parquet"))
    return fs.isFile(hadoop_path) or bool(fs.globStatus(pattern))


def list_names(spark: SparkSession, directory: str, prefix: str = "") -> list[str]:
    """Return sorted entry names starting with ``prefix``, or ``[]`` if the directory is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if name.startswith(prefix))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, which resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory with a single rename. If the target exists, the source is moved into it."""
    (fs, source_path), (_, target_path) = _get_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, target)
    if not (fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)):
        raise OSError(f"could not move {source} to {target}")


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


@contextmanager
def transient_folder(
    spark: SparkSession, parent: str, prefix: str = ""
) -> Iterator[str]:
    """Yield a unique temporary directory path under ``parent`` and delete it on success.

    If the block raises, the directory is kept so that a later run can recover from its contents.
    """
    path = join(parent, prefix + uuid4().hex)
    yield path
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


@contextmanager
def claimed_folder(spark: SparkSession, path: str) -> Iterator[bool]:
    """Try to acquire an exclusive lock by creating a directory, and yield whether it succeeded.

    If the lock was acquired, the directory is deleted on exit, even if the block raises.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    token, acquired = uuid4().hex, False
    if not fs.exists(hadoop_path):
        write_text_file(spark, join(f"{path}.{token}", token), "")
        move(spark, f"{path}.{token}", path)
        acquired = exists(spark, join(path, token))
    try:
        yield acquired
    finally:
        if acquired:
            fs.delete(hadoop_path, True)


def touch(spark: SparkSession, path: str) -> None:
    """Set the modification time of a file or directory to the current time."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.setTimes(hadoop_path, time.time_ns() // 10**6, -1)


def get_modification_time_ms(spark: SparkSession, path: str) -> int | None:
    """Return the modification time of a file or directory, or None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    try:
        return fs.getFileStatus(hadoop_path).getModificationTime()
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() != "FileNotFoundException":
            raise
        return None


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
