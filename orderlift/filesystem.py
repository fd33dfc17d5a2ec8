"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join(base_path: str, *parts: str) -> str:
    """Join path components onto a base path, which may be a URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path).close()


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def create_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    path = join(parent, uuid.uuid4().hex)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
