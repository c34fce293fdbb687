"""Filesystem operations that Spark has no API for, on any Hadoop-compatible storage."""

import re
from contextlib import closing

from pyspark.sql import SparkSession


def literal(location: str) -> str:
    """Escape glob metacharacters in a location, since Spark's readers treat every path as a glob."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", location)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, path = _get_filesystem_and_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def get_size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.getContentSummary(path).getLength()


def make_dirs(spark: SparkSession, location: str) -> str:
    """Create a folder and any missing parents, and return its fully qualified path."""
    fs, path = _get_filesystem_and_path(spark, location)
    fs.mkdirs(path)
    return fs.makeQualified(path).toString()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file without running a Spark job. The file must not already exist."""
    fs, path = _get_filesystem_and_path(spark, location)
    with closing(fs.create(path, False)) as stream:
        stream.write(text.encode())


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a folder, creating the destination's parent if needed."""
    fs, destination_path = _get_filesystem_and_path(spark, destination)
    fs.mkdirs(destination_path.getParent())
    if not fs.rename(_get_filesystem_and_path(spark, source)[1], destination_path):
        raise OSError(f"could not move {source} to {destination}")


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
