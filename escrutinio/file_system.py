"""Hadoop file system helpers for readers and writers. The file system is resolved from each path."""

import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession


class ContentSummary(NamedTuple):
    """Total size and file count of a path, including subdirectories."""

    n_bytes: int
    n_files: int


def _hadoop_path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _file_system(spark: SparkSession, path: str):
    return _hadoop_path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    return _file_system(spark, path).exists(_hadoop_path(spark, path))


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so that it resolves the same way on every node."""
    return (
        _file_system(spark, path)
        .makeQualified(_hadoop_path(spark, path))
        .toUri()
        .toASCIIString()
    )


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    if not exists(spark, directory):
        return []
    entries = _file_system(spark, directory).listStatus(_hadoop_path(spark, directory))
    return sorted(entry.getPath().getName() for entry in entries)


def get_content_summary(spark: SparkSession, path: str) -> ContentSummary:
    """Return the total size and file count of a file or directory."""
    summary = _file_system(spark, path).getContentSummary(_hadoop_path(spark, path))
    return ContentSummary(summary.getLength(), summary.getFileCount())


def create_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory under `parent` that is deleted when the application exits."""
    temp_dir = f"{parent}/scratch-{uuid.uuid4().hex}"
    fs = _file_system(spark, temp_dir)
    path = _hadoop_path(spark, temp_dir)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return temp_dir


def commit_file(spark: SparkSession, source: str, target: str) -> None:
    """Rename a newly written file to its final path, overwriting any existing file."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(
        _file_system(spark, target).getUri(), spark._jsc.hadoopConfiguration()
    )
    file_context.rename(
        _hadoop_path(spark, source), _hadoop_path(spark, target), options
    )
