"""Path utilities for any Hadoop-compatible file system."""

import posixpath
import uuid

from pyspark.sql import SparkSession

from fleetodds.operators.staging import get_shared_scratch_dir


def child(folder: str, *names: str) -> str:
    """Join path segments onto a folder path or URI."""
    return posixpath.join(folder, *names)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a unique path in the shared scratch directory."""
    return output_dir or child(
        get_shared_scratch_dir(spark), f"fleetodds-{uuid.uuid4().hex}"
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the existing paths that match a glob pattern."""
    file_system, path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def list_entry_names(spark: SparkSession, location: str) -> list[str]:
    """List a folder's entry names or a file's own name; return an empty list for a missing path."""
    file_system, path = resolve_hadoop_path(spark, location)
    entries = file_system.listStatus(path) if file_system.exists(path) else []
    return [status.getPath().getName() for status in entries]


def list_file_names(spark: SparkSession, folder: str) -> list[str]:
    """List the file names in a folder, non-recursively."""
    file_system, path = resolve_hadoop_path(spark, folder)
    entries = file_system.listStatus(path) if file_system.exists(path) else []
    return [status.getPath().getName() for status in entries if status.isFile()]


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a completed Spark write."""
    file_system, marker_path = resolve_hadoop_path(spark, child(folder, "_SUCCESS"))
    return file_system.exists(marker_path)


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, path = resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path``; PySpark has no file system API of its own."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
