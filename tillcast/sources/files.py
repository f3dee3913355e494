"""Helpers for directories and small text files on any Hadoop-compatible file system. None of them delete data."""

from __future__ import annotations

import hashlib
from contextlib import closing

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """The sorted names of a folder's entries; none if there is no such folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def file_metadata_hash(spark: SparkSession, path: str) -> str:
    """Hash the path, size and modification time of every file under `path`, recursively."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    file_metadata, pending_paths = [], [hadoop_path]
    while pending_paths:
        for status in fs.listStatus(pending_paths.pop()):
            if status.isDirectory():
                pending_paths.append(status.getPath())
            else:
                file_metadata.append(
                    (
                        status.getPath().toString(),
                        status.getLen(),
                        status.getModificationTime(),
                    )
                )
    return hashlib.sha256(repr(sorted(file_metadata)).encode()).hexdigest()


def uri_path(spark: SparkSession, path: str) -> str:
    """Return the absolute, percent-encoded path as it appears in file URIs."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getRawPath()


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
