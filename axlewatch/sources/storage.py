"""Helpers for folder listings and small text files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as reported by Spark's file sources."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def file_size(spark: SparkSession, path: str) -> int | None:
    """Return the file size in bytes, or ``None`` for a folder or a missing path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen() if fs.isFile(hadoop_path) else None


def folder_size(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def walk(spark: SparkSession, folder: str) -> Iterator[tuple[str, int, int]]:
    """Recursively yield (relative path, size in bytes, mtime in epoch ms) for each file, including hidden files."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    stack = [("", hadoop_path)]
    while stack:
        prefix, hadoop_path = stack.pop()
        for status in fs.listStatus(hadoop_path):
            path = status.getPath()
            if status.isDirectory():
                stack.append((f"{prefix}{path.getName()}/", path))
            else:
                yield prefix + path.getName(), status.getLen(), status.getModificationTime()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if the folder does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch all paths from the JVM as one string, since a Py4J call per entry is slow for large listings.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    return sorted(f",{listing[1:-1]}".split(f",{qualify_path(spark, folder)}/")[1:])


def create_marker(spark: SparkSession, path: str) -> bool:
    """Create an empty marker file. Return ``False`` if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new file via a temporary file and a rename, so readers never see a partial write."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not finish writing {path}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    write_text(spark, path, json.dumps(value, default=str))


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_text(spark, path))


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file or a saved model byte for byte to a new path. Tables are copied with Spark instead."""
    if exists(spark, target):
        raise FileExistsError(target)
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    file_util.copy(
        *_get_fs_and_path(spark, source),
        *_get_fs_and_path(spark, target),
        False,
        False,
        spark._jsc.hadoopConfiguration(),
    )
