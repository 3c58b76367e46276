"""Read a directory tree as a table with one row per file, and parse metadata from the file paths.

The tree contains deliveries (``data/BATCH/COLLECTION.csv`` or ``.jsonl``), previous training runs
(``runs/PROFILE/NAME/...``) and run logs (``logs/...``).
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    make_valid_utf8,
    regexp_extract,
    split,
    substr,
    timestamp_millis,
)

from axlewatch.functions.times import parse_run_timestamp
from axlewatch.session import make_unique_path
from axlewatch.sources import storage

# Matches paths that Spark's file listing skips as hidden.
_HIDDEN = re.compile(
    r"(\A|/)(?!_metadata|_common_metadata)(_[^/=]*|\.[^/]*|[^/]*\._COPYING_)(/|\Z)"
)


def read_binary_files(
    spark: SparkSession, root: str, directories: Sequence[str] = ()
) -> DataFrame:
    """Read ``file_path`` (relative to ``root``), ``modified_at`` and ``content`` for the files in ``directories``
    (all of ``root`` by default). Spark skips empty files and names that start with ``_`` or ``.``.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(directories) or [root])
    )
    return files.select(
        substr("path", lit(len(storage.qualify_path(spark, root)) + 2)).alias(
            "file_path"
        ),
        col("modificationTime").alias("modified_at"),
        "content",
    )


def read_text_files(spark: SparkSession, root: str) -> DataFrame:
    """Read all files under ``root``, on any file system, as UTF-8 text with the ``stored_files`` schema."""
    files = read_binary_files(spark, root).unionByName(_read_skipped_files(spark, root))
    text = make_valid_utf8(col("content").cast("string"))
    return files.select("file_path", "modified_at", text.alias("file_text"))


def _read_skipped_files(spark: SparkSession, root: str) -> DataFrame:
    """Read the empty and hidden files that ``read_binary_files`` skips. Spark readers cannot open hidden files,
    so non-empty ones are staged in the shared directory under non-hidden names."""
    listing = []
    staging_dir = make_unique_path(spark, "hidden")
    for path, size, mtime_ms in storage.walk(spark, root):
        if not size or _HIDDEN.search(path):
            if size:
                storage.copy(spark, f"{root}/{path}", f"{staging_dir}/{len(listing)}")
            listing.append((str(len(listing)), path, mtime_ms))
    files = spark.createDataFrame(
        listing, "copy string, file_path string, millis bigint"
    )
    content = lit(b"")
    if storage.exists(spark, staging_dir):
        files = files.join(
            read_binary_files(spark, staging_dir).selectExpr(
                "file_path AS copy", "content"
            ),
            "copy",
            "left",
        )
        content = coalesce("content", content)
    return files.select(
        "file_path",
        timestamp_millis("millis").alias("modified_at"),
        content.alias("content"),
    )


def filter_delivered_files(
    files: DataFrame, formats: Sequence[str], collections: Sequence[str] = ()
) -> DataFrame:
    """Filter to deliveries in the given formats, and parse ``batch``, ``collection`` and ``format`` from the path.

    If ``collections`` is empty, all collections are included.
    """
    path = col("file_path")
    pattern = rf"\Adata/([^/]+)/([^/]+)\.({'|'.join(formats)})\z"
    path_cols = {
        name: regexp_extract(path, pattern, group)
        for group, name in enumerate(("batch", "collection", "format"), 1)
    }
    deliveries = files.filter(
        path.startswith("data/") & path.rlike(pattern)
    ).withColumns(path_cols)
    return (
        deliveries.filter(col("collection").isin(*collections))
        if collections
        else deliveries
    )


def run_files(files: DataFrame) -> DataFrame:
    """Filter to training run files and add ``profile_name``, ``run_name``, ``artifact`` (the rest of the
    path) and ``started_at``, which is null if the run name cannot be parsed as a timestamp.
    """
    path = col("file_path")
    parts = split(path, "/", 4)
    return (
        files.filter(path.startswith("runs/") & path.rlike(r"(?s)\Aruns/[^/]+/[^/]+/."))
        .withColumns(
            {
                "profile_name": get(parts, 1),
                "run_name": get(parts, 2),
                "artifact": get(parts, 3),
            }
        )
        .withColumn("started_at", parse_run_timestamp(col("run_name")))
    )


def filter_log_files(files: DataFrame) -> DataFrame:
    return files.filter(col("file_path").startswith("logs/"))
