"""Helpers for Spark session setup, shared scratch storage and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import inline

from axlewatch.functions.core import json_literal

Result = TypeVar("Result")

SMALL_BYTES = 16 * 2**20


def build_session(app_name: str = "axlewatch") -> SparkSession:
    """Build a session for the CLI. Master, memory and partition counts come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach and that outlives each of them: ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="axlewatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_unique_path(spark: SparkSession, subdir: str) -> str:
    return f"{get_shared_dir(spark)}/axlewatch/{subdir}/{uuid.uuid4().hex}"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the root directory for intermediate tables, which are grouped by day so they can be expired."""
    return f"{get_shared_dir(spark)}/axlewatch/scratch"


def make_scratch_path(spark: SparkSession) -> str:
    return f"{get_scratch_dir(spark)}/day={datetime.now(UTC).date()}/{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, path: str | None = None, **write_options: Any
) -> DataFrame:
    """Write ``rows`` to a new Parquet directory (in shared scratch storage by default) and read them back.

    Later scans benefit from column pruning, and executor loss does not trigger recomputation.
    """
    path = path or make_scratch_path(rows.sparkSession)
    rows.write.options(**write_options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint_to_shared_dir(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, preserving partitioning and order for iterative training."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Persist ``rows`` for repeated reads within the block, and unpersist on exit."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


def _is_small(rows: DataFrame) -> bool:
    """Return whether Catalyst's size estimate, which tends to be high, is below ``SMALL_BYTES``."""
    return (
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < SMALL_BYTES
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores so expensive per-row work does not run in a single task.
    Large inputs already have enough partitions and are not shuffled."""
    return (
        rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
        if _is_small(rows)
        else rows
    )


def repartition_for_write(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition by the output partition columns to reduce the number of files written.

    The rebalance hint splits skewed partitions, but would coalesce a small batch into a single task
    that spends its time opening files sequentially. Small batches are repartitioned across all cores instead.
    """
    if _is_small(rows):
        return rows.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, *partition_cols
        )
    return rows.hint("rebalance", *partition_cols)


def coalesce_for_sketch(rows: DataFrame) -> DataFrame:
    """Coalesce to about two partitions per core. Each task produces one partial sketch, so this makes
    the merge cost scale with cluster size rather than table size."""
    spark = rows.sparkSession
    return rows.coalesce(
        max(2 * spark.sparkContext.defaultParallelism, shuffle_partitions(spark))
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals. Unlike ``createDataFrame`` on a list, it needs no Python worker."""
    return spark.range(1, numPartitions=1).select(
        inline(json_literal(list(rows), f"array<struct<{schema}>>"))
    )


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect model metadata, such as a class list, raising ``ValueError`` if it exceeds ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"more than {limit:,} {description}")
    return collected


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]], max_workers: int = 8
) -> list[Result]:
    """Submit independent Spark jobs from up to ``max_workers`` threads and return the results in order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
