"""Run streaming queries with checkpoints stored in the workspace."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from axlewatch.sources.workspace import Workspace

# Late rows are never dropped, so state never expires. RocksDB keeps it on disk rather than on the heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size options for a streaming query.

    Without an ``interval``, the query processes all available data and terminates. With one, such as
    ``1 minute``, it polls for new files at that interval until stopped.
    """

    files_per_batch: int = 1_000
    interval: str | None = None


@contextmanager
def _use_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_stream(
    workspace: Workspace,
    name: str,
    writer: DataStreamWriter,
    options: Pace,
    settings: Mapping[str, str] | None = None,
) -> None:
    """Start a query and await termination, using ``settings`` as defaults for unset session config keys."""
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    with _use_conf_defaults(workspace.spark, settings or {}):
        query = (
            writer.option("checkpointLocation", workspace.path("checkpoints", name))
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
