"""Workspace folder layout for job tables, training runs and published models."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession

from axlewatch.functions.times import RUN_NAME_FORMAT
from axlewatch.session import make_unique_path
from axlewatch.sources import storage
from axlewatch.sources.commits import CommitTable

MANIFEST_FILE = "manifest.json"


@dataclass(frozen=True)
class Run:
    """A run's output folder, with row-level data under ``tables`` and training outputs under ``artifacts``."""

    profile_name: str
    started_at: datetime
    folder: str

    @property
    def name(self) -> str:
        return self.started_at.strftime(RUN_NAME_FORMAT)

    def table(self, name: str) -> str:
        return f"{self.folder}/tables/{name}"

    def artifact(self, name: str) -> str:
        return f"{self.folder}/artifacts/{name}"


class Workspace:
    """Resolves paths under ``root``, which defaults to a unique folder in the cluster's shared storage."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else make_unique_path(spark, "output")

    def path(self, *parts: str) -> str:
        return "/".join((self.root, *parts))

    def table(
        self, name: str, key: Sequence[str] = (), partition_by: Sequence[str] = ()
    ) -> CommitTable:
        return CommitTable(self.spark, self.path(name), key, partition_by)

    def start_run(self, profile_name: str) -> Run:
        """Create a run folder timestamped with the current time, or one second after the latest run if needed."""
        started_at = datetime.now(UTC).replace(microsecond=0)
        for latest_run in self.runs(profile_name)[:1]:
            started_at = max(started_at, latest_run.started_at)
        while True:
            run = self._run("runs", profile_name, started_at)
            if storage.create_marker(self.spark, f"{run.folder}/_STARTED"):
                return run
            started_at += timedelta(seconds=1)

    def runs(self, profile_name: str) -> list[Run]:
        """List a profile's runs, newest first by the timestamp in the folder name."""
        return self._dated_folders("runs", profile_name)

    def releases(self, profile_name: str) -> list[Run]:
        return self._dated_folders("published", profile_name)

    def release_for(self, run: Run) -> Run:
        """Return the release location for a run. The release becomes active once its manifest is written."""
        return self._run("published", run.profile_name, run.started_at)

    def published(self, profile_name: str) -> Run | None:
        """Return the active release (the latest fully published one), or ``None`` if there is none."""
        releases = self.releases(profile_name)
        return next(
            (
                run
                for run in releases
                if storage.exists(self.spark, run.artifact(MANIFEST_FILE))
            ),
            None,
        )

    def newest_with(self, profile_name: str, artifact: str) -> Run | None:
        """Return the latest run containing ``artifact``, else the active release if it has it, else ``None``."""
        candidates = filter(
            None, [*self.runs(profile_name), self.published(profile_name)]
        )
        return next(
            (
                run
                for run in candidates
                if storage.exists(self.spark, run.artifact(artifact))
            ),
            None,
        )

    def _run(self, subdir: str, profile_name: str, started_at: datetime) -> Run:
        return Run(
            profile_name,
            started_at,
            self.path(subdir, profile_name, started_at.strftime(RUN_NAME_FORMAT)),
        )

    def _dated_folders(self, subdir: str, profile_name: str) -> list[Run]:
        timestamps = set()
        for name in storage.list_names(self.spark, self.path(subdir, profile_name)):
            with suppress(ValueError):
                timestamps.add(
                    datetime.strptime(name, RUN_NAME_FORMAT).replace(tzinfo=UTC)
                )
        return [
            self._run(subdir, profile_name, started_at)
            for started_at in sorted(timestamps, reverse=True)
        ]
