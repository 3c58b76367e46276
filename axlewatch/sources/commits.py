"""Parquet tables with atomic commits for safe repeated writes.

Overwriting a directory in place exposes partial data if the job fails, and a replayed micro-batch
would append duplicate rows. Instead, each write goes to a new ``commit=...`` directory that becomes
visible only once its marker file exists. Nothing is ever deleted: ``superseded`` lists the directories
that storage lifecycle rules can remove. Appends can run concurrently; all other
writes require exclusive access to the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from axlewatch.session import create_literal_df
from axlewatch.sources import storage

# Number of live commits at which an upsert triggers compaction, limiting the directories merged on read.
MAX_LAYERS = 16


class _Commit(NamedTuple):
    number: str
    mode: str
    attempt: str
    token: str

    def __str__(self) -> str:
        return "-".join(self)


@dataclass(frozen=True)
class CommitTable:
    """A table stored at ``path`` and partitioned by ``partition_by``.

    ``key`` identifies the rows an upsert replaces, such as a report date or a delivered file. ``token`` is an
    idempotency token: an append that reuses one is skipped, so micro-batches can be replayed safely.
    Writes return the committed rows, read back from storage.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()

    def append(self, rows: DataFrame, token: str = "") -> DataFrame:
        return self._written(self._commit(rows, "append", token))

    def add(self, rows: DataFrame, token: str = "") -> None:
        """Append without reading back, avoiding the file listing for a commit with many partitions."""
        self._commit(rows, "append", token)

    def replace(self, rows: DataFrame) -> DataFrame:
        return self._written(self._commit(rows, "replace"))

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Insert ``rows``, replacing all existing rows with a matching key."""
        if not self.key:
            raise ValueError(f"{self.path} has no key to upsert by")
        if len(live_commits := self._live_commits()) >= MAX_LAYERS:
            base_size, *delta_sizes = (
                storage.folder_size(self.spark, self._folder(commit))
                for commit in live_commits
            )
            # Rewrite the base commit only once the deltas' combined size reaches the base size.
            if sum(delta_sizes) < base_size:
                self._commit(self._merged(live_commits[1:]), "fold")
            else:
                self.compact()
        return self._written(self._commit(rows, "upsert"))

    def compact(self) -> None:
        """Rewrite the table as a single commit."""
        layout = self._layout(self._commits()[-1])
        rows = self.read().hint("rebalance", *layout["partition_by"])
        CommitTable(
            self.spark, self.path, layout["key"], layout["partition_by"]
        ).replace(rows)

    def exists(self) -> bool:
        return bool(self._commits())

    def holds(self, token: str) -> bool:
        return any(commit.token == token for commit in self._commits())

    def read(self, key_filter: Column | None = None) -> DataFrame:
        """Read the current snapshot. A filter on the key columns is applied before upserts are merged."""
        commits = self._live_commits()
        if not commits:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return self._merged(commits, key_filter)

    def read_as(self, schema: str) -> DataFrame:
        """Read the current snapshot, adding missing ``schema`` columns as nulls. Empty if there are no commits."""
        empty_df = create_literal_df(self.spark, [], schema).limit(0)
        return (
            self.read().unionByName(empty_df, allowMissingColumns=True)
            if self.exists()
            else empty_df
        )

    def superseded(self) -> list[str]:
        """Return the directories of completed commits that are no longer part of the current snapshot."""
        completed_commits = self._commits()
        live_commits = set(self._live_commits())
        return [
            self._folder(commit)
            for commit in completed_commits
            if commit not in live_commits
        ]

    def _merged(
        self, commits: Sequence[_Commit], key_filter: Column | None = None
    ) -> DataFrame:
        """Merge ``commits``, dropping rows replaced by a later upsert. The latest upsert per key is computed from
        the keys alone, so data rows are not shuffled as long as the keys are small enough to broadcast.
        """

        def scan(subset: Sequence[_Commit]) -> DataFrame:
            return (
                self._scan(subset)
                if key_filter is None
                else self._scan(subset).filter(key_filter)
            )

        rows = scan(commits)
        if upserts := [commit for commit in commits[1:] if commit.mode != "append"]:
            key = struct(*self._layout(commits[-1])["key"])
            latest_per_key = (
                scan(upserts)
                .groupBy(key.alias("_key"))
                .agg(F.max("commit").alias("_latest"))
            )
            rows = rows.join(
                latest_per_key,
                (key == col("_key")) & (col("commit") < col("_latest")),
                "anti",
            )
        return rows.drop("commit")

    def _commit(self, rows: DataFrame, mode: str, token: str = "") -> _Commit:
        history = self._commits()
        commit = next(
            (commit for commit in history if token and commit.token == token), None
        )
        if commit is None:
            number = int(history[-1].number) + 1 if history else 0
            commit = _Commit(f"{number:010d}", mode, uuid.uuid4().hex[:12], token)
            rows.write.partitionBy(*self.partition_by).parquet(self._folder(commit))
            layout = {
                "key": self.key,
                "partition_by": self.partition_by,
                "schema": rows.schema.jsonValue(),
            }
            storage.write_json(
                self.spark, f"{self._folder(commit)}/_layout.json", layout
            )
            storage.create_marker(self.spark, f"{self.path}/_commits/{commit}")
        return commit

    def _written(self, commit: _Commit) -> DataFrame:
        return self._scan([commit]).drop("commit")

    def _layout(self, commit: _Commit) -> dict:
        """Read the key, partitioning and schema, which are stored with each commit so readers need only the path."""
        return storage.read_json(self.spark, f"{self._folder(commit)}/_layout.json")

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        schema = StructType.fromJson(self._layout(commits[-1])["schema"]).add(
            "commit", "string"
        )
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, commits)).to(schema.toNullable())

    def _commits(self) -> list[_Commit]:
        return [
            _Commit(*name.split("-", 3))
            for name in storage.list_names(self.spark, f"{self.path}/_commits")
        ]

    def _live_commits(self) -> list[_Commit]:
        commits = self._commits()
        base_index = max(
            (index for index, commit in enumerate(commits) if commit.mode == "replace"),
            default=0,
        )
        # A "fold" commit is a minor compaction: it supersedes all commits between the base and itself.
        fold_indices = [
            index
            for index, commit in enumerate(commits)
            if commit.mode == "fold" and index > base_index
        ]
        return (
            commits[base_index : base_index + 1]
            + commits[max(fold_indices, default=base_index + 1) :]
        )

    def _folder(self, commit: _Commit) -> str:
        return f"{self.path}/commit={commit}"
