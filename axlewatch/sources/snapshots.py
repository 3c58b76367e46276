"""Stored training distributions, which drift checks compare live traffic with."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from axlewatch.operators.distribution import (
    Distribution,
    FeatureStats,
    describe_features,
    training_counts,
)
from axlewatch.profiles import PROFILES, Profile
from axlewatch.session import run_concurrently
from axlewatch.sources import storage
from axlewatch.sources.tables import read_records
from axlewatch.sources.workspace import Run, Workspace

# The metadata file is written after the counts, so its presence marks the snapshot as complete.
METADATA_FILE = "distribution.json"
COUNTS_TABLE = "distribution_counts"
_COUNTS_SCHEMA = "profile_name string, feature string, bin_no int, category string, train_count bigint"


def write_snapshot(records: DataFrame, profile: Profile, run: Run) -> None:
    """Write the distribution of ``records`` to the run's artifacts. Nothing is written for empty input."""
    features = describe_features(records, profile)
    if not features:
        return
    training_counts(records, profile, features).write.parquet(
        run.artifact(COUNTS_TABLE)
    )
    metadata = {
        "generated_at": run.started_at.isoformat(),
        "features": [feature._asdict() for feature in features],
    }
    storage.write_json(records.sparkSession, run.artifact(METADATA_FILE), metadata)


def snapshot_distributions(
    workspace: Workspace, data_dir: str, profiles: Sequence[Profile] = PROFILES
) -> None:
    """Snapshot the distribution of each profile's raw record table in a separate run."""
    spark = workspace.spark
    tasks = [
        partial(
            write_snapshot,
            read_records(spark, data_dir, profile),
            profile,
            workspace.start_run(profile.name),
        )
        for profile in profiles
    ]
    run_concurrently(spark, tasks)


def copy_snapshot(workspace: Workspace, source: Run, target: Run) -> None:
    spark = workspace.spark
    spark.read.schema(_COUNTS_SCHEMA).parquet(
        source.artifact(COUNTS_TABLE)
    ).write.parquet(target.artifact(COUNTS_TABLE))
    storage.write_text(
        spark,
        target.artifact(METADATA_FILE),
        storage.read_text(spark, source.artifact(METADATA_FILE)),
    )


def load_snapshots(
    workspace: Workspace, profile_names: Sequence[str]
) -> tuple[Distribution, list[str]]:
    """Load each profile's snapshot from the latest run that has one, falling back to the published release.
    Return the combined distribution and the names of the profiles with no snapshot."""
    spark = workspace.spark
    runs_by_profile = {
        name: workspace.newest_with(name, METADATA_FILE) for name in profile_names
    }
    snapshot_runs = [run for run in runs_by_profile.values() if run]
    features = [
        FeatureStats(**feature)
        for run in snapshot_runs
        for feature in storage.read_json(spark, run.artifact(METADATA_FILE))["features"]
    ]
    counts_df = spark.read.schema(_COUNTS_SCHEMA).parquet(
        *[run.artifact(COUNTS_TABLE) for run in snapshot_runs]
    )
    return Distribution(features, counts_df), [
        name for name, run in runs_by_profile.items() if run is None
    ]


def ensure_snapshots(
    workspace: Workspace, data_dir: str, profiles: Sequence[Profile] = PROFILES
) -> Distribution:
    """Create any missing snapshots from the record tables, then return the stored distributions."""
    snapshot_distributions(
        workspace,
        data_dir,
        [p for p in profiles if not workspace.newest_with(p.name, METADATA_FILE)],
    )
    return load_snapshots(workspace, [profile.name for profile in profiles])[0]
