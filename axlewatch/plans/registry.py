"""Reporting and retention jobs for the model registry and the artifacts of previous runs.

Inputs are never modified. Retained records are written to a separate table, and the rest are listed for deletion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import octet_length, sha2

from axlewatch.operators import registry
from axlewatch.operators.lookup import lookup_join
from axlewatch.operators.ordering import latest_first_sort_keys, with_row_number
from axlewatch.profiles import PROFILE_NAMES
from axlewatch.session import run_concurrently, materialize
from axlewatch.sources.file_tree import filter_log_files, run_files
from axlewatch.sources.registry_store import Registry
from axlewatch.sources.tables import read_table
from axlewatch.sources.workspace import Workspace


def _read_registry_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "registry_docs")


def _read_stored_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_files")


def _size_bytes() -> Column:
    return octet_length("file_text").cast("long").alias("size_bytes")


def model_info_report(
    spark: SparkSession, data_dir: str, profile_name: str | None = None
) -> DataFrame:
    """Return the current manifest and metrics for one or all profiles from the highest-priority store that has them."""
    return registry.model_info(
        _read_registry_docs(spark, data_dir), PROFILE_NAMES, only=profile_name
    )


def retain_registry_docs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the five latest database documents per profile and kind, plus a deletion list of the rest."""
    workspace = Workspace(spark, out_dir)
    docs_df = registry.filter_database_documents(_read_registry_docs(spark, data_dir))
    workspace.table("retained_documents").replace(
        registry.get_latest_documents(docs_df)
    )
    # The retained=false partition is the deletion list.
    return workspace.table("document_retention", partition_by=["retained"]).replace(
        registry.retention_list(docs_df)
    )


def promotion_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each profile's training runs and flag models that outperform the best previously accepted model."""
    return registry.promotions(
        registry.filter_database_documents(
            _read_registry_docs(spark, data_dir), registry.BASELINES
        )
    )


def metric_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each metric between a profile's consecutive manifests."""
    return registry.metric_changes(
        registry.filter_database_documents(
            _read_registry_docs(spark, data_dir), registry.MANIFEST
        )
    )


def content_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and SHA-256 checksum of every stored file, used to identify models and data deliveries."""
    return _read_stored_files(spark, data_dir).select(
        "file_path", _size_bytes(), sha2("file_text", 256).alias("sha256")
    )
