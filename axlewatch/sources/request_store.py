"""Table layout for validated requests, partitioned by area (accepted or quarantine) and then by profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from axlewatch.sources.commits import CommitTable
from axlewatch.sources.prediction_log import profile_folder
from axlewatch.sources.quarantine import AREA_COLUMN, with_area
from axlewatch.sources.workspace import Workspace


def get_request_table(workspace: Workspace, name: str) -> CommitTable:
    return workspace.table(name, partition_by=[AREA_COLUMN, "profile_folder"])


def with_partition_columns(validated_df: DataFrame) -> DataFrame:
    return with_area(validated_df).withColumn(
        "profile_folder", profile_folder(col("profile_name"))
    )
