"""The log of served predictions, partitioned by profile and date so lookback queries scan few files."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, lit, struct, when

from axlewatch.functions.times import utc_date
from axlewatch.profiles import INPUT_FIELDS, PROFILE_NAMES
from axlewatch.session import repartition_for_write
from axlewatch.sources.tables import SCHEMAS
from axlewatch.sources.workspace import Workspace

logger = logging.getLogger(__name__)

LOG_COLUMNS = (
    "log_id",
    "ts",
    "profile_name",
    "vin",
    "inputs",
    "score",
    "label",
    "status",
)
# Log entry origins. Each origin has its own ID namespace.
REQUEST = "request"
FORM = "form"
IMPORT = "import"


def profile_folder(profile_name: Column) -> Column:
    """Return the profile's partition value. Callers can send arbitrary names, so unknown ones map to ``other``."""
    return when(profile_name.isin(*PROFILE_NAMES), profile_name).otherwise("other")


def build_inputs_struct(df: DataFrame) -> Column:
    """Build the log's ``inputs`` struct from the request columns of ``df``, filling missing fields with null."""
    columns = set(df.columns)
    return struct(
        *[
            col(name) if name in columns else lit(None).cast(dtype).alias(name)
            for name, dtype in INPUT_FIELDS.items()
        ]
    )


def look_back(
    log_df: DataFrame, profile_names: Sequence[str], since: datetime
) -> DataFrame:
    """Return the given profiles' entries at or after ``since``. Both filters are pushed down to the Parquet scan."""
    return log_df.filter(
        col("profile_name").isin(*profile_names) & (col("ts") >= lit(since))
    )


class PredictionLog:
    def __init__(self, workspace: Workspace):
        self.table = workspace.table(
            "prediction_log", partition_by=["profile_folder", "log_date"]
        )

    def append(self, entries: DataFrame, token: str = "", origin: str = IMPORT) -> None:
        partition_cols = {
            "profile_folder": profile_folder(col("profile_name")),
            "log_date": utc_date(col("ts")),
        }
        output_df = entries.select(
            *LOG_COLUMNS, lit(origin).alias("origin")
        ).withColumns(partition_cols)
        self.table.add(repartition_for_write(output_df, *partition_cols), token)

    def append_new(self, entries: DataFrame, origin: str, token: str = "") -> None:
        """Append entries whose IDs are not yet logged for ``origin``, leaving existing entries unchanged.
        The duplicate check scans only the partitions matching the incoming profiles and dates.
        """
        if self.table.exists():
            partition_aggs = collect_set(
                profile_folder(col("profile_name"))
            ), collect_set(utc_date(col("ts")))
            profiles, dates = entries.agg(*partition_aggs).first()
            partition_filter = col("profile_folder").isin(profiles) & col(
                "log_date"
            ).isin(dates)
            existing_df = self._stored().filter(
                partition_filter & (col("origin") == origin)
            )
            entries = entries.join(existing_df.select("log_id"), "log_id", "anti")
        self.append(entries, token, origin)

    def try_append_new(self, entries: DataFrame, origin: str) -> None:
        """Call ``append_new`` and only warn on failure, so predictions are still served if the log is unavailable."""
        try:
            self.append_new(entries, origin)
        except Exception:
            logger.warning(
                "answers were not logged to %s", self.table.path, exc_info=True
            )

    def read(self) -> DataFrame:
        """Read all entries, including ``origin`` and ``log_date``."""
        return self._stored().drop("profile_folder")

    def _stored(self) -> DataFrame:
        return self.table.read_as(
            f"{SCHEMAS['prediction_log']}, origin string, profile_folder string, log_date date"
        )

    def look_back(self, profile_names: Sequence[str], since: datetime) -> DataFrame:
        """Read the given profiles' entries at or after ``since``, pruning partitions by profile and date."""
        partitions = [profile_folder(lit(name)) for name in profile_names]
        partition_filter = col("profile_folder").isin(partitions) & (
            col("log_date") >= lit(since.astimezone(UTC).date())
        )
        return look_back(
            self._stored().filter(partition_filter), profile_names, since
        ).drop("profile_folder")
