"""Partition validated rows into accepted and quarantined sets in a single write.

A validated DataFrame has a ``reason`` column that is null for valid rows. When it is written with ``area`` as
the first partition column, valid rows go to ``area=accepted`` and invalid rows to ``area=quarantine``. The
input is parsed once, and both partitions are committed atomically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

AREA_COLUMN = "area"


def with_area(validated_df: DataFrame) -> DataFrame:
    return validated_df.withColumn(
        AREA_COLUMN, when(col("reason").isNull(), "accepted").otherwise("quarantine")
    )


def accepted(df: DataFrame) -> DataFrame:
    return df.filter(col(AREA_COLUMN) == "accepted").drop(AREA_COLUMN, "reason")


def filter_quarantined(df: DataFrame) -> DataFrame:
    return df.filter(col(AREA_COLUMN) == "quarantine").drop(AREA_COLUMN)
