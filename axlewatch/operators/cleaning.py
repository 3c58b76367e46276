"""Deduplicate reloaded records, fill missing values and cap outliers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from axlewatch.functions.numbers import clamp, finite
from axlewatch.operators.quantiles import Quartiles
from axlewatch.profiles import RECORD_ID

MISSING_TEXT = "0"


def fill_missing_text(text: Column) -> Column:
    return coalesce(text, lit(MISSING_TEXT))


def clean_records(records: DataFrame) -> DataFrame:
    """Deduplicate records on all columns except the id, keeping the lowest id and the row count as ``copies``.

    Non-finite numbers are treated as null. Nulls are filled with zero only after deduplication, so a missing
    value stays distinct from a real zero. Partial aggregation runs before the shuffle, so a heavily duplicated
    record shuffles only one row per input task.
    """
    value_cols = [name for name in records.columns if name != RECORD_ID]
    finite_exprs = {
        name: finite(col(name))
        for name, dtype in records.dtypes
        if dtype in ("float", "double")
    }
    return (
        records.withColumns(finite_exprs)
        .groupBy(*value_cols)
        .agg(F.min(RECORD_ID).alias(RECORD_ID), count("*").alias("copies"))
        .select(RECORD_ID, "copies", *value_cols)
        .fillna(0)
        .fillna(MISSING_TEXT)
    )


def cap_outliers(df: DataFrame, quartiles: Mapping[str, Quartiles]) -> DataFrame:
    """Clamp each column to its IQR fences, as a double. Null and non-finite values become null."""
    return df.withColumns(
        {
            name: clamp(finite(col(name)), *stats.fences)
            for name, stats in quartiles.items()
        }
    )
