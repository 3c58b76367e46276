"""Compute the feature distributions of a training table, and bin other datasets the same way."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    map_from_arrays,
    posexplode,
    sequence,
    sort_array,
    stddev,
    struct,
    transform,
    when,
)

from axlewatch.functions.core import json_literal, first_match
from axlewatch.functions.numbers import finite
from axlewatch.functions.text import null_to_empty
from axlewatch.profiles import Profile

BINS = 10
# Sentinel bin numbers outside 0 to 9. Categorical values use bin 0 with the value as the category; numeric values
# use an empty category. Grouping keys are therefore never null, which lets Spark use its fast aggregation path.
OUT_OF_RANGE = -1
NO_VALUE = -2
CELL_COLUMNS = ["slot", "bin_no", "category"]
NULL_CATEGORY = "nan"


class FeatureStats(NamedTuple):
    """Metadata for one training column, excluding its bin counts. Statistics are set for numeric features only."""

    profile_name: str
    feature: str
    kind: str
    row_count: int
    train_total: int
    min_value: float | None = None
    max_value: float | None = None
    mean: float | None = None
    std: float | None = None
    edges: Sequence[float] | None = None


_FEATURE_SCHEMA = (
    "struct<profile_name string, feature string, kind string, row_count bigint, train_total bigint, "
    "min_value double, max_value double, mean double, std double, edges array<double>>"
)


def equal_width_edges(low: float, high: float) -> list[float]:
    """Return bin edges from ``low`` to exactly ``high``. If they are equal, use a range of width 1 around the value."""
    if low == high:
        low, high = low - 0.5, high + 0.5
    return [low + index * ((high - low) / BINS) for index in range(BINS)] + [high]


def feature_at(slot: Column, features: Sequence[FeatureStats]) -> Column:
    """Return ``features[slot]`` as a struct."""
    return get(
        json_literal(
            [feature._asdict() for feature in features], f"array<{_FEATURE_SCHEMA}>"
        ),
        slot,
    )


def _bin_search(
    number: Column, edges: Column, start: int = 0, end: int = BINS
) -> Column:
    if end - start == 1:
        return lit(start)
    middle = (start + end) // 2
    lower_bin = _bin_search(number, edges, start, middle)
    upper_bin = _bin_search(number, edges, middle, end)
    return when(number < edges[middle], lower_bin).otherwise(upper_bin)


def _unpivot(
    df: DataFrame,
    features: Sequence[FeatureStats],
    get_value: Callable[[FeatureStats], Column],
) -> DataFrame:
    """Unpivot each row into one row per feature of its ``profile_name``, with ``slot`` and ``number`` or ``text``.

    Only primitive numbers go through the generator. Exploding an array of structs would be more concise, but
    its generated code exceeds the JVM's size limit for compilation.
    """
    text_exprs = {
        slot: get_value(feature)
        for slot, feature in enumerate(features)
        if not feature.edges
    }
    first_slot_cases, number_cases = [], []
    for profile_name, group in groupby(
        range(len(features)), lambda slot: features[slot].profile_name
    ):
        slots, matches_profile = list(group), col("profile_name") == profile_name
        values = [
            lit(0.0) if slot in text_exprs else get_value(features[slot]).cast("double")
            for slot in slots
        ]
        first_slot_cases.append((matches_profile, slots[0]))
        number_cases.append((matches_profile, array(*values)))

    text = first_match(
        (col("slot") == slot, col(f"text_{slot}")) for slot in text_exprs
    )
    return (
        df.withColumn("first_slot", first_match(first_slot_cases, 0))
        .withColumns({f"text_{slot}": value for slot, value in text_exprs.items()})
        .select(
            "*",
            posexplode(
                first_match(number_cases, json_literal([], "array<double>"))
            ).alias("offset", "number"),
        )
        .withColumn("slot", col("first_slot") + col("offset"))
        .withColumn("text", text.cast("string"))
    )


def cell_counts(
    df: DataFrame,
    features: Sequence[FeatureStats],
    get_value: Callable[[FeatureStats], Column],
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Count rows by ``group_keys`` and ``CELL_COLUMNS``, for all features in one shuffle."""
    return (
        assign_cells(df, features, get_value, group_keys)
        .groupBy(*group_keys, *CELL_COLUMNS)
        .count()
    )


def assign_cells(
    df: DataFrame,
    features: Sequence[FeatureStats],
    get_value: Callable[[FeatureStats], Column],
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Bin each row once per feature of its profile, returning ``passthrough_cols`` and ``CELL_COLUMNS``.

    ``slot`` is the index into ``features``, in which each profile's features must be contiguous. Bins include
    their lower edge, and the last bin also includes its upper edge. Values are compared directly with the edges,
    because dividing by the bin width would assign some boundary values to the wrong bin.
    """
    number = col("number")
    text = col("text")
    edges = col("edges")
    bin_no = first_match(
        [
            (edges.isNull(), when(text.isNull(), NO_VALUE).otherwise(0)),
            (number.between(edges[0], edges[BINS]), _bin_search(number, edges)),
            (finite(number).isNull(), NO_VALUE),
        ],
        OUT_OF_RANGE,
    )
    all_edges = json_literal(
        [feature.edges for feature in features], "array<array<double>>"
    )
    return (
        _unpivot(df, features, get_value)
        .withColumn("edges", get(all_edges, col("slot")))
        .select(
            *passthrough_cols,
            "slot",
            bin_no.alias("bin_no"),
            null_to_empty(text).alias("category"),
        )
    )


def describe_features(records: DataFrame, profile: Profile) -> list[FeatureStats]:
    """Compute feature statistics for a raw record table in one aggregation. Columns with no values are skipped."""
    numeric_df = records.select(
        *[finite(col(name)).alias(name) for name in profile.measurements]
    )
    agg_exprs = [
        struct(
            F.count(name),
            F.min(name),
            F.max(name),
            avg(name),
            coalesce(stddev(name), lit(0.0)),
        )
        for name in profile.measurements
    ]
    row_count, *statistics = numeric_df.agg(F.count("*"), *agg_exprs).first()
    numeric = [
        FeatureStats(
            profile.name,
            name,
            "numeric",
            row_count,
            count,
            low,
            high,
            mean,
            std,
            equal_width_edges(low, high),
        )
        for name, (count, low, high, mean, std) in zip(profile.measurements, statistics)
        if count
    ]
    categorical = [
        FeatureStats(profile.name, name, "categorical", row_count, row_count)
        for name in profile.text_columns
    ]
    return numeric + categorical if row_count else []


def training_counts(
    records: DataFrame, profile: Profile, features: Sequence[FeatureStats]
) -> DataFrame:
    """Compute ``train_count`` per feature and non-empty bin or category."""

    def get_value(feature: FeatureStats) -> Column:
        return (
            col(feature.feature)
            if feature.edges
            else coalesce(feature.feature, lit(NULL_CATEGORY))
        )

    counts_df = cell_counts(
        records.withColumn("profile_name", lit(profile.name)), features, get_value
    )
    return counts_df.filter(col("bin_no") >= 0).select(
        lit(profile.name).alias("profile_name"),
        feature_at(col("slot"), features)["feature"].alias("feature"),
        "bin_no",
        "category",
        col("count").alias("train_count"),
    )


class Distribution(NamedTuple):
    """Features and their ``training_counts``. Counts stay in a DataFrame because categorical cardinality is unbounded."""

    features: Sequence[FeatureStats]
    counts: DataFrame

    def slotted_counts(self) -> DataFrame:
        """Return ``slot``, ``bin_no``, ``category`` and ``train_count`` for the features in ``features``."""
        feature_keys = [
            [feature.profile_name, feature.feature] for feature in self.features
        ]
        slot = (
            array_position(
                json_literal(feature_keys, "array<array<string>>"),
                array("profile_name", "feature"),
            )
            - 1
        )
        return (
            self.counts.withColumn("slot", slot.cast("int"))
            .filter("slot >= 0")
            .select(*CELL_COLUMNS, "train_count")
        )

    def summary(self) -> DataFrame:
        """Return one row per feature with its statistics, its ``edges`` or ``categories``, and their ``counts``."""
        sorted_counts = sort_array(
            collect_list(struct("category", "bin_no", "train_count"))
        )
        counts_by_bin = map_from_arrays("tallies.bin_no", "tallies.train_count")
        histogram = transform(
            sequence(lit(0), lit(BINS - 1)),
            lambda bin_no: coalesce(counts_by_bin[bin_no], lit(0)),
        )
        is_numeric = col("kind") == "numeric"
        return (
            self.slotted_counts()
            .groupBy("slot")
            .agg(sorted_counts.alias("tallies"))
            .select(
                feature_at(col("slot"), self.features).alias("described"), "tallies"
            )
            .select("described.*", "tallies")
            .withColumns(
                {
                    "categories": when(~is_numeric, col("tallies.category")),
                    "counts": when(is_numeric, histogram).otherwise(
                        col("tallies.train_count")
                    ),
                }
            )
            .drop("tallies", "train_total")
        )
