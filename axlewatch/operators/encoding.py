"""Encode record columns as model features. A fitted encoding is a small set of constants applied as a projection."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    lit,
    posexplode,
)

from axlewatch.functions.core import json_literal, string_array_literal
from axlewatch.functions.numbers import finite, finite_or_zero
from axlewatch.operators.cleaning import fill_missing_text
from axlewatch.operators.quantiles import Quartiles, exact_quartiles
from axlewatch.profiles import Profile
from axlewatch.session import run_concurrently


def ordinal_encode(value: Column, categories: Sequence[str]) -> Column:
    """Return the zero-based index of ``value`` in ``categories``, or -1 if it is null or unknown."""
    return (
        coalesce(
            array_position(string_array_literal(categories), value).cast("int"), lit(0)
        )
        - 1
    )


def one_hot_encode(
    value: Column, categories: Sequence[str], element_type: str = "double"
) -> Column:
    """One-hot encode ``value`` as an array with one element per category. Unseen values encode as all zeros."""
    width = len(categories)
    # Slice ``width`` elements from a constant array with a single 1 in the middle; the offset positions the 1.
    template = json_literal([0] * width + [1] + [0] * width, f"array<{element_type}>")
    return F.slice(
        template,
        width + 1 - ordinal_encode(fill_missing_text(value), categories),
        width,
    )


def fit_categories(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Return each column's distinct values in code point order, replacing nulls with the missing-text placeholder.

    Each category is one element of the feature vector, so the collected result is no longer than one encoded row.
    """
    if not columns:
        return {}
    distinct_df = df.select(
        posexplode(array(*[fill_missing_text(col(name)) for name in columns]))
    ).distinct()
    rows = distinct_df.collect()
    return {
        name: sorted(value for pos, value in rows if pos == index)
        for index, name in enumerate(columns)
    }


def compute_robust_scales(quartiles: Mapping[str, Quartiles]) -> dict[str, list[float]]:
    """Return each column's median and interquartile range (IQR), replacing a zero IQR with 1."""
    return {name: [stats.median, stats.iqr or 1.0] for name, stats in quartiles.items()}


@dataclass(frozen=True)
class Encoding:
    """Encoding of ordinal, one-hot and robust-scaled features, in that order. All fields are JSON-serializable."""

    grades: Mapping[str, Sequence[str]] = field(default_factory=dict)
    categories: Mapping[str, Sequence[str]] = field(default_factory=dict)
    scales: Mapping[str, Sequence[float]] = field(default_factory=dict)

    @classmethod
    def fit(cls, df: DataFrame, profile: Profile) -> Encoding:
        """Fit the categories and scales of a profile's features, treating null and non-finite numbers as 0."""
        numeric_df = df.select(
            *[finite_or_zero(col(name)).alias(name) for name in profile.numeric]
        )
        categories, quartiles = run_concurrently(
            df.sparkSession,
            [
                lambda: fit_categories(df, profile.nominal),
                lambda: exact_quartiles(numeric_df, profile.numeric),
            ],
        )
        default_scales = {name: [0.0, 1.0] for name in profile.numeric}
        return cls(
            profile.ordinal,
            categories,
            default_scales | compute_robust_scales(quartiles),
        )

    @property
    def columns(self) -> list[str]:
        return [*self.grades, *self.categories, *self.scales]

    @property
    def feature_names(self) -> list[str]:
        one_hot_names = [
            f"{name}={value}"
            for name, categories in self.categories.items()
            for value in categories
        ]
        return [*self.grades, *one_hot_names, *self.scales]

    def scaled(self, name: str, value: Column) -> Column:
        """Scale ``value`` for column ``name``. Return null if it is not finite or the column had no training values."""
        if name not in self.scales:
            return lit(None).cast("double")
        center, scale = self.scales[name]
        return (finite(value) - center) / scale

    def features(self, get_column: Callable[[str], Column] = col) -> Column:
        """Build the feature vector, resolving each input with ``get_column(name)``. The array contains no nulls."""
        ordinal = [
            ordinal_encode(get_column(name), grades)
            for name, grades in self.grades.items()
        ]
        one_hot = [
            one_hot_encode(get_column(name), categories)
            for name, categories in self.categories.items()
        ]
        numeric = [
            (finite_or_zero(get_column(name)) - center) / scale
            for name, (center, scale) in self.scales.items()
        ]
        return concat(
            array(*ordinal).cast("array<double>"),
            *one_hot,
            array(*numeric).cast("array<double>"),
        )
