"""Exact order statistics without a global sort.

Spark's exact ``percentile`` holds every distinct value of a column in one task. This module first uses a sample
to estimate a value range (bracket) for each target rank. Rows below a bracket are only counted, and only the
distinct values inside it are shuffled and ranked. Sampling affects performance but never the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    greatest,
    inline,
    percentile_approx,
    posexplode,
)

from axlewatch.functions.core import json_literal
from axlewatch.functions.numbers import finite
from axlewatch.operators import ordering
from axlewatch.profiles import SEED
from axlewatch.session import coalesce_for_sketch, materialize

QUARTILES = (Fraction(1, 4), Fraction(1, 2), Fraction(3, 4))
DECILES = tuple(Fraction(step, 10) for step in range(1, 10))
IQR_MULTIPLIER = 1.5
_SKETCH_RELATIVE_ERROR = 1e-3


class Bracket(NamedTuple):
    """The range ``[low, high]`` expected to contain the zero-based ``ranks`` of ``series``; ``None`` is unbounded."""

    series: int
    ranks: Sequence[int]
    low: float | None = None
    high: float | None = None


def values_at_ranks(
    values_df: DataFrame,
    brackets: Sequence[Bracket],
    max_bracket_size: int | None = None,
) -> dict[tuple[int, int], float]:
    """Map ``(series, rank)`` to the value at that rank, given a DataFrame of ``series`` and non-null ``value``.

    ``max_bracket_size`` is an upper bound on the number of distinct values in any bracket. If a target rank
    falls outside its bracket, the search is retried without bounds.
    """
    if not brackets:
        return {}
    value_type = values_df.schema["value"].dataType.simpleString()
    bounds_by_series: list[list[dict]] = [
        [] for _ in range(max(bracket.series for bracket in brackets) + 1)
    ]
    for index, bracket in enumerate(brackets):
        bounds_by_series[bracket.series].append(
            {"bracket": index, "low": bracket.low, "high": bracket.high}
        )
    bounds = json_literal(
        bounds_by_series,
        f"array<array<struct<bracket int, low {value_type}, high {value_type}>>>",
    )

    value = col("value")
    low = col("low")
    high = col("high")
    counts_df = (
        values_df.select("value", inline(get(bounds, col("series"))))
        .filter(high.isNull() | (value <= high))
        .groupBy(
            "bracket",
            greatest(value, low).alias("value"),
            (low.isNull() | (value >= low)).alias("inside"),
        )
        .count()
    )
    if max_bracket_size is None or max_bracket_size > ordering.SLICE_ROWS:
        counts_df = materialize(counts_df)
    target_ranks = json_literal(
        [list(bracket.ranks) for bracket in brackets], "array<array<bigint>>"
    )
    matched_rows = (
        ordering.with_running_aggregates(
            counts_df,
            ["bracket"],
            [value, col("inside")],
            {"below": col("count")},
            largest_group=max_bracket_size,
        )
        .withColumn("rank", explode(get(target_ranks, col("bracket"))))
        .filter(
            col("inside") & (col("rank") - col("below")).between(0, col("count") - 1)
        )
        .collect()
    )
    rank_values = {
        (brackets[row.bracket].series, row.rank): row.value for row in matched_rows
    }
    retry_brackets = [
        Bracket(bracket.series, bracket.ranks)
        for bracket in brackets
        if (bracket.low, bracket.high) != (None, None)
        and any((bracket.series, rank) not in rank_values for rank in bracket.ranks)
    ]
    return rank_values | values_at_ranks(values_df, retry_brackets)


def _order_statistics(
    rows: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[Fraction],
    get_ranks: Callable[[int, Fraction], Sequence[int]],
) -> dict[str, tuple[int, dict[int, float]]]:
    """For each column with finite values, return their count and the values at the ranks each quantile requires."""
    if not columns:
        return {}
    numeric_df = rows.select(*[finite(col(name)).alias(name) for name in columns])
    counts = numeric_df.agg(*[F.count(name) for name in columns]).first()
    non_empty = [(series, count) for series, count in enumerate(counts) if count]

    if max(counts) <= ordering.SLICE_ROWS:
        max_bracket_size = max(counts)
        brackets = [
            Bracket(
                series, [rank for p in probabilities for rank in get_ranks(count, p)]
            )
            for series, count in non_empty
        ]
    else:
        sample_rate = min(1.0, 8 * max(counts) ** (-1 / 3))
        # The margin is six standard errors of the sample quantile plus the sketch's approximation error.
        margins = {
            series: 3 / math.sqrt(sample_rate * count) + _SKETCH_RELATIVE_ERROR
            for series, count in non_empty
        }
        max_bracket_size = math.ceil(
            max(4 * margins[series] * count for series, count in non_empty)
        )
        sketches = [
            percentile_approx(
                columns[series],
                [
                    min(max(p + sign * margin, 0.0), 1.0)
                    for p in probabilities
                    for sign in (-1, 1)
                ],
                round(1 / _SKETCH_RELATIVE_ERROR),
            )
            for series, margin in margins.items()
        ]
        estimates = (
            coalesce_for_sketch(numeric_df.sample(sample_rate, SEED))
            .agg(*sketches)
            .first()
        )
        brackets = [
            Bracket(
                series, get_ranks(count, p), *(bounds or [])[2 * index : 2 * index + 2]
            )
            for (series, count), bounds in zip(non_empty, estimates)
            for index, p in enumerate(probabilities)
        ]

    values_df = numeric_df.select(
        posexplode(array(*columns)).alias("series", "value")
    ).dropna()
    rank_values = values_at_ranks(values_df, brackets, max_bracket_size)
    return {
        columns[series]: (
            count,
            {
                rank: value
                for (pos, rank), value in rank_values.items()
                if pos == series
            },
        )
        for series, count in non_empty
    }


def _neighbouring_ranks(count: int, share: Fraction) -> list[int]:
    position = (count - 1) * share
    return [math.floor(position), math.ceil(position)]


@dataclass(frozen=True)
class Quartiles:
    """Linearly interpolated quartiles, stored as the order statistics on either side of each quartile."""

    count: int
    by_rank: Mapping[int, float]

    def _at(self, share: Fraction) -> float:
        lower, upper = (
            self.by_rank[rank] for rank in _neighbouring_ranks(self.count, share)
        )
        return lower + (upper - lower) * float((self.count - 1) * share % 1)

    @property
    def q1(self) -> float:
        return self._at(QUARTILES[0])

    @property
    def median(self) -> float:
        return self._at(QUARTILES[1])

    @property
    def q3(self) -> float:
        return self._at(QUARTILES[2])

    @property
    def iqr(self) -> float:
        return self.q3 - self.q1

    @property
    def fences(self) -> tuple[float, float]:
        """The lower and upper outlier bounds (Tukey's fences)."""
        return self.q1 - IQR_MULTIPLIER * self.iqr, self.q3 + IQR_MULTIPLIER * self.iqr

    def after_capping(self) -> Quartiles:
        """Return the quartiles after capping values at the fences. Capping preserves order, so no scan is needed."""
        low, high = self.fences
        return Quartiles(
            self.count,
            {rank: min(max(value, low), high) for rank, value in self.by_rank.items()},
        )


def exact_quartiles(rows: DataFrame, columns: Sequence[str]) -> dict[str, Quartiles]:
    """Compute the quartiles of each column's finite values, omitting columns that have none."""
    statistics = _order_statistics(rows, columns, QUARTILES, _neighbouring_ranks)
    return {
        name: Quartiles(count, by_rank) for name, (count, by_rank) in statistics.items()
    }


def exact_deciles(rows: DataFrame, columns: Sequence[str]) -> dict[str, list[float]]:
    """Compute the nine deciles of each column's finite values using the nearest-rank method."""

    def get_nearest_rank(count: int, share: Fraction) -> list[int]:
        return [math.ceil(count * share) - 1]

    return {
        name: [by_rank[get_nearest_rank(count, share)[0]] for share in DECILES]
        for name, (count, by_rank) in _order_statistics(
            rows, columns, DECILES, get_nearest_rank
        ).items()
    }
