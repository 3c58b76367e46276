"""Ranks and running aggregates within groups of any size.

A plain window processes a whole group in one task. Here rows are range-partitioned on ``(group, order key)``
into slices at sampled boundary keys, so a large group spans many slices. Each slice gets its own window, and a
small table of offsets, at most two rows per boundary, carries aggregates across slice boundaries. The slice ID
is a pure function of the row, so task retries are deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    col,
    collect_list,
    from_json,
    get,
    greatest,
    lit,
    shiftright,
    sort_array,
    struct,
    to_json,
    transform,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from axlewatch.functions.core import json_literal, with_pushdown_barrier
from axlewatch.profiles import SEED
from axlewatch.session import shuffle_partitions

# Up to this many rows share one window without being sliced.
SLICE_ROWS = 100_000
MAX_SLICES = 50_000
_SLICES_PER_TASK = 8
_KEY, _SLICE = "_sort_key", "_slice"


def top_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    count: int,
    name: str,
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered from 1 in column ``name``.

    Spark applies the limit before the shuffle too, so a group shuffles at most ``count`` rows per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn(name, row_number).filter(col(name) <= count)


def first_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    return top_per_group(rows, group_cols, order, 1, "_position").drop("_position")


def latest_first_sort_keys(timestamp_col: str, *tie_breakers: str) -> list[Column]:
    """Return ascending sort keys that put the latest timestamp first, breaking ties by highest integer ID."""
    return [
        bitwise_not(key)
        for key in (unix_micros(timestamp_col), *map(col, tie_breakers))
    ]


def with_running_aggregates(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    largest_group: int | None = None,
) -> DataFrame:
    """Add sums and maxima over the rows that precede each row in its group, by ascending ``order``.

    An empty sum is 0 and an empty maximum is null. ``rows`` is read up to four times, so materialize it
    if it is expensive to compute. A known bound on group size, ``largest_group``, may reduce this to one read.
    """
    return _prefix_scan(
        rows, group_cols, order, sums or {}, maxima or {}, largest_group
    ).drop(_SLICE)


def with_row_number(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[Column], name: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return with_running_aggregates(
        rows, group_cols, order, sums={name: lit(1)}
    ).withColumn(name, col(name) + 1)


def with_lag(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    value: Column,
    name: str,
) -> DataFrame:
    """Add the previous row's ``value`` within each group. ``order`` must not have ties."""
    keyed_value = struct(_sort_key(order).alias("key"), value.alias("value"))
    return with_running_aggregates(
        rows, group_cols, order, maxima={name: keyed_value}
    ).withColumn(name, col(name)["value"])


def with_average_rank(
    tallies: DataFrame, group_cols: Sequence[str], value: Sequence[str], weight: str
) -> DataFrame:
    """Add ``rank`` to aggregated rows that each represent ``weight`` equal rows; ties get their average rank."""
    order = [col(name) for name in value]
    cumulative_df = _prefix_scan(
        tallies, group_cols, order, {"_through": col(weight)}, {}, with_ties=True
    )
    ties_window = (
        Window.partitionBy(*group_cols, _SLICE)
        .orderBy(*order)
        .rangeBetween(Window.currentRow, Window.currentRow)
    )
    rank = col("_through") - (F.sum(weight).over(ties_window) - 1) / 2
    return cumulative_df.withColumn("rank", rank).drop(_SLICE, "_through")


def _sort_key(columns: Sequence[Column]) -> Column:
    return struct(*[column.alias(f"k{index}") for index, column in enumerate(columns)])


def _build_aggregates(
    sums: Mapping[str, Column], maxima: Mapping[str, Column]
) -> dict[str, Column]:
    return {name: F.sum(sums[name]) for name in sums} | {
        name: F.max(maxima[name]) for name in maxima
    }


def _prefix_scan(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column],
    largest_group: int | None = None,
    with_ties: bool = False,
) -> DataFrame:
    """Aggregate over the preceding rows, including the current row and its ties if ``with_ties`` is set."""
    aggregates = _build_aggregates(sums, maxima)
    window = Window.partitionBy(*group_cols, _SLICE).orderBy(*order)
    if not with_ties:
        window = window.rowsBetween(Window.unboundedPreceding, -1)

    def aggregate_within_slices(sliced_df: DataFrame) -> DataFrame:
        cumulative_df = sliced_df.withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )
        return cumulative_df.withColumns({name: zeroifnull(name) for name in sums})

    size = (
        largest_group
        if largest_group is not None and largest_group <= SLICE_ROWS
        else rows.count()
    )
    if size <= SLICE_ROWS:
        return aggregate_within_slices(rows.withColumn(_SLICE, lit(0)))

    sliced_df, is_boundary_group = _slice(rows, group_cols, order, size)
    totals_df = (
        sliced_df.filter(is_boundary_group)
        .groupBy(*group_cols, _SLICE)
        .agg(*[aggregates[name].alias(name) for name in aggregates])
    )
    preceding_slices = (
        Window.partitionBy(*group_cols)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_aggregates = _build_aggregates(
        {name: col(name) for name in sums}, {name: col(name) for name in maxima}
    )
    offset_struct = struct(
        *[
            aggregate.over(preceding_slices).alias(name)
            for name, aggregate in offset_aggregates.items()
        ]
    )

    # Use a struct as the join key so that null group keys also match.
    join_key = struct(*group_cols, _SLICE).alias("_place")
    offsets = col("_carry")
    return (
        aggregate_within_slices(sliced_df)
        .select("*", join_key)
        .join(
            broadcast(totals_df.select(join_key, offset_struct.alias("_carry"))),
            "_place",
            "left",
        )
        .withColumns({name: col(name) + zeroifnull(offsets[name]) for name in sums})
        .withColumns({name: greatest(name, offsets[name]) for name in maxima})
        .drop("_place", "_carry")
    )


def _slice(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[Column], size: int
) -> tuple[DataFrame, Column]:
    """Return the rows with slice IDs added, and a predicate for rows whose group may span multiple slices."""
    num_tasks = min(math.ceil(size / SLICE_ROWS), shuffle_partitions(rows.sparkSession))
    sample_fraction = min(1.0, min(_SLICES_PER_TASK * num_tasks, MAX_SLICES) / size)
    group_hash = xxhash64(lit(SEED), *group_cols)
    sliced_df = rows.withColumns(
        {_KEY: _sort_key([*map(col, group_cols), *order]), _SLICE: lit(0)}
    )
    boundaries = (
        sliced_df.select(struct(_KEY, group_hash.alias("group_hash")).alias("cut"))
        .sample(sample_fraction, SEED)
        .agg(sort_array(collect_list("cut")).alias("cuts"))
        .select(
            transform(f"cuts.{_KEY}", lambda key: to_json(key)).alias("keys"),
            "cuts.group_hash",
        )
        .first()
    )

    # Binary search with one projection per step, each embedding only the boundaries reachable at that step.
    slice_id = col(_SLICE)
    key_array_type = ArrayType(sliced_df.schema[_KEY].dataType)
    for bit in reversed(range(len(boundaries.keys).bit_length())):
        step = 2**bit
        candidate_keys = from_json(
            lit(f"[{','.join(boundaries.keys[step - 1 :: 2 * step])}]"), key_array_type
        )
        in_upper_half = get(candidate_keys, shiftright(slice_id, bit + 1)) <= col(_KEY)
        sliced_df = sliced_df.withColumn(
            _SLICE, slice_id + when(in_upper_half, step).otherwise(0)
        )

    boundary_hashes = json_literal(boundaries.group_hash, "array<bigint>")
    is_boundary_group = (get(boundary_hashes, slice_id - 1) == group_hash) | (
        get(boundary_hashes, slice_id) == group_hash
    )
    return (
        sliced_df.withColumn(_SLICE, with_pushdown_barrier(slice_id)).drop(_KEY),
        is_boundary_group,
    )
