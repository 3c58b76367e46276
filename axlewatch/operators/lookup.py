"""Skew-tolerant joins that avoid broadcasting tables of unbounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from axlewatch.profiles import SEED
from axlewatch.session import coalesce_for_sketch, shuffle_partitions

BROADCAST_BYTES = 16 * 2**20
MAX_HOT_KEYS = 2_000
MAX_SALT_BUCKETS = 1_024
_SAMPLE_FRACTION = 0.02
_SALT_COLUMN = "_salt"


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    lookup_bytes: int | None = None,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Left-join a lookup table that has one row per ``key``.

    The lookup is broadcast if its measured ``lookup_bytes`` is within ``BROADCAST_BYTES``. Otherwise the join key
    is sampled in one pass to find hot keys, including null, that would skew a partition. Rows with hot keys are
    salted by the ``spread_by`` column, and only their lookup rows are replicated. Spark's skew join optimization
    does not apply when the lookup is the direct output of an aggregation, such as a "latest per key" table.
    If ``rows`` is expensive to compute, pass an upstream DataFrame as ``key_source`` to sample the keys from.
    """
    if lookup_bytes is not None and lookup_bytes <= BROADCAST_BYTES:
        return rows.join(broadcast(lookup_df), key, "left")

    num_partitions = shuffle_partitions(rows.sparkSession)
    support = 1 / min(2 * num_partitions, MAX_HOT_KEYS)
    hashes_df = (key_source or rows).select(
        xxhash64(col(key).cast(rows.schema[key].dataType)).alias("hash")
    )
    hot_hashes = (
        coalesce_for_sketch(hashes_df.sample(_SAMPLE_FRACTION, SEED))
        .freqItems(["hash"], support)
        .first()[0]
    )
    if not hot_hashes:
        return rows.join(lookup_df, key, "left")

    is_hot_key = F.expr(
        f"xxhash64(`{key}`) IN ({', '.join(f'{value}L' for value in hot_hashes)})"
    )
    salt_buckets = when(
        is_hot_key, min(4 * num_partitions, MAX_SALT_BUCKETS)
    ).otherwise(1)
    salted_df = rows.withColumn(_SALT_COLUMN, pmod(F.hash(spread_by), salt_buckets))
    replicated_df = lookup_df.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), salt_buckets - 1))
    )
    return salted_df.join(replicated_df, [key, _SALT_COLUMN], "left").drop(_SALT_COLUMN)


def with_group_totals(
    rows: DataFrame, group: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add per-``group`` aggregates to each row. A window would process a whole group in one task, so totals are
    partially aggregated before the shuffle and joined back. ``rows`` is read twice, so it should follow a shuffle.
    """
    key = struct(*group)
    totals_df = rows.groupBy(key.alias("_group")).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return rows.join(totals_df, key == col("_group")).drop("_group")
