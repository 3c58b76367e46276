"""The population stability index (PSI) of logged inputs against a training distribution.

The log is read once and folded into counts per segment, feature and bin before its first shuffle.
Everything after that works on those counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    get,
    greatest,
    lit,
    log,
    octet_length,
    pmod,
    when,
)

from axlewatch.functions.core import first_match
from axlewatch.functions.text import non_empty
from axlewatch.operators.distribution import (
    BINS,
    CELL_COLUMNS,
    NO_VALUE,
    OUT_OF_RANGE,
    Distribution,
    FeatureStats,
    cell_counts,
    feature_at,
    assign_cells,
)
from axlewatch.operators.lookup import BROADCAST_BYTES, with_group_totals
from axlewatch.profiles import INPUT_FIELDS
from axlewatch.session import create_literal_df

# PSI is "stable" below the first threshold, "warning" below the second, and "drifted" otherwise.
PSI_STABLE_THRESHOLD = 0.1
PSI_WARNING_THRESHOLD = 0.25
MIN_BIN_PROPORTION = 1e-4
PSI_DECIMALS = 4
_STREAM_SALT_BUCKETS = 32


def filter_monitored_features(
    distribution: Distribution, kind: str | None = None
) -> Distribution:
    """Restrict a distribution to the logged input features, optionally filtered by ``kind``."""
    features = [
        f
        for f in distribution.features
        if f.feature in INPUT_FIELDS and kind in (None, f.kind)
    ]
    return Distribution(features, distribution.counts)


def verdict(psi: Column) -> Column:
    return first_match(
        [
            (psi < PSI_STABLE_THRESHOLD, "stable"),
            (psi < PSI_WARNING_THRESHOLD, "warning"),
        ],
        "drifted",
    )


def psi_term(
    live_count: Column, live_total: Column, train_count: Column, train_total: Column
) -> Column:
    live_share, train_share = (
        greatest(count / greatest(total, lit(1)), lit(MIN_BIN_PROPORTION))
        for count, total in ((live_count, live_total), (train_count, train_total))
    )
    return (live_share - train_share) * log(live_share / train_share)


def _live_value(feature: FeatureStats) -> Column:
    value = col("inputs")[feature.feature]
    return value if feature.edges else non_empty(value)


def live_counts(
    log_df: DataFrame, distribution: Distribution, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``live_count`` per segment (``group_cols``), feature and bin or category."""
    return cell_counts(
        log_df, distribution.features, _live_value, group_cols
    ).withColumnRenamed("count", "live_count")


def pooled_live_counts(
    log_df: DataFrame, distribution: Distribution, group_cols: Sequence[str]
) -> DataFrame:
    """Compute ``live_counts`` for a stream. Categories unseen in training are pooled before aggregation, so the
    state per segment is bounded by the number of training bins, even for free-text inputs.

    Known categories are broadcast if small enough. Otherwise the join is salted, as streaming has no skew handling.
    """
    known_df = (
        distribution.slotted_counts()
        .filter(col("category") != "")
        .select("slot", "category", "train_count")
    )
    can_broadcast = (
        known_df.agg(F.sum(octet_length("category") + 32)).first()[0] or 0
    ) <= BROADCAST_BYTES
    salt_buckets = 1 if can_broadcast else _STREAM_SALT_BUCKETS
    known_df = known_df.withColumn("salt", explode(lit(list(range(salt_buckets)))))
    return (
        assign_cells(
            log_df, distribution.features, _live_value, [*group_cols, "log_id"]
        )
        .withColumn("salt", pmod(F.hash("log_id"), lit(salt_buckets)))
        .join(
            broadcast(known_df) if can_broadcast else known_df,
            ["slot", "category", "salt"],
            "left",
        )
        .groupBy(*group_cols, "slot", *_pooled_cell())
        .agg(F.count("*").alias("live_count"))
    )


def _pooled_cell() -> list[Column]:
    """Return ``bin_no`` and ``category``, mapping categories without a ``train_count`` to ``OUT_OF_RANGE``."""
    is_unseen = (col("category") != "") & col("train_count").isNull()
    return [
        when(is_unseen, OUT_OF_RANGE).otherwise(col("bin_no")).alias("bin_no"),
        when(is_unseen, "").otherwise(col("category")).alias("category"),
    ]


def _join_training_counts(
    counts_df: DataFrame, distribution: Distribution, group_cols: Sequence[str]
) -> DataFrame:
    """Add each bin's ``train_count``. Unseen categories are pooled as ``OUT_OF_RANGE``, so the row count per
    segment and feature is bounded by the number of training bins, even for free-text inputs.
    """
    return (
        counts_df.join(distribution.slotted_counts(), CELL_COLUMNS, "left")
        .groupBy(
            *group_cols,
            "slot",
            *_pooled_cell(),
            coalesce("train_count", lit(0)).alias("train_count"),
        )
        .agg(F.sum("live_count").alias("live_count"))
    )


def _has_value() -> Column:
    return col("bin_no") != NO_VALUE


def _is_in_bin() -> Column:
    return col("bin_no") >= 0


def _live_total(condition: Column) -> Column:
    return F.sum(when(condition, col("live_count")).otherwise(0))


def _with_feature_metadata(
    rows: DataFrame, distribution: Distribution, *fields: str
) -> DataFrame:
    metadata = feature_at(col("slot"), distribution.features)
    return rows.withColumns({name: metadata[name] for name in fields})


def compute_psi(
    counts_df: DataFrame, distribution: Distribution, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``psi``, ``verdict``, ``n_live`` and ``n_predictions`` per segment and feature from ``live_counts``.

    Every training bin contributes to the PSI, even if a segment has no values in it. To avoid a cross join of
    segments and bins, a zero-traffic baseline is computed once per feature and then corrected for each
    segment's non-empty bins.
    """
    train_cols = (
        col("train_count"),
        feature_at(col("slot"), distribution.features)["train_total"],
    )
    empty_term = psi_term(lit(0), lit(0), *train_cols)
    baseline_df = (
        distribution.slotted_counts()
        .groupBy("slot")
        .agg(F.sum(empty_term).alias("without_traffic"))
    )
    correction = when(
        _is_in_bin(),
        psi_term(col("live_count"), col("binned_total"), *train_cols) - empty_term,
    )
    psi = greatest(col("without_traffic") + col("correction"), lit(0.0))
    return (
        _join_training_counts(counts_df, distribution, group_cols)
        .transform(
            with_group_totals,
            [*group_cols, "slot"],
            binned_total=_live_total(_is_in_bin()),
        )
        .groupBy(*group_cols, "slot")
        .agg(
            F.sum(correction.otherwise(0.0)).alias("correction"),
            _live_total(_has_value()).alias("n_live"),
            F.sum("live_count").alias("n_predictions"),
        )
        .filter(col("n_live") > 0)
        # The baseline has one row per monitored feature. An inner join would push a filter down into one of the
        # two reads of the counts, preventing them from sharing a scan.
        .join(broadcast(baseline_df), "slot", "left")
        .transform(
            _with_feature_metadata, distribution, "profile_name", "feature", "kind"
        )
        .select(
            "profile_name",
            *group_cols,
            "feature",
            "kind",
            F.round(psi, PSI_DECIMALS).alias("psi"),
            verdict(psi).alias("verdict"),
            "n_live",
            "n_predictions",
        )
    )


def bin_breakdown(counts_df: DataFrame, distribution: Distribution) -> DataFrame:
    """Return the ``psi_term`` of every training bin, including empty bins, for features with live values."""
    numeric_bins = [
        {"slot": slot, "bin_no": bin_no, "category": ""}
        for slot, feature in enumerate(distribution.features)
        for bin_no in range(BINS if feature.edges else 0)
    ]
    numeric_bins_df = create_literal_df(
        counts_df.sparkSession, numeric_bins, "slot int, bin_no int, category string"
    )
    term = psi_term(
        *map(col, ("live_count", "binned_total", "train_count", "train_total"))
    )
    return (
        _join_training_counts(counts_df, distribution, [])
        .drop("train_count")
        .unionByName(distribution.slotted_counts(), allowMissingColumns=True)
        .unionByName(numeric_bins_df, allowMissingColumns=True)
        .groupBy(*CELL_COLUMNS)
        .agg(
            *[
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in ("train_count", "live_count")
            ]
        )
        .transform(
            with_group_totals,
            ["slot"],
            n_live=_live_total(_has_value()),
            binned_total=_live_total(_is_in_bin()),
        )
        .filter((col("n_live") > 0) & _is_in_bin())
        .transform(
            _with_feature_metadata,
            distribution,
            "profile_name",
            "feature",
            "train_total",
            "edges",
        )
        .withColumns(
            {
                "lower_edge": get("edges", col("bin_no")),
                "upper_edge": get("edges", col("bin_no") + 1),
                "psi_term": term,
            }
        )
    )
