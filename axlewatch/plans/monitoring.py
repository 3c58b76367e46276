"""Jobs that maintain the prediction log and monitor it for drift from the training data."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    desc,
    greatest,
    inline,
    lit,
    when,
)

from axlewatch.functions.core import json_literal
from axlewatch.functions.times import AS_OF, parse_window, utc_date
from axlewatch.operators import drift
from axlewatch.operators.distribution import Distribution
from axlewatch.operators.intake import with_make
from axlewatch.profiles import PROFILE_NAMES, select_profiles
from axlewatch.session import create_literal_df
from axlewatch.sources.prediction_log import PredictionLog, look_back
from axlewatch.sources.snapshots import ensure_snapshots, load_snapshots
from axlewatch.sources.tables import read_table
from axlewatch.sources.workspace import Workspace

logger = logging.getLogger(__name__)

# Sample user-entered lookback windows, both well-formed and malformed.
WINDOW_TEXTS = ("7d", "24h", "30D", " 12h ", "d", "h", "", "5x", "xd")
NO_DISTRIBUTION_MESSAGE = "no training distribution is stored for this profile"
# PSI shown as a 100% bar in the report. If a profile's maximum PSI is higher, that is used instead.
FULL_BAR_PSI = 0.5
_DRIFT_RESULT_COLUMNS = ("n_live", "psi", "verdict")


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")


def _read_recent_log(
    spark: SparkSession, data_dir: str, window: str, now: datetime
) -> DataFrame:
    return look_back(_log(spark, data_dir), PROFILE_NAMES, now - parse_window(window))


def write_prediction_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append predictions to the log table, partitioned by profile and day, and return per-partition statistics."""
    prediction_log = PredictionLog(Workspace(spark, out_dir))
    prediction_log.append(_log(spark, data_dir))
    return (
        prediction_log.read()
        .groupBy("profile_name", "log_date")
        .agg(
            count("*").alias("row_count"),
            count_if(col("label") == 1).alias("positive_count"),
            count_if(col("label").isNull()).alias("unanswered_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def _resolve_window(window_text: str, now: datetime) -> dict:
    try:
        duration = parse_window(window_text)
    except ValueError:
        return {"window_text": window_text, "valid": False}
    since = (now - duration).isoformat()
    return {
        "window_text": window_text,
        "valid": True,
        "window_hours": duration // timedelta(hours=1),
        "since": since,
    }


def scan_prediction_windows(
    spark: SparkSession,
    data_dir: str,
    window_texts: Sequence[str] = WINDOW_TEXTS,
    now: datetime = AS_OF,
) -> DataFrame:
    """Parse lookback windows and count predictions per profile and window in a single scan of the widest window."""
    windows = [_resolve_window(text, now) for text in window_texts]
    lookback_hours = sorted(
        {window["window_hours"] for window in windows if window["valid"]}
    ) or [0]
    count_map_args = [
        expr
        for hours in lookback_hours
        for expr in (lit(hours), count_if(col("ts") >= now - timedelta(hours=hours)))
    ]
    placeholder_df = create_literal_df(
        spark,
        [{"profile_name": name} for name in PROFILE_NAMES],
        "profile_name string, ts timestamp",
    )
    windows_col = json_literal(
        windows,
        "array<struct<window_text string, valid boolean, window_hours int, since timestamp>>",
    )
    return (
        look_back(
            _log(spark, data_dir),
            PROFILE_NAMES,
            now - timedelta(hours=lookback_hours[-1]),
        )
        .select(placeholder_df.columns)
        .union(placeholder_df)
        .groupBy("profile_name")
        .agg(create_map(*count_map_args).alias("counts"))
        .select("profile_name", inline(windows_col), "counts")
        .withColumn("n_predictions", col("counts")[col("window_hours")])
        .drop("counts")
    )


def report_drift(
    workspace: Workspace,
    recent_log_df: DataFrame,
    profile_names: Sequence[str],
    window: str,
    now: datetime,
) -> DataFrame:
    """Compare ``recent_log_df`` with the stored training distributions and append the report to ``drift_reports``.

    The report has one row per feature, sorted by descending PSI, and includes the window and thresholds. A profile
    without a stored distribution gets a single row with an ``error`` instead.
    """
    snapshots, missing_profiles = load_snapshots(workspace, profile_names)
    for name in missing_profiles:
        logger.error("%s: %s", name, NO_DISTRIBUTION_MESSAGE)
    distribution = drift.filter_monitored_features(snapshots)
    error_rows = [
        {"profile_name": name, "error": NO_DISTRIBUTION_MESSAGE}
        for name in missing_profiles
    ]
    full_scale_psi = greatest(
        F.max("psi").over(Window.partitionBy("profile_name")), lit(FULL_BAR_PSI)
    )
    metadata = {
        "window": window,
        "as_of": now,
        "stable_below": drift.PSI_STABLE_THRESHOLD,
        "warning_below": drift.PSI_WARNING_THRESHOLD,
    }
    report_df = (
        drift.compute_psi(drift.live_counts(recent_log_df, distribution), distribution)
        .unionByName(
            create_literal_df(
                workspace.spark, error_rows, "profile_name string, error string"
            ),
            allowMissingColumns=True,
        )
        .withColumn("bar_percent", 100 * col("psi") / full_scale_psi)
        .withColumns({name: lit(value) for name, value in metadata.items()})
        .orderBy(desc("psi"), "profile_name", "feature")
    )
    return workspace.table("drift_reports").append(report_df)


def drift_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    window: str = "7d",
    profile_names: Sequence[str] = PROFILE_NAMES,
    now: datetime = AS_OF,
) -> DataFrame:
    """Measure each feature's drift from its training distribution over a lookback window.

    Missing training distributions are first computed from the record tables.
    """
    workspace = Workspace(spark, out_dir)
    recent_log_df = look_back(
        _log(spark, data_dir), profile_names, now - parse_window(window)
    )
    ensure_snapshots(workspace, data_dir, select_profiles(profile_names))
    report_df = report_drift(
        workspace, recent_log_df, profile_names, window, now
    ).filter(col("error").isNull())
    return report_df.select(
        "profile_name", "feature", "kind", "psi", "verdict", "n_live", "n_predictions"
    )


def _compute_bin_breakdown(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    feature_kind: str,
    window: str,
    now: datetime,
) -> DataFrame:
    distribution = drift.filter_monitored_features(
        ensure_snapshots(Workspace(spark, out_dir), data_dir), feature_kind
    )
    return drift.bin_breakdown(
        drift.live_counts(_read_recent_log(spark, data_dir, window, now), distribution),
        distribution,
    )


def psi_numeric_bins(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    window: str = "30d",
    now: datetime = AS_OF,
) -> DataFrame:
    """Break down each numeric feature's PSI by histogram bin to show where the distribution shifted."""
    return _compute_bin_breakdown(
        spark, data_dir, out_dir, "numeric", window, now
    ).select(
        "profile_name",
        "feature",
        "bin_no",
        "lower_edge",
        "upper_edge",
        "train_count",
        "live_count",
        "psi_term",
    )


def psi_categorical_shares(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    window: str = "30d",
    now: datetime = AS_OF,
) -> DataFrame:
    """Break down each categorical feature's PSI by training category to show which proportions changed."""
    return _compute_bin_breakdown(
        spark, data_dir, out_dir, "categorical", window, now
    ).select(
        "profile_name",
        "feature",
        "category",
        "train_count",
        "live_count",
        "n_live",
        "psi_term",
    )


def _compute_segment_drift(
    log_df: DataFrame, snapshots: Distribution, segment_col: str
) -> DataFrame:
    distribution = drift.filter_monitored_features(snapshots)
    return drift.compute_psi(
        drift.live_counts(log_df, distribution, [segment_col]),
        distribution,
        [segment_col],
    )


def drift_daily_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill daily drift for the entire log, including the date on which each feature first drifted.

    The history is upserted by date, so recomputing a day replaces its existing rows.
    """
    workspace = Workspace(spark, out_dir)
    log_df = _log(spark, data_dir).withColumn("log_date", utc_date(col("ts")))
    drift_date = when(col("verdict") == "drifted", col("log_date"))
    history_df = _compute_segment_drift(
        log_df, ensure_snapshots(workspace, data_dir), "log_date"
    ).select(
        "profile_name",
        "feature",
        "log_date",
        *_DRIFT_RESULT_COLUMNS,
        F.min(drift_date)
        .over(Window.partitionBy("profile_name", "feature"))
        .alias("first_drifted"),
    )
    table = workspace.table(
        "drift_history", key=["log_date"], partition_by=["log_date"]
    )
    return table.upsert(
        history_df.repartition(spark.sparkContext.defaultParallelism, "log_date")
    )


def drift_by_make(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    window: str = "30d",
    now: datetime = AS_OF,
) -> DataFrame:
    """Compute drift per vehicle make to identify fleet segments that the training data represents poorly."""
    log_df = with_make(
        _read_recent_log(spark, data_dir, window, now),
        read_table(spark, data_dir, "vin_decodes"),
    )
    make_drift_df = _compute_segment_drift(
        log_df, ensure_snapshots(Workspace(spark, out_dir), data_dir), "make"
    )
    return make_drift_df.select(
        "profile_name", "make", "feature", *_DRIFT_RESULT_COLUMNS
    )
