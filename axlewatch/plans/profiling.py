"""Data profiling jobs for the training tables and logged inputs."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    lit,
    percentile_approx,
    posexplode,
    when,
)

from axlewatch.functions.core import string_array_literal
from axlewatch.functions.numbers import finite
from axlewatch.learning.preparation import label_binary_records
from axlewatch.operators import association
from axlewatch.operators.cleaning import clean_records
from axlewatch.operators.lookup import with_group_totals
from axlewatch.operators.quantiles import QUARTILES, exact_quartiles
from axlewatch.profiles import (
    INPUT_FIELDS,
    PROFILE_NAMES,
    PROFILES,
    RECORD_ID,
    VEHICLE,
    is_numeric_type,
)
from axlewatch.session import (
    run_concurrently,
    coalesce_for_sketch,
    create_literal_df,
    materialize,
)
from axlewatch.sources.snapshots import load_snapshots, snapshot_distributions
from axlewatch.sources.tables import read_records, read_table
from axlewatch.sources.workspace import Workspace

# Target half the documented relative rank error of 0.0001 to allow for error from merging sketches.
QUANTILE_ACCURACY = 20_000


def snapshot_training_distribution(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save each raw record table's statistics, histograms and category counts as a baseline for drift detection."""
    workspace = Workspace(spark, out_dir)
    snapshot_distributions(workspace, data_dir)
    distribution, _ = load_snapshots(workspace, PROFILE_NAMES)
    return distribution.summary()


def quantile_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles and interquartile range of every measurement in the raw record tables."""
    tasks = [
        partial(
            exact_quartiles,
            read_records(spark, data_dir, profile),
            profile.measurements,
        )
        for profile in PROFILES
    ]
    rows = [
        {
            "profile_name": profile.name,
            "feature": feature,
            "value_count": stats.count,
            **{name: getattr(stats, name) for name in ("q1", "median", "q3", "iqr")},
        }
        for profile, quartiles in zip(PROFILES, run_concurrently(spark, tasks))
        for feature, stats in quartiles.items()
    ]
    return create_literal_df(
        spark,
        rows,
        "profile_name string, feature string, value_count bigint, q1 double, median double, q3 double, iqr double",
    )


def quantile_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of every numeric logged input in one pass, with at most 0.01% rank error."""
    numeric_fields = [
        name for name, data_type in INPUT_FIELDS.items() if is_numeric_type(data_type)
    ]
    log_df = read_table(spark, data_dir, "prediction_log").filter(
        col("profile_name").isin(*PROFILE_NAMES)
    )
    values = array(*[finite(col("inputs")[name]) for name in numeric_fields])
    q1, median, q3 = (col("quartiles")[index] for index in range(3))
    return (
        coalesce_for_sketch(
            log_df.select(
                "profile_name", posexplode(values).alias("slot", "value")
            ).dropna()
        )
        .groupBy("profile_name", "slot")
        .agg(
            count("*").alias("value_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            percentile_approx(
                "value", [float(quantile) for quantile in QUARTILES], QUANTILE_ACCURACY
            ).alias("quartiles"),
        )
        .select(
            "profile_name",
            get(string_array_literal(numeric_fields), col("slot")).alias("feature"),
            "value_count",
            "min_value",
            "max_value",
            q1.alias("q1"),
            median.alias("median"),
            q3.alias("q3"),
            (q3 - q1).alias("iqr"),
        )
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each profile's class counts after cleaning and whether stratified splitting and oversampling apply."""
    class_count_dfs = [
        clean_records(read_records(spark, data_dir, profile))
        .groupBy(col(profile.target).cast("string").alias("class_name"))
        .agg(count("*").alias("row_count"))
        .withColumns(
            {"profile_name": lit(profile.name), "wanted": lit(profile.oversample)}
        )
        for profile in PROFILES
    ]
    row_count = col("row_count")
    aggregations = {
        "classes": count("*"),
        "smallest": F.min(row_count),
        "largest": F.max(row_count),
        "total": F.sum(row_count),
    }
    can_stratify = (col("classes") >= 2) & (col("smallest") >= 2)
    should_oversample = can_stratify & col("wanted")
    return with_group_totals(
        reduce(DataFrame.unionByName, class_count_dfs), ["profile_name"], **aggregations
    ).select(
        "profile_name",
        "class_name",
        row_count,
        (row_count / col("total")).alias("share"),
        can_stratify.alias("can_stratify"),
        should_oversample.alias("oversample"),
        when(should_oversample, col("largest") - row_count)
        .otherwise(0)
        .alias("rows_to_add"),
    )


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Spearman rank correlations across the vehicle features and target."""
    cleaned_df = clean_records(read_records(spark, data_dir, VEHICLE)).select(
        RECORD_ID, *VEHICLE.features, VEHICLE.target
    )
    numeric_cols = [*VEHICLE.numeric, VEHICLE.target]
    return association.rank_correlations(
        materialize(cleaned_df), RECORD_ID, numeric_cols, VEHICLE.categorical
    )


def mutual_information(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank vehicle features by mutual information with the target and write the records with only informative ones."""
    labelled_df = label_binary_records(read_records(spark, data_dir, VEHICLE), VEHICLE)
    ranking_df = association.mutual_information(
        labelled_df, VEHICLE.numeric, VEHICLE.categorical
    )
    ranking_rows = ranking_df.collect()
    selected_features = [
        name
        for name in VEHICLE.features
        if any(row.kept and row.feature == name for row in ranking_rows)
    ]
    Workspace(spark, out_dir).table("informative_vehicle_records").replace(
        labelled_df.select(RECORD_ID, *selected_features, VEHICLE.target)
    )
    return create_literal_df(
        spark,
        [row.asDict() for row in ranking_rows],
        "feature string, mi double, mi_rank int, kept boolean",
    )


def mutual_information_neighbours(
    spark: SparkSession, data_dir: str, neighbours: int = 3
) -> DataFrame:
    """Rank vehicle features by mutual information, using a k-nearest-neighbour estimator instead of binning."""
    labelled_df = label_binary_records(read_records(spark, data_dir, VEHICLE), VEHICLE)
    return association.knn_mutual_information(
        labelled_df, VEHICLE.numeric, VEHICLE.categorical, neighbours
    )
