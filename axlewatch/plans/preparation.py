"""Jobs that prepare training data: individual preprocessing steps and the full pipeline for each profile."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, octet_length

from axlewatch.functions.core import string_array_literal
from axlewatch.functions.numbers import finite
from axlewatch.learning.preparation import PreparedDataset, encode_all, prepare
from axlewatch.operators import neighbours, sampling
from axlewatch.operators.cleaning import cap_outliers, clean_records, fill_missing_text
from axlewatch.operators.encoding import (
    Encoding,
    one_hot_encode,
    fit_categories,
    ordinal_encode,
    compute_robust_scales,
)
from axlewatch.operators.lookup import lookup_join
from axlewatch.operators.ordering import with_running_aggregates
from axlewatch.operators.oversampling import NEIGHBOURS, synthetic_rows
from axlewatch.operators.quantiles import exact_quartiles
from axlewatch.profiles import CARS, ENGINE, GRADES, RECORD_ID, VEHICLE, Profile
from axlewatch.session import materialize
from axlewatch.sources import storage
from axlewatch.sources.tables import read_records, read_records_as_stored, read_table
from axlewatch.sources.workspace import Workspace


def _read_logged_requests(
    spark: SparkSession, data_dir: str, profile: Profile
) -> DataFrame:
    """Read a profile's logged requests as ``log_id`` plus one column per request field."""
    log_df = read_table(spark, data_dir, "prediction_log").filter(
        col("profile_name") == profile.name
    )
    return log_df.select(
        "log_id", *[f"inputs.{name}" for name in profile.request_fields]
    )


def _save_and_reload_encoding(
    spark: SparkSession, out_dir: str | None, profile: Profile, encoding: Encoding
) -> Encoding:
    """Save an encoding as an artifact of a new run and return the reloaded copy."""
    path = Workspace(spark, out_dir).start_run(profile.name).artifact("encoding.json")
    storage.write_json(spark, path, asdict(encoding))
    return Encoding(**storage.read_json(spark, path))


def clean_vehicle_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate vehicle records and fill missing values with zero."""
    return clean_records(read_records(spark, data_dir, VEHICLE))


def cap_outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip each vehicle measurement to the range [Q1 - 1.5 * IQR, Q3 + 1.5 * IQR]."""
    measurement_cols = [finite(col(name)).alias(name) for name in VEHICLE.measurements]
    records_df = read_records(spark, data_dir, VEHICLE).select(
        RECORD_ID, *measurement_cols
    )
    return cap_outliers(records_df, exact_quartiles(records_df, VEHICLE.measurements))


def split_train_test(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a stratified 80/20 train/test split of the raw vehicle records."""
    label = coalesce(VEHICLE.target, lit(0))
    records_df = read_records(spark, data_dir, VEHICLE).withColumn("label", label)
    split_df, stratified = sampling.split_by_label(records_df, RECORD_ID)
    stored_df = (
        Workspace(spark, out_dir)
        .table("vehicle_split", partition_by=["split"])
        .replace(split_df)
    )
    return stored_df.select(
        RECORD_ID, "label", lit(stratified).alias("stratified"), "split"
    )


def stratified_kfold(spark: SparkSession, data_dir: str, folds: int = 3) -> DataFrame:
    """Assign the raw car records to shuffled folds, stratified by maintenance type."""
    records_df = read_records(spark, data_dir, CARS).select(
        RECORD_ID, fill_missing_text(col(CARS.target)).alias("label")
    )
    return sampling.fold_by_label(records_df, RECORD_ID, folds)


def encode_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode vehicle condition grades from worst to best, mapping unknown values to -1."""
    encoded_cols = [
        ordinal_encode(col(name), grades).alias(name) for name, grades in GRADES.items()
    ]
    return read_records(spark, data_dir, VEHICLE).select(RECORD_ID, *encoded_cols)


def encode_onehot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the categories of the nominal vehicle columns, then one-hot encode logged requests."""
    encoding = Encoding(
        categories=fit_categories(
            read_records(spark, data_dir, VEHICLE), VEHICLE.nominal
        )
    )
    categories = _save_and_reload_encoding(spark, out_dir, VEHICLE, encoding).categories
    encoded_cols = [
        one_hot_encode(col(name), values, "int").alias(name)
        for name, values in categories.items()
    ]
    return _read_logged_requests(spark, data_dir, VEHICLE).select(
        "log_id", *encoded_cols
    )


def encode_label(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Fit and save a label encoding of the maintenance types, then apply it to logged car requests.

    A type absent from the training data is flagged as ``unseen``, or raises ``ValueError`` in ``strict`` mode.
    """
    class_name = fill_missing_text(col(CARS.target)).alias("class_name")
    class_names_df = read_records(spark, data_dir, CARS).select(class_name).distinct()
    indexed_df = with_running_aggregates(
        class_names_df, [], [col("class_name")], sums={"class_no": lit(1)}
    )
    table = Workspace(spark, out_dir).table("car_classes")
    classes_df = table.replace(
        indexed_df.withColumn("class_no", col("class_no").cast("int"))
    )
    lookup_bytes = (
        classes_df.agg(F.sum(octet_length("class_name") + 32)).first()[0] or 0
    )
    requests_df = _read_logged_requests(spark, data_dir, CARS).select(
        "log_id", class_name
    )
    encoded_df = lookup_join(
        requests_df,
        classes_df,
        "class_name",
        spread_by="log_id",
        lookup_bytes=lookup_bytes,
    ).select(
        "log_id", "class_name", "class_no", col("class_no").isNull().alias("unseen")
    )
    if strict and (unseen_row := encoded_df.filter("unseen").first()):
        raise ValueError(
            f"log row {unseen_row.log_id} has the unseen class {unseen_row.class_name!r}"
        )
    return encoded_df


def scale_robust(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a robust scaler (median and IQR) for each engine sensor, then scale the logged readings."""
    quartiles = exact_quartiles(read_records(spark, data_dir, ENGINE), ENGINE.numeric)
    encoding = _save_and_reload_encoding(
        spark, out_dir, ENGINE, Encoding(scales=compute_robust_scales(quartiles))
    )
    scaled_cols = [
        encoding.scaled(name, col(name)).alias(name) for name in ENGINE.numeric
    ]
    return _read_logged_requests(spark, data_dir, ENGINE).select("log_id", *scaled_cols)


def encode_logged_vehicles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the full vehicle encoding, then use the reloaded copy to vectorize logged requests."""
    encoding = _save_and_reload_encoding(
        spark,
        out_dir,
        VEHICLE,
        Encoding.fit(read_records(spark, data_dir, VEHICLE), VEHICLE),
    )
    return _read_logged_requests(spark, data_dir, VEHICLE).select(
        "log_id", encoding.features().alias("features")
    )


def _find_minority_neighbours(
    spark: SparkSession, data_dir: str, profile: Profile, search_extent: float
) -> DataFrame:
    dataset = encode_all(read_records(spark, data_dir, profile), profile)
    minority_label = min((1, 0), key=lambda label: dataset.sizes.get(label, 0))
    minority_df = dataset.rows.filter(col("label") == minority_label).select(
        "id", "features"
    )
    neighbours_df = neighbours.nearest_neighbours(
        minority_df, NEIGHBOURS, search_extent
    )
    return neighbours.neighbour_pairs(neighbours_df).withColumnRenamed("id", RECORD_ID)


def smote_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact five nearest neighbours of each minority-class engine record within its class."""
    return _find_minority_neighbours(spark, data_dir, ENGINE, neighbours.EXACT)


def smote_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours of each minority-class vehicle record within its class.

    The search uses the full encoded feature space but skips distant cells, so it misses a few true neighbours.
    """
    return _find_minority_neighbours(spark, data_dir, VEHICLE, neighbours.APPROXIMATE)


def smote_oversample(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Balance the two engine classes with SMOTE, write the balanced table and return the synthetic rows."""
    dataset = encode_all(read_records(spark, data_dir, ENGINE), ENGINE)
    encoded_df = materialize(dataset.rows)
    synthetic_df = synthetic_rows(encoded_df, dataset.sizes)
    balanced_df = (
        Workspace(spark, out_dir)
        .table("balanced_engine_records")
        .replace(synthetic_df.unionByName(encoded_df, allowMissingColumns=True))
    )
    return balanced_df.filter(col("parent_id").isNotNull()).drop("id")


def _prepare_records(
    spark: SparkSession, data_dir: str, out_dir: str | None, profile: Profile
) -> PreparedDataset:
    run = Workspace(spark, out_dir).start_run(profile.name)
    return prepare(read_records_as_stored(spark, data_dir, profile), profile, run)


def transform_vehicle_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the vehicle train and test tables after cleaning, feature selection, capping, encoding and oversampling.

    Synthetic rows are written to the train table but not returned.
    """
    prepared = _prepare_records(spark, data_dir, out_dir, VEHICLE)
    feature_names = string_array_literal(prepared.train.encoding.feature_names).alias(
        "feature_names"
    )
    return prepared.encoded.select(
        RECORD_ID, "split", "label", feature_names, "features"
    )


def transform_car_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the car train and test tables after cleaning, scaling sensors and label-encoding maintenance types."""
    prepared = _prepare_records(spark, data_dir, out_dir, CARS)
    class_name = get(string_array_literal(prepared.train.classes), col("label")).alias(
        "class_name"
    )
    return prepared.encoded.select(RECORD_ID, "split", class_name, "label", "features")


def transform_engine_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the engine train and test tables after cleaning, scaling and oversampling.

    Synthetic rows are not returned.
    """
    return _prepare_records(spark, data_dir, out_dir, ENGINE).encoded
