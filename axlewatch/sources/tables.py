"""Input table schemas and readers. Table ``NAME`` is the Parquet file or folder ``data_dir/NAME.parquet``."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from axlewatch.profiles import (
    INPUT_FIELDS,
    PROFILES,
    RECORD_ID,
    Profile,
    is_numeric_type,
)
from axlewatch.sources import storage

METRICS = ("f1", "precision_score", "recall_score", "roc_auc", "accuracy")


def _fields(column_types: Mapping[str, str]) -> str:
    return ", ".join(
        f"`{name}` {dtype if is_numeric_type(dtype) else 'string'}"
        for name, dtype in column_types.items()
    )


def _fields_of_type(dtype: str, names: Iterable[str]) -> str:
    return _fields(dict.fromkeys(names, dtype))


def _record_schema(profile: Profile) -> str:
    return f"{RECORD_ID} bigint, {_fields(profile.columns)}"


METRICS_TYPE = f"struct<{_fields_of_type('double', METRICS)}>"
MODELS_TYPE = (
    "array<struct<model_name string, model_family string, hyperparams string, "
    f"{_fields_of_type('double', METRICS)}, winner boolean>>"
)

SCHEMAS = {
    **{profile.collection: _record_schema(profile) for profile in PROFILES},
    "prediction_log": (
        "log_id bigint, ts timestamp, profile_name string, vin string, "
        f"inputs struct<{_fields(INPUT_FIELDS)}>, score double, label int, status string"
    ),
    "score_requests": "request_id bigint, received_at timestamp, profile_name string, vin string, body string",
    "intake_forms": (
        "form_id bigint, submitted_at timestamp, entry_mode string, vin string, model_year string, make string, "
        "model_name string, engine_size string, vehicle_model string, fuel_type string, transmission_type string, "
        "reported_issues string, odometer_reading string, accident_history string, fuel_efficiency string, "
        "tire_condition string, brake_condition string, battery_status string"
    ),
    "vin_decodes": (
        "decode_id bigint, vin string, model_year string, make string, model_name string, body_class string, "
        "vehicle_type string, fuel_type_primary string, displacement_cc string, displacement_l string, "
        "transmission_style string, engine_cylinders string, error_code string, error_text string"
    ),
    "eval_predictions": (
        "run_id bigint, model_name string, trial_no int, fold int, true_label int, predicted_label int, "
        "class_scores array<double>"
    ),
    "registry_docs": (
        "doc_id bigint, doc_kind string, store_name string, profile_name string, created_at timestamp, "
        f"model_version string, sha256 string, promoted boolean, metrics {METRICS_TYPE}, models {MODELS_TYPE}"
    ),
    "stored_files": "file_path string, modified_at timestamp, file_text string",
    "repair_costs": (
        "cost_id bigint, trigger_code string, service string, cost_low double, cost_high double, "
        "hours_low double, hours_high double, notes string"
    ),
    "sensor_ranges": (
        "sensor_key string, profile_name string, sort_no int, sensor_label string, unit string, "
        "ok_low double, ok_high double, text_low string, text_high string, text_ok string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_records(spark: SparkSession, data_dir: str, profile: Profile) -> DataFrame:
    """Read a profile's records with the profile's declared schema."""
    return spark.read.schema(_record_schema(profile)).parquet(
        table_path(data_dir, profile.collection)
    )


def read_records_as_stored(
    spark: SparkSession, data_dir: str, profile: Profile
) -> DataFrame:
    """Read a profile's records with the schema inferred from the files, for use in validation."""
    return spark.read.parquet(table_path(data_dir, profile.collection))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a table as a Parquet file stream, including files that arrive with an old modification time."""
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    if storage.file_size(spark, path) is None:
        return reader.parquet(path)
    # The streaming file source requires a folder or a glob, so match a single file with a glob pattern.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
