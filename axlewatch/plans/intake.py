"""Service desk jobs that process intake forms, VINs and VIN decoder responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, when

from axlewatch.functions.times import AS_OF
from axlewatch.functions.vin import parse_decoder_number
from axlewatch.operators import intake
from axlewatch.profiles import VEHICLE
from axlewatch.sources.quarantine import (
    AREA_COLUMN,
    accepted,
    filter_quarantined,
    with_area,
)
from axlewatch.sources.tables import read_table
from axlewatch.sources.workspace import Workspace

# Makes shown first in the dropdown lists.
CURATED_MAKES = (
    "Orvanta",
    "Kelbrook",
    "Tessmark",
    "Vondrey",
    "Quillara",
    "Élvarro",
    "Dunmarsh Works",
)
NUMERIC_DECODER_FIELDS = [
    "model_year",
    "displacement_cc",
    "displacement_l",
    "engine_cylinders",
]


def _read_intake_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "intake_forms")


def _read_vin_decodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vin_decodes")


def incomplete_forms(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine and return forms with blank mandatory fields, writing complete forms to a separate partition."""
    forms_df = _read_intake_forms(spark, data_dir).withColumn(
        "missing_fields", intake.missing_fields()
    )
    validated_df = forms_df.withColumn(
        "reason", when(size("missing_fields") > 0, "incomplete")
    )
    stored_df = (
        Workspace(spark, out_dir)
        .table("complete_forms", partition_by=[AREA_COLUMN])
        .replace(with_area(validated_df))
    )
    return filter_quarantined(stored_df).select(
        "form_id", "entry_mode", "missing_fields"
    )


def vin_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Normalise each entered VIN, join it to its latest decode, and quarantine forms without a valid match."""
    matched_df = intake.match_vins(
        _read_intake_forms(spark, data_dir), _read_vin_decodes(spark, data_dir)
    )
    validated_df = matched_df.withColumn(
        "reason", when(col("outcome") != "accepted", col("outcome"))
    )
    stored_df = (
        Workspace(spark, out_dir)
        .table("vin_forms", partition_by=[AREA_COLUMN])
        .replace(with_area(validated_df))
    )
    return stored_df.select("form_id", "clean_vin", "outcome", "decode_id")


def vin_features(
    spark: SparkSession, data_dir: str, current_year: int = AS_OF.year
) -> DataFrame:
    """Extract year, age, engine size, body category, fuel and transmission from each decode's free-text fields."""
    attribute_cols = [
        column.alias(name)
        for name, column in intake.decoded_attributes(current_year).items()
    ]
    return _read_vin_decodes(spark, data_dir).select("decode_id", *attribute_cols)


def coerce_numeric_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot and parse the numeric decoder fields, dropping missing or unparseable values."""
    unpivoted_df = _read_vin_decodes(spark, data_dir).unpivot(
        "decode_id", NUMERIC_DECODER_FIELDS, "field", "text"
    )
    return unpivoted_df.select(
        "decode_id", "field", parse_decoder_number(col("text")).alias("number")
    ).dropna()


def make_catalog(
    spark: SparkSession, data_dir: str, curated_makes: Sequence[str] = CURATED_MAKES
) -> DataFrame:
    """Build the manual form's dropdown options: models by make and year, with curated makes flagged."""
    return intake.model_catalog(_read_vin_decodes(spark, data_dir), curated_makes)


def store_intake_requests(
    workspace: Workspace, data_dir: str, current_year: int
) -> DataFrame:
    """Store each form as a request or quarantine it, and return the accepted requests with their timestamp and VIN."""
    spark = workspace.spark
    validated_df = intake.forms_to_requests(
        _read_intake_forms(spark, data_dir),
        _read_vin_decodes(spark, data_dir),
        current_year,
    )
    return accepted(
        workspace.table("intake_requests", partition_by=[AREA_COLUMN]).replace(
            with_area(validated_df)
        )
    )


def intake_to_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    current_year: int = AS_OF.year,
) -> DataFrame:
    """Convert forms to complete vehicle requests, using attributes from the decoded VIN or the manual entry."""
    requests_df = store_intake_requests(
        Workspace(spark, out_dir), data_dir, current_year
    )
    return requests_df.select("form_id", *VEHICLE.request_fields)
