"""Validate service-desk forms and enrich them with VIN decoder results."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    length,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from axlewatch.functions import vin
from axlewatch.functions.core import first_match, matching_condition_names, let_bind
from axlewatch.functions.numbers import parse_double, parse_int
from axlewatch.functions.text import is_blank, non_empty, null_to_empty, trimmed
from axlewatch.operators.lookup import lookup_join
from axlewatch.operators.ordering import first_per_group
from axlewatch.profiles import VEHICLE

# Mandatory form fields, for all forms and per entry mode.
ALWAYS_MANDATORY = (
    "odometer_reading",
    "fuel_efficiency",
    "tire_condition",
    "brake_condition",
    "battery_status",
)
MANDATORY_BY_MODE = {
    "manual": (
        "model_year",
        "make",
        "model_name",
        "engine_size",
        "vehicle_model",
        "fuel_type",
        "transmission_type",
    ),
    "vin": ("vin",),
}
# Default request values for attributes that the decoder does not return.
DECODER_DEFAULTS = {
    "vehicle_age": 0,
    "engine_size": 0.0,
    "vehicle_model": "Car",
    "fuel_type": "Petrol",
    "transmission_type": "Automatic",
}


def missing_fields() -> Column:
    """Return the names of the mandatory fields that are blank in a form."""
    blank_checks = {name: is_blank(col(name)) for name in ALWAYS_MANDATORY}
    for mode, names in MANDATORY_BY_MODE.items():
        blank_checks |= {
            name: (col("entry_mode") == mode) & is_blank(col(name)) for name in names
        }
    return matching_condition_names(blank_checks)


def decoded_attributes(current_year: int) -> dict[str, Column]:
    """Return expressions that derive vehicle attributes from a ``vin_decodes`` row."""
    year = vin.model_year(col("model_year"))
    return {
        "model_year": year,
        "vehicle_age": vin.vehicle_age(year, current_year),
        "make": null_to_empty(col("make")),
        "model_name": null_to_empty(col("model_name")),
        "engine_size": vin.engine_size(
            *(
                vin.parse_decoder_number(col(name))
                for name in ("displacement_cc", "displacement_l")
            )
        ),
        "vehicle_model": vin.body_category(col("body_class"), col("vehicle_type")),
        "fuel_type": vin.fuel_category(col("fuel_type_primary")),
        "transmission_type": vin.transmission_category(col("transmission_style")),
    }


def _get_latest_decodes(decodes_df: DataFrame, *columns: Column) -> DataFrame:
    """Select ``columns`` from the latest decode per VIN, so duplicate decodes cannot cause join fan-out."""
    with_vin_df = decodes_df.filter(col("vin").isNotNull()).select(
        "vin", "decode_id", *columns
    )
    return first_per_group(with_vin_df, ["vin"], [desc("decode_id")])


def makes_by_vin(decodes_df: DataFrame) -> DataFrame:
    return _get_latest_decodes(
        decodes_df, vin.normalize_make(col("make")).alias("make")
    ).drop("decode_id")


def with_make(log_df: DataFrame, decodes_df: DataFrame) -> DataFrame:
    """Add ``make`` to each log row. Test benches and rows without a VIN heavily skew the join key."""
    return lookup_join(
        log_df, makes_by_vin(decodes_df), "vin", spread_by="log_id"
    ).fillna({"make": vin.UNKNOWN_MAKE})


def match_vins(
    forms_df: DataFrame, decodes_df: DataFrame, *decoded_cols: Column
) -> DataFrame:
    """Return the forms entered by VIN, adding ``clean_vin``, ``outcome``, ``decode_id`` and ``decoded_cols``."""
    is_recognized = (null_to_empty(col("make")) != "") | (
        null_to_empty(col("model_year")) != ""
    )
    latest_decodes_df = _get_latest_decodes(
        decodes_df.filter(length("vin") >= vin.MIN_VIN_LENGTH),
        is_recognized.alias("recognized"),
        *decoded_cols,
    ).withColumnRenamed("vin", "clean_vin")
    vin_forms_df = forms_df.filter(col("entry_mode") == "vin").withColumn(
        "clean_vin", vin.clean_vin(col("vin"))
    )
    outcome = first_match(
        [
            (length("clean_vin") < vin.MIN_VIN_LENGTH, "too_short"),
            (col("decode_id").isNull(), "not_decoded"),
            (col("recognized"), "accepted"),
        ],
        "unrecognized",
    )
    joined_df = lookup_join(
        vin_forms_df, latest_decodes_df, "clean_vin", spread_by="form_id"
    )
    return joined_df.withColumn("outcome", outcome).drop("recognized")


def _parse_form_field(
    name: str, parser: Callable[[Column], Column] = non_empty
) -> Column:
    """Trim a form field once and apply ``parser``. The default parser returns the text, or null if blank."""
    return let_bind(trimmed(col(name)), parser)


def _count(text: Column) -> Column:
    return when(text == "", 0).otherwise(parse_int(text))


def forms_to_requests(
    forms_df: DataFrame, decodes_df: DataFrame, current_year: int
) -> DataFrame:
    """Convert each form to a vehicle request, setting ``reason`` if it cannot be scored.

    Only forms entered by VIN are joined to the decoder results.
    """
    attributes = decoded_attributes(current_year)
    decoded = struct(
        *[
            coalesce(attributes[name], lit(default)).alias(name)
            for name, default in DECODER_DEFAULTS.items()
        ]
    )
    condition_fields = {
        **{
            name: _parse_form_field(name, _count)
            for name in ("reported_issues", "accident_history")
        },
        **{
            name: _parse_form_field(name, parse_double)
            for name in ("odometer_reading", "fuel_efficiency")
        },
        **{name: _parse_form_field(name) for name in VEHICLE.ordinal},
    }
    forms_df = forms_df.withColumns(condition_fields)

    vin_df = match_vins(forms_df, decodes_df, decoded.alias("decoded")).select(
        "form_id",
        "submitted_at",
        col("clean_vin").alias("vin"),
        *condition_fields,
        "decoded.*",
        when(col("outcome") != "accepted", concat(lit("vin "), "outcome")).alias(
            "reason"
        ),
    )
    blank_fields = matching_condition_names(
        {name: is_blank(col(name)) for name in ("make", "model_name")}
    )
    manual_df = forms_df.filter(col("entry_mode") != "vin").select(
        "form_id",
        "submitted_at",
        lit(None).cast("string").alias("vin"),
        *condition_fields,
        vin.vehicle_age(
            vin.model_year(col("model_year"), earliest=0), current_year
        ).alias("vehicle_age"),
        _parse_form_field("engine_size", parse_double).alias("engine_size"),
        *[_parse_form_field(name).alias(name) for name in VEHICLE.nominal],
        when(col("entry_mode") != "manual", "unknown entry mode")
        .otherwise(_bad_fields_reason(blank_fields))
        .alias("reason"),
    )
    null_fields = matching_condition_names(
        {name: col(name).isNull() for name in VEHICLE.request_fields}
    )
    reason = coalesce("reason", _bad_fields_reason(null_fields)).alias("reason")
    return vin_df.unionByName(manual_df).select(
        "form_id", "submitted_at", "vin", *VEHICLE.request_fields, reason
    )


def _bad_fields_reason(fields: Column) -> Column:
    return let_bind(
        fields,
        lambda names: when(size(names) > 0, concat_ws(" ", lit("bad_fields"), names)),
    )


def model_catalog(decodes_df: DataFrame, curated_makes: Sequence[str]) -> DataFrame:
    """Return the distinct ``model_names`` per make and model year, using 0 for an unknown year."""
    year = when(
        col("model_year").rlike(r"\A[0-9]{4}\z"), col("model_year").try_cast("int")
    ).otherwise(0)
    return (
        decodes_df.filter(col("make") != "")
        .select(
            "make",
            year.alias("model_year"),
            non_empty(col("model_name")).alias("model_name"),
        )
        .distinct()
        .groupBy("make", "model_year")
        .agg(sort_array(collect_list("model_name")).alias("model_names"))
        .withColumn("curated", col("make").isin(list(curated_makes)))
    )
