"""Validate raw scoring requests against their profile's schema and parse them into typed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    get,
    lit,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from axlewatch.functions import json_text
from axlewatch.functions.core import (
    json_literal,
    first_match,
    string_array_literal,
    let_bind,
)
from axlewatch.functions.numbers import finite, to_exact_int
from axlewatch.profiles import PROFILES, Profile, is_numeric_type

ENVELOPE_COLUMNS = ("request_id", "received_at", "profile_name", "vin")


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Return one row per request with its ``deliveries`` count. Duplicates are combined before the shuffle."""
    return requests.groupBy(*ENVELOPE_COLUMNS, "body").agg(
        count("*").alias("deliveries")
    )


def _cast_tagged_value(value: Column, kind: Column) -> Column:
    """Cast a tagged value to a ``number``/``text`` struct, or null if it is missing or invalid for type ``kind``."""

    def build_struct(number: Column, text: Column) -> Column:
        return struct(
            number.cast("double").alias("number"), text.cast("string").alias("text")
        )

    def wrap_text(text: Column) -> Column:
        return when(text.isNotNull(), build_struct(lit(None), text))

    def wrap_valid_number(number: Column) -> Column:
        validated = when(kind == "int", to_exact_int(number)).otherwise(finite(number))
        return when(validated.isNotNull(), build_struct(number, lit(None)))

    rules = [
        (value.isNull(), None),
        (kind == "string", let_bind(json_text.as_text(value), wrap_text)),
    ]
    return first_match(rules, let_bind(json_text.as_number(value), wrap_valid_number))


def check_requests(
    requests: DataFrame, profiles: Sequence[Profile] = PROFILES
) -> DataFrame:
    """Parse each body once and add the request fields of ``profiles``, plus ``bad_fields`` and ``outcome``.

    Invalid requests get a ``reason`` and retain their ``body``. Fields belonging to other profiles are
    null even if present in the body.
    """
    field_types = {
        name: dtype
        for profile in profiles
        for name, dtype in profile.request_fields.items()
    }
    # Map each profile to the full list of field names, with nulls for the fields it does not define.
    field_masks = {
        profile.name: [
            name if name in profile.request_fields else None for name in field_types
        ]
        for profile in profiles
    }
    profile_fields = json_literal(field_masks, "map<string,array<string>>")[
        col("profile_name")
    ]

    parsed = col("parsed")
    values = col("values")
    is_invalid = col("outcome") != "valid"
    typed_values = zip_with(
        json_text.members_at(parsed, profile_fields),
        string_array_literal(field_types.values()),
        _cast_tagged_value,
    )
    invalid_fields = F.filter(
        profile_fields,
        lambda name, index: name.isNotNull() & get(values, index).isNull(),
    )
    field_columns = {
        name: values[index]["number" if is_numeric_type(dtype) else "text"].cast(dtype)
        for index, (name, dtype) in enumerate(field_types.items())
    }
    outcome = (
        when(profile_fields.isNull(), "unknown_profile")
        .when(values.isNull(), "bad_body")
        .when(size("bad_fields") > 0, "bad_fields")
        .otherwise("valid")
    )
    return (
        requests.withColumn("parsed", json_text.parse_object(col("body")))
        .withColumn("values", when(parsed.isNotNull(), typed_values))
        .withColumns(
            {
                **field_columns,
                "bad_fields": when(values.isNull(), string_array_literal([])).otherwise(
                    sort_array(invalid_fields)
                ),
            }
        )
        .withColumn("outcome", outcome)
        .withColumn("reason", when(is_invalid, concat_ws(" ", "outcome", "bad_fields")))
        .withColumn("body", when(is_invalid, col("body")))
        .drop("parsed", "values")
    )
