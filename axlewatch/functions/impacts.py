"""Rule-based explanations for vehicle predictions. A positive contribution indicates a need for maintenance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, least, lit, sort_array, struct, when

from axlewatch.functions.core import first_match
from axlewatch.functions.numbers import (
    clamp,
    finite_or_zero,
    one_decimal,
    with_thousands,
)
from axlewatch.functions.text import trimmed

# Contribution per condition grade; unrecognized grades contribute 0.
GRADE_CONTRIBUTIONS = {
    "brake_condition": {"Worn Out": 0.38, "Good": -0.05, "New": -0.18},
    "tire_condition": {"Worn Out": 0.24, "Good": -0.04, "New": -0.12},
    "battery_status": {"Weak": 0.22, "Good": -0.03, "Strong": -0.15},
}
# Contribution formula per numeric feature.
MEASUREMENT_CONTRIBUTIONS = {
    "odometer_reading": lambda km: clamp((km - 100_000) / 200_000, -0.2, 0.32),
    "vehicle_age": lambda years: clamp((years - 6) * 0.035, -0.1, 0.26),
    "reported_issues": lambda count: least(count * 0.08, lit(0.28)),
    "accident_history": lambda count: least(count * 0.07, lit(0.18)),
    "fuel_efficiency": lambda km_per_litre: clamp(
        (14 - km_per_litre) * 0.02, -0.12, 0.14
    ),
}
TOP_REASONS = 5
RULE_ORDER = (*GRADE_CONTRIBUTIONS, *MEASUREMENT_CONTRIBUTIONS)


def rule_inputs(inputs: Column) -> Column:
    """Build the input struct for this module: trim grades and replace null or non-finite numbers with 0."""
    return struct(
        *[trimmed(inputs[name]).alias(name) for name in GRADE_CONTRIBUTIONS],
        *[
            finite_or_zero(inputs[name]).alias(name)
            for name in MEASUREMENT_CONTRIBUTIONS
        ],
    )


def _feature_contribution(feature: str, value: Column) -> Column:
    if feature in GRADE_CONTRIBUTIONS:
        return first_match(
            [
                (value == grade, amount)
                for grade, amount in GRADE_CONTRIBUTIONS[feature].items()
            ],
            0.0,
        )
    return MEASUREMENT_CONTRIBUTIONS[feature](value)


def rank_impacts(values: Column) -> Column:
    """Return structs with ``feature`` and ``contribution``, sorted by descending absolute contribution.

    Ties follow rule order. Fuel efficiency is excluded unless it is positive, since 0 means "not measured".
    """
    efficiency_missing = values["fuel_efficiency"] <= 0
    impacts = []
    for position, feature in enumerate(RULE_ORDER):
        contribution = _feature_contribution(feature, values[feature])
        sort_key = 0.0 - F.abs(contribution)
        if feature == "fuel_efficiency":
            sort_key = when(efficiency_missing, 1.0).otherwise(sort_key)
        impacts.append(
            struct(
                sort_key.alias("weakness"),
                lit(position).alias("position"),
                lit(feature).alias("feature"),
                contribution.alias("contribution"),
            )
        )
    return F.slice(
        sort_array(array(*impacts)), 1, len(impacts) - efficiency_missing.cast("int")
    )


def value_text(feature: Column, values: Column) -> Column:
    """Format a feature's value for display next to its contribution."""
    formatted_values = {
        **{name: values[name] for name in GRADE_CONTRIBUTIONS},
        "odometer_reading": concat(
            with_thousands(values["odometer_reading"]), lit(" km")
        ),
        "vehicle_age": concat(values["vehicle_age"].cast("int"), lit(" yrs")),
        "reported_issues": values["reported_issues"].cast("int").cast("string"),
        "accident_history": values["accident_history"].cast("int").cast("string"),
        "fuel_efficiency": concat(one_decimal(values["fuel_efficiency"]), lit(" km/l")),
    }
    return first_match(
        (feature == name, text) for name, text in formatted_values.items()
    )


def direction(contribution: Column) -> Column:
    return when(contribution >= 0, "+").otherwise("-")
