"""Map vehicle condition flags to a recommended service and its price."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import array_position, get, isnan, lower, when

from axlewatch.functions.core import json_literal, string_array_literal

HIGH_ODOMETER_KM = 150_000
OLD_VEHICLE_YEARS = 10
MANY_ISSUES_THRESHOLD = 3
MULTIPLE_FLAGS_THRESHOLD = 3

# All trigger codes, highest priority first.
TRIGGER_PRIORITY = (
    "multiple_flags",
    "brake_worn_severe",
    "battery_weak_severe",
    "brake_worn",
    "tire_worn",
    "battery_weak",
    "high_mileage_trans",
    "engine_age",
    "high_mileage_routine",
    "default",
)
# Derived codes and the flags each one requires.
COMBINED_CODES = {
    "brake_worn_severe": {"brake_worn", "engine_age"},
    "battery_weak_severe": {"battery_weak", "many_issues"},
    "high_mileage_routine": {"model_says_so"},
    "default": set(),
}
AMOUNT_FIELDS = ("cost_low", "cost_high", "hours_low", "hours_high")


class Price(NamedTuple):
    service: str | None
    cost_low: float | None
    cost_high: float | None
    hours_low: float | None
    hours_high: float | None
    notes: str | None


_PRICE_TYPE = f"struct<service string, {', '.join(f'{amount} double' for amount in AMOUNT_FIELDS)}, notes string>"


def _build_flag_conditions(inputs: Column) -> dict[str, Column]:
    odometer = inputs["odometer_reading"]
    return {
        "brake_worn": lower(inputs["brake_condition"]).contains("worn"),
        "tire_worn": lower(inputs["tire_condition"]).contains("worn"),
        "battery_weak": lower(inputs["battery_status"]).contains("weak"),
        "high_mileage_trans": (odometer > HIGH_ODOMETER_KM) & ~isnan(odometer),
        "engine_age": inputs["vehicle_age"] > OLD_VEHICLE_YEARS,
    }


def flag_count(inputs: Column) -> Column:
    """Count the flags raised by a struct of vehicle inputs, including flags with no price."""
    return sum(
        when(condition, 1).otherwise(0)
        for condition in _build_flag_conditions(inputs).values()
    )


def _select_service_code(flags: set[str], prices: Mapping[str, Price]) -> str:
    applicable = flags | {
        code
        for code, required_flags in COMBINED_CODES.items()
        if required_flags <= flags
    }
    if len(flags - {"many_issues", "model_says_so"}) >= MULTIPLE_FLAGS_THRESHOLD:
        applicable.add("multiple_flags")
    return next(
        (code for code in TRIGGER_PRIORITY if code in applicable and code in prices),
        next(iter(prices)),
    )


def trigger_code(inputs: Column, score: Column, prices: Mapping[str, Price]) -> Column:
    """Return the highest-priority applicable code with a price, falling back to the first code in ``prices``.

    The result depends on seven boolean flags, so all combinations are precomputed into a lookup table
    indexed by each row's bitmask.
    """
    checks = {
        **_build_flag_conditions(inputs),
        "many_issues": inputs["reported_issues"] >= MANY_ISSUES_THRESHOLD,
        "model_says_so": (score >= 0.5) & ~isnan(score),
    }
    combinations = (
        {name for bit, name in enumerate(checks) if mask >> bit & 1}
        for mask in range(2 ** len(checks))
    )
    row_mask = sum(
        when(condition, 2**bit).otherwise(0)
        for bit, condition in enumerate(checks.values())
    )
    return get(
        string_array_literal(
            _select_service_code(flags, prices) for flags in combinations
        ),
        row_mask,
    )


def price_of(code: Column, prices: Mapping[str, Price]) -> Column:
    """Look up the price for a code as a struct with the fields of ``Price``."""
    price_table = json_literal(
        [price._asdict() for price in prices.values()], f"array<{_PRICE_TYPE}>"
    )
    return get(
        price_table, array_position(string_array_literal(prices), code).cast("int") - 1
    )
