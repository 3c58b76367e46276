"""Extract vehicle attributes from free-text VIN decoder output."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, lower, upper, when

from axlewatch.functions.core import first_match, let_bind
from axlewatch.functions.numbers import finite, parse_double, parse_int
from axlewatch.functions.text import non_empty, null_to_empty, trimmed

MIN_VIN_LENGTH = 11
UNKNOWN_MAKE = "UNKNOWN"

# Regex pattern per category. Order matters: the first match is used.
BODY_PATTERNS = {
    "Motorcycle": "motorcycle|motorbike|scooter",
    "Bus": "bus|coach",
    "Van": "van",
    "Truck": "pickup|truck|tractor",
    "SUV": "sport utility|suv|crossover|multi-purpose",
    "Car": "sedan|coupe|hatchback|convertible|wagon|roadster|car",
}
FUEL_PATTERNS = {
    "Electric": r"(?s)\A(?!.*hybrid).*(?:electric|bev)",
    "Diesel": "diesel",
    "Petrol": "gas|petrol|ethanol|flex",
}
TRANSMISSION_PATTERNS = {
    "Manual": "manual",
    "Automatic": "auto|cvt|dct|dsg",
}


def clean_vin(raw_vin: Column) -> Column:
    return upper(trimmed(raw_vin))


def normalize_make(make: Column) -> Column:
    """Trim and uppercase a vehicle make for reporting, returning null if it is blank."""
    return upper(non_empty(trimmed(make)))


def _match_category(text: Column, patterns: Mapping[str, str]) -> Column:
    def find_first_category(lowered: Column) -> Column:
        return first_match(
            (lowered.rlike(pattern), category) for category, pattern in patterns.items()
        )

    return let_bind(lower(text), find_first_category)


def body_category(body_class: Column, vehicle_type: Column) -> Column:
    return _match_category(
        concat_ws(" ", null_to_empty(body_class), null_to_empty(vehicle_type)),
        BODY_PATTERNS,
    )


def fuel_category(fuel: Column) -> Column:
    return _match_category(fuel, FUEL_PATTERNS)


def transmission_category(style: Column) -> Column:
    return _match_category(style, TRANSMISSION_PATTERNS)


def model_year(text: Column, earliest: int = 1) -> Column:
    return let_bind(
        let_bind(trimmed(text), parse_int),
        lambda year: when(year.between(earliest, 9999), year),
    )


def vehicle_age(year: Column, current_year: int) -> Column:
    """Return the years since the model year: 0 for future models, null if the year is missing."""
    return when(year > current_year, 0).otherwise(current_year - year)


def engine_size(cubic_centimetres: Column, litres: Column) -> Column:
    """Return the first positive displacement of the two, rounded to the nearest cubic centimetre."""
    cc_from_litres = let_bind(_positive_or_null(litres) * 1000, finite)
    return F.round(coalesce(_positive_or_null(cubic_centimetres), cc_from_litres))


def _positive_or_null(number: Column) -> Column:
    return let_bind(number, lambda value: when(value > 0, value))


def parse_decoder_number(text: Column) -> Column:
    return let_bind(trimmed(text), parse_double)
