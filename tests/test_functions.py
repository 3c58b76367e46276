"""Tests for column expressions against Python's parsers and formatters. The malformed inputs are synthetic."""

import csv
import json
import math
import random
import struct
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, unix_seconds

from axlewatch.functions import numbers, text, times, vin
from tests.support import evaluate_expression, utc


def _parse_json_object(body):
    def reject_constant(token):
        raise ValueError(token)

    try:
        parsed = json.loads(body, parse_constant=reject_constant)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def test_number_parsing_is_strict(spark):
    double_inputs = [
        " 1598 ",
        ".65",
        "-1",
        "2.4e3",
        "5.",
        "",
        "1,998",
        "2.0L",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "٣",
        "1\n",
        None,
    ]
    assert evaluate_expression(spark, numbers.parse_double, double_inputs) == [
        1598,
        0.65,
        -1,
        2400,
        5,
        *[None] * 11,
    ]
    int_inputs = [
        "3.0",
        "1e3",
        "-2147483648",
        "2147483647",
        "2147483648",
        "2.5",
        "1e999",
    ]
    assert evaluate_expression(spark, numbers.parse_int, int_inputs) == [
        3,
        1000,
        -(2**31),
        2**31 - 1,
        None,
        None,
        None,
    ]


def test_one_decimal_matches_python_float_rounding(spark):
    rng = random.Random(3)
    values = [i / 100 for i in range(3000)] + [
        rng.uniform(0, 10 ** rng.randint(0, 18)) for _ in range(2000)
    ]
    assert evaluate_expression(spark, numbers.one_decimal, values, "double") == [
        f"{value:.1f}" for value in values
    ]


def test_with_thousands_truncates_and_adds_separators(spark):
    values = [12345.9, -0.5, -0.0, 999.999, -1234567.8, 1e15]
    assert evaluate_expression(spark, numbers.with_thousands, values, "double") == [
        f"{int(value):,}" for value in values
    ]


def test_plain_decimal_returns_shortest_round_trip_representation(spark):
    rng = random.Random(4)
    values = [92.0, -0.0, 1e-7, -2.5e-5, 1e22, 2e23, 12345678.9, 0.1 + 0.2]
    values += [rng.uniform(-1, 1) * 10 ** rng.randint(-9, 14) for _ in range(5000)]
    assert evaluate_expression(spark, numbers.plain_decimal, values, "double") == [
        f"{Decimal(repr(value + 0.0)).normalize():f}" for value in values
    ]

    extreme_values = list(
        filter(math.isfinite, struct.unpack("300d", rng.randbytes(2400)))
    )
    for value, formatted in zip(
        extreme_values,
        evaluate_expression(spark, numbers.plain_decimal, extreme_values, "double"),
    ):
        assert float(formatted) == value and "e" not in formatted.lower()


def test_digamma_matches_harmonic_numbers(spark):
    arguments = [1, 2, 3, 10, 1000]
    expected = [sum(1 / k for k in range(1, n)) - 0.5772156649015329 for n in arguments]
    assert evaluate_expression(
        spark, numbers.digamma, arguments, "bigint"
    ) == pytest.approx(expected, abs=1e-8)


def test_trims_unicode_whitespace(spark):
    padded = ["\N{IDEOGRAPHIC SPACE} a b\xa0\n", "\N{ZERO WIDTH SPACE}", None]
    assert evaluate_expression(spark, text.trimmed, padded) == [
        "a b",
        "\N{ZERO WIDTH SPACE}",
        "",
    ]


def test_parse_run_timestamp_requires_valid_datetime(spark):
    run_names = [
        "03_08_2026_02_30_00",
        "02_29_2025_00_00_00",
        "01_01_2026_24_00_00",
        "01_01_2026_00_00_60",
        "01_01_2026_00_00_00\n",
        "x",
    ]
    epoch_seconds = evaluate_expression(
        spark, lambda name: unix_seconds(times.parse_run_timestamp(name)), run_names
    )
    assert epoch_seconds == [utc(2026, 3, 8, 2, 30).timestamp(), *[None] * 5]


@pytest.mark.parametrize(
    ("window", "hours"),
    [
        ("7d", 168),
        (" 12H ", 12),
        ("d", 168),
        ("h", 24),
        ("", 168),
        ("5x", 168),
        ("0d", 0),
    ],
)
def test_parse_window_returns_lookback_duration(window, hours):
    assert times.parse_window(window) == timedelta(hours=hours)


@pytest.mark.parametrize("window", ["xd", "1.5h", "1_0d"])
def test_parse_window_rejects_non_integer_values(window):
    with pytest.raises(ValueError):
        times.parse_window(window)


def test_first_matching_category_takes_precedence(spark):
    assert evaluate_expression(
        spark,
        lambda body: vin.body_category(body, lit("TRUCK")),
        ["SUV", "Caravan", None],
    ) == ["Truck", "Van", "Truck"]
    assert evaluate_expression(
        spark, vin.fuel_category, ["Hybrid Electric", "Natural Gas", "BEV", None]
    ) == [None, "Petrol", "Electric", None]
    assert evaluate_expression(
        spark, vin.transmission_category, ["Automated Manual", "DSG", ""]
    ) == ["Manual", "Automatic", None]
