"""Helpers for UTC dates, run names and lookback windows, all independent of the session time zone."""

from __future__ import annotations

import re
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    timestamp_seconds,
    translate,
    try_make_timestamp,
    unix_date,
    unix_seconds,
    when,
)

# Default reference time for jobs, fixed so that results are reproducible.
AS_OF = datetime(2026, 1, 31, tzinfo=UTC)

RUN_NAME_FORMAT = "%m_%d_%Y_%H_%M_%S"
VERSION_FORMAT = "v%Y.%m.%d-%H%M"
_RUN_NAME_PATTERN = (
    r"\A[0-9]{2}_[0-9]{2}_(?!0000)[0-9]{4}_[0-9]{2}_[0-9]{2}_[0-5][0-9]\z"
)
_SECONDS_PER_DAY = 86_400

# Lookback unit -> (hours per unit, default amount when the number is omitted).
_WINDOW_UNITS = {"d": (24, 7), "h": (1, 24)}


def utc_date(timestamp: Column) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: Column) -> Column:
    return timestamp_seconds(unix_date(day).cast("long") * _SECONDS_PER_DAY)


def parse_run_timestamp(run_name: Column) -> Column:
    """Parse an MM_DD_YYYY_HH_MM_SS run name as a UTC timestamp, returning null if it is invalid."""
    spans = ((1, 2), (4, 2), (7, 4), (12, 2), (15, 2), (18, 2))
    month, day, year, hour, minute, second = (
        run_name.substr(*span).try_cast("int") for span in spans
    )
    return when(
        run_name.rlike(_RUN_NAME_PATTERN),
        try_make_timestamp(year, month, day, hour, minute, second, lit("UTC")),
    )


def version_label(timestamp: Column) -> Column:
    """Format a timestamp as a ``vYYYY.MM.DD-HHMM`` model version in UTC."""
    minute_of_day = floor(pmod(unix_seconds(timestamp), lit(_SECONDS_PER_DAY)) / 60)
    date_str = translate(utc_date(timestamp).cast("string"), "-", ".")
    return format_string(
        "v%s-%02d%02d", date_str, floor(minute_of_day / 60), minute_of_day % 60
    )


def parse_window(text: str) -> timedelta:
    """Parse a lookback window such as ``7d`` or ``12h`` into a duration.

    Defaults to one week if the string ends in neither unit. Raises ``ValueError`` for a non-integer amount.
    """
    match = re.fullmatch(r"(.*)([dh])", text.strip().lower(), re.DOTALL)
    amount, unit = match.groups() if match else ("", "d")
    if not re.fullmatch(r"([+-]?[0-9]+\s*)?", amount):
        raise ValueError(f"look-back window {text!r} needs an integer before its unit")
    unit_hours, default_amount = _WINDOW_UNITS[unit]
    return timedelta(hours=unit_hours * (int(amount) if amount else default_amount))
