"""Numeric parsing and formatting. Invalid numbers become null instead of raising under ANSI mode."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    format_number,
    format_string,
    get,
    left,
    length,
    lit,
    log,
    printf,
    regexp_replace,
    repeat,
    rint,
    rpad,
    sequence,
    signum,
    substr,
    substring_index,
    transform,
    try_divide,
    when,
)

from axlewatch.functions.core import first_match, let_bind

# A plain Spark cast would also accept "NaN", "1d" and hexadecimal floats.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_LARGEST_LONG = 2.0**63


def finite(number: Column) -> Column:
    """Cast to double, returning null for NaN and infinite values."""
    number = number.cast("double")
    return when(F.abs(number) < math.inf, number)


def finite_or_zero(number: Column) -> Column:
    return coalesce(finite(number), lit(0.0))


def clamp(number: Column, low: float, high: float) -> Column:
    """Clamp a number to ``[low, high]``, preserving nulls."""
    return when(number < low, low).when(number > high, high).otherwise(number)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def parse_double(text: Column) -> Column:
    """Parse a decimal string as a finite double, allowing a sign, an exponent and surrounding spaces."""
    return when(text.rlike(_DECIMAL_PATTERN), finite(text.try_cast("double")))


def to_exact_int(number: Column) -> Column:
    """Cast a double to int, returning null if it has a fractional part or overflows 32 bits."""
    return when(number % 1 == 0, number.try_cast("int"))


def parse_int(text: Column) -> Column:
    """Parse a decimal string using ``to_exact_int``: ``3.0`` and ``1e3`` are valid, but ``2.5`` is not."""
    return when(text.rlike(_DECIMAL_PATTERN), to_exact_int(text.try_cast("double")))


def parse_bigint(text: Column) -> Column:
    """Parse a 64-bit integer value, casting through decimal because a double would lose precision."""
    number = text.try_cast("decimal(38,18)")
    return when(
        text.rlike(_DECIMAL_PATTERN) & (number % 1 == 0), number.try_cast("bigint")
    )


PARSERS: dict[str, Callable[[Column], Column]] = {
    "int": parse_int,
    "bigint": parse_bigint,
    "double": parse_double,
}


def with_thousands(number: Column) -> Column:
    """Format the integer part of a double with thousands separators: 12345.9 becomes ``12,345``."""
    fits_long = F.abs(number) < _LARGEST_LONG
    return when(fits_long, format_number(number.cast("long"), 0)).otherwise(
        format_number(number, 0)
    )


def one_decimal(number: Column) -> Column:
    """Format a non-negative double to one decimal place, rounding half to even on its exact binary value.

    Spark rounds the decimal representation, so it treats 0.15 as a tie even though the stored value is
    slightly lower. Here, ten times the fraction is computed as the sum of two exact products, and the
    rounding error of that sum distinguishes true ties from apparent ones.
    """
    fraction = number % 1
    tenths = fraction * 8 + fraction * 2
    rounding_error = fraction * 2 - (tenths - fraction * 8)
    digit = rint(
        when(tenths % 1 == 0.5, tenths + signum(rounding_error) / 4).otherwise(tenths)
    ).cast("int")
    integer_part = number.cast("long") + (digit == 10).cast("long")
    return when(
        number < _LARGEST_LONG, concat_ws(".", integer_part, digit % 10)
    ).otherwise(format_string("%.1f", number))


def plain_decimal(number: Column) -> Column:
    """Format a double as the shortest decimal string that round-trips, with no exponent or trailing ``.0``."""
    number_str = number.cast("string")
    return (
        when(
            (number % 1 == 0) & (F.abs(number) < 1e15),
            number.cast("long").cast("string"),
        )
        .when((F.abs(number) >= 1e-3) & (F.abs(number) < 1e7), number_str)
        .otherwise(let_bind(_shortest_scientific(number), _to_plain_decimal))
    )


def _shortest_scientific(number: Column) -> Column:
    """Return the shortest scientific notation that round-trips. Each precision is tried because Java may
    print an extra digit for very large or small doubles."""
    patterns = transform(
        sequence(lit(0), lit(16)), lambda digits: concat(lit("%."), digits, lit("e"))
    )
    candidates = transform(patterns, lambda pattern: printf(pattern, number))
    exact_matches = F.filter(
        candidates, lambda candidate: candidate.cast("double") == number
    )
    return coalesce(get(exact_matches, 0), format_string("%.17e", number))


def _to_plain_decimal(scientific: Column) -> Column:
    digits = regexp_replace(scientific, r"[-.]|e.*", "")
    decimal_pos = substring_index(scientific, "e", -1).cast("int") + 1
    unsigned = first_match(
        [
            (
                decimal_pos <= 0,
                concat(lit("0."), repeat(lit("0"), -decimal_pos), digits),
            ),
            (decimal_pos >= length(digits), rpad(digits, decimal_pos, "0")),
        ],
        concat_ws(".", left(digits, decimal_pos), substr(digits, decimal_pos + 1)),
    )
    return concat(when(scientific.startswith("-"), "-").otherwise(""), unsigned)


def digamma(number: Column) -> Column:
    """Approximate digamma for arguments >= 1 using six recurrence steps and the asymptotic series."""
    shifted = number + 6.0
    inverse_square = 1 / (shifted * shifted)
    series = inverse_square * (
        1 / 12 - inverse_square * (1 / 120 - inverse_square / 252)
    )
    return (
        log(shifted)
        - 0.5 / shifted
        - series
        - sum(1.0 / (number + step) for step in range(6))
    )
