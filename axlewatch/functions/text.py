"""String trimming and splitting helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    concat,
    left,
    lit,
    replace,
    split,
    substr,
    upper,
    when,
)

# Code points with the Unicode White_Space property.
_SPACE_CODES = (
    *range(9, 14),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _SPACE_CODES))


def null_to_empty(text: Column) -> Column:
    return coalesce(text, lit(""))


def non_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return when(text != "", text)


def trimmed(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace, converting null to an empty string."""
    return null_to_empty(btrim(text, lit(WHITE_SPACE)))


def is_blank(text: Column) -> Column:
    return trimmed(text) == ""


def upper_first(text: Column) -> Column:
    """Uppercase the first character, leaving the rest unchanged."""
    return concat(upper(left(text, lit(1))), substr(text, lit(2)))


def split_non_empty_lines(text: Column) -> Column:
    """Split a string on LF or CRLF and drop empty lines."""
    return array_remove(split(replace(text, lit("\r\n"), lit("\n")), "\n"), "")
