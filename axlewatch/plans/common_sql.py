"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

from __future__ import annotations

from collections.abc import Iterable

from axlewatch.profiles import RECORD_ID, Profile, is_numeric_type


def sql_string_list(values: Iterable[str]) -> str:
    return ", ".join("'" + value.replace("'", "''") + "'" for value in values)


def union_all(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}::DOUBLE) THEN {expr}::DOUBLE END"


def trim_whitespace(expr: str) -> str:
    return rf"regexp_replace(coalesce({expr}, ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def parse_double(expr: str) -> str:
    return (
        rf"CASE WHEN regexp_full_match({expr}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') "
        f"AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"
    )


def parse_integer(expr: str) -> str:
    return f"CASE WHEN ({parse_double(expr)}) % 1 = 0 THEN try_cast(try_cast({expr} AS DOUBLE) AS INTEGER) END"


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def clean_records_sql(profile: Profile) -> str:
    """Build a query that deduplicates a profile's records and fills missing values."""
    dedup_columns = [
        f"{finite_or_null(name)} AS {name}" if dtype == "double" else name
        for name, dtype in profile.columns.items()
    ]
    filled_columns = [
        f"coalesce({name}, {0 if is_numeric_type(dtype) else sql_string_list('0')}) AS {name}"
        for name, dtype in profile.columns.items()
    ]
    return f"""
    SELECT {RECORD_ID}, copies, {", ".join(filled_columns)}
    FROM (SELECT min({RECORD_ID}) AS {RECORD_ID}, count(*) AS copies, {", ".join(dedup_columns)}
          FROM {profile.collection} GROUP BY ALL)"""


LATEST_MAKES = f"""
    SELECT vin, nullif(upper({trim_whitespace("make")}), '') AS make FROM vin_decodes
    QUALIFY row_number() OVER (PARTITION BY vin ORDER BY decode_id DESC) = 1"""
