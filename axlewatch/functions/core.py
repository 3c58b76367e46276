"""Shared helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    concat_ws,
    explode,
    from_json,
    lit,
    split,
    transform,
    when,
)


def json_literal(value: Any, data_type: str) -> Column:
    """Build a literal from a list or dict, sending it to the JVM in a single call regardless of size."""
    return from_json(lit(json.dumps(value)), data_type)


def string_array_literal(values: Iterable[str]) -> Column:
    return json_literal(list(values), "array<string>")


def first_match(rules: Iterable[tuple[Column, Any]], otherwise: Any = None) -> Column:
    """Return the value of the first matching ``(condition, value)`` rule."""
    case_expr = None
    for condition, value in rules:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(otherwise) if case_expr is None else case_expr.otherwise(otherwise)


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of all true conditions, sorted by code point."""
    joined = concat_ws(
        "\n", *[when(conditions[name], name) for name in sorted(conditions)]
    )
    return array_remove(split(joined, "\n"), "")


def let_bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating an expensive ``value`` only once even if ``body`` reuses it."""
    return transform(array(value), body)[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap a column in a generator so it is evaluated once per row. Catalyst inlines a projected expression
    into every filter that references it, but does not push down filters on generator output.
    """
    return explode(array(value))
