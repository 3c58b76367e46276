"""DuckDB reference queries for the preparation jobs that do not use random sampling."""

from axlewatch.plans.common_sql import (
    clean_records_sql,
    finite_or_null,
    sql_string_list,
)
from axlewatch.profiles import ENGINE, GRADES, VEHICLE


def _quartile(expr: str, quantile: float, table: str) -> str:
    return f"(SELECT quantile_cont({expr}, {quantile}) FROM {table})"


def _robust_scale(expr: str, train_expr: str, table: str) -> str:
    q1, median, q3 = (
        _quartile(train_expr, quantile, table) for quantile in (0.25, 0.5, 0.75)
    )
    return f"({expr} - {median}) / coalesce(nullif({q3} - {q1}, 0), 1)"


def _cap_outliers(name: str) -> str:
    q1, q3 = (
        _quartile(finite_or_null(name), quantile, "vehicle_records")
        for quantile in (0.25, 0.75)
    )
    clamped = f"least(greatest({name}, {q1} - 1.5 * ({q3} - {q1})), {q3} + 1.5 * ({q3} - {q1}))"
    return f"CASE WHEN isfinite({name}::DOUBLE) THEN {clamped} END AS {name}"


def _ordinal_encode(expr: str, name: str) -> str:
    return f"coalesce(list_position([{sql_string_list(GRADES[name])}], {expr}), 0) - 1"


def _one_hot_encode(name: str) -> str:
    return f"list_transform({name}_values, lambda category: (category = coalesce(inputs.{name}, '0'))::INTEGER)"


_CATEGORY_LISTS = ", ".join(
    f"(SELECT list_sort(list(DISTINCT coalesce({name}, '0'))) FROM vehicle_records) AS {name}_values"
    for name in VEHICLE.nominal
)
_VEHICLE_LOG = (
    f"(SELECT *, {_CATEGORY_LISTS} FROM prediction_log WHERE profile_name = 'vehicle')"
)

CLEAN_VEHICLE_RECORDS = clean_records_sql(VEHICLE)

CAPPED_MEASUREMENTS = f"SELECT record_id, {', '.join(map(_cap_outliers, VEHICLE.measurements))} FROM vehicle_records"

ORDINAL_CODES = f"SELECT record_id, {', '.join(f'{_ordinal_encode(name, name)} AS {name}' for name in GRADES)} FROM vehicle_records"

ONE_HOT_VECTORS = f"SELECT log_id, {', '.join(f'{_one_hot_encode(name)} AS {name}' for name in VEHICLE.nominal)} FROM {_VEHICLE_LOG}"

LABEL_CODES = """
WITH classes AS (
    SELECT class_name, (row_number() OVER (ORDER BY class_name) - 1)::INTEGER AS class_no
    FROM (SELECT DISTINCT coalesce(maintenance_type, '0') AS class_name FROM car_records))
SELECT log_id, class_name, class_no, class_no IS NULL AS unseen
FROM (SELECT log_id, coalesce(inputs.maintenance_type, '0') AS class_name FROM prediction_log
    WHERE profile_name = 'cars')
LEFT JOIN classes USING (class_name)
"""

_SCALED_SENSORS = ", ".join(
    f"{_robust_scale(finite_or_null(f'inputs.{name}'), finite_or_null(name), 'engine_records')} AS {name}"
    for name in ENGINE.numeric
)

SCALED_READINGS = f"SELECT log_id, {_SCALED_SENSORS} FROM prediction_log WHERE profile_name = 'engine'"

_SCALED_INPUTS = ", ".join(
    _robust_scale(
        f"coalesce({finite_or_null(f'inputs.{name}')}, 0)",
        f"coalesce({finite_or_null(name)}, 0)",
        "vehicle_records",
    )
    for name in VEHICLE.numeric
)

VEHICLE_FEATURES = f"""
SELECT log_id, list_concat([{", ".join(_ordinal_encode(f"inputs.{name}", name) for name in VEHICLE.ordinal)}]::DOUBLE[],
                           {", ".join(map(_one_hot_encode, VEHICLE.nominal))}, [{_SCALED_INPUTS}]) AS features
FROM {_VEHICLE_LOG}
"""

MINORITY_NEIGHBOURS = f"""
WITH clean AS MATERIALIZED (SELECT *, (engine_condition = 1)::INTEGER AS label FROM ({clean_records_sql(ENGINE)})),
points AS MATERIALIZED (
    SELECT record_id, [{", ".join(_robust_scale(name, f"{name}::DOUBLE", "clean") for name in ENGINE.numeric)}] AS point
    FROM clean
    WHERE label = (SELECT (count(*) FILTER (label = 1) <= count(*) FILTER (label = 0))::INTEGER FROM clean))
SELECT record_id,
       row_number() OVER (PARTITION BY record_id ORDER BY round(distance, 9), neighbour_id)::INTEGER AS neighbour_rank,
       neighbour_id, distance
FROM (SELECT a.record_id, b.record_id AS neighbour_id, list_distance(a.point, b.point) AS distance
      FROM points a JOIN points b ON a.record_id <> b.record_id)
QUALIFY neighbour_rank <= 5
"""
