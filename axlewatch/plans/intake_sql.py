"""DuckDB SQL equivalents of the service desk jobs."""

from axlewatch.operators.intake import ALWAYS_MANDATORY, MANDATORY_BY_MODE
from axlewatch.plans.common_sql import (
    parse_double,
    sql_string_list,
    trim_whitespace,
    union_all,
    parse_integer,
)
from axlewatch.plans.intake import CURATED_MAKES, NUMERIC_DECODER_FIELDS

_BLANK_FIELDS = union_all(
    f"SELECT form_id, entry_mode, '{name}' AS field FROM intake_forms "
    f"WHERE {trim_whitespace(name)} = '' AND entry_mode LIKE '{mode}'"
    for mode, field_names in {"%": ALWAYS_MANDATORY, **MANDATORY_BY_MODE}.items()
    for name in field_names
)

MISSING_FIELDS = f"SELECT form_id, entry_mode, list(field ORDER BY field) AS missing_fields FROM ({_BLANK_FIELDS}) GROUP BY ALL"

DECODER_NUMBERS = union_all(
    f"SELECT decode_id, '{name}' AS field, {parse_double(trim_whitespace(name))} AS number FROM vin_decodes WHERE number IS NOT NULL"
    for name in NUMERIC_DECODER_FIELDS
)

VIN_MATCHES = f"""
SELECT form_id, clean_vin,
       CASE WHEN len(clean_vin) < 11 THEN 'too_short' WHEN decode_id IS NULL THEN 'not_decoded'
            WHEN concat(make, model_year) = '' THEN 'unrecognized' ELSE 'accepted' END AS outcome, decode_id
FROM (SELECT form_id, upper({trim_whitespace("vin")}) AS clean_vin FROM intake_forms WHERE entry_mode = 'vin')
LEFT JOIN (SELECT * FROM vin_decodes QUALIFY decode_id = max(decode_id) OVER (PARTITION BY vin))
ON clean_vin = vin AND len(clean_vin) >= 11
"""

DECODED_ATTRIBUTES = f"""
WITH parsed AS (
    SELECT *, {parse_integer(trim_whitespace("model_year"))} AS any_year, if(any_year BETWEEN 1 AND 9999, any_year, NULL) AS built,
           {parse_double(trim_whitespace("displacement_cc"))} AS cc, {parse_double(trim_whitespace("displacement_l"))} AS litres,
           lower(concat(body_class, ' ', vehicle_type)) AS body, lower(fuel_type_primary) AS fuel,
           lower(transmission_style) AS gearbox
    FROM vin_decodes)
SELECT decode_id, built AS model_year, if(built > 2026, 0, 2026 - built) AS vehicle_age, coalesce(make, '') AS make,
       coalesce(model_name, '') AS model_name,
       round(CASE WHEN cc > 0 THEN cc WHEN litres > 0 THEN litres * 1000 END) AS engine_size,
       CASE WHEN regexp_matches(body, 'motorcycle|motorbike|scooter') THEN 'Motorcycle'
            WHEN regexp_matches(body, 'bus|coach') THEN 'Bus' WHEN contains(body, 'van') THEN 'Van'
            WHEN regexp_matches(body, 'pickup|truck|tractor') THEN 'Truck'
            WHEN regexp_matches(body, 'sport utility|suv|crossover|multi-purpose') THEN 'SUV'
            WHEN regexp_matches(body, 'sedan|coupe|hatchback|convertible|wagon|roadster|car')
                THEN 'Car' END AS vehicle_model,
       CASE WHEN regexp_matches(fuel, 'electric|bev') AND NOT contains(fuel, 'hybrid') THEN 'Electric'
            WHEN contains(fuel, 'diesel') THEN 'Diesel'
            WHEN regexp_matches(fuel, 'gas|petrol|ethanol|flex') THEN 'Petrol' END AS fuel_type,
       CASE WHEN contains(gearbox, 'manual') THEN 'Manual'
            WHEN regexp_matches(gearbox, 'auto|cvt|dct|dsg') THEN 'Automatic' END AS transmission_type
FROM parsed
"""

MODEL_CATALOG = f"""
SELECT make, CASE WHEN regexp_full_match(model_year, '[0-9]{{4}}') THEN model_year::INTEGER ELSE 0 END AS model_year,
       list_sort(coalesce(list(DISTINCT model_name) FILTER (model_name <> ''), [])) AS model_names,
       make IN ({sql_string_list(CURATED_MAKES)}) AS curated
FROM vin_decodes WHERE make <> '' GROUP BY 1, 2
"""

_TRIMMED_FORM = ", ".join(
    f"nullif({trim_whitespace(name)}, '') AS {name}"
    for name in (
        *ALWAYS_MANDATORY,
        *MANDATORY_BY_MODE["manual"],
        "reported_issues",
        "accident_history",
    )
)

INTAKE_REQUESTS = f"""
WITH forms AS (SELECT form_id, entry_mode, {_TRIMMED_FORM} FROM intake_forms),
vehicles AS (
    SELECT form_id, coalesce(vehicle_age, 0) AS age, coalesce(engine_size, 0) AS size,
           coalesce(vehicle_model, 'Car') AS body,
           coalesce(fuel_type, 'Petrol') AS fuel, coalesce(transmission_type, 'Automatic') AS gearbox
    FROM ({VIN_MATCHES}) JOIN ({DECODED_ATTRIBUTES}) USING (decode_id) WHERE outcome = 'accepted'
    UNION ALL
    SELECT form_id, greatest(0, 2026 - {parse_integer("model_year")}), {parse_double("engine_size")}, vehicle_model, fuel_type,
           transmission_type
    FROM forms
    WHERE entry_mode = 'manual' AND ({parse_integer("model_year")}) BETWEEN 0 AND 9999 AND make IS NOT NULL
        AND model_name IS NOT NULL)
SELECT * FROM (
    SELECT form_id, {parse_integer("coalesce(reported_issues, '0')")} AS reported_issues, age AS vehicle_age,
           size AS engine_size,
           {parse_double("odometer_reading")} AS odometer_reading,
           {parse_integer("coalesce(accident_history, '0')")} AS accident_history,
           {parse_double("fuel_efficiency")} AS fuel_efficiency, tire_condition, brake_condition, battery_status,
           body AS vehicle_model, fuel AS fuel_type, gearbox AS transmission_type
    FROM forms JOIN vehicles USING (form_id))
WHERE COLUMNS(*) IS NOT NULL
"""
