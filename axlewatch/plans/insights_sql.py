"""DuckDB SQL equivalents of the jobs that explain predictions."""

from axlewatch.plans.common_sql import (
    LATEST_MAKES,
    finite_or_null,
    trim_whitespace,
    to_utc,
)
from axlewatch.profiles import INPUT_FIELDS, is_numeric_type

_NUMERIC_INPUT = " ".join(
    f"WHEN '{name}' THEN inputs.{name}::DOUBLE"
    for name, dtype in INPUT_FIELDS.items()
    if is_numeric_type(dtype)
)

READINGS_CTE = f"""
WITH readings AS (
    SELECT *, CASE WHEN reading BETWEEN ok_low AND ok_high THEN 'ok'
                   WHEN greatest(ok_low - reading, reading - ok_high) / coalesce(nullif(ok_high - ok_low, 0), 1) > 0.25
                       THEN 'alert'
                   ELSE 'watch' END AS verdict,
           sensor_label || ' (' || regexp_replace((reading + 0)::VARCHAR, '[.]0$', '') || unit || ') — '
               || CASE WHEN reading < ok_low THEN text_low WHEN reading > ok_high THEN text_high
                   ELSE text_ok END || '.' AS sentence
    FROM (SELECT *, CASE sensor_key {_NUMERIC_INPUT} END AS reading FROM prediction_log
        JOIN sensor_ranges USING (profile_name))
    WHERE isfinite(reading))"""

_INTERPRETED_CTES = f"""{READINGS_CTE},
interpreted AS (
    SELECT log_id, count(*) FILTER (verdict = 'alert')::INTEGER AS alert_count,
           count(*) FILTER (verdict = 'watch')::INTEGER AS watch_count,
               count(*) FILTER (verdict = 'ok')::INTEGER AS ok_count,
           coalesce(string_agg(lower(sensor_label), ', ' ORDER BY sort_no, sensor_key) FILTER (verdict = 'ok'),
               '') AS ok_names,
           coalesce(string_agg(lower(sensor_label), ', ' ORDER BY verdict, sort_no, sensor_key)
               FILTER (verdict <> 'ok'), '')
               AS flagged_names,
           alert_count + watch_count AS flagged, max(sentence) FILTER (verdict <> 'ok') AS finding,
           bool_or(regexp_matches(status, 'anomaly|fault|warning|required|attention', 'i')) AS anomaly
    FROM readings GROUP BY log_id)"""

BAND_SENTENCES = f"{READINGS_CTE} SELECT log_id, sensor_key, reading, verdict, sentence FROM readings"

HEADLINES = f"""{_INTERPRETED_CTES}
SELECT * EXCLUDE (flagged, finding, anomaly),
       CASE WHEN flagged = 1 THEN 'Pay attention to ' || flagged_names
            WHEN flagged > 1 THEN 'Multiple readings out of band: ' || flagged_names
            WHEN anomaly THEN 'Model flagged anomaly · sensors look in-band' ELSE 'All sensors nominal' END AS headline
FROM interpreted
"""

SUMMARIES = f"""{_INTERPRETED_CTES}
SELECT log_id, CASE
    WHEN flagged = 0 AND anomaly
        THEN 'The model flagged an anomaly even though every input is inside its healthy band. '
        || 'This usually means a subtle multi-feature pattern — log a maintenance check to be safe.'
    WHEN flagged = 0 THEN healthy || ' are all reading within their normal ranges. No action needed.'
    WHEN flagged = 1 AND ok_count > 0 THEN healthy || ' look healthy, but ' || lower(finding)
    WHEN flagged = 1 THEN upper(finding[1]) || finding[2:]
    ELSE if(ok_count > 0, healthy || ' look fine, but ' || flagged || ' other', flagged::VARCHAR)
        || ' readings are outside their healthy bands — see details below.' END AS summary
FROM (SELECT *, upper(ok_names[1]) || ok_names[2:] AS healthy FROM interpreted)
"""

ALERT_HISTORIES = f"""{READINGS_CTE}
SELECT vin, sensor_key, count(*) FILTER (verdict = 'ok') AS ok_count,
       count(*) FILTER (verdict = 'watch') AS watch_count,
       count(*) FILTER (verdict = 'alert') AS alert_count, {to_utc("max(ts) FILTER (verdict = 'alert')")} AS last_alert_at,
       last(reading ORDER BY ts, log_id) AS latest_reading, last(verdict ORDER BY ts, log_id) AS latest_verdict
FROM readings WHERE vin IS NOT NULL GROUP BY ALL
"""

DAILY_AGREEMENT = f"""{READINGS_CTE}
SELECT profile_name, log_date, count(*) FILTER (flagged AND outside) AS both_count,
       count(*) FILTER (flagged AND NOT outside) AS model_only_count,
           count(*) FILTER (NOT flagged AND outside) AS band_only_count,
       count(*) FILTER (NOT flagged AND NOT outside) AS neither_count,
       (both_count + neither_count) / count(*) AS agreement
FROM (SELECT log_id, profile_name, {to_utc("ts")}::DATE AS log_date, label = 1 AS flagged,
    bool_or(verdict <> 'ok') AS outside
      FROM readings WHERE label IS NOT NULL GROUP BY ALL)
GROUP BY profile_name, log_date
"""

IMPACTS = f"""
WITH vehicles AS (
    SELECT log_id, {trim_whitespace("inputs.brake_condition")} AS brakes, {trim_whitespace("inputs.tire_condition")} AS tires,
           {trim_whitespace("inputs.battery_status")} AS battery, coalesce({finite_or_null("inputs.odometer_reading")}, 0) AS km,
           coalesce(inputs.vehicle_age, 0) AS years_old, coalesce(inputs.reported_issues, 0) AS issues,
           coalesce(inputs.accident_history, 0) AS accidents, coalesce({finite_or_null("inputs.fuel_efficiency")}, 0) AS economy
    FROM prediction_log WHERE profile_name = 'vehicle'),
impacts(log_id, rule_no, feature, value_text, contribution) AS (
    SELECT log_id, 1, 'brake_condition', brakes,
           CASE brakes WHEN 'Worn Out' THEN 38e-2 WHEN 'Good' THEN -5e-2 WHEN 'New' THEN -18e-2 ELSE 0 END FROM vehicles
    UNION ALL SELECT log_id, 2, 'tire_condition', tires,
           CASE tires WHEN 'Worn Out' THEN 24e-2 WHEN 'Good' THEN -4e-2 WHEN 'New' THEN -12e-2 ELSE 0 END FROM vehicles
    UNION ALL SELECT log_id, 3, 'battery_status', battery,
           CASE battery WHEN 'Weak' THEN 22e-2 WHEN 'Good' THEN -3e-2 WHEN 'Strong' THEN -15e-2 ELSE 0 END FROM vehicles
    UNION ALL SELECT log_id, 4, 'odometer_reading', format('{{:,}} km', trunc(km)::BIGINT),
           least(greatest((km - 100000) / 200000, -0.2), 0.32) FROM vehicles
    UNION ALL SELECT log_id, 5, 'vehicle_age', years_old || ' yrs',
           least(greatest((years_old::DOUBLE - 6) * 0.035, -0.1), 0.26) FROM vehicles
    UNION ALL SELECT log_id, 6, 'reported_issues', issues::VARCHAR, least(issues::DOUBLE * 0.08, 0.28) FROM vehicles
    UNION ALL SELECT log_id, 7, 'accident_history', accidents::VARCHAR, least(accidents::DOUBLE * 0.07, 0.18)
    FROM vehicles
    UNION ALL SELECT log_id, 8, 'fuel_efficiency', printf('%.1f km/l', economy),
           least(greatest((14 - economy) * 0.02, -0.12), 0.14) FROM vehicles WHERE economy > 0)
SELECT * EXCLUDE (rule_no),
       row_number() OVER (PARTITION BY log_id ORDER BY abs(contribution) DESC, rule_no)::INTEGER AS impact_rank,
       abs(contribution) / greatest(max(abs(contribution)) OVER (PARTITION BY log_id), 1e-4) AS share
FROM impacts
"""

PICKED_SERVICES = """
WITH prices AS (
    SELECT *, min(cost_id) OVER (PARTITION BY trigger_code) AS first_entry FROM repair_costs
    WHERE trigger_code IS NOT NULL
    QUALIFY cost_id = max(cost_id) OVER (PARTITION BY trigger_code)),
flagged AS (
    SELECT *, list_filter([
        if(inputs.brake_condition ILIKE '%worn%', 'brake_worn', NULL),
        if(inputs.tire_condition ILIKE '%worn%', 'tire_worn', NULL),
        if(inputs.battery_status ILIKE '%weak%', 'battery_weak', NULL),
        if(inputs.odometer_reading > 150000 AND NOT isnan(inputs.odometer_reading), 'high_mileage_trans', NULL),
        if(inputs.vehicle_age > 10, 'engine_age', NULL)], lambda code: code IS NOT NULL) AS flags
    FROM prediction_log WHERE profile_name = 'vehicle'),
candidates AS (
    SELECT log_id, len(flags)::INTEGER AS flag_count, list_concat(
        [if(len(flags) >= 3, 'multiple_flags', NULL),
         if(list_has_all(flags, ['brake_worn', 'engine_age']), 'brake_worn_severe', NULL),
         if(list_contains(flags, 'battery_weak') AND inputs.reported_issues >= 3, 'battery_weak_severe', NULL)],
        flags,
        [if(score >= 0.5 AND NOT isnan(score), 'high_mileage_routine', NULL), 'default',
         (SELECT arg_min(trigger_code, first_entry) FROM prices)]) AS codes
    FROM flagged)
SELECT log_id, flag_count, trigger_code, service, cost_low, cost_high, hours_low, hours_high, notes
FROM (SELECT *, unnest(codes) AS trigger_code, generate_subscripts(codes, 1) AS place FROM candidates)
JOIN prices USING (trigger_code)
QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY place) = 1
"""

COST_FORECAST = f"""
WITH latest AS (
    SELECT log_id, vin, label FROM prediction_log WHERE profile_name = 'vehicle' AND vin IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vin ORDER BY ts DESC, log_id DESC) = 1)
SELECT coalesce(make, 'UNKNOWN') AS make, trigger_code, service, count(*) AS vehicles, sum(cost_low) AS cost_low,
       sum(cost_high) AS cost_high, sum(hours_low) AS hours_low, sum(hours_high) AS hours_high
FROM latest JOIN ({PICKED_SERVICES}) USING (log_id) LEFT JOIN ({LATEST_MAKES}) USING (vin) WHERE label = 1 GROUP BY ALL
"""
