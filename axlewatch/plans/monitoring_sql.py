"""DuckDB SQL equivalents of the monitoring jobs, using their default lookback windows and as-of time."""

from axlewatch.plans.common_sql import LATEST_MAKES, finite_or_null, union_all, to_utc
from axlewatch.plans.profiling_sql import IN_BIN, TRAINING_BINS
from axlewatch.profiles import PROFILES, is_numeric_type

_LIVE_VALUES = union_all(
    f"SELECT profile_name, segment, '{name}' AS feature, "
    + (
        f"{finite_or_null(f'inputs.{name}')} AS x, NULL AS text"
        if is_numeric_type(dtype)
        else f"NULL AS x, nullif(inputs.{name}, '') AS text"
    )
    + f" FROM live WHERE profile_name = '{profile.name}'"
    for profile in PROFILES
    for name, dtype in profile.request_fields.items()
)
_SINCE_JANUARY_FILTER = f"{to_utc('ts')} >= TIMESTAMP '2026-01-01'"


def drift_by_segment(log_query: str) -> str:
    """Build the ``terms`` (per bin) and ``drift`` (per feature) CTEs from a log query with a ``segment`` column."""
    return f"""{TRAINING_BINS},
live AS MATERIALIZED ({log_query}),
live_values AS MATERIALIZED (SELECT * FROM ({_LIVE_VALUES}) WHERE x IS NOT NULL OR text IS NOT NULL),
bins AS (SELECT *, 'numeric' AS kind FROM number_bins UNION ALL BY NAME SELECT *, 'categorical' AS kind FROM text_bins),
counts AS (
    SELECT bins.*, segment, count(*) AS n_live, count(*) FILTER (text = category OR ({IN_BIN})) AS live_count
    FROM bins JOIN live_values USING (profile_name, feature) GROUP BY ALL),
terms AS (
    SELECT *, (live_share - train_share) * ln(live_share / train_share) AS psi_term
    FROM (SELECT *, greatest(live_count / greatest(sum(live_count) OVER own, 1), 1e-4) AS live_share,
                    greatest(train_count / greatest(sum(train_count) OVER own, 1), 1e-4) AS train_share
          FROM counts WINDOW own AS (PARTITION BY profile_name, feature, segment))),
drift AS (
    SELECT profile_name, segment, feature, kind, n_live, round(sum(psi_term), 4) AS psi,
           CASE WHEN sum(psi_term) < 0.1 THEN 'stable' WHEN sum(psi_term) < 0.25 THEN 'warning'
               ELSE 'drifted' END AS verdict
    FROM terms GROUP BY ALL)"""


LOG_BY_DAY = f"""
SELECT profile_name, {to_utc("ts")}::DATE AS log_date, count(*) AS row_count,
       count(*) FILTER (label = 1) AS positive_count,
       count(*) FILTER (label IS NULL) AS unanswered_count, {to_utc("min(ts)")} AS first_ts, {to_utc("max(ts)")} AS last_ts
FROM prediction_log GROUP BY ALL
"""

WINDOW_COUNTS = f"""
WITH windows(window_text, window_hours) AS (
    VALUES ('7d', 168), ('24h', 24), ('30D', 720), (' 12h ', 12), ('d', 168), ('h', 24), ('', 168), ('5x', 168),
    ('xd', NULL))
SELECT *, CASE WHEN valid THEN (SELECT count(*) FROM prediction_log log
                                WHERE log.profile_name = asked.profile_name
                                    AND {to_utc("ts")} >= since) END AS n_predictions
FROM (SELECT unnest(['vehicle', 'cars', 'engine']) AS profile_name, window_text, window_hours IS NOT NULL AS valid,
             window_hours, TIMESTAMP '2026-01-31' - to_hours(window_hours) AS since
      FROM windows) asked
"""

_LAST_WEEK = f"SELECT *, 0 AS segment FROM prediction_log WHERE {to_utc('ts')} >= TIMESTAMP '2026-01-24'"
_LAST_MONTH = (
    f"SELECT *, 0 AS segment FROM prediction_log WHERE {_SINCE_JANUARY_FILTER}"
)
_BY_DAY = f"SELECT *, {to_utc('ts')}::DATE AS segment FROM prediction_log"
_BY_MAKE = (
    f"SELECT *, coalesce(make, 'UNKNOWN') AS segment "
    f"FROM prediction_log LEFT JOIN ({LATEST_MAKES}) USING (vin) WHERE {_SINCE_JANUARY_FILTER}"
)

WEEKLY_DRIFT = f"""{drift_by_segment(_LAST_WEEK)}
SELECT profile_name, feature, kind, psi, verdict, n_live, n_predictions
FROM drift JOIN (SELECT profile_name, count(*) AS n_predictions FROM live GROUP BY ALL) USING (profile_name)
"""

NUMERIC_PSI_TERMS = f"""{drift_by_segment(_LAST_MONTH)}
SELECT profile_name, feature, bin_no, lower_edge, upper_edge, train_count, live_count, psi_term FROM terms
WHERE kind = 'numeric'
"""

CATEGORICAL_PSI_TERMS = f"""{drift_by_segment(_LAST_MONTH)}
SELECT profile_name, feature, category, train_count, live_count, n_live, psi_term FROM terms WHERE kind = 'categorical'
"""

DAILY_DRIFT = f"""{drift_by_segment(_BY_DAY)}
SELECT profile_name, feature, segment AS log_date, n_live, psi, verdict,
       min(segment) FILTER (verdict = 'drifted') OVER (PARTITION BY profile_name, feature) AS first_drifted
FROM drift
"""

MAKE_DRIFT = f"{drift_by_segment(_BY_MAKE)} SELECT profile_name, segment AS make, feature, n_live, psi, verdict FROM drift"
