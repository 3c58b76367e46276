"""DuckDB reference queries for the request validation jobs."""

from axlewatch.plans.common_sql import (
    parse_double,
    sql_string_list,
    to_utc,
    parse_integer,
)
from axlewatch.profiles import INPUT_FIELDS, PROFILE_NAMES, PROFILES

_EXPECTED_FIELDS = ", ".join(
    f"({sql_string_list([profile.name, *field])})"
    for profile in PROFILES
    for field in profile.request_fields.items()
)

_VALIDATION_CTES = f"""
WITH expected(profile_name, field, kind) AS (VALUES {_EXPECTED_FIELDS}),
requests AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS object
    FROM (SELECT *, count(*) AS deliveries FROM score_requests GROUP BY ALL)),
members AS (
    SELECT request_id, member.key AS field, member.type AS json_kind, member.value ->> '$' AS content
    FROM requests, json_each(object) AS member
    QUALIFY row_number() OVER (PARTITION BY request_id, member.key ORDER BY member.id DESC) = 1),
fields AS (
    SELECT request_id, field, if(kind = 'string' AND json_kind = 'VARCHAR', content, NULL) AS as_string,
           if(kind = 'int', {parse_integer("content")}, NULL) AS as_int,
           if(kind = 'double', {parse_double("content")}, NULL) AS as_double
    FROM requests JOIN expected USING (profile_name) LEFT JOIN members USING (request_id, field)
    WHERE object IS NOT NULL),
failures AS (
    SELECT request_id, list(field ORDER BY field) AS failed FROM fields
    WHERE as_string IS NULL AND as_int IS NULL AND as_double IS NULL GROUP BY ALL),
checked AS (
    SELECT *, CASE WHEN profile_name NOT IN ({sql_string_list(PROFILE_NAMES)}) THEN 'unknown_profile'
           WHEN object IS NULL THEN 'bad_body'
                   WHEN failed IS NOT NULL THEN 'bad_fields' ELSE 'valid' END AS outcome
    FROM requests LEFT JOIN failures USING (request_id))"""

REQUEST_OUTCOMES = f"{_VALIDATION_CTES} SELECT request_id, profile_name, deliveries, outcome, coalesce(failed, []) AS bad_fields FROM checked"

_TYPED_FIELDS = ", ".join(
    f"max(as_{data_type}) FILTER (field = '{name}') AS {name}"
    for name, data_type in INPUT_FIELDS.items()
)

TYPED_REQUESTS = f"""{_VALIDATION_CTES}
SELECT request_id, {to_utc("received_at")} AS received_at, profile_name, vin, {_TYPED_FIELDS}
FROM checked JOIN fields USING (request_id) WHERE outcome = 'valid' GROUP BY ALL
"""

UNKNOWN_PROFILE_NAMES = f"""
SELECT source, profile_name, count(DISTINCT id) AS occurrences, {to_utc("min(seen)")} AS first_seen,
       {to_utc("max(seen)")} AS last_seen
FROM (SELECT 'requests' AS source, profile_name, request_id AS id, received_at AS seen FROM score_requests
      UNION ALL SELECT 'log', profile_name, log_id, ts FROM prediction_log)
WHERE profile_name NOT IN ({sql_string_list(PROFILE_NAMES)}) GROUP BY ALL
"""
