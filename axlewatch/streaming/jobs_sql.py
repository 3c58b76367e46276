"""DuckDB reference queries for the expected output of the streaming jobs after all input is processed."""

from axlewatch.plans.common_sql import to_utc
from axlewatch.plans.ingestion_sql import CSV_LOAD_REPORT
from axlewatch.plans.insights_sql import PICKED_SERVICES, READINGS_CTE
from axlewatch.plans.monitoring_sql import drift_by_segment
from axlewatch.plans.registry_sql import DOCUMENT_RETENTION

BAND_ALERTS = f"""{READINGS_CTE}
SELECT log_id, sensor_key, {to_utc("ts")} AS ts, vin, reading, verdict, if(reading < ok_low, 'low', 'high') AS side
FROM readings WHERE verdict <> 'ok'
"""

_SLIDING_WINDOW_ROWS = f"SELECT *, {to_utc('ts')}::DATE - unnest(range(7))::INTEGER AS segment FROM prediction_log"

SLIDING_DRIFT = f"""{drift_by_segment(_SLIDING_WINDOW_ROWS)}
SELECT profile_name, segment::TIMESTAMP AS window_start, feature, n_live, psi, verdict FROM drift
"""

DAILY_SERVICE_COSTS = f"""
SELECT {to_utc("ts")}::DATE AS log_date, trigger_code, service, count(*) AS predictions,
       sum(required)::BIGINT AS required_count,
       sum(cost_low * required) AS cost_low, sum(cost_high * required) AS cost_high,
       sum(hours_low * required) AS hours_low, sum(hours_high * required) AS hours_high
FROM (SELECT *, if(label = 1, 1, 0) AS required FROM prediction_log) JOIN ({PICKED_SERVICES}) USING (log_id)
GROUP BY ALL
"""

VEHICLE_STATUSES = f"""
SELECT vin, profile_name, log_id, {to_utc("ts")} AS ts, label, status, count(*) OVER vehicle AS predictions,
       count(*) FILTER (label = 1) OVER vehicle AS positive_count
FROM prediction_log WHERE vin IS NOT NULL AND label IS NOT NULL AND profile_name IN ('vehicle', 'cars', 'engine')
WINDOW vehicle AS (PARTITION BY vin, profile_name)
QUALIFY row_number() OVER (vehicle ORDER BY ts DESC, log_id DESC) = 1
"""

COLLECTION_TOTALS = f"""
SELECT collection, count(*) AS file_count, count(*) FILTER (pushed) AS pushed_files,
       sum(inserted_count)::BIGINT AS inserted_count,
       sum(rejected_count)::BIGINT AS rejected_count, {to_utc("max(modified_at)")} AS last_modified_at
FROM ({CSV_LOAD_REPORT}) JOIN stored_files USING (file_path) WHERE allowed GROUP BY collection
"""

LATEST_DOCUMENTS = f"""
SELECT doc_id, doc_kind, profile_name, {to_utc("created_at")} AS created_at, model_version, recency::INTEGER AS recency
FROM registry_docs JOIN ({DOCUMENT_RETENTION}) USING (doc_id, doc_kind, profile_name) WHERE retained
"""
