"""DuckDB reference queries for the registry jobs."""

import json

from axlewatch.plans.common_sql import finite_or_null, union_all, to_utc
from axlewatch.sources.tables import METRICS

_WINNER = "list_filter(models, lambda model: model.winner)[1]"
_MODELS_SCHEMA = json.dumps(
    [
        {
            "model_family": "VARCHAR",
            **dict.fromkeys(METRICS, "DOUBLE"),
            "winner": "BOOLEAN",
        }
    ]
)

_RUN_FILES_CTE = """
WITH run_files AS (
    SELECT *, CASE WHEN strftime(try_strptime(run_name, '%m_%d_%Y_%H_%M_%S'), '%m_%d_%Y_%H_%M_%S') = run_name
                   THEN try_strptime(run_name, '%m_%d_%Y_%H_%M_%S') END AS started_at
    FROM (SELECT *, unnest(regexp_extract(file_path, '^runs/([^/]+)/([^/]+)/(.+)$',
        ['profile_name', 'run_name', 'artifact']))
          FROM stored_files)
    WHERE artifact <> '')"""

MODEL_INFO = f"""
WITH chosen AS (
    SELECT * FROM registry_docs WHERE store_name IN ('database', 'bucket', 'disk')
    QUALIFY row_number() OVER (PARTITION BY profile_name, doc_kind
        ORDER BY list_position(['database', 'bucket', 'disk'], store_name), created_at DESC, doc_id DESC) = 1),
paired AS (
    SELECT p.profile_name, m.doc_id AS manifest_id, m.store_name AS manifest_store, m.model_version, m.promoted,
           {to_utc("b.created_at")} AS baselines_at, m.metrics, if(len(m.models) > 0, m.models, b.models) AS models
    FROM (SELECT profile_name FROM registry_docs UNION SELECT unnest(['vehicle', 'cars', 'engine'])) p
    LEFT JOIN chosen m ON m.profile_name = p.profile_name AND m.doc_kind = 'manifest'
    LEFT JOIN chosen b ON b.profile_name = p.profile_name AND b.doc_kind = 'baselines')
SELECT * EXCLUDE (metrics, models, best), coalesce(len(models), 0)::INTEGER AS model_count,
       {", ".join(f"if(metrics.f1 IS NULL AND best.winner, best.{name}, metrics.{name}) AS {name}" for name in METRICS)}
FROM (SELECT *, {_WINNER} AS best FROM paired)
"""

DOCUMENT_RETENTION = """
SELECT doc_id, doc_kind, profile_name,
       row_number() OVER (PARTITION BY doc_kind, profile_name ORDER BY created_at DESC, doc_id DESC) AS recency,
       recency <= 5 AS retained
FROM registry_docs WHERE store_name = 'database'
"""

PROMOTIONS = f"""
WITH RECURSIVE history AS (
    SELECT doc_id, profile_name, created_at, {finite_or_null(f"({_WINNER}).f1")} AS new_f1,
           row_number() OVER (PARTITION BY profile_name ORDER BY created_at, doc_id) AS turn
    FROM registry_docs WHERE doc_kind = 'baselines' AND store_name = 'database'),
replay AS (
    SELECT *, NULL::DOUBLE AS deployed_f1 FROM history WHERE turn = 1
    UNION ALL
    SELECT history.*, if(replay.new_f1 > coalesce(replay.deployed_f1, 0), replay.new_f1, replay.deployed_f1)
    FROM history JOIN replay ON history.profile_name = replay.profile_name AND history.turn = replay.turn + 1)
SELECT doc_id, profile_name, {to_utc("created_at")} AS created_at, new_f1, deployed_f1,
       new_f1 - coalesce(deployed_f1, 0) AS difference, coalesce(difference > 0, false) AS accepted
FROM replay
"""

_METRIC_VALUES = union_all(
    f"SELECT doc_id, profile_name, created_at, '{name}' AS metric, {finite_or_null(f'metrics.{name}')} AS new_value "
    "FROM registry_docs WHERE doc_kind = 'manifest' AND store_name = 'database'"
    for name in METRICS
)

METRIC_CHANGES = f"""
SELECT *, new_value - old_value AS delta, CASE sign(delta) WHEN 1 THEN 'up' WHEN -1 THEN 'down' WHEN 0
       THEN 'same' END AS direction
FROM (SELECT doc_id, metric, profile_name,
             lag(new_value) OVER (PARTITION BY profile_name, metric ORDER BY created_at, doc_id) AS old_value, new_value
      FROM ({_METRIC_VALUES}))
"""

RUN_MANIFESTS = f"""{_RUN_FILES_CTE},
own AS (
    SELECT profile_name, run_name, CASE WHEN json_valid(file_text)
           THEN from_json(file_text -> 'models', '{_MODELS_SCHEMA}') END AS listed
    FROM run_files WHERE artifact = 'baselines.json'),
registered AS (
    SELECT profile_name, from_json(to_json(models), '{_MODELS_SCHEMA}') AS fallback FROM registry_docs
    WHERE doc_kind = 'baselines' AND store_name = 'database'
    QUALIFY row_number() OVER (PARTITION BY profile_name ORDER BY created_at DESC, doc_id DESC) = 1),
trained AS (
    SELECT *, if(len(listed) > 0, listed, fallback) AS models,
           row_number() OVER (PARTITION BY profile_name ORDER BY started_at DESC) AS recency
    FROM run_files LEFT JOIN own USING (profile_name, run_name) LEFT JOIN registered USING (profile_name)
    WHERE artifact = 'model.txt' AND started_at IS NOT NULL)
SELECT profile_name, started_at AS trained_at, strftime(started_at, 'v%Y.%m.%d-%H%M') AS model_version,
       sha256(file_text) AS sha256, {", ".join(f"best.{name}" for name in METRICS)},
       CASE best.model_family WHEN 'ensemble-bagging' THEN 'Random Forest'
           WHEN 'ensemble-bagging-hpo' THEN 'Random Forest (HPO)'
            WHEN 'kernel-svm' THEN 'SVM' WHEN 'kernel-svm-hpo' THEN 'SVM (HPO)'
                WHEN 'ensemble-boosting' THEN 'Boosted Trees'
            WHEN 'linear' THEN 'Logistic Regression'
                ELSE coalesce(nullif(best.model_family, ''), 'Unknown') END AS family_label,
       recency <= 5 AS retained, recency = 1 AS is_current
FROM (SELECT *, {_WINNER} AS best FROM trained)
"""

RUN_INVENTORY = f"""{_RUN_FILES_CTE}
SELECT *, CASE WHEN started_at IS NOT NULL
               THEN row_number() OVER (PARTITION BY profile_name ORDER BY started_at DESC NULLS LAST) END AS recency,
       CASE WHEN recency <= 3 THEN 'keep' WHEN recency > 3 THEN 'prune' ELSE 'ignore' END AS action
FROM (SELECT profile_name, run_name, started_at, count(*) AS file_count, sum(strlen(file_text))::BIGINT AS total_bytes
      FROM run_files GROUP BY ALL)
"""

LATEST_ARTIFACTS = f"""{_RUN_FILES_CTE}
SELECT *, (SELECT count(DISTINCT run_name) FROM run_files later
           WHERE later.profile_name = newest.profile_name AND later.started_at > newest.started_at) AS skipped_runs
FROM (SELECT profile_name, artifact, arg_max(file_path, started_at) AS file_path, max(started_at) AS started_at
      FROM run_files WHERE started_at IS NOT NULL GROUP BY ALL) newest
"""

LOG_RETENTION = f"""
SELECT file_path, {to_utc("modified_at")} AS modified_at, strlen(file_text) AS size_bytes,
       row_number() OVER (ORDER BY modified_at DESC, file_path DESC) <= 3 AS retained
FROM stored_files WHERE starts_with(file_path, 'logs/')
"""

CONTENT_HASHES = "SELECT file_path, strlen(file_text) AS size_bytes, sha256(file_text) AS sha256 FROM stored_files"
