"""DuckDB reference queries for the evaluation jobs."""


def _class_scores(table: str, group_keys: str) -> str:
    """Build a query for the precision, recall, F1 and support of every true or predicted class in each group."""
    return f"""
    SELECT {group_keys}, class_no, count(*) FILTER (true_label = class_no) AS support,
           count(*) FILTER (predicted_label = class_no) AS predicted,
           count(*) FILTER (true_label = class_no AND predicted_label = class_no) AS correct,
           if(predicted = 0, 0, correct / predicted) AS class_precision,
           if(support = 0, 0, correct / support) AS class_recall,
           2 * correct / (predicted + support) AS class_f1
    FROM (SELECT *, unnest(list_distinct([true_label, predicted_label])) AS class_no FROM {table})
    GROUP BY {group_keys}, class_no"""


def _average_metric(metric: str, binary_condition: str) -> str:
    return f"if({binary_condition}, coalesce(max({metric}) FILTER (class_no = 1), 0), sum({metric} * support) / sum(support))"


_IS_BINARY = "count(*) FILTER (support > 0) <= 2"

_HOLDOUT_CTES = f"""
WITH held_out AS (SELECT * FROM eval_predictions WHERE trial_no IS NULL),
scores AS (
    SELECT run_id, model_name, sum(support)::BIGINT AS row_count, if({_IS_BINARY}, 'binary', 'weighted') AS averaging,
           sum(correct) / sum(support) AS accuracy, {_average_metric("class_precision", _IS_BINARY)} AS precision_score,
           {_average_metric("class_recall", _IS_BINARY)} AS recall_score, {_average_metric("class_f1", _IS_BINARY)} AS f1
    FROM ({_class_scores("held_out", "run_id, model_name")}) GROUP BY run_id, model_name),
labelled AS (
    SELECT * FROM held_out
    JOIN (SELECT run_id, model_name, list_sort(list(DISTINCT true_label)) AS labels FROM held_out GROUP BY ALL)
    USING (run_id, model_name)),
contests AS (
    SELECT run_id, model_name, len(labels) AS label_count, labels[-1] AS class_no, true_label,
           class_scores[least(len(class_scores), 2)] AS score, coalesce(isfinite(score), false)
               AND len(labels) = 2 AS usable
    FROM labelled WHERE len(labels) <= 2
    UNION ALL
    SELECT run_id, model_name, len(labels), class_no, true_label, class_scores[class_no + 1],
           coalesce(labels = range(len(labels)) AND len(class_scores) = len(labels)
                    AND len(list_filter(class_scores, lambda value: isfinite(value))) = len(labels), false)
    FROM (SELECT *, unnest(labels) AS class_no FROM labelled WHERE len(labels) > 2)),
class_areas AS (
    SELECT run_id, model_name, label_count, class_no, count(*) AS row_count,
           count(*) FILTER (true_label = class_no) AS support,
           CASE WHEN bool_and(usable)
                THEN sum(not_above - tied / 2)
                    FILTER (true_label = class_no) / (support * (row_count - support)) END AS class_auc
    FROM (SELECT *, count(*) FILTER (true_label <> class_no)
                        OVER (PARTITION BY run_id, model_name, class_no ORDER BY score) AS not_above,
                    count(*) FILTER (true_label <> class_no)
                        OVER (PARTITION BY run_id, model_name, class_no, score) AS tied
          FROM contests)
    GROUP BY run_id, model_name, label_count, class_no),
areas AS (SELECT run_id, model_name, sum(class_auc * support) / sum(support) AS roc_auc FROM class_areas
    GROUP BY ALL)"""

CONFUSION_MATRIX = """
SELECT *, row_count / sum(row_count) OVER (PARTITION BY run_id, model_name, true_label) AS class_share
FROM (SELECT run_id, model_name, true_label, predicted_label, count(*) AS row_count
      FROM eval_predictions WHERE trial_no IS NULL GROUP BY ALL)
"""

CLASSIFICATION_SCORES = f"{_HOLDOUT_CTES} SELECT * FROM scores"

ROC_AUC_BINARY = f"{_HOLDOUT_CTES} SELECT run_id, model_name, row_count, class_auc AS roc_auc FROM class_areas WHERE label_count <= 2"

ROC_AUC_OVR = f"""{_HOLDOUT_CTES}
SELECT run_id, model_name, class_no, support, class_auc, roc_auc AS weighted_auc
FROM class_areas JOIN areas USING (run_id, model_name) WHERE label_count > 2
"""

CHALLENGER_COMPARISONS = f"""{_HOLDOUT_CTES}
SELECT tuned.run_id, tuned.f1 AS new_f1, deployed.f1 AS deployed_f1,
       round(tuned.f1 - coalesce(deployed.f1, 0), 9) AS difference, difference > 0 AS accepted
FROM scores tuned LEFT JOIN scores deployed ON tuned.run_id = deployed.run_id AND deployed.model_name = 'deployed'
WHERE tuned.model_name = 'tuned'
"""

LEADERBOARDS = f"""{_HOLDOUT_CTES}
SELECT run_id, model_name, row_number() OVER (PARTITION BY run_id ORDER BY place)::INTEGER AS list_no,
       f1, precision_score, recall_score, roc_auc, accuracy, model_name = 'tuned' AS winner,
       round(f1, 9) > round(max(f1) FILTER (model_name = 'tuned') OVER (PARTITION BY run_id), 9) AS beats_winner
FROM (SELECT *, list_position(['logistic', 'forest', 'svm', 'boosting', 'tuned'], model_name) AS place
      FROM scores JOIN areas USING (run_id, model_name))
WHERE place > 0
"""

TRIAL_SCORES = f"""
WITH tuning AS (SELECT * FROM eval_predictions WHERE trial_no IS NOT NULL AND fold IS NOT NULL),
folds AS (
    SELECT run_id, model_name, trial_no, {_average_metric("class_f1", "two_classes")} AS f1
    FROM ({_class_scores("tuning", "run_id, model_name, trial_no, fold")})
    JOIN (SELECT run_id, count(DISTINCT true_label) <= 2 AS two_classes FROM tuning GROUP BY run_id) USING (run_id)
    GROUP BY run_id, model_name, trial_no, fold, two_classes)
SELECT run_id, model_name, trial_no, count(*)::INTEGER AS fold_count, avg(f1) AS cv_f1, min(f1) AS min_f1,
       max(f1) AS max_f1
FROM folds GROUP BY ALL
"""

BEST_TRIALS = f"""
SELECT run_id, model_name, trial_no, cv_f1, count(*) OVER (PARTITION BY run_id) AS finished_trials
FROM ({TRIAL_SCORES}) WHERE fold_count >= 3
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY round(cv_f1, 9) DESC, model_name, trial_no) = 1
"""
