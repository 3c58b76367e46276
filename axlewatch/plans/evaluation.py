"""Jobs that evaluate models from previous runs using their stored predictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
)

from axlewatch.learning.comparison import DEPLOYED, TUNED
from axlewatch.learning.families import BASELINES
from axlewatch.operators import metrics, roc
from axlewatch.operators.encoding import ordinal_encode
from axlewatch.operators.metrics import SCORE_DECIMALS
from axlewatch.sources.tables import METRICS, read_table
from axlewatch.sources.workspace import Workspace

MODEL_KEYS = ["run_id", "model_name"]
LEADERBOARD_ORDER = (*(settings.name for settings in BASELINES), TUNED)


def _read_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "eval_predictions").filter(
        col("trial_no").isNull()
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's holdout rows by true and predicted class."""
    return metrics.compute_confusion_matrix(
        _read_holdout_predictions(spark, data_dir), MODEL_KEYS
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 for each model on its holdout set."""
    return metrics.classification_scores(
        _read_holdout_predictions(spark, data_dir), MODEL_KEYS
    )


def roc_auc_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC for each model with at most two classes; tied scores get half credit."""
    predictions = roc.of_models(
        _read_holdout_predictions(spark, data_dir), MODEL_KEYS, multi_class=False
    )
    return roc.exact_areas(predictions, MODEL_KEYS, positive_only=True).select(
        *MODEL_KEYS, "row_count", "roc_auc"
    )


def roc_auc_ovr_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-vs-rest AUC per class and its support-weighted mean for models with three or more classes."""
    auc_scores = roc.exact_areas(
        roc.of_models(
            _read_holdout_predictions(spark, data_dir), MODEL_KEYS, multi_class=True
        ),
        MODEL_KEYS,
    )
    return auc_scores.select(
        *MODEL_KEYS, inline("classes"), col("roc_auc").alias("weighted_auc")
    )


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate binary ROC AUC to within 0.005 in a single pass that shuffles only sketches."""
    return roc.estimated_binary_areas(
        _read_holdout_predictions(spark, data_dir), MODEL_KEYS
    )


def cv_mean_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tuning trial's mean, minimum and maximum F1 across its available folds."""
    cv_predictions = read_table(spark, data_dir, "eval_predictions").filter(
        "trial_no IS NOT NULL AND fold IS NOT NULL"
    )
    return metrics.cross_validated_f1(
        cv_predictions, "run_id", ["model_name", "trial_no"]
    )


def best_trial(spark: SparkSession, data_dir: str, folds: int = 3) -> DataFrame:
    """Return each run's best trial that completed all folds, breaking ties by lowest model name, then trial number."""
    sort_key = struct(-F.round("cv_f1", SCORE_DECIMALS), "model_name", "trial_no")
    return (
        cv_mean_score(spark, data_dir)
        .filter(col("fold_count") >= folds)
        .groupBy("run_id")
        .agg(
            min_by(struct("model_name", "trial_no", "cv_f1"), sort_key).alias("best"),
            count("*").alias("finished_trials"),
        )
        .select("run_id", "best.*", "finished_trials")
    )


def _model_f1(model_name: str) -> Column:
    return F.max(when(col("model_name") == model_name, col("f1")))


def champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each run's new model has a strictly higher F1 than the model deployed at the time."""
    predictions = _read_holdout_predictions(spark, data_dir).filter(
        col("model_name").isin(TUNED, DEPLOYED)
    )
    scores = metrics.classification_scores(predictions, MODEL_KEYS)
    run_scores = scores.groupBy("run_id").agg(
        _model_f1(TUNED).alias("new_f1"), _model_f1(DEPLOYED).alias("deployed_f1")
    )
    return metrics.with_acceptance(
        run_scores.filter(col("new_f1").isNotNull()), SCORE_DECIMALS
    )


def baseline_leaderboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare each run's baselines with its tuned model, and write one comparison document per run."""
    predictions = _read_holdout_predictions(spark, data_dir).filter(
        col("model_name").isin(*LEADERBOARD_ORDER)
    )
    auc_scores = roc.exact_areas(predictions, MODEL_KEYS).select(*MODEL_KEYS, "roc_auc")
    run_window = Window.partitionBy("run_id")
    leaderboard_columns = {
        "list_no": row_number().over(
            run_window.orderBy(ordinal_encode(col("model_name"), LEADERBOARD_ORDER))
        ),
        "winner": col("model_name") == TUNED,
        "beats_winner": F.round("f1", SCORE_DECIMALS)
        > F.round(_model_f1(TUNED).over(run_window), SCORE_DECIMALS),
    }
    documents = (
        metrics.classification_scores(predictions, MODEL_KEYS)
        .join(auc_scores, MODEL_KEYS)
        .withColumns(leaderboard_columns)
        .groupBy("run_id")
        .agg(
            sort_array(
                collect_list(struct(*leaderboard_columns, "model_name", *METRICS))
            ).alias("models")
        )
    )
    stored = Workspace(spark, out_dir).table("baseline_documents").replace(documents)
    return stored.select("run_id", inline("models")).select(
        *MODEL_KEYS, "list_no", *METRICS, "winner", "beats_winner"
    )
