"""Classification metrics for any number of models at once, from ``true_label`` and ``predicted_label``.

Predictions are partially aggregated into counts per model and class before the shuffle, so models with
many more rows than others do not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    size,
    stack,
    when,
)

from axlewatch.functions.numbers import ratio_or_zero

POSITIVE_LABEL = 1
# Scores that match to this many decimal places are treated as equal.
SCORE_DECIMALS = 9


def compute_confusion_matrix(
    predictions_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute ``row_count`` per true and predicted label, and normalize it by true label as ``class_share``."""
    class_total = F.sum("row_count").over(Window.partitionBy(*group_cols, "true_label"))
    return (
        predictions_df.groupBy(*group_cols, "true_label", "predicted_label")
        .agg(count("*").alias("row_count"))
        .withColumn("class_share", col("row_count") / class_total)
    )


def _count_by_class(predictions_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count true labels (``support``), predictions (``predicted``) and true positives (``correct``) per class."""
    labels = stack(
        lit(2), "true_label", lit(True), "predicted_label", lit(False)
    ).alias("class_no", "is_truth")
    is_true_label = col("is_truth")
    return (
        predictions_df.select(
            *group_cols,
            (col("true_label") == col("predicted_label")).alias("hit"),
            labels,
        )
        .groupBy(*group_cols, "class_no")
        .agg(
            count_if(is_true_label).alias("support"),
            count_if(~is_true_label).alias("predicted"),
            count_if(is_true_label & col("hit")).alias("correct"),
        )
    )


def _average_metric(metric: str, is_binary: Column) -> Column:
    """Compute ``metric`` for the positive class if ``is_binary``, otherwise its support-weighted mean over classes."""
    support = col("support")
    predicted = col("predicted")
    correct = col("correct")
    class_score = {
        "precision_score": ratio_or_zero(correct, predicted),
        "recall_score": ratio_or_zero(correct, support),
        "f1": ratio_or_zero(2 * correct, predicted + support),
    }[metric]
    positive_score = F.max(
        when(col("class_no") == POSITIVE_LABEL, class_score).otherwise(0.0)
    )
    return (
        when(is_binary, positive_score)
        .otherwise(F.sum(class_score * support) / F.sum(support))
        .alias(metric)
    )


def classification_scores(
    predictions_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute accuracy, precision, recall and F1. Averaging is binary for up to two true classes, else weighted."""
    is_binary = count_if(col("support") > 0) <= 2
    return (
        _count_by_class(predictions_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("support").alias("row_count"),
            when(is_binary, "binary").otherwise("weighted").alias("averaging"),
            (F.sum("correct") / F.sum("support")).alias("accuracy"),
            *[
                _average_metric(metric, is_binary)
                for metric in ("precision_score", "recall_score", "f1")
            ],
        )
    )


def f1_scores(
    predictions_df: DataFrame, group_cols: Sequence[str], is_binary: bool
) -> DataFrame:
    """Compute ``f1`` with an explicit averaging mode, since individual folds may be missing a class."""
    return (
        _count_by_class(predictions_df, group_cols)
        .groupBy(*group_cols)
        .agg(_average_metric("f1", lit(is_binary)))
    )


def cross_validated_f1(
    predictions_df: DataFrame, run_col: str, trial_cols: Sequence[str]
) -> DataFrame:
    """Compute ``fold_count`` and the mean, minimum and maximum F1 across folds for each trial.

    Binary or weighted averaging is chosen from the true labels of the whole run, not of each fold.
    """
    true_classes = collect_set(when(col("support") > 0, col("class_no"))).over(
        Window.partitionBy(run_col)
    )
    return (
        _count_by_class(predictions_df, [run_col, *trial_cols, "fold"])
        .withColumn("binary", size(true_classes) <= 2)
        .groupBy(run_col, *trial_cols, "fold", "binary")
        .agg(_average_metric("f1", col("binary")))
        .groupBy(run_col, *trial_cols)
        .agg(
            count("*").cast("int").alias("fold_count"),
            avg("f1").alias("cv_f1"),
            F.min("f1").alias("min_f1"),
            F.max("f1").alias("max_f1"),
        )
    )


def with_acceptance(df: DataFrame, decimals: int | None = None) -> DataFrame:
    """Compare ``new_f1`` with ``deployed_f1`` (0 if null). Only a strict improvement is ``accepted``."""
    difference = col("new_f1") - coalesce("deployed_f1", lit(0.0))
    return df.withColumn(
        "difference", difference if decimals is None else F.round(difference, decimals)
    ).withColumn("accepted", coalesce(col("difference") > 0, lit(False)))
