"""Probability calibration for SVMs using Platt scaling (Platt, 1999; Lin, Lin and Weng, 2007).

An SVM's margins on its own training data are overconfident, so each class's sigmoid calibration curve is fitted
to out-of-fold margins.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import replace
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    exp,
    get,
    greatest,
    lit,
    log1p,
    posexplode,
    when,
)

from axlewatch.functions.core import json_literal
from axlewatch.learning.classifiers import Linear
from axlewatch.learning.families import SvmSettings, TrainingSet, fit
from axlewatch.learning.hinge import tasks_per_pass
from axlewatch.session import run_concurrently, materialize

FOLDS = 5

_MAX_STEPS = 100
# Newton's method stops when the expected reduction in mean cross-entropy falls below this threshold.
_TOLERANCE = 1e-12


def fit_calibrated(
    settings: SvmSettings, data: TrainingSet
) -> tuple[Linear, DataFrame]:
    """Fit an SVM on all of ``data``. Return the calibrated model and a DataFrame of the ``id``, ``label`` and
    out-of-fold ``margins`` used for calibration."""
    spark = data.rows.sparkSession

    def score_fold(train_set: TrainingSet, validation_df: DataFrame) -> DataFrame:
        return (
            fit(settings, train_set)
            .with_margins(validation_df)
            .select("id", "label", "margins")
        )

    fit_tasks = [
        partial(fit, settings, data),
        *[partial(score_fold, *fold) for fold in data.folds(FOLDS)],
    ]
    # Run one extra fit concurrently to keep the cores busy while another plans its next pass.
    concurrency = (
        math.ceil(
            spark.sparkContext.defaultParallelism
            / tasks_per_pass(data.size * (FOLDS - 1) // FOLDS)
        )
        + 1
    )
    model, *fold_margins = run_concurrently(spark, fit_tasks, concurrency)
    margins_df = materialize(reduce(DataFrame.union, fold_margins))
    curves = fit_calibration_curves(margins_df, data.sizes)
    return (
        replace(model, curves=[curves.get(label) for label in range(data.class_count)]),
        margins_df,
    )


def fit_calibration_curves(
    margins_df: DataFrame, class_counts: Mapping[int, int]
) -> dict[int, list[float]]:
    """Fit the sigmoid parameters ``[A, B]`` that minimize cross-entropy for each class in ``class_counts``. Each
    Newton iteration runs one aggregation for all classes; a step that increases a class's loss is halved.
    """
    total = sum(class_counts.values())
    curves = {
        label: np.array([0.0, math.log((total - count + 1) / (count + 1))])
        for label, count in class_counts.items()
    }
    steps = {label: np.zeros(2) for label in class_counts}
    losses = dict.fromkeys(class_counts, math.inf)
    for _ in range(_MAX_STEPS):
        for row in _compute_loss_and_derivatives(
            margins_df,
            class_counts,
            {label: curves[label] + step for label, step in steps.items()},
        ):
            label = row.class_no
            if row.loss > losses[label]:
                steps[label] /= 2
                continue
            curves[label], losses[label] = curves[label] + steps.pop(label), row.loss
            step = -np.linalg.lstsq(
                np.reshape(row.hessian, (2, 2)), np.array(row.gradient)
            )[0]
            if -step @ row.gradient > _TOLERANCE:
                steps[label] = step
        if not steps:
            break
    return {label: curve.tolist() for label, curve in curves.items()}


def _compute_loss_and_derivatives(
    margins_df: DataFrame,
    class_counts: Mapping[int, int],
    curves: Mapping[int, np.ndarray],
) -> list[Row]:
    """Compute the mean cross-entropy, gradient and Hessian for each calibration curve in ``curves``."""
    total = sum(class_counts.values())
    params_by_class = [None] * (max(class_counts) + 1)
    for label, (a, b) in curves.items():
        n_pos = class_counts[label]
        params_by_class[label] = {
            "a": a,
            "b": b,
            "member": (n_pos + 1) / (n_pos + 2),
            "other": 1 / (total - n_pos + 2),
        }
    params = get(
        json_literal(
            params_by_class,
            "array<struct<a double, b double, member double, other double>>",
        ),
        col("class_no"),
    )
    target = when(col("label") == col("class_no"), params["member"]).otherwise(
        params["other"]
    )
    neg_logit = params["a"] * col("margin") + params["b"]
    inputs = (col("margin"), lit(1.0))
    probability = 1 / (1 + exp(neg_logit))
    loss = (
        target * neg_logit
        + greatest(-neg_logit, lit(0.0))
        + log1p(exp(-F.abs(neg_logit)))
    )
    gradient = [avg((target - probability) * x_i) for x_i in inputs]
    hessian = [
        avg(probability * (1 - probability) * x_i * x_j)
        for x_i in inputs
        for x_j in inputs
    ]
    return (
        margins_df.select("label", posexplode("margins").alias("class_no", "margin"))
        .filter(params.isNotNull())
        .groupBy("class_no")
        .agg(
            avg(loss).alias("loss"),
            array(*gradient).alias("gradient"),
            array(*hessian).alias("hessian"),
        )
        .collect()
    )
