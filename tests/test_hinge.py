"""Tests for SVM training against a slow, exact reference solver."""

import numpy as np
import pytest

from axlewatch.learning import hinge
from axlewatch.learning.families import SvmSettings, TrainingSet
from tests.support import run_and_count_jobs, make_df

VALUES = np.random.default_rng(8).normal(size=(900, 3))
LABELS = np.digitize(
    VALUES[:, 0] + VALUES[:, 1] ** 2 + np.random.default_rng(9).normal(size=900),
    [0, 1.5],
)


def make_training_set(spark, labels, class_count):
    points = zip(range(len(labels)), labels.tolist(), VALUES.tolist())
    df = make_df(
        spark, points, "id bigint, label int, features array<double>"
    ).repartition(3)
    return TrainingSet(
        df, dict(enumerate(np.bincount(labels).tolist())), class_count, 3, 3
    )


def objective(signed_features, penalty, weights):
    return weights**2 @ penalty / 2 + np.maximum(1 - signed_features @ weights, 0).sum()


def min_objective(signed_features, penalty):
    weights = np.zeros(len(penalty))
    for _ in range(300):
        slack = np.maximum(np.abs(1 - signed_features @ weights), 1e-8)
        weights = np.linalg.solve(
            2 * np.diag(penalty) + signed_features.T / slack @ signed_features,
            signed_features.T @ (1 + 1 / slack),
        )
    return objective(signed_features, penalty, weights)


@pytest.mark.parametrize(
    ("kernel", "class_count", "opening_rows"),
    [("rbf", 3, 900), ("rbf", 2, 100), ("poly", 3, 300)],
)
def test_each_class_converges_on_full_dataset_in_few_jobs(
    spark, monkeypatch, kernel, class_count, opening_rows
):
    monkeypatch.setattr(hinge, "_OPENING_ROWS", opening_rows)
    monkeypatch.setattr(hinge, "_MIN_TASK_ROWS", 300)
    labels = np.minimum(LABELS, class_count - 1)
    settings = SvmSettings(kernel=kernel, degree=2, landmarks=20)
    training_set = make_training_set(spark, labels, class_count)
    svm, job_count = run_and_count_jobs(spark, lambda: settings.learn(training_set))
    assert job_count < 35

    mapped_features = np.column_stack(
        [svm.kernel.similarity()(VALUES) @ svm.kernel.projection, np.ones(len(VALUES))]
    )
    penalty = np.append(np.ones(svm.kernel.width), class_count > 2)
    for label in range(class_count):
        signed_features = mapped_features * np.where(labels == label, 1, -1)[:, None]
        actual = objective(
            signed_features,
            penalty,
            np.append(svm.weights[label], svm.intercepts[label]),
        )
        assert actual == pytest.approx(
            min_objective(signed_features, penalty), rel=settings.tolerance
        )


def test_empty_class_gets_negative_margins(spark):
    training_set = make_training_set(spark, LABELS, 4)
    margins_df = (
        SvmSettings(kernel="linear").learn(training_set).with_margins(training_set.rows)
    )
    assert margins_df.filter("margins[3] > -0.5").isEmpty()


@pytest.mark.parametrize("kernel", ["linear", "rbf", "poly"])
def test_single_task_fit_avoids_per_iteration_jobs_and_matches_distributed_fit(
    spark, monkeypatch, kernel
):
    training_set = make_training_set(spark, LABELS, 3)
    settings = SvmSettings(20.0, kernel, "auto", degree=4, landmarks=30)
    single_task_svm, job_count = run_and_count_jobs(
        spark, lambda: settings.learn(training_set)
    )
    assert job_count <= 4

    monkeypatch.setattr(hinge, "_MIN_TASK_ROWS", 300)
    monkeypatch.setattr(hinge, "_NARROW_WIDTH", 0)
    distributed_svm = settings.learn(training_set)
    np.testing.assert_allclose(
        single_task_svm.weights, distributed_svm.weights, atol=1e-6
    )
    np.testing.assert_allclose(
        single_task_svm.intercepts, distributed_svm.intercepts, atol=1e-6
    )


def test_gram_computation_is_shared_across_classes_with_overlapping_bands(monkeypatch):
    in_band = (
        np.random.default_rng(17).random((12, len(VALUES)))
        < np.array([0, 0.1, *[0.99] * 10])[:, None]
    )
    gram_matrices = np.zeros((12, 3, 3))
    row_counts = []
    original_gram = hinge._gram
    monkeypatch.setattr(
        hinge, "_gram", lambda rows: row_counts.append(len(rows)) or original_gram(rows)
    )
    hinge._accumulate_gram_matrices(gram_matrices, VALUES, in_band)
    np.testing.assert_allclose(
        gram_matrices, [VALUES[mask].T @ VALUES[mask] for mask in in_band]
    )
    assert 4 * sum(row_counts) < in_band.sum()
