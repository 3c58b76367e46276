"""Tests for sharded gradient boosting against Spark ML and values computed directly from the data."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector

from axlewatch.learning import boosting
from axlewatch.learning.classifiers import CLASSIFIER_TYPES, Boosted, classify
from axlewatch.learning.families import BoostingSettings, TrainingSet
from axlewatch.learning.trees import Shard
from tests.support import run_and_count_jobs, make_df


def make_training_set(spark, features, labels):
    rows = zip(range(len(labels)), labels.astype(int).tolist(), features.tolist())
    df = make_df(spark, rows, "id bigint, label int, features array<double>").coalesce(
        1
    )
    return TrainingSet(
        df, dict(enumerate(np.bincount(labels).tolist())), 2, features.shape[1], 1
    )


def predict_probabilities(training_set, classifier):
    return [
        row.class_scores[1]
        for row in sorted(classify(training_set.rows, classifier).collect())
    ]


@pytest.fixture(scope="module")
def points(spark):
    rng = np.random.default_rng(10)
    features = rng.integers(6, size=(1_500, 3)).astype(float)
    return make_training_set(
        spark,
        features,
        features[:, 0] * features[:, 1] - features[:, 2] > rng.normal(4, 3, size=1_500),
    )


def test_single_shard_probabilities_match_saved_spark_model(spark, points, tmp_path):
    estimator = GBTClassifier(
        featuresCol="vector", maxIter=5, maxDepth=4, stepSize=0.08
    )
    spark_model = estimator.fit(
        points.rows.withColumn("vector", array_to_vector("features"))
    )
    reloaded = CLASSIFIER_TYPES["Boosted"].load(
        spark, str(tmp_path), Boosted(spark_model, 2).save(spark, str(tmp_path))
    )
    model = BoostingSettings(trees=5, max_depth=4, subsample=1.0).learn(points)
    assert predict_probabilities(points, model) == pytest.approx(
        predict_probabilities(points, reloaded), abs=1e-9
    )


def test_boosting_does_not_trigger_a_spark_job_per_round(spark, points):
    model, num_jobs = run_and_count_jobs(
        spark, lambda: BoostingSettings(trees=120, max_train_rows=600).learn(points)
    )
    assert len(model.grove.trees) == 120 and num_jobs < 15
    assert (
        classify(points.rows, model).filter("label = prediction").count()
        > 0.85 * points.size
    )


def test_leaf_values_are_fitted_across_all_shards(spark):
    training_set = make_training_set(spark, np.ones((1_000, 2)), np.arange(1_000) < 123)
    model = BoostingSettings(trees=1, subsample=1.0, max_train_rows=250).learn(
        training_set
    )
    assert model.grove.trees[0].counts == pytest.approx([2 * 0.123 - 1], abs=1e-9)


def test_one_hot_histograms_match_dense_result_without_a_pass_per_feature(monkeypatch):
    rng = np.random.default_rng(16)
    bins = np.vstack(
        [
            rng.integers(6, size=900),
            rng.integers(30, size=900) == np.arange(30)[:, None],
        ]
    )
    shard = Shard(
        bins.astype(np.uint8),
        rng.integers(2, size=900),
        2,
        np.array([0, *range(5, 36)]),
    )
    residuals = rng.normal(size=900)
    row_indices = np.arange(0, 900, 2)
    node_ids = rng.integers(3, size=450)
    input_sizes, original_bincount = [], np.bincount
    monkeypatch.setattr(
        np,
        "bincount",
        lambda values, *args: input_sizes.append(len(values))
        or original_bincount(values, *args),
    )
    histograms = boosting._cumulative_histograms(
        shard, boosting._SparseFeatures.of(shard), residuals, row_indices, node_ids, 3
    )

    operands = (
        node_ids == np.arange(3)[:, None],
        [residuals[row_indices], np.ones(450)],
        bins[:, row_indices, None] <= np.arange(6),
    )
    np.testing.assert_allclose(
        histograms, np.einsum("nr,kr,frb->nkfb", *operands), atol=1e-9
    )
    assert sum(input_sizes) <= 6 * len(row_indices)


def test_trees_are_broadcast_once_for_all_classes(spark, monkeypatch):
    labels = np.arange(600) % 5
    training_set = replace(
        make_training_set(spark, labels[:, None].astype(float), labels), class_count=5
    )
    model = BoostingSettings(trees=40).learn(training_set)
    broadcast_calls = []
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: broadcast_calls.append(1) or original_broadcast(value),
    )
    assert (
        classify(training_set.rows, model).filter("label != prediction").isEmpty()
        and len(broadcast_calls) == 1
    )
