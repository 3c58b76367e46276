"""Tests for model families and hyperparameter search, using held-out data and NumPy reference solvers."""

from dataclasses import replace

import numpy as np
import pytest
from axlewatch.learning.families import (
    BoostingSettings,
    ForestSettings,
    LogisticSettings,
    SvmSettings,
    TrainingSet,
)
from axlewatch.learning.kernels import KernelMap
from axlewatch.learning.model import Model
from axlewatch.learning.preparation import split_and_encode
from axlewatch.plans import training
from axlewatch.profiles import CARS, ENGINE, VEHICLE, SearchSpace
from axlewatch.sources.tables import read_records
from axlewatch.sources.workspace import Workspace
from tests.support import (
    assert_stratified_split,
    load_cleaned_records,
    make_df,
    fit_logistic_weights,
    pairwise_auc,
    robust_scale,
    weighted_f1,
    write_tables,
)

SMALL_SEARCH_SPACE = SearchSpace(trees=(10, 30), max_depth=(3, 6), min_leaf=(1, 10))


@pytest.fixture(scope="module")
def engine(tables):
    records = load_cleaned_records(tables, ENGINE)
    return (
        robust_scale(records[list(ENGINE.numeric)].values),
        (records.engine_condition == 1).values,
    )


@pytest.fixture(scope="module")
def cars(spark, tables):
    return split_and_encode(read_records(spark, tables, CARS), CARS)


def test_logistic_weights_match_newtons_method(spark, tables, engine):
    actual = training.train_logistic(spark, tables).collect()
    assert [row.term for row in actual] == [*ENGINE.numeric, "intercept"]
    assert [row.weight for row in actual] == pytest.approx(
        fit_logistic_weights(*engine), rel=1e-3
    )


def test_linear_svm_minimizes_hinge_objective(spark, tables, engine):
    features, is_faulty = engine
    signed_features = (
        np.column_stack([features, np.ones(len(features))])
        * np.where(is_faulty, 1, -1)[:, None]
    )
    penalty = np.diag([1.0] * features.shape[1] + [0.0])

    def objective(weights):
        return (
            weights @ penalty @ weights / 2
            + np.maximum(1 - signed_features @ weights, 0).sum()
        )

    optimal_weights = np.zeros(signed_features.shape[1])
    for _ in range(500):
        slack = np.maximum(np.abs(1 - signed_features @ optimal_weights), 1e-8)
        optimal_weights = np.linalg.solve(
            2 * penalty + signed_features.T / slack @ signed_features,
            signed_features.T @ (1 + 1 / slack),
        )

    actual = training.train_svm_linear(spark, tables).toPandas()
    assert actual.objective.values == pytest.approx(objective(actual.weight.values))
    assert actual.objective[0] == pytest.approx(objective(optimal_weights), rel=2e-3)


@pytest.mark.parametrize("job", [training.train_logistic, training.train_svm_linear])
def test_single_class_returns_no_weights(spark, tmp_path, job):
    records = [
        {"record_id": index, "engine_rpm": index, "engine_condition": label}
        for index, label in enumerate([0, None, 2])
    ]
    assert job(spark, write_tables(tmp_path, engine_records=records)).count() == 0


@pytest.mark.parametrize(("kernel", "degree"), [("rbf", None), ("poly", 3)])
def test_kernel_map_approximates_exact_kernel(spark, kernel, degree):
    values = np.random.default_rng(2).normal(size=(400, 3))
    points_df = make_df(
        spark, enumerate(values.tolist()), "id bigint, features array<double>"
    )
    kernel_map = KernelMap.fit(points_df, kernel, "scale", degree)
    mapped_features = np.stack(
        points_df.select("id", kernel_map.apply(points_df.features).alias("mapped"))
        .orderBy("id")
        .toPandas()
        .mapped
    )
    gamma = 1 / (3 * values.var())
    exact_kernel = (
        (gamma * values @ values.T) ** 3
        if degree
        else np.exp(-gamma * ((values[:, None] - values) ** 2).sum(axis=2))
    )
    assert np.abs(mapped_features @ mapped_features.T - exact_kernel).mean() < 1e-3


@pytest.mark.parametrize(
    "settings",
    [
        LogisticSettings(),
        ForestSettings(trees=50, max_depth=6),
        SvmSettings(),
        BoostingSettings(trees=8),
    ],
    ids=lambda s: s.name,
)
def test_each_model_family_fits_three_classes_and_round_trips(
    spark, cars, out_dir, settings
):
    model = Model.train(settings, cars.train)
    run = Workspace(spark, out_dir).start_run("cars")
    model.save(spark, run)
    test_df = cars.records.where("split = 'test'")
    predictions, reloaded_predictions = (
        m.predict(test_df).orderBy("record_id").toPandas()
        for m in (model, Model.load(spark, run))
    )
    assert weighted_f1(predictions.label, predictions.prediction) > 0.7
    assert np.stack(predictions.class_scores).sum(axis=1) == pytest.approx(1)
    np.testing.assert_allclose(
        np.stack(reloaded_predictions.class_scores),
        np.stack(predictions.class_scores),
        atol=1e-12,
    )


def test_single_class_model_always_predicts_that_class(spark, cars):
    single_class_train = replace(
        cars.train,
        rows=cars.train.rows.where("label = 1"),
        sizes={1: cars.train.sizes[1]},
    )
    predictions_df = Model.train(SvmSettings(), single_class_train).predict(
        cars.records
    )
    assert predictions_df.select("prediction").distinct().collect() == [(1,)]


@pytest.mark.parametrize(
    ("job", "settings", "lowest_auc"),
    [
        (training.train_random_forest, ForestSettings(trees=50), 0.8),
        (training.train_boosted_trees, BoostingSettings(trees=10), 0.75),
    ],
)
def test_tree_baselines_exceed_min_auc_on_test_split(
    spark, tables, job, settings, lowest_auc
):
    predictions = job(spark, tables, settings=settings).toPandas()
    assert_stratified_split(predictions)
    assert (
        predictions.prediction == (predictions.probability > 0.5)
    ).all() and predictions.probability.between(0, 1).all()
    test_predictions = predictions[predictions.split == "test"]
    assert (
        pairwise_auc(test_predictions.label, test_predictions.probability) > lowest_auc
    )


def test_kernel_svm_predicts_maintenance_types(spark, tables):
    test_predictions = (
        training.train_svm_kernel(spark, tables).where("split = 'test'").toPandas()
    )
    assert weighted_f1(test_predictions.label, test_predictions.prediction) > 0.75


def test_forest_trained_on_capped_sample_predicts_all_rows(spark, tables, out_dir):
    predictions = training.train_random_forest(
        spark, tables, out_dir, ForestSettings(trees=20, max_train_rows=600)
    ).toPandas()
    assert sorted(predictions.record_id) == list(
        load_cleaned_records(tables, VEHICLE).index
    )
    assert (
        pairwise_auc(
            *predictions[predictions.split == "test"][["label", "probability"]].values.T
        )
        > 0.8
    )
    (sub_forest,) = Model.load(
        spark, Workspace(spark, out_dir).runs("vehicle")[0]
    ).classifier.groves
    assert sub_forest.totalNumNodes < 20 * 2 * 600 / 3


def test_forest_is_independent_of_core_count(spark, cars, monkeypatch):
    monkeypatch.setattr("axlewatch.learning.families._MIN_PARTITION_ROWS", 400)

    def train_and_score(core_count):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", core_count)
        model = Model.train(ForestSettings(trees=60, max_depth=3), cars.train)
        return sorted(
            model.predict(cars.records).select("record_id", "class_scores").collect()
        )

    assert train_and_score(1) == train_and_score(16)


def test_svm_respects_landmark_count_and_warns_when_not_converged(cars, caplog):
    svm = SvmSettings(landmarks=9, max_iterations=2).learn(TrainingSet.of(cars.train))
    assert len(svm.kernel.landmarks) == 9 and "has not converged" in caplog.text


def fit_platt_scaling(margins, is_positive):
    positive_count = is_positive.sum()
    negative_count = (~is_positive).sum()
    targets = np.where(
        is_positive,
        (positive_count + 1) / (positive_count + 2),
        1 / (negative_count + 2),
    )
    design, weights = np.column_stack([margins, np.ones(len(margins))]), np.zeros(2)
    for _ in range(50):
        probs = 1 / (1 + np.exp(-design @ weights))
        weights -= np.linalg.solve(
            design.T * (probs * (1 - probs)) @ design, design.T @ (probs - targets)
        )
    return lambda margin: 1 / (1 + np.exp(-weights[0] * margin - weights[1]))


def test_calibrated_probabilities_match_platt_scaling_and_round_trip(
    spark, tables, out_dir
):
    actual = training.calibrate_svm_probabilities(spark, tables, out_dir).toPandas()
    for profile in (CARS, ENGINE):
        profile_rows = actual[actual.profile_name == profile.name]
        pivoted = profile_rows.pivot(
            index=["record_id", "split", "label"], columns="class_name"
        )
        labels, is_train = (
            pivoted.index.get_level_values("label"),
            pivoted.index.get_level_values("split") == "train",
        )
        platt_probs = pivoted.margin.apply(
            lambda margins: fit_platt_scaling(
                margins[is_train], labels[is_train] == margins.name
            )(margins)
        )
        assert len(pivoted) == len(load_cleaned_records(tables, profile))
        np.testing.assert_allclose(
            pivoted.probability,
            platt_probs.div(platt_probs.sum(axis=1), axis=0),
            atol=1e-5,
        )
        assert (
            min(
                pairwise_auc(
                    labels[~is_train] == name, pivoted.probability[name][~is_train]
                )
                for name in platt_probs
            )
            > 0.75
        )

        model = Model.load(spark, Workspace(spark, out_dir).runs(profile.name)[0])
        reloaded_scores = (
            model.predict(read_records(spark, tables, profile))
            .toPandas()
            .set_index("record_id")
            .class_scores
        )
        test_ids = pivoted.index.get_level_values("record_id")[~is_train]
        np.testing.assert_allclose(
            np.stack(reloaded_scores[test_ids]),
            pivoted.probability[~is_train],
            atol=1e-9,
        )
