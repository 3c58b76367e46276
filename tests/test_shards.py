"""Tests for decision trees trained on shards, against an exhaustive split search."""

import numpy as np
import pytest

from axlewatch.learning import trees
from axlewatch.learning.classifiers import Forest, classify
from axlewatch.learning.shards import Shards
from axlewatch.learning.trees import Shard, Tree
from tests.support import make_df

POINTS_SCHEMA = "id bigint, label int, features array<double>"


@pytest.fixture(scope="module")
def points(spark):
    values = np.random.default_rng(5).normal(size=(2_500, 3))
    return make_df(
        spark,
        [
            (index, int(row[0] + row[1] > 0), row)
            for index, row in enumerate(values.tolist())
        ],
        POINTS_SCHEMA,
    )


@pytest.mark.parametrize("histogram_values", [50, 2**22])
def test_each_split_minimizes_gini_impurity_within_depth_and_leaf_limits(
    monkeypatch, histogram_values
):
    monkeypatch.setattr(trees, "_MAX_HISTOGRAM_VALUES", histogram_values)
    rng = np.random.default_rng(6)
    bins = rng.integers(6, size=(3, 400), dtype=np.uint8)
    labels = rng.integers(3, size=400)
    tree = Tree.grow(
        Shard(bins, labels, 3, np.arange(0, 16, 5)), 6, 4, 3, np.random.default_rng(7)
    )
    above_threshold = np.stack([bins[rule // 5] > rule % 5 for rule in range(15)])
    class_probs = tree.votes(above_threshold)

    def compute_weighted_gini(*subsets):
        return sum(
            len(rows) - (np.bincount(labels[rows]) ** 2).sum() / len(rows)
            for rows in subsets
        )

    def check_subtree(node, rows, depth):
        splits = [(rows[~mask[rows]], rows[mask[rows]]) for mask in above_threshold]
        candidate_impurities = [
            compute_weighted_gini(*subsets)
            for subsets in splits
            if depth < 6 and min(map(len, subsets)) >= 4
        ]
        children = tree.children.reshape(-1, 2)[node]
        subsets = [rows] if children[0] == node else splits[tree.rules[node]]
        assert len(rows) >= 4 and compute_weighted_gini(*subsets) == pytest.approx(
            min([compute_weighted_gini(rows), *candidate_impurities])
        )
        if children[0] == node:
            assert (
                class_probs[rows] == np.bincount(labels[rows], minlength=3) / len(rows)
            ).all()
        else:
            for child, child_rows in zip(children, subsets):
                check_subtree(child, child_rows, depth + 1)

    check_subtree(0, np.random.default_rng(7).integers(400, size=400), 0)


def test_shards_have_bounded_size_and_cover_all_rows(points):
    shards = Shards.of(
        points.withColumn("label", points.id.cast("int")), 2_500, 2_500, 1_000
    )
    ids_by_shard = [
        np.frombuffer(row.labels, np.int32) for row in shards.table.collect()
    ]
    assert [len(ids) for ids in ids_by_shard] == pytest.approx([1_000] * 3, rel=0.1)
    assert set(np.concatenate(ids_by_shard)) == set(range(2_500))


def test_tree_is_deterministic_given_its_index(points):
    full_forest = Shards.of(points, 2_500, 2, 1_000).grow(range(7), 8, 2, 2)
    partial_forest = Shards.of(points.repartition(5), 2_500, 2, 1_000).grow(
        range(2, 7), 8, 2, 2
    )
    assert [tree.to_bytes() for tree in full_forest.trees[2:]] == [
        tree.to_bytes() for tree in partial_forest.trees
    ]
    assert (
        classify(points, Forest([full_forest])).filter("label = prediction").count()
        > 0.95 * 2_500
    )


def test_constant_features_predict_class_priors(spark):
    df = make_df(
        spark,
        [(index, int(index % 4 == 0), [1.0, 2.0]) for index in range(400)],
        POINTS_SCHEMA,
    )
    forest = Forest([Shards.of(df, 400, 2, 1_000).grow(range(20), 5, 1, 2)])
    assert classify(df, forest).first().class_scores == pytest.approx(
        [0.75, 0.25], abs=0.02
    )


def test_deep_trees_train_in_single_spark_job(spark, points):
    shards = Shards.of(points, 2_500, 2, 1_000)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "growing")
    try:
        shards.grow(range(6), 30, 1, 2)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("growing")) == 1


def test_batch_training_matches_individual_trees_with_fewer_split_searches(monkeypatch):
    rng = np.random.default_rng(11)
    bins = rng.integers(8, size=(4, 3_000), dtype=np.uint8)
    shard = Shard(
        bins,
        (bins.sum(axis=0) > rng.normal(14, 4, size=3_000)).astype(int),
        2,
        np.arange(0, 29, 7),
    )
    param_grid = {
        (max_depth, min_leaf)
        for max_depth in (0, 3, 6, 30)
        for min_leaf in (1, 2, 9, 40)
    }
    search_calls = []
    original_split_search = trees._purest
    monkeypatch.setattr(
        trees,
        "_purest",
        lambda *args: search_calls.append(1) or original_split_search(*args),
    )
    trees_by_params = Tree.grow_together(
        shard, param_grid, 2, np.random.default_rng(12)
    )
    batch_search_count = len(search_calls)
    for params in param_grid:
        assert (
            trees_by_params[params].to_bytes()
            == Tree.grow(shard, *params, 2, np.random.default_rng(12)).to_bytes()
        )
    assert 2 * batch_search_count < len(search_calls) - batch_search_count


def test_batch_trained_sub_forests_match_individual_training(points):
    shards = Shards.of(points, 2_500, 2, 1_500)
    forest_specs = [(range(90), 3, 1, 2), (range(4, 9), 12, 5, 2), (range(6), 12, 5, 1)]
    for spec, load_sub_forest in zip(
        forest_specs, shards.grow_together(forest_specs), strict=True
    ):
        assert [tree.to_bytes() for tree in load_sub_forest().trees] == [
            tree.to_bytes() for tree in shards.grow(*spec).trees
        ]


@pytest.mark.parametrize("class_count", [2, 5])
def test_sparse_histograms_build_same_tree_with_fewer_counted_values(
    monkeypatch, class_count
):
    rng = np.random.default_rng(13)
    readings = rng.integers(8, size=(2, 4_000))
    category = rng.integers(40, size=4_000)
    bins = np.vstack(
        [np.zeros((3, 4_000)), readings, category == np.arange(40)[:, None]]
    ).astype(np.uint8)
    labels = (
        readings.sum(axis=0) // 4 + category + (rng.random(4_000) < 0.2)
    ) % class_count
    shard = Shard(bins, labels, class_count, np.cumsum([0, *bins.max(axis=1).tolist()]))
    input_sizes, original_bincount = [], np.bincount
    monkeypatch.setattr(
        np,
        "bincount",
        lambda values, *args: input_sizes.append(len(values))
        or original_bincount(values, *args),
    )

    def grow_and_count_values():
        input_sizes.clear()
        return Tree.grow(shard, 12, 2, 7, np.random.default_rng(14)).to_bytes(), sum(
            input_sizes
        )

    sparse_tree, sparse_value_count = grow_and_count_values()
    monkeypatch.setattr(trees, "_ROWS_PER_START", -4_000)
    dense_tree, dense_value_count = grow_and_count_values()
    assert sparse_tree == dense_tree and 4 * sparse_value_count < dense_value_count
