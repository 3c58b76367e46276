"""Tests for train/test splits, k-fold assignment and stratified sampling."""

import math
from collections import Counter

import pytest

from axlewatch.operators import sampling
from axlewatch.plans import preparation
from axlewatch.sources.workspace import Workspace
from tests.support import assert_stratified_split, make_df


def make_labelled_df(spark, sizes):
    labels = [label for label, size in sizes.items() for _ in range(size)]
    return make_df(spark, list(enumerate(labels, -3)), "id bigint, label string")


def test_quotas_use_largest_remainder_and_break_ties_by_lowest_label():
    assert sampling.proportional_quotas({0: 7, 1: 2, 2: 2}, 3) == {0: 2, 1: 1, 2: 0}


@pytest.mark.parametrize("sizes", [{"a": 700, "": 2, "é": 301}, {"a": 2, "b": 2}])
def test_each_class_gets_exactly_its_quota(spark, thin_slices, sizes):
    test_rows = (
        sampling.with_split(make_labelled_df(spark, sizes), "id", sizes)
        .where("split = 'test'")
        .collect()
    )
    assert Counter(row.label for row in test_rows) == Counter(
        sampling.proportional_quotas(sizes, math.ceil(sum(sizes.values()) / 5))
    )


@pytest.mark.parametrize("sizes", [{"a": 41, "alone": 1}, {"only": 11}, {"one": 1}, {}])
def test_unstratified_split_has_expected_test_size(spark, sizes):
    assert not sampling.can_stratify(sizes)
    test_df = sampling.with_split(make_labelled_df(spark, sizes), "id", sizes).where(
        "split = 'test'"
    )
    assert test_df.count() == math.ceil(sum(sizes.values()) / 5)


@pytest.mark.parametrize("folds", [3, 5])
def test_folds_are_balanced_per_class_and_overall(spark, folds):
    sizes = {"a": 1, "b": 1, "c": 2, "d": 400, "e": 7}
    assigned_rows = sampling.with_fold(
        make_labelled_df(spark, sizes), "id", sizes, folds
    ).collect()
    for group_rows in (
        assigned_rows,
        *([row for row in assigned_rows if row.label == label] for label in sizes),
    ):
        fold_sizes = [
            sum(row.fold == fold for row in group_rows) for fold in range(folds)
        ]
        assert (
            sum(fold_sizes) == len(group_rows)
            and max(fold_sizes) - min(fold_sizes) <= 1
        )


def test_split_is_independent_of_partitioning_and_row_order(spark):
    sizes = {"a": 300, "b": 90}
    df = make_labelled_df(spark, sizes)
    shuffled_df = df.repartition(7).sortWithinPartitions("id", ascending=False)
    assert set(sampling.with_split(df, "id", sizes).collect()) == set(
        sampling.with_split(shuffled_df, "id", sizes).collect()
    )


def test_class_sizes_raises_on_too_many_classes(spark, monkeypatch):
    monkeypatch.setattr(sampling, "MAX_CLASSES", 2)
    with pytest.raises(ValueError, match="more than 2 classes"):
        sampling.class_sizes(make_labelled_df(spark, {"a": 1, "b": 1, "c": 1}))


def test_vehicle_records_are_split_randomly_and_partitioned_by_split(
    spark, tables, out_dir
):
    rows = preparation.split_train_test(spark, tables, out_dir).toPandas()
    assert_stratified_split(rows)
    assert rows.stratified.all()
    assert (
        0.4
        < (rows[rows.split == "test"].record_id <= rows.record_id.median()).mean()
        < 0.6
    )
    files = Workspace(spark, out_dir).table("vehicle_split").read().inputFiles()
    assert {path.split("/")[-2] for path in files} == {"split=train", "split=test"}


def test_car_folds_are_shuffled_and_stratified(spark, tables):
    rows = preparation.stratified_kfold(spark, tables).toPandas()
    fold_sizes = rows.groupby(["label", "fold"]).size().unstack()
    assert (
        list(fold_sizes.columns) == [0, 1, 2]
        and (fold_sizes.max(axis=1) - fold_sizes.min(axis=1) <= 1).all()
    )
    assert (
        (rows.record_id <= rows.record_id.median())
        .groupby(rows.fold)
        .mean()
        .between(0.4, 0.6)
        .all()
    )


def test_stratified_sample_preserves_proportions_and_includes_every_class(spark):
    sizes = {"a": 600, "b": 300, "rare": 1}
    sample_df, quotas = sampling.stratified_sample(
        make_labelled_df(spark, sizes), "id", sizes, 30
    )
    assert (
        Counter(row.label for row in sample_df.collect())
        == quotas
        == {"a": 19, "b": 10, "rare": 1}
    )


@pytest.mark.parametrize(
    "sizes", [{"": 2, "a": 203, "b": 2, "c": 7, "é": 31}, {"a": 41, "alone": 1}]
)
def test_splits_and_folds_are_unchanged_when_classes_exceed_inline_limit(
    spark, monkeypatch, sizes
):
    monkeypatch.setattr(sampling, "INLINED_CLASSES", 1)
    df = make_labelled_df(spark, sizes)
    split_df, is_stratified = sampling.split_by_label(df, "id")
    assert set(split_df.collect()) == set(
        sampling.with_split(df, "id", sizes).collect()
    )
    assert is_stratified == sampling.can_stratify(sizes)
    folds_df = sampling.fold_by_label(df, "id", 3)
    assert set(folds_df.collect()) == set(
        sampling.with_fold(df, "id", sizes, 3).collect()
    )


def test_fold_assignment_supports_high_cardinality_labels(spark):
    df = spark.range(150_000).selectExpr("id", "string(least(id, 100000)) AS label")
    fold_sizes_df = sampling.fold_by_label(df, "id", 3).groupBy("fold").count()
    assert dict(fold_sizes_df.collect()) == {0: 50_000, 1: 50_000, 2: 50_000}
