"""Tests for the cross-validation folds used in calibration and hyperparameter search."""

from collections import Counter

from axlewatch.learning.families import TrainingSet
from tests.support import run_and_count_jobs, make_df


def test_extra_folds_add_no_spark_jobs_and_class_sizes_are_correct(spark):
    rows = [
        (row_id, row_id % 2 if row_id else 2, [float(row_id)]) for row_id in range(103)
    ]
    df = make_df(spark, rows, "id bigint, label int, features array<double>")
    training_set = TrainingSet(df, {0: 51, 1: 51, 2: 1}, 3, 1, 1)
    _, two_fold_jobs = run_and_count_jobs(spark, lambda: training_set.folds(2))
    folds, five_fold_jobs = run_and_count_jobs(spark, lambda: training_set.folds(5))
    assert five_fold_jobs <= two_fold_jobs
    for train_split, validation_df in folds:
        train_rows = train_split.rows.collect()
        assert train_split.sizes == Counter(row.label for row in train_rows)
        assert sorted(train_rows + validation_df.collect()) == rows
