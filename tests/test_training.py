"""End-to-end training tests with small budgets: publication, rejection, archiving and recovery."""

import json
import re
from dataclasses import dataclass, replace
from pathlib import Path

import pytest
from axlewatch.learning.families import (
    BoostingSettings,
    ForestSettings,
    LogisticSettings,
    SvmSettings,
)
from axlewatch.operators.registry import model_info
from axlewatch.plans import training
from axlewatch.profiles import ENGINE
from axlewatch.sources.registry_store import Registry
from axlewatch.sources.workspace import Workspace
from tests.support import load_cleaned_records, pairwise_auc


@dataclass(frozen=True)
class FailingSettings(SvmSettings):
    def learn(self, data):
        raise MemoryError("fails on purpose")


def test_retrain_fails_fast_on_unknown_profile(spark, tables, out_dir):
    with pytest.raises(ValueError, match="trailer"):
        training.retrain_all_profiles(
            spark, tables, out_dir, profile_names=["engine", "trailer"], refresh=True
        )
    assert not Path(out_dir).exists()


def test_failing_baseline_is_skipped(spark, tables, out_dir, caplog):
    baselines = [
        LogisticSettings(),
        ForestSettings(trees=20, max_depth=6),
        FailingSettings(),
        BoostingSettings(trees=8),
    ]
    pdf = training.run_baseline_suite(spark, tables, out_dir, baselines).toPandas()
    assert "the svm baseline failed" in caplog.text
    assert len(pdf) == 3 * len(load_cleaned_records(tables, ENGINE))
    leaderboard = Registry(Workspace(spark, out_dir)).read().first().models
    assert [model.model_name for model in leaderboard] == [
        "logistic",
        "forest",
        "boosting",
    ]
    for model in leaderboard:
        test_pdf = pdf[
            (pdf.model_name == model.model_name) & (pdf.split == "test")
        ].sort_values("score")
        assert test_pdf.prediction.is_monotonic_increasing
        assert (
            model.roc_auc == pytest.approx(pairwise_auc(test_pdf.label, test_pdf.score))
            and model.roc_auc > 0.75
        )


def test_svm_baseline_returns_calibrated_probabilities(spark, tables):
    test_pdf = (
        training.run_baseline_suite(spark, tables, baselines=[SvmSettings()])
        .where("split = 'test'")
        .toPandas()
    )
    assert pairwise_auc(test_pdf.label, test_pdf.score) > 0.75
    assert test_pdf.sort_values("score").prediction.is_monotonic_increasing
    # The model was trained on two balanced classes, so the per-class mean scores should average about 0.5.
    assert test_pdf.groupby("label").score.mean().mean() == pytest.approx(0.5, abs=0.05)
