"""Tests for physical plan properties that determine whether a job scales."""

import re

import pytest

from axlewatch.plans import (
    evaluation,
    ingestion,
    insights,
    intake,
    monitoring,
    preparation,
    profiling,
    registry,
)


@pytest.fixture(autouse=True)
def planned_as_if_large(monkeypatch):
    monkeypatch.setattr("axlewatch.session.SMALL_BYTES", 0)


@pytest.fixture(scope="module")
def plan_of(spark, awkward_tables):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)

    def get_physical_plan(job, execute=False):
        result_df = job(session, awkward_tables)
        if execute:
            result_df.collect()
        return (
            result_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .partition("== Initial Plan ==")[0]
        )

    return get_physical_plan


EXPECTED_SHUFFLES = {
    insights.feature_impacts: 0,
    insights.pick_service: 0,
    insights.band_readings: 0,
    insights.interpret_readings: 0,
    insights.reading_summaries: 0,
    intake.vin_features: 0,
    intake.coerce_numeric_text: 0,
    ingestion.resolve_target_and_features: 0,
    preparation.cap_outliers_iqr: 0,
    preparation.stratified_kfold: 0,
    preparation.encode_logged_vehicles: 0,
    registry.content_hash: 0,
    insights.vehicle_alert_summary: 1,
    insights.model_band_agreement: 1,
    ingestion.csv_column_quality: 1,
    monitoring.scan_prediction_windows: 1,
    preparation.clean_vehicle_records: 1,
    profiling.quantile_stats_approx: 1,
    registry.model_info_report: 1,
    evaluation.classification_metrics: 2,
    evaluation.best_trial: 2,
    evaluation.roc_auc_approx: 2,
}


@pytest.mark.parametrize("job", EXPECTED_SHUFFLES)
def test_plan_has_single_scan_expected_shuffles_and_no_python_udfs(plan_of, job):
    plan = plan_of(job)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (
        1,
        EXPECTED_SHUFFLES[job],
    )
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_lookback_scan_pushes_down_filters_and_prunes_columns(plan_of):
    plan = plan_of(monitoring.psi_categorical_shares, execute=True)
    (scan,) = [line for line in plan.splitlines() if "prediction_log.parquet" in line]
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", scan
    ).groups()
    assert (
        "GreaterThanOrEqual(ts," in pushed_filters
        and "In(profile_name," in pushed_filters
    )
    assert (
        "tire_condition" in read_schema
        and "engine_rpm" not in read_schema
        and "vin" not in read_schema
    )


@pytest.mark.parametrize(
    ("job", "unused"),
    [
        (insights.pick_service, "coolant_temp"),
        (insights.interpret_readings, "fuel_type"),
    ],
)
def test_nested_inputs_are_pruned(plan_of, job, unused):
    assert unused not in plan_of(job).partition("ReadSchema")[2]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (monitoring.psi_categorical_shares, "prediction_log"),
        (monitoring.drift_by_make, "prediction_log"),
        (profiling.class_balance, "car_records"),
    ],
)
def test_totals_over_free_text_avoid_window_and_second_scan(plan_of, job, table):
    plan = plan_of(job, execute=True)
    assert (
        not re.search(r"windowspecdefinition\((?!vin#)", plan)
        and plan.count(f"{table}.parquet") == 1
    )
