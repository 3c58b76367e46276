"""Small test cases with hand-computed expected results, independent of the reference SQL."""

import math
from datetime import date, datetime

import pytest
from pytest import approx

from axlewatch.plans import (
    evaluation,
    insights,
    intake,
    monitoring,
    profiling,
    registry,
    scoring,
)
from tests.support import collect_as_dicts, utc, write_tables


def make_log_row(log_id, day, profile_name, vin, label, status=None, **inputs):
    return (
        log_id,
        utc(2026, 1, day),
        profile_name,
        vin,
        inputs,
        float(label),
        label,
        status,
    )


def make_trial_predictions(model, trial_no, *folds):
    """Build prediction rows for a trial. Each fold is a string of space-separated true/predicted label pairs."""
    return [
        (1, model, trial_no, fold, *map(int, pair))
        for fold, pairs in enumerate(folds)
        for pair in pairs.split()
    ]


def held_out(model_name, *scores):
    return [
        (1, model_name, None, None, int(i < 2), int(p > 0.5), [1 - p, p])
        for i, p in enumerate(scores)
    ]


def document(doc_id, kind, f1, store="database"):
    models = [{"f1": f1, "winner": True}]
    return (
        doc_id,
        kind,
        store,
        "cars",
        utc(2026, 1, doc_id),
        None,
        None,
        None,
        {"f1": f1},
        models,
    )


TABLES = {
    "vehicle_records": [],
    "engine_records": [
        {"record_id": i, "engine_rpm": i, "engine_condition": int(i < 2)}
        for i in range(5)
    ],
    "car_records": [
        (1, 0.0, None, None, "Repair"),
        (2, 0.0, None, None, "Repair"),
        (3, 10.0, None, None, "Repair"),
        (4, 10.0, None, None, "Routine"),
    ],
    "prediction_log": [
        make_log_row(
            1, 10, "cars", "A", 0, engine_temperature=0.5, maintenance_type="Repair"
        ),
        make_log_row(
            2,
            10,
            "cars",
            "A",
            1,
            "Anomaly Detected",
            engine_temperature=10.0,
            maintenance_type="Routine",
        ),
        make_log_row(
            3,
            11,
            "cars",
            "B",
            1,
            engine_temperature=9.0,
            tire_pressure=29.0,
            maintenance_type="Other",
        ),
        make_log_row(
            4, 11, "cars", "B", 0, engine_temperature=11.0, tire_pressure=40.0
        ),
        make_log_row(5, 12, "vehicle", "A", 0, tire_condition="Worn Out"),
        make_log_row(
            6,
            13,
            "vehicle",
            "A",
            1,
            brake_condition="Worn Out",
            vehicle_age=12,
            odometer_reading=112_345.9,
        ),
        make_log_row(7, 14, "vehicle", "C", 1),
        make_log_row(8, 15, "Cars", None, 0),
    ],
    "score_requests": [
        (1, utc(2026, 1, 2), "boats"),
        (1, utc(2026, 1, 2), "boats"),
        (2, utc(2026, 1, 3), "boats"),
    ],
    "vin_decodes": [
        (1, "A", "2020", "Old", "Z"),
        (2, "A", "2020", "Orvanta", "Y"),
        (3, "D", "2020", "Orvanta", "X"),
        (4, "E", "20", "Old"),
    ],
    "sensor_ranges": [
        (
            "engine_temperature",
            "cars",
            1,
            "Heat",
            "°C",
            0.0,
            10.0,
            "cold",
            "hot",
            "fine",
        ),
        (
            "tire_pressure",
            "cars",
            2,
            "Tyres",
            " PSI",
            30.0,
            36.0,
            "soft",
            "hard",
            "firm",
        ),
    ],
    "repair_costs": [
        (1, "default", "Check", 1.0),
        (2, "brake_worn", "Pads", 2.0),
        (3, "brake_worn_severe", "Outdated", 3.0),
        (4, "brake_worn_severe", "Pads and discs", 4.0),
        (5, "high_mileage_routine", "Service", 5.0),
    ],
    "eval_predictions": [
        *make_trial_predictions("svm", 0, "11 00", "11 01", "10"),
        *make_trial_predictions("forest", 1, "10", "11", "11 10"),
        *make_trial_predictions("forest", 2, "11"),
        *held_out("tuned", 0.9, 0.4, 0.4, 0.1),
        *held_out("forest", 0.9, 0.8, 0.7, 0.1),
        *held_out("deployed", 0.9, 0.1, 0.9, 0.1),
    ],
    "registry_docs": [
        *[
            document(doc_id, "baselines", f1)
            for doc_id, f1 in enumerate([0.5, 0.25, 0.5, 0.75], 1)
        ],
        document(5, "manifest", 0.5),
        document(6, "manifest", 0.9, "disk"),
        document(7, "manifest", 0.25),
    ],
    "stored_files": [
        ("runs/cars/12_31_2025_00_00_00/model.txt", utc(2026, 1, 9), "abc"),
        ("runs/cars/12_31_2025_00_00_00/notes.txt", utc(2026, 1, 9), ""),
        ("runs/cars/01_01_2026_00_00_00/notes.txt", utc(2026, 1, 1), ""),
        (
            "data/1/car_records.csv",
            utc(2026, 1, 1),
            "tire_pressure,MAINTENANCE-TYPE\n1,a\nna,b\nsoft\n1,2,3",
        ),
        ("data/2/car_records.csv", utc(2026, 1, 1), "engine_temperature,outcome"),
    ],
}


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), **TABLES)

    def collect_job_output(job, columns, **filters):
        rows = [
            row
            for row in collect_as_dicts(job(spark, data_dir))
            if filters.items() <= row.items()
        ]
        return sorted(tuple(row[column] for column in columns.split()) for row in rows)

    return collect_job_output


def term(live_share, train_share):
    return (live_share - train_share) * math.log(live_share / train_share)


def test_training_distribution_and_class_balance(result):
    snapshot_columns = "feature mean std categories counts"
    assert result(
        profiling.snapshot_training_distribution, snapshot_columns, profile_name="cars"
    ) == [
        (
            "engine_temperature",
            5,
            approx(math.sqrt(100 / 3)),
            None,
            [2, 0, 0, 0, 0, 0, 0, 0, 0, 2],
        ),
        ("maintenance_type", None, None, ["Repair", "Routine"], [3, 1]),
    ]
    assert result(
        profiling.class_balance,
        "class_name row_count share can_stratify oversample rows_to_add",
    ) == [
        ("0", 3, 0.6, True, True, 0),
        ("1", 2, 0.4, True, True, 1),
        ("Repair", 2, 2 / 3, False, False, 0),
        ("Routine", 1, 1 / 3, False, False, 0),
    ]


def test_drift_by_bin_category_day_and_make(result):
    assert result(
        monitoring.psi_numeric_bins, "lower_edge train_count live_count psi_term"
    ) == [
        (0, 2, 1, approx(term(1 / 3, 1 / 2))),
        *[(edge, 0, 0, 0) for edge in range(1, 9)],
        (9, 2, 2, approx(term(2 / 3, 1 / 2))),
    ]
    assert result(
        monitoring.psi_categorical_shares, "category live_count n_live psi_term"
    ) == [
        ("Repair", 1, 3, approx(term(1 / 2, 3 / 4))),
        ("Routine", 1, 3, approx(term(1 / 2, 1 / 4))),
    ]
    single_bin_psi = round(term(1, 1 / 2) + term(0.0001, 1 / 2), 4)
    filters = {"feature": "engine_temperature"}
    assert result(
        monitoring.drift_daily_history,
        "log_date n_live psi verdict first_drifted",
        **filters,
    ) == [
        (date(2026, 1, 10), 2, 0, "stable", date(2026, 1, 11)),
        (date(2026, 1, 11), 2, single_bin_psi, "drifted", date(2026, 1, 11)),
    ]
    assert result(monitoring.drift_by_make, "make psi", **filters) == [
        ("ORVANTA", 0),
        ("UNKNOWN", single_bin_psi),
    ]


def test_cross_validation_and_holdout_metrics(result):
    assert result(
        evaluation.cv_mean_score, "trial_no fold_count cv_f1 min_f1 max_f1"
    ) == [
        (0, 3, approx(5 / 9), 0, 1),
        (1, 3, approx(5 / 9), 0, 1),
        (2, 1, 1, 1, 1),
    ]
    assert result(evaluation.best_trial, "model_name trial_no finished_trials") == [
        ("forest", 1, 2)
    ]
    cells = result(
        evaluation.confusion_matrix,
        "true_label predicted_label row_count class_share",
        model_name="tuned",
    )
    assert cells == [(0, 0, 2, 1), (1, 0, 1, 0.5), (1, 1, 1, 0.5)]
    comparison = result(
        evaluation.champion_challenger, "new_f1 deployed_f1 difference accepted"
    )
    assert comparison == [(approx(2 / 3), 0.5, 0.166666667, True)]
    assert result(
        evaluation.baseline_leaderboard,
        "list_no model_name f1 roc_auc winner beats_winner",
    ) == [
        (1, "forest", approx(0.8), 1, False, True),
        (2, "tuned", approx(2 / 3), 0.875, True, False),
    ]


def test_registry_histories(result):
    assert result(
        registry.promotion_history, "doc_id deployed_f1 difference accepted"
    ) == [
        (1, None, 0.5, True),
        (2, 0.5, -0.25, False),
        (3, 0.5, 0, False),
        (4, 0.5, 0.25, True),
    ]
    changes = result(
        registry.metric_diff, "doc_id old_value delta direction", metric="f1"
    )
    assert changes == [(5, None, None, None), (7, 0.5, -0.25, "down")]


def test_catalog_and_unknown_profiles(result):
    assert result(intake.make_catalog, "make model_year model_names curated") == [
        ("Old", 0, [], False),
        ("Old", 2020, ["Z"], False),
        ("Orvanta", 2020, ["X", "Y"], True),
    ]
    assert result(
        scoring.unknown_profiles, "source profile_name occurrences last_seen"
    ) == [
        ("log", "Cars", 1, datetime(2026, 1, 15)),
        ("requests", "boats", 2, datetime(2026, 1, 3)),
    ]


def test_feature_impacts_services_and_costs(result):
    assert result(
        insights.feature_impacts,
        "impact_rank feature value_text contribution share",
        log_id=6,
    )[:4] == [
        (1, "brake_condition", "Worn Out", 0.38, 1),
        (2, "vehicle_age", "12 yrs", approx(0.21), approx(0.21 / 0.38)),
        (
            3,
            "odometer_reading",
            "112,345 km",
            approx(0.0617295),
            approx(0.0617295 / 0.38),
        ),
        (4, "tire_condition", "", 0, 0),
    ]
    services = result(insights.pick_service, "log_id flag_count service")
    assert services == [(5, 1, "Check"), (6, 2, "Pads and discs"), (7, 0, "Service")]
    forecast = result(
        insights.fleet_cost_forecast, "make trigger_code vehicles cost_low cost_high"
    )
    assert forecast == [
        ("ORVANTA", "brake_worn_severe", 1, 4, None),
        ("UNKNOWN", "high_mileage_routine", 1, 5, None),
    ]


def test_sensor_bands_and_messages(result):
    assert result(insights.band_readings, "verdict sentence", log_id=4) == [
        ("alert", "Tyres (40 PSI) — hard."),
        ("watch", "Heat (11°C) — hot."),
    ]
    assert result(insights.interpret_readings, "log_id headline") == [
        (1, "All sensors nominal"),
        (2, "Model flagged anomaly · sensors look in-band"),
        (3, "Pay attention to tyres"),
        (4, "Multiple readings out of band: tyres, heat"),
    ]
    assert result(insights.reading_summaries, "log_id summary")[2:] == [
        (3, "Heat look healthy, but tyres (29 psi) — soft."),
        (4, "2 readings are outside their healthy bands — see details below."),
    ]
    summary_columns = (
        "sensor_key ok_count watch_count alert_count last_alert_at latest_verdict"
    )
    assert result(insights.vehicle_alert_summary, summary_columns, vin="B") == [
        ("engine_temperature", 1, 1, 0, None, "watch"),
        ("tire_pressure", 0, 1, 1, datetime(2026, 1, 11), "alert"),
    ]
    agreement_columns = (
        "log_date both_count model_only_count band_only_count neither_count agreement"
    )
    assert result(insights.model_band_agreement, agreement_columns) == [
        (date(2026, 1, 10), 0, 1, 0, 1, 0.5),
        (date(2026, 1, 11), 1, 0, 1, 0, 0.5),
    ]
