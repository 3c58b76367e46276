"""Tests for scoring requests and intake forms, against reference SQL run on the resulting prediction log."""

import numpy as np
import pandas as pd
import pytest

from axlewatch.learning.classifiers import Linear
from axlewatch.learning.model import Model
from axlewatch.learning.serving import serving_model
from axlewatch.operators.encoding import Encoding
from axlewatch.plans import insights, insights_sql, intake_sql, scoring, scoring_sql
from axlewatch.profiles import CARS, ENGINE, VEHICLE
from axlewatch.sources import storage
from axlewatch.sources.prediction_log import LOG_COLUMNS, PredictionLog
from axlewatch.sources.workspace import MANIFEST_FILE, Workspace
from tests.support import (
    load_cleaned_records,
    fit_logistic_weights,
    read_arrow,
    robust_scale,
    run_sql,
    write_tables,
)


def load_valid_requests(data_dir, profile):
    requests = (
        pd.DataFrame(run_sql(scoring_sql.TYPED_REQUESTS, data_dir))
        .set_index("request_id")
        .sort_index()
    )
    return requests[requests.profile_name == profile.name]


def run_sql_on_prediction_log(spark, data_dir, out_dir, sql):
    """Run ``sql`` against the prediction log that a scoring job wrote to ``out_dir``."""
    staging_dir = f"{out_dir}-{abs(hash(sql))}"
    prediction_log = (
        PredictionLog(Workspace(spark, out_dir)).read().select(*LOG_COLUMNS).toArrow()
    )
    write_tables(
        staging_dir,
        prediction_log=prediction_log,
        **{
            name: read_arrow(data_dir, name)
            for name in ("repair_costs", "sensor_ranges")
        },
    )
    return pd.DataFrame(run_sql(sql, staging_dir)).set_index("log_id").sort_index()


def to_indexed_pandas(df):
    return df.toPandas().set_index(df.columns[0]).sort_index()


@pytest.mark.parametrize("folder", ["tables", "awkward_tables"])
def test_vehicle_predictions_include_service_and_top_features(
    spark, request, out_dir, folder
):
    data_dir = request.getfixturevalue(folder)
    predictions = to_indexed_pandas(
        scoring.score_vehicle_requests(spark, data_dir, out_dir)
    )
    assert list(predictions.index) == list(load_valid_requests(data_dir, VEHICLE).index)
    assert (predictions.label == (predictions.probability > 0.5)).all() and (
        predictions.score == predictions.label
    ).all()
    assert list(predictions.status) == [
        VEHICLE.statuses[label] for label in predictions.label
    ]

    assert list(predictions.service) == list(
        run_sql_on_prediction_log(
            spark, data_dir, out_dir, insights_sql.PICKED_SERVICES
        ).service
    )
    top_impacts = (
        run_sql_on_prediction_log(spark, data_dir, out_dir, insights_sql.IMPACTS)
        .query("impact_rank <= 5")
        .sort_values(["log_id", "impact_rank"])
    )
    assert list(predictions.top_features.explode()) == list(top_impacts.feature)
    assert list(predictions.top_contributions.explode()) == list(
        top_impacts.contribution
    )
    assert list(predictions.top_directions.explode()) == [
        "+" if value >= 0 else "-" for value in top_impacts.contribution
    ]


def test_engine_predictions_agree_with_logistic_baseline_and_include_band_counts(
    spark, tables, out_dir
):
    predictions = to_indexed_pandas(
        scoring.score_engine_requests(spark, tables, out_dir)
    )
    records = load_cleaned_records(tables, ENGINE)
    sensor_columns = list(ENGINE.numeric)
    weights = fit_logistic_weights(
        robust_scale(records[sensor_columns].values),
        (records.engine_condition == 1).values,
    )
    margins = (
        robust_scale(
            load_valid_requests(tables, ENGINE)[sensor_columns],
            records[sensor_columns].values,
        )
        @ weights[:-1]
    )
    assert predictions.probability.rank().corr(margins.rank()) > 0.9
    count_columns = ["alert_count", "watch_count"]
    assert (
        predictions[count_columns].values.tolist()
        == run_sql_on_prediction_log(spark, tables, out_dir, insights_sql.HEADLINES)[
            count_columns
        ].values.tolist()
    )


def test_car_scoring_returns_class_index_and_reuses_saved_model(
    spark, tables, out_dir, tmp_path
):
    predictions = to_indexed_pandas(scoring.score_car_requests(spark, tables, out_dir))
    classes = sorted(set(load_cleaned_records(tables, CARS).maintenance_type))
    assert set(predictions.predicted_type) == set(classes)
    assert list(predictions.score) == [
        classes.index(name) for name in predictions.predicted_type
    ]
    assert list(predictions.status) == [
        "Anomaly Detected" if score else "Normal" for score in predictions.score
    ]

    requests_only_dir = write_tables(
        tmp_path / "requests_only", score_requests=read_arrow(tables, "score_requests")
    )
    assert to_indexed_pandas(
        scoring.score_car_requests(spark, requests_only_dir, out_dir)
    ).equals(predictions)


def test_scoring_continues_when_prediction_log_write_fails(
    spark, small_tables, out_dir, monkeypatch, caplog
):
    monkeypatch.setattr(PredictionLog, "append", None)
    assert scoring.score_car_requests(spark, small_tables, out_dir).count() == len(
        load_valid_requests(small_tables, CARS)
    )
    assert "answers were not logged" in caplog.text


def test_intake_forecast_includes_confidence_trigger_code_and_top_feature(
    spark, tables, out_dir
):
    predictions = to_indexed_pandas(
        scoring.intake_service_forecast(spark, tables, out_dir)
    )
    assert list(predictions.index) == sorted(
        row["form_id"] for row in run_sql(intake_sql.INTAKE_REQUESTS, tables)
    )
    assert (
        predictions.confidence
        == np.floor(
            100 * np.maximum(predictions.probability, 1 - predictions.probability) + 0.5
        )
    ).all()
    assert list(predictions.trigger_code) == list(
        run_sql_on_prediction_log(
            spark, tables, out_dir, insights_sql.PICKED_SERVICES
        ).trigger_code
    )
    assert list(predictions.top_feature) == list(
        run_sql_on_prediction_log(spark, tables, out_dir, insights_sql.IMPACTS)
        .query("impact_rank == 1")
        .feature
    )


def test_sensor_advice_summarizes_new_predictions(spark, small_tables, out_dir):
    advice = to_indexed_pandas(
        scoring.advise_sensor_requests(spark, small_tables, out_dir)
    )
    assert len(advice) == sum(
        len(load_valid_requests(small_tables, profile)) for profile in (CARS, ENGINE)
    )
    assert list(advice.summary) == list(
        run_sql_on_prediction_log(
            spark, small_tables, out_dir, insights_sql.SUMMARIES
        ).summary
    )


def test_top_impacts_returns_top_five_rounded_to_four_decimals(spark, awkward_tables):
    sort_columns = ["log_id", "impact_rank"]
    actual = (
        insights.top_impacts(spark, awkward_tables).toPandas().sort_values(sort_columns)
    )
    expected = (
        pd.DataFrame(run_sql(insights_sql.IMPACTS, awkward_tables))
        .query("impact_rank <= 5")
        .sort_values(sort_columns)
    )
    assert list(actual.feature) == list(expected.feature)
    assert actual.strength.values == pytest.approx(
        expected.contribution.values, abs=5.1e-5
    )
    assert list(actual.direction == "+") == list(expected.contribution >= 0)


def logistic_margins(records, requests, profile, is_positive):
    """Return request margins from a logistic fit on the records' scaled numerics and one-hot top categories."""

    def encode(rows):
        scaled = robust_scale(
            *(
                table[list(profile.numeric)].values.astype(float)
                for table in (rows, records)
            )
        )
        indicators = [
            rows[name] == category
            for name in profile.categorical
            for category in records[name].value_counts().index[:6]
        ]
        return np.column_stack([scaled, *indicators, np.ones(len(rows))])

    return encode(requests) @ fit_logistic_weights(
        encode(records)[:, :-1], is_positive.values
    )


def test_vehicle_and_car_predictions_agree_with_logistic_baseline(
    spark, tables, out_dir
):
    records = load_cleaned_records(tables, VEHICLE)
    forms = (
        pd.DataFrame(run_sql(intake_sql.INTAKE_REQUESTS, tables))
        .set_index("form_id")
        .sort_index()
    )
    requests = load_valid_requests(tables, VEHICLE)
    for job, inputs in (
        (scoring.score_vehicle_requests, requests),
        (scoring.intake_service_forecast, forms),
    ):
        margins = pd.Series(
            logistic_margins(records, inputs, VEHICLE, records.need_maintenance == 1),
            inputs.index,
        )
        assert (
            to_indexed_pandas(job(spark, tables, out_dir))
            .probability.rank()
            .corr(margins.rank())
            > 0.7
        )

    records, inputs = load_cleaned_records(tables, CARS), load_valid_requests(
        tables, CARS
    )
    labels = records.maintenance_type
    class_margins = pd.DataFrame(
        {
            name: logistic_margins(records, inputs, CARS, labels == name)
            for name in set(labels)
        }
    )
    predictions = to_indexed_pandas(scoring.score_car_requests(spark, tables, out_dir))
    assert (
        predictions.predicted_type.values == class_margins.idxmax(axis=1)
    ).mean() > 0.7


def test_serves_latest_model_unless_published_model_is_preferred(
    spark, small_tables, out_dir
):
    workspace = Workspace(spark, out_dir)
    release = workspace.release_for(workspace.start_run("cars"))
    for name, run in (("published", release), ("newest", workspace.start_run("cars"))):
        Model(Encoding(), [name], Linear([[]], [0.0])).save(spark, run)
    storage.write_json(spark, release.artifact(MANIFEST_FILE), {})
    served_classes = [
        serving_model(workspace, small_tables, CARS, prefer_published).classes
        for prefer_published in (False, True)
    ]
    assert served_classes == [["newest"], ["published"]]
