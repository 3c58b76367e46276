"""Tests for preprocessing raw records into train and test tables, against a pandas reference."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from axlewatch.learning.preparation import split_and_encode
from axlewatch.plans import preparation, profiling_sql
from axlewatch.profiles import CARS, ENGINE, VEHICLE
from axlewatch.sources import storage
from axlewatch.sources.tables import SCHEMAS
from axlewatch.sources.workspace import Workspace
from tests.support import (
    assert_stratified_split,
    load_cleaned_records,
    make_df,
    robust_scale,
    run_sql,
)


@pytest.fixture(params=["tables", "awkward_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_record_id(result_df, records):
    rows = result_df.toPandas().set_index("record_id").sort_index()
    assert rows.index.equals(records.index)
    assert_stratified_split(rows)
    return rows


def read_class_counts(spark, out_dir, profile, table_name):
    (run,) = Workspace(spark, out_dir).runs(profile.name)
    return dict(
        spark.read.parquet(run.table(table_name)).groupBy("label").count().collect()
    )


def test_vehicle_features_are_selected_then_capped_and_scaled_with_train_statistics(
    spark, data_dir, out_dir
):
    records = load_cleaned_records(data_dir, VEHICLE)
    rows = index_by_record_id(
        preparation.transform_vehicle_records(spark, data_dir, out_dir), records
    )
    is_train = rows.split == "train"
    selected_features = {
        row["feature"]
        for row in run_sql(profiling_sql.MUTUAL_INFORMATION, data_dir)
        if row["kept"]
    }

    expected = {}
    for name in (name for name in VEHICLE.features if name in selected_features):
        column = records[name]
        if name in VEHICLE.ordinal:
            expected[name] = pd.Categorical(column, VEHICLE.ordinal[name]).codes
        elif name in VEHICLE.nominal:
            expected |= {
                f"{name}={value}": column == value
                for value in sorted(set(column[is_train]))
            }
        else:
            q1, q3 = column[is_train].quantile([0.25, 0.75])
            capped = np.where(
                is_train,
                np.clip(column.values, q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)),
                column,
            )
            expected[name] = robust_scale(capped, capped[is_train])

    assert list(rows.feature_names.iloc[0]) == list(expected)
    np.testing.assert_allclose(
        np.stack(rows.features), np.column_stack(list(expected.values())), atol=1e-9
    )
    assert rows.label.equals((records.need_maintenance == 1).astype("int32"))
    assert read_class_counts(spark, out_dir, VEHICLE, "train") == dict.fromkeys(
        (0, 1), rows[is_train].label.value_counts().max()
    )


def test_car_records_are_label_encoded_without_oversampling(spark, data_dir, out_dir):
    records = load_cleaned_records(data_dir, CARS)
    rows = index_by_record_id(
        preparation.transform_car_records(spark, data_dir, out_dir), records
    )
    readings = records[list(CARS.numeric)].values
    classes = sorted(set(records.maintenance_type))
    np.testing.assert_allclose(
        np.stack(rows.features),
        robust_scale(readings, readings[rows.split == "train"]),
        atol=1e-9,
    )
    assert (
        list(rows.class_name)
        == list(records.maintenance_type)
        == [classes[label] for label in rows.label]
    )
    assert (
        read_class_counts(spark, out_dir, CARS, "train")
        == rows[rows.split == "train"].label.value_counts().to_dict()
    )

    (run,) = Workspace(spark, out_dir).runs(CARS.name)
    assert storage.read_json(spark, run.artifact("classes.json"))["classes"] == classes
    assert all(
        Path(run.artifact(name)).exists()
        for name in ("encoding.json", "distribution.json", "validation.json")
    )


def test_engine_transform_rebalances_only_train_split(spark, data_dir, out_dir):
    records = load_cleaned_records(data_dir, ENGINE)
    rows = index_by_record_id(
        preparation.transform_engine_records(spark, data_dir, out_dir), records
    )
    readings = records[list(ENGINE.numeric)].values.astype(float)
    class_counts = rows.groupby("split").label.value_counts()
    np.testing.assert_allclose(
        np.stack(rows.features),
        robust_scale(readings, readings[rows.split == "train"]),
        atol=1e-9,
    )
    assert read_class_counts(spark, out_dir, ENGINE, "train") == dict.fromkeys(
        (0, 1), class_counts["train"].max()
    )
    assert (
        read_class_counts(spark, out_dir, ENGINE, "test")
        == class_counts["test"].to_dict()
    )


def test_strict_label_encoding_raises_on_unseen_class(spark, awkward_tables):
    with pytest.raises(ValueError, match="unseen class"):
        preparation.encode_label(spark, awkward_tables, strict=True)


def test_feature_selection_can_be_restricted_to_train_split(spark):
    def prepare(rows, screen_features_on):
        records_df = make_df(spark, rows, SCHEMAS["engine_records"])
        return split_and_encode(
            records_df, replace(ENGINE, screen_features_on=screen_features_on)
        )

    rows = [
        {"record_id": index, "engine_rpm": index, "engine_condition": int(index >= 100)}
        for index in range(200)
    ]
    test_ids = {
        row.record_id
        for row in prepare(rows, None).records.where("split = 'test'").collect()
    }
    # coolant_temp leaks the label, but only in the test split.
    leaky_rows = [
        {
            **row,
            "coolant_temp": -float(
                row["engine_condition"] and row["record_id"] in test_ids
            ),
        }
        for row in rows
    ]
    assert prepare(leaky_rows, "all").train.encoding.feature_names == [
        "engine_rpm",
        "coolant_temp",
    ]
    assert prepare(leaky_rows, "train").train.encoding.feature_names == ["engine_rpm"]
