"""Tests for nearest-neighbour search and SMOTE oversampling against brute-force pairwise distances."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from axlewatch.plans import preparation
from axlewatch.profiles import ENGINE
from axlewatch.sources.workspace import Workspace
from tests.support import load_cleaned_records, robust_scale


def brute_force_neighbours(ids, points, k):
    neighbours = {}
    for query_id, query_point in zip(ids, points):
        distances = np.linalg.norm(points - query_point, axis=1)
        order = np.lexsort((ids, distances.round(9)))
        order = order[ids[order] != query_id][:k]
        neighbours[query_id] = (ids[order].tolist(), distances[order])
    return neighbours


def make_point_clouds():
    rng = np.random.default_rng(9)
    gaussian_points = rng.normal(size=(1500, 4))
    return {
        "smooth": gaussian_points,
        "grid of ties": rng.integers(0, 7, (1500, 3)) / 10,
        "a third at one point": np.vstack(
            [
                gaussian_points[:800],
                np.tile(gaussian_points[0], (500, 1)),
                np.zeros((80, 4)),
                -np.zeros((80, 4)),
            ]
        ),
        "far outliers": np.vstack(
            [
                gaussian_points[:1200],
                1e9 * gaussian_points[:3],
                1e9 + gaussian_points[:9],
            ]
        ),
        "three points": gaussian_points[:3],
        "one point": gaussian_points[:1],
    }


def test_smote_interpolates_engine_rows_between_nearest_neighbours(
    spark, tables, out_dir
):
    records = load_cleaned_records(tables, ENGINE)
    minority = pd.DataFrame(
        robust_scale(records[list(ENGINE.numeric)].values), records.index
    )[records.engine_condition == 1]
    expected = brute_force_neighbours(minority.index.values, minority.values, 5)

    synthetic = preparation.smote_oversample(spark, tables, out_dir).toPandas()
    assert len(synthetic) == len(records) - 2 * len(minority) and set(
        synthetic.label
    ) == {1}
    parents = minority.loc[synthetic.parent_id].values
    neighbours = minority.loc[synthetic.neighbour_id].values
    np.testing.assert_allclose(
        np.stack(synthetic.features),
        parents + synthetic.gap.values[:, None] * (neighbours - parents),
        atol=1e-9,
    )
    assert (
        np.mean(
            [
                row.neighbour_id in expected[row.parent_id][0]
                for row in synthetic.itertuples()
            ]
        )
        > 0.95
    )
    assert (
        np.abs(np.sort(synthetic.gap) - np.linspace(0, 1, len(synthetic))).max() < 0.06
    )
    assert np.ptp(synthetic.parent_id.value_counts()) <= 1

    stored_counts = (
        Workspace(spark, out_dir)
        .table("balanced_engine_records")
        .read()
        .groupBy("label")
        .count()
        .collect()
    )
    assert dict(stored_counts) == dict.fromkeys((0, 1), len(records) - len(minority))
