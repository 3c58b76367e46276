"""Tests of quantiles, ROC AUC and mutual information estimates against brute-force references."""

import math

import numpy as np
import pandas as pd
import pytest

from axlewatch.operators import association, lookup
from axlewatch.operators.quantiles import (
    Bracket,
    exact_deciles,
    exact_quartiles,
    values_at_ranks,
)
from axlewatch.plans import evaluation, evaluation_sql, profiling
from axlewatch.profiles import PROFILE_NAMES
from tests.support import make_df, read_arrow, collect_as_dicts, run_sql


@pytest.mark.parametrize("count", [1, 2, 7, 30, 4001])
def test_quantiles_are_exact(spark, thin_slices, count):
    rng = np.random.default_rng(count)
    pdf = pd.DataFrame(
        {
            "wide": rng.standard_cauchy(count),
            "stuck": rng.choice([1.0, 1.0, 1.0, 9.0], count),
            "void": math.nan,
        }
    )
    df = spark.createDataFrame(
        pd.concat([pdf, pd.DataFrame({"wide": [math.inf, -math.inf]})]),
        "wide double, stuck double, void double",
    )
    quartiles = exact_quartiles(df, df.columns)
    deciles = exact_deciles(df, df.columns)
    assert list(quartiles) == list(deciles) == ["wide", "stuck"]
    for column, actual in quartiles.items():
        assert [actual.q1, actual.median, actual.q3] == pytest.approx(
            np.quantile(pdf[column], [0.25, 0.5, 0.75])
        )
        capped = actual.after_capping()
        assert [capped.q1, capped.q3] == pytest.approx(
            np.quantile(pdf[column].clip(*actual.fences), [0.25, 0.75])
        )
        assert deciles[column] == [
            sorted(pdf[column])[math.ceil(decile * count / 10) - 1]
            for decile in range(1, 10)
        ]


def test_values_at_ranks_recovers_from_incorrect_brackets(spark):
    values_df = make_df(
        spark, [(0, float(value)) for value in range(100)], "series int, value double"
    )
    assert values_at_ranks(
        values_df, [Bracket(0, [10], 50.0, 60.0), Bracket(0, [90], 50.0, 60.0)]
    ) == {(0, 10): 10, (0, 90): 90}


@pytest.mark.parametrize("folder", ["tables", "awkward_tables"])
def test_approx_quartiles_are_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    log_pdf = read_arrow(data_dir, "prediction_log").flatten().to_pandas()
    numeric_inputs = (
        log_pdf[log_pdf.profile_name.isin(PROFILE_NAMES)]
        .set_index("profile_name")
        .filter(like="inputs.")
        .select_dtypes("number")
        .stack()
    )
    expected = {
        (profile_name, column[7:]): np.sort(group)
        for (profile_name, column), group in numeric_inputs[
            np.isfinite(numeric_inputs)
        ].groupby(level=[0, 1])
    }
    actual = profiling.quantile_stats_approx(spark, data_dir).collect()
    assert {row[:2] for row in actual} == set(expected)
    for row in actual:
        values = expected[row[:2]]
        count = len(values)
        assert (row.value_count, row.min_value, row.max_value, row.iqr) == (
            count,
            values[0],
            values[-1],
            row.q3 - row.q1,
        )
        for quantile, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            min_rank, max_rank = np.clip(
                [
                    math.floor((quantile - 1e-4) * count),
                    math.ceil((quantile + 1e-4) * count) + 1,
                ],
                1,
                count,
            )
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


@pytest.mark.parametrize("folder", ["tables", "awkward_tables"])
def test_approx_roc_auc_matches_exact_including_nulls(spark, request, folder):
    def index_auc_by_model(rows):
        return {
            (row["run_id"], row["model_name"], row["row_count"]): row["roc_auc"]
            for row in rows
        }

    data_dir = request.getfixturevalue(folder)
    exact = index_auc_by_model(run_sql(evaluation_sql.ROC_AUC_BINARY, data_dir))
    assert index_auc_by_model(
        collect_as_dicts(evaluation.roc_auc_approx(spark, data_dir))
    ) == pytest.approx(exact, abs=0.005)


@pytest.fixture(scope="module")
def labelled():
    rng = np.random.default_rng(8)
    labels = rng.integers(0, 2, 300)
    return pd.DataFrame(
        {
            "id": range(300),
            "label": labels,
            "telling": rng.normal(3.0 * labels),
            "noise": rng.normal(size=300),
            "steps": np.round(rng.normal(labels), 1),
            "word": np.where(rng.random(300) < 0.2 + 0.6 * labels, "yes", "no"),
        }
    )


def test_rank_correlations_match_pandas_above_broadcast_threshold(
    spark, labelled, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 1_000)
    expected = labelled.assign(word=labelled.word == "yes").rank().corr()
    for row in association.rank_correlations(
        spark.createDataFrame(labelled), "id", ["telling", "steps"], ["word"]
    ).collect():
        assert row.rho == pytest.approx(expected.loc[row.column_a, row.column_b])


def _brute_force_mutual_information(values, labels, k):
    def digamma(n):
        return sum(1 / i for i in range(1, n)) - np.euler_gamma

    terms = []
    for value, label in zip(values, labels):
        distances = np.abs(values - value)
        same_label = labels == label
        in_radius = distances <= np.sort(distances[same_label])[
            min(k, same_label.sum() - 1)
        ] * (1 + 1e-9)
        terms.append(
            digamma((in_radius & same_label).sum() - 1)
            - digamma(in_radius.sum() - 1)
            - digamma(same_label.sum())
        )
    return max(0.0, digamma(len(values)) + np.mean(terms))


def test_knn_mutual_information_matches_brute_force(spark, labelled, thin_slices):
    pdf = labelled.assign(
        label=np.select([labelled.id < 2, labelled.id == 2], [2, 3], labelled.label)
    )
    numeric_columns = ["telling", "noise", "steps"]
    actual = {
        row.feature: row.mi
        for row in association.knn_mutual_information(
            spark.createDataFrame(pdf), numeric_columns, ["word"]
        ).collect()
    }
    with_neighbours = pdf[pdf.label != 3]
    for column in numeric_columns:
        assert actual[column] == pytest.approx(
            _brute_force_mutual_information(
                with_neighbours[column].values, with_neighbours.label.values, 3
            ),
            abs=1e-7,
        )
    assert actual["telling"] > actual["word"] > 0.1 > actual["noise"]


def test_mutual_information_estimators_agree_on_top_features(spark, tables):
    def get_top_features(job, top_n):
        return {
            row.feature for row in job(spark, tables).collect() if row.mi_rank <= top_n
        }

    assert get_top_features(
        profiling.mutual_information_neighbours, 3
    ) <= get_top_features(profiling.mutual_information, 5)
