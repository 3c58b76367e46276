"""Tests for ranking and joins on skewed keys."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, row_number, when

from axlewatch.operators import ordering
from axlewatch.operators.lookup import lookup_join
from tests.support import make_df


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(5)
    groups = ["hot"] * 6 + [None, None, "", 'é"\n', *map(str, range(8))]
    values = [None, math.inf, -0.0, 0.0, 1.5, 1.5, 1.5]
    rows = [
        (
            index,
            rng.choice(groups),
            rng.choice([*values, rng.random()]),
            rng.randint(1, 4),
        )
        for index in range(900)
    ]
    return make_df(
        spark, rows, "id bigint, team string, value double, weight bigint"
    ).repartition(5)


def assert_same(actual_df, expected_df):
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


@pytest.mark.parametrize("group", [["team"], []])
def test_running_aggregates_match_window_functions(skewed, thin_slices, group):
    order_by = [col("value"), col("id")]
    preceding_window = (
        Window.partitionBy(*group)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    actual_df = ordering.with_running_aggregates(
        skewed,
        group,
        order_by,
        sums={"total": col("weight")},
        maxima={"top": col("id")},
    )
    assert_same(
        actual_df,
        skewed.select(
            "*",
            coalesce(F.sum("weight").over(preceding_window), lit(0)),
            F.max("id").over(preceding_window),
        ),
    )


def test_row_number_and_lag_match_window_functions(skewed, thin_slices):
    order_by = [col("id")]
    window = Window.partitionBy("team").orderBy("id")
    assert_same(
        ordering.with_row_number(skewed, ["team"], order_by, "place"),
        skewed.select("*", row_number().over(window)),
    )
    assert_same(
        ordering.with_lag(skewed, ["team"], order_by, col("value"), "last"),
        skewed.select("*", lag("value").over(window)),
    )


def test_ties_get_average_rank(skewed, thin_slices):
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy("team").orderBy("value")
    )
    tied_weight = F.sum("weight").over(Window.partitionBy("team", "value"))
    assert_same(
        ordering.with_average_rank(skewed, ["team"], ["value"], "weight"),
        skewed.select("*", cumulative_weight - (tied_weight - 1) / 2),
    )


@pytest.fixture
def as_on_a_cluster(spark):
    """Return a session with automatic broadcast joins and AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


def largest_task_share(df):
    partition_sizes = df.rdd.glom().map(len).collect()
    return max(partition_sizes) / sum(partition_sizes)


def test_ranking_distributes_skewed_group_across_tasks(as_on_a_cluster, thin_slices):
    df = as_on_a_cluster.range(20_000).withColumn(
        "team", (col("id") > 100).cast("string")
    )
    assert (
        largest_task_share(ordering.with_row_number(df, ["team"], [col("id")], "place"))
        < 0.33
    )


def test_lookup_join_distributes_hot_and_null_keys_across_tasks(as_on_a_cluster):
    join_key = when(col("id") % 5 < 2, 7).when(col("id") % 5 == 4, col("id"))
    df = as_on_a_cluster.range(20_000).withColumn("key", join_key)
    lookup_df = as_on_a_cluster.range(10_000).select(
        col("id").alias("key"), (col("id") * 2).alias("found")
    )
    joined_df = lookup_join(df, lookup_df, "key", spread_by="id")
    assert largest_task_share(joined_df) < 0.25
    assert_same(
        joined_df.select("id", "key", "found"),
        df.join(lookup_df, "key", "left").select("id", "key", "found"),
    )
