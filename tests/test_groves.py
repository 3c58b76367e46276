"""Tests for array-backed tree ensembles against Spark ML predictions."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col

from axlewatch.learning.classifiers import Forest
from axlewatch.learning.groves import Grove, sum_tree_votes
from axlewatch.learning.trees import Shard, Tree
from tests.support import make_df


@pytest.mark.parametrize("depth", [0, 9])
def test_ensemble_votes_match_spark_model_for_all_save_formats(spark, tmp_path, depth):
    rng = np.random.default_rng(4)
    rows = zip(
        range(600),
        rng.integers(3, size=600).tolist(),
        rng.normal(size=(600, 4)).round(1).tolist(),
    )
    df = make_df(spark, rows, "id bigint, label int, features array<double>")
    vectors_df = df.withColumn("features", array_to_vector("features"))
    spark_model = RandomForestClassifier(numTrees=7, maxDepth=depth, seed=1).fit(
        vectors_df
    )
    expected = {
        row.id: row.rawPrediction.toArray().tolist()
        for row in spark_model.transform(vectors_df).collect()
    }

    spark_model.save(f"{tmp_path}/model/grove-0")
    forest = Forest([Grove.of_model(spark, spark_model)])
    reloaded = Forest.load(
        spark, f"{tmp_path}/arrays", forest.save(spark, f"{tmp_path}/arrays")
    )
    for classifier in (
        forest,
        reloaded,
        Forest.load(spark, f"{tmp_path}/model", {"groves": 1}),
    ):
        assert {
            row.id: row.evidence for row in classifier.with_evidence(df).collect()
        } == expected
        assert classifier.groves[0].totalNumNodes == spark_model.totalNumNodes


@pytest.mark.parametrize("depth", [0, 3, 8, 9, 30])
def test_bit_packed_leaf_lookup_matches_naive_traversal(depth):
    rng = np.random.default_rng(18)
    bins = rng.integers(9, size=(4, 1_003), dtype=np.uint8)
    tree = Tree.grow(
        Shard(bins, rng.integers(2, size=1_003), 2, np.arange(0, 33, 8)),
        depth,
        1,
        2,
        rng,
    )
    above_threshold = np.stack([bins[split // 8] > split % 8 for split in range(32)])
    expected = np.zeros(1_003, int)
    for _ in range(depth):
        expected = tree.children.reshape(-1, 2)[
            expected,
            above_threshold[tree.rules[expected], np.arange(1_003)].astype(int),
        ]
    assert np.array_equal(
        tree.leaves(above_threshold, np.packbits(above_threshold, axis=1)), expected
    )


def test_scoring_combines_arrow_batches_and_preserves_per_row_votes(spark):
    stump = Tree.of(
        np.zeros(3), np.array([1, 2, 1, 1, 2, 2]), np.array([0, 0, 1, 0, 0, 1])
    )

    def get_votes_with_batch_size(tree, above_threshold, *args):
        return np.column_stack(
            [
                tree.votes(above_threshold, *args),
                np.full(above_threshold.shape[1], above_threshold.shape[1]),
            ]
        )

    votes_col = sum_tree_votes(
        spark,
        [Grove([0], [2.5], [stump])],
        array(col("id") % 7.0),
        get_votes_with_batch_size,
    )
    rows = spark.range(45_001, numPartitions=1).select("id", votes_col).collect()
    assert [(row_id, votes[1]) for row_id, votes in rows] == [
        (row_id, row_id % 7 > 2) for row_id in range(45_001)
    ]
    assert max(votes[2] for _, votes in rows) > int(
        spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    )
