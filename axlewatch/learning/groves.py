"""Compact tree ensembles for cheap broadcasting and fast inference.

Spark ML traverses all trees row by row, through objects that far exceed the CPU cache. This module evaluates one
tree at a time on a whole batch of rows and produces the same votes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    get,
    greatest,
    lit,
    transform,
    when,
    zeroifnull,
)

from axlewatch.learning.trees import Tree
from axlewatch.session import make_scratch_path
from axlewatch.sources import storage

TREE_SCHEMA = "tree_no int, nodes binary"
_MAX_BLOCK_VALUES = 2**24
# Concatenate this many Arrow batches to amortize the fixed cost of evaluating a tree.
_BATCHES_PER_BLOCK = 3


@dataclass(frozen=True)
class Grove:
    """A group of trees, with the feature index and threshold of each split rule they use."""

    features: Sequence[int]
    thresholds: Sequence[float]
    trees: Sequence[Tree]

    @classmethod
    def of(
        cls, features: Sequence[int], thresholds: Sequence[float], trees: pa.Table
    ) -> Grove:
        """Build an ensemble from an Arrow table with ``TREE_SCHEMA``."""
        serialized_trees = trees.sort_by("tree_no")["nodes"]
        return cls(
            features,
            thresholds,
            [Tree.from_bytes(nodes.as_py()) for nodes in serialized_trees],
        )

    @classmethod
    def of_model(
        cls, spark: SparkSession, model: RandomForestClassificationModel
    ) -> Grove:
        """Convert a Spark ML forest via a scratch path, as Spark ML only exposes the nodes of a saved model."""
        path = make_scratch_path(spark)
        model.save(path)
        return cls.load_model(spark, path)

    @classmethod
    def load_model(cls, spark: SparkSession, path: str) -> Grove:
        """Load a saved Spark ML forest. Only numeric features are supported."""
        is_internal = col("leftChild") >= 0
        columns = {
            "tree_no": col("treeID"),
            "id": col("id"),
            "feature": greatest("split.featureIndex", lit(0)),
            "threshold": zeroifnull(get("split.leftCategoriesOrThreshold", 0)),
            "children": when(is_internal, array("leftChild", "rightChild")).otherwise(
                array("id", "id")
            ),
            "counts": transform(
                "impurityStats", lambda count: when(is_internal, 0.0).otherwise(count)
            ),
        }
        nodes_df = (
            spark.read.parquet(f"{path}/data")
            .select("treeID", "nodeData.*")
            .withColumns(columns)
        )
        nodes = (
            nodes_df.select(*columns)
            .toArrow()
            .sort_by([("tree_no", "ascending"), ("id", "ascending")])
        )
        thresholds, ranks = np.unique(
            nodes["threshold"].to_numpy(), return_inverse=True
        )
        rule_keys = (
            nodes["feature"].to_numpy().astype(np.int64) * len(thresholds) + ranks
        )
        rule_keys, rule_indices = np.unique(rule_keys, return_inverse=True)
        root_offsets = np.flatnonzero(nodes["id"].to_numpy() == 0)[1:]
        node_arrays = [
            rule_indices,
            *[
                _as_matrix(nodes[name].combine_chunks())
                for name in ("children", "counts")
            ],
        ]
        trees = [
            Tree.of(*tree_arrays)
            for tree_arrays in zip(
                *[np.split(arr, root_offsets) for arr in node_arrays]
            )
        ]
        return cls(
            (rule_keys // len(thresholds)).tolist(),
            thresholds[rule_keys % len(thresholds)].tolist(),
            trees,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Grove:
        trees = spark.read.schema(TREE_SCHEMA).parquet(f"{path}/trees").toArrow()
        return cls.of(**storage.read_json(spark, f"{path}/rules.json"), trees=trees)

    def save(self, spark: SparkSession, path: str) -> None:
        tree_ids = pa.array(range(len(self.trees)), pa.int32())
        df = spark.createDataFrame(
            pa.table(
                {"tree_no": tree_ids, "nodes": [tree.to_bytes() for tree in self.trees]}
            )
        )
        df.coalesce(1).write.parquet(f"{path}/trees")
        storage.write_json(
            spark,
            f"{path}/rules.json",
            {"features": self.features, "thresholds": self.thresholds},
        )

    @property
    def totalNumNodes(self) -> int:
        """Total node count across all trees, named to match the Spark ML forest API."""
        return sum(len(tree.rules) for tree in self.trees)


def _as_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def sum_tree_votes(
    spark: SparkSession,
    ensembles: Sequence[Grove],
    features: Column,
    evaluate_tree: Callable[[Tree, np.ndarray, np.ndarray], np.ndarray] = Tree.votes,
) -> Column:
    """Sum the leaf values that ``evaluate_tree`` returns for ``features``: by default, the class proportions."""
    return _evaluate_ensembles(
        spark, ensembles, features, evaluate_tree, sum, "array<double>"
    )


def sum_tree_outputs(
    spark: SparkSession,
    ensemble: Grove,
    features: Column,
    suffixes: Sequence[Sequence[float]],
) -> Column:
    """Sum the outputs of boosted trees, once for each of the ``suffixes`` appended to ``features``."""
    return _evaluate_ensembles(
        spark, [ensemble], features, Tree.outputs, sum, "array<double>", suffixes
    )


def staged_predictions(
    spark: SparkSession, ensembles: Iterable[Grove], features: Column
) -> Column:
    """Return the predicted class after each ensemble's votes are added. Ties go to the lowest class index."""

    def cumulative_argmax(votes: Iterator[np.ndarray]) -> np.ndarray:
        return np.column_stack(
            [total.argmax(axis=1) for total in accumulate(votes)]
        ).astype(np.int32)

    return _evaluate_ensembles(
        spark, ensembles, features, Tree.votes, cumulative_argmax, "array<int>"
    )


def _evaluate_ensembles(
    spark: SparkSession,
    ensembles: Iterable[Grove],
    features: Column,
    evaluate_tree: Callable[[Tree, np.ndarray, np.ndarray], np.ndarray],
    combine: Callable[[Iterator[np.ndarray]], np.ndarray],
    return_type: str,
    suffixes: Sequence[Sequence[float]] = ((),),
) -> Column:
    """Apply ``combine`` to the per-ensemble sums of tree outputs. The driver needs only one ensemble at a time."""
    rules, broadcasts = [], []
    for ensemble in ensembles:
        # Single-leaf trees have no split rule but still look up rule 0, so supply a placeholder.
        rules.append((ensemble.features or [0], ensemble.thresholds or [0.0]))
        broadcasts.append(
            spark.sparkContext.broadcast(list(map(tuple, ensemble.trees)))
        )
    step = max(
        _MAX_BLOCK_VALUES // max(len(feature_indices) for feature_indices, _ in rules),
        1,
    )

    def iter_ensemble_scores(values: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
        for ensemble_rules, broadcast_trees in zip(rules, broadcasts):
            right_mask = np.stack(
                [
                    ~(values[feature] <= threshold)
                    for feature, threshold in zip(*ensemble_rules)
                ]
            )
            packed_mask = np.packbits(right_mask, axis=1)
            yield sum(
                evaluate_tree(Tree(*tree), right_mask, packed_mask)
                for tree in broadcast_trees.value
            )

    def score_block(values: np.ndarray) -> np.ndarray:
        extended_inputs = (
            [*values, *[np.full(values.shape[1], value) for value in suffix]]
            for suffix in suffixes
        )
        return np.hstack(
            [combine(iter_ensemble_scores(inputs)) for inputs in extended_inputs]
        )

    def score_batch(batch: pa.Array) -> pa.Array:
        values = batch.flatten().to_numpy().reshape(len(batch), -1)
        scores = np.concatenate(
            [
                score_block(values[row : row + step].T.copy())
                for row in range(0, len(batch), step)
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(scores) + 1, dtype=np.int32) * scores.shape[1], scores.ravel()
        )

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch_group in batched(filter(len, batches), _BATCHES_PER_BLOCK):
            yield score_batch(pa.concat_arrays(batch_group))

    return arrow_udf(score_batches, return_type)(features)
