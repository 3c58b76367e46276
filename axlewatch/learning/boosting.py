"""Gradient boosting with logistic loss (Friedman, 2002) on rows that Spark has binned and partitioned into shards.

Spark ML runs one job per level of each tree, resulting in thousands of sequential jobs. Here, each shard in turn
selects the splits for a block of rounds. All shards then replay every round in parallel with local residuals, which
Spark aggregates by leaf. Every row therefore contributes to the leaf values, and no task holds more than one shard.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from axlewatch.learning.groves import TREE_SCHEMA, Grove
from axlewatch.learning.shards import Shards
from axlewatch.learning.trees import MIN_GAIN, Shard, Tree, unpack_shards
from axlewatch.profiles import SEED

# Each shard must first replay earlier rounds, so assign it about this many new rounds to amortize that cost.
_MIN_ROUNDS_PER_SHARD = 50
# A feature is sparse if the fraction of rows in nonzero bins is below this threshold.
_SPARSE_DENSITY_THRESHOLD = 0.25

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _BoostingParams(NamedTuple):
    first_rule: np.ndarray
    max_depth: int
    rates: Sequence[float]
    subsample: float


class _SparseFeatures(NamedTuple):
    """A shard's sparse ``features``, such as one-hot encoded classes or categories, stored as a ``shard`` with
    the same number of split rules per feature. Only rows in nonzero bins need to be counted.
    """

    features: list[int]
    shard: Shard

    @classmethod
    def of(cls, shard: Shard) -> _SparseFeatures:
        features = np.flatnonzero(
            np.count_nonzero(shard.bins, axis=1)
            < _SPARSE_DENSITY_THRESHOLD * len(shard.labels)
        ).tolist()
        rule_offsets = np.arange(len(features) + 1) * (shard.bin_count - 1)
        return cls(
            features,
            shard._replace(
                bins=shard.bins[features], first_rule=rule_offsets
            ).with_last_rules(),
        )


def fit_boosted_trees(
    shards: Shards, rounds: int, max_depth: int, learning_rate: float, subsample: float
) -> Grove:
    """Fit one tree per boosting round. The trees' ``outputs`` sum to half the log-odds of label 1.

    As in Spark ML, the first tree is fitted to the labels at full weight and later trees to the loss gradient.
    """
    recipe = _BoostingParams(
        shards.first_rule, max_depth, [1.0] + [learning_rate] * (rounds - 1), subsample
    )
    num_blocks, trees = (
        min(shards.count, math.ceil(len(recipe.rates) / _MIN_ROUNDS_PER_SHARD)),
        [],
    )
    for shard_id in range(num_blocks):
        choose_splits = partial(
            _choose_splits,
            recipe,
            trees,
            len(recipe.rates) * (shard_id + 1) // num_blocks,
        )
        trees_df = (
            shards.table.filter(col("lane") == shard_id)
            .coalesce(1)
            .mapInArrow(choose_splits, TREE_SCHEMA)
        )
        trees = [*trees, *shards.grove(trees_df).trees]

    # Sum as decimals so the result does not depend on aggregation order.
    mean_residual = F.sum(col("total").cast("decimal(28,12)")).cast("double") / F.sum(
        "size"
    )
    leaf_stats = (
        shards.table.filter(col("lane") < shards.count)
        .mapInArrow(
            partial(_sum_leaf_residuals, recipe, trees),
            "node bigint, total double, size double",
        )
        .groupBy("node")
        .agg(mean_residual.alias("mean"))
        .toArrow()
    )
    tree_ends = np.cumsum([len(tree.rules) for tree in trees])
    means = np.split(
        np.bincount(
            leaf_stats["node"].to_numpy(), leaf_stats["mean"].to_numpy(), tree_ends[-1]
        ),
        tree_ends[:-1],
    )
    fitted = [
        tree._replace(counts=rate * leaf_means)
        for tree, rate, leaf_means in zip(trees, recipe.rates, means)
    ]
    return Grove(*shards.rules, fitted)


def _choose_splits(
    recipe: _BoostingParams,
    known: Sequence[Tree],
    end: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for shard_id, shard in unpack_shards(batches, 2, recipe.first_rule):
        trees = [
            tree.to_bytes()
            for tree, *_ in islice(
                _iter_boosting_rounds(recipe, known, shard_id, shard), len(known), end
            )
        ]
        yield pa.record_batch(
            {"tree_no": pa.array(range(len(known), end), pa.int32()), "nodes": trees}
        )


def _sum_leaf_residuals(
    recipe: _BoostingParams, trees: Sequence[Tree], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's residual sums and row counts by leaf, with nodes numbered consecutively across trees."""
    for shard_id, shard in unpack_shards(batches, 2, recipe.first_rule):
        residual_sums, counts = np.hstack(
            [sums for _, *sums in _iter_boosting_rounds(recipe, trees, shard_id, shard)]
        )
        leaf_ids = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "node": leaf_ids,
                "total": residual_sums[leaf_ids],
                "size": counts[leaf_ids],
            }
        )


def _iter_boosting_rounds(
    recipe: _BoostingParams, known: Sequence[Tree], shard_id: int, shard: Shard
) -> Iterator[tuple[Tree, np.ndarray, np.ndarray]]:
    """Yield each round's tree with its per-leaf residual sums and sampled row counts. Trees in ``known`` are
    reused, and the rest are fitted."""
    rng = np.random.default_rng([SEED, shard_id])
    num_rows = len(shard.labels)
    signed_labels = 2.0 * shard.labels - 1
    margins = np.zeros(num_rows)
    rules = [
        (bins, cut)
        for bins, num_cuts in zip(shard.bins, np.diff(shard.first_rule))
        for cut in range(num_cuts)
    ]
    fit_tree = partial(_fit_regression_tree, shard, _SparseFeatures.of(shard))
    for round_idx, rate in enumerate(recipe.rates):
        sample_mask = rng.random(num_rows) < recipe.subsample
        residuals = (
            2 * (signed_labels - np.tanh(margins)) if round_idx else signed_labels
        ) * sample_mask
        tree = (
            known[round_idx]
            if round_idx < len(known)
            else fit_tree(residuals, sample_mask, recipe.max_depth)
        )
        leaf_ids = tree.select_leaves(lambda rule: np.greater(*rules[rule]), num_rows)
        residual_sums, counts = (
            np.bincount(leaf_ids, values, len(tree.rules))
            for values in (residuals, sample_mask)
        )
        margins += (rate * residual_sums / np.maximum(counts, 1)).take(leaf_ids)
        yield tree, residual_sums, counts


def _fit_regression_tree(
    shard: Shard,
    sparse: _SparseFeatures,
    residuals: np.ndarray,
    drawn: np.ndarray,
    max_depth: int,
) -> Tree:
    """Fit a tree level by level to the rows in the ``drawn`` sample mask, minimizing squared error at each split."""
    rows = np.flatnonzero(drawn)
    node = np.zeros_like(rows)
    node_ids = np.arange(1)
    rules = []
    children = []
    build_histograms = partial(_cumulative_histograms, shard, sparse, residuals)
    left = build_histograms(rows, node, 1)
    for depth in range(1, max_depth + 1):
        totals = left[..., -1:]
        right = totals - left
        gains = (
            _explained_sum_of_squares(left)
            + _explained_sum_of_squares(right)
            - _explained_sum_of_squares(totals)
        ) * (np.minimum(left, right)[:, 1] > 0)
        feature, cut = np.divmod(
            gains.reshape(len(left), -1).argmax(axis=1), left.shape[-1]
        )
        split = gains.max(axis=(1, 2)) > MIN_GAIN * totals[:, 1, 0, 0]
        child_offsets = 2 * np.where(split, split.cumsum() - 1, split.sum())
        rules.append((shard.first_rule[feature] + cut) * split)
        children.append(
            np.where(
                split,
                node_ids[-1] + 1 + child_offsets + np.arange(2)[:, None],
                node_ids,
            ).T
        )
        node_ids = node_ids[-1] + 1 + np.arange(2 * split.sum())
        if depth == max_depth or not split.any():
            break

        # Rows that reach a leaf get a sentinel index past the last node of each subsequent level.
        offsets = np.append(feature * len(drawn), 0)
        cuts = np.append(np.where(split, cut, 255), 255).astype(np.uint8)
        goes_right = shard.bins.take(offsets.take(node) + rows) > cuts.take(node)
        node = np.append(child_offsets, len(node_ids)).take(node) + goes_right
        # Histogram subtraction: compute only the smaller child and derive its sibling from the parent.
        right_is_smaller = (right < left)[split, 1, feature[split], cut[split]]
        is_smaller = np.column_stack([~right_is_smaller, right_is_smaller]).ravel()
        smaller_rows = np.flatnonzero(np.append(is_smaller, False).take(node))
        parents = left[split]
        left = np.empty((len(node_ids), *left.shape[1:]))
        left[is_smaller] = build_histograms(
            rows.take(smaller_rows), node.take(smaller_rows) >> 1, len(parents)
        )
        left[~is_smaller] = parents - left[is_smaller]
    rules = np.concatenate([*rules, np.zeros_like(node_ids)])
    return Tree.of(
        rules,
        np.concatenate([*children, np.column_stack([node_ids, node_ids])]),
        np.zeros_like(rules),
    )


def _explained_sum_of_squares(histograms: np.ndarray) -> np.ndarray:
    return histograms[:, 0] ** 2 / np.maximum(histograms[:, 1], 1)


def _cumulative_histograms(
    shard: Shard,
    sparse: _SparseFeatures,
    residuals: np.ndarray,
    rows: np.ndarray,
    node: np.ndarray,
    nodes: int,
) -> np.ndarray:
    """Build cumulative histograms for ``rows``, with residual sums at ``[node, 0, feature, bin]`` and row counts
    at ``[node, 1, feature, bin]``."""
    histograms = np.empty((nodes, 2, len(shard.bins), shard.bin_count))
    row_residuals = residuals.take(rows)
    node_offsets = node * histograms.shape[-1]
    if sparse.features:
        for stat, weights in enumerate((row_residuals, None)):
            nonzero_bins = sparse.shard.tally(rows, weights, node, nodes)[
                :, :-1
            ].reshape(nodes, len(sparse.features), -1)
            zero_bin = np.bincount(node, weights, nodes)[:, None] - nonzero_bins.sum(
                axis=2
            )
            histograms[:, stat, sparse.features] = np.dstack([zero_bin, nonzero_bins])
    for feature in set(range(len(shard.bins))).difference(sparse.features):
        bin_ids = node_offsets + shard.bins[feature].take(rows)
        for stat, weights in enumerate((row_residuals, None)):
            histograms[:, stat, feature] = np.bincount(
                bin_ids, weights, nodes * histograms.shape[-1]
            ).reshape(nodes, -1)
    return histograms.cumsum(axis=3)
