"""Vectorized training and batch prediction for a single decision tree, trained on one shard of rows.

A split *rule* is a feature and a threshold. A row *exceeds* the rule, and goes right, unless its value <= threshold.
"""

from __future__ import annotations

import io
import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

_MAX_HISTOGRAM_VALUES = 2**22
# Down to this depth, evaluating every node on a bitset of all rows is faster than per-row traversal.
_SIFTED_LEVELS = 8
# Per-row purity gains below this threshold are rounding error.
MIN_GAIN = 1e-12
# Rows that have reached a leaf are only dropped once the fraction of active rows falls below this threshold.
_MIN_ACTIVE_FRACTION = 0.8
# Fixed overhead of building a feature's histogram, expressed as an equivalent number of rows.
_ROWS_PER_START = 10_000

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Shard(NamedTuple):
    """Binned training rows. ``bins[feature, row]`` is the number of the feature's rules that the row exceeds. Those
    rules are in ascending order, with IDs ``first_rule[feature]:first_rule[feature + 1]``. ``stand_ins`` maps each
    row to a representative duplicate for sampling. ``last_rules[row]`` lists the highest rule the row exceeds for
    each feature that has one, padded with a sentinel one past the last rule ID."""

    bins: np.ndarray
    labels: np.ndarray
    class_count: int
    first_rule: np.ndarray
    stand_ins: np.ndarray | None = None
    last_rules: np.ndarray | None = None

    @property
    def bin_count(self) -> int:
        return int(np.diff(self.first_rule).max()) + 1

    def with_stand_ins(self) -> Shard:
        """Map rows with equal bins and label to one row that carries their weight, as no tree can separate them."""
        order = np.lexsort([self.labels, *self.bins])
        differs = np.diff(self.bins.take(order, axis=1)).any(axis=0) | (
            np.diff(self.labels.take(order)) != 0
        )
        is_group_start = np.append(True, differs)
        representatives = np.empty_like(order)
        representatives[order] = order[is_group_start].take(is_group_start.cumsum() - 1)
        return self._replace(stand_ins=representatives)

    def with_last_rules(self) -> Shard:
        """Add the sparse ``last_rules`` lists. Most one-hot features are 0, so they stay short at any cardinality."""
        sentinel = int(self.first_rule[-1])
        lengths = np.zeros(len(self.labels), np.intp)
        last_rules = np.full(
            (len(lengths), np.count_nonzero(self.bins, axis=0).max()),
            sentinel,
            np.min_scalar_type(sentinel),
        )
        for rule_offset, bins in zip(self.first_rule, self.bins):
            rows = np.flatnonzero(bins)
            last_rules[rows, lengths[rows]] = (
                rule_offset - 1 + bins[rows].astype(np.intp)
            )
            lengths[rows] += 1
        return self._replace(last_rules=last_rules)

    def tally(
        self,
        rows: np.ndarray,
        weights: np.ndarray | None,
        group_ids: np.ndarray,
        num_groups: int,
    ) -> np.ndarray:
        """Return ``histogram[group, rule]``: the summed ``weights`` of the ``rows`` with the rule in ``last_rules``."""
        num_cells = int(self.first_rule[-1]) + 1
        index = self.last_rules.take(rows, axis=0).T.astype(np.intp, order="C")
        index += group_ids * num_cells
        weights = None if weights is None else np.tile(weights, len(index))
        return np.bincount(index.ravel(), weights, num_groups * num_cells).reshape(
            num_groups, num_cells
        )


def unpack_shards(
    batches: Iterator[pa.RecordBatch], class_count: int, first_rule: np.ndarray
) -> Iterator[tuple[int, Shard]]:
    """Yield each row's ``lane`` and the shard deserialized from its ``bins`` and ``labels`` bytes."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        labels = np.frombuffer(row["labels"], np.int32)
        bins = np.frombuffer(row["bins"], np.uint8).reshape(-1, len(labels))
        yield row["lane"], Shard(bins, labels, class_count, first_rule)


class Tree(NamedTuple):
    """A decision tree stored as per-node arrays of split rules, child pairs and leaf class counts. Node 0 is the
    root, and a leaf is its own child. Boosted trees store leaf outputs in ``counts`` instead.
    """

    rules: np.ndarray
    children: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, rules: np.ndarray, children: np.ndarray, counts: np.ndarray) -> Tree:
        """Build a tree with each array flattened and downcast to its smallest dtype; forests have millions of nodes."""
        return cls(
            *[
                arr.ravel().astype(np.min_scalar_type(int(arr.max())))
                for arr in (rules, children, counts)
            ]
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Tree:
        stream = io.BytesIO(data)
        return cls(*[np.load(stream) for _ in cls._fields])

    def to_bytes(self) -> bytes:
        stream = io.BytesIO()
        for arr in self:
            np.save(stream, arr)
        return stream.getvalue()

    @classmethod
    def grow(
        cls,
        shard: Shard,
        max_depth: int,
        min_leaf: int,
        max_features: int,
        rng: np.random.Generator,
    ) -> Tree:
        """Train level-wise on a bootstrap sample, splitting nodes on the best of ``max_features`` random features."""
        return cls.grow_together(shard, {(max_depth, min_leaf)}, max_features, rng)[
            max_depth, min_leaf
        ]

    @classmethod
    def grow_together(
        cls,
        shard: Shard,
        limits: set[tuple[int, int]],
        max_features: int,
        rng: np.random.Generator,
    ) -> dict[tuple[int, int], Tree]:
        """Train one tree per ``(max_depth, min_leaf)`` pair from the same random state. The trees are identical
        until a limit makes them diverge, so their shared upper levels are computed only once.
        """
        shard = shard.with_last_rules() if shard.last_rules is None else shard
        trees = {}
        pending = [(_PartialTree.of(shard, rng), rng.bit_generator.state, limits)]
        while pending:
            partial_tree, rng_state, limits = pending.pop()
            if completed := {
                limit
                for limit in limits
                if limit[0] == len(partial_tree.levels) or not partial_tree.counts.size
            }:
                trees |= dict.fromkeys(completed, cls.of(*partial_tree.finished()))
            if active := limits - completed:
                rng.bit_generator.state = rng_state
                expanded, min_leaf_bound = partial_tree.deeper(
                    shard, active, max_features, rng
                )
                if stricter := {limit for limit in active if limit[1] > min_leaf_bound}:
                    pending.append((partial_tree, rng_state, stricter))
                pending.append((expanded, rng.bit_generator.state, active - stricter))
        return trees

    def votes(
        self, exceeds: np.ndarray, packed: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the class proportions of the leaf that each row reaches."""
        leaves = self.leaves(exceeds, packed)
        counts = self.counts.reshape(len(self.rules), -1)
        if len(leaves) < len(counts):
            return _class_proportions(counts.take(leaves, axis=0))
        return _class_proportions(counts).take(leaves, axis=0)

    def outputs(
        self, exceeds: np.ndarray, packed: np.ndarray | None = None
    ) -> np.ndarray:
        """Return a boosted tree's output for each row as a column vector."""
        return self.counts.take(self.leaves(exceeds, packed))[:, None]

    def select_leaves(
        self, exceeds_rule: Callable[[int], np.ndarray], size: int
    ) -> np.ndarray:
        """Find the leaves of ``size`` rows bottom-up, using each node's rule to pick between its subtrees' results."""
        subtree_leaves = dict(
            enumerate(np.arange(len(self.rules), dtype=self.children.dtype)[:, None])
        )
        nodes = zip(
            range(len(self.rules)),
            self.rules.tolist(),
            self.children.reshape(-1, 2).tolist(),
        )
        for node, rule, (left, right) in reversed(list(nodes)):
            if left != node:
                left_leaves = subtree_leaves.pop(left)
                right_leaves = subtree_leaves.pop(right)
                subtree_leaves[node] = left_leaves ^ (
                    left_leaves ^ right_leaves
                ) * exceeds_rule(rule).view(np.uint8)
        return np.broadcast_to(subtree_leaves[0], size).astype(np.intp)

    def leaves(
        self, exceeds: np.ndarray, packed: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each row's leaf index from the mask ``exceeds[rule, row]``. Pass ``packed`` to share the bit-packed
        mask (eight rows per byte) across trees."""
        size = exceeds.shape[1]
        nodes, paths = self._sift(
            np.packbits(exceeds, axis=1) if packed is None else packed, size
        )
        if (self.children.take(2 * nodes) == nodes).all():
            return nodes.take(paths)
        # Double the node IDs so that they index directly into the flat children array.
        starts = np.repeat(self.rules.astype(np.intp) * size, 2)
        children = 2 * self.children.astype(np.intp)
        rows = np.arange(size)
        node = (2 * nodes).take(paths)
        leaves = np.empty(size, np.intp)
        while len(rows):
            for _ in range(2):
                index = starts.take(node)
                index += rows
                node += exceeds.take(index)
                node = children.take(node)
            is_active = children.take(node) != node
            if 2 * np.count_nonzero(is_active) <= len(rows):
                leaves[rows], active_idx = node >> 1, np.flatnonzero(is_active)
                rows = rows.take(active_idx)
                node = node.take(active_idx)
        return leaves

    def _sift(self, packed: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Traverse the upper levels with bitsets. Return each path's end node and each row's path (a bit per level)."""
        children = self.children.reshape(-1, 2)
        nodes = np.zeros(1, np.intp)
        paths = np.zeros(size, np.uint8)
        bitsets = np.empty((2**_SIFTED_LEVELS, packed.shape[1]), np.uint8)
        bitsets[0] = 255
        for _ in range(_SIFTED_LEVELS):
            num_nodes = len(nodes)
            child_nodes = children.take(nodes, axis=0).T
            if (child_nodes[0] == nodes).all():
                break
            left = bitsets[:num_nodes]
            right = bitsets[num_nodes : 2 * num_nodes]
            left ^= np.bitwise_and(
                left, packed.take(self.rules.take(nodes), axis=0), out=right
            )
            paths += np.unpackbits(np.bitwise_or.reduce(right), count=size) * np.uint8(
                num_nodes
            )
            nodes = child_nodes.ravel()
        return nodes.astype(np.intp), paths


def _class_proportions(counts: np.ndarray) -> np.ndarray:
    counts = counts.astype(float)
    return counts / np.maximum(sum(counts.T), 1)[:, None]


class _PartialTree(NamedTuple):
    """Training state of a tree: its completed ``levels``, the frontier's ``counts[class, node]``, and the sampled
    rows with their frontier node. Rows that have reached a leaf have a node index past the end of the frontier.

    While nodes are large, splits are found from the histograms ``tallies[class, node, rule]`` instead of the rows.
    Only the smaller child is then scanned; its sibling's histogram is derived by subtraction from the parent's.
    """

    levels: tuple[tuple[np.ndarray, ...], ...]
    counts: np.ndarray
    tallies: np.ndarray | None
    rows: np.ndarray
    weights: np.ndarray
    labels: np.ndarray
    node: np.ndarray

    @classmethod
    def of(cls, shard: Shard, rng: np.random.Generator) -> _PartialTree:
        sample = rng.integers(len(shard.labels), size=len(shard.labels))
        sample_counts = np.bincount(
            sample if shard.stand_ins is None else shard.stand_ins.take(sample)
        )
        rows = np.flatnonzero(sample_counts > 0)
        weights = sample_counts.take(rows).astype(float)
        labels = shard.labels.take(rows).astype(np.intp)
        counts = np.bincount(labels, weights, shard.class_count)[:, None]
        histograms = shard.tally(rows, weights, labels, shard.class_count)[:, None]
        return cls((), counts, histograms, rows, weights, labels, np.zeros_like(rows))

    def _numbers(self) -> np.ndarray:
        return sum(len(level[0]) for level in self.levels) + np.arange(
            self.counts.shape[1]
        )

    def finished(self) -> list[np.ndarray]:
        """Return the tree's arrays, turning every frontier node into a leaf."""
        node_ids = self._numbers()
        leaves = (
            np.zeros_like(node_ids),
            np.column_stack([node_ids, node_ids]),
            self.counts.T,
        )
        return [np.concatenate(parts) for parts in zip(*self.levels, leaves)]

    def deeper(
        self,
        shard: Shard,
        limits: set[tuple[int, int]],
        max_features: int,
        rng: np.random.Generator,
    ) -> tuple[_PartialTree, float]:
        """Add one level using the smallest ``min_leaf`` in ``limits``. Return the new tree and the largest ``min_leaf``
        that gives the same splits. Rows are routed to child nodes only if some tree may split them again.
        """
        (levels, counts, histograms, *row_arrays), min_leaf = self, min(
            leaf_size for _, leaf_size in limits
        )
        (num_features, size), (num_classes, num_nodes), sizes = (
            shard.bins.shape,
            counts.shape,
            counts.sum(axis=0),
        )
        splittable = np.flatnonzero(
            (sizes >= 2 * min_leaf) & (counts.max(axis=0) < sizes)
        )

        feature = np.zeros(num_nodes + 2, np.intp)
        split_bin = np.zeros(num_nodes + 2, np.uint8)
        left = np.zeros_like(counts)
        feature_subsets = rng.random((len(splittable), num_features)).argsort(axis=1)[
            :, :max_features
        ]
        batch_size = max(_MAX_HISTOGRAM_VALUES // (num_classes * shard.bin_count), 1)
        for start in range(0, len(splittable), batch_size):
            batch = splittable[start : start + batch_size]
            batch_features = feature_subsets[start : start + batch_size]
            feature[batch], split_bin[batch], left[:, batch] = _purest(
                shard, self, batch, batch_features, min_leaf
            )

        left_sizes = left.sum(axis=0)
        node_ids = self._numbers()
        is_split = left_sizes > 0
        child_offsets = np.full(num_nodes + 2, 2 * is_split.sum())
        child_offsets[:num_nodes][is_split] = np.arange(0, child_offsets[-1], 2)
        children = np.where(
            is_split,
            node_ids[-1] + 1 + child_offsets[:num_nodes] + np.arange(2)[:, None],
            node_ids,
        )
        level = (
            (shard.first_rule[feature] + split_bin)[:num_nodes] * is_split,
            children.T,
            (counts * ~is_split).T,
        )
        counts = np.stack([left, counts - left], axis=2)[:, is_split].reshape(
            num_classes, -1
        )
        min_leaf_bound = np.where(
            is_split, np.minimum(left_sizes, sizes - left_sizes), sizes / 2
        )[splittable].min(initial=np.inf)
        if not counts.size or all(
            depth == len(levels) + 1 or leaf_size > min_leaf_bound
            for depth, leaf_size in limits
        ):
            return self._replace(levels=(*levels, level), counts=counts), min_leaf_bound

        if counts.sum() < _MIN_ACTIVE_FRACTION * self.weights.sum():
            active_idx = np.flatnonzero(
                np.append(is_split, [False, False]).take(self.node)
            )
            row_arrays = [values.take(active_idx) for values in row_arrays]
        rows, weights, labels, node = row_arrays
        node = child_offsets.take(node) + (
            shard.bins.take((feature * size).take(node) + rows) > split_bin.take(node)
        )
        expanded = _PartialTree(
            (*levels, level), counts, None, rows, weights, labels, node
        )
        histogram_budget = min(
            max_features * (len(rows) + _ROWS_PER_START), _MAX_HISTOGRAM_VALUES
        )
        if (
            histograms is not None
            and counts.size * histograms.shape[2] <= histogram_budget
        ):
            expanded = expanded._inheriting(
                shard, histograms.compress(is_split, axis=1)
            )
        return expanded, min_leaf_bound

    def _inheriting(self, shard: Shard, parents: np.ndarray) -> _PartialTree:
        """Return a copy with each sibling pair's ``tallies``, using histogram subtraction from their ``parents``."""
        (num_classes, num_pairs, num_cells), sizes = parents.shape, self.counts.sum(
            axis=0
        )
        smaller = 2 * np.arange(num_pairs) + (sizes[1::2] < sizes[::2])
        is_smaller = np.zeros(len(sizes) + 2, bool)
        is_smaller[smaller] = True
        scan_idx = np.flatnonzero(is_smaller.take(self.node))
        group_ids = self.labels.take(scan_idx) * num_pairs + (
            self.node.take(scan_idx) >> 1
        )
        smaller_hist = shard.tally(
            self.rows.take(scan_idx),
            self.weights.take(scan_idx),
            group_ids,
            num_classes * num_pairs,
        )
        smaller_hist = smaller_hist.reshape(parents.shape)
        histograms = np.empty((num_classes, len(sizes), num_cells))
        histograms[:, smaller], histograms[:, smaller ^ 1] = (
            smaller_hist,
            parents - smaller_hist,
        )
        return self._replace(tallies=histograms)


def _weighted_gini_purity(
    left: np.ndarray, right: np.ndarray, min_leaf: int
) -> np.ndarray:
    """Return each split's size-weighted purity (1 - Gini impurity), or zero if a side is smaller than ``min_leaf``."""
    left_size = left.sum(axis=0)
    right_size = right.sum(axis=0)
    purity = (left * left).sum(axis=0) / np.maximum(left_size, 1)
    purity += (right * right).sum(axis=0) / np.maximum(right_size, 1)
    purity *= np.minimum(left_size, right_size) >= min_leaf
    return purity


def _purest(
    shard: Shard,
    sapling: _PartialTree,
    asked: np.ndarray,
    offered: np.ndarray,
    min_leaf: int,
) -> tuple[np.ndarray, ...]:
    """Return the feature, bin and left class counts of each ``asked`` node's lowest-Gini split among its ``offered``
    features. All are zero if no split reduces impurity while leaving ``min_leaf`` rows on both sides.
    """
    counts = sapling.counts.take(asked, axis=1)
    sizes = counts.sum(axis=0)
    best_purity = (counts**2).sum(axis=0) / sizes + MIN_GAIN * sizes
    best_rule = np.full(len(asked), -1)
    best_left = np.zeros_like(counts)
    iter_candidates = (
        _candidates_by_rows if sapling.tallies is None else _candidates_by_histogram
    )
    for lengths, cells, offsets, right in iter_candidates(
        shard, sapling, asked, offered
    ):
        left = counts.repeat(lengths, axis=1) - right
        starts = lengths.cumsum() - lengths
        purity = _weighted_gini_purity(left, right, min_leaf)
        max_purity = np.maximum.reduceat(np.append(purity, 0), starts) * (lengths > 0)
        improved = np.flatnonzero(max_purity > best_purity)
        max_idx = np.flatnonzero(purity == max_purity.repeat(lengths))
        max_idx = max_idx.take(max_idx.searchsorted(starts.take(improved)))
        best_purity[improved], best_left[:, improved] = max_purity.take(
            improved
        ), left.take(max_idx, axis=1)
        best_rule[improved] = cells.take(max_idx) - offsets.take(improved)
    feature = np.maximum(shard.first_rule.searchsorted(best_rule, "right") - 1, 0)
    return feature, np.maximum(best_rule - shard.first_rule.take(feature), 0), best_left


class _SplitCandidates(NamedTuple):
    """Candidate splits stored contiguously by node, ``lengths[node]`` for each. A split's rule ID is its entry in
    ``cells`` minus ``shifts[node]``, and ``right[class, split]`` counts the rows sent to the right child.
    """

    lengths: np.ndarray
    cells: np.ndarray
    shifts: np.ndarray
    right: np.ndarray


def _candidates_by_histogram(
    shard: Shard, sapling: _PartialTree, asked: np.ndarray, offered: np.ndarray
) -> Iterator[_SplitCandidates]:
    """Yield the candidate splits of all ``offered`` features in one batch, using the precomputed histograms."""
    histograms = sapling.tallies
    rule_counts = np.diff(shard.first_rule).take(offered)
    offsets = asked * histograms.shape[2]
    lengths = rule_counts.ravel()
    ends = rule_counts.cumsum()
    cells = np.arange(ends[-1]) + (
        (offsets[:, None] + shard.first_rule[offered + 1]).ravel() - ends
    ).repeat(lengths)
    prefix_sums = np.zeros((len(histograms), len(cells) + 1))
    histograms.reshape(len(histograms), -1).take(cells, axis=1).cumsum(
        axis=1, out=prefix_sums[:, 1:]
    )
    right = prefix_sums.take(ends, axis=1).repeat(lengths, axis=1) - prefix_sums[:, :-1]
    yield _SplitCandidates(rule_counts.sum(axis=1), cells, offsets, right)


def _candidates_by_rows(
    shard: Shard, sapling: _PartialTree, asked: np.ndarray, offered: np.ndarray
) -> Iterator[_SplitCandidates]:
    """Yield candidate splits by scanning the rows, one ``offered`` feature per node at a time."""
    (_, counts, _, rows, weights, labels, node), num_nodes, bin_count = (
        sapling,
        len(asked),
        shard.bin_count,
    )
    # Rows of nodes that are not being split accumulate in one extra histogram, which is ignored.
    bounds = np.arange(num_nodes + 1) * bin_count
    num_cells = (num_nodes + 1) * bin_count
    hist_offsets = np.full(counts.shape[1] + 2, bounds[-1])
    feature_offsets = np.zeros(counts.shape[1] + 2, np.intp)
    hist_offsets[asked] = bounds[:-1]
    hist_offsets = hist_offsets.take(node) + labels * num_cells
    cum_counts = counts.take(asked, axis=1).cumsum(axis=1)
    for feature in offered.T:
        feature_offsets[asked] = feature * len(shard.labels)
        index = feature_offsets.take(node)
        index += rows
        np.add(hist_offsets, shard.bins.take(index), out=index)
        histogram = np.bincount(index, weights, len(counts) * num_cells).reshape(
            -1, num_cells
        )
        # Skip empty bins: they dominate in deep nodes, and splitting after one duplicates the previous split.
        nonempty_bins = np.flatnonzero((histogram > 0).any(axis=0)[:-bin_count])
        lengths = np.diff(nonempty_bins.searchsorted(bounds))
        right = cum_counts.repeat(lengths, axis=1) - histogram.take(
            nonempty_bins, axis=1
        ).cumsum(axis=1)
        yield _SplitCandidates(
            lengths, nonempty_bins, bounds[:-1] - shard.first_rule.take(feature), right
        )
