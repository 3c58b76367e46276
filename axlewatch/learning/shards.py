"""Partition training rows into bounded-size shards so that each task can train whole trees.

Spark ML shuffles a histogram per node and partition at every level of every tree. A hyperparameter search trains
around ten thousand trees, so those histograms are far larger than the training data. Here the rows are binned and
shuffled once. A forest's trees are assigned to shards round-robin, and tasks emit only finished trees.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode,
    floor,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from axlewatch.learning.groves import TREE_SCHEMA, Grove
from axlewatch.learning.trees import Tree, unpack_shards
from axlewatch.profiles import SEED
from axlewatch.session import materialize, checkpoint_to_shared_dir

# Maximum bins per feature and approximate sample size for the quantile bin edges, matching Spark ML.
BINS, _QUANTILE_ROWS = 32, 10_000
# When there are few shards, replicate them to spread their trees across tasks: one lane per this many shard rows.
_ROWS_PER_REPLICA = 20_000
_MIN_TREES_PER_TASK = 40
# Ensembles are read back one at a time, so use small row groups that let the reader skip the other trees.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 2**20,
    "parquet.page.size.row.check.min": 4,
}

# Tree IDs, maximum depth, minimum leaf size and number of candidate features per split.
TreeBuildSpec = tuple[range, int, int, int]


@dataclass(frozen=True)
class Shards:
    """Binned training data, with one row of ``table`` per lane (a shard or a replica of one).
    The first ``count`` of the ``lanes`` are the original shards. ``edges`` holds each feature's bin edges.
    """

    table: DataFrame
    count: int
    lanes: int
    edges: Sequence[Sequence[float]]
    class_count: int

    @classmethod
    def of(
        cls, rows: DataFrame, size: int, class_count: int, rows_per_shard: int
    ) -> Shards:
        """Hash-partition ``size`` rows of ``id``, ``label`` and ``features`` by ID. Every row is in at least one
        shard, and adjacent shards overlap so that each has about ``rows_per_shard`` rows.
        """
        edges = _compute_bin_edges(rows, size)
        num_shards = math.ceil(size / rows_per_shard)
        num_lanes = num_shards * math.ceil(
            min(size, rows_per_shard) / _ROWS_PER_REPLICA / num_shards
        )

        def pack_shard(shard: pa.Table) -> pa.Table:
            order = shard["id"].to_numpy().argsort(kind="stable")
            values = (
                shard["features"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(len(shard), -1)
            )
            bins = np.stack(
                [
                    np.searchsorted(col_edges, col).astype(np.uint8)
                    for col_edges, col in zip(edges, values.T)
                ]
            )
            labels = shard["label"].to_numpy().astype(np.int32)[order]
            return pa.table(
                {
                    "no": shard["no"][:1],
                    "bins": [bins[:, order].tobytes()],
                    "labels": [labels.tobytes()],
                }
            )

        position = _deterministic_uniform("shard") * num_shards
        primary = floor(position).cast("int")
        in_overlap = lit(num_shards > 1) & (
            position - primary < num_shards * rows_per_shard / size - 1
        )
        shard_ids = when(
            in_overlap, array(primary, pmod(primary - 1, lit(num_shards)))
        ).otherwise(array(primary))
        num_tasks = min(
            num_lanes,
            max(
                rows.sparkSession.sparkContext.defaultParallelism, math.isqrt(num_lanes)
            ),
        )
        shards_df = (
            rows.withColumn("no", explode(shard_ids))
            .repartitionById(num_shards, "no")
            .groupBy("no")
            .applyInArrow(pack_shard, "no int, bins binary, labels binary")
            .select(
                explode(sequence("no", lit(num_lanes - 1), lit(num_shards))).alias(
                    "lane"
                ),
                "bins",
                "labels",
            )
        )
        return cls(
            checkpoint_to_shared_dir(shards_df.repartitionById(num_tasks, "lane")),
            num_shards,
            num_lanes,
            edges,
            class_count,
        )

    @property
    def first_rule(self) -> np.ndarray:
        return np.cumsum([0, *map(len, self.edges)])

    @property
    def rules(self) -> tuple[list[int], list[float]]:
        """The feature index and threshold of each split rule."""
        features = [
            feature
            for feature, feature_edges in enumerate(self.edges)
            for _ in feature_edges
        ]
        return features, [
            edge for feature_edges in self.edges for edge in feature_edges
        ]

    def grove(self, trees_df: DataFrame) -> Grove:
        """Collect trees trained on these shards (``TREE_SCHEMA`` rows) into an ensemble."""
        return Grove.of(*self.rules, trees_df.toArrow())

    def grow(
        self, tree_ids: range, max_depth: int, min_leaf: int, max_features: int
    ) -> Grove:
        """Train the trees in ``tree_ids``. A tree's ID alone determines its shard and random seed."""
        return self.grove(
            self._trees(
                self.table, self.lanes, [(tree_ids, max_depth, min_leaf, max_features)]
            )
        )

    def grow_together(
        self, specs: Sequence[TreeBuildSpec]
    ) -> list[Callable[[], Grove]]:
        """Materialize the ensembles that ``grow`` would produce for ``specs``, and return a loader for each.
        Trees with the same ID are trained in the same task so that they can share their upper levels.
        """
        cores = self.table.sparkSession.sparkContext.defaultParallelism
        num_tasks = min(
            cores,
            len({tree_id for tree_ids, *_ in specs for tree_id in tree_ids})
            / _MIN_TREES_PER_TASK,
        )
        num_lanes = self.lanes * math.ceil(num_tasks / self.lanes)
        replicas = self.table.withColumn(
            "lane", explode(sequence("lane", lit(num_lanes - 1), lit(self.lanes)))
        )
        trained_df = self._trees(
            replicas.repartitionById(num_lanes, "lane"), num_lanes, specs
        )
        trees_df = materialize(
            trained_df.sortWithinPartitions("order_no"), **_SMALL_ROW_GROUP_OPTIONS
        )

        def load_ensemble(spec_index: int) -> Grove:
            return self.grove(
                trees_df.filter(F.col("order_no") == spec_index).coalesce(1)
            )

        return [partial(load_ensemble, spec_index) for spec_index in range(len(specs))]

    def _trees(
        self, shards_df: DataFrame, num_lanes: int, specs: Sequence[TreeBuildSpec]
    ) -> DataFrame:
        """Train all trees in ``specs`` round-robin across lanes, returning ``order_no`` and ``TREE_SCHEMA`` columns."""
        class_count = self.class_count
        first_rule = self.first_rule

        def train_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for lane, shard in unpack_shards(batches, class_count, first_rule):
                shard = shard.with_stand_ins().with_last_rules()
                limits_by_tree = defaultdict(dict)
                for spec_index, (
                    tree_ids,
                    max_depth,
                    min_leaf,
                    max_features,
                ) in enumerate(specs):
                    for tree_id in tree_ids[
                        (lane - tree_ids.start) % num_lanes :: num_lanes
                    ]:
                        limits_by_tree[tree_id, max_features][spec_index] = (
                            max_depth,
                            min_leaf,
                        )
                for (tree_id, max_features), limits in limits_by_tree.items():
                    rng = np.random.default_rng([SEED, tree_id])
                    trees = Tree.grow_together(
                        shard, set(limits.values()), max_features, rng
                    )
                    keys = {
                        "order_no": np.int32(list(limits)),
                        "tree_no": np.full(len(limits), tree_id, np.int32),
                    }
                    yield pa.record_batch(
                        {
                            **keys,
                            "nodes": [
                                trees[limit].to_bytes() for limit in limits.values()
                            ],
                        }
                    )

        return shards_df.mapInArrow(train_partition, f"order_no int, {TREE_SCHEMA}")


def _deterministic_uniform(salt: str) -> Column:
    """Return a deterministic uniform value in [0, 1) from a salted hash of the row ID."""
    return pmod(xxhash64(lit(SEED), lit(salt), "id"), lit(2**32)) / 2**32


def _compute_bin_edges(rows: DataFrame, size: int) -> list[list[float]]:
    """Return each feature's midpoints between distinct sampled values, only at quantiles if cardinality is high."""

    def compute_feature_edges(feature: pa.Table) -> pa.Table:
        values, counts = np.unique(feature["col"].to_numpy(), return_counts=True)
        lower_idx = np.arange(len(values) - 1)
        if len(values) > BINS:
            quantile_idx = counts.cumsum().searchsorted(
                np.arange(1, BINS) * len(feature) / BINS
            )
            lower_idx = np.unique(np.minimum(quantile_idx, lower_idx[-1]))
        midpoints = pa.array(
            [values[lower_idx] / 2 + values[lower_idx + 1] / 2], pa.list_(pa.float64())
        )
        return pa.table({"pos": feature["pos"][:1], "edges": midpoints})

    sample_df = rows.filter(
        _deterministic_uniform("edges") < _QUANTILE_ROWS / size
    ).select(posexplode("features"))
    edge_rows = (
        sample_df.groupBy("pos")
        .applyInArrow(compute_feature_edges, "pos int, edges array<double>")
        .collect()
    )
    return [row.edges for row in sorted(edge_rows)]
