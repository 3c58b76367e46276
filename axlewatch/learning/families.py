"""Hyperparameters and training logic for the four model families."""

from __future__ import annotations

import logging
import math
import threading
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache, partial
from itertools import pairwise
from typing import ClassVar

import numpy as np
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, xxhash64

from axlewatch.learning.boosting import fit_boosted_trees
from axlewatch.learning.classifiers import (
    BoostedGrove,
    Classifier,
    Forest,
    Linear,
    append_class_indicators,
)
from axlewatch.learning.groves import Grove
from axlewatch.learning.hinge import fit_one_vs_rest_svms
from axlewatch.learning.kernels import LANDMARKS, KernelMap
from axlewatch.learning.preparation import Examples
from axlewatch.learning.shards import TreeBuildSpec, Shards
from axlewatch.operators.sampling import stratified_sample, with_fold
from axlewatch.profiles import SEED
from axlewatch.session import run_concurrently, checkpoint_to_shared_dir

logger = logging.getLogger(__name__)

# Tree size grows with the training row count, so a tree's splits are chosen on a shard of about this many rows.
# Spark ML forests train on a stratified sample of this size instead. Prediction still covers all rows.
MAX_TRAIN_ROWS = 100_000
# Trees per fit. A hyperparameter search trains many forests at once; a single forest needs smaller fits to use all cores.
GROVE_TREES, _LONE_GROVE_TREES = 150, 50
MAX_CONCURRENT_ENSEMBLES = 6
# Multiclass boosting replicates each row once per class. Its shard size scales accordingly, up to this factor.
_MAX_SHARD_GROWTH = 4
_MIN_PARTITION_ROWS = 20_000
_MAX_SMALL_PARTITIONS = 16
_MAX_PARTITION_VALUES = 8 * 2**20

# Limit concurrent fits, as each caches its own binned copy of the rows.
_ensemble_semaphore = threading.BoundedSemaphore(MAX_CONCURRENT_ENSEMBLES)


@dataclass(frozen=True)
class TrainingSet:
    """Training examples, partitioned and checkpointed for iterative fitting.

    Each pass has a per-partition overhead, so the partition count depends only on the data size. Rows are
    partitioned and sorted by id, so a seeded fit is reproducible on any cluster.
    """

    rows: DataFrame
    sizes: Mapping[int, int]
    class_count: int
    width: int
    partitions: int
    _samples: dict[int, TrainingSet] = field(default_factory=dict, repr=False)
    _shards: dict[int, Shards] = field(default_factory=dict, repr=False)
    _sampling: threading.Lock = field(default_factory=threading.Lock, repr=False)

    @classmethod
    def of(cls, examples: Examples) -> TrainingSet:
        class_count = max(len(examples.classes), 2)
        feature_count = len(examples.encoding.feature_names)
        return cls._laid_out(examples.rows, examples.sizes, class_count, feature_count)

    @classmethod
    def _laid_out(
        cls,
        df: DataFrame,
        sizes: Mapping[int, int],
        class_count: int,
        feature_count: int,
    ) -> TrainingSet:
        row_count = sum(sizes.values())
        min_partitions = min(
            math.ceil(row_count / _MIN_PARTITION_ROWS), _MAX_SMALL_PARTITIONS
        )
        partition_count = max(
            1, min_partitions, row_count * feature_count // _MAX_PARTITION_VALUES
        )
        df = (
            df.select("id", "label", "features")
            .repartition(partition_count, "id")
            .sortWithinPartitions("id")
        )
        return cls(
            checkpoint_to_shared_dir(df),
            sizes,
            class_count,
            feature_count,
            partition_count,
        )

    def at_most(self, max_rows: int) -> TrainingSet:
        """Return this training set, or a memoized stratified sample if it exceeds ``max_rows``."""
        if self.size <= max_rows:
            return self
        with self._sampling:
            if max_rows not in self._samples:
                sample_df, sizes = stratified_sample(
                    self.rows, "id", self.sizes, max_rows
                )
                self._samples[max_rows] = self._laid_out(
                    sample_df, sizes, self.class_count, self.width
                )
            return self._samples[max_rows]

    def in_shards(self, rows_per_shard: int) -> Shards:
        """Split all rows into shards of about ``rows_per_shard``. The result is memoized."""
        with self._sampling:
            if rows_per_shard not in self._shards:
                self._shards[rows_per_shard] = Shards.of(
                    self.rows, self.size, self.class_count, rows_per_shard
                )
            return self._shards[rows_per_shard]

    def folds(self, fold_count: int) -> list[tuple[TrainingSet, DataFrame]]:
        """Return a (training, validation) pair for each of ``fold_count`` stratified folds. Both are filters
        on the existing rows, so no fold is shuffled or materialized."""
        folds_df = with_fold(self.rows, "id", self.sizes, fold_count)
        counts = Counter(
            {
                (fold, label): n
                for fold, label, n in folds_df.groupBy("fold", "label")
                .count()
                .collect()
            }
        )

        def split_fold(fold: int) -> tuple[TrainingSet, DataFrame]:
            train_df, val_df = (
                folds_df.filter(cond).drop("fold")
                for cond in (col("fold") != fold, col("fold") == fold)
            )
            train_sizes = {
                label: n - counts[fold, label]
                for label, n in self.sizes.items()
                if n > counts[fold, label]
            }
            return (
                TrainingSet(
                    train_df, train_sizes, self.class_count, self.width, self.partitions
                ),
                val_df,
            )

        return [split_fold(fold) for fold in range(fold_count)]

    @property
    def size(self) -> int:
        return sum(self.sizes.values())

    @property
    def is_learnable(self) -> bool:
        return self.width > 0 and len(self.sizes) > 1

    @property
    def concurrency(self) -> int:
        """Number of concurrent fits needed to keep the cluster busy."""
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        return min(math.ceil(2 * cores / self.partitions), MAX_CONCURRENT_ENSEMBLES)


def _with_nominal_metadata(
    column: Column, class_count: int, name: str = "label"
) -> Column:
    """Attach the class count as metadata. As with the feature count, this saves Spark ML a pass to infer it."""
    return column.cast("double").alias(
        name, metadata={"ml_attr": {"type": "nominal", "num_vals": class_count}}
    )


def _to_ml_vector(features: Column, feature_count: int, name: str = "vector") -> Column:
    attrs = {"numeric": [{"idx": index} for index in range(feature_count)]}
    return array_to_vector(features).alias(
        name, metadata={"ml_attr": {"attrs": attrs, "num_attrs": feature_count}}
    )


def _to_ml_input(data: TrainingSet) -> DataFrame:
    return data.rows.select(
        _with_nominal_metadata(col("label"), data.class_count),
        _to_ml_vector(col("features"), data.width),
    )


def _expand_one_vs_rest(df: DataFrame, class_count: int) -> DataFrame:
    """Explode each row into one row per class, with one-hot class indicators and a binary one-vs-rest ``label``."""
    return df.withColumn(
        "class_no", explode(sequence(lit(0), lit(class_count - 1)))
    ).select(
        xxhash64("id", "class_no").alias("id"),
        (col("label") == col("class_no")).cast("int").alias("label"),
        append_class_indicators(col("features"), col("class_no"), class_count).alias(
            "features"
        ),
    )


@dataclass(frozen=True)
class LogisticSettings:
    """Logistic regression that minimizes half the squared L2 norm of the weights plus ``c`` times the summed log loss.

    With ``standardize``, the weights are penalized as if all features had unit variance, which speeds up convergence.
    """

    name: ClassVar[str] = "logistic"
    family: ClassVar[str] = "linear"

    c: float = 1.0
    max_iterations: int = 500
    tolerance: float = 1e-6
    standardize: bool = False

    def learn(self, data: TrainingSet) -> Linear:
        # Spark's regParam is relative to the mean loss, not the summed loss.
        model = LogisticRegression(
            featuresCol="vector",
            regParam=1 / (self.c * data.size),
            maxIter=self.max_iterations,
            tol=self.tolerance,
            standardization=self.standardize,
        ).fit(_to_ml_input(data))
        weights = model.coefficientMatrix.toArray().tolist()
        intercepts = model.interceptVector.toArray().tolist()
        return (
            Linear.two_class(weights[0], intercepts[0])
            if len(weights) == 1
            else Linear(weights, intercepts)
        )


@dataclass(frozen=True)
class ForestSettings:
    """Random forest. ``feature_rule`` sets the features considered per split: ``sqrt`` or ``log2`` of the total."""

    name: ClassVar[str] = "forest"
    family: ClassVar[str] = "ensemble-bagging"

    trees: int = 300
    max_depth: int = 14
    min_leaf: int = 3
    feature_rule: str = "sqrt"
    max_train_rows: int = MAX_TRAIN_ROWS

    def learn(self, data: TrainingSet) -> Forest:
        """Fit the forest as independent sub-ensembles, concurrently if the data is too small to occupy the cluster."""
        boundaries = [*range(0, self.trees, _LONE_GROVE_TREES), self.trees]
        tasks = [
            partial(self.grow, data, start, end) for start, end in pairwise(boundaries)
        ]
        return Forest(
            run_concurrently(data.rows.sparkSession, tasks, self.concurrency(data))
        )

    def concurrency(self, data: TrainingSet) -> int:
        """Return the number of concurrent ensemble fits needed to keep the cluster busy."""
        return data.concurrency

    def grow(self, data: TrainingSet, start_tree: int, end_tree: int) -> Grove:
        """Fit the forest's trees from index ``start_tree`` (inclusive) to ``end_tree`` (exclusive)."""
        estimator = RandomForestClassifier(
            featuresCol="vector",
            numTrees=end_tree - start_tree,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf,
            featureSubsetStrategy=self.feature_rule,
            cacheNodeIds=True,
            # Spark adds the partition index to the seed, so ensemble seeds must be far apart to avoid collisions.
            seed=SEED + (start_tree << 32),
        )
        with _ensemble_semaphore:
            return Grove.of_model(
                data.rows.sparkSession,
                estimator.fit(_to_ml_input(data.at_most(self.max_train_rows))),
            )


@dataclass(frozen=True)
class ShardedForestSettings(ForestSettings):
    """Random forest for hyperparameter searches and baselines, which need many deep trees. All rows are split into
    shards of about ``max_train_rows``, and trees are assigned to shards round-robin."""

    def concurrency(self, data: TrainingSet) -> int:
        cores = data.rows.sparkSession.sparkContext.defaultParallelism
        return min(
            math.ceil(cores / data.in_shards(self.max_train_rows).lanes) + 1,
            MAX_CONCURRENT_ENSEMBLES,
        )

    def grow(self, data: TrainingSet, start_tree: int, end_tree: int) -> Grove:
        shards = data.in_shards(self.max_train_rows)
        with _ensemble_semaphore:
            return shards.grow(*self.order(data, start_tree, end_tree))

    def order(self, data: TrainingSet, start_tree: int, end_tree: int) -> TreeBuildSpec:
        features_per_split = max(
            math.ceil(
                {"sqrt": math.sqrt, "log2": math.log2}[self.feature_rule](data.width)
            ),
            1,
        )
        return (
            range(start_tree, end_tree),
            self.max_depth,
            self.min_leaf,
            features_per_split,
        )


# Forest settings, start tree index (inclusive) and end tree index (exclusive).
EnsembleSpec = tuple[ForestSettings, int, int]
EnsembleProviders = Mapping[EnsembleSpec, Callable[[], Grove]]


def build_ensemble_providers(
    data: TrainingSet, specs: Sequence[EnsembleSpec]
) -> EnsembleProviders:
    """Return a provider for each spec. Ensembles on the same shards are fitted together eagerly, the rest lazily."""
    providers = {}
    specs_by_shard_size = defaultdict(list)
    for spec in specs:
        settings, *tree_bounds = spec
        if isinstance(settings, ShardedForestSettings):
            specs_by_shard_size[settings.max_train_rows].append(spec)
        else:
            providers[spec] = cache(partial(settings.grow, data, *tree_bounds))
    for rows_per_shard, shard_specs in specs_by_shard_size.items():
        build_specs = [
            settings.order(data, *tree_bounds) for settings, *tree_bounds in shard_specs
        ]
        providers.update(
            zip(shard_specs, data.in_shards(rows_per_shard).grow_together(build_specs))
        )
    return providers


@dataclass(frozen=True)
class SvmSettings:
    """One-vs-rest SVM that minimizes half the squared L2 norm of the weights plus ``c`` times the summed hinge loss.

    ``landmarks`` is the number of rows used to approximate the kernel. Logs a warning if the fit does not converge.
    """

    name: ClassVar[str] = "svm"
    family: ClassVar[str] = "kernel-svm"

    c: float = 1.0
    kernel: str = "rbf"
    gamma_rule: str = "scale"
    degree: int | None = None
    max_iterations: int = 100
    tolerance: float = 1e-3
    landmarks: int = LANDMARKS

    def learn(self, data: TrainingSet) -> Linear:
        kernel, is_binary = None, data.class_count == 2
        if self.kernel != "linear":
            kernel = KernelMap.fit(
                data.rows, self.kernel, self.gamma_rule, self.degree, self.landmarks
            )
        weights, converged = fit_one_vs_rest_svms(
            data.rows,
            (data.size, data.width),
            labels=[1] if is_binary else range(data.class_count),
            kernel=kernel,
            c=self.c,
            free_intercept=is_binary,
            max_passes=self.max_iterations,
            tolerance=self.tolerance,
        )
        if not converged:
            logger.warning("%s has not converged; raise max_iterations", self)
        if is_binary:
            weights = np.vstack([-weights, weights])
        return Linear(weights[:, :-1].tolist(), weights[:, -1].tolist(), kernel)


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient-boosted trees with logistic loss. Each tree trains on a ``subsample`` fraction of the rows.
    Its splits are chosen on a shard of about ``max_train_rows``, and its leaves are fitted on all shards.
    """

    name: ClassVar[str] = "boosting"
    family: ClassVar[str] = "ensemble-boosting"

    trees: int = 400
    max_depth: int = 6
    learning_rate: float = 0.08
    subsample: float = 0.9
    max_train_rows: int = MAX_TRAIN_ROWS

    def learn(self, data: TrainingSet) -> BoostedGrove:
        class_count = data.class_count
        if class_count == 2:
            shards = data.in_shards(self.max_train_rows)
        else:
            rows_per_shard = self.max_train_rows * min(class_count, _MAX_SHARD_GROWTH)
            shards = Shards.of(
                _expand_one_vs_rest(data.rows, class_count),
                data.size * class_count,
                2,
                rows_per_shard,
            )
        return BoostedGrove(
            fit_boosted_trees(
                shards, self.trees, self.max_depth, self.learning_rate, self.subsample
            ),
            class_count,
        )


Settings = LogisticSettings | ForestSettings | SvmSettings | BoostingSettings


def build_baseline_settings(max_train_rows: int) -> tuple[Settings, ...]:
    """Return the default settings for each model family, applying ``max_train_rows`` to the tree models."""
    tree_kwargs = {"max_train_rows": max_train_rows}
    return (
        LogisticSettings(),
        ShardedForestSettings(**tree_kwargs),
        SvmSettings(),
        BoostingSettings(**tree_kwargs),
    )


BASELINES = build_baseline_settings(MAX_TRAIN_ROWS)


def fit(settings: Settings, data: TrainingSet) -> Classifier:
    """Fit a model, falling back to the class priors if the data has a single class or no features."""
    if data.is_learnable:
        return settings.learn(data)
    log_counts = [
        math.log(data.sizes.get(label, 0) + 1e-9) for label in range(data.class_count)
    ]
    return Linear([[0.0] * data.width] * data.class_count, log_counts)
