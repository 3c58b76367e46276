"""Kernel approximation with explicit feature maps (the Nystroem method; Williams and Seeger, 2001).

An exact kernel solver needs all pairs of rows. This module compares each row with a few fixed landmark rows
instead, so a linear model on the result approximates the kernel model at a cost linear in the row count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, explode, lit, var_pop, xxhash64

from axlewatch.profiles import SEED

LANDMARKS = 128
# Components whose eigenvalue is below this fraction of the largest are dropped as numerical noise.
_EPSILON = 1e-8


@dataclass(frozen=True)
class KernelMap:
    """Kernel feature map. ``rbf`` is exp(-gamma * squared distance) and ``poly`` is (gamma * dot product) ** degree."""

    kernel: str
    gamma: float
    degree: int | None
    landmarks: Sequence[Sequence[float]]
    projection: Sequence[Sequence[float]] = ()

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        kernel: str,
        gamma_rule: str,
        degree: int | None,
        landmark_count: int = LANDMARKS,
    ) -> KernelMap:
        """Fit the map on ``landmark_count`` rows sampled from ``df``, which needs ``id`` and ``features`` columns.
        The ``auto`` rule sets gamma to 1 / feature count; ``scale`` also divides by the variance of all values.
        """
        sampled_rows = (
            df.orderBy(xxhash64(lit(SEED), "id")).limit(landmark_count).collect()
        )
        landmarks = [row.features for row in sampled_rows]
        gamma = 1 / len(landmarks[0])
        if gamma_rule == "scale":
            gamma /= (
                df.select(explode("features")).agg(var_pop("col")).first()[0] or 1.0
            )

        unprojected = cls(kernel, gamma, degree, landmarks)
        eigenvalues, eigenvectors = np.linalg.eigh(
            unprojected.similarity()(np.array(landmarks))
        )
        mask = eigenvalues > max(eigenvalues[-1] * _EPSILON, np.finfo(float).tiny)
        return replace(
            unprojected,
            projection=(eigenvectors[:, mask] / np.sqrt(eigenvalues[mask])).tolist(),
        )

    @property
    def width(self) -> int:
        return len(self.projection[0])

    def similarity(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that computes the kernel matrix between a block of rows and the landmarks."""
        landmarks = np.array(self.landmarks)
        gamma = self.gamma
        degree = self.degree
        # Appending each row's squared norm and a 1 lets a single matrix product compute the whole RBF exponent.
        rbf_weights = -gamma * np.vstack(
            [-2 * landmarks.T, np.ones(len(landmarks)), (landmarks**2).sum(axis=1)]
        )

        def polynomial_kernel(block: np.ndarray) -> np.ndarray:
            return reduce(np.multiply, [gamma * block @ landmarks.T] * degree, 1.0)

        def rbf_kernel(block: np.ndarray) -> np.ndarray:
            values = (
                np.column_stack([block, (block**2).sum(axis=1), np.ones(len(block))])
                @ rbf_weights
            )
            return np.exp(np.minimum(values, 0, out=values), out=values)

        return polynomial_kernel if self.kernel == "poly" else rbf_kernel

    def followed_by(self, weights: Sequence[Sequence[float]]) -> KernelMap:
        """Return a map that directly outputs the dot product of the mapped features with each row of ``weights``."""
        return replace(
            self, projection=(np.array(self.projection) @ np.array(weights).T).tolist()
        )

    def apply(self, features: Column) -> Column:
        similarity = self.similarity()
        projection = np.array(self.projection)
        feature_count = len(self.landmarks[0])

        def transform_batch(batch: pa.Array) -> pa.Array:
            block = (
                similarity(
                    batch.flatten().to_numpy().reshape(len(batch), feature_count)
                )
                @ projection
            )
            return pa.ListArray.from_arrays(
                np.arange(len(block) + 1, dtype=np.int32) * block.shape[1],
                block.ravel(),
            )

        return arrow_udf(transform_batch, "array<double>")(features)
