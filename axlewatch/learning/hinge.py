"""Train support vector machines in a few passes over the data using Newton's method (Chapelle, 2007).

Spark ML's solver takes many passes over the wide kernel-mapped rows, with a copy for each class. This solver caches
the narrow input rows, then reapplies the map on each pass and sums a gradient and a Hessian for every class. A map with
a small output, such as a polynomial of few features, is applied only once.

A row's *slack* is 1 minus its label-signed margin, and can be negative. The hinge loss is smoothed where the slack lies
within a *band* around zero, and the band narrows until the smoothing error is below the tolerance.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame

from axlewatch.learning.kernels import KernelMap

# Starting a task costs as much as a pass over tens of thousands of rows.
_MIN_TASK_ROWS = 75_000
# Single-task datasets with at most this many values stay in that task's memory for all passes.
_MAX_IN_MEMORY_VALUES = 2**23
# Up to this width, reading a cached kernel-mapped row is cheaper than recomputing it.
_NARROW_WIDTH = 24
# Number of kernel or slack values that fit in the CPU cache.
_VALUES_PER_CHUNK = 2**17
# Limits on classes per pass (each needs its own Hessian) and on task results reduced directly on the driver.
_CLASSES_AT_ONCE, _MAX_DIRECT_SUMS = 16, 32
# Reaching a narrow band from zero weights takes many passes, so large tables warm-start on about this many rows.
# The sample's optimum differs from the full table's, so a loose tolerance is enough.
_OPENING_ROWS = 50_000
_OPENING_PASSES = 12
_OPENING_TOLERANCE = 1e-2
_FIRST_BAND, _NARROWING = 1.5, 1 / 3
# Fractions of a step at which the line search evaluates the loss.
_STEP_FRACTIONS = np.array([0, 1 / 256, 1 / 64, 1 / 16, 1 / 4, 1 / 2, 1])
# Keeps the Hessian nonsingular when the intercept is unregularized and no row lies in the band.
_MIN_CURVATURE = 1e-3
# A band is dense if it holds more than this fraction of the rows that lie in any band.
_DENSE_BAND_FRACTION = 0.8

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class _SvmObjective:
    """Half the sum of squared weights, each scaled by its ``penalty``, plus ``c`` times the summed hinge loss. Rows are
    mapped to ``similarity(row) @ projection`` if ``similarity`` is set, and a 1 is appended for the intercept.
    """

    similarity: Callable[[np.ndarray], np.ndarray] | None
    projection: np.ndarray
    penalty: np.ndarray
    c: float
    tolerance: float


@dataclass(frozen=True)
class _BinarySvm:
    """Solver state of a one-vs-rest SVM. The next pass evaluates ``weights + step``."""

    label: int
    weights: np.ndarray
    step: np.ndarray
    band: float = _FIRST_BAND
    converged: bool = False


_Block = tuple[np.ndarray, np.ndarray]
_Blocks = Iterable[_Block]
# Runs one pass: applies a function to the blocks of each partition and sums the results.
_PassRunner = Callable[
    [Callable[[_Blocks], Iterator[list[np.ndarray]]]], list[np.ndarray]
]


def tasks_per_pass(size: int) -> int:
    """Return the maximum number of tasks worth launching for a pass over ``size`` rows."""
    return max(size // _MIN_TASK_ROWS, 1)


def fit_one_vs_rest_svms(
    rows: DataFrame,
    shape: tuple[int, int],
    labels: Sequence[int],
    kernel: KernelMap | None,
    c: float,
    free_intercept: bool,
    max_passes: int,
    tolerance: float,
) -> tuple[np.ndarray, bool]:
    """Fit a one-vs-rest SVM per label. Return their weights (intercept last) and whether all converged.

    ``rows`` must have ``label`` and ``features`` columns, and ``shape`` is (row count, feature count). An SVM has
    converged when its objective on all rows is estimated to be within a relative ``tolerance`` of the minimum.
    """
    row_count, width = shape
    input_df = rows.select("label", "features").coalesce(tasks_per_pass(row_count))
    blocks = input_df.mapInArrow(
        _pack_batches, "labels binary, features binary"
    ).rdd.map(_unpack_block)
    max_in_memory_width = (
        _MAX_IN_MEMORY_VALUES // row_count if tasks_per_pass(row_count) == 1 else 0
    )
    feature_map = (
        (kernel.similarity(), np.array(kernel.projection))
        if kernel
        else (None, np.eye(width))
    )
    if kernel and kernel.width <= max(max_in_memory_width, _NARROW_WIDTH):
        blocks, width = (
            blocks.map(partial(_apply_kernel_map, *feature_map)),
            kernel.width,
        )
        feature_map = None, np.eye(width)
    penalty = np.append(
        np.ones(feature_map[1].shape[1]), 0.0 if free_intercept else 1.0
    )
    solve = partial(
        _solve,
        _SvmObjective(*feature_map, penalty, c, tolerance),
        labels,
        round(row_count / _OPENING_ROWS),
        max_passes,
    )

    def solve_in_memory(partition: _Blocks) -> Iterator[tuple[np.ndarray, bool]]:
        local_blocks = list(partition)
        yield solve(lambda compute_sums: next(compute_sums(local_blocks)))

    if width <= max_in_memory_width:
        return blocks.mapPartitions(solve_in_memory).collect()[0]
    depth = 1 if blocks.getNumPartitions() <= _MAX_DIRECT_SUMS else 2
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return solve(
            lambda compute_sums: blocks.mapPartitions(compute_sums).treeReduce(
                _add_partial_sums, depth
            )
        )
    finally:
        blocks.unpersist()


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        labels = batch["label"].to_numpy().astype(np.int32)
        features = batch["features"].flatten().to_numpy()
        yield pa.record_batch(
            {"labels": [labels.tobytes()], "features": [features.tobytes()]}
        )


def _unpack_block(packed: tuple[bytes, bytes]) -> _Block:
    labels = np.frombuffer(packed[0], np.int32)
    return labels, np.frombuffer(packed[1]).reshape(len(labels), -1)


def _apply_kernel_map(
    similarity: Callable[[np.ndarray], np.ndarray],
    projection: np.ndarray,
    block: _Block,
) -> _Block:
    labels, features = block
    return labels, similarity(features) @ projection


def _solve(
    problem: _SvmObjective,
    labels: Sequence[int],
    stride: int,
    passes: int,
    run: _PassRunner,
) -> tuple[np.ndarray, bool]:
    """Warm-start on every ``stride``-th row, then optimize on all rows."""
    machines = [
        _BinarySvm(
            label, np.zeros_like(problem.penalty), np.zeros_like(problem.penalty)
        )
        for label in labels
    ]
    if stride > 1:
        sample_problem = replace(
            problem,
            c=problem.c * stride,
            tolerance=max(problem.tolerance, _OPENING_TOLERANCE),
        )
        warm_started = _run_descent(
            run, stride, sample_problem, machines, min(passes, _OPENING_PASSES)
        )
        machines = [replace(svm, converged=False) for svm in warm_started]
    machines = _run_descent(run, 1, problem, machines, passes)
    return np.array([svm.weights for svm in machines]), all(
        svm.converged for svm in machines
    )


def _run_descent(
    run: _PassRunner,
    stride: int,
    problem: _SvmObjective,
    machines: list[_BinarySvm],
    passes: int,
) -> list[_BinarySvm]:
    """Optimize the SVMs on every ``stride``-th row until they converge, for at most ``passes`` iterations."""
    svms_by_label = {svm.label: svm for svm in machines}
    for _ in range(passes):
        unconverged = [svm for svm in svms_by_label.values() if not svm.converged]
        for start in range(0, len(unconverged), _CLASSES_AT_ONCE):
            group = unconverged[start : start + _CLASSES_AT_ONCE]
            sums = run(partial(_compute_partial_sums, problem, group, stride))
            svms_by_label |= {
                svm.label: _update_svm(problem, svm, *svm_sums)
                for svm, *svm_sums in zip(group, *sums)
            }
    return list(svms_by_label.values())


def _add_partial_sums(
    first: list[np.ndarray], second: list[np.ndarray]
) -> list[np.ndarray]:
    return list(map(np.add, first, second))


def _iter_strided_chunks(blocks: _Blocks, stride: int, rows: int) -> Iterator[_Block]:
    for labels, features in blocks:
        for start in range(0, len(labels), rows * stride):
            chunk = slice(start, start + rows * stride, stride)
            yield labels[chunk], features[chunk]


def _compute_partial_sums(
    problem: _SvmObjective, machines: Sequence[_BinarySvm], stride: int, blocks: _Blocks
) -> Iterator[list[np.ndarray]]:
    """Yield one partition's sums for each SVM: the smoothed loss at all ``_STEP_FRACTIONS`` and, at the full step, the
    smoothing gap, the negative loss gradient, the in-band rows weighted by signed slack, and their Gram matrix.
    """
    count, dim = len(machines), len(problem.penalty)
    vectors = np.array(
        [svm.weights for svm in machines] + [svm.step for svm in machines]
    )
    coefficients = vectors[:, :-1] @ problem.projection.T
    intercepts = vectors[:, -1:]
    classes, bands = np.array([[[svm.label], [svm.band]] for svm in machines]).swapaxes(
        0, 1
    )
    losses = np.zeros((count, len(_STEP_FRACTIONS)))
    gaps = np.zeros(count)
    neg_loss_grads = np.zeros((count, dim))
    slack_sums = np.zeros((count, dim))
    grams = np.zeros((count, dim, dim))
    rows_per_chunk = max(
        _VALUES_PER_CHUNK // max(len(problem.projection), losses.size), 1
    )
    for labels, features in _iter_strided_chunks(blocks, stride, rows_per_chunk):
        inputs = problem.similarity(features) if problem.similarity else features
        signs = np.where(labels == classes, 1.0, -1.0)
        margins, margin_deltas = (coefficients @ inputs.T + intercepts).reshape(
            2, count, -1
        ) * signs
        losses += _line_search_losses(1 - margins, margin_deltas, bands)
        slack = 1 - margins - margin_deltas
        loss_slopes = (slack / (2 * bands) + 0.5).clip(0, 1)
        gaps += (np.maximum(slack, 0) - loss_slopes * slack).sum(axis=1)
        neg_loss_grads[:, :-1] += (loss_slopes * signs) @ inputs @ problem.projection
        neg_loss_grads[:, -1] += (loss_slopes * signs).sum(axis=1)

        in_band = np.abs(slack) < bands
        in_band_indices = np.flatnonzero(in_band.any(axis=0))
        mapped = (
            inputs[in_band_indices] @ problem.projection
            if problem.similarity
            else inputs[in_band_indices]
        )
        mapped = np.column_stack([mapped, np.ones(len(in_band_indices))])
        slack_sums += (in_band * slack * signs)[:, in_band_indices] @ mapped
        _accumulate_gram_matrices(grams, mapped, in_band[:, in_band_indices])
    yield [losses, gaps, neg_loss_grads, slack_sums, grams]


def _line_search_losses(
    slack: np.ndarray, margin_deltas: np.ndarray, bands: np.ndarray
) -> np.ndarray:
    """Return each SVM's smoothed loss at all ``_STEP_FRACTIONS``. Rows whose slack stays below the band have zero loss
    and are skipped; for a rare class, this soon covers nearly all rows."""
    active = np.flatnonzero(slack - np.minimum(margin_deltas, 0) > -bands)
    svm_indices = active // slack.shape[1]
    band = bands.take(svm_indices)
    slacks = slack.take(active) - _STEP_FRACTIONS[:, None] * margin_deltas.take(active)
    slopes = (slacks / (2 * band) + 0.5).clip(0, 1)
    return (svm_indices == np.arange(len(bands))[:, None]).astype(float) @ (
        slopes * (slacks + band * (1 - slopes))
    ).T


def _accumulate_gram_matrices(
    grams: np.ndarray, rows: np.ndarray, in_band: np.ndarray
) -> None:
    """Add each SVM's Gram matrix of the ``rows`` selected by ``in_band[svm, row]`` to ``grams``. A rare class has a
    nearly constant margin, so most rows lie in its band; rows common to all such SVMs are multiplied only once.
    """
    dense_indices = np.flatnonzero(
        in_band.sum(axis=1) > _DENSE_BAND_FRACTION * len(rows)
    )
    if len(dense_indices) > 1:
        shared_mask = in_band[dense_indices].all(axis=0)
        in_band = in_band.copy()
        in_band[dense_indices] &= ~shared_mask
        shared_gram = _gram(rows.compress(shared_mask, axis=0))
        for svm_index in dense_indices:
            grams[svm_index] += shared_gram
    for gram, row_mask in zip(grams, in_band):
        if row_mask.any():
            gram += _gram(rows.compress(row_mask, axis=0))


def _gram(rows: np.ndarray) -> np.ndarray:
    return rows.T @ rows


def _update_svm(
    problem: _SvmObjective, svm: _BinarySvm, *sums: np.ndarray
) -> _BinarySvm:
    """Backtrack if the step overshot; otherwise accept it and compute the next Newton step."""
    losses, gap, neg_loss_grad, slack_sum, gram = (problem.c * total for total in sums)
    candidate_weights = svm.weights + _STEP_FRACTIONS[:, None] * svm.step
    objectives = candidate_weights**2 @ problem.penalty / 2 + losses
    if svm.step.any() and objectives[-1] > (objectives[0] + objectives.min()) / 2:
        return replace(
            svm, step=svm.step * _STEP_FRACTIONS[max(objectives.argmin(), 1)]
        )

    weights, band = candidate_weights[-1], svm.band
    hessian = np.diag(np.maximum(problem.penalty, _MIN_CURVATURE)) + gram / (2 * band)
    neg_grad = neg_loss_grad - problem.penalty * weights
    # Polynomial features differ by many orders of magnitude, so scale the system to a unit diagonal before solving.
    scale = hessian.diagonal()[:, None] ** -0.5
    rhs = scale * np.column_stack([neg_grad, slack_sum / (2 * band)])
    step, shift = (scale * np.linalg.lstsq(scale * hessian * scale.T, rhs)[0]).T
    predicted_decrease = step @ neg_grad
    abs_tolerance = problem.tolerance * objectives[-1]
    if gap + predicted_decrease <= abs_tolerance:
        return _BinarySvm(svm.label, weights, np.zeros_like(step), band, converged=True)
    # Keep the band while the predicted decrease far exceeds the smoothing gap, or once the gap is small enough.
    if predicted_decrease > 4 * gap or gap <= 0.8 * abs_tolerance:
        return _BinarySvm(svm.label, weights, step, band)
    # Narrowing the band moves the optimum; ``shift`` estimates the total move if the band shrank to zero.
    return _BinarySvm(
        svm.label, weights, step + (1 - _NARROWING) * shift, band * _NARROWING
    )
