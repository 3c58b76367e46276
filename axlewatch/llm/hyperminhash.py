"""HyperMinHash sketches (Yu and Weber, 2017), vectorized over many sets.

The leading bits of a hash select a bucket, and each bucket stores its minimum hash in floating-point form:
a 16-bit register holding the number of leading zeros plus one, and the ten bits after the leading one.
An empty bucket has register 0.
"""

from __future__ import annotations

import numpy as np

from axlewatch.llm.arrays import offsets_to_row_indices, hash_integers, run_start_mask

_BUCKET_BITS = 7
MANTISSA_BITS = 10
_DOUBLE_BITS = 53
BUCKETS = 1 << _BUCKET_BITS
# Probability that a pair exactly at the threshold shares no LSH band. Its estimate is about as likely to fall
# below the cutoff.
MAX_FALSE_NEGATIVE_RATE = 1e-6
_MAX_STD_DEVIATIONS = 5.5

# Per-bucket probe order for finding a non-empty bucket to copy from during densification.
_DENSIFICATION_ORDER = np.argsort(
    hash_integers(np.arange(BUCKETS**2)).reshape(BUCKETS, BUCKETS), axis=0
)


def sketch(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return ``registers[set, bucket]`` for the hash sets delimited by ``offsets``. Each must be sorted ascending."""
    cell_idx = offsets_to_row_indices(offsets) << _BUCKET_BITS | (
        hashes >> 64 - _BUCKET_BITS
    ).view(np.int64)
    min_idx = np.flatnonzero(run_start_mask(cell_idx))
    fraction, exponent = np.frexp(
        (hashes[min_idx] << _BUCKET_BITS >> 64 - _DOUBLE_BITS | 1).astype(np.float64)
    )
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = np.zeros((len(offsets) - 1, BUCKETS), np.uint16)
    registers.put(
        cell_idx[min_idx],
        ((_DOUBLE_BITS - exponent + 1) << MANTISSA_BITS | mantissa).astype(np.uint16),
    )
    return registers


def registers_per_band(threshold: float) -> int:
    """Return the largest band width that stays within ``MAX_FALSE_NEGATIVE_RATE`` at similarity ``threshold``."""
    return max(
        (
            width
            for width in range(1, 17)
            if (1 - threshold**width) ** (BUCKETS // width) <= MAX_FALSE_NEGATIVE_RATE
        ),
        default=1,
    )


def band_keys(registers: np.ndarray, band_width: int) -> np.ndarray:
    """Return the LSH keys ``keys[set, band]``, each hashed from ``band_width`` registers.

    Small sets would all collide on their empty buckets. Densification fills each empty bucket from a non-empty one
    while keeping the collision probability equal to the Jaccard similarity (Shrivastava, 2017).
    """
    densified = registers.astype(np.int64)
    row, bucket = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for source_buckets in _DENSIFICATION_ORDER:
        densified[row, bucket] = fill_values = registers[row, source_buckets[bucket]]
        row = row[fill_values == 0]
        bucket = bucket[fill_values == 0]
    register_hashes = hash_integers(densified * BUCKETS + np.arange(BUCKETS))[
        :, : BUCKETS // band_width * band_width
    ]
    return (
        register_hashes.reshape(len(registers), -1, band_width)
        .sum(axis=2)
        .view(np.int64)
    )


def min_jaccard_estimate(threshold: float) -> float:
    """Return the lowest statistically plausible estimate for a pair whose true similarity is ``threshold``."""
    return (
        threshold
        - _MAX_STD_DEVIATIONS * (threshold * (1 - threshold) / BUCKETS) ** 0.5
        - 1 / BUCKETS
    )


def estimate_jaccard(
    left: np.ndarray, left_sizes: np.ndarray, right: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Return Jaccard ``estimates[left, right]``: (matching registers - expected collisions) / non-empty buckets."""
    matches = np.zeros((len(left), len(right)), np.uint8)
    step = max(1, 2**20 // matches.size)
    left_t = np.ascontiguousarray(left.T)[:, :, None]
    right_t = np.ascontiguousarray(right.T)[:, None, :]
    for start in range(0, BUCKETS, step):
        matches += (
            (left_t[start : start + step] == right_t[start : start + step])
            .view(np.uint8)
            .sum(axis=0, dtype=np.uint8)
        )
    both_empty = (left == 0).astype(np.float32) @ (right == 0).astype(np.float32).T
    return (
        matches - both_empty - expected_collisions(left_sizes[:, None], right_sizes)
    ) / (BUCKETS - both_empty)


def expected_collisions(left_size: np.ndarray, right_size: np.ndarray) -> np.ndarray:
    """Return the expected number of matching registers between two disjoint sets of the given sizes.

    A bucket's minimum is approximately exponential, with the set's elements per bucket as its rate. The probability
    that two minima round to the same register is the integral of the product of their densities times the rounding
    step.
    """
    left_rate = left_size / BUCKETS
    right_rate = right_size / BUCKETS
    total_rate = left_rate + right_rate
    return (
        BUCKETS
        * left_rate
        * right_rate
        / total_rate**2
        * np.interp(np.log2(total_rate), _LOG_RATES, _ROUNDING_STEPS)
    )


def _mean_rounding_steps(rates: np.ndarray) -> np.ndarray:
    """Return the expected rounding step at an exponentially distributed minimum, relative to that minimum's mean."""
    lower = np.outer(rates, 2.0 ** -np.arange(1, _DOUBLE_BITS + 1))
    return (lower * (np.exp(-lower) - np.exp(-2 * lower))).sum(
        axis=1
    ) / 2**MANTISSA_BITS


_LOG_RATES = np.linspace(-_BUCKET_BITS, 8, 61)
_ROUNDING_STEPS = _mean_rounding_steps(2**_LOG_RATES)
