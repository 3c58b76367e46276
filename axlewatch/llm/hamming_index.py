"""Multi-index hashing for 64-bit fingerprints (Norouzi, Punjani and Fleet, 2012)."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from axlewatch.llm.arrays import lengths_to_offsets, concat_ranges, tally

_BLOCK_EDGES = (0, 11, 22, 33, 44, 54, 64)
_BLOCK_VALUES = 2**11


class HammingIndex:
    """Index for finding all fingerprints within Hamming distance ``radius`` of a query.

    Fingerprints are split into six blocks. Two that differ in at most ``radius`` bits differ in at most
    ``radius // 6`` bits of some block, so each is indexed under all block values within that distance of its own.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        neighbor_keys = []
        for keys, (low, high) in zip(
            _block_keys(fingerprints).T, pairwise(_BLOCK_EDGES)
        ):
            masks = np.flatnonzero(
                np.bitwise_count(np.arange(1 << high - low))
                <= radius // (len(_BLOCK_EDGES) - 1)
            )
            neighbor_keys.append(keys[:, None] ^ masks.astype(np.uint16))
        index_keys = np.concatenate(neighbor_keys, axis=1)
        self._entries = (
            np.argsort(index_keys, axis=None, kind="stable") // index_keys.shape[1]
        ).astype(np.int32)
        self._bounds = lengths_to_offsets(
            np.bincount(
                index_keys.ravel(), minlength=len(neighbor_keys) * _BLOCK_VALUES
            )
        ).astype(np.int32)

    def search(
        self, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query position, index position and Hamming distance of each distinct pair within the radius."""
        keys = _block_keys(fingerprints)
        starts = self._bounds[keys]
        bucket_sizes = self._bounds[keys + 1] - self._bounds[keys]
        query_idx = np.repeat(np.arange(len(keys)), bucket_sizes.sum(axis=1))
        entry_idx = self._entries[concat_ranges(starts.ravel(), bucket_sizes.ravel())]
        within_radius = (
            np.bitwise_count(fingerprints[query_idx] ^ self._fingerprints[entry_idx])
            <= self._radius
        )
        pairs, _ = tally(query_idx[within_radius] << 32 | entry_idx[within_radius])
        query_idx = pairs >> 32
        entry_idx = pairs & 0xFFFFFFFF
        return (
            query_idx,
            entry_idx,
            np.bitwise_count(fingerprints[query_idx] ^ self._fingerprints[entry_idx]),
        )


def _block_keys(fingerprints: np.ndarray) -> np.ndarray:
    """Return ``keys[fingerprint, block]``, offset so that the blocks have disjoint key ranges."""
    values = [
        fingerprints >> low & (1 << high - low) - 1
        for low, high in pairwise(_BLOCK_EDGES)
    ]
    return np.stack(
        [value + block * _BLOCK_VALUES for block, value in enumerate(values)], axis=1
    ).astype(np.uint16)
