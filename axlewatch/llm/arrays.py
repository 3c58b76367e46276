"""Task-local ragged array utilities: flat values plus offsets, where row ``i`` is ``bounds[i]:bounds[i + 1]``."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _FIRST_MULTIPLIER, _SECOND_MULTIPLIER = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Return the SplitMix64 hash of each integer, deterministic across machines."""
    hashes = values.astype(np.uint64, copy=False) + GOLDEN
    hashes ^= hashes >> 30
    hashes *= _FIRST_MULTIPLIER
    hashes ^= hashes >> 27
    hashes *= _SECOND_MULTIPLIER
    hashes ^= hashes >> 31
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(bounds) - 1, np.result_type(values, np.int64))
    nonempty = bounds[:-1] < bounds[1:]
    sums[nonempty] = np.add.reduceat(values, bounds[:-1][nonempty], dtype=sums.dtype)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def tally(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and their counts."""
    keys = np.sort(keys)
    run_starts = np.flatnonzero(run_start_mask(keys))
    return keys[run_starts], np.diff(run_starts, append=len(keys))


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and their summed counts. Fastest when keys come in sorted runs."""
    order = np.argsort(keys, kind="stable")
    keys = keys.take(order)
    run_starts = np.flatnonzero(run_start_mask(keys))
    prefix_sums = lengths_to_offsets(counts.take(order))
    return keys.take(run_starts), np.diff(
        prefix_sums.take(run_starts), append=prefix_sums[-1]
    )


def find_sorted(
    sorted_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search the ascending ``sorted_keys``. Return the indices of matches in ``keys`` and in ``sorted_keys``."""
    positions = np.searchsorted(sorted_keys, keys)
    found = np.flatnonzero(positions < len(sorted_keys))
    found = found[sorted_keys[positions[found]] == keys[found]]
    return found, positions[found]


class KeyIndex:
    """Hash index that looks up the positions of distinct 64-bit ``keys`` without sorting the query keys.

    On a collision, the earliest key keeps the bucket and the others go to a second hash table. Keys that overflow
    both tables fall back to binary search, so every lookup is exact.
    """

    def __init__(self, keys: np.ndarray, max_bits: int):
        self.keys = keys
        self._max_bits = max_bits
        self._tables = []
        overflow = np.arange(len(keys), dtype=np.int32)
        for multiplier in (_FIRST_MULTIPLIER, _SECOND_MULTIPLIER):
            bits = min(len(overflow).bit_length() + 2, max_bits)
            buckets = (keys.take(overflow) * multiplier >> (64 - bits)).view(np.int64)
            slots = np.full(2**bits, -1, np.int32)
            slots[buckets[::-1]] = overflow[::-1]
            overflow = overflow.compress(slots.take(buckets) != overflow)
            self._tables.append((multiplier, bits, slots))
        self._lost = overflow.take(keys.take(overflow).argsort())
        self._lost_keys = keys.take(self._lost)

    def __len__(self) -> int:
        return len(self.keys)

    def __reduce__(self) -> tuple:
        """Pickle the keys without the hash tables, which are larger and cheap to rebuild."""
        return KeyIndex, (self.keys, self._max_bits)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the position of each key, or -1 if it is missing."""
        return self.find_in_parts([keys], len(keys))[0]

    def find_in_parts(
        self, chunks: Iterable[np.ndarray], size: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Like ``find``, for ``size`` keys in one or more chunks. Also return the missing keys' indices and values."""
        if not len(self):
            return (
                np.full(size, -1, np.int32),
                np.arange(size),
                np.concatenate(list(chunks)),
            )
        positions = np.empty(size, np.int32)
        retry_idx = []
        retry_keys = []
        offset = 0
        for keys in chunks:
            positions[offset : offset + len(keys)], misses = self._probe(0, keys)
            retry_idx.append(misses + offset)
            retry_keys.append(keys.take(misses))
            offset += len(keys)
        retry_idx = np.concatenate(retry_idx)
        retry_keys = np.concatenate(retry_keys)
        retry_positions, misses = self._probe(1, retry_keys)
        collisions = misses.compress(retry_positions.take(misses) >= 0)
        found, overflow_idx = find_sorted(self._lost_keys, retry_keys.take(collisions))
        retry_positions[misses] = -1
        retry_positions[collisions[found]] = self._lost[overflow_idx]
        positions[retry_idx] = retry_positions
        misses = np.flatnonzero(retry_positions < 0)
        return positions, retry_idx.take(misses), retry_keys.take(misses)

    def _probe(
        self, table_index: int, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the position stored in each key's bucket, and the indices of the keys that do not match."""
        multiplier, bits, slots = self._tables[table_index]
        buckets = keys * multiplier
        buckets >>= 64 - bits
        slots = slots.take(buckets.view(np.int64), mode="clip")
        return slots, np.flatnonzero(self.keys.take(slots, mode="clip") != keys)


def string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' bytes, and their offsets. The array must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.frombuffer(
        b"".join(map(xxhash.xxh3_64_digest, encoded.tolist())), ">u8"
    ).astype(np.uint64)


def as_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return as_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
