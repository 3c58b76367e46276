"""Vectorized kernels of the context-mixing language model (Mahoney, 2005), for one batch of texts.

A text is a stream of bytes, and a byte is two nibbles of four binary decisions each. For each context, a nibble
hashes to a *slot* of 16 *cells*, one counter per nibble value. Sums of cell counts give the odds of each of its
four bits. All log-odds here are those of the observed bit against its complement.

A cell key packs a 55-bit context hash, a 5-bit slot and the 4-bit nibble, so every context has its own counts.
A *case* is a (context, byte) pair. Its key is that of its low-nibble cell, which determines the high-nibble cell.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from axlewatch.llm.arrays import (
    GOLDEN,
    KeyIndex,
    lengths_to_offsets,
    run_start_mask,
    string_bytes,
    sum_by_key,
)

# Maps stream positions to ``odds[predictor, byte]``: quantized log-odds, one int8 for each of the eight bits.
OddsLookup = Callable[[np.ndarray], np.ndarray]

# Context length in bytes of each fixed-order predictor. An additional predictor uses the current word prefix.
_CONTEXT_ORDERS = (1, 3, 5)
_LONGEST = len(_CONTEXT_ORDERS) - 1
_WORD = len(_CONTEXT_ORDERS)
_PREDICTORS = len(_CONTEXT_ORDERS) + 1
# Only these predictors are looked up per byte. Lower-order cases are derived from the highest-order case.
LEADING_PREDICTORS = (_LONGEST, _WORD)
# A weight set is selected by the byte's position in its word and the bit's position in its byte.
_GATES = 8
EQUAL_WEIGHTS = np.full((_PREDICTORS, _GATES, 8), 1 / _PREDICTORS, np.float32)
# Bytes of a text between updates of the mixer and the adaptive probability map.
STEP_BYTES = 256

_SPACE, _END = ord(" "), ord("\n")
_LOCKSTEP_TEXTS = 24
_BYTES_PER_CHUNK = 2**14
_BUCKET_BITS = 21
# Minimum segment length when splitting a stream for training, so that each mixer has time to converge.
_WARMUP_BYTES = 2**17
_PSEUDO_COUNT = 0.1
_ODDS_UNIT = 1 / 8
_MAX_LOG_ODDS = 20
_LEARNING_RATE, _INERTIA = 0.15, 2_000.0
_MAP_LIMIT, _MAP_PRIOR = 8, 100.0
# Below the context hash, a case key holds a marker bit and the byte. Fixed-order context hashes are invertible.
_TAIL_BITS, _TAIL = 9, np.uint64(2**9 - 1)
_HASH = GOLDEN << np.uint64(_TAIL_BITS)
_UNHASH = np.uint64(pow(int(GOLDEN), -1, 2**64))


class ByteStream(NamedTuple):
    """Normalized model input: ASCII lowercased, a space after each word, and a line feed terminating each text.
    For each byte, ``history`` packs the previous eight bytes of its text, and ``depth`` is its offset in its word.
    """

    data: np.ndarray
    history: np.ndarray
    depth: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> ByteStream:
        data, bounds = string_bytes(
            pc.binary_join_element_wise(
                pc.ascii_lower(texts.cast(pa.string())), " ", " "
            )
        )
        is_whitespace = (data == _SPACE) | (data - 0x09 <= 0x0D - 0x09)
        data = np.maximum(data, is_whitespace * np.uint8(_SPACE))
        keep_mask = ~(is_whitespace & np.roll(is_whitespace, 1))
        data[bounds[1:] - 1], keep_mask[bounds[1:] - 1] = _END, True
        data = data[keep_mask]
        bounds = np.insert(np.flatnonzero(data == _END) + 1, 0, 0)

        history = np.ndarray(
            len(data), "<u8", np.pad(data, (8, 0)), strides=(1,)
        ).copy()
        for offset in range(8):
            history[(bounds[:-1] + offset)[np.diff(bounds) > offset]] &= np.uint64(
                2**64 - 2 ** (64 - 8 * offset)
            )
        depth = np.roll((data != _SPACE) & (data != _END), 1).view(np.uint8)
        for stride in (1, 2, 4, 8, 16):
            depth[stride:] += (depth[stride:] == stride) * depth[:-stride]
        depth -= depth > 31
        return cls(data, history, depth, bounds)

    def cells(self, predictor: int, positions: np.ndarray | slice) -> np.ndarray:
        """Return a predictor's ``cells[byte, nibble]`` for the bytes at ``positions``."""
        return cases_to_cells(self.cases(predictor, positions))

    def cases(self, predictor: int, positions: np.ndarray | slice) -> np.ndarray:
        if predictor == _WORD:
            depth = self.depth[positions]
            cases = self.history[positions] >> ((64 - 8 * depth) * (depth < 8))
            cases *= GOLDEN
            cases += depth
            cases *= GOLDEN
            cases &= ~_TAIL
        else:
            cases = _hash_context(self.history[positions], _CONTEXT_ORDERS[predictor])
        cases |= self.data[positions] | np.uint16(256)
        return cases

    def cases_in_parts(self, predictor: int) -> Iterator[np.ndarray]:
        return (
            self.cases(predictor, chunk)
            for chunk in _cache_sized_slices(len(self.data))
        )


def _hash_context(history: np.ndarray, order: int) -> np.ndarray:
    """Hash the last ``order`` bytes. A sentinel bit above them distinguishes the orders."""
    context = history >> (64 - 8 * order)
    context |= 1 << 8 * order
    context *= _HASH
    return context


def _unhash_context(cases: np.ndarray) -> np.ndarray:
    return (cases & ~_TAIL) * _UNHASH >> _TAIL_BITS


def _derive_implied_cases(predictor: int, cases: np.ndarray) -> list[np.ndarray]:
    """Return the cases of each predictor derived from the leading ``predictor``, followed by ``cases`` itself."""
    if predictor == _WORD:
        return [cases]
    history = _unhash_context(cases) << (64 - 8 * _CONTEXT_ORDERS[_LONGEST])
    return [
        *(
            _hash_context(history, order) | cases & _TAIL
            for order in _CONTEXT_ORDERS[:_LONGEST]
        ),
        cases,
    ]


def _high_nibble_cells(cases: np.ndarray) -> np.ndarray:
    return cases & ~_TAIL | cases >> 4 & 15


def cases_to_cells(cases: np.ndarray) -> np.ndarray:
    """Expand each case into its two cell keys, as ``cells[case, nibble]``."""
    return np.stack([_high_nibble_cells(cases), cases], axis=1)


def is_case_cell(cells: np.ndarray) -> np.ndarray:
    return cells & 256 > 0


def build_case_index(cases: np.ndarray | tuple = ()) -> KeyIndex:
    """Build an index of distinct ``cases``, ideally passed in descending order of frequency."""
    return KeyIndex(np.asarray(cases, np.uint64), _BUCKET_BITS)


def cell_counts(
    predictor: int, cases: np.ndarray, case_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate a leading predictor's ``cases`` and ``case_counts`` into sorted cells and their counts."""
    cells, counts = [], []
    for implied in _derive_implied_cases(predictor, cases):
        distinct, inverse = _unique_with_inverse(implied)
        sums = np.zeros(len(distinct), np.int64)
        np.add.at(sums, inverse, case_counts)
        cells += [_high_nibble_cells(distinct), distinct]
        counts += [sums, sums]
    return sum_by_key(np.concatenate(cells), np.concatenate(counts))


def index_known_cases(cases: np.ndarray) -> tuple[list[KeyIndex], list[np.ndarray]]:
    """For each leading predictor, index its ``cases`` whose implied cases are all present too.
    Return the indexes and their ``positions[case, predictor]`` in ``cases``."""
    contexts = _unhash_context(cases)
    order_masks = [contexts >> 8 * order == 1 for order in _CONTEXT_ORDERS]
    word_idx = np.flatnonzero(~np.any(order_masks, axis=0))
    longest_idx = np.flatnonzero(order_masks[_LONGEST])
    shorter_idx = np.flatnonzero(np.any(order_masks[:_LONGEST], axis=0))
    index = build_case_index(cases[shorter_idx])
    matches = np.stack(
        [
            index.find(implied)
            for implied in _derive_implied_cases(_LONGEST, cases[longest_idx])[:-1]
        ],
        axis=1,
    )
    is_complete = (matches >= 0).all(axis=1)
    positions = [
        np.column_stack([shorter_idx[matches[is_complete]], longest_idx[is_complete]]),
        word_idx[:, None],
    ]
    return [build_case_index(cases[idx[:, -1]]) for idx in positions], positions


class Contexts(NamedTuple):
    """A stream's dictionary-encoded cases, and the sorted distinct ``cells`` of those not already known.

    For each leading predictor, ``cases`` holds the case id of every byte: a position in the known cases
    followed by the ``new`` ones.
    """

    cells: np.ndarray
    cases: list[np.ndarray]
    new: list[np.ndarray]

    @classmethod
    def of(cls, stream: ByteStream, known_indexes: Sequence[KeyIndex] = ()) -> Contexts:
        cases, new_cases = [], []
        for predictor, index in zip(
            LEADING_PREDICTORS,
            known_indexes or [build_case_index()] * len(LEADING_PREDICTORS),
        ):
            case_ids, missing_positions, missing = index.find_in_parts(
                stream.cases_in_parts(predictor), len(stream.data)
            )
            distinct, inverse = _unique_with_inverse(missing)
            case_ids[missing_positions] = inverse + len(index)
            cases.append(case_ids)
            new_cases.append(distinct)
        return cls(_distinct_cells(new_cases), cases, new_cases)

    def counts(self) -> np.ndarray:
        """Count the occurrences of each cell among the new cases."""
        counts = np.zeros(len(self.cells), np.int64)
        for predictor, case_ids, new_cases in zip(
            LEADING_PREDICTORS, self.cases, self.new
        ):
            case_counts = np.bincount(case_ids)
            cells, partial_counts = cell_counts(
                predictor, new_cases, case_counts[len(case_counts) - len(new_cases) :]
            )
            counts[self.cells.searchsorted(cells)] += partial_counts
        return counts

    def with_odds(
        self, odds: np.ndarray, known_odds: Sequence[np.ndarray] = ()
    ) -> OddsLookup:
        """Build the stream's odds lookup from the ``cell_log_odds`` of its cells and, for each leading predictor,
        the ``known_odds[case, predictor]``."""
        tables = []
        for predictor, new_cases in zip(LEADING_PREDICTORS, self.new):
            columns = []
            for distinct, inverse in map(
                _unique_with_inverse, _derive_implied_cases(predictor, new_cases)
            ):
                nibble_odds = [
                    odds.take(self.cells.searchsorted(cells))
                    for cells in cases_to_cells(distinct).T
                ]
                columns.append(
                    np.stack(nibble_odds, axis=1).view(np.uint64).take(inverse)
                )
            tables.append(np.stack(columns, axis=1))
        tables = [np.concatenate(pair) for pair in zip(known_odds, tables)] or tables

        def lookup_odds(positions: np.ndarray) -> np.ndarray:
            predictor_odds = [
                table.take(cases.take(positions), axis=0).T
                for cases, table in zip(self.cases, tables)
            ]
            return np.concatenate(
                predictor_odds, out=np.empty((_PREDICTORS, len(positions)), np.uint64)
            )

        return lookup_odds


def distinct_cells(stream: ByteStream, known_indexes: Sequence[KeyIndex]) -> np.ndarray:
    """Compute only the ``cells`` field of the stream's ``Contexts``."""
    case_chunks = map(stream.cases_in_parts, LEADING_PREDICTORS)
    return _distinct_cells(
        [
            index.find_in_parts(chunks, len(stream.data))[2]
            for index, chunks in zip(known_indexes, case_chunks)
        ]
    )


def _distinct_cells(leading_cases: list[np.ndarray]) -> np.ndarray:
    cases = np.concatenate(
        [
            implied
            for predictor, keys in zip(LEADING_PREDICTORS, leading_cases)
            for implied in _derive_implied_cases(predictor, keys)
        ]
    )
    cases.sort()
    cases = cases.compress(run_start_mask(cases))
    cells = np.concatenate([_high_nibble_cells(cases), cases])
    cells.sort(kind="stable")
    return cells.compress(run_start_mask(cells))


def _cache_sized_slices(size: int) -> list[slice]:
    """Split ``size`` elements into chunks whose intermediate arrays fit in the CPU cache."""
    return [
        slice(start, start + _BYTES_PER_CHUNK)
        for start in range(0, max(size, 1), _BYTES_PER_CHUNK)
    ]


def _unique_with_inverse(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equivalent to ``np.unique`` with its inverse. Sorting values is much faster than argsort, so each cell's index
    is packed into its sort key in place of the low hash bits; a stable sort then fixes the few misordered cells.
    """
    if (cells[1:] > cells[:-1]).all():
        return cells, np.arange(len(cells), dtype=np.uint32)
    index_bits = len(cells).bit_length()
    order = np.arange(len(cells), dtype=np.uint64)
    for chunk in _cache_sized_slices(len(cells)):
        order[chunk] |= (
            cells[chunk] >> (index_bits + _TAIL_BITS) << _TAIL_BITS
            | cells[chunk] & _TAIL
        ) << index_bits
    order.sort()
    order &= 2**index_bits - 1
    order = order.view(np.int64)
    cells = cells.take(order)
    if (cells[1:] < cells[:-1]).any():
        permutation = cells.argsort(kind="stable")
        order = order.take(permutation)
        cells = cells.take(permutation)
    is_run_start = run_start_mask(cells)
    inverse = np.empty(len(cells), np.uint32)
    inverse[order] = is_run_start.cumsum(dtype=np.uint32) - 1
    return cells.compress(is_run_start), inverse


def cell_log_odds(
    cells: np.ndarray, counts: np.ndarray, query_cells: np.ndarray, leave_out: int = 0
) -> np.ndarray:
    """Compute the log-odds of the four bits of each query cell from the ``counts`` of the sorted ``cells``, packed
    as four int8 values in one uint32. An unseen slot has even odds.

    ``leave_out=1`` gives leave-one-out estimates, which exclude the queried nibble from the counts.
    """
    odds = np.zeros((len(query_cells), 4), np.int8)
    if not len(cells):
        return odds.view(np.uint32)[:, 0]
    prefix_sums = lengths_to_offsets(counts)
    slot_starts = np.flatnonzero(run_start_mask(cells >> 4))
    # Each slot has a bitmap of its occupied cells; a popcount then locates a cell without another search.
    slots = cells[slot_starts] >> 4
    bitmaps = np.add.reduceat(
        np.uint32(1) << (cells & 15).astype(np.uint32), slot_starts
    )
    for chunk in _cache_sized_slices(len(query_cells)):
        nibbles = query_cells[chunk] & 15
        query_slots = query_cells[chunk] >> 4
        slot_idx = np.minimum(slots.searchsorted(query_slots), len(slots) - 1)
        start = slot_starts.take(slot_idx)
        bitmap = bitmaps.take(slot_idx) * (slots.take(slot_idx) == query_slots)
        low = prefix_sums.take(start)
        high = prefix_sums.take(start + np.bitwise_count(bitmap))
        for bit, half in enumerate((8, 4, 2, 1)):
            below_middle_mask = (np.uint64(1) << (nibbles & (16 - half) | half)) - 1
            middle = prefix_sums.take(
                start + np.bitwise_count(bitmap & below_middle_mask)
            )
            total = high - low
            is_set = (nibbles & half) > 0
            low = np.where(is_set, middle, low)
            high = np.where(is_set, high, middle)
            observed = high - low
            log_odds = np.log(
                (np.maximum(observed - leave_out, 0) + _PSEUDO_COUNT)
                / (total - observed + _PSEUDO_COUNT)
            )
            odds[chunk, bit] = np.rint(log_odds / _ODDS_UNIT).clip(-127, 127)
    return odds.view(np.uint32)[:, 0]


def deduplicated_cell_log_odds(
    cells: np.ndarray, counts: np.ndarray, query_cells: np.ndarray, leave_out: int = 0
) -> np.ndarray:
    """Like ``cell_log_odds``, but compute each distinct query cell only once."""
    distinct, inverse = _unique_with_inverse(query_cells)
    return cell_log_odds(cells, counts, distinct, leave_out).take(inverse)


def code_lengths(
    stream: ByteStream, lookup_odds: OddsLookup, weights: np.ndarray
) -> np.ndarray:
    """Return each text's negative log-likelihood in nats. Each text's mixer is initialized with ``weights``."""
    starts = stream.bounds[:-1]
    lengths = np.diff(stream.bounds)
    longest_first = np.argsort(-lengths)
    nats = np.empty(len(lengths))
    for batch_start in range(0, len(lengths), _LOCKSTEP_TEXTS):
        batch = longest_first[batch_start : batch_start + _LOCKSTEP_TEXTS]
        nats[batch] = Mixers(weights, len(batch)).read(
            stream, lookup_odds, starts[batch], lengths[batch]
        )
    return nats


def fit_mixer_weights(stream: ByteStream, lookup_odds: OddsLookup) -> np.ndarray:
    """Train one mixer per segment of the stream and return the length-weighted mean of their weights."""
    size = len(stream.data)
    num_segments = min(max(size // _WARMUP_BYTES, 1), _LOCKSTEP_TEXTS)
    starts = np.arange(0, size, (size // (num_segments * STEP_BYTES) + 1) * STEP_BYTES)
    mixers = Mixers(EQUAL_WEIGHTS, len(starts))
    lengths = np.diff(starts, append=size)
    mixers.learn(stream, lookup_odds, starts, lengths)
    return np.average(mixers.weights, axis=1, weights=lengths)


class Mixers:
    """A gated logistic mixer and an adaptive probability map for each of several texts processed in lockstep.

    The mixer is a weighted sum of the predictors' log-odds, trained by gradient descent on the code length. The map
    counts outcomes per level of mixed log-odds and uses them to calibrate later predictions. Neither sees a bit
    before predicting it, so the probabilities of all possible texts sum to one.
    """

    def __init__(self, weights: np.ndarray, texts: int):
        self.weights = np.repeat(weights[:, None], texts, axis=1)
        self._squared_gradients = np.full(self.weights.shape, _INERTIA, np.float32)
        self._levels = np.arange(-_MAP_LIMIT, _MAP_LIMIT + 1, dtype=np.float32)
        self._came_true = np.tile(_MAP_PRIOR * np.exp(self._levels / 2), (texts, 1))

    def read(
        self,
        stream: ByteStream,
        lookup_odds: OddsLookup,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Score and train on segments of ``stream``, sorted longest first, and return their code lengths."""
        nats = np.zeros(len(starts))
        for inverse_probs, padding_mask in self._steps(
            stream, lookup_odds, starts, lengths
        ):
            losses = np.log(inverse_probs, out=inverse_probs)
            losses[padding_mask] = 0
            nats[: len(losses)] += losses.reshape(len(losses), -1).sum(
                axis=1, dtype=np.float64
            )
        return nats

    def learn(
        self,
        stream: ByteStream,
        lookup_odds: OddsLookup,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        """Train like ``read``, without computing the code lengths."""
        for _ in self._steps(stream, lookup_odds, starts, lengths):
            pass

    def _steps(
        self,
        stream: ByteStream,
        lookup_odds: OddsLookup,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the result of each ``_step`` with a mask of its padding bytes."""
        for step_start in range(0, lengths[0], STEP_BYTES):
            num_active = np.count_nonzero(lengths > step_start)
            offsets = np.arange(step_start, min(step_start + STEP_BYTES, lengths[0]))
            # Pad a text's last step by repeating its final byte. Padding is excluded from the code length.
            positions = starts[:num_active, None] + np.minimum(
                offsets, lengths[:num_active, None] - 1
            )
            odds = (
                lookup_odds(positions.ravel())
                .view(np.int8)
                .reshape(-1, *positions.shape, 8)
            )
            gates = np.minimum(stream.depth.take(positions), _GATES - 1)
            yield self._step(odds.astype(np.float32), gates), offsets >= lengths[
                :num_active, None
            ]

    def _step(self, odds: np.ndarray, gates: np.ndarray) -> np.ndarray:
        """Predict from ``odds[predictor, text, byte, bit]`` and ``gates[text, byte]``, update the model, and
        return each bit's inverse probability."""
        num_texts = len(gates)
        weights = self.weights[:, :num_texts]
        outcome_counts = self._came_true[:num_texts]
        weight_idx = gates + np.arange(num_texts)[:, None] * _GATES
        scaled_weights = (weights * np.float32(_ODDS_UNIT)).reshape(len(odds), -1, 8)
        logits = scaled_weights[0].take(weight_idx, axis=0) * odds[0]
        for predictor_weights, predictor_odds in zip(scaled_weights[1:], odds[1:]):
            logits += predictor_weights.take(weight_idx, axis=0) * predictor_odds

        level = np.rint(logits).clip(-_MAP_LIMIT, _MAP_LIMIT)
        level += np.arange(
            _MAP_LIMIT, outcome_counts.size, len(self._levels), dtype=np.float32
        )[:, None, None]
        level = level.astype(np.intp)
        log_counts = np.log(outcome_counts)
        logits += (log_counts - log_counts[:, ::-1] - self._levels).take(level)
        inverse_probs = 1 + np.exp(-logits.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))

        outcome_counts += np.bincount(
            level.ravel(), minlength=outcome_counts.size
        ).reshape(outcome_counts.shape)
        odds *= 1 - 1 / inverse_probs
        one_hot_gates = (
            gates[:, None, :] == np.arange(_GATES, dtype=np.uint8)[:, None]
        ).astype(np.float32)
        gradient = one_hot_gates @ odds * np.float32(_ODDS_UNIT)
        self._squared_gradients[:, :num_texts] += gradient**2
        weights += (
            _LEARNING_RATE * gradient / np.sqrt(self._squared_gradients[:, :num_texts])
        )
        return inverse_probs
