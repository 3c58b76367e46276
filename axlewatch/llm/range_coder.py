"""An adaptive context-mixing range coder for one block of token ids.

The probability of the next id is a weighted sum of three predictions: the frequencies of all ids so far (order 0),
the likely successor of the previous id (order 1), and the likely successor of the previous two (order 2). The
weights depend on how accurate the order-1 and order-2 predictions have been in their contexts. The model is learned
online and reset for each block, so blocks can be decoded independently.

For vectorization, a block is split into lanes that advance in lockstep. Each lane has its own coder state, and
all lanes share one model. All arithmetic is exact.

Block layout (little-endian)::

    "AXRC", ids: u32, lanes: u32, alphabet bytes: u32, CRC-32 of the ids as u32s: u32
    alphabet: deflated bitmap of the ids present
    words per lane: u32 each
    the lanes' 24-bit words
    CRC-32 of all preceding bytes: u32
"""

from __future__ import annotations

import math
import struct
import zlib

import numpy as np

from axlewatch.llm.arrays import lengths_to_offsets, concat_ranges

_FREQUENCY_BITS, _WEIGHT_BITS = 18, 6
_WORD_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
_WORD = 1 << _WORD_BITS
_PAIR_SLOTS = 1 << 17
_PAIR_MULTIPLIER = 40_503
_GATES = 32
_REFRESH_STEPS = 64
_MAX_LANES = 4_096
_MAGIC, _HEADER = b"AXRC", "<4sIIII"

MAX_VOCABULARY = 1 << _FREQUENCY_BITS


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


def encode_block(ids: np.ndarray) -> bytes:
    """Compress a non-empty array of token ids in ``[0, MAX_VOCABULARY)``."""
    if not len(ids) or ids.min() < 0 or ids.max() >= MAX_VOCABULARY:
        raise ValueError(
            f"a block holds one or more ids from 0 to {MAX_VOCABULARY - 1}"
        )
    present = np.zeros(int(ids.max()) + 1, bool)
    present[ids] = True
    n_lanes = min(math.ceil(len(ids) / 256), 2 * math.isqrt(len(ids)), _MAX_LANES)
    symbols = np.pad(
        (present.cumsum(dtype=np.int32) - 1)[ids], (0, -len(ids) % n_lanes)
    )
    words, lengths = _encode_lanes(
        symbols.reshape(n_lanes, -1).T.copy(),
        _MixtureModel(int(present.sum()), n_lanes),
    )

    alphabet = zlib.compress(np.packbits(present).tobytes())
    header = struct.pack(
        _HEADER, _MAGIC, len(ids), n_lanes, len(alphabet), zlib.crc32(ids.astype("<u4"))
    )
    packed = np.column_stack(
        [(words >> 8 * byte_idx).astype(np.uint8) for byte_idx in range(3)]
    )
    body = b"".join(
        [header, alphabet, lengths.astype("<u4").tobytes(), packed.tobytes()]
    )
    return body + struct.pack("<I", zlib.crc32(body))


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block into token ids, verifying the byte checksum before decoding and the id checksum after."""
    body, checksum = block[:-4], block[-4:]
    if not body.startswith(_MAGIC) or struct.pack("<I", zlib.crc32(body)) != checksum:
        raise CorruptBlockError("the bytes of a block do not match their checksum")
    _, n_ids, n_lanes, alphabet_bytes, ids_checksum = struct.unpack_from(_HEADER, body)
    sections = np.frombuffer(body, np.uint8, offset=struct.calcsize(_HEADER))
    alphabet, lengths, packed = np.split(
        sections, [alphabet_bytes, alphabet_bytes + 4 * n_lanes]
    )
    vocab = np.flatnonzero(
        np.unpackbits(np.frombuffer(zlib.decompress(alphabet), np.uint8))
    ).astype("<i4")
    words = sum(
        packed[byte_idx::3].astype(np.int32) << 8 * byte_idx for byte_idx in range(3)
    )

    symbols = _decode_lanes(
        words,
        lengths.view("<u4"),
        math.ceil(n_ids / n_lanes),
        _MixtureModel(len(vocab), n_lanes),
    )
    ids = vocab[symbols.T.ravel()[:n_ids]]
    if zlib.crc32(ids) != ids_checksum:
        raise CorruptBlockError("the ids of a block do not match their checksum")
    return ids


def _encode_lanes(
    steps: np.ndarray, model: _MixtureModel
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``steps[step, lane]`` and return the concatenated output words and the word count per lane.

    Each coder keeps a two-word state and renormalizes by emitting the high word once its range fits in the low word.
    """
    n_lanes = steps.shape[1]
    lane_capacity = len(steps) + 1
    low = np.zeros(n_lanes, np.int64)
    width = np.full(n_lanes, _WORD**2)
    words = np.empty(n_lanes * lane_capacity, np.int32)
    lane_starts = np.arange(n_lanes) * lane_capacity
    cursor = lane_starts.copy()
    for symbols in steps:
        start, size = model.advance(symbols)
        unit = width >> _WORD_BITS
        low += unit * start
        width = unit * size
        renorm_lanes = np.flatnonzero(width < _WORD)
        renorm_low = low[renorm_lanes]
        positions = cursor[renorm_lanes]
        words[positions] = renorm_low >> _WORD_BITS
        low[renorm_lanes] = (renorm_low & (_WORD - 1)) << _WORD_BITS
        width[renorm_lanes] <<= _WORD_BITS
        cursor[renorm_lanes] = positions + 1
    # Flush the lower bound rounded up to a whole word, which is still in range. The decoder pads it with a zero word.
    words[cursor] = (low + _WORD - 1) >> _WORD_BITS

    lengths = cursor - lane_starts + 1
    words = words[concat_ranges(lane_starts, lengths)]
    while len(carry_idx := np.flatnonzero(words >= _WORD)):
        words[carry_idx] -= _WORD
        words[carry_idx - 1] += 1
    return words, lengths


def _decode_lanes(
    words: np.ndarray, lengths: np.ndarray, n_steps: int, model: _MixtureModel
) -> np.ndarray:
    words = np.insert(words, lengths_to_offsets(lengths)[1:], 0)
    cursor = lengths_to_offsets(lengths + 1)[:-1] + 2
    code = words[cursor - 2].astype(np.int64) << _WORD_BITS | words[cursor - 1]
    width = np.full(len(lengths), _WORD**2)
    steps = np.empty((n_steps, len(lengths)), np.int32)
    for symbols in steps:
        unit = width >> _WORD_BITS
        symbols[:] = model.locate(_fast_floor_divide(code, unit))
        start, size = model.advance(symbols)
        code -= unit * start
        width = unit * size
        renorm_lanes = np.flatnonzero(width < _WORD)
        positions = cursor[renorm_lanes]
        code[renorm_lanes] = code[renorm_lanes] << _WORD_BITS | words[positions]
        width[renorm_lanes] <<= _WORD_BITS
        cursor[renorm_lanes] = positions + 1
    return steps


def _fast_floor_divide(dividend: np.ndarray, divisor: np.ndarray) -> np.ndarray:
    """Floor-divide using float64, which is several times faster than integer division and exact below 2 ** 52."""
    return (dividend / divisor).astype(np.int32)


class _MixtureModel:
    """Context-mixing model that assigns each symbol a subinterval of ``range(_WORD)`` in every lane.

    Each context entry packs a predicted symbol with a confidence counter in the two lowest bits. A hit increments
    the counter, a miss decrements it, and a miss at zero replaces the prediction. Two-row arrays hold the values
    for order 1 and order 2.
    """

    def __init__(self, n_symbols: int, n_lanes: int):
        self._counts = np.ones(n_symbols, np.int64)
        self._entries = np.zeros(_PAIR_SLOTS + n_symbols, np.int32)
        self._credit = np.repeat([[8_192], [1_024], [1_024]], _GATES, axis=1)
        self._contexts = np.zeros((2, n_lanes), np.int64)
        self._uncounted: list[np.ndarray] = []
        self._step = 0
        self._refresh()
        self._predict()

    def locate(self, target: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains ``target``.

        A predicted symbol's bonus probability mass is treated as lying at the start of its interval.
        """
        (order1_symbol, order2_symbol), (order1_bonus, order2_bonus) = (
            self._guesses,
            self._bonuses,
        )
        offsets = target - self._scale * self._starts.take(self._guesses)
        offsets[0] -= order2_bonus * (order2_symbol < order1_symbol)
        offsets[1] -= order1_bonus * (order1_symbol <= order2_symbol)
        bonus_below = np.minimum(np.maximum(offsets, 0), self._bonuses)
        return self._symbol_at.take(
            _fast_floor_divide(target - bonus_below[0] - bonus_below[1], self._scale)
        )

    def advance(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each symbol's interval, update the model, and predict the next symbols."""
        index = symbols.astype(np.intp)
        hits = self._guesses == symbols
        offsets = self._bonuses * (self._guesses < symbols)
        bonus = self._bonuses * hits
        base_size = self._scale * self._sizes.take(index)
        start = self._scale * self._starts.take(index) + offsets[0] + offsets[1]
        size = base_size + bonus[0] + bonus[1]

        self._step += 1
        self._uncounted.append(index)
        if self._step % _REFRESH_STEPS == 0 or self._step.bit_count() == 1:
            # Credit each predictor with its share of the probability the mixture assigned to the observed symbol.
            for credit, share in zip(self._credit, (base_size, *bonus)):
                credit += np.bincount(
                    self._gates, (share.astype(np.int64) << 10) // size, _GATES
                ).astype(np.int64)
            self._counts += np.bincount(
                np.concatenate(self._uncounted), minlength=len(self._counts)
            )
            self._uncounted.clear()
            self._refresh()

        confidence = self._trust + 2 * hits.view(np.int8) - 1
        predictions = self._guesses + (symbols - self._guesses) * (confidence < 0)
        # If several lanes share a context, the last write wins.
        self._entries[self._contexts.ravel()] = (
            predictions << 2 | confidence.clip(np.int32(0), np.int32(3))
        ).ravel()
        self._contexts[1] = (self._contexts[0] * _PAIR_MULTIPLIER + index) & (
            _PAIR_SLOTS - 1
        )
        self._contexts[0] = _PAIR_SLOTS + index
        self._predict()
        return start, size

    def _predict(self) -> None:
        entries = self._entries.take(self._contexts)
        self._guesses, self._trust = entries >> 2, entries & 3
        predictions_agree = self._guesses[0] == self._guesses[1]
        self._gates = (
            self._trust[0] << 3 | self._trust[1] << 1 | predictions_agree
        ).astype(np.intp)
        weights = self._weights.take(self._gates, axis=1)
        self._scale, self._bonuses = (1 << _WEIGHT_BITS) - weights[0] - weights[
            1
        ], weights << _FREQUENCY_BITS

    def _refresh(self) -> None:
        """Normalize counts into frequencies and credits into weights, keeping every symbol's interval non-empty."""
        sizes = (
            1
            + self._counts * (MAX_VOCABULARY - len(self._counts)) // self._counts.sum()
        )
        sizes[sizes.argmax()] += MAX_VOCABULARY - sizes.sum()
        self._sizes, self._starts = sizes.astype(np.int32), lengths_to_offsets(
            sizes
        ).astype(np.int32)
        self._symbol_at = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        self._weights = (
            self._credit[1:] * ((1 << _WEIGHT_BITS) - 1) // self._credit.sum(axis=0)
        ).astype(np.int32)
