"""Encode text to token ids with the ``tokenizers`` library, caching the result for each distinct word."""

from __future__ import annotations

import string
from itertools import chain, count
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer, pre_tokenizers

from axlewatch.llm.arrays import (
    as_lists,
    lengths_to_offsets,
    find_sorted,
    hash_strings,
    string_bytes,
)

_MAX_REMEMBERED_BYTES = 24 * 2**20
_PIECES_PER_BATCH = 1_024
_SPACES, _STOPS = b" \t\n\r", b".,;:!?"
# Matches pieces that form exactly one pre-token: Latin letters with an optional leading space.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"


def _byte_mask(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_IS_SPACE, _IS_BREAK, _IS_LETTER = map(
    _byte_mask, (_SPACES, _SPACES + _STOPS, string.ascii_letters.encode())
)
# Byte-level vocabularies map non-printable bytes to code points starting at U+0100.
_REMAPPED_BYTES = dict(zip([*range(0x21), *range(0x7F, 0xA1), 0xAD], count(0x100)))
_BYTE_TO_CODE_POINT = np.array(
    [_REMAPPED_BYTES.get(byte, byte) for byte in range(256)], "<u2"
)


class TextEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    The byte-level pre-tokenizer always ends a token where whitespace follows non-whitespace and where punctuation
    follows a letter. Texts are split at these boundaries, and the ids of each piece are cached. Other kinds of
    tokenizer fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._can_cut = _preserves_word_boundaries(self._tokenizer)
        self._memory = _PieceCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets that delimit each text."""
        if not self._can_cut:
            ids = self._encode_any(texts)
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        data, offsets = string_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[_find_token_boundaries(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        encoded = pc.dictionary_encode(pieces)
        ids = self._recall(encoded.dictionary).take(encoded.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[boundaries.searchsorted(offsets)],
        )

    def _recall(self, pieces: pa.Array) -> pa.ListArray:
        self._memory.trim()
        hashes = hash_strings(pieces)
        rows = self._memory.find(pieces, hashes)
        misses = np.flatnonzero(rows < 0)
        is_plain = pc.match_substring_regex(
            pieces.take(misses), _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        misses_by_encoder = {
            self._encode_words: misses[is_plain],
            self._encode_any: misses[~is_plain],
        }
        ids = [
            encode(pieces.take(indices[start : start + _PIECES_PER_BATCH]))
            for encode, indices in misses_by_encoder.items()
            for start in range(0, len(indices), _PIECES_PER_BATCH)
        ]
        misses = np.concatenate(list(misses_by_encoder.values()))
        rows[misses] = self._memory.add(pieces.take(misses), hashes[misses], ids)
        return self._memory.ids.take(rows)

    def _encode_any(self, pieces: pa.Array) -> pa.ListArray:
        texts = pieces.to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        return as_lists(
            np.array(encoding.ids, np.int32),
            np.searchsorted(encoding.word_ids, np.arange(len(texts) + 1)),
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode plain words directly with the tokenizer's model, since pre-tokenization dominates the runtime."""
        data, offsets = string_bytes(words)
        mapped_text = (
            np.insert(_BYTE_TO_CODE_POINT[data], offsets[1:-1], ord(" "))
            .tobytes()
            .decode("utf-16-le")
        )
        tokens = list(map(self._tokenizer.model.tokenize, mapped_text.split(" ")))
        ids = np.fromiter(map(attrgetter("id"), chain.from_iterable(tokens)), np.int32)
        return as_lists(ids, lengths_to_offsets(list(map(len, tokens))))


class _PieceCache:
    """Cache of pieces and their token ``ids``, indexed by sorted hashes. A dict would use several times the memory."""

    def __init__(self) -> None:
        self._pieces = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.list_(pa.int32()))
        self._hashes = np.empty(0, np.uint64)
        self._rows = np.empty(0, np.int32)

    def find(self, pieces: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return the row index of each piece, or -1 on a cache miss."""
        order = np.argsort(hashes)
        rows = np.full(len(pieces), -1)
        found, positions = find_sorted(self._hashes, hashes[order])
        rows[order[found]] = self._rows[positions]
        is_match = pc.equal(
            pieces, self._pieces.take(pa.array(rows, mask=rows < 0))
        ).fill_null(False)
        return np.where(is_match.to_numpy(zero_copy_only=False), rows, -1)

    def add(
        self, pieces: pa.Array, hashes: np.ndarray, ids: list[pa.ListArray]
    ) -> np.ndarray:
        rows = len(self._pieces) + np.arange(len(pieces))
        order = np.argsort(hashes)
        positions = self._hashes.searchsorted(hashes[order])
        self._hashes = np.insert(self._hashes, positions, hashes[order])
        self._rows = np.insert(self._rows, positions, rows[order])
        self._pieces, self.ids = pa.concat_arrays(
            [self._pieces, pieces]
        ), pa.concat_arrays([self.ids, *ids])
        return rows

    def trim(self) -> None:
        """Evict the newest half while the cache is over its size limit, since common pieces tend to be seen first."""
        while self._pieces.nbytes > _MAX_REMEMBERED_BYTES:
            half = len(self._pieces) // 2
            self._pieces, self.ids, keep_mask = (
                self._pieces[:half],
                self.ids[:half],
                self._rows < half,
            )
            self._hashes, self._rows = self._hashes[keep_mask], self._rows[keep_mask]


def _preserves_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(map(_is_split_safe, tokenizer.get_added_tokens_decoder().values()))
    )


def _is_split_safe(added: AddedToken) -> bool:
    """Return whether an added token matches regardless of context, stays within one piece, and is not a plain word."""
    is_context_sensitive = added.lstrip or added.rstrip or added.single_word
    return not (
        is_context_sensitive
        or added.content.isalpha()
        or _IS_BREAK[list(added.content.encode())].any()
    )


def _find_token_boundaries(data: np.ndarray) -> np.ndarray:
    """Return byte offsets that are guaranteed token boundaries. Missing one only affects performance."""
    candidates = np.flatnonzero(data[2:] <= max(_STOPS))
    second_last, last, next_byte = (data[shift:].take(candidates) for shift in range(3))
    # No two-byte character at or above U+00C0 is whitespace, and all but two in U+00C0..U+00FF are letters.
    after_visible = (last > 0x20) & (last < 0x7F) | (second_last >= 0xC3)
    after_letter = _IS_LETTER.take(last) | (second_last == 0xC3) & (last != 0x97) & (
        last != 0xB7
    )
    return (
        2
        + candidates[
            after_letter & _IS_BREAK.take(next_byte)
            | after_visible & _IS_SPACE.take(next_byte)
        ]
    )
