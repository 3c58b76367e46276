"""Word tokenization and shingling for batches of texts. Tokens are split on ASCII whitespace."""

from __future__ import annotations

import string
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from axlewatch.llm.arrays import (
    GOLDEN,
    lengths_to_offsets,
    hash_strings,
    hash_integers,
    concat_ranges,
    run_start_mask,
)

_PUNCTUATION = string.punctuation + "¡¿«»‹›“”„‘’‚…–—"


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: ``codes`` index the vocabulary ``spellings``, so each distinct token is processed once."""

    spellings: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def as_written(cls, texts: pa.Array) -> TokenizedTexts:
        token_lists = pc.ascii_split_whitespace(texts)
        encoded = pc.dictionary_encode(token_lists.flatten())
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            token_lists.offsets.to_numpy(),
        )._without_blanks()

    @classmethod
    def lower_case(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize the texts, lowercasing ASCII letters only."""
        return cls.as_written(pc.ascii_lower(texts))

    @classmethod
    def normalised(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize the texts, applying Unicode lowercasing and stripping punctuation from both ends of each token."""
        tokens = cls.as_written(texts)
        encoded = pc.dictionary_encode(
            pc.utf8_trim(pc.utf8_lower(tokens.spellings), _PUNCTUATION)
        )
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy().take(tokens.codes),
            tokens.bounds,
        )._without_blanks()

    def _without_blanks(self) -> TokenizedTexts:
        blank_indices = np.flatnonzero(
            self.codes == pc.index(self.spellings, "").as_py()
        )
        return self._replace(
            codes=np.delete(self.codes, blank_indices),
            bounds=self.bounds - blank_indices.searchsorted(self.bounds),
        )

    def of_texts_with(self, min_tokens: int) -> TokenizedTexts:
        """Replace texts that have fewer than ``min_tokens`` tokens with empty rows."""
        lengths = np.diff(self.bounds)
        dropped_lengths = lengths * (lengths < min_tokens)
        codes = np.delete(self.codes, concat_ranges(self.bounds[:-1], dropped_lengths))
        return self._replace(
            codes=codes, bounds=lengths_to_offsets(lengths - dropped_lengths)
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return 64-bit hashes of all ``width``-token shingles, with per-text offsets. A shorter text is one shingle."""
        rolling_hashes, offsets = self.fold_runs(
            hash_strings(self.spellings), width, GOLDEN
        )
        return hash_integers(rolling_hashes), offsets

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order, with per-text offsets."""
        hashes, offsets = self.shingles(width)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = run_start_mask(hashes)
        is_first[offsets[offsets < len(hashes)]] = True
        return hashes[is_first], offsets - np.flatnonzero(~is_first).searchsorted(
            offsets
        )

    def fold_runs(
        self, vocab_values: np.ndarray, width: int, base: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute each shingle's polynomial rolling hash in ``base``, using its token values as coefficients."""
        lengths = np.diff(self.bounds)
        padded_lengths = np.where(lengths > 0, np.maximum(lengths, width), 0)
        values = np.insert(
            vocab_values.take(self.codes),
            np.repeat(self.bounds[1:], padded_lengths - lengths),
            0,
        )
        hashes = values.copy()
        for shift in range(1, width):
            hashes *= base
            hashes[:-shift] += values[shift:]
        shingle_counts = np.maximum(padded_lengths - width + 1, 0)
        return np.delete(
            hashes,
            concat_ranges(
                lengths_to_offsets(padded_lengths)[:-1] + shingle_counts,
                padded_lengths - shingle_counts,
            ),
        ), lengths_to_offsets(shingle_counts)
