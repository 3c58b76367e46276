"""Count tokens under a unigram vocabulary with Viterbi segmentation over a prefix trie.

The best segmentation of a prefix does not depend on what follows it, so the distinct pre-tokens of each batch are
inserted into a trie and the forward score and token count are computed once per node. The totals for a text are
the sums over the terminal nodes of its pre-tokens. No shuffle is required.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from axlewatch.llm.arrays import (
    find_sorted,
    offsets_to_row_indices,
    row_sums,
    concat_ranges,
    run_start_mask,
    string_bytes,
)
from axlewatch.llm.frames import Columns, map_texts, broadcast_worker_singleton
from axlewatch.llm.words import TokenizedTexts

WORD_START = "▁"
# The vocabulary is broadcast, so its size is capped.
MAX_PIECES = 2**20
# Log-probability penalty, in nats, for a byte-fallback token relative to the rarest piece.
FALLBACK_PENALTY = 10.0
# Scores are quantized to this resolution so that sums are exact and ties are detected reliably.
_LOG_PROB_RESOLUTION = 2.0**-20


def read_vocabulary(path: str) -> dict[str, float]:
    """Load the regular pieces of a SentencePiece model and their log-probabilities.

    BPE models store negated ranks instead of log-probabilities and are detected by their all-integer scores.
    Their ranks are converted to probabilities using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    scores = {
        model.id_to_piece(piece): model.get_score(piece)
        for piece in range(model.get_piece_size())
        if not (
            model.is_control(piece)
            or model.is_unknown(piece)
            or model.is_byte(piece)
            or model.is_unused(piece)
        )
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    ranked_pieces = sorted(scores, key=scores.get, reverse=True)
    return {
        piece: -math.log(rank * harmonic_sum)
        for rank, piece in enumerate(ranked_pieces, 1)
    }


def count_tokens(docs: DataFrame, vocabulary: Mapping[str, float]) -> DataFrame:
    """Count the tokens in the most likely segmentation of each full ``text`` under ``vocabulary``.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_tokens`` and ``log_probability``.
    Pre-tokens are words prefixed with ``▁``. Ties go to the segmentation with the fewest tokens.
    Null texts and texts without words produce zeros. No other columns are read, and empty input produces
    empty output.
    """
    if len(vocabulary) > MAX_PIECES:
        raise ValueError(f"more than {MAX_PIECES:,} pieces")
    get_vocab_trie = broadcast_worker_singleton(
        docs.sparkSession, _VocabularyTrie, *_VocabularyTrie.of(vocabulary)
    )

    def count_batch_tokens(texts: pa.Array) -> Columns:
        words = TokenizedTexts.as_written(texts)
        trie = Trie.of(
            pc.binary_join_element_wise("", words.spellings.cast(pa.string()), " ")
        )
        totals = row_sums(
            get_vocab_trie().forward_scores(trie)[trie.terminals].take(words.codes),
            words.bounds,
        )
        return {
            "n_words": np.diff(words.bounds),
            "n_tokens": totals.imag,
            "log_probability": 0 - totals.real,
        }

    return map_texts(
        docs,
        count_batch_tokens,
        "n_words bigint, n_tokens bigint, log_probability double",
    )


class Trie(NamedTuple):
    """Array-backed byte trie. Node 0 is the root, and nodes are ordered by depth and then by prefix."""

    parent: np.ndarray
    byte: np.ndarray
    depth: np.ndarray
    terminals: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> Trie:
        """Build a trie from non-empty strings. ``terminals`` holds the final node of each string."""
        order = pc.array_sort_indices(strings).to_numpy()
        data, offsets = string_bytes(strings.take(order))
        lengths = np.diff(offsets)
        string_idx = offsets_to_row_indices(offsets)
        depth = concat_ranges(0, lengths)

        # In sorted order, each string shares the nodes of its longest common prefix with the previous string.
        previous_length = np.concatenate([[0], lengths[:-1]])[string_idx]
        is_mismatch = (depth >= previous_length) | (
            data != data[np.arange(len(data)) - previous_length]
        )
        is_new_node = np.maximum.accumulate(is_mismatch * (string_idx + 1)) > string_idx

        depth_order = np.argsort(
            depth.astype(np.min_scalar_type(lengths.max(initial=0))), kind="stable"
        )
        node_ids = np.empty(len(data), np.int64)
        node_ids[depth_order] = is_new_node[depth_order].cumsum()
        node_pos = depth_order[is_new_node[depth_order]]
        terminals = np.empty(len(order), np.int64)
        terminals[order] = node_ids[offsets[1:] - 1]
        non_root_fields = (
            node_ids[node_pos - 1] * (depth[node_pos] > 0),
            data[node_pos],
            depth[node_pos] + 1,
        )
        return cls(*(np.insert(values, 0, 0) for values in non_root_fields), terminals)


class _VocabularyTrie(NamedTuple):
    """Trie of reversed vocabulary pieces. ``edges`` holds the incoming (parent, byte) edge of each non-root node.
    ``costs`` holds the negative log-probability of the piece ending at each node, or infinity if there is none.
    """

    edges: np.ndarray
    costs: np.ndarray

    @classmethod
    def of(cls, vocabulary: Mapping[str, float]) -> _VocabularyTrie:
        fallback_score = min(vocabulary.values(), default=0.0) - FALLBACK_PENALTY
        scores = {bytes([byte]): fallback_score for byte in range(256)}
        scores |= {
            piece.replace(WORD_START, " ").encode()[::-1]: score
            for piece, score in vocabulary.items()
            if piece
        }
        trie = Trie.of(pa.array(list(scores), pa.binary()))
        costs = np.full(len(trie.parent), np.inf)
        costs[trie.terminals] = (
            np.rint(np.array(list(scores.values())) / -_LOG_PROB_RESOLUTION)
            * _LOG_PROB_RESOLUTION
        )
        return cls(trie.parent[1:] << 8 | trie.byte[1:], costs)

    def forward_scores(self, trie: Trie) -> np.ndarray:
        """Return ``cost + n_tokens * 1j`` for the best segmentation of each node's prefix.
        NumPy orders complex numbers by real part first, so a single minimum also breaks ties by token count.
        """
        end, start, cost = self._arcs(trie)
        arc_offsets = end.searchsorted(np.arange(len(trie.parent) + 1))
        best_scores = np.zeros(len(trie.parent), complex)
        level_offsets = [
            *np.flatnonzero(run_start_mask(trie.depth))[1:].tolist(),
            len(best_scores),
        ]
        for lo, hi in pairwise(level_offsets):
            arcs = slice(arc_offsets[lo], arc_offsets[hi])
            candidate_scores = best_scores[start[arcs]] + cost[arcs] + 1j
            best_scores[lo:hi] = np.minimum.reduceat(
                candidate_scores, arc_offsets[lo:hi] - arcs.start
            )
        return best_scores

    def _arcs(self, trie: Trie) -> list[np.ndarray]:
        """Return the end node, preceding node and cost of every piece matched in ``trie``, sorted by end node."""
        end = start = np.arange(1, len(trie.parent))
        state, arcs = np.zeros(len(end), np.int64), []
        while len(end) or not arcs:
            matched, edge = find_sorted(self.edges, state << 8 | trie.byte[start])
            end = end[matched]
            start = trie.parent[start[matched]]
            state = edge + 1
            is_terminal = np.isfinite(self.costs[state])
            is_non_root = start > 0
            arcs.append(
                (end[is_terminal], start[is_terminal], self.costs[state[is_terminal]])
            )
            end = end[is_non_root]
            start = start[is_non_root]
            state = state[is_non_root]
        columns = [np.concatenate(parts) for parts in zip(*arcs)]
        order = np.argsort(columns[0], kind="stable")
        return [column[order] for column in columns]
