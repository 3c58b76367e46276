"""Detect benchmark items in documents using SimHash fingerprints (Charikar, 2002) of item-sized windows.

Texts are sequences of word shingles, each weighted by the character count of its words, so runs of short function
words count least. For each item length, a window of that length slides over the document one word at a time.
Its fingerprint is looked up in a Hamming index of the items of that length, and each candidate within the
radius is verified by the exact weighted Jaccard similarity of the two bags of shingles.

A window's similarity to any item is bounded by the fraction of its weight that occurs anywhere in the benchmark.
Windows whose bound is below the threshold are pruned before fingerprinting, which does not affect results.

The benchmark is broadcast in parts of bounded size, with one scan per part, so matching needs no document shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
    zeroifnull,
)

from axlewatch.llm.arrays import (
    lengths_to_offsets,
    find_sorted,
    offsets_to_row_indices,
    row_sums,
    concat_ranges,
    run_start_mask,
    tally,
)
from axlewatch.llm.frames import (
    Columns,
    broadcast_if_small,
    map_batches,
    broadcast_worker_singleton,
    rebatch_by_text_size,
    select_texts,
)
from axlewatch.llm.hamming_index import HammingIndex
from axlewatch.llm.words import TokenizedTexts
from axlewatch.session import materialize, repartition_if_small

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
# At similarity 0.8, fingerprints differ in 9.7 bits on average, and in more than 17 bits with probability 1/200.
HAMMING_RADIUS = 17
PART_BYTES = 4 * 2**20

# Per-item memory overhead in the index, in equivalent bytes of text.
_ITEM_BYTES = 256
_WINDOWS_AT_ONCE = 2**14
_SHINGLES_AT_ONCE = 2**21
_LEAK_SCHEMA = "doc_id bigint, item_id bigint, first_word bigint, n_words bigint, distance int, similarity double"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = SIMILARITY_THRESHOLD,
    radius: int = HAMMING_RADIUS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return the most similar window (the earliest on ties) for each row of ``docs`` and ``benchmark`` item found in
    its full text: ``doc_id``, ``item_id``, ``first_word`` (0-based), ``n_words``, ``distance`` and ``similarity``.

    Matching ignores case, whitespace and punctuation around words. A text shorter than an item is a single window.
    Texts and items that are null or have fewer than ``width`` words never match, and items with a null id are
    dropped. Duplicate documents produce duplicate results, duplicate items are deduplicated, and an empty input
    produces no rows. Only the id and ``text`` columns are read.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    items = (
        select_texts(benchmark.select(col("item_id").alias("doc_id"), "text"))
        .dropna()
        .toDF("item_id", "text")
    )
    num_parts = math.ceil(
        (items.agg(F.sum(octet_length("text") + _ITEM_BYTES)).first()[0] or 1)
        / part_bytes
    )
    texts = repartition_if_small(select_texts(docs))

    def find_leaks_for_part(part_id: int) -> DataFrame:
        part_items = (
            items.filter(pmod(xxhash64("item_id", "text"), lit(num_parts)) == part_id)
            .distinct()
            .toArrow()
        )
        get_index = broadcast_worker_singleton(
            docs.sparkSession, BenchmarkIndex, part_items, width, threshold, radius
        )

        def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in rebatch_by_text_size(batches):
                text_idx, leaks = get_index().best_windows(batch["text"])
                yield {"doc_id": batch["doc_id"].take(text_idx), **leaks}

        return map_batches(texts, scan_partition, _LEAK_SCHEMA)

    return reduce(DataFrame.unionByName, map(find_leaks_for_part, range(num_parts)))


def contamination_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Summarize ``leaks`` for each row of ``docs``: ``doc_id``, ``contaminated``, sorted ``item_ids`` and maximum
    ``similarity`` (0 if there are no leaks). Rows with the same id, including null, share their leaks.
    """
    item_ids = sort_array(collect_set("item_id")).alias("items")
    max_similarity = F.max("similarity").alias("best")
    leaks_by_doc = materialize(
        leaks.groupBy(col("doc_id").alias("found_in")).agg(item_ids, max_similarity)
    )
    doc_ids = select_texts(docs).select("doc_id")
    return doc_ids.join(
        broadcast_if_small(leaks_by_doc),
        col("doc_id").eqNullSafe(col("found_in")),
        "left",
    ).select(
        "doc_id",
        col("best").isNotNull().alias("contaminated"),
        coalesce("items", array()).alias("item_ids"),
        zeroifnull("best").alias("similarity"),
    )


def weighted_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes, weights and per-text offsets of all shingles of ``width`` normalized words."""
    words = TokenizedTexts.normalised(texts).of_texts_with(width)
    hashes, bounds = words.shingles(width)
    return (
        hashes,
        words.fold_runs(pc.utf8_length(words.spellings).to_numpy(), width, 1)[0],
        bounds,
    )


def cumulative_bit_votes(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return ``votes[i, bit]``: among the first ``i`` shingles, the weight with the bit set minus that without."""
    votes = np.zeros((len(hashes) + 1, 64), np.int64)
    signs = 2 * np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).view(np.int8) - 1
    np.multiply(signs, weights[:, None], out=votes[1:])
    return np.cumsum(votes, axis=0, out=votes)


def simhash(votes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute each window's fingerprint by a weighted majority vote on each bit."""
    return np.packbits(votes[ends] > votes[starts]).view(np.uint64)


class BenchmarkIndex:
    """Benchmark items as bags of shingle ids, with one Hamming index of fingerprints per item length."""

    def __init__(self, items: pa.Table, width: int, threshold: float, radius: int):
        self._width = width
        self._threshold = threshold
        self._ids = items["item_id"].to_numpy()
        hashes, weights, bounds = weighted_shingles(
            items["text"].combine_chunks(), width
        )
        self._shingles, shingle_ids = np.unique(hashes, return_inverse=True)
        self._shingle_weights = np.zeros(len(self._shingles), np.int64)
        self._shingle_weights[shingle_ids] = weights
        self._bags, self._bag_counts = tally(
            offsets_to_row_indices(bounds) << 32 | shingle_ids
        )
        self._item_weights = row_sums(weights, bounds)
        lengths = np.diff(bounds)

        fingerprints = np.zeros(len(lengths), np.uint64)
        for item in np.flatnonzero(lengths):
            item_slice = slice(bounds[item], bounds[item + 1])
            fingerprints[item] = simhash(
                cumulative_bit_votes(hashes[item_slice], weights[item_slice]), [0], [-1]
            )[0]
        items_by_length = {
            length: np.flatnonzero(lengths == length)
            for length in np.unique(lengths[lengths > 0]).tolist()
        }
        self._indexes = {
            length: (idx, HammingIndex(fingerprints[idx], radius))
            for length, idx in items_by_length.items()
        }

    def best_windows(self, texts: pa.Array) -> tuple[np.ndarray, Columns]:
        """Find the best window per matching (text, item) pair. Return the indices into ``texts`` and match columns."""
        hashes, weights, bounds = weighted_shingles(texts, self._width)
        shingle_ids = (
            pc.index_in(hashes, pa.array(self._shingles)).fill_null(-1).to_numpy()
        )
        candidates = np.flatnonzero(row_sums(shingle_ids >= 0, bounds))
        lengths = np.diff(bounds)[candidates]
        positions = concat_ranges(bounds[candidates], lengths)
        text_idx = np.repeat(candidates, lengths)
        hashes = hashes[positions]
        weights = weights[positions]
        shingle_ids = shingle_ids[positions]
        offset = positions - bounds[text_idx]
        remaining = bounds[text_idx + 1] - positions

        matches = [np.empty((5, 0))]
        for chunk_start in range(0, len(positions), _WINDOWS_AT_ONCE):
            chunk = slice(
                chunk_start, chunk_start + _WINDOWS_AT_ONCE + max(self._indexes)
            )
            for start, *other_columns in self._matches(
                hashes[chunk],
                weights[chunk],
                shingle_ids[chunk],
                offset[chunk],
                remaining[chunk],
            ):
                matches.append(np.stack([chunk_start + start, *other_columns]))
        *int_columns, similarity = np.concatenate(matches, axis=1)
        start, length, item, distance = np.array(int_columns, np.int64)
        order = np.lexsort((start, -similarity, item, text_idx[start]))
        best = order[run_start_mask((text_idx[start] << 32 | item)[order])]
        return text_idx[start[best]], {
            "item_id": self._ids[item[best]],
            "first_word": offset[start[best]],
            "n_words": length[best] + self._width - 1,
            "distance": distance[best],
            "similarity": similarity[best],
        }

    def _matches(
        self,
        hashes: np.ndarray,
        weights: np.ndarray,
        shingle_ids: np.ndarray,
        offset: np.ndarray,
        remaining: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield ``(start, length, item, distance, similarity)`` for verified windows starting in a chunk's first
        ``_WINDOWS_AT_ONCE`` shingles. ``offset`` is each shingle's position in its text, and ``remaining`` is the
        number of shingles from there to the end of the text."""
        votes = cumulative_bit_votes(hashes, weights)
        cum_weight = lengths_to_offsets(weights)
        cum_known_weight = lengths_to_offsets(weights * (shingle_ids >= 0))
        offset = offset[:_WINDOWS_AT_ONCE]
        remaining = remaining[:_WINDOWS_AT_ONCE]
        for length, (items, index) in self._indexes.items():
            starts = np.flatnonzero((remaining >= length) | (offset == 0))
            ends = starts + np.minimum(remaining[starts], length)
            upper_bound = (cum_known_weight[ends] - cum_known_weight[starts]) / (
                cum_weight[ends] - cum_weight[starts]
            )
            candidates = np.flatnonzero(upper_bound >= self._threshold)
            # Bound memory use even if every item is within the radius of every window.
            batch_size = max(1, _SHINGLES_AT_ONCE // (len(items) * length))
            for batch in (
                candidates[i : i + batch_size]
                for i in range(0, len(candidates), batch_size)
            ):
                window_idx, neighbor_idx, distance = index.search(
                    simhash(votes, starts[batch], ends[batch])
                )
                start, end, item = (
                    starts[batch][window_idx],
                    ends[batch][window_idx],
                    items[neighbor_idx],
                )
                intersection = self._shared_weight(
                    shingle_ids, start, end - start, item
                )
                similarity = intersection / (
                    cum_weight[end]
                    - cum_weight[start]
                    + self._item_weights[item]
                    - intersection
                )
                is_match = similarity >= self._threshold
                yield tuple(
                    column[is_match]
                    for column in (start, end - start, item, distance, similarity)
                )

    def _shared_weight(
        self,
        shingle_ids: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        items: np.ndarray,
    ) -> np.ndarray:
        """Return the weight of the intersection of the shingle bags for each (window, item) pair."""
        pair_idx = offsets_to_row_indices(lengths_to_offsets(lengths))
        shingle_id = shingle_ids[concat_ranges(starts, lengths)]
        keys, window_counts = tally((pair_idx << 32 | shingle_id)[shingle_id >= 0])
        pair_idx = keys >> 32
        shingle_id = keys & 0xFFFFFFFF
        matched, bag_idx = find_sorted(self._bags, items[pair_idx] << 32 | shingle_id)
        shared_weights = (
            np.minimum(window_counts[matched], self._bag_counts[bag_idx])
            * self._shingle_weights[shingle_id[matched]]
        )
        return np.bincount(pair_idx[matched], shared_weights, len(items))
