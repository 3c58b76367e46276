"""Near-duplicate document detection using HyperMinHash.

1. Sketch each document's word shingle set in a single scan, and deduplicate documents with identical sets.
2. Apply LSH banding to the registers so that likely matches share a bucket.
3. Within each bucket, link candidate pairs into clusters using collision-corrected Jaccard estimates.
4. Within each cluster, verify pairs on their full shingle sets. Only the texts of clustered documents are shuffled.

Steps 3 and 4 emit spanning edges rather than all pairs, and split arbitrarily large groups (see ``linking``).
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    xxhash64,
)

from axlewatch.llm.arrays import (
    matrix_to_list_array,
    offsets_to_row_indices,
    run_start_mask,
    string_bytes,
)
from axlewatch.llm.components import connected_components
from axlewatch.llm.frames import (
    Columns,
    broadcast_if_small,
    map_texts,
    deduplicate_by_key,
    select_texts,
)
from axlewatch.llm.hyperminhash import (
    BUCKETS,
    band_keys,
    estimate_jaccard,
    min_jaccard_estimate,
    registers_per_band,
    sketch,
)
from axlewatch.llm.linking import BLOCK_ROWS, build_spanning_edges
from axlewatch.llm.words import TokenizedTexts
from axlewatch.session import materialize

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.8

_CELLS_PER_CHUNK = 2**22


def near_duplicate_groups(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Group near duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    A document's shingles are the distinct ``width``-word n-grams of its full text, with ASCII letters lowercased; a
    shorter text is a single shingle. Two documents share an edge if the Jaccard similarity of their shingle sets is
    at least ``threshold``. ``component_id`` is the smallest id in the connected component, and that document is
    kept. There are no false positives, and a pair exactly at the threshold is missed about once in a million.

    Null texts and texts with no words have no shingles and no edges. Rows with a null id are dropped, and duplicate
    ids are resolved by keeping the greatest text. No other columns are read. Empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts = deduplicate_by_key(select_texts(docs), "doc_id", ["text"])
    schema = "n_shingles bigint, digest binary, registers binary, bands array<bigint>"
    sketches = materialize(
        map_texts(
            texts, partial(_sketch_texts, width, registers_per_band(threshold)), schema
        )
    )
    exact_duplicates = _find_exact_duplicates(sketches)
    distinct = sketches.filter(col("n_shingles") > 0).join(
        broadcast_if_small(exact_duplicates), "doc_id", "anti"
    )

    is_candidate = partial(_is_candidate_pair, min_jaccard_estimate(threshold))
    candidates = build_spanning_edges(
        _bucket_members(distinct), is_candidate, lit(2 * BUCKETS), block_rows
    )
    clusters = (
        connected_components(candidates)
        .select("root", explode(array("node", "root")))
        .toDF("group", "id")
    )
    clustered = texts.toDF("id", "text").join(
        broadcast_if_small(materialize(clusters.distinct())), "id"
    )
    is_similar = partial(
        _is_similar_pair, width, Fraction(threshold).limit_denominator(10**6)
    )
    components = connected_components(
        build_spanning_edges(clustered, is_similar, octet_length("text"), block_rows)
    )

    doc_nodes = sketches.select("doc_id", "n_shingles").join(
        broadcast_if_small(exact_duplicates), "doc_id", "left"
    )
    doc_nodes = doc_nodes.withColumn("node", coalesce("first_id", "doc_id"))
    component = coalesce("root", "node")
    return doc_nodes.join(broadcast_if_small(components), "node", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == col("doc_id")).alias("kept"),
    )


def _sketch_texts(width: int, band_rows: int, texts: pa.Array) -> Columns:
    hashes, offsets = TokenizedTexts.lower_case(texts).shingle_sets(width)
    registers = sketch(hashes, offsets)
    return {
        "n_shingles": np.diff(offsets),
        "digest": [
            xxhash.xxh3_128_digest(hashes[start:end])
            for start, end in pairwise(offsets.tolist())
        ],
        "registers": [row.tobytes() for row in registers],
        "bands": matrix_to_list_array(band_keys(registers, band_rows)),
    }


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Map each ``doc_id`` that repeats an earlier shingle set to ``first_id``, the smallest id with that set."""
    digests = sketches.filter(col("n_shingles") > 0).select("doc_id", "digest")
    digest_counts = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("holders")
    )
    shared_digests = materialize(
        digest_counts.filter(col("holders") > 1).drop("holders")
    )
    duplicates = digests.join(broadcast_if_small(shared_digests), "digest").filter(
        col("doc_id") > col("first_id")
    )
    return materialize(duplicates.drop("digest"))


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the sketches in each LSH bucket with multiple members, deduplicating buckets with identical members."""
    exploded = sketches.select(
        col("doc_id").alias("id"), explode("bands").alias("group")
    )
    buckets = exploded.groupBy("group").agg(
        count("*").alias("size"), bit_xor(xxhash64("id")).alias("members")
    )
    shared = (
        buckets.filter(col("size") > 1)
        .groupBy("size", "members")
        .agg(F.min("group").alias("group"))
    )
    members = materialize(
        exploded.join(
            broadcast_if_small(materialize(shared.select("group"))), "group", "semi"
        )
    )
    return sketches.selectExpr("doc_id AS id", "n_shingles", "registers").join(
        broadcast_if_small(members), "id"
    )


def _is_candidate_pair(
    least: float, rows: pa.RecordBatch, left: slice, right: slice
) -> np.ndarray:
    registers = string_bytes(rows["registers"])[0].view(np.uint16).reshape(-1, BUCKETS)
    sizes = rows["n_shingles"].to_numpy()
    return (
        estimate_jaccard(registers[left], sizes[left], registers[right], sizes[right])
        >= least
    )


def _is_similar_pair(
    width: int, threshold: Fraction, rows: pa.RecordBatch, left: slice, right: slice
) -> np.ndarray:
    """Return a mask of the pairs whose exact Jaccard similarity meets ``threshold``.

    Intersection sizes are computed as products of the document-shingle incidence matrix.
    """
    hashes, offsets = TokenizedTexts.lower_case(rows["text"]).shingle_sets(width)
    order = np.argsort(hashes)
    sizes = np.diff(offsets)
    is_run_start = run_start_mask(hashes[order])
    is_repeated = ~(is_run_start & np.roll(is_run_start, -1))
    doc_idx = offsets_to_row_indices(offsets)[order[is_repeated]]
    shingle_idx = is_run_start[is_repeated].cumsum() - 1

    overlap = np.zeros((len(sizes[left]), len(sizes[right])), np.int64)
    chunk_size = _CELLS_PER_CHUNK // len(sizes)
    for start in range(0, shingle_idx.max(initial=-1) + 1, chunk_size):
        chunk = slice(*shingle_idx.searchsorted([start, start + chunk_size]))
        incidence = np.zeros(
            (len(sizes), shingle_idx[chunk][-1] + 1 - start), np.float32
        )
        incidence[doc_idx[chunk], shingle_idx[chunk] - start] = 1
        overlap += (incidence[left] @ incidence[right].T).astype(np.int64)
    return (
        overlap * threshold.denominator
        >= (sizes[left, None] + sizes[right] - overlap) * threshold.numerator
    )
