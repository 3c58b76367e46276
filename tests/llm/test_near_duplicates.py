"""Tests for HyperMinHash, edge building and connected components against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from axlewatch.llm import hyperminhash
from axlewatch.llm.arrays import lengths_to_offsets, hash_integers
from axlewatch.llm.components import EDGE_SCHEMA, connected_components
from axlewatch.llm.linking import build_spanning_edges
from axlewatch.llm.near_duplicates import near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    reference_connected_components,
    documents,
    apply_random_edits,
    prose,
    table,
    words_of,
)
from tests.support import make_df


def make_sketches(ranges):
    hash_sets = [np.sort(hash_integers(np.arange(*bounds))) for bounds in ranges]
    return hyperminhash.sketch(
        np.concatenate(hash_sets),
        lengths_to_offsets([len(hashes) for hashes in hash_sets]),
    )


def brute_force_duplicate_groups(texts, shingle_size, threshold_percent):
    shingle_sets = [
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in map(words_of, texts)
    ]
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(
            enumerate(shingle_sets), 2
        )
        if left and 100 * len(left & right) >= threshold_percent * len(left | right)
    ]
    roots = reference_connected_components(range(len(texts)), edges)
    return [
        (doc_id, len(shingles), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def test_register_encodes_leading_zeros_and_mantissa():
    min_hash = 5 << 57 | 0b0001_1000000011_111 << 40
    registers = hyperminhash.sketch(
        np.array([min_hash, min_hash + 2**54], np.uint64), np.array([0, 2])
    )
    assert (
        registers[0, 5] == (3 + 1) << 10 | 0b1000000011
        and np.count_nonzero(registers) == 1
    )


@pytest.mark.parametrize("size", [9, 90, 9_000])
def test_estimates_and_band_match_rate_track_jaccard_similarity(size):
    starts = range(0, 200 * 2 * size, 2 * size)
    left, right = (
        make_sketches((start + shift, start + shift + size) for start in starts)
        for shift in (0, size // 9)
    )
    estimates = hyperminhash.estimate_jaccard(
        left, np.full(200, size), right, np.full(200, size)
    ).diagonal()
    assert estimates.mean() == pytest.approx(
        0.8, abs=0.01
    ) and estimates.min() > hyperminhash.min_jaccard_estimate(0.8)
    band_matches = hyperminhash.band_keys(left, 4) == hyperminhash.band_keys(right, 4)
    assert (
        band_matches.mean() == pytest.approx(0.8**4, abs=0.04)
        and band_matches.any(axis=1).all()
    )


def test_jaccard_estimate_corrects_for_random_collisions():
    registers = make_sketches(
        (start, start + 1_000) for start in range(0, 600_000, 1_000)
    )
    sizes = np.full(300, 1_000)
    mean_collisions = (
        ((registers[:300, None] == registers[300:]) & (registers[300:] > 0))
        .sum(axis=2)
        .mean()
    )
    assert hyperminhash.expected_collisions(sizes[0], sizes[0]) == pytest.approx(
        mean_collisions, rel=0.1
    )
    assert (
        abs(
            hyperminhash.estimate_jaccard(
                registers[:300], sizes, registers[300:], sizes
            ).mean()
        )
        < 2e-5
    )


def test_connected_components_span_multiple_tasks(spark):
    rng = random.Random(0)
    chain = rng.sample(range(-40, 40), 80)
    edges = [
        *zip(chain, chain[1:]),
        *((100, node) for node in range(100, 160)),
        (7_000, 7_000),
        (300, 301),
        (300, 301),
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        make_df(spark, edges, EDGE_SCHEMA), links_per_task=30
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_large_group_is_linked_in_small_blocks_preserving_components(spark):
    positions = [0] * 150 + [1, 2, 3, 4] + [10, 11] + list(range(20, 80, 2))
    rows = [(7, 1_000 - 3 * i, position) for i, position in enumerate(positions)]
    members_df = make_df(spark, rows, "`group` bigint, id bigint, at int")

    def is_adjacent(block, left, right):
        assert len(block) < 80
        return (
            abs(block["at"].to_numpy()[left, None] - block["at"].to_numpy()[right]) <= 1
        )

    roots = reference_connected_components(
        range(1_000, 0, -3),
        build_spanning_edges(members_df, is_adjacent, lit(8), block_rows=20).collect(),
    )
    labels = [roots[1_000 - 3 * i] for i in range(len(positions))]
    assert (
        len(set(labels[:154])) == len(set(labels[154:156])) == 1
        and len(set(labels)) == 32
    )


@pytest.mark.parametrize(
    ("width", "percent", "block_rows"), [(3, 85, 512), (5, 80, 12)]
)
def test_duplicate_groups_match_brute_force(spark, width, percent, block_rows):
    base = prose(1, 150)
    passage = prose(2, 100)
    edit_chain = [prose(3, 120)]
    for seed in range(8):
        edit_chain.append(apply_random_edits(edit_chain[-1], seed, 2))
    words = [f"n{i}" for i in range(20 + width - 1)]
    threshold_texts = [
        " ".join(words[: len(words) - num_dropped])
        for num_dropped in (0, (100 - percent) // 5, 10)
    ]
    long_text = prose(4, 50_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "A  b",
        "a\nB",
        "É b",
        "é b",
        "b a",
        *threshold_texts,
        *edit_chain,
        *[base] * 20,
        *(apply_random_edits(base, seed, seed % 7) for seed in range(50)),
        *(f"{passage} {prose(100 + seed, 8 + seed)}" for seed in range(20)),
        long_text,
        apply_random_edits(long_text, 0, 50),
        f"{long_text[:150_000]} {prose(5, 25_000)}",
    ]
    random.Random(0).shuffle(texts)
    actual = collect_sorted_by_id(
        near_duplicate_groups(documents(spark, texts), width, percent / 100, block_rows)
    )
    assert actual == brute_force_duplicate_groups(texts, width, percent)


def test_rows_with_same_id_are_treated_as_one_document(spark):
    rows = [(1, "b"), (1, "b"), (1, "a"), (2, "b"), (3, "a"), (None, "a")]
    actual = collect_sorted_by_id(
        near_duplicate_groups(table(spark, "documents", rows))
    )
    assert actual == [(1, 1, 1, True), (2, 1, 1, False), (3, 1, 3, True)]
