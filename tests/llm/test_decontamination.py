"""Tests for benchmark contamination detection against a brute-force sliding-window scan. The benchmark is synthetic."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from axlewatch.llm import decontamination
from axlewatch.llm.decontamination import (
    HAMMING_RADIUS,
    SIMILARITY_THRESHOLD,
    BenchmarkIndex,
    contamination_report,
    find_leaks,
)
from axlewatch.llm.hamming_index import HammingIndex
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    prose,
    table,
)

BENCHMARK_ITEMS = [prose(1000 + length, length) for length in (5, 14, 30, 31, 59, 120)]


def get_weighted_shingles(text):
    hashes, weights, _ = decontamination.weighted_shingles(pa.array([text]), 5)
    return list(zip(hashes.tolist(), weights.tolist()))


def weight(shingle_counts):
    return sum(
        shingle_weight * count for (_, shingle_weight), count in shingle_counts.items()
    )


def reference_simhash(shingle_counts):
    return [
        sum(
            shingle_weight if shingle_hash >> bit & 1 else -shingle_weight
            for shingle_hash, shingle_weight in shingle_counts.elements()
        )
        > 0
        for bit in range(64)
    ]


def brute_force_best_match(text, item):
    shingles = get_weighted_shingles(text)
    target = Counter(get_weighted_shingles(item))
    matches = []
    for start in range(max(len(shingles) - target.total(), 0) + 1):
        window = Counter(shingles[start : start + target.total()])
        if (
            similarity := weight(window & target) / weight(window | target)
        ) >= SIMILARITY_THRESHOLD:
            distance = sum(
                window_bit != target_bit
                for window_bit, target_bit in zip(
                    reference_simhash(window), reference_simhash(target)
                )
            )
            matches += [(-similarity, start, distance)] * (distance <= HAMMING_RADIUS)
    return min(matches, default=None)


@pytest.mark.parametrize("radius", [0, 5, 6, 17])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(2**64, size=150, dtype=np.uint64).repeat(2)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: radius + i % 2])
        for i in range(300)
    ]
    queries = fingerprints ^ np.array(flip_masks, np.uint64)
    pairwise_distances = np.bitwise_count(queries[:, None] ^ fingerprints)
    query_indices, match_indices, distances = HammingIndex(fingerprints, radius).search(
        queries
    )
    assert (
        np.array_equal(
            [query_indices, match_indices], np.nonzero(pairwise_distances <= radius)
        )
        and len(query_indices) >= 300
    )
    assert (distances == pairwise_distances[query_indices, match_indices]).all()


def test_pruned_and_chunked_window_search_matches_brute_force(monkeypatch):
    monkeypatch.setattr(decontamination, "_WINDOWS_AT_ONCE", 37)
    monkeypatch.setattr(decontamination, "_SHINGLES_AT_ONCE", 100)
    texts = [
        f"{prose(num_edits, 9)} {apply_random_edits(item, 1, num_edits)} {prose(7, 20)}"
        for item in BENCHMARK_ITEMS
        for num_edits in range(4)
    ]
    texts += [
        " ".join(BENCHMARK_ITEMS),
        " ".join(BENCHMARK_ITEMS[5].split()[:110]),
        f"{BENCHMARK_ITEMS[2]} {BENCHMARK_ITEMS[2]}",
        "",
        prose(3, 50),
    ]
    index = BenchmarkIndex(
        pa.table({"item_id": range(len(BENCHMARK_ITEMS)), "text": BENCHMARK_ITEMS}),
        5,
        SIMILARITY_THRESHOLD,
        HAMMING_RADIUS,
    )
    text_indices, leaks = index.best_windows(pa.array(texts))
    actual = dict(
        zip(
            zip(text_indices, leaks["item_id"]),
            zip(-leaks["similarity"], leaks["first_word"], leaks["distance"]),
        )
    )
    expected = {
        (text_index, item_id): best_match
        for text_index, text in enumerate(texts)
        for item_id, item in enumerate(BENCHMARK_ITEMS)
        if (best_match := brute_force_best_match(text, item))
    }
    assert actual == expected and any(
        -1 < best_match[0] for best_match in expected.values()
    )


@pytest.mark.parametrize("part_bytes", [decontamination.PART_BYTES, 1_500])
def test_detects_reformatted_and_embedded_items_without_flagging_edge_cases(
    spark, part_bytes
):
    reformatted_item = " |\n".join(
        f"“{word.upper()},”" for word in BENCHMARK_ITEMS[1].split()
    )
    contaminated_rows = [
        (20, reformatted_item),
        (21, f"{prose(1, 100_000)} {BENCHMARK_ITEMS[4]}"),
        *[(22, BENCHMARK_ITEMS[0])] * 2,
        (None, BENCHMARK_ITEMS[2]),
    ]
    truncated_item = " ".join(BENCHMARK_ITEMS[4].split()[:30])
    docs_df = table(
        spark,
        "documents",
        [*enumerate([*EDGE_CASE_TEXTS, truncated_item]), *contaminated_rows],
    )
    edge_case_items = [
        (1, BENCHMARK_ITEMS[1]),
        (7, BENCHMARK_ITEMS[0]),
        (8, None),
        (9, ""),
        (10, "x"),
        (None, truncated_item),
    ]
    leaks_df = find_leaks(
        docs_df,
        table(spark, "benchmark", [*enumerate(BENCHMARK_ITEMS), *edge_case_items]),
        part_bytes=part_bytes,
    )
    assert leaks_df.filter("doc_id = 21").collect() == [(21, 4, 100_000, 59, 0, 1.0)]
    report = collect_sorted_by_id(contamination_report(docs_df, leaks_df))
    assert [row[1:] for row in report[:-5]] == [(False, [], 0)] * (
        len(EDGE_CASE_TEXTS) + 1
    )
    assert [row.item_ids for row in report[-5:]] == [[1], [4], [0, 7], [0, 7], [2]]


def test_empty_benchmark_produces_no_leaks(spark):
    assert find_leaks(
        documents(spark, BENCHMARK_ITEMS), table(spark, "benchmark", [])
    ).isEmpty()
