"""Tests for M-tree search against brute-force inner product search."""

from operator import mul

import numpy as np
import pytest

from axlewatch.llm import mtree
from axlewatch.llm.vector_search import MTreeIndex, quantize
from tests.llm.support import table


def make_clustered_vectors(count, dim=4):
    rng = np.random.default_rng(count)
    centroids = rng.normal(size=(12, dim))
    centroids *= 500 / np.linalg.norm(centroids, axis=1, keepdims=True)
    return (
        centroids[rng.integers(12, size=count)] + rng.normal(0, 20, (count, dim))
    ).astype(np.int64)


def brute_force_top_k(queries, vectors, k):
    results = []
    for query_id, query in sorted(queries.items()):
        candidates = [
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], 1)
        ]
    return results


def make_quantized_embeddings(spark, vectors):
    return quantize(
        table(
            spark,
            "embeddings",
            [(vec_id, list(map(float, vector))) for vec_id, vector in vectors.items()],
        ),
        1,
    )


def test_radii_cover_subtrees_and_search_prunes_most_inner_products(monkeypatch):
    vectors = make_clustered_vectors(3_000)
    sphere = mtree.Sphere(float((vectors**2).sum(axis=1).max()), 4)
    ids = np.arange(len(vectors))
    pivot = sphere.lift(vectors[:1])
    tree = mtree.bulk_load(
        ids,
        vectors,
        mtree.pairwise_distances(pivot, sphere.lift(vectors))[0],
        sphere,
        16,
    )

    def get_leaf_entries(page):
        entries = np.flatnonzero(tree.page == page)
        return (
            entries
            if tree.child[entries[0]] == mtree.NO_CHILD
            else np.concatenate(list(map(get_leaf_entries, tree.child[entries])))
        )

    assert sorted(tree.vec_id[get_leaf_entries(0)]) == list(ids)
    for entry in np.flatnonzero(tree.child != mtree.NO_CHILD):
        distances = mtree.pairwise_distances(
            sphere.lift(tree.vector[[entry]]), sphere.lift(tree.vector)
        )[0]
        child_mask = tree.page == tree.child[entry]
        assert (
            distances[get_leaf_entries(tree.child[entry])].max()
            <= tree.radius[entry] + sphere.slack
        )
        assert distances[child_mask] == pytest.approx(
            tree.parent_distance[child_mask], abs=sphere.slack
        )

    product_blocks = []
    original_products = mtree.Sphere.products
    monkeypatch.setattr(
        mtree.Sphere,
        "products",
        lambda *args: product_blocks.append(original_products(*args))
        or product_blocks[-1],
    )
    pivot_distances = mtree.pairwise_distances(pivot, sphere.lay(vectors[:40]))[0]
    actual = mtree.best_first_search(
        tree,
        sphere,
        ids[:40],
        vectors[:40],
        pivot_distances,
        np.full(40, mtree.NO_SCORE),
        5,
    )
    expected = brute_force_top_k(
        dict(enumerate(vectors[:40].tolist())), dict(enumerate(vectors.tolist())), 5
    )
    assert list(zip(*actual)) == [
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    ]
    assert sum(block.size for block in product_blocks) < 0.2 * 40 * len(vectors)


def test_partitioned_search_returns_exact_top_k_and_breaks_ties_by_lowest_id(spark):
    rows = [
        *make_clustered_vectors(200).tolist(),
        *[[300, 300, 0, 0]] * 100,
        [0, 0, 0, 0],
        [],
        [7],
        [-900, 5, 5, 5],
    ]
    vectors = dict(zip(np.random.default_rng(0).permutation(len(rows)).tolist(), rows))
    queries = {
        **dict(list(vectors.items())[::-1][:30]),
        **dict(list(vectors.items())[:20]),
        999: [1, -2, 3, 4, 5],
    }
    index = MTreeIndex.build(
        make_quantized_embeddings(spark, vectors), subtree_values=4 * 50, capacity=8
    )
    actual = index.search(
        make_quantized_embeddings(spark, queries), 7, block_values=4 * 30
    ).collect()
    assert sorted(actual) == brute_force_top_k(queries, vectors, 7)
    assert (
        index.pages.filter("child < 0")
        .groupBy("subtree")
        .count()
        .agg({"count": "max"})
        .first()[0]
        < 75
    )


def test_large_scores_are_exact_and_k_may_exceed_index_size(spark):
    vectors = {0: [2**30, 1], 1: [2**30, 2], 2: [2**30, 3], 3: [-(2**30), 1]}
    embeddings_df = make_quantized_embeddings(spark, vectors)
    assert sorted(
        MTreeIndex.build(embeddings_df).search(embeddings_df, 20).collect()
    ) == brute_force_top_k(vectors, vectors, 20)


def test_quantize_drops_invalid_embeddings(spark):
    invalid_embeddings = [
        None,
        [None, 1.0],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1e30, 1.0],
    ]
    rows = [
        *enumerate(invalid_embeddings),
        (None, [1.0, 1.0]),
        (8, [-0.001, 0.5]),
        (8, [-0.001, 0.5]),
        (8, [-1.0, 0.0]),
    ]
    assert quantize(table(spark, "embeddings", rows), 64).collect() == [(8, [-1, 32])]
