"""Bulk loading and batched best-first search for one subtree of an M-tree (Ciaccia, Patella and Zezula, 1997).

The inner product is not a metric, so vectors are lifted onto a sphere with one extra coordinate. A larger inner
product then corresponds to a smaller Euclidean distance (Bachrach et al., 2014). Distances are used only for
pruning, with a tolerance for rounding error; ranking uses exact integer scores.
"""

from __future__ import annotations

import heapq
import math
from typing import NamedTuple

import numpy as np

from axlewatch.llm.arrays import concat_ranges, run_start_mask

PAGE_ENTRIES = 128
NO_CHILD = -1
NO_SCORE = 1 - 2**63
_FAN_OUT = 16


class Sphere(NamedTuple):
    """Transform from maximum inner product search to Euclidean nearest neighbor search.

    Holds the maximum squared norm and dimension of a table's integer vectors, and the maximum squared query norm.
    """

    squared_radius: float
    width: int
    squared_query: float = 0.0

    @property
    def slack(self) -> float:
        """Upper bound on the rounding error in a sum of a few distances."""
        return 1e-5 * math.sqrt(self.squared_radius + self.squared_query)

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        coords = vectors.astype(np.float64)
        return np.column_stack(
            [coords, np.sqrt((self.squared_radius - (coords**2).sum(axis=1)).clip(0))]
        )

    def lay(self, queries: np.ndarray) -> np.ndarray:
        """Embed queries in the lifted space by appending a zero coordinate."""
        return np.pad(queries.astype(np.float64), ((0, 0), (0, 1)))

    def reach(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return the search radius around each embedded query that covers all vectors with at least the given score."""
        return (
            np.sqrt(
                ((queries**2).sum(axis=1) + self.squared_radius - 2.0 * scores).clip(0)
            )
            + self.slack
        )

    def products(self, queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        exact_dtype = (
            np.float64
            if max(self.squared_radius, self.squared_query) < 2**52
            else np.int64
        )
        return (queries.astype(exact_dtype) @ vectors.astype(exact_dtype).T).astype(
            np.int64
        )


def pairwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.sqrt(
        (
            (points**2).sum(axis=1)[:, None]
            + (others**2).sum(axis=1)
            - 2 * points @ others.T
        ).clip(0)
    )


class SubtreeEntries(NamedTuple):
    """The entries of a subtree, sorted by page; page 0 is the root.

    Each entry stores a vector and its distance to the page's routing vector. Routing entries also store a ``child``
    page and the covering ``radius`` of all vectors below it.
    """

    page: np.ndarray
    child: np.ndarray
    radius: np.ndarray
    parent_distance: np.ndarray
    vec_id: np.ndarray
    vector: np.ndarray


def bulk_load(
    ids: np.ndarray,
    vectors: np.ndarray,
    root_dists: np.ndarray,
    sphere: Sphere,
    capacity: int,
) -> SubtreeEntries:
    """Build a subtree top-down, splitting overfull pages by assigning each vector to the nearest sampled pivot."""
    points = sphere.lift(vectors)
    pages = [(np.arange(len(ids)), root_dists)]
    entries = []
    for page, (members, parent_dists) in enumerate(pages):
        count = len(members)
        if count <= capacity:
            entries.append(
                (
                    np.full(count, page),
                    np.full(count, NO_CHILD),
                    np.zeros(count),
                    parent_dists,
                    members,
                )
            )
            continue
        pivots = np.linspace(
            0,
            count - 1,
            min(_FAN_OUT, capacity, math.ceil(count / capacity) + 1),
            dtype=int,
        )
        pivot_dists = pairwise_distances(points[members], points[members[pivots]])
        nearest = pivot_dists.argmin(axis=1)
        for pivot_idx in np.unique(nearest):
            assigned = np.flatnonzero(nearest == pivot_idx)
            assigned = assigned[
                np.argsort(pivot_dists[assigned, pivot_idx], kind="stable")
            ]
            # Cap each child at about half the vectors, so the tree stays shallow even if they are all identical.
            for chunk in np.array_split(assigned, math.ceil(2 * len(assigned) / count)):
                dists = pivot_dists[chunk, pivot_idx]
                pivot = pivots[pivot_idx]
                entries.append(
                    (
                        [page],
                        [len(pages)],
                        [dists.max()],
                        [parent_dists[pivot]],
                        [members[pivot]],
                    )
                )
                pages.append((members[chunk], dists))
    *layout, indices = map(np.concatenate, zip(*entries))
    return SubtreeEntries(*layout, ids[indices], vectors[indices])


def best_first_search(
    tree: SubtreeEntries,
    sphere: Sphere,
    query_ids: np.ndarray,
    queries: np.ndarray,
    root_dists: np.ndarray,
    min_scores: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``(query id, vec_id, score)`` for each query's top ``k`` vectors that meet its minimum score.

    Self-matches are excluded. A priority queue holds pages with their active queries, and the page with the
    smallest lower bound is visited next. Entries are pruned when the triangle inequality on the stored distances
    puts them outside a query's search radius.
    """
    points = sphere.lay(queries)
    top_k = _TopK(len(query_ids), k, min_scores)
    search_radii = sphere.reach(points, top_k.floors)
    queue = [(0.0, 0, np.inf, np.arange(len(query_ids)), root_dists)]
    while queue:
        _, page, radius, active, parent_dists = heapq.heappop(queue)
        in_range = parent_dists - radius <= search_radii[active]
        active = active[in_range]
        parent_dists = parent_dists[in_range]
        entries = np.arange(*tree.page.searchsorted([page, page + 1]))
        lower_bounds = (
            np.abs(parent_dists[:, None] - tree.parent_distance[entries])
            - tree.radius[entries]
        )
        is_candidate = lower_bounds <= search_radii[active, None]
        active = active[is_candidate.any(axis=1)]
        entries = entries[is_candidate.any(axis=0)]
        if not len(entries):
            continue
        if tree.child[entries[0]] == NO_CHILD:
            scores = sphere.products(queries[active], tree.vector[entries])
            not_self = query_ids[active, None] != tree.vec_id[entries]
            row, column = np.nonzero(not_self & (scores >= top_k.floors[active, None]))
            updated = top_k.offer(
                active[row], tree.vec_id[entries[column]], scores[row, column]
            )
            search_radii[updated] = sphere.reach(points[updated], top_k.floors[updated])
            continue
        for entry, dists in zip(
            entries,
            pairwise_distances(sphere.lift(tree.vector[entries]), points[active]),
        ):
            child_bounds = dists - tree.radius[entry]
            if (overlaps := child_bounds <= search_radii[active]).any():
                queue_item = (
                    tree.child[entry],
                    tree.radius[entry],
                    active[overlaps],
                    dists[overlaps],
                )
                heapq.heappush(queue, (child_bounds[overlaps].min(), *queue_item))
    query_idx, rank = np.nonzero(top_k.scores > NO_SCORE)
    return (
        query_ids[query_idx],
        top_k.ids[query_idx, rank],
        top_k.scores[query_idx, rank],
    )


class _TopK:
    """Running top ``k`` vectors per query, with the minimum score a new candidate must meet."""

    def __init__(self, num_queries: int, k: int, min_scores: np.ndarray):
        self.ids = np.zeros((num_queries, k), np.int64)
        self.scores = np.full((num_queries, k), NO_SCORE)
        self.floors = min_scores.copy()

    def offer(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Merge in candidates, which must be sorted by query index, and return their distinct query indices."""
        updated = query_idx[run_start_mask(query_idx)]
        k = self.ids.shape[1]
        query_idx = np.concatenate([updated.repeat(k), query_idx])
        ids = np.append(self.ids[updated], ids)
        scores = np.append(self.scores[updated], scores)
        order = np.lexsort((ids, -scores, query_idx))
        top_idx = order[
            concat_ranges(
                query_idx[order].searchsorted(updated), np.full(len(updated), k)
            )
        ].reshape(-1, k)
        self.ids[updated], self.scores[updated] = ids[top_idx], scores[top_idx]
        self.floors[updated] = np.maximum(
            self.floors[updated], self.scores[updated, -1]
        )
        return updated
