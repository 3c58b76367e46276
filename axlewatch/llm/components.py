"""Connected components of a graph stored as an edge table.

Each iteration contracts the edges within a partition to stars, then points every edge at its root's parent.
Edges are partitioned by their larger endpoint, so the root of a huge star is not a hot key. Every iteration is
materialized to shared storage, and only counts reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from axlewatch.llm.frames import Columns, map_batches
from axlewatch.operators.lookup import lookup_join
from axlewatch.session import materialize

EDGES_PER_TASK = 1_000_000
EDGE_SCHEMA = "node bigint, root bigint"


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given undirected edges between ``node`` and ``root``, return each ``node`` with the minimum id in its component
    as ``root``. Roots have no row of their own. Self-loops and duplicate edges are ignored.
    """
    endpoints = greatest("node", "root").alias("node"), least("node", "root").alias(
        "root"
    )
    edges = materialize(
        edges.filter(col("node") != col("root")).select(*endpoints).distinct()
    )
    while _has_unresolved_roots(edges):
        num_edges = edges.count()
        partitioned = edges.repartition(math.ceil(num_edges / links_per_task), "node")
        stars = materialize(map_batches(partitioned, _contract_edges, EDGE_SCHEMA))
        parents = stars.groupBy("node").agg(F.min("root")).toDF("root", "parent")
        with_parents = lookup_join(
            stars, parents, "root", spread_by="node", lookup_bytes=16 * num_edges
        )
        edges = materialize(
            with_parents.select(
                "node", coalesce("parent", "root").alias("root")
            ).distinct()
        )
    return edges


def min_reachable_nodes(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the minimum node reachable from each of ``range(num_nodes)`` over undirected ``(src, dst)`` edges."""
    root = np.arange(num_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != (grandparent := root[root])).any():
            root = grandparent
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    return root


def _has_unresolved_roots(edges: DataFrame) -> bool:
    """Return whether any node has multiple roots, or any root has a root of its own."""
    roles = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (id, as_node, as_root)"
    )
    return (
        not roles.groupBy("id")
        .agg((F.sum("as_node") + F.max("as_root")).alias("uses"))
        .filter("uses > 1")
        .isEmpty()
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    if endpoints := [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]:
        ids, inverse = np.unique(np.concatenate(endpoints, axis=1), return_inverse=True)
        roots = ids[min_reachable_nodes(*inverse.reshape(2, -1), len(ids))]
        yield {"node": ids[ids != roots], "root": roots[ids != roots]}
