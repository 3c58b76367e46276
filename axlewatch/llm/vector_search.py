"""Exact top-k maximum inner product search over a distributed M-tree.

The root page holds a bounded number of routing vectors and is broadcast. All other pages are stored in a
materialized table, partitioned into subtrees of bounded size; a skewed routing vector is split across several.
Each query first searches one subtree of its nearest routing vector. The k-th score found there bounds its search
radius, and the query is then routed only to the other subtrees whose covering radius overlaps that search radius.
Each task processes one subtree and one query block, and returns at most k rows per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    coalesce,
    col,
    desc,
    explode,
    floor,
    inline,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from axlewatch.functions.core import json_literal, with_pushdown_barrier
from axlewatch.llm.arrays import as_lists, lengths_to_offsets, matrix_to_list_array
from axlewatch.llm.frames import Columns, map_batches, deduplicate_by_key
from axlewatch.llm.mtree import (
    NO_SCORE,
    PAGE_ENTRIES,
    SubtreeEntries,
    Sphere,
    best_first_search,
    bulk_load,
    pairwise_distances,
)
from axlewatch.operators.ordering import top_per_group
from axlewatch.session import materialize

# Target sizes, in vector components, of the root page, a subtree and a query block.
ROOT_VALUES = 2**20
SUBTREE_VALUES = 2**19
BLOCK_VALUES = 2**18

_MAX_DISTANCES_PER_BATCH = 2**21
_MAX_TASKS = 50_000
_VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"
_PAGE_SCHEMA = f"subtree bigint, page bigint, child bigint, radius double, parent_distance double, {_VECTOR_SCHEMA}"


def quantize(embeddings: DataFrame, scale: float) -> DataFrame:
    """Quantize each ``embedding`` to the integers ``floor(scale * x)`` and return ``vec_id`` and ``vector``.

    Rows are dropped if the id or embedding is null, a component is null or non-finite, or the squared norm
    overflows 64 bits. Rows are deduplicated by id, keeping the greatest vector. No other columns are read.
    """
    scaled = transform("embedding", lambda component: component.cast("double") * scale)
    scaled_df = embeddings.select(
        col("vec_id").cast("bigint"), with_pushdown_barrier(scaled).alias("scaled")
    )
    # This comparison also filters out null and NaN.
    is_valid = _squared_norm("scaled") < 0.999 * 2.0**63
    vectors = scaled_df.filter(is_valid).select(
        "vec_id", transform("scaled", lambda value: floor(value)).alias("vector")
    )
    return deduplicate_by_key(materialize(vectors), "vec_id", ["vector"])


@dataclass(frozen=True)
class MTreeIndex:
    """A distributed M-tree index. The root page consists of the lifted routing vectors (``routers``), their covering
    ``radii`` and their subtree id offsets (``subtrees``). All other pages are stored in ``pages``.
    """

    sphere: Sphere
    routers: np.ndarray
    radii: np.ndarray
    subtrees: list[int]
    pages: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        subtree_values: int = SUBTREE_VALUES,
        capacity: int = PAGE_ENTRIES,
    ) -> MTreeIndex:
        """Build an index over the output of ``quantize``. Shorter vectors are zero-padded."""
        max_aggs = F.max(_squared_norm("vector")), F.max(F.size("vector"))
        count, max_squared_norm, width = vectors.agg(F.count("*"), *max_aggs).first()
        sphere = Sphere(max_squared_norm or 1.0, width or 1)
        rows_per_subtree = max(1, subtree_values // sphere.width)
        sample_size = max(
            1, min(math.ceil(count / rows_per_subtree), ROOT_VALUES // sphere.width)
        )
        sample = (
            vectors.orderBy(xxhash64("vec_id"))
            .limit(sample_size)
            .toArrow()["vector"]
            .combine_chunks()
        )
        routers = sphere.lift(
            np.unique(_to_matrix(sample, sphere), axis=0)
            if count
            else np.zeros((1, sphere.width))
        )
        broadcast_routers = vectors.sparkSession.sparkContext.broadcast(routers)

        def assign_routers(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in _slice_batches(batches, len(broadcast_routers.value)):
                distances = pairwise_distances(
                    sphere.lift(_to_matrix(batch["vector"], sphere)),
                    broadcast_routers.value,
                )
                assignments = {
                    "router": distances.argmin(axis=1),
                    "distance": distances.min(axis=1),
                }
                yield {
                    "vec_id": batch["vec_id"],
                    "vector": batch["vector"],
                    **assignments,
                }

        def build_subtree(table: pa.Table) -> pa.Table:
            table = table.sort_by("vec_id")
            matrix = _to_matrix(table["vector"].combine_chunks(), sphere)
            tree = bulk_load(
                table["vec_id"].to_numpy(),
                matrix,
                table["distance"].to_numpy(),
                sphere,
                capacity,
            )
            columns = tree._replace(vector=matrix_to_list_array(tree.vector))._asdict()
            return pa.table(
                {"subtree": pa.repeat(table["subtree"][0], len(tree.page)), **columns}
            )

        routed_df = materialize(
            map_batches(
                vectors,
                assign_routers,
                f"{_VECTOR_SCHEMA}, router int, distance double",
            )
        )
        sizes = np.zeros(len(routers))
        radii = np.zeros(len(routers))
        for router, size, radius in (
            routed_df.groupBy("router").agg(F.count("*"), F.max("distance")).collect()
        ):
            sizes[router], radii[router] = size, radius
        offsets = lengths_to_offsets(
            np.ceil(sizes / rows_per_subtree).clip(1).astype(int)
        ).tolist()
        start, end = _subtree_range(offsets)
        assigned_df = routed_df.withColumn(
            "subtree", start + pmod(xxhash64("vec_id"), end - start)
        )
        return cls(
            sphere,
            routers,
            radii,
            offsets,
            materialize(
                assigned_df.groupBy("subtree").applyInArrow(build_subtree, _PAGE_SCHEMA)
            ),
        )

    def search(
        self, queries: DataFrame, k: int, block_values: int = BLOCK_VALUES
    ) -> DataFrame:
        """Return up to ``k`` matches per query, by descending inner product, as ``query_id``, ``rank`` (1-based),
        ``vec_id`` and ``score``. ``queries`` must also be the output of ``quantize``.

        Ties are broken by ascending ``vec_id``, and the vector with the query's own id is excluded. The result is
        empty if the index or ``queries`` is empty.
        """
        queries = queries.select(
            col("vec_id").alias("query_id"), "vector", lit(NO_SCORE).alias("floor")
        )
        count, max_squared_norm = queries.agg(
            F.count("*"), F.max(_squared_norm("vector"))
        ).first()
        sphere = self.sphere._replace(squared_query=max_squared_norm or 0.0)
        num_blocks = max(1, math.ceil(count * sphere.width / block_values))
        start, end = _subtree_range(self.subtrees)

        initial_subtree = start + pmod(xxhash64("query_id"), end - start)
        initial_probes = materialize(
            self._route(queries, sphere, only_nearest=True).withColumn(
                "subtree", initial_subtree
            )
        )
        initial_matches = materialize(
            self._visit(initial_probes, sphere, k, num_blocks)
        )
        kth_scores = initial_matches.groupBy("query_id").agg(
            when(F.count("*") == k, F.min("score")).alias("kth")
        )
        bounded_queries = initial_probes.join(kth_scores, "query_id", "left").select(
            "query_id",
            "vector",
            coalesce("kth", "floor").alias("floor"),
            col("subtree").alias("home"),
        )
        other_subtrees = explode(array_remove(sequence(start, end - 1), col("home")))
        other_probes = self._route(
            bounded_queries, sphere, only_nearest=False
        ).withColumn("subtree", other_subtrees)
        other_matches = self._visit(other_probes, sphere, k, num_blocks)
        top_k = top_per_group(
            initial_matches.unionByName(other_matches),
            ["query_id"],
            [desc("score"), col("vec_id")],
            k,
            "rank",
        )
        return top_k.select("query_id", "rank", "vec_id", "score")

    def _route(
        self, queries: DataFrame, sphere: Sphere, only_nearest: bool
    ) -> DataFrame:
        """Pair each query with its nearest ``router``, or all that overlap its search radius, and add ``distance``."""
        broadcast_root = queries.sparkSession.sparkContext.broadcast(
            (self.routers, self.radii)
        )

        def select_routers(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            routers, radii = broadcast_root.value
            for batch in _slice_batches(batches, len(routers)):
                points = sphere.lay(_to_matrix(batch["vector"], sphere))
                distances = pairwise_distances(points, routers)
                if only_nearest:
                    mask = np.arange(len(routers)) == distances.argmin(
                        axis=1, keepdims=True
                    )
                else:
                    mask = (
                        distances - radii
                        <= sphere.reach(points, batch["floor"].to_numpy())[:, None]
                    )
                routes = pa.StructArray.from_arrays(
                    [np.nonzero(mask)[1], distances[mask]], ["router", "distance"]
                )
                yield dict(
                    zip(batch.column_names, batch.columns),
                    visits=as_lists(routes, lengths_to_offsets(mask.sum(axis=1))),
                )

        schema = f"{queries.schema.toNullable().toDDL()}, visits array<struct<router int, distance double>>"
        return map_batches(queries, select_routers, schema).select(
            *queries.columns, inline("visits")
        )

    def _visit(
        self, probes: DataFrame, sphere: Sphere, k: int, num_blocks: int
    ) -> DataFrame:
        """Search each ``subtree`` with the queries routed to it, replicating its pages per non-empty query block."""

        def search_subtree(page_table: pa.Table, query_table: pa.Table) -> pa.Table:
            matches = [np.empty(0, np.int64)] * 3
            if len(page_table):
                page_table = page_table.sort_by("page")
                vectors, queries = (
                    _to_matrix(table["vector"].combine_chunks(), sphere)
                    for table in (page_table, query_table)
                )
                tree = SubtreeEntries(
                    *[
                        page_table[name].to_numpy()
                        for name in SubtreeEntries._fields[:-1]
                    ],
                    vectors,
                )
                query_ids, router_distances, min_scores = (
                    query_table[name].to_numpy()
                    for name in ("query_id", "distance", "floor")
                )
                matches = best_first_search(
                    tree, sphere, query_ids, queries, router_distances, min_scores, k
                )
            return pa.table(list(matches), ["query_id", "vec_id", "score"])

        group_keys = ["subtree", "block"]
        probes = materialize(
            probes.withColumn("block", pmod(F.hash("query_id"), lit(num_blocks)))
        )
        pages = self.pages.join(
            materialize(probes.select(*group_keys).distinct()), "subtree"
        )
        # Each (subtree, block) group is small but compute-heavy, so derive the partition count from the group count.
        num_partitions = min(self.subtrees[-1] * num_blocks, _MAX_TASKS)
        pages, probes = (
            df.repartition(num_partitions, *group_keys).groupBy(*group_keys)
            for df in (pages, probes)
        )
        return pages.cogroup(probes).applyInArrow(
            search_subtree, "query_id bigint, vec_id bigint, score bigint"
        )


def _squared_norm(vector_col: str) -> Column:
    return aggregate(vector_col, lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _subtree_range(offsets: list[int]) -> tuple[Column, Column]:
    """Return the start (inclusive) and end (exclusive) subtree ids for a row's ``router``."""
    offset_array = json_literal(offsets, "array<bigint>")
    return offset_array[col("router")], offset_array[col("router") + 1]


def _to_matrix(vectors: pa.ListArray, sphere: Sphere) -> np.ndarray:
    """Zero-pad or truncate vectors to the index width. Truncated components would only be multiplied by zero."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=sphere.width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, : sphere.width]


def _slice_batches(
    batches: Iterator[pa.RecordBatch], num_routers: int
) -> Iterator[pa.RecordBatch]:
    slice_size = max(1, _MAX_DISTANCES_PER_BATCH // num_routers)
    return (
        batch.slice(start, slice_size)
        for batch in batches
        for start in range(0, len(batch), slice_size)
    )
