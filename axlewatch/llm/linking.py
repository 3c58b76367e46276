"""Links similar members in groups of any size, without materializing all pairs or loading a large group in one task.

Each group is hash-partitioned into blocks of bounded size. A task compares the members of one block and emits only
a label for each: the first member of its connected component. A few *anchors* are replicated to every block of
their group and sorted first, so a large cluster of near-duplicates gets one label across blocks in linear time.
Members with the most frequent label need no further comparison with each other. Each block of the remaining,
*unmatched* members is then compared with every block of the group, so no connection is missed. Only that step is
quadratic, and only in the unmatched members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from axlewatch.llm.arrays import run_start_mask
from axlewatch.llm.components import min_reachable_nodes
from axlewatch.llm.frames import Columns, broadcast_if_small, map_batches
from axlewatch.session import materialize

# Takes a batch of members and two slices of it, and returns their pairwise boolean similarity matrix.
SimilarityPredicate = Callable[[pa.RecordBatch, slice, slice], np.ndarray]

BLOCK_ROWS = 512
BLOCK_BYTES = 2 * 2**20
_BLOCK_ROWS_PER_ANCHOR = 32
_ROWS_PER_BATCH = 8_192


def build_spanning_edges(
    members: DataFrame,
    is_similar: SimilarityPredicate,
    row_bytes: Column,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``(node, root)`` edges with the same connected components as all similar pairs within each group.

    ``members`` must have a ``group``, an ``id`` that is unique within the group, and the columns that
    ``is_similar`` reads. ``row_bytes`` is the size of those columns in each row.
    """
    load = least(lit(1.0), greatest(lit(1 / block_rows), row_bytes / BLOCK_BYTES))
    members = materialize(members.withColumn("load", load))
    large_groups = materialize(
        _count_required_blocks(members, "blocks").filter(col("blocks") > 1)
    )
    if large_groups.isEmpty():
        return _compare(
            members.selectExpr("*", "`group` AS tile", "false AS leading"), is_similar
        ).drop("group")

    members = members.join(broadcast_if_small(large_groups), "group", "left").fillna(
        {"blocks": 1}
    )
    is_anchor = (
        _hash_bucket(col("blocks") * min(_BLOCK_ROWS_PER_ANCHOR, block_rows)) == 0
    )
    block_ids = when(is_anchor, _all_buckets("blocks")).otherwise(
        array(_hash_bucket(col("blocks")))
    )
    block_members = members.select(
        "*", is_anchor.alias("leading"), explode(block_ids).alias("block")
    )
    labels = materialize(
        _compare(
            block_members.withColumn("tile", xxhash64("group", "block")), is_similar
        )
    )
    cross_block_labels = _compare(
        _build_unmatched_tiles(members.filter(col("blocks") > 1), labels, large_groups),
        is_similar,
        across=True,
    )
    return labels.unionByName(cross_block_labels).drop("group")


def _build_unmatched_tiles(
    members: DataFrame, labels: DataFrame, large_groups: DataFrame
) -> DataFrame:
    """Build tiles that pair each block of unmatched members (flagged ``leading``) with every block of their group."""
    labels = labels.join(broadcast_if_small(large_groups), "group", "semi")
    most_frequent_root = F.max(struct("count", "root"))["root"].alias("root")
    dominant_roots = materialize(
        labels.groupBy("group", "root").count().groupBy("group").agg(most_frequent_root)
    )
    matched = labels.join(
        broadcast_if_small(dominant_roots), ["group", "root"], "semi"
    ).withColumnRenamed("node", "id")
    unmatched = materialize(members.join(matched, ["group", "id"], "anti"))
    unmatched_block_counts = broadcast_if_small(
        materialize(_count_required_blocks(unmatched, "stray_blocks"))
    )

    def assign_block_pairs(
        df: DataFrame, count_col: str, other_count_col: str, leading: bool
    ) -> DataFrame:
        bucketed = df.join(unmatched_block_counts, "group").withColumn(
            f"in_{count_col}", _hash_bucket(col(count_col))
        )
        return bucketed.select(
            "*",
            explode(_all_buckets(other_count_col)).alias(f"in_{other_count_col}"),
            lit(leading).alias("leading"),
        )

    tiles = assign_block_pairs(unmatched, "stray_blocks", "blocks", True).unionByName(
        assign_block_pairs(members, "blocks", "stray_blocks", False)
    )
    return tiles.withColumn("tile", xxhash64("group", "in_stray_blocks", "in_blocks"))


def _count_required_blocks(members: DataFrame, output_col: str) -> DataFrame:
    return members.groupBy("group").agg(ceil(F.sum("load")).alias(output_col))


def _hash_bucket(num_buckets: Column) -> Column:
    return pmod(xxhash64("id"), num_buckets)


def _all_buckets(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)


def _compare(
    df: DataFrame, is_similar: SimilarityPredicate, across: bool = False
) -> DataFrame:
    """Label the connected components of each ``tile``. All pairs are compared unless ``across`` is set, which only
    compares the ``leading`` rows with the rest."""

    def label_tile(tile: pa.RecordBatch) -> np.ndarray:
        split = tile["leading"].true_count if across else 0
        left_idx, right_idx = np.nonzero(
            is_similar(tile, slice(split or None), slice(split, None))
        )
        ids = tile["id"].to_numpy()
        return np.stack(
            [
                tile["group"].to_numpy(),
                ids,
                ids[min_reachable_nodes(left_idx, split + right_idx, len(ids))],
            ]
        )

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer, buffered_rows = [], 0
        for tile in _rebatch_by_tile(batches):
            if not across or 0 < tile["leading"].true_count < len(tile):
                buffer.append(label_tile(tile))
                buffered_rows += len(tile)
            if buffered_rows >= _ROWS_PER_BATCH:
                yield dict(
                    zip(("group", "node", "root"), np.concatenate(buffer, axis=1))
                )
                buffer, buffered_rows = [], 0
        if buffer:
            yield dict(zip(("group", "node", "root"), np.concatenate(buffer, axis=1)))

    sorted_df = df.repartition("tile").sortWithinPartitions(
        "tile", desc("leading"), "id"
    )
    return map_batches(
        sorted_df, label_partition, "`group` bigint, node bigint, root bigint"
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches by ``tile``. Most tiles have two rows, too few to justify a JVM round trip per tile."""

    def iter_tile_runs() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch["tile"].to_numpy()
            for start, end in pairwise(
                [*np.flatnonzero(run_start_mask(keys)).tolist(), len(keys)]
            ):
                yield keys[start], batch.slice(start, end - start)

    for _, chunks in groupby(iter_tile_runs(), key=lambda run: run[0]):
        chunks = [chunk for _, chunk in chunks]
        yield chunks[0] if len(chunks) == 1 else pa.concat_batches(chunks)
