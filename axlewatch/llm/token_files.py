"""Read and write a corpus as compressed token ids, ordered by document id.

``FOLDER/blocks`` contains one file per shard, each covering a range of document ids. Each row is a range-coded
block of complete documents, along with their ids and lengths. ``FOLDER/shards`` stores the global token offset of
each shard. It is written last, so output without it is incomplete. The files are Parquet, whose writer commits
each file atomically on any storage backend, even when tasks are retried.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64, zeroifnull

from axlewatch.llm.arrays import as_lists, lengths_to_offsets
from axlewatch.llm.frames import (
    Columns,
    broadcast_if_small,
    map_batches,
    broadcast_worker_singleton,
    release_freed_memory,
    rebatch_by_text_size,
    select_texts,
)
from axlewatch.llm.range_coder import CorruptBlockError, decode_block, encode_block
from axlewatch.llm.text_encoder import TextEncoder

TOKENS_PER_BLOCK = 2**22

_SLICE_BYTES = 2 * 2**20
_BLOCK_SCHEMA = "shard int, skipped bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, coded binary"
_SHARD_SCHEMA = "shard int, shard_start bigint"
# Rows are several megabytes each, so the writer must check its buffer size after every row.
_BLOCK_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
}


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    block_ids: int = TOKENS_PER_BLOCK,
) -> None:
    """Tokenize each full ``text``, append ``end_id``, and write the token ids to a new ``folder``.

    Null texts are treated as empty and produce only ``end_id``. Rows with a null ``doc_id`` are dropped. Rows
    with a duplicate ``doc_id`` are all written, ordered by text hash. A block ends at the first document boundary
    at or after ``block_ids`` tokens. Empty input produces files with no blocks. No other columns are read, and
    the texts are shuffled once.
    """
    spark = docs.sparkSession
    get_encoder = broadcast_worker_singleton(
        spark, TextEncoder, Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize(batch: pa.RecordBatch) -> _DocumentBatch:
        ids, offsets = get_encoder().encode(batch["text"])
        return (
            batch["doc_id"].to_numpy(),
            np.diff(offsets) + 1,
            np.insert(ids, offsets[1:], end_id),
        )

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        shard = TaskContext.get().partitionId()
        token_offset = 0
        for doc_ids, lengths, ids in _iter_blocks(
            map(tokenize, rebatch_by_text_size(batches, _SLICE_BYTES)), block_ids
        ):
            release_freed_memory()
            row = {
                "shard": shard,
                "skipped": token_offset,
                "n_ids": len(ids),
                "doc_ids": doc_ids,
                "lengths": lengths,
            }
            yield {name: [value] for name, value in row.items()} | {
                "coded": [encode_block(ids)]
            }
            token_offset += len(ids)
            release_freed_memory()

    # Duplicate rows can be in any order. Adding the input partition id spreads a hot key across several shards.
    sort_keys = ["doc_id", "text_hash", "origin"]
    sorted_docs = (
        select_texts(docs.filter(col("doc_id").isNotNull()))
        .withColumns({"text_hash": xxhash64("text"), "origin": spark_partition_id()})
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    map_batches(sorted_docs, compress, _BLOCK_SCHEMA).write.options(
        **_BLOCK_WRITE_OPTIONS
    ).parquet(f"{folder}/blocks")

    # A single-partition window is safe here: it holds only one row per task of the write above.
    preceding_shards = (
        Window.partitionBy(lit(0))
        .orderBy("shard")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    shards = (
        spark.read.schema(_BLOCK_SCHEMA)
        .parquet(f"{folder}/blocks")
        .groupBy("shard")
        .agg(F.sum("n_ids").alias("n_ids"))
    )
    shard_offsets = shards.select(
        "shard", zeroifnull(F.sum("n_ids").over(preceding_shards)).alias("shard_start")
    )
    shard_offsets.write.parquet(f"{folder}/shards")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document with ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.
    A corrupt block fails the job."""
    return _decode_token_files(spark, folder, "ids", "array<int>", as_lists)


def read_token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``read_token_files``, but return ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit integers."""

    def compute_checksums(ids: np.ndarray, offsets: np.ndarray) -> list[int]:
        return [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets.tolist())]

    return _decode_token_files(spark, folder, "ids_crc32", "bigint", compute_checksums)


# Document ids, document lengths and concatenated token ids.
_DocumentBatch = tuple[np.ndarray, np.ndarray, np.ndarray]


def _iter_blocks(
    batches: Iterable[_DocumentBatch], block_ids: int
) -> Iterator[_DocumentBatch]:
    doc_ids = np.empty(0, np.int64)
    lengths = np.empty(0, np.int64)
    ids = np.empty(0, np.int32)
    for batch in batches:
        doc_ids, lengths, ids = map(np.concatenate, zip((doc_ids, lengths, ids), batch))
        while len(ids) >= block_ids:
            offsets = lengths_to_offsets(lengths)
            n_docs = offsets.searchsorted(block_ids)
            yield doc_ids[:n_docs], lengths[:n_docs], ids[: offsets[n_docs]]
            doc_ids = doc_ids[n_docs:]
            lengths = lengths[n_docs:]
            ids = ids[offsets[n_docs] :]
    if len(ids):
        yield doc_ids, lengths, ids


def _decode_token_files(
    spark: SparkSession,
    folder: str,
    output_col: str,
    data_type: str,
    transform: Callable[[np.ndarray, np.ndarray], object],
) -> DataFrame:
    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start, doc_ids, lengths, encoded in zip(*batch.columns):
                ids = decode_block(encoded.as_py())
                offsets = lengths_to_offsets(lengths.values.to_numpy())
                if offsets[-1] != len(ids):
                    raise CorruptBlockError(
                        "the lengths of a block's documents do not add up to its ids"
                    )
                metadata = {
                    "doc_id": doc_ids.values,
                    "start": start.as_py() + offsets[:-1],
                    "n_tokens": lengths.values,
                }
                yield metadata | {output_col: transform(ids, offsets)}

    shard_offsets = broadcast_if_small(
        spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")
    )
    blocks = (
        spark.read.schema(_BLOCK_SCHEMA)
        .parquet(f"{folder}/blocks")
        .join(shard_offsets, "shard")
    )
    with_offsets = blocks.select(
        (col("shard_start") + col("skipped")).alias("start"),
        "doc_ids",
        "lengths",
        "coded",
    )
    return map_batches(
        with_offsets,
        decompress,
        f"doc_id bigint, start bigint, n_tokens bigint, {output_col} {data_type}",
    )
