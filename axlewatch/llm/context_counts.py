"""Nibble counts for every context in a corpus, in a sharded table whose shard count grows with the corpus.

Each shard (the ``slab`` column) holds one range of ``bit_mixer`` cell keys. Only the most frequent cases are broadcast.
Each slice of texts queries the shards once per distinct cell of its remaining cases, so no context is a hot key.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from axlewatch.llm.arrays import run_start_mask, string_bytes, sum_by_key, tally
from axlewatch.llm.bit_mixer import (
    LEADING_PREDICTORS,
    Contexts,
    OddsLookup,
    ByteStream,
    build_case_index,
    cell_counts,
    cell_log_odds,
    cases_to_cells,
    distinct_cells,
    index_known_cases,
    is_case_cell,
    deduplicated_cell_log_odds,
)
from axlewatch.llm.frames import (
    Columns,
    assign_slices,
    map_batches,
    map_cogroups,
    map_groups,
    release_freed_memory,
    rebatch_by_text_size,
)
from axlewatch.session import coalesce_for_sketch, materialize, repartition_if_small

# Number of most frequent cells whose cases are broadcast. Does not affect results.
FREQUENT_CELLS = 3_000_000
# A slice's contexts take many times its size in working memory.
SLICE_BYTES = 2 * 2**20

# Per task and leading predictor, the limits on cases aggregated locally and on cases buffered before a flush.
_HELD_CASES, _WAITING_CASES = 2**20, 2**20
_CELLS_PER_BATCH = 2**18
_COUNTED_BYTES = 2**19
_SLICES_PER_SHARD = 2


@dataclass(frozen=True)
class ContextCounts:
    """One row per non-empty shard, with the sorted ``cells`` seen in training and their ``counts``.
    The ``frequent`` cases have two sets of ``frequent_odds``: regular, then leave-one-out.
    """

    table: DataFrame
    frequent: Broadcast
    frequent_odds: list[Broadcast]
    slabs: int
    slice_bytes: int

    @classmethod
    def of(
        cls,
        texts: DataFrame,
        frequent_cells: int = FREQUENT_CELLS,
        slice_bytes: int = SLICE_BYTES,
    ) -> ContextCounts:
        """Count the contexts in the ``text`` column, using one shard per ``slice_bytes`` of input."""
        _, slabs = assign_slices(texts, slice_bytes)
        schema = "slab int, cells binary, counts binary"
        partial_counts = map_batches(
            coalesce_for_sketch(repartition_if_small(texts.select("text"))),
            partial(_count, slabs),
            schema,
        )
        schema += ", frequent binary, rarity binary, odds binary, unseen_odds binary"
        table = materialize(
            map_groups(
                partial_counts,
                "slab",
                partial(_sum_shard_counts, frequent_cells // slabs),
                schema,
            )
        )
        frequent, frequent_odds = _broadcast_frequent(table)
        release_freed_memory()
        return cls(table, frequent, frequent_odds, slabs, slice_bytes)

    def map_with_odds(
        self,
        texts: DataFrame,
        func: Callable[[pa.Table, ByteStream, OddsLookup], Columns],
        schema: str,
        unseen: bool = False,
    ) -> DataFrame:
        """Apply ``func`` to each slice of ``texts``, passing its rows, their byte stream and its odds lookup.
        With ``unseen``, the odds are leave-one-out estimates, which exclude the queried nibble from the counts.
        """
        slabs = self.slabs
        frequent = self.frequent
        leave_out = int(unseen)
        frequent_odds = self.frequent_odds[leave_out]

        def build_requests(rows: pa.Table) -> Iterator[Columns]:
            rare_cells = distinct_cells(
                ByteStream.of(rows["text"].combine_chunks()), frequent.value
            )
            requests = _pack_by_shard(slabs, cells=rare_cells)
            yield {
                "slice": pa.repeat(rows["slice"][0], len(requests["slab"])),
                **requests,
            }

        def lookup_shard_odds(requests: pa.Table, shard: pa.Table) -> Iterator[Columns]:
            query_bytes, bounds = string_bytes(requests["cells"].combine_chunks())
            cells = _values(shard["cells"], np.uint64)
            counts = _values(shard["counts"], np.int64)
            odds = _pack_binary_array(
                deduplicated_cell_log_odds(
                    cells, counts, query_bytes.view(np.uint64), leave_out
                ),
                bounds // 8,
            )
            yield {
                name: requests[name].combine_chunks() for name in ("slice", "slab")
            } | {"odds": odds}

        def process_slice(rows: pa.Table, responses: pa.Table) -> Iterator[Columns]:
            rows = rows.sort_by([(name, "ascending") for name in rows.column_names])
            stream = ByteStream.of(rows["text"].combine_chunks())
            contexts = Contexts.of(stream, frequent.value)
            odds = _values(responses.sort_by("slab")["odds"], np.uint32)
            yield func(rows, stream, contexts.with_odds(odds, frequent_odds.value))

        sliced, num_slices = assign_slices(texts, self.slice_bytes)
        # When the input is much larger than the training corpus, replicate each shard to spread its requests.
        num_replicas = math.ceil(num_slices / (slabs * _SLICES_PER_SHARD))
        requests = map_groups(
            sliced, "slice", build_requests, "slice int, slab int, cells binary"
        )
        requests = requests.withColumn("copy", col("slice") % num_replicas)
        replica_id = explode(sequence(lit(0), lit(num_replicas - 1))).alias("copy")
        table = self.table.select("slab", "cells", "counts", replica_id)
        responses = map_cogroups(
            requests,
            table,
            ["slab", "copy"],
            lookup_shard_odds,
            "slice int, slab int, odds binary",
        )
        return map_cogroups(sliced, responses, ["slice"], process_slice, schema)


def _values(packed: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.require(
        string_bytes(packed.combine_chunks())[0].view(kind), requirements="A"
    )


def _pack_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )


def _run_offsets(values: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def _pack_by_shard(slabs: int, **columns: np.ndarray) -> Columns:
    """Pack the sorted ``cells`` and any columns aligned with them into one row per shard."""
    shard_ids = ((columns["cells"] >> 32) * np.uint64(slabs) >> 32).astype(np.int32)
    bounds = _run_offsets(shard_ids)
    return {
        "slab": shard_ids[bounds[:-1]],
        **{
            name: _pack_binary_array(values, bounds) for name, values in columns.items()
        },
    }


def _iter_count_batches(
    slabs: int, cells: np.ndarray, counts: np.ndarray
) -> Iterator[Columns]:
    for start in range(0, len(cells), _CELLS_PER_BATCH):
        yield _pack_by_shard(
            slabs,
            cells=cells[start : start + _CELLS_PER_BATCH],
            counts=counts[start : start + _CELLS_PER_BATCH],
        )


class _CaseCounter:
    """Map-side combiner for a leading predictor's case counts. Repeated cases are likely to recur, so they are
    aggregated in memory while capacity allows. The rest are flushed early and summed per shard after the shuffle.
    """

    def __init__(self, predictor: int, slabs: int):
        self._leading, self._slabs = predictor, slabs
        self._held = build_case_index()
        self._sums = np.empty(0, np.int64)
        self._waiting = [np.empty(0, np.uint64)]

    def add(self, stream: ByteStream) -> Iterator[Columns]:
        positions, _, missing = self._held.find_in_parts(
            stream.cases_in_parts(self._leading), len(stream.data)
        )
        if len(self._held):
            # Missing cases have position -1 and increment the last sum, so subtract them afterwards.
            np.add.at(self._sums, positions, 1)
            self._sums[-1] -= len(missing)
        self._waiting.append(missing)
        if sum(map(len, self._waiting)) > min(4 * len(self._held), _WAITING_CASES):
            cases, case_counts = self._take_waiting()
            retained_idx = np.flatnonzero(case_counts > 1)
            retained_idx = retained_idx.take(
                _frequency_sort_key(case_counts.take(retained_idx)).argsort(
                    kind="stable"
                )
            )[: _HELD_CASES - len(self._held)]
            if len(retained_idx):
                self._held = build_case_index(
                    np.append(self._held.keys, cases.take(retained_idx))
                )
                self._sums = np.append(self._sums, case_counts.take(retained_idx))
            yield from self._send(
                np.delete(cases, retained_idx), np.delete(case_counts, retained_idx)
            )

    def finish(self) -> Iterator[Columns]:
        yield from self._send(*self._take_waiting())
        yield from self._send(self._held.keys, self._sums)

    def _take_waiting(self) -> tuple[np.ndarray, np.ndarray]:
        buffered = np.concatenate(self._waiting)
        del self._waiting[1:]
        return tally(buffered)

    def _send(self, cases: np.ndarray, case_counts: np.ndarray) -> Iterator[Columns]:
        cells, counts = cell_counts(self._leading, cases, case_counts)
        release_freed_memory()
        return _iter_count_batches(self._slabs, cells, counts)


def _count(slabs: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counters = [_CaseCounter(predictor, slabs) for predictor in LEADING_PREDICTORS]
    for batch in rebatch_by_text_size(batches, _COUNTED_BYTES):
        stream = ByteStream.of(batch["text"])
        for counter in counters:
            yield from counter.add(stream)
    while counters:
        yield from counters.pop().finish()


def _frequency_sort_key(counts: np.ndarray) -> np.ndarray:
    """Return a sort key that decreases as the count grows. Single-byte keys are fast to sort."""
    return (255 - 4 * np.log2(counts.astype(np.float32))).astype(np.uint8)


def _sum_shard_counts(frequent_cells: int, parts: pa.Table) -> Iterator[Columns]:
    cells, counts = sum_by_key(
        _values(parts["cells"], np.uint64), _values(parts["counts"], np.int64)
    )
    rarity = _frequency_sort_key(counts)
    frequent_idx = np.sort(rarity.argsort(kind="stable")[:frequent_cells])
    frequent_idx = frequent_idx[is_case_cell(cells[frequent_idx])]
    odds, unseen_odds = (
        cell_log_odds(
            cells, counts, cases_to_cells(cells[frequent_idx]).ravel(), leave_out
        )
        for leave_out in (0, 1)
    )
    columns = {
        "cells": cells,
        "counts": counts,
        "frequent": cells[frequent_idx],
        "rarity": rarity[frequent_idx],
    }
    columns |= {"odds": odds, "unseen_odds": unseen_odds}
    yield {
        "slab": [parts["slab"][0].as_py()],
        **{name: [values.tobytes()] for name, values in columns.items()},
    }


def _broadcast_frequent(table: DataFrame) -> tuple[Broadcast, list[Broadcast]]:
    """Broadcast the frequent-case indexes and both sets of odds separately, so a task loads only what it needs."""
    collected = table.drop("cells", "counts").toArrow()
    broadcast = table.sparkSession.sparkContext.broadcast
    order = _values(collected["rarity"], np.uint8).argsort(kind="stable")
    indexes, positions = index_known_cases(
        _values(collected["frequent"], np.uint64).take(order)
    )
    odds_sets = (
        _values(collected[name], np.uint64).take(order)
        for name in ("odds", "unseen_odds")
    )
    return broadcast(indexes), [
        broadcast([odds.take(idx) for idx in positions]) for odds in odds_sets
    ]
