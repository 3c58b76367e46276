"""Shared Spark helpers for the corpus operators: input normalization, broadcasting and Arrow batch processing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

from axlewatch.llm.arrays import lengths_to_offsets
from axlewatch.operators.lookup import BROADCAST_BYTES
from axlewatch.operators.ordering import first_per_group
from axlewatch.session import repartition_if_small

Built = TypeVar("Built")
Columns = Mapping[str, Any]

SLICE_BYTES = 4 * 2**20
SLICE_ROWS = 8_192
_ROW_OVERHEAD_BYTES = 24
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_texts(docs: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``. Null text becomes empty, and invalid UTF-8 becomes U+FFFD."""
    text = make_valid_utf8(coalesce(col("text").cast("string"), lit("")))
    return docs.select(col("doc_id").cast("bigint"), text.alias("text"), *extra_cols)


def deduplicate_by_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Drop rows with a null ``key`` and keep the first row per key, sorted descending by the ``order_by`` columns.

    The keys are checked first, to avoid shuffling full rows when there are no duplicates.
    """
    df = df.where(col(key).isNotNull())
    if df.groupBy(key).count().where(col("count") > 1).isEmpty():
        return df
    packed = df.select(key, struct("*").alias("row"))
    sort_cols = [
        *[col("row")[name].desc() for name in order_by],
        col("row").cast("string"),
    ]
    return first_per_group(packed, [key], sort_cols).select("row.*")


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small enough. Larger tables use a shuffle join, where
    adaptive query execution splits skewed keys."""
    return broadcast(stored) if is_broadcastable(stored) else stored


def is_broadcastable(stored: DataFrame) -> bool:
    """Return whether the measured size of a materialized table is within the broadcast threshold."""
    column_sizes = [
        (
            lit(8)
            if isinstance(field.dataType, NumericType)
            else octet_length(col(field.name).cast("string")) + 8
        )
        for field in stored.schema
    ]
    (total_bytes,) = stored.agg(
        zeroifnull(F.sum(sum(map(zeroifnull, column_sizes), _ROW_OVERHEAD_BYTES)))
    ).first()
    return total_bytes <= BROADCAST_BYTES


def broadcast_worker_singleton(
    spark: SparkSession, factory: Callable[..., Built], *args: Any
) -> Callable[[], Built]:
    """Broadcast ``args`` and return a getter for ``factory(*args)``, which is built lazily once per worker process."""
    broadcast_state = spark.sparkContext.broadcast({"parts": args})

    def get_instance() -> Built:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["parts"])
            del state["parts"]
        return state["built"]

    return get_instance


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = SLICE_BYTES,
    max_rows: int = SLICE_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Split and merge batches to at most ``max_bytes`` of text and ``max_rows`` rows, so that working memory does
    not depend on the input batch size. A text over ``max_bytes`` is emitted unsplit, in its own batch.
    """
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch]) if pending else batch
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        slices = []
        while start < len(batch):
            num_rows = (
                int(offsets.searchsorted(offsets[start] + max_bytes, "right"))
                - 1
                - start
            )
            slices.append(batch.slice(start, min(max(num_rows, 1), max_rows)))
            start += len(slices[-1])
        pending = slices[-1:]
        yield from slices[:-1]
    yield from pending


def release_freed_memory() -> None:
    """Return memory freed by Arrow and NumPy to the OS. Their allocators cannot reuse each other's free pages, and
    workers are reused across tasks, so a worker would otherwise permanently retain the sum of both peaks.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``SLICE_BYTES``, unless the session already sets a limit. The executor and its
    Python worker each hold off-heap copies of a batch, which can reach 64 MB by default. The setting cannot be
    restored afterwards because DataFrames are evaluated lazily."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        # A batch includes the row that reaches the limit, so leave headroom to keep it within one slice.
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES * 15 // 16)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query. The files would otherwise accumulate until garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``. It yields arrays keyed by column name, which are cast to ``schema``."""
    set_default_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_and_cast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_freed_memory()
        for columns in func(batches):
            yield pa.record_batch(
                [columns[name] for name in arrow_schema.names], schema=arrow_schema
            )
        release_freed_memory()

    return df.mapInArrow(apply_and_cast, spark_schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    **batch_limits: int,
) -> DataFrame:
    """Return ``doc_id`` and the output of ``func`` on ``text`` for each row. Only small inputs are repartitioned."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_text_size(batches, **batch_limits):
            yield {"doc_id": batch["doc_id"], **func(batch["text"])}

    return map_batches(
        repartition_if_small(select_texts(docs)),
        process_batches,
        f"doc_id bigint, {schema}",
    )


def assign_slices(
    texts: DataFrame, slice_bytes: int = SLICE_BYTES
) -> tuple[DataFrame, int]:
    """Hash ``texts`` into slices of about ``slice_bytes``, returning it with a ``slice`` column and the slice count.
    The assignment is deterministic, so lookups computed for a slice in one pass remain valid in the next.
    """
    (total_bytes,) = texts.agg(
        zeroifnull(F.sum(octet_length("text") + _ROW_OVERHEAD_BYTES))
    ).first()
    num_slices = total_bytes // slice_bytes + 1
    return (
        texts.withColumn(
            "slice", pmod(xxhash64(*texts.columns), lit(num_slices)).cast("int")
        ),
        num_slices,
    )


def _to_arrow_table(column_batches: Iterable[Columns], schema: pa.Schema) -> pa.Table:
    """Build the result table for ``applyInArrow`` from batches of arrays keyed by column name."""
    batches = [
        pa.record_batch([columns[name] for name in schema.names], schema=schema)
        for columns in column_batches
    ]
    release_freed_memory()
    return pa.Table.from_batches(batches, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Iterable[Columns]], schema: str
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group. The output is cast as in ``map_batches``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.groupBy(key).applyInArrow(
        lambda group: _to_arrow_table(func(group), arrow_schema), schema
    )


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Cogroup by ``keys`` and apply ``func`` to each left group and its matching right group, which may be empty."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    cogrouped = left_df.groupBy(*keys).cogroup(right_df.groupBy(*keys))
    return cogrouped.applyInArrow(
        lambda left, right: _to_arrow_table(
            func(left, right) if len(left) else [], arrow_schema
        ),
        schema,
    )
