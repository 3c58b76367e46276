"""Tests for how text rows are batched for Spark tasks."""

from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from axlewatch.llm.frames import SLICE_BYTES, map_batches, rebatch_by_text_size

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def collect_batch_sizes(session):
    def measure_batches(batches):
        for batch in batches:
            yield {"rows": [len(batch)], "size": [batch.nbytes]}

    texts_df = session.range(1_000, numPartitions=1).selectExpr(
        "repeat('word ', 2000) AS text"
    )
    return map_batches(texts_df, measure_batches, "rows bigint, size bigint").collect()


def test_map_batches_passes_all_rows_in_batches_near_size_limit(spark):
    batches = collect_batch_sizes(spark.newSession())
    assert sum(batch.rows for batch in batches) == 1_000
    assert SLICE_BYTES / 2 < max(batch.size for batch in batches) <= SLICE_BYTES


def test_map_batches_preserves_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_KEY, "32m")
    assert len(collect_batch_sizes(session)) == 1
    assert session.conf.get(MAX_BATCH_BYTES_KEY) == "32m"


@settings(deadline=None, database=None)
@given(st.lists(st.text("aé", max_size=15), max_size=20), st.lists(st.integers(0, 20)))
def test_rebatching_preserves_texts_regardless_of_input_boundaries(texts, split_points):
    def rebatch(boundaries):
        batches = [
            pa.record_batch({"text": pa.array(texts[start:end], pa.string())})
            for start, end in pairwise(boundaries)
        ]
        return [
            batch["text"].to_pylist()
            for batch in rebatch_by_text_size(batches, max_bytes=12, max_rows=4)
        ]

    output_batches = rebatch([0, *sorted(split_points), 20])
    assert output_batches == rebatch([0, 20]) and sum(output_batches, []) == texts
    assert all(
        len(batch) == 1 or 1 < len(batch) <= 4 and len("".join(batch).encode()) <= 12
        for batch in output_batches
    )
