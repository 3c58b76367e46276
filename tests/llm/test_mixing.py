"""Tests for source mixing by entropy balancing.

Targets are checked against hand-computed values, sampling rates against the analytical form of the optimum,
and copy counts against the targets.
"""

import random

import numpy as np
import pytest

from axlewatch.llm.mixing import TOLERANCE, cyclic_weights, compute_document_sizes, mix
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted_by_id, table, words_of
from tests.support import make_df

SIZES_SCHEMA = "doc_id bigint, source string, size bigint"
WEIGHTS_SCHEMA = "source string, weight double"


def test_document_sizes_count_words_and_deduplicate_ids(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(20, "a b", None, "s")] * 2,
        (20, "a"),
        (21, "a " * 200_000),
        (None, "a"),
    ]
    expected = [
        (doc_id, None, len(words_of(text)))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert collect_sorted_by_id(
        compute_document_sizes(table(spark, "documents", rows))
    ) == [*expected, (20, "s", 2), (21, None, 200_000)]


def test_weights_cycle_over_sources_in_code_point_order_with_nulls_last(spark):
    sizes_df = make_df(
        spark,
        [(0, source, 1) for source in (None, "é", "b", "B", "", "b")],
        SIZES_SCHEMA,
    )
    assert dict(cyclic_weights(sizes_df, (5, 2, 1)).collect()) == {
        "": 5,
        "B": 2,
        "b": 1,
        "é": 5,
        None: 2,
    }


def test_redistributes_shortfall_from_small_sources(spark):
    word_counts = {
        "tiny": 10,
        "small": 100,
        "large": 600,
        None: 250,
        "unwanted": 40,
        "blank": 0,
    }
    weights = [
        ("tiny", 5.0),
        ("small", 2.0),
        ("large", 1.0),
        (None, 1.0),
        ("blank", 9.0),
        ("absent", 9.0),
    ]
    rows = [
        (doc_id, source, word_counts[source] // 10)
        for doc_id, source in enumerate([*word_counts] * 10)
    ]
    grouped = mix(
        make_df(spark, rows, SIZES_SCHEMA), make_df(spark, weights, WEIGHTS_SCHEMA)
    ).groupBy("source", "source_size", "target")
    assert set(grouped.sum("taken", "copies").collect()) == {
        ("tiny", 10, 30, 30, 30),
        ("small", 100, 300, 300, 30),
        ("large", 600, 335, 360, 6),
        (None, 250, 335, 325, 13),
        ("unwanted", 40, 0, 0, 0),
        ("blank", 0, 0, 0, 10),
    }


def test_exponentially_tilted_rates_and_rounded_copies_meet_targets_regardless_of_partitioning(
    spark, monkeypatch
):
    rng = random.Random(0)
    sources = ["hot"] * 900 + ["up"] * 150 + ["nearly used up"] * 100 + [None] * 150
    sizes_df = make_df(
        spark,
        [
            (doc_id, source, int(rng.lognormvariate(5, 1)))
            for doc_id, source in enumerate(sources)
        ],
        SIZES_SCHEMA,
    )
    weights_df = make_df(
        spark,
        [("hot", 6.0), ("up", 3.0), ("nearly used up", 2.5), (None, 1.5)],
        WEIGHTS_SCHEMA,
    )
    mixed = mix(sizes_df, weights_df).toPandas().sort_values("doc_id")
    for _, source_docs in mixed.groupby("source", dropna=False):
        target = source_docs.target.iloc[0]
        uncapped_docs = source_docs[(source_docs.rate < 3) & (source_docs["size"] > 0)]
        assert source_docs.rate @ source_docs["size"] == pytest.approx(
            target, rel=TOLERANCE
        )
        assert np.ptp(np.log(uncapped_docs.rate) / uncapped_docs["size"]) < 1e-12
        assert source_docs.taken.sum() == pytest.approx(target, rel=0.005)
    assert (abs(mixed.copies - mixed.rate) < 1).all() and set(mixed.copies) == {
        0,
        1,
        2,
        3,
    }

    monkeypatch.setattr("axlewatch.operators.ordering.SLICE_ROWS", 100)
    assert [
        row.copies
        for row in collect_sorted_by_id(mix(sizes_df.repartition(5), weights_df))
    ] == list(mixed.copies)
