"""Tests for the context-mixing language model and its unigram baseline."""

import math
import pickle
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from axlewatch.llm import bit_mixer, context_counts
from axlewatch.llm.arrays import KeyIndex
from axlewatch.llm.bit_mixer import (
    EQUAL_WEIGHTS,
    STEP_BYTES,
    Contexts,
    Mixers,
    ByteStream,
    cell_log_odds,
    code_lengths,
)
from axlewatch.llm.language_model import ContextMixingModel
from axlewatch.llm.unigram_baseline import unigram_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    table,
    words_of,
)

TRAINING_TEXTS = [prose(seed, 300) for seed in range(40)] + EDGE_CASE_TEXTS


@pytest.fixture(scope="module")
def model(spark):
    return ContextMixingModel.fit(documents(spark, TRAINING_TEXTS))


def make_stream(*texts):
    return ByteStream.of(pa.array([text or "" for text in texts]))


def get_stored_counts(model):
    shards = sorted(model.counts.table.collect())
    cells, counts = (
        b"".join(shard[name] for shard in shards) for name in ("cells", "counts")
    )
    return np.frombuffer(cells, np.uint64), np.frombuffer(counts, np.int64)


@pytest.fixture(scope="module")
def counted(model):
    return get_stored_counts(model)


def compute_context_odds(stream, cell_counts):
    contexts = Contexts.of(stream)
    return contexts.with_odds(cell_log_odds(*cell_counts, contexts.cells))


def compute_code_lengths(texts, cell_counts, weights):
    stream = make_stream(*texts)
    return code_lengths(stream, compute_context_odds(stream, cell_counts), weights)


def test_stream_contains_lowercase_words_and_end_of_text_marker():
    texts = [" Two\t\nWORDS ", *EDGE_CASE_TEXTS]
    expected = "".join(
        "".join(f"{word} " for word in words_of(text)) + "\n" for text in texts
    )
    assert make_stream(*texts).data.tobytes() == expected.encode()


def test_aggregated_counts_cover_all_training_texts(counted):
    observed_cells = [
        make_stream(text).cells(predictor, slice(None))
        for text in TRAINING_TEXTS
        for predictor in range(4)
    ]
    cells, counts = np.unique(np.concatenate(observed_cells), return_counts=True)
    assert np.array_equal(counted[0], cells) and np.array_equal(counted[1], counts)


def test_count_task_emits_bounded_batches_and_preserves_total_count():
    # Use synthetic texts of random letters so that nearly every long context is unique.
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=100_000)) for _ in range(25)
    ]
    batches = list(context_counts._count(3, [pa.record_batch({"text": texts})]))
    assert (
        max(batch["cells"].nbytes + batch["counts"].nbytes for batch in batches)
        < 5 * 2**20
    )
    counts = b"".join(
        packed for batch in batches for packed in batch["counts"].to_pylist()
    )
    assert np.frombuffer(counts, np.int64).sum() == 8 * len(make_stream(*texts).data)


def test_contexts_are_exact_under_hash_bucket_collisions(monkeypatch):
    monkeypatch.setattr(bit_mixer, "_BUCKET_BITS", 3)
    stream = make_stream(*TRAINING_TEXTS)
    observed_cells = np.stack(
        [stream.cells(predictor, slice(None)) for predictor in range(4)]
    )
    contexts, (cells, counts) = Contexts.of(stream), np.unique(
        observed_cells, return_counts=True
    )
    assert np.array_equal(contexts.cells, cells) and np.array_equal(
        contexts.counts(), counts
    )
    actual = compute_context_odds(stream, (cells, counts))(np.arange(len(stream.data)))
    assert (
        actual.tobytes()
        == cell_log_odds(cells, counts, observed_cells.ravel()).tobytes()
    )


def test_only_non_broadcast_cases_are_sorted_and_looked_up(model, counted):
    broadcast_cases = model.counts.frequent.value
    broadcast_odds = model.counts.frequent_odds[0].value
    assert not len(Contexts.of(make_stream(*TRAINING_TEXTS), broadcast_cases).cells)

    stream = make_stream(
        *TRAINING_TEXTS, "Quite another text, with 2 extraordinarily unfamiliar words"
    )
    contexts = Contexts.of(stream, broadcast_cases)
    positions = np.arange(len(stream.data))
    assert 0 < len(contexts.cells) <= 8 * np.diff(stream.bounds)[-1]
    assert np.array_equal(
        bit_mixer.distinct_cells(stream, broadcast_cases), contexts.cells
    )
    observed_cells = np.stack(
        [stream.cells(predictor, positions) for predictor in range(4)]
    )
    actual = contexts.with_odds(
        cell_log_odds(*counted, contexts.cells), broadcast_odds
    )(positions)
    assert actual.tobytes() == cell_log_odds(*counted, observed_cells.ravel()).tobytes()


def test_case_keys_map_one_to_one_to_context_byte_pairs():
    # The NUL bytes and the overlong word are synthetic edge cases.
    stream = make_stream(*TRAINING_TEXTS[-14:], "\0\0a \0a a " + "ab" * 40)
    mappings = set()
    for predictor, order in enumerate((1, 3, 5, None)):
        context_byte_pairs = []
        for text in np.split(stream.data, stream.bounds[1:-1]):
            for position, byte in enumerate(text):
                history = text[max(position - 31, 0) : position].tobytes()
                word = history.rpartition(b" ")[2]
                context_byte_pairs.append(
                    (
                        (
                            history.rjust(order, b"\0")[-order:]
                            if order
                            else (len(word), word[-8:])
                        ),
                        byte,
                    )
                )
        mappings |= set(
            zip(
                context_byte_pairs,
                stream.cases(predictor, slice(None)).tolist(),
                strict=True,
            )
        )
    assert (
        len(mappings)
        == len({pair for pair, _ in mappings})
        == len({case_key for _, case_key in mappings})
    )


def test_count_task_is_exact_when_buffers_are_full(monkeypatch, counted):
    for name, limit in {
        "_HELD_CASES": 300,
        "_WAITING_CASES": 1_000,
        "_COUNTED_BYTES": 2_000,
    }.items():
        monkeypatch.setattr(context_counts, name, limit)
    totals = Counter()
    for batch in context_counts._count(
        3, [pa.record_batch({"text": [text or "" for text in TRAINING_TEXTS]})]
    ):
        cells, counts = (
            np.frombuffer(b"".join(batch[name].to_pylist()), np.uint64)
            for name in ("cells", "counts")
        )
        totals.update(dict(zip(cells.tolist(), counts.tolist())))
    assert totals == dict(zip(counted[0].tolist(), counted[1].tolist()))


@pytest.mark.parametrize("size", [0, 1, 5_000])
@pytest.mark.parametrize("max_bits", [3, 21])
def test_key_index_finds_exactly_the_indexed_keys(size, max_bits):
    keys = np.random.default_rng(0).permutation(10_000).astype(np.uint64)
    assert KeyIndex(keys[:size], max_bits).find(keys).tolist() == [*range(size)] + [
        -1
    ] * (len(keys) - size)


def test_key_index_serializes_only_its_keys():
    keys = np.arange(10_000, dtype=np.uint64)
    serialized = pickle.dumps(KeyIndex(keys, 21))
    assert len(serialized) < keys.nbytes + 1_000 and np.array_equal(
        pickle.loads(serialized).find(keys), keys
    )


def test_unique_with_inverse_distinguishes_cells_differing_only_in_low_bits():
    cells = np.random.default_rng(0).integers(0, 200, 1_000).astype(np.uint64)
    assert all(
        map(
            np.array_equal,
            bit_mixer._unique_with_inverse(cells),
            np.unique(cells, return_inverse=True),
        )
    )


@pytest.mark.parametrize("left_out", [0, 1])
def test_log_odds_match_smoothed_slot_counts(left_out):
    cells = np.array([15, 16, 17, 20, 31, 32], np.uint64)
    counts = np.array([99, 5, 2, 3, 7, 99])
    log_odds = cell_log_odds(
        cells, counts, np.array([16, 48], np.uint64), left_out
    ).view(np.int8)
    bit_counts = [(10, 7), (7, 3), (7, 0), (5, 2)]
    expected = [
        round(8 * math.log((matching - left_out + 0.1) / (opposite + 0.1)))
        for matching, opposite in bit_counts
    ]
    assert log_odds.tolist() == expected + [0] * 4


def test_unseen_contexts_do_not_use_counts_from_other_contexts(spark):
    # Both texts are synthetic random characters. They share no context of order 1 or higher.
    rng = random.Random(0)
    letters = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=200_000))
    digits = str(rng.getrandbits(9_000))
    model = replace(
        ContextMixingModel.fit(documents(spark, [letters])), weights=EQUAL_WEIGHTS
    )
    (row,) = model.score(documents(spark, [digits])).collect()
    assert row.bits_per_byte == pytest.approx(8, abs=0.005)


@pytest.mark.parametrize("frequent_cells", [0, 500])
def test_scores_are_exact_for_broadcast_and_joined_cells(
    spark, counted, frequent_cells
):
    model = ContextMixingModel.fit(
        documents(spark, TRAINING_TEXTS),
        frequent_cells=frequent_cells,
        slice_bytes=20_000,
    )
    texts = [prose(seed, 400) for seed in range(30, 130)] + EDGE_CASE_TEXTS
    actual = [
        -row.log10_probability * math.log(10)
        for row in collect_sorted_by_id(model.score(documents(spark, texts)))
    ]
    assert model.counts.slabs > 1 and actual == pytest.approx(
        compute_code_lengths(texts, counted, model.weights), rel=1e-6
    )


@pytest.mark.parametrize("before", [1, 5, 3 * STEP_BYTES + 17])
def test_next_byte_probabilities_sum_to_one(model, counted, before):
    stream = make_stream(prose(99, 200))

    def compute_prefix_loss(length):
        return Mixers(model.weights, 1).read(
            stream,
            compute_context_odds(stream, counted),
            np.array([0]),
            np.array([length]),
        )[0]

    total_probability = 0.0
    prefix_loss = compute_prefix_loss(before)
    for stream.data[before] in range(256):
        total_probability += math.exp(prefix_loss - compute_prefix_loss(before + 1))
    assert total_probability == pytest.approx(1, abs=1e-4)


def test_score_is_independent_of_other_texts_in_batch(model, counted):
    texts = [prose(seed, 7 * seed) for seed in range(30)]
    unbatched_lengths = [
        compute_code_lengths([text], counted, model.weights)[0] for text in texts
    ]
    assert compute_code_lengths(texts, counted, model.weights) == pytest.approx(
        unbatched_lengths, rel=1e-6
    )


def test_mixer_adapts_weights_within_a_text(model, counted):
    single_loss, repeated_loss = compute_code_lengths(
        [prose(70, 40), f"{prose(70, 40)} " * 50], counted, -model.weights
    )
    assert repeated_loss / 50 < single_loss / 3


def test_fit_learns_initial_weights_from_long_texts(spark):
    model = ContextMixingModel.fit(
        documents(spark, [prose(seed, 3_000) for seed in range(6)]), slice_bytes=40_000
    )
    short_texts = [prose(50, 30)]
    cell_counts = get_stored_counts(model)
    assert compute_code_lengths(
        short_texts, cell_counts, model.weights
    ) < compute_code_lengths(short_texts, cell_counts, EQUAL_WEIGHTS)


def test_in_distribution_text_needs_fewer_bits_than_shuffled_text(spark, model):
    text = prose(80, 400)
    shuffled_text = "".join(random.Random(0).sample(text, len(text)))
    original, shuffled, repeated = collect_sorted_by_id(
        model.score(documents(spark, [text, shuffled_text, f"{text} " * 100]))
    )
    assert original.bits_per_byte < 2 < 4 < shuffled.bits_per_byte
    assert original.log10_probability == pytest.approx(
        -original.bits_per_byte * (len(text) + 2) * math.log10(2)
    )
    assert repeated.log10_probability == pytest.approx(
        100 * original.log10_probability, rel=0.1
    )


def test_untrained_model_scores_every_row_at_eight_bits_per_byte(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (9, "twice"), (9, "twice"), (None, "no id")]
    scored_rows = (
        ContextMixingModel.fit(documents(spark, []))
        .score(table(spark, "documents", rows))
        .collect()
    )
    assert [row.bits_per_byte for row in scored_rows] == pytest.approx([8] * len(rows))


@pytest.mark.parametrize(
    "training", [TRAINING_TEXTS[-12:], []], ids=["trained", "untrained"]
)
def test_unigram_scores_are_exact_for_broadcast_and_joined_words(spark, training):
    texts = [*EDGE_CASE_TEXTS, prose(5, 80).upper(), "unseen ka unseen"]
    counts = Counter(token for text in training for token in [*words_of(text), None])
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    docs_df = table(
        spark, "documents", [*enumerate(texts), (None, texts[-1]), (None, texts[-1])]
    )
    scored_rows = collect_sorted_by_id(
        unigram_scores(docs_df, documents(spark, training), frequent_words=10)
    )
    for text, row in zip(texts + texts[-1:] * 2, scored_rows, strict=True):
        token_counts = [counts[token] for token in [*words_of(text), None]]
        expected_score = pytest.approx(
            sum(math.log10((count + 0.5) / smoothed_total) for count in token_counts),
            abs=1e-9,
        )
        assert row[1:] == (
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            expected_score,
        )
