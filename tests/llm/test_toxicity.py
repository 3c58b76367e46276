"""Tests for the class-conditional Kneser-Ney models. The toxic terms are made-up nonsense words."""

import random

import numpy as np
import pytest

from axlewatch.llm.toxicity import KneserNey, ToxicityModel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    table,
)
from tests.support import make_df


def rude(seed, count, endings=("a", "ish", "oid", "let", "ful")):
    rng = random.Random(seed)
    words = prose(seed, count).split()
    for position in rng.sample(range(count), max(2, count // 40)):
        words[position] = f"Grux{rng.choice(endings)}!"
    return " ".join(words)


def log_probabilities(spark, bigrams, symbols):
    """Return log probabilities for all pairs of ``symbols``, indexed by ``[class, previous, next]``."""
    pairs = [
        (prev_symbol, next_symbol) for prev_symbol in symbols for next_symbol in symbols
    ]
    scored_df = bigrams.with_logs(make_df(spark, pairs, "previous bigint, next bigint"))
    log_probs = {row[:2]: row[2:] for row in scored_df.collect()}
    return np.array([log_probs[pair] for pair in pairs]).T.reshape(
        2, len(symbols), len(symbols)
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [(rude if seed % 5 == 0 else prose)(seed, 40 + seed) for seed in range(200)]
    # Add 30 duplicates of one toxic text. Its benign first word must not be learned as a toxic term.
    texts += [f"umbrella {rude(0, 50)}"] * 30
    labels = [
        (doc_id, int(doc_id % 5 == 0 or doc_id >= 200)) for doc_id in range(len(texts))
    ]
    return ToxicityModel.fit(
        documents(spark, texts + EDGE_CASE_TEXTS),
        table(spark, "labels", [*labels, (1, 0), (2, None), (None, 1), (230, 0)]),
    )


def test_kneser_ney_probabilities_match_formula_and_sum_to_one(spark):
    counts = np.array(
        [[[8, 0, 0], [0, 0, 0], [0, 0, 0]], [[5, 2, 0], [2, 4, 0], [0, 0, 0]]]
    )
    rows = [
        (*pair, *counts[:, *pair].tolist())
        for pair in np.argwhere(counts.any(axis=0)).tolist()
    ]
    bigrams = KneserNey.fit(
        make_df(
            spark, rows, "previous bigint, next bigint, ordinary bigint, toxic bigint"
        ),
        3,
        0.5,
    )
    probs = np.exp(log_probabilities(spark, bigrams, range(3)))
    shared_prob = (3 - 0.5) / 17 + 2 * 0.5 / 17 / 3
    continuation_prob = (3 - 0.5) / 9 + 2 * 0.5 / 9 * shared_prob
    assert probs[0, :, 1] == pytest.approx(0.5 / 8 * shared_prob)
    assert probs[1, :2, 1] == pytest.approx(
        [continuation_prob, (4 - 0.5) / 6 + 2 * 0.5 / 6 * continuation_prob]
    )
    assert probs.sum(axis=2) == pytest.approx(1) and probs.min() > 0


def test_classifies_unseen_texts_and_word_forms(spark, model):
    toxic_texts = [
        rude(900, 80),
        rude(901, 300, ["ling"]),
        f"{prose(902, 5_000)} {rude(903, 100_000)}",
        "gruxa " * 50,
    ]
    benign_texts = [prose(904, 3), prose(905, 100_000), "umbrella umbrella"]
    scores = [
        row.score
        for row in collect_sorted_by_id(
            model.score(documents(spark, toxic_texts + benign_texts))
        )
    ]
    assert min(scores[:4]) > 0.5 > max(scores[4:])


def test_log_likelihoods_are_normalized_by_word_count(spark, model):
    (row,) = model.score(documents(spark, ["ka gruxling to"])).collect()
    stem_symbol = model.expressions.filter("form = 'grux'").first().symbol
    log_probs_by_class = log_probabilities(spark, model.bigrams, [0, stem_symbol])
    expected = [
        (log_probs[0, 0] + log_probs[0, 1] + log_probs[1, 0]) / 3
        for log_probs in log_probs_by_class
    ]
    assert [row.ordinary_fit, row.toxic_fit] == pytest.approx(
        expected
    ) and row.n_words == 3


def test_scores_all_edge_case_rows(spark, model):
    actual = collect_sorted_by_id(
        model.score(
            table(
                spark,
                "documents",
                [*enumerate(EDGE_CASE_TEXTS), (9, "ka"), (9, "ka"), (None, "ka")],
            )
        )
    )
    assert [row.score for row in actual[:3]] == [0, 0, 0]
    assert len(actual) == len(EDGE_CASE_TEXTS) + 3 and all(
        0 <= row.score < 0.5 for row in actual
    )


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, labels):
    docs_df = documents(spark, [rude(1, 30), prose(2, 30)])
    scores = {
        row.score
        for row in ToxicityModel.fit(docs_df, table(spark, "labels", labels))
        .score(docs_df)
        .collect()
    }
    assert len(scores) == 1 and scores.pop() < 0.5


def fit_toxicity_model(spark, benign_texts, toxic_texts):
    labels = [
        (doc_id, int(doc_id >= len(benign_texts)))
        for doc_id in range(len(benign_texts) + len(toxic_texts))
    ]
    return ToxicityModel.fit(
        documents(spark, benign_texts + toxic_texts), table(spark, "labels", labels)
    )


def make_random_words(count):
    rng = random.Random(0)
    return ["".join(rng.choices("cfhjqwy", k=9)) for _ in range(count)]


def test_near_duplicate_training_texts_count_once(spark):
    benign_words = make_random_words(600)
    near_duplicates = [
        " ".join(["gruxa", *benign_words[:i], *benign_words[i + 1 :]])
        for i in range(200)
    ]
    model = fit_toxicity_model(
        spark,
        [prose(seed, 100) for seed in range(160)],
        [rude(seed, 100) for seed in range(40)] + near_duplicates,
    )
    toxic_row, benign_row = collect_sorted_by_id(
        model.score(documents(spark, [rude(900, 80), " ".join(benign_words[:80])]))
    )
    assert toxic_row.score > 0.5 > benign_row.score


@pytest.mark.parametrize("joined", [False, True])
def test_detects_every_term_in_large_toxic_vocabulary(spark, monkeypatch, joined):
    if joined:
        monkeypatch.setattr("axlewatch.llm.frames.BROADCAST_BYTES", 0)
    toxic_words = make_random_words(2_500)
    toxic_texts = [
        " ".join(random.Random(seed).sample(toxic_words, len(toxic_words)))
        for seed in range(20)
    ]
    model = fit_toxicity_model(
        spark, [prose(seed, 1_000) for seed in range(150)], toxic_texts
    )
    actual = model.score(documents(spark, toxic_words)).collect()
    assert len(actual) == len(toxic_words) and min(row.score for row in actual) > 0.5
