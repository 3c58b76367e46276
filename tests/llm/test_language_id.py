"""Tests for language identification with hyperdimensional language profiles."""

import numpy as np
import pyarrow as pa
import pytest

from axlewatch.llm.language_id import (
    LanguageProfiles,
    encode_ngrams,
    sum_trigram_vectors,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    table,
)

SYLLABLES = {
    "aa": ("sch", "ung", "keit", "ä"),
    "bb": ("ción", "ado", "que", "ñ"),
    "cc": ("да", "нет", "ско", "ый"),
}


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (doc_id, prose(doc_id, 60, SYLLABLES[lang]), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 4)
    ]
    return LanguageProfiles.fit(
        table(
            spark,
            "documents",
            [*rows, (20, None, "dd"), (21, "123", "dd"), (22, "abc")],
        )
    )


def test_text_vector_is_sum_of_trigram_vectors():
    texts = [text for text in EDGE_CASE_TEXTS if text is not None] + [
        "Ab, cd-É",
        prose(0, 400, "abcdefghijklmnop"),
    ]
    for text, vector in zip(
        texts, sum_trigram_vectors(pa.array(texts), np.arange(len(texts)), 256)
    ):
        code_points = [
            ord(character.lower()[0]) if character.isalpha() else 0
            for character in f" {text} "
        ]
        trigrams = [
            trigram
            for trigram in zip(code_points, code_points[1:], code_points[2:])
            if trigram[1]
        ]
        assert (
            vector
            == encode_ngrams(np.array(trigrams, np.int64).reshape(-1, 3), 256).sum(
                axis=0
            )
        ).all()


def test_ngram_encoding_is_order_sensitive_product_of_rotated_letter_vectors():
    a, b, c = encode_ngrams(np.array([[97], [98], [99]]), 2048)
    abc, cba = encode_ngrams(np.array([[97, 98, 99], [99, 98, 97]]), 2048).astype(int)
    assert (abc == a * np.roll(b, 64) * np.roll(c, 128)).all()
    assert abs(abc @ cba) < 0.1 * 2048


def test_classifies_unseen_texts_without_truncating_long_ones(spark, profiles):
    texts = [prose(50, 30, syllables).upper() for syllables in SYLLABLES.values()]
    texts.append(
        f"{prose(1, 2_000, SYLLABLES['aa'])} {prose(2, 150_000, SYLLABLES['bb'])}"
    )
    predictions = collect_sorted_by_id(profiles.predict(documents(spark, texts)))
    assert profiles.languages == [*SYLLABLES]
    assert [row.lang_pred for row in predictions] == [*SYLLABLES, "bb"] and all(
        0.7 < row.score <= 1 for row in predictions
    )


def test_predicts_every_row_and_marks_texts_without_letters_undetermined(
    spark, profiles
):
    rows = [*enumerate(EDGE_CASE_TEXTS), (9, "ung"), (9, "ung"), (None, "")]
    predictions = collect_sorted_by_id(
        profiles.predict(table(spark, "documents", rows))
    )
    assert [row.doc_id for row in predictions if row.lang_pred == "und"] == [
        0,
        1,
        2,
        6,
        None,
    ]
    assert len(predictions) == len(EDGE_CASE_TEXTS) + 3 and all(
        0 <= row.score <= 1 for row in predictions
    )


def test_breaks_language_ties_alphabetically(spark):
    docs_df = table(
        spark, "documents", [(0, "same words", "zz"), (1, "same words", "mm")]
    )
    assert {
        row.lang_pred
        for row in LanguageProfiles.fit(docs_df).predict(docs_df).collect()
    } == {"mm"}


def test_predicts_undetermined_without_training_data(spark):
    (row,) = (
        LanguageProfiles.fit(documents(spark, []))
        .predict(documents(spark, ["words"]))
        .collect()
    )
    assert (row.lang_pred, row.score) == ("und", 0)
