"""Tests for trie-based token counting against a per-word dynamic programming reference."""

import math

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from axlewatch.llm.corpus import tokenizer_path
from axlewatch.llm.jobs import PIECE_MODEL
from axlewatch.llm.token_counts import (
    FALLBACK_PENALTY,
    Trie,
    count_tokens,
    read_vocabulary,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    table,
    words_of,
)


def reference_segmentation(text, vocabulary):
    fallback_cost = FALLBACK_PENALTY - min(vocabulary.values())
    total_cost = 0
    num_tokens = 0
    for word in (f"▁{word}" for word in words_of(text, lower=False)):
        best = [(0, 0)]
        for end, character in enumerate(word.replace("▁", " "), 1):
            num_bytes = len(character.encode())
            candidates = [
                (best[-1][0] + num_bytes * fallback_cost, best[-1][1] + num_bytes)
            ]
            for start in range(max(0, end - 20), end):
                if word[start:end] in vocabulary:
                    candidates.append(
                        (
                            best[start][0] - vocabulary[word[start:end]],
                            best[start][1] + 1,
                        )
                    )
            best.append(min(candidates))
        total_cost = total_cost + best[-1][0]
        num_tokens = num_tokens + best[-1][1]
    return num_tokens, pytest.approx(-total_cost, rel=1e-6)


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("abé", min_size=1, max_size=5)))
def test_trie_has_one_node_per_prefix(words):
    trie = Trie.of(pa.array(words, pa.string()))
    prefixes = [b""]
    for parent, byte in zip(trie.parent[1:], trie.byte[1:]):
        prefixes.append(prefixes[parent] + bytes([byte]))
    assert sorted(prefixes) == sorted(
        {b""} | {word.encode()[:end] for word in words for end in range(11)}
    )
    assert [prefixes[node].decode() for node in trie.terminals] == words


def test_token_counts_match_optimal_segmentation(spark):
    vocabulary = read_vocabulary(tokenizer_path(PIECE_MODEL))
    sentence = "The committee published its unremarkable findings on international shipping last Thursday."
    texts = [*EDGE_CASE_TEXTS, prose(1, 500), sentence]
    actual = collect_sorted_by_id(count_tokens(documents(spark, texts), vocabulary))
    assert [(row.n_tokens, row.log_probability) for row in actual] == [
        reference_segmentation(text, vocabulary) for text in texts
    ]
    assert sum(map(math.exp, vocabulary.values())) == pytest.approx(1)
    sentencepiece_count = len(
        sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(PIECE_MODEL)
        ).encode(sentence)
    )
    assert abs(actual[-1].n_tokens - sentencepiece_count) <= 2


def test_ties_prefer_fewer_tokens_and_all_rows_are_fully_counted(spark):
    vocabulary = {"▁": -1.0, "a": -1.0, "b": -1.0, "ab": -2.0, "▁abab": -9.0}
    rows = [(0, "abab"), (0, "abab"), (1, "ab c " * 1_000_000), (None, "ab")]
    actual = collect_sorted_by_id(
        count_tokens(table(spark, "documents", rows), vocabulary)
    )
    assert actual == [
        (0, 1, 3, -5),
        (0, 1, 3, -5),
        (1, 2_000_000, 4_000_000, -23_000_000),
        (None, 1, 2, -3),
    ]
