"""Tests that token ids match the tokenizers library and round-trip through the range coder and token files."""

import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from axlewatch.llm import text_encoder
from axlewatch.llm.corpus import tokenizer_path
from axlewatch.llm.range_coder import (
    MAX_VOCABULARY,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from axlewatch.llm.stages import TOKENIZER
from axlewatch.llm.text_encoder import TextEncoder
from axlewatch.llm.token_files import (
    read_token_checksums,
    read_token_files,
    write_token_files,
)
from tests.llm.support import EDGE_CASE_TEXTS, prose, table

TEXT_FRAGMENTS = [
    *" \n\t\r.,!?'séà×í1ß…你\x1c\x85\xa0  ",
    "'ll",
    "  ",
    "word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[TOKENIZER, "word_bpe_49k.json"])
def tokenizers(request):
    tokenizer_json = Path(tokenizer_path(request.param)).read_text(encoding="utf-8")
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_same_ids(tokenizers, texts):
    ids, offsets = tokenizers[0].encode(pa.array(texts, pa.string()))
    expected = [
        tokenizers[1].encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), max_size=6
    )
)
def test_splitting_and_caching_preserve_token_ids(tokenizers, texts):
    assert_same_ids(tokenizers, texts)


def test_cache_eviction_preserves_token_ids(tokenizers, monkeypatch):
    monkeypatch.setattr(text_encoder, "_MAX_REMEMBERED_BYTES", 200)
    for seed in range(3):
        assert_same_ids(tokenizers, [prose(seed, 100)])


@pytest.mark.parametrize("count", [1, 2, 255, 257, 5_000, 70_001])
@pytest.mark.parametrize("vocabulary", [1, 3, 1_000, MAX_VOCABULARY])
def test_block_round_trips(count, vocabulary):
    ids = (vocabulary - np.random.default_rng(count).zipf(1.2, count)) % vocabulary
    assert (decode_block(encode_block(ids)) == ids).all()


def test_encodes_all_ids_within_max_vocabulary():
    ids = np.random.default_rng(0).permutation(MAX_VOCABULARY)
    assert (decode_block(encode_block(ids)) == ids).all()
    with pytest.raises(ValueError, match="ids from 0 to"):
        encode_block(ids + 1)


def test_compression_uses_every_context_order():
    rng, count = np.random.default_rng(1), 60_000
    first, second = rng.integers(32, size=(2, count))

    def bits_per_id(*columns):
        return (
            8
            * len(encode_block(np.column_stack(columns).ravel()))
            / (count * len(columns))
        )

    assert bits_per_id(first * (rng.random(count) < 0.1)) < 1.4
    assert bits_per_id(first, 32 + first) < 6 / 2 + 0.5
    assert (
        bits_per_id(first, 32 + second, 64 + (first + second) % 32) < 2 * 6.6 / 3 + 0.7
    )


def test_detects_block_corruption_at_any_offset():
    # The block is corrupted on purpose.
    block = encode_block(np.arange(300) % 17)
    for offset in range(len(block)):
        with pytest.raises(CorruptBlockError):
            decode_block(
                block[:offset] + bytes([block[offset] ^ 4]) + block[offset + 1 :]
            )
    with pytest.raises(CorruptBlockError):
        decode_block(block[:-1])


def test_token_files_contain_all_documents_in_id_order(spark, out_dir):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 30_000),
        *(prose(seed, seed) for seed in range(60)),
    ]
    rows = [(100 - 7 * i, text) for i, text in enumerate(texts)] + [
        (3, "said twice")
    ] * 2
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs_df = table(session, "documents", [*rows, (None, "has no id")])
    write_token_files(
        docs_df, out_dir, tokenizer_path(TOKENIZER), end_id=2, block_ids=300
    )

    reference_tokenizer, rows = Tokenizer.from_file(tokenizer_path(TOKENIZER)), sorted(
        rows
    )
    encoded_docs = [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for _, text in rows
    ]
    spans = [
        (row[0], start, len(ids))
        for row, start, ids in zip(
            rows, accumulate(map(len, encoded_docs), initial=0), encoded_docs
        )
    ]
    assert sorted(read_token_files(spark, out_dir).collect()) == [
        (*span, ids) for span, ids in zip(spans, encoded_docs)
    ]
    checksums = [
        (*span, zlib.crc32(np.array(ids, "<u4")))
        for span, ids in zip(spans, encoded_docs)
    ]
    assert sorted(read_token_checksums(spark, out_dir).collect()) == checksums
    assert (
        spark.read.parquet(f"{out_dir}/blocks").count()
        > spark.read.parquet(f"{out_dir}/shards").count()
        > 1
    )
