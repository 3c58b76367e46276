"""Word unigram model with exact counts, used as a baseline for stronger language models.

The vocabulary grows with the corpus, so it remains a DataFrame. Only the most frequent words are broadcast; they
cover most of each text and all hot join keys. The remaining words are joined against the full vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    size,
    zeroifnull,
)

from axlewatch.llm.arrays import as_lists, row_sums
from axlewatch.llm.frames import (
    Columns,
    map_batches,
    map_texts,
    rebatch_by_text_size,
    select_texts,
)
from axlewatch.llm.words import TokenizedTexts
from axlewatch.session import materialize, repartition_if_small

PSEUDO_COUNT = 0.5
# Limits on the number of broadcast words and the byte length of each.
FREQUENT_WORDS = 200_000
_FREQUENT_WORD_BYTES = 64
_BANDS_PER_OCTAVE = 8
_SLICE_BYTES = 8 * 2**20


def count_words(docs: DataFrame) -> DataFrame:
    """Return each ASCII-lowercased ``word`` with ``seen``, its number of occurrences across all texts."""

    def count_partition_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
            words = TokenizedTexts.lower_case(batch["text"])
            yield {
                "word": words.spellings,
                "seen": np.bincount(words.codes, minlength=len(words.spellings)),
            }

    counts = map_batches(
        repartition_if_small(select_texts(docs)),
        count_partition_words,
        "word string, seen bigint",
    )
    return (
        counts.filter(col("seen") > 0).groupBy("word").agg(F.sum("seen").alias("seen"))
    )


def unigram_scores(
    docs: DataFrame, train_docs: DataFrame, frequent_words: int = FREQUENT_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` for each row of ``docs``.

    A text's tokens are its words plus an end token, so a null or empty text has one token. ``n_known`` counts
    those that also occur in ``train_docs``. ``train_tokens`` is the total token count of ``train_docs``, including
    duplicate rows. The score is the log10 probability of the tokens under additive smoothing, with a pseudo-count
    of 0.5 for each known token and for a single out-of-vocabulary token.
    """
    counts = materialize(count_words(train_docs))
    n_train_docs = train_docs.count()
    # Find the frequency cutoff from a few hundred log-scale buckets to avoid sorting the vocabulary.
    bucket = floor(_BANDS_PER_OCTAVE * log2("seen"))
    histogram = sorted(
        counts.groupBy(bucket).agg(count("*"), F.sum("seen")).collect(), reverse=True
    )
    bucket_ids, bucket_sizes, bucket_occurrences = (
        np.array(histogram, np.int64).reshape(-1, 3).T
    )
    vocab_size = int(bucket_sizes.sum())
    n_train_words = int(bucket_occurrences.sum())
    normalizer = (
        n_train_words
        + n_train_docs
        + PSEUDO_COUNT * (vocab_size + (n_train_docs > 0) + 1)
    )
    is_frequent = bucket > int(
        bucket_ids[bucket_sizes.cumsum() > frequent_words].max(initial=-1)
    )
    frequent_counts = counts.filter(
        is_frequent & (octet_length("word") <= _FREQUENT_WORD_BYTES)
    )
    lookup_bc = docs.sparkSession.sparkContext.broadcast(
        frequent_counts.toArrow().combine_chunks()
    )

    def score_frequent_words(texts: pa.Array) -> Columns:
        words = TokenizedTexts.lower_case(texts)
        lookup = lookup_bc.value
        word_counts = (
            lookup["seen"]
            .take(pc.index_in(words.spellings, lookup["word"]))
            .fill_null(0)
            .to_numpy()
        )
        log_counts = np.log10(word_counts + PSEUDO_COUNT) * (word_counts > 0)
        rare_idx = np.flatnonzero((word_counts == 0).take(words.codes))
        return {
            "n_words": np.diff(words.bounds),
            "logs": row_sums(log_counts.take(words.codes), words.bounds),
            "rare": as_lists(
                words.spellings.take(words.codes[rare_idx]),
                rare_idx.searchsorted(words.bounds),
            ),
        }

    scores = map_texts(
        docs,
        score_frequent_words,
        "n_words bigint, logs double, rare array<string>",
        max_bytes=_SLICE_BYTES,
    )
    # Materialize so the generated row ids stay stable across task retries.
    scores = materialize(
        scores.withColumns(
            {"row": monotonically_increasing_id(), "n_rare": size("rare")}
        )
    )
    rare_word_scores = (
        scores.select("row", explode("rare").alias("word"))
        .join(counts, "word")
        .groupBy("row")
        .agg(
            count("*").alias("n_found"),
            F.sum(log10(col("seen") + PSEUDO_COUNT)).alias("found_logs"),
        )
    )
    n_tokens = col("n_words") + 1
    n_unknown = col("n_rare") - zeroifnull("n_found")
    log_count_sum = (
        col("logs") + zeroifnull("found_logs") + n_unknown * math.log10(PSEUDO_COUNT)
    )
    return scores.join(rare_word_scores, "row", "left").select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (col("n_words") - n_unknown + int(n_train_docs > 0)).alias("n_known"),
        lit(n_train_words + n_train_docs).cast("bigint").alias("train_tokens"),
        (
            log_count_sum
            + math.log10(n_train_docs + PSEUDO_COUNT)
            - n_tokens * math.log10(normalizer)
        ).alias("base_score"),
    )
