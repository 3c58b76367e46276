"""Corpus pipeline stages. Each takes ``(spark, docs, data_dir)`` and works on any documents table.

All but the last return rows of ``docs`` with every column preserved, regardless of its name. Empty input produces
empty output. See each stage's underlying operator for how nulls, ties and duplicate ids are handled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence, struct

from axlewatch.llm.corpus import read_corpus_table, tokenizer_path
from axlewatch.llm.decontamination import find_leaks
from axlewatch.llm.frames import broadcast_if_small, deduplicate_by_key
from axlewatch.llm.language_id import LanguageProfiles
from axlewatch.llm.mixing import cyclic_weights, compute_document_sizes, mix
from axlewatch.llm.near_duplicates import near_duplicate_groups
from axlewatch.llm.token_files import read_token_checksums, write_token_files
from axlewatch.session import make_unique_path, materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Text in an unknown script scores below this cosine similarity. Very short text in a known language can too,
# hence the minimum length.
MIN_LANGUAGE_SCORE, MIN_CHARS_TO_JUDGE = 0.1, 40
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER, END_ID = "byte_bpe_50k.json", 2


def run_stages(
    spark: SparkSession, data_dir: str, stages: Iterable[tuple[str, Stage]]
) -> DataFrame:
    """Apply ``stages`` to the ``documents`` table in order, materializing each result in the shared directory."""
    docs = read_corpus_table(spark, data_dir, "documents")
    base_dir = make_unique_path(spark, "corpus")
    for name, stage in stages:
        docs = materialize(stage(spark, docs, data_dir), f"{base_dir}/{name}")
    return docs


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    min_score: float = MIN_LANGUAGE_SCORE,
) -> DataFrame:
    """Drop documents that have no letters, or are long enough to classify but match no known language.

    Known languages come from the ``lang`` column of ``docs``; if there are none, the language check is skipped.
    Rows with the same id, including null, are kept or dropped together.
    """
    profiles = LanguageProfiles.fit(docs)
    is_unknown = (
        (col("score") < min_score)
        & (col("n_chars") >= MIN_CHARS_TO_JUDGE)
        & bool(profiles.languages)
    )
    return _exclude_rejected(
        docs, profiles.predict(docs).filter(~col("has_letters") | is_unknown)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates, once."""
    docs = deduplicate_by_key(docs, "doc_id", ["text"])
    return _exclude_rejected(docs, near_duplicate_groups(docs).filter(~col("kept")))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents containing a ``benchmark`` item. Rows with the same id, including null, are dropped together."""
    return _exclude_rejected(
        docs, find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    )


def balance_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample documents to match ``SOURCE_WEIGHTS``, cycled over the sources. Copies keep their id."""
    docs = deduplicate_by_key(docs, "doc_id", ["text", "source"])
    sizes = compute_document_sizes(docs)
    copies = (
        mix(sizes, cyclic_weights(sizes, SOURCE_WEIGHTS))
        .filter(col("copies") > 0)
        .select("doc_id", "copies")
    )
    sampled = docs.select("doc_id", struct("*").alias("row")).join(
        broadcast_if_small(copies), "doc_id"
    )
    return sampled.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def store_token_ids(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files and read back ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` for each document.

    Files are written to ``out_dir``, which defaults to a new path in the shared directory.
    """
    output_path = out_dir or make_unique_path(spark, "tokens")
    write_token_files(
        docs, output_path, tokenizer_path(TOKENIZER, tokenizer_dir), END_ID
    )
    return read_token_checksums(spark, output_path)


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    rejected_ids = materialize(rejected.select("doc_id").distinct())
    return docs.join(
        broadcast_if_small(rejected_ids),
        docs["doc_id"].eqNullSafe(rejected_ids["doc_id"]),
        "anti",
    )
