"""Job entry points for the corpus operators. Each takes a session and a data directory and processes a full table.

Jobs that train a model hold out 20% of the documents by the CRC-32 of their id and flag them as ``held_out``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from axlewatch.llm.corpus import read_corpus_table, tokenizer_path
from axlewatch.llm.decontamination import contamination_report, find_leaks
from axlewatch.llm.frames import deduplicate_by_key, short_lived_shuffles, select_texts
from axlewatch.llm.language_id import LanguageProfiles
from axlewatch.llm.language_model import ContextMixingModel
from axlewatch.llm.mixing import cyclic_weights, compute_document_sizes, mix
from axlewatch.llm.near_duplicates import near_duplicate_groups
from axlewatch.llm.stages import SOURCE_WEIGHTS, store_token_ids
from axlewatch.llm.token_counts import count_tokens, read_vocabulary
from axlewatch.llm.toxicity import ToxicityModel
from axlewatch.llm.unigram_baseline import unigram_scores
from axlewatch.llm.url_filter import classify_urls
from axlewatch.llm.vector_search import MTreeIndex, quantize
from axlewatch.session import materialize

ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")
PIECE_MODEL = "piece_bpe_32k.model"


def score_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the context-mixing model and under a word unigram baseline."""
    docs = deduplicate_by_key(
        select_texts(read_corpus_table(spark, data_dir, "documents")),
        "doc_id",
        ["text"],
    )
    train_docs = docs.filter(~_is_held_out(1))
    with short_lived_shuffles(spark):
        scores = materialize(ContextMixingModel.fit(train_docs).score(docs))
    baseline = unigram_scores(docs, train_docs)
    scores = scores.withColumnRenamed("log10_probability", "score")
    return baseline.join(scores, "doc_id").select(
        "doc_id",
        _is_held_out(1),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_bytes",
        "bits_per_byte",
    )


def export_token_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as range-coded token ids, then read them back and return their locations and checksums."""
    return store_token_ids(
        spark,
        read_corpus_table(spark, data_dir, "documents"),
        data_dir,
        out_dir,
        tokenizer_dir,
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained on ``labels``."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scores = ToxicityModel.fit(docs, labels.filter(~_is_held_out(0))).score(docs)
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select(
        "doc_id", _is_held_out(0), "score", predicted, "toxic_fit", "ordinary_fit"
    )


def report_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which ``benchmark`` items each document contains."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination_report(docs, find_leaks(docs, benchmark))


def count_document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's most likely segmentation under a SentencePiece vocabulary."""
    vocabulary = read_vocabulary(tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return count_tokens(read_corpus_table(spark, data_dir, "documents"), vocabulary)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a data mix whose source weights cycle through 5, 2, 1."""
    sizes = compute_document_sizes(read_corpus_table(spark, data_dir, "documents"))
    return mix(sizes, cyclic_weights(sizes, SOURCE_WEIGHTS))


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to the longest rule that matches its URL."""
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages"), ALLOWED_URLS, BLOCKED_URLS
    )


def search_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the top ``k`` neighbors by inner product for each embedding whose id is a multiple of ``query_every``."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"), scale=64)
    return MTreeIndex.build(vectors).search(
        vectors.filter(col("vec_id") % query_every == 0), k
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have Jaccard similarity of at least 0.85, keeping one per group."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), width=3, threshold=0.85
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the ``lang`` labels of the training split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = LanguageProfiles.fit(docs.filter(~_is_held_out(0))).predict(docs)
    return predictions.select("doc_id", _is_held_out(0), "lang_pred", "score")


def _is_held_out(fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % 5 == fold).alias("held_out")
