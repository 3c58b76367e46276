"""Input tables and file paths for the corpus jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from axlewatch.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text),
    ``pages`` (page_id, url) or ``embeddings`` (vec_id, embedding), including any additional columns.
    """
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    Only the driver reads the file; executors receive it by broadcast."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
