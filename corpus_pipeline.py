"""Pipeline that converts raw documents into token files for language model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from axlewatch.llm import stages

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("near_dedup", stages.drop_near_duplicates),
    ("decontamination", stages.drop_benchmark_leaks),
    ("source_mixing", stages.balance_sources),
    ("token_output", stages.store_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table and return the location and checksum of each stored document."""
    return stages.run_stages(spark, sf_dir, STAGES)
