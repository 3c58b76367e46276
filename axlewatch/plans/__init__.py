"""Batch jobs.

Each job takes a SparkSession and the directory containing the input tables, and returns its result. Jobs that
persist output also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``*_sql`` module holds the DuckDB reference queries for the matching job module,
and the tests compare their results.
"""
