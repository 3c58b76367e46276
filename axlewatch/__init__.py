"""Fleet-health analytics on Spark: ingest, train, score, explain and monitor."""

__version__ = "0.1.0"
