"""Workspace registry that retains the five latest documents per profile and document kind."""

from __future__ import annotations

from pyspark.sql import DataFrame

from axlewatch.operators.registry import HISTORY_KEYS, get_latest_documents
from axlewatch.sources.tables import SCHEMAS
from axlewatch.sources.workspace import Workspace


class Registry:
    def __init__(self, workspace: Workspace):
        self.table = workspace.table("registry", key=HISTORY_KEYS)

    def merge(self, docs_df: DataFrame) -> None:
        """Upsert documents, retaining only the five latest per profile and kind.

        Only the keys present in ``docs_df`` are rewritten. The merge is idempotent.
        """
        candidates_df = get_latest_documents(docs_df).drop("recency")
        if self.table.exists():
            existing_df = (
                self.read()
                .drop("recency")
                .join(candidates_df, list(HISTORY_KEYS), "semi")
            )
            candidates_df = (
                existing_df.unionByName(candidates_df)
                .repartition(*HISTORY_KEYS)
                .dropDuplicates([*HISTORY_KEYS, "doc_id"])
            )
        self.table.upsert(get_latest_documents(candidates_df))

    def read(self) -> DataFrame:
        """Return the retained documents with their ``recency`` rank."""
        return self.table.read_as(f"{SCHEMAS['registry_docs']}, recency int")
