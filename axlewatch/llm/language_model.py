"""Text scoring with online logistic context mixing. See ``bit_mixer`` for the numerical routines.

Fitting counts the bits of all training texts under several hashed contexts. The counts grow with the corpus,
so they are stored as a table (``context_counts``). The context weights and the final probability map adapt online
while a text is scored. They are reset for each text, so scores do not depend on the partitioning.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from axlewatch.llm.bit_mixer import (
    EQUAL_WEIGHTS,
    OddsLookup,
    ByteStream,
    code_lengths,
    fit_mixer_weights,
)
from axlewatch.llm.context_counts import FREQUENT_CELLS, SLICE_BYTES, ContextCounts
from axlewatch.llm.frames import Columns, short_lived_shuffles, select_texts


@dataclass(frozen=True)
class ContextMixingModel:
    """Language model holding the ``counts`` of all contexts seen in training and the initial mixer ``weights``."""

    counts: ContextCounts
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        frequent_cells: int = FREQUENT_CELLS,
        slice_bytes: int = SLICE_BYTES,
    ) -> ContextMixingModel:
        """Fit on the full ``text`` of every row. Null texts are treated as empty, and duplicates count each time.

        The initial weights are the byte-weighted mean of mixers that together cover all training texts. Each
        nibble is excluded from its own counts (leave-one-out), as the mixers would otherwise overfit to the
        longest context. With no training text, all bits have even odds.
        """

        def fit_batch_weights(
            batch: pa.Table, stream: ByteStream, odds_lookup: OddsLookup
        ) -> Columns:
            return {
                "n_bytes": [len(stream.data)],
                "weights": [fit_mixer_weights(stream, odds_lookup).ravel()],
            }

        with short_lived_shuffles(docs.sparkSession):
            texts = select_texts(docs)
            counts = ContextCounts.of(texts, frequent_cells, slice_bytes)
            batch_weights = counts.map_with_odds(
                texts,
                fit_batch_weights,
                "n_bytes bigint, weights array<double>",
                unseen=True,
            )
            # Sum as decimals so that the result does not depend on row order.
            weighted_sum = F.sum(
                (col("col") * col("n_bytes")).cast("decimal(28,8)")
            ).cast("double")
            means = (
                batch_weights.select("n_bytes", posexplode("weights"))
                .groupBy("pos")
                .agg(weighted_sum / F.sum("n_bytes"))
            )
            weights = [mean for _, mean in sorted(means.collect())] or EQUAL_WEIGHTS
        return cls(counts, np.array(weights, np.float32).reshape(EQUAL_WEIGHTS.shape))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_bytes``, ``log10_probability`` and ``bits_per_byte`` for each row of ``docs``.

        Metrics are computed on the normalized text: ASCII-lowercased words, each followed by one space, plus an
        end-of-text byte. A null or empty text consists of only that byte. Texts are not truncated, and no other
        column is read. Identical texts get identical scores, and empty input produces empty output.
        """
        weights = self.weights

        def score_batch(
            batch: pa.Table, stream: ByteStream, odds_lookup: OddsLookup
        ) -> Columns:
            nats = code_lengths(stream, odds_lookup, weights)
            sizes = np.diff(stream.bounds)
            return {
                "doc_id": batch["doc_id"].combine_chunks(),
                "n_bytes": sizes,
                "log10_probability": -nats / math.log(10),
                "bits_per_byte": nats / math.log(2) / sizes,
            }

        schema = "doc_id bigint, n_bytes bigint, log10_probability double, bits_per_byte double"
        return self.counts.map_with_odds(select_texts(docs), score_batch, schema)
