"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random sign vector. A trigram is encoded by multiplying (binding) its letter vectors,
each rotated by its position. A text vector is the sum (bundle) of its trigram vectors, and a language prototype is
the sum of its training text vectors. The predicted language is the one with the highest cosine similarity.

Training shuffles one vector per task and language, and prediction requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct

from axlewatch.llm.arrays import (
    matrix_to_list_array,
    hash_integers,
    run_start_mask,
    tally,
)
from axlewatch.llm.frames import (
    Columns,
    map_batches,
    map_texts,
    rebatch_by_text_size,
    select_texts,
)
from axlewatch.session import collect_at_most, coalesce_for_sketch, repartition_if_small

UNDETERMINED = "und"
DIMENSIONS = 2_048
# Exceeds the number of existing language codes. Bounds the size of the broadcast prototypes.
MAX_LANGUAGES = 10_000

_SLICE_LIMITS = {"max_bytes": 2**19, "max_rows": 256}
_TRIGRAMS_PER_CHUNK = 512


@dataclass(frozen=True)
class LanguageProfiles:
    """Nearest-prototype classifier holding the languages, in code point order, and a prototype vector for each."""

    languages: list[str]
    prototypes: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, dimensions: int = DIMENSIONS) -> LanguageProfiles:
        """Sum the ``text`` vectors into one prototype per ``lang``. Rows missing either value are ignored, and
        duplicate rows count each time. The sums are integers, so they do not depend on the partitioning.
        """
        if dimensions < 192 or dimensions % 64:
            raise ValueError("dimensions must be a multiple of 64, and 192 at least")

        def sum_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            sums: dict[str, np.ndarray] = {}
            for batch in rebatch_by_text_size(batches, **_SLICE_LIMITS):
                langs = pc.dictionary_encode(batch["lang"])
                vectors = sum_trigram_vectors(
                    batch["text"], langs.indices.to_numpy(), dimensions
                )
                for lang, vector in zip(langs.dictionary.to_pylist(), vectors):
                    sums[lang] = sums.get(lang, 0) + vector
            if sums:
                yield {
                    "lang": list(sums),
                    "vector": matrix_to_list_array(np.stack(list(sums.values()))),
                }

        labelled = select_texts(
            docs.filter(col("lang").isNotNull()), col("lang").cast("string")
        )
        prototypes = (
            map_batches(
                coalesce_for_sketch(repartition_if_small(labelled)),
                sum_by_language,
                "lang string, vector array<double>",
            )
            .select("lang", posexplode("vector").alias("axis", "value"))
            .groupBy("lang", "axis")
            .agg(F.sum("value").alias("value"))
            .groupBy("lang")
            .agg(
                sort_array(collect_list(struct("axis", "value")))["value"].alias(
                    "vector"
                )
            )
        )
        profiles = sorted(
            row
            for row in collect_at_most(prototypes, MAX_LANGUAGES, "languages")
            if any(row.vector)
        )
        return cls(
            [row.lang for row in profiles],
            np.array([row.vector for row in profiles]).reshape(-1, dimensions),
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, ``score`` (cosine similarity clipped to [0, 1]), ``n_chars`` and
        ``has_letters`` for each row of ``docs``. Empty input produces empty output.

        Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model has no
        languages. Ties resolve to the first language. Texts are not truncated, and no other column is read.
        """
        labels = np.array([UNDETERMINED, *self.languages], object)
        dimensions = self.prototypes.shape[1]
        prototypes = docs.sparkSession.sparkContext.broadcast(self.prototypes)

        def predict_batch(texts: pa.Array) -> Columns:
            vectors = sum_trigram_vectors(texts, np.arange(len(texts)), dimensions)
            norm_products = np.outer(
                np.linalg.norm(vectors, axis=1),
                np.linalg.norm(prototypes.value, axis=1),
            )
            similarities = np.full((len(texts), len(labels)), -np.inf)
            np.divide(
                vectors @ prototypes.value.T,
                norm_products,
                out=similarities[:, 1:],
                where=norm_products > 0,
            )
            predictions = labels[similarities.argmax(axis=1)]
            scores = similarities.max(axis=1).clip(0, 1)
            text_stats = {
                "n_chars": pc.utf8_length(texts),
                "has_letters": vectors.any(axis=1),
            }
            return {"lang_pred": predictions, "score": scores, **text_stats}

        schema = "lang_pred string, score double, n_chars bigint, has_letters boolean"
        return map_texts(docs, predict_batch, schema, **_SLICE_LIMITS)


def sum_trigram_vectors(
    texts: pa.Array, group_ids: np.ndarray, dimensions: int
) -> np.ndarray:
    """Sum the trigram vectors of ``texts`` by group. ``group_ids`` holds the zero-based group of each text."""
    trigrams, trigram_idx, group_idx, counts = _count_trigrams(texts, group_ids)
    sums = np.zeros((group_ids.max() + 1, dimensions))
    # Single precision is twice as fast, and exact as long as no sum can exceed 2 ** 24.
    dtype = np.float32 if counts.sum() <= 2**24 else np.float64
    for start in range(0, len(trigrams), _TRIGRAMS_PER_CHUNK):
        vectors = encode_ngrams(
            trigrams[start : start + _TRIGRAMS_PER_CHUNK], dimensions
        ).astype(dtype)
        chunk = slice(*trigram_idx.searchsorted([start, start + len(vectors)]))
        count_matrix = np.zeros((len(sums), len(vectors)), dtype)
        count_matrix[group_idx[chunk], trigram_idx[chunk] - start] = counts[chunk]
        sums += count_matrix @ vectors
    return sums


def encode_ngrams(ngrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode each row of code points as a sign vector. Signs are bit-packed, so multiplication becomes XOR."""
    num_words = dimensions // 64
    packed = np.zeros((len(ngrams), num_words), np.uint64)
    for position, code_points in enumerate(ngrams.T):
        packed ^= hash_integers(
            code_points[:, None] * num_words + np.roll(np.arange(num_words), position)
        )
    return 1 - 2 * np.unpackbits(packed.view(np.uint8), axis=1).view(np.int8)


def _count_trigrams(
    texts: pa.Array, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct trigrams as code point rows, then trigram indices, groups and counts sorted by trigram.

    One trigram is centered on each letter. Letters are lowercased, and all other characters map to 0.
    """
    code_points = np.frombuffer(
        f" {' '.join(texts.to_pylist())}  ".encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    normalized = [
        ord(character.lower()[0]) if character.isalpha() else 0
        for character in map(chr, unique_code_points)
    ]
    alphabet, alphabet_idx = np.unique(normalized, return_inverse=True)
    code_point_to_id = np.zeros(unique_code_points[-1] + 1, np.int64)
    code_point_to_id[unique_code_points] = alphabet_idx
    letter_ids = code_point_to_id.take(code_points)
    alphabet_size = len(alphabet)
    num_groups = int(group_ids.max()) + 1

    keys = (
        (letter_ids[1:-1] * alphabet_size + letter_ids[:-2]) * alphabet_size
        + letter_ids[2:]
    ) * num_groups
    keys += np.repeat(group_ids, pc.utf8_length(texts).to_numpy() + 1)
    keys, counts = tally(
        keys.astype(np.int32) if alphabet_size**3 * num_groups < 2**31 else keys
    )
    letter_centered = slice(keys.searchsorted(alphabet_size**2 * num_groups), None)
    trigram_codes, group_idx = np.divmod(keys[letter_centered], num_groups)
    is_run_start = run_start_mask(trigram_codes)
    middle, before, after = np.unravel_index(
        trigram_codes[is_run_start], (alphabet_size, alphabet_size, alphabet_size)
    )
    return (
        alphabet[np.stack([before, middle, after], axis=1)],
        is_run_start.cumsum() - 1,
        group_idx,
        counts[letter_centered],
    )
