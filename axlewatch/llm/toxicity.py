"""Score toxicity with two class-conditional Kneser-Ney language models, trained on toxic and ordinary texts.

Both are interpolated bigram models. Each backs off to its own continuation counts and then to continuation counts
shared by both classes, so an expression unseen in one class still has a small nonzero probability. A text is
scored by its per-word log-likelihood ratio.

Counts are also pooled across words. Estimating every word per class would let the sampling noise of thousands of
neutral words outweigh a few insults, so only *expressions* (words and stems that are significantly more frequent
in one class) get their own counts. Each word maps to its most discriminative expression. All remaining words map
to a single out-of-vocabulary (OOV) symbol, within which both classes share the same word distribution.

Expressions and counts grow with the labelled data, so they remain DataFrames: broadcast when small, and
shuffle-joined otherwise. Near-duplicates are removed so that their neutral words are not selected as expressions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    log,
    max_by,
    monotonically_increasing_id,
    struct,
    tanh,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from axlewatch.llm.arrays import as_lists, offsets_to_row_indices, tally
from axlewatch.llm.frames import (
    Columns,
    broadcast_if_small,
    assign_slices,
    is_broadcastable,
    map_batches,
    map_cogroups,
    map_groups,
    rebatch_by_text_size,
    select_texts,
)
from axlewatch.llm.near_duplicates import near_duplicate_groups
from axlewatch.llm.words import TokenizedTexts
from axlewatch.session import materialize, repartition_if_small

DISCOUNT = 0.75
# Minimum between-class frequency ratio and minimum G statistic for selecting an expression.
# A G statistic of 15 corresponds to a p-value of about 1e-4.
MIN_LIFT = 4.0
MIN_EVIDENCE = 15.0

_STEM_LENGTHS = range(4, 9)
_WORD_END = " "
_MAX_USES_PER_TEXT = 3
_RATIO_DECIMALS = 3
_COPY_SHINGLE_WORDS = 3
_CLASSES = ("ordinary", "toxic")
_EVIDENCE_SORT_KEYS = [("evidence", "descending"), ("form", "ascending")]


@dataclass(frozen=True)
class ToxicityModel:
    """Classifier with an ``expressions`` table and a ``bigrams`` model over their symbols and the OOV symbol 0.
    The probability that a text is toxic is the logistic function of ``slope * log_ratio + intercept``.
    """

    expressions: DataFrame
    bigrams: KneserNey
    slope: float = 0.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        discount: float = DISCOUNT,
        min_evidence: float = MIN_EVIDENCE,
    ) -> ToxicityModel:
        """Train on the ``docs`` whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

        Identical texts are deduplicated and labelled toxic if any duplicate is. Each near-duplicate group keeps
        its longest text per class. If either class is missing, no expressions are selected and all texts with
        words get the same score.
        """
        examples = _build_training_examples(docs, labels)
        expressions = materialize(
            _select_discriminative_expressions(examples, min_evidence)
        )
        doc_bigrams = _extract_bigrams(examples, expressions, "toxic")
        count_aggs = [
            F.sum(when(col("toxic") == label, col("seen")).otherwise(0))
            for label in (0, 1)
        ]
        counts = (
            doc_bigrams.select("toxic", inline("bigrams"))
            .groupBy("previous", "next")
            .agg(*count_aggs)
        )
        counts = counts.toDF("previous", "next", *_CLASSES)
        model = cls(
            expressions, KneserNey.fit(counts, expressions.count() + 1, discount)
        )
        # The smallest probability bounds the log-ratio, so rounding limits the rows collected to the driver.
        log_ratios = model._compare(doc_bigrams, "toxic").filter(col("n_words") > 0)
        histogram = (
            log_ratios.groupBy(F.round("log_ratio", _RATIO_DECIMALS), "toxic")
            .count()
            .collect()
        )
        slope, intercept = _fit_logistic(
            *np.array(sorted(histogram), float).reshape(-1, 3).T
        )
        return replace(model, slope=slope, intercept=intercept)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return one row per input row with ``doc_id``, ``n_words``, the per-word log-likelihood under each model
        (``ordinary_fit``, ``toxic_fit``), their difference ``log_ratio``, and a ``score`` between 0 and 1.

        Null texts and texts without words get 0 for every metric. Texts are not truncated, and no other columns
        are read. Identical texts get identical scores, and empty input produces empty output.
        """
        probability = (
            1 + tanh((self.slope * col("log_ratio") + self.intercept) / 2)
        ) / 2
        log_ratios = self._compare(
            _extract_bigrams(select_texts(docs), self.expressions, "doc_id"), "doc_id"
        )
        return log_ratios.withColumn(
            "score", when(col("n_words") > 0, probability).otherwise(0.0)
        )

    def _compare(self, doc_bigrams: DataFrame, passthrough_col: str) -> DataFrame:
        bigrams = doc_bigrams.select(
            "row", passthrough_col, "n_words", inline_outer("bigrams")
        )
        # Sum as decimals so the result does not depend on aggregation order.
        sums = [
            F.sum((col("seen") * col(f"{name}_log")).cast("decimal(28,12)"))
            for name in _CLASSES
        ]
        means = [
            zeroifnull(try_divide(total.cast("double"), "n_words")) for total in sums
        ]
        log_likelihoods = (
            self.bigrams.with_logs(bigrams)
            .groupBy("row", passthrough_col, "n_words")
            .agg(*means)
        )
        log_likelihoods = log_likelihoods.drop("row").toDF(
            passthrough_col, "n_words", "ordinary_fit", "toxic_fit"
        )
        return log_likelihoods.withColumn(
            "log_ratio", col("toxic_fit") - col("ordinary_fit")
        )


@dataclass(frozen=True)
class KneserNey:
    """Per-class counts by bigram (``pairs``), by ``previous`` symbol (``contexts``) and by ``next`` symbol
    (``continuations``). Both classes share the lowest-order distribution.

    The OOV symbol 0 represents a different word in almost every occurrence, so each occurrence counts as a new
    context and the following symbol is predicted from continuation counts alone.
    """

    pairs: DataFrame
    contexts: DataFrame
    continuations: DataFrame
    sums: dict[str, float]
    symbols: int
    discount: float

    @classmethod
    def fit(cls, counts: DataFrame, n_symbols: int, discount: float) -> KneserNey:
        """Fit the model from the ``ordinary`` and ``toxic`` counts of each (``previous``, ``next``) bigram."""

        def build_aggs(*names: str) -> Iterator[Column]:
            for name in names:
                count = col(name)
                above_discount = col(name) > discount
                discounted = zeroifnull(
                    F.sum(when(above_discount, count))
                ) - discount * count_if(above_discount)
                yield from (
                    zeroifnull(F.sum(count)).alias(f"{name}_total"),
                    discounted.alias(f"{name}_kept"),
                )

        counts = materialize(counts)
        follows_oov = col("previous") == 0
        pairs = counts.filter(~follows_oov).withColumnsRenamed(
            {name: f"{name}_pair" for name in _CLASSES}
        )
        contexts = materialize(
            pairs.groupBy("previous").agg(*build_aggs("ordinary_pair", "toxic_pair"))
        )
        n_contexts = [
            F.sum(when(follows_oov, col(name)).otherwise(least(name, lit(1))))
            for name in _CLASSES
        ]
        count_cols = "ordinary_next", "toxic_next", "shared_next"
        continuations = materialize(
            counts.groupBy("next")
            .agg(*n_contexts, sum(n_contexts))
            .toDF("next", *count_cols)
        )
        tables = map(broadcast_if_small, (pairs, contexts, continuations))
        return cls(
            *tables,
            continuations.agg(*build_aggs(*count_cols)).first().asDict(),
            n_symbols,
            discount,
        )

    def with_logs(self, bigrams: DataFrame) -> DataFrame:
        """Add ``ordinary_log`` and ``toxic_log``, the per-class log-probabilities of ``next`` given ``previous``."""

        def interpolate(name: str, lower_order: Column | float) -> Column:
            total = greatest(f"{name}_total", lit(1))
            discounted_prob = greatest(col(name) - self.discount, lit(0)) / total
            return (
                discounted_prob + (1 - zeroifnull(f"{name}_kept") / total) * lower_order
            )

        with_counts = (
            bigrams.join(self.pairs, ["previous", "next"], "left")
            .join(self.contexts, "previous", "left")
            .join(self.continuations, "next", "left")
            .withColumns({name: lit(value) for name, value in self.sums.items()})
        )
        shared_prob = interpolate("shared_next", 1 / self.symbols)
        probs = {
            name: interpolate(f"{name}_pair", interpolate(f"{name}_next", shared_prob))
            for name in _CLASSES
        }
        return with_counts.select(
            *bigrams.columns,
            *[log(prob).alias(f"{name}_log") for name, prob in probs.items()],
        )


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    targets = labels.select(col("doc_id").cast("bigint"), col("toxic").cast("bigint"))
    targets = materialize(
        targets.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    labelled = select_texts(docs).join(broadcast_if_small(targets), "doc_id")
    deduplicated = labelled.groupBy("text").agg(F.max("toxic").alias("toxic"))
    deduplicated = materialize(deduplicated.withColumn("doc_id", xxhash64("text")))
    groups = near_duplicate_groups(deduplicated, _COPY_SHINGLE_WORDS).join(
        deduplicated.drop("text"), "doc_id"
    )
    # Keep one representative per class, since a toxic text may be an ordinary text with an insult inserted.
    longest_doc_id = max_by("doc_id", struct("n_shingles", "doc_id")).alias("doc_id")
    representative_ids = materialize(
        groups.groupBy("component_id", "toxic").agg(longest_doc_id).select("doc_id")
    )
    return deduplicated.join(
        broadcast_if_small(representative_ids), "doc_id", "semi"
    ).drop("doc_id")


def _iter_word_forms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the candidate forms of each word: its stems, then the full word with a trailing space as end marker.
    A stem is null if the word is shorter than the stem length."""
    words, lengths = words.cast(pa.string()), pc.utf8_length(words)
    for length in _STEM_LENGTHS:
        yield pc.if_else(
            pc.greater_equal(lengths, length),
            pc.utf8_slice_codeunits(words, 0, length),
            None,
        )
    yield pc.binary_join_element_wise(words, "", _WORD_END)


def _select_discriminative_expressions(
    examples: DataFrame, min_evidence: float
) -> DataFrame:
    """Return ``form``, ``evidence`` and ``symbol`` for words and stems significantly more frequent in one class.

    A word counts at most once per text. A stem counts once per distinct word that starts with it, capped at
    ``_MAX_USES_PER_TEXT`` so that a single text cannot cause a form to be selected.
    """

    def count_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_text_size(batches):
            words = TokenizedTexts.normalised(batch["text"])
            labels = batch["toxic"].to_numpy()
            word_keys, _ = tally(
                offsets_to_row_indices(words.bounds) << 32 | words.codes
            )
            doc_idx = word_keys >> 32
            word_idx = word_keys & 0xFFFFFFFF
            for forms in _iter_word_forms(words.spellings):
                encoded = pc.dictionary_encode(forms, "encode")
                form_keys, n_variants = tally(
                    doc_idx << 32 | encoded.indices.to_numpy()[word_idx]
                )
                bins = 2 * (form_keys & 0xFFFFFFFF) + labels[form_keys >> 32]
                counts = np.bincount(
                    bins,
                    n_variants.clip(max=_MAX_USES_PER_TEXT),
                    2 * len(encoded.dictionary),
                )
                yield {
                    "form": encoded.dictionary,
                    "ordinary": counts[::2],
                    "toxic": counts[1::2],
                }

    ordinary = col("ordinary")
    toxic = col("toxic")
    count_aggs = F.sum(ordinary).alias("ordinary"), F.sum(toxic).alias("toxic")
    form_counts = map_batches(
        examples, count_forms, "form string, ordinary bigint, toxic bigint"
    )
    form_counts = materialize(
        form_counts.filter(col("form").isNotNull()).groupBy("form").agg(*count_aggs)
    )
    totals = (
        form_counts.filter(col("form").endswith(_WORD_END)).agg(*count_aggs).first()
    )
    if not all(totals):
        return form_counts.filter(lit(False)).selectExpr(
            "form", "0D AS evidence", "0L AS symbol"
        )
    rates = ordinary / totals.ordinary, toxic / totals.toxic
    per_class_log_likelihood = _log_likelihood(
        ordinary, totals.ordinary
    ) + _log_likelihood(toxic, totals.toxic)
    g_statistic = 2 * (
        per_class_log_likelihood - _log_likelihood(ordinary + toxic, sum(totals))
    )
    is_candidate = (greatest(*rates) >= MIN_LIFT * least(*rates)) & (
        ordinary + toxic > _MAX_USES_PER_TEXT
    )
    selected = form_counts.filter(is_candidate & (g_statistic >= min_evidence))
    return selected.select(
        "form",
        g_statistic.alias("evidence"),
        (monotonically_increasing_id() + 1).alias("symbol"),
    )


def _log_likelihood(hits: Column, trials: int) -> Column:
    """Return the Bernoulli log-likelihood of ``hits`` out of ``trials`` at the maximum-likelihood rate."""
    return sum(
        when(count > 0, count * log(count / trials)).otherwise(0)
        for count in (hits, trials - hits)
    )


def _extract_bigrams(
    texts: DataFrame, expressions: DataFrame, passthrough_col: str
) -> DataFrame:
    """Return a unique ``row`` id, ``passthrough_col``, ``n_words`` and the distinct ``bigrams`` of each text.

    If ``expressions`` is too large to broadcast, each slice of texts is joined with only the expressions it uses.
    """

    def to_bigrams(
        batches: Iterator[pa.RecordBatch], lookup: pa.Table
    ) -> Iterator[Columns]:
        lookup = lookup.sort_by(_EVIDENCE_SORT_KEYS)
        for batch in rebatch_by_text_size(batches):
            yield {
                passthrough_col: batch[passthrough_col],
                **_count_bigrams(batch["text"], lookup),
            }

    def extract_forms(rows: pa.Table) -> Iterator[Columns]:
        words = TokenizedTexts.normalised(rows["text"].combine_chunks()).spellings
        for forms in map(pc.unique, _iter_word_forms(words)):
            yield {"slice": pa.repeat(rows["slice"][0], len(forms)), "form": forms}

    schema = f"{passthrough_col} bigint, n_words bigint, bigrams array<struct<previous bigint, next bigint, seen bigint>>"
    if is_broadcastable(expressions):
        lookup_bc = texts.sparkSession.sparkContext.broadcast(expressions.toArrow())
        bigrams = map_batches(
            repartition_if_small(texts),
            lambda batches: to_bigrams(batches, lookup_bc.value),
            schema,
        )
    else:
        sliced, _ = assign_slices(texts)
        lookups = map_groups(
            sliced, "slice", extract_forms, "slice int, form string"
        ).join(expressions, "form")
        bigrams = map_cogroups(
            sliced,
            lookups,
            ["slice"],
            lambda rows, lookup: to_bigrams(rows.to_batches(), lookup),
            schema,
        )
    # Materialize so the generated row ids stay stable across task retries.
    return materialize(bigrams.withColumn("row", monotonically_increasing_id()))


def _count_bigrams(texts: pa.Array, lookup: pa.Table) -> Columns:
    """Count the symbol bigrams in each text, using symbol 0 as the initial context.
    The expressions in ``lookup`` must be sorted by descending ``evidence``."""
    words = TokenizedTexts.normalised(texts)
    known_forms = lookup["form"].combine_chunks().cast(pa.string())
    ranks = pc.min_element_wise(
        *[
            pc.index_in(forms, known_forms)
            for forms in _iter_word_forms(words.spellings)
        ]
    )
    symbols, codes = np.unique(
        np.append(lookup["symbol"].take(ranks).fill_null(0).to_numpy(), 0),
        return_inverse=True,
    )
    current = codes.take(words.codes)
    previous = np.roll(current, 1)
    previous[words.bounds[words.bounds < len(current)]] = 0
    flat_idx, counts = tally(
        (offsets_to_row_indices(words.bounds) * len(symbols) + previous) * len(symbols)
        + current
    )
    doc_idx, previous, current = np.unravel_index(
        flat_idx, (len(texts), len(symbols), len(symbols))
    )
    bigrams = pa.StructArray.from_arrays(
        [symbols[previous], symbols[current], counts], ["previous", "next", "seen"]
    )
    return {
        "n_words": np.diff(words.bounds),
        "bigrams": as_lists(bigrams, doc_idx.searchsorted(range(len(texts) + 1))),
    }


def _fit_logistic(
    log_ratios: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept by Platt scaling. Smoothed targets keep them finite for separable classes."""
    n_toxic = counts @ labels
    n_ordinary = counts @ (1 - labels)
    weights = np.array([0.0, np.log((n_toxic + 1) / (n_ordinary + 2))])
    if not n_toxic or not n_ordinary:
        return 0.0, float(weights[1])
    target = np.where(labels > 0, (n_toxic + 1) / (n_toxic + 2), 1 / (n_ordinary + 2))
    design_matrix = np.stack([log_ratios, np.ones(len(log_ratios))], axis=1)

    def loss(candidate: np.ndarray) -> float:
        return counts @ (
            np.logaddexp(0, design_matrix @ candidate)
            - target * (design_matrix @ candidate)
        )

    for _ in range(50):
        probs = (1 + np.tanh(design_matrix @ weights / 2)) / 2
        hessian = design_matrix.T * (counts * probs * (1 - probs)) @ design_matrix
        step = np.linalg.lstsq(hessian, design_matrix.T @ (counts * (target - probs)))[
            0
        ]
        weights = min((weights + step / 2**halvings for halvings in range(8)), key=loss)
    return float(weights[0]), float(weights[1])
