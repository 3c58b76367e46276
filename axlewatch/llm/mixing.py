"""Resample sources to target weights using entropy balancing (Hainmueller, 2012).

Finds the per-document sampling rates that meet each source's target word count while minimizing the relative
entropy from sampling every document once. The solution is an exponential tilt,
``min(max_copies, exp(tilt * size))``, with one dual variable per source. Long documents therefore absorb most of
the adjustment, while short ones stay close to one copy. Rates are then rounded to integer copy counts.

Per-source state stays in a DataFrame, so any number of sources is supported, and no step requires a whole source
to fit in a single task.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    exp,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    signum,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from axlewatch.llm.frames import (
    broadcast_if_small,
    is_broadcastable,
    deduplicate_by_key,
    select_texts,
)
from axlewatch.operators.ordering import with_running_aggregates, with_row_number
from axlewatch.session import materialize, repartition_if_small

MAX_COPIES = 3
SEED = 42
# Relative tolerance between a source's expected and target word counts. Rounding corrects the residual.
TOLERANCE = 1e-4

_MAX_NEWTON_STEPS = 60
_ROUNDING_PASSES = 2
_NUM_BUCKETS = 1_024
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

log = logging.getLogger(__name__)


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return the materialized ``doc_id``, ``source`` and ``size`` (full-text word count) of each document.

    Null text has no words. Rows with a null id are dropped, and duplicate ids are resolved by keeping the greatest
    text, then the greatest source. No other columns are read.
    """
    texts = deduplicate_by_key(
        select_texts(docs, col("source").cast("string")), "doc_id", ["text", "source"]
    )
    size = regexp_count("text", lit(_WORD_PATTERN)).cast("bigint")
    return materialize(
        repartition_if_small(texts).select("doc_id", "source", size.alias("size"))
    )


def cyclic_weights(sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling ``pattern`` over the sources in code point order, nulls last."""
    sources = materialize(sizes.select("source").distinct()).withColumn(
        "everything", lit(0)
    )
    numbered = with_row_number(
        sources, ["everything"], [col("source").isNull(), col("source")], "number"
    )
    weight = lit([float(weight) for weight in pattern])[
        ((col("number") - 1) % len(pattern)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


def mix(
    sizes: DataFrame, weights: DataFrame, max_copies: int = MAX_COPIES, seed: int = SEED
) -> DataFrame:
    """Compute how many copies of each document to sample so that the sources match ``weights``.

    Returns one row per document in ``sizes``: ``doc_id``, ``size``, its source's ``source_size`` and ``target``,
    ``taken`` (words sampled from the document), ``source``, ``rate`` and ``copies``.

    The total word count is allocated to sources in proportion to their weights. Each source is capped at
    ``max_copies`` times its size, and any shortfall is redistributed. Null is treated as a regular source, and
    sources without a positive weight contribute no words. Each rate is rounded down or up, and documents with no
    words are kept once. Sampling is deterministic: random values are derived from ``seed`` and the id, and ties go
    to the smaller id. Empty input produces empty output.
    """
    documents = sizes.select("doc_id", "size", _key())
    histogram = materialize(
        documents.groupBy("key", "size").agg(F.sum("size").alias("words"))
    )
    sources = _solve_tilts(
        histogram, _compute_source_targets(histogram, weights, max_copies), max_copies
    )

    with_rates = documents.join(broadcast_if_small(sources), "key").withColumn(
        "rate", _sampling_rate(max_copies)
    )
    # Pareto sampling: round up in ascending order of odds(uniform draw) / odds(fractional part of the rate).
    uniform = (pmod(xxhash64(lit(seed), "doc_id"), lit(2**52)) + 0.5) / 2**52
    fraction = col("rate") % 1
    priority = coalesce(
        F.log(uniform / (1 - uniform)) - F.log(fraction / (1 - fraction)), lit(0.0)
    )
    rounded = materialize(
        with_rates.withColumns({"turn": priority, "copies": floor("rate")})
    )
    for _ in range(_ROUNDING_PASSES):
        rounded = _correct_rounding_error(rounded)
    sampled_words = (col("copies") * col("size")).alias("taken")
    return rounded.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "key.source",
        "rate",
        "copies",
    )


def _key() -> Column:
    """Wrap ``source`` in a struct to get a null-safe join key."""
    return struct("source").alias("key")


def _sampling_rate(max_copies: int) -> Column:
    return least(exp(col("tilt") * col("size")), lit(float(max_copies)))


def _compute_source_targets(
    histogram: DataFrame, weights: DataFrame, max_copies: int
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    Raises the level (words per unit of weight) until uncapped sources cover the shortfall of the capped ones.
    """
    weight = greatest(col("weight").cast("double"), lit(0.0))
    weights = weights.groupBy(_key()).agg(F.max("weight").alias("weight"))
    sources = (
        histogram.groupBy("key")
        .agg(F.sum("words").alias("source_size"))
        .join(weights, "key", "left")
    )
    sources = materialize(sources.withColumn("weight", weight))
    max_words = max_copies * col("source_size")
    level = 0.0
    while True:
        is_capped = max_words <= level * weight
        remaining_words = F.sum(
            col("source_size") - when(is_capped, max_words).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.select(
                "key", "source_size", least(max_words, level * weight).alias("target")
            )
        level = next_level


def _solve_tilts(
    histogram: DataFrame, sources: DataFrame, max_copies: int
) -> DataFrame:
    """Solve for each source's ``tilt`` with Newton's method and add it as a column.

    Each step computes the gradient and curvature of the dual in a distributed aggregation. The Hessian is diagonal
    because each document has exactly one source.

    Steps use the log of the word count, which is nearly linear in the tilt. A step that would leave the bracketing
    interval falls back to bisection.
    """
    tilt, low, high, target, expected = map(
        col, ("tilt", "low", "high", "target", "expected")
    )
    # Single-word documents need the largest tilt, which bounds the search. A saturating tilt meets a zero or
    # capped target exactly.
    saturating_tilt = when(target <= 0, -1e3).when(
        target >= max_copies * col("source_size"), 1e3
    )
    tilt_bound = coalesce(saturating_tilt, F.log(try_divide(target, "source_size")))
    initial = coalesce(saturating_tilt, lit(0.0))
    bracket = {
        "tilt": initial,
        "low": least(initial, tilt_bound),
        "high": greatest(initial, tilt_bound),
    }
    state = sources.withColumns(bracket)
    can_broadcast = is_broadcastable(state)

    words = col("words")
    rate = _sampling_rate(max_copies)
    curvature = F.sum(when(rate < max_copies, rate * words * col("size"))).alias(
        "curvature"
    )
    converged = F.abs(expected - target) <= TOLERANCE * target
    bracket_updates = {
        "low": when(expected < target, tilt).otherwise(low),
        "high": when(expected > target, tilt).otherwise(high),
    }
    newton = tilt + F.log(try_divide(target, expected)) * try_divide(
        expected, "curvature"
    )
    # Cast to single precision to discard the low-order bits, which depend on summation order.
    next_tilt = (
        when((newton >= low) & (newton <= high), newton)
        .otherwise((low + high) / 2)
        .cast("float")
    )
    for _ in range(_MAX_NEWTON_STEPS):
        joined = histogram.join(broadcast(state) if can_broadcast else state, "key")
        sums = joined.groupBy(*sources.columns, *bracket).agg(
            F.sum(rate * words).alias("expected"), curvature
        )
        tilt_updates = {
            "tilt": when(converged, tilt).otherwise(next_tilt),
            "solved": converged,
        }
        state = materialize(sums.withColumns(bracket_updates).withColumns(tilt_updates))
        if state.filter(~col("solved")).isEmpty():
            break
    else:
        log.warning(
            "entropy balancing stopped after %d steps; rounding closes what gap it can",
            _MAX_NEWTON_STEPS,
        )
    return state.select(*sources.columns, "tilt")


def _correct_rounding_error(rounded: DataFrame) -> DataFrame:
    """Flip the rounding direction of documents, in priority order, while that moves their source closer to its target.

    Documents too long to reduce the error are skipped, so a further pass makes finer corrections.

    Candidates are split by priority into a bounded number of buckets. Cumulative bucket totals identify the cutoff
    bucket in which a source reaches its target, and only the documents in that bucket are sorted.
    """
    size, copies, gap, bucket = map(col, ("size", "copies", "gap", "stretch"))
    gaps = materialize(
        rounded.groupBy("key").agg(
            (F.max("target") - F.sum(copies * size)).alias("gap")
        )
    )
    step = signum(gap).cast("bigint")
    is_candidate = (copies + step).between(floor("rate"), ceil("rate")) & (
        size < 2 * F.abs(gap)
    )
    priority = step * col("turn")
    docs = rounded.join(broadcast_if_small(gaps), "key")
    docs = docs.withColumn(
        "stretch", when(is_candidate, floor(_NUM_BUCKETS / (1 + exp(-priority / 2))))
    )

    preceding_buckets = (
        Window.partitionBy("key")
        .orderBy(bucket)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cutoffs = (
        docs.filter(bucket.isNotNull())
        .groupBy("key", gap, bucket)
        .agg(F.sum(size).alias("words"))
        .withColumn(
            "left", F.abs(gap) - zeroifnull(F.sum("words").over(preceding_buckets))
        )
        .filter(col("left") > 0)
        .groupBy("key")
        .agg(F.max(bucket).alias("last"), F.min("left").alias("left"))
    )
    docs = docs.join(broadcast_if_small(materialize(cutoffs)), "key", "left")
    in_cutoff = coalesce(bucket == col("last"), lit(False))
    ordered = with_running_aggregates(
        docs.filter(in_cutoff), ["key"], [priority, col("doc_id")], sums={"ahead": size}
    )
    flip = (bucket < col("last")) | (col("ahead") + size / 2 < col("left"))
    combined = docs.filter(~in_cutoff).unionByName(ordered, allowMissingColumns=True)
    return materialize(
        combined.withColumn("copies", copies + when(flip, step).otherwise(0)).select(
            rounded.columns
        )
    )
