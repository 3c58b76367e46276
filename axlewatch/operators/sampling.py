"""Deterministic stratified splits with exact class quotas, computed without shuffling the input rows.

Each row gets a seeded 64-bit hash of its ID, which is distinct for distinct IDs. Each class is divided into
parts using the hashes at the boundary ranks as thresholds. Hashes are uniformly distributed, so those
thresholds can be bracketed analytically. Assigning a row to a part then takes a comparison with a few
literals, regardless of row order or partitioning.

When there are too many classes to inline as literals, the quotas stay in a DataFrame. Rows are ranked by
the same hash and joined to their class quotas, which produces identical assignments.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, get, lit, when, xxhash64

from axlewatch.functions.core import json_literal
from axlewatch.operators.lookup import lookup_join
from axlewatch.operators.ordering import with_running_aggregates
from axlewatch.operators.quantiles import Bracket, values_at_ranks
from axlewatch.profiles import SEED
from axlewatch.session import collect_at_most, materialize

# Maximum classes per model, and maximum classes to inline as literals when assigning splits or folds.
MAX_CLASSES = 100_000
INLINED_CLASSES = 1_000
TEST_FRACTION = Fraction(1, 5)
_MIN_HASH = -(2**63)
# A uniform hash's rank deviates by more than this multiple of sqrt(class size) with probability about 1e-13.
_MARGIN_STDDEVS = 4


def class_sizes(rows: DataFrame, label: str = "label") -> dict[Hashable, int]:
    """Return the row count per non-null label, sorted by label."""
    class_counts = collect_at_most(
        rows.groupBy(label).count(), MAX_CLASSES, f"classes in column {label}"
    )
    return dict(sorted(map(tuple, class_counts)))


def can_stratify(sizes: Mapping[Hashable, int]) -> bool:
    return len(sizes) >= 2 and min(sizes.values()) >= 2


def assign_stratified_parts(
    rows: DataFrame,
    id_col: str,
    stratum: Column,
    part_sizes: Sequence[Sequence[int]],
    salt: str,
) -> Column:
    """Return each row's 0-based part index, such that stratum ``s`` has ``part_sizes[s][p]`` rows in part ``p``.

    Different ``salt`` values produce independent assignments.
    """
    row_hash = _sampling_hash(id_col, salt)
    boundary_ranks = [list(accumulate(sizes))[:-1] for sizes in part_sizes]
    stratum_sizes = [sum(sizes) for sizes in part_sizes]
    brackets = [
        _estimate_hash_bracket(series, rank, total)
        for series, total in enumerate(stratum_sizes)
        for rank in sorted(set(boundary_ranks[series]))
        if 0 < rank < total
    ]
    max_bracket_rows = math.ceil(
        4 * _MARGIN_STDDEVS * math.sqrt(max(stratum_sizes, default=0))
    )
    boundary_hashes = values_at_ranks(
        rows.select(stratum.alias("series"), row_hash.alias("value")),
        brackets,
        max_bracket_rows,
    )
    thresholds = [
        [boundary_hashes.get((series, rank)) if rank else _MIN_HASH for rank in ranks]
        for series, ranks in enumerate(boundary_ranks)
    ]
    stratum_thresholds = get(json_literal(thresholds, "array<array<bigint>>"), stratum)
    threshold_flags = [
        when(row_hash >= get(stratum_thresholds, index), 1).otherwise(0)
        for index in range(max(map(len, boundary_ranks), default=0))
    ]
    return sum(threshold_flags, lit(0))


def _sampling_hash(id_col: str, salt: str) -> Column:
    return xxhash64(lit(SEED), lit(salt), col(id_col).cast("long"))


def _estimate_hash_bracket(series: int, rank: int, total: int) -> Bracket:
    def hash_at_quantile(quantile: float) -> int | None:
        return _MIN_HASH + int(quantile * 2**64) if 0 < quantile < 1 else None

    margin = _MARGIN_STDDEVS / math.sqrt(total)
    return Bracket(
        series,
        [rank],
        hash_at_quantile(rank / total - margin),
        hash_at_quantile(rank / total + margin),
    )


def _assign_parts_by_class(
    rows: DataFrame,
    id_col: str,
    part_sizes: Mapping[Hashable, Sequence[int]],
    salt: str,
) -> Column:
    labels_by_size = sorted(part_sizes, key=lambda label: -sum(part_sizes[label]))
    labels = json_literal(
        labels_by_size, f"array<{rows.schema['label'].dataType.simpleString()}>"
    )
    stratum = array_position(labels, col("label")).cast("int") - 1
    return assign_stratified_parts(
        rows, id_col, stratum, [part_sizes[label] for label in labels_by_size], salt
    )


def proportional_quotas(
    sizes: Mapping[Hashable, int], sample_size: int
) -> dict[Hashable, int]:
    """Allocate ``sample_size`` rows by class size using the largest remainder method; ties go to lower labels."""
    total = sum(sizes.values())
    quotas = {label: sample_size * size // total for label, size in sizes.items()}
    labels_by_remainder = sorted(
        sizes, key=lambda label: (-(sample_size * sizes[label] % total), label)
    )
    for label in labels_by_remainder[: sample_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def with_split(
    rows: DataFrame, id_col: str, sizes: Mapping[Hashable, int]
) -> DataFrame:
    """Add a ``split`` column: ``test`` for 20% of the rows, rounded up, and ``train`` for the rest.

    ``sizes`` holds the class sizes of the ``label`` column. The split is stratified when possible.
    """
    total = sum(sizes.values())
    test_size = math.ceil(total * TEST_FRACTION)
    if can_stratify(sizes):
        quotas = proportional_quotas(sizes, test_size)
        part_sizes = {
            label: (quota, sizes[label] - quota) for label, quota in quotas.items()
        }
        part = _assign_parts_by_class(rows, id_col, part_sizes, "split")
    else:
        part = assign_stratified_parts(
            rows, id_col, lit(0), [(test_size, total - test_size)], "split"
        )
    return rows.withColumn("split", when(part == 0, "test").otherwise("train"))


def with_fold(
    rows: DataFrame, id_col: str, sizes: Mapping[Hashable, int], folds: int
) -> DataFrame:
    """Add a ``fold`` column stratified by ``label``. Fold sizes differ by at most one, per class and overall."""
    part_sizes, assigned_count = {}, 0
    for label, size in sizes.items():
        # Distribute remainder rows round-robin, continuing from where the previous class stopped.
        part_sizes[label] = [
            size // folds + ((fold - assigned_count) % folds < size % folds)
            for fold in range(folds)
        ]
        assigned_count += size
    return rows.withColumn(
        "fold", _assign_parts_by_class(rows, id_col, part_sizes, "fold")
    )


def stratified_sample(
    rows: DataFrame, id_col: str, sizes: Mapping[Hashable, int], count: int
) -> tuple[DataFrame, dict[Hashable, int]]:
    """Return a sample of ``count`` rows and its class sizes: one row per class, the rest allocated proportionally."""
    if count < len(sizes):
        raise ValueError(f"{count} rows cannot stand for {len(sizes)} classes")
    extra_quotas = proportional_quotas(
        {label: size - 1 for label, size in sizes.items()}, count - len(sizes)
    )
    quotas = {label: 1 + quota for label, quota in extra_quotas.items()}
    part_sizes = {
        label: (quota, sizes[label] - quota) for label, quota in quotas.items()
    }
    return (
        rows.filter(_assign_parts_by_class(rows, id_col, part_sizes, "sample") == 0),
        quotas,
    )


def split_by_label(rows: DataFrame, id_col: str) -> tuple[DataFrame, bool]:
    """Split like ``with_split`` for any number of classes, and also return whether the split is stratified."""
    if (sizes := _collect_class_sizes_if_small(rows)) is not None:
        return with_split(rows, id_col, sizes), can_stratify(sizes)
    classes = _materialize_class_sizes(rows)
    total, min_class_size = classes.agg(F.sum("_size"), F.min("_size")).first()
    if min_class_size < 2:
        return with_split(rows, id_col, {"all": total}), False

    test_size = math.ceil(total * TEST_FRACTION)
    quota_numerator = f"CAST(_size AS decimal(38)) * {test_size}"
    classes = classes.withColumn("_quota", expr(f"{quota_numerator} div {total}"))
    unallocated_count = test_size - classes.agg(F.sum("_quota")).first()[0]
    ranked_classes = with_running_aggregates(
        classes,
        [],
        [-expr(f"{quota_numerator} % {total}"), col("label")],
        sums={"_place": lit(1)},
    )
    is_test = col("_rank") < col("_quota") + (col("_place") < unallocated_count).cast(
        "int"
    )
    split = when(is_test, "test").otherwise("train").alias("split")
    return (
        _rank_within_classes(rows, id_col, ranked_classes, "split").select(
            *rows.columns, split
        ),
        True,
    )


def fold_by_label(rows: DataFrame, id_col: str, folds: int) -> DataFrame:
    """Assign folds like ``with_fold`` for any number of classes."""
    if (sizes := _collect_class_sizes_if_small(rows)) is not None:
        return with_fold(rows, id_col, sizes, folds)
    classes = with_running_aggregates(
        _materialize_class_sizes(rows),
        [],
        [col("label")],
        sums={"_dealt": col("_size")},
    )
    fold_sizes = [
        expr(
            f"_size div {folds} + int(pmod({fold} - _dealt, {folds}) < _size % {folds})"
        )
        for fold in range(folds)
    ]
    fold = sum((col("_rank") >= end).cast("int") for end in accumulate(fold_sizes))
    return _rank_within_classes(rows, id_col, classes, "fold").select(
        *rows.columns, fold.alias("fold")
    )


def _collect_class_sizes_if_small(rows: DataFrame) -> dict[Hashable, int] | None:
    class_counts = rows.groupBy("label").count().limit(INLINED_CLASSES + 1).collect()
    return (
        dict(sorted(map(tuple, class_counts)))
        if len(class_counts) <= INLINED_CLASSES
        else None
    )


def _materialize_class_sizes(rows: DataFrame) -> DataFrame:
    return materialize(rows.groupBy("label").agg(F.count("*").alias("_size")))


def _rank_within_classes(
    rows: DataFrame, id_col: str, classes: DataFrame, salt: str
) -> DataFrame:
    """Add a 0-based ``_rank`` within each class, ordered by sampling hash, and join in the columns of ``classes``."""
    ranked = with_running_aggregates(
        rows, ["label"], [_sampling_hash(id_col, salt)], sums={"_rank": lit(1)}
    )
    return lookup_join(ranked, classes, "label", spread_by=id_col, key_source=rows)
