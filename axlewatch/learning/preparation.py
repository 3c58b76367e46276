"""Prepare encoded train and test tables from raw records."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from axlewatch.operators.association import mutual_information
from axlewatch.operators.cleaning import cap_outliers, clean_records
from axlewatch.operators.encoding import (
    Encoding,
    fit_categories,
    ordinal_encode,
    compute_robust_scales,
)
from axlewatch.operators.oversampling import synthetic_rows
from axlewatch.operators.quantiles import exact_quartiles
from axlewatch.operators.sampling import can_stratify, class_sizes, with_split
from axlewatch.operators.validation import SchemaError, check_columns
from axlewatch.profiles import RECORD_ID, Profile
from axlewatch.session import run_concurrently, materialize
from axlewatch.sources import storage
from axlewatch.sources.snapshots import write_snapshot
from axlewatch.sources.workspace import Run

logger = logging.getLogger(__name__)

BINARY_CLASSES = ("0", "1")


@dataclass(frozen=True)
class LabelledRecords:
    """Cleaned records with their model inputs and a ``label`` column that indexes into ``classes``."""

    rows: DataFrame
    classes: Sequence[str]
    sizes: Mapping[int, int]

    def split(self) -> DataFrame:
        return with_split(self.rows, RECORD_ID, self.sizes)


@dataclass(frozen=True)
class Examples:
    """Training rows (``id``, ``label``, ``features``) with their class names, class sizes and encoding."""

    rows: DataFrame
    classes: Sequence[str]
    sizes: Mapping[int, int]
    encoding: Encoding


@dataclass(frozen=True)
class PreparedDataset:
    """The output of data preparation for a profile.

    ``records`` holds the cleaned records with ``label`` and ``split``. ``encoded`` holds the same records with
    ``features`` in place of the input columns. ``train`` includes any synthetic rows.
    """

    records: DataFrame
    encoded: DataFrame
    train: Examples


def _clean_and_select_columns(records: DataFrame, profile: Profile) -> DataFrame:
    """Clean the records once using all columns, then materialize the model's columns for reuse in later passes."""
    return materialize(
        clean_records(records).select(RECORD_ID, *profile.features, profile.target)
    )


def label_binary_records(records: DataFrame, profile: Profile) -> DataFrame:
    """Return cleaned records with a ``label`` of 1 where the target is 1, and 0 otherwise."""
    return _clean_and_select_columns(records, profile).withColumn(
        "label", (col(profile.target) == 1).cast("int")
    )


def label_records(records: DataFrame, profile: Profile) -> LabelledRecords:
    """Clean the records and label-encode the target. Named classes are indexed in code point order."""
    if not profile.has_named_classes:
        labelled_df = label_binary_records(records, profile)
        return LabelledRecords(labelled_df, BINARY_CLASSES, class_sizes(labelled_df))
    cleaned_df = _clean_and_select_columns(records, profile)
    sizes = class_sizes(cleaned_df, profile.target)
    labelled_df = cleaned_df.withColumn(
        "label", ordinal_encode(col(profile.target), list(sizes))
    )
    return LabelledRecords(labelled_df, list(sizes), dict(enumerate(sizes.values())))


def _select_example_columns(df: DataFrame) -> DataFrame:
    return df.select(col(RECORD_ID).alias("id"), "label", "features")


def encode_all(records: DataFrame, profile: Profile) -> Examples:
    """Return all cleaned records as training examples, with the encoding fitted on the full dataset."""
    labelled = label_records(records, profile)
    encoding = Encoding.fit(labelled.rows, profile)
    examples_df = _select_example_columns(
        labelled.rows.withColumn("features", encoding.features())
    )
    return Examples(examples_df, labelled.classes, labelled.sizes, encoding)


def split_and_encode(records: DataFrame, profile: Profile) -> PreparedDataset:
    """Clean, split and encode the records, fitting the encoding on the train split.

    If enabled in the profile, uninformative features are dropped first and outliers in the train split are
    capped. Test rows are never capped or used to fit caps, categories or scales.
    """
    spark = records.sparkSession
    labelled = label_records(records, profile)
    split_df = labelled.split()
    train, test = (split_df.filter(col("split") == name) for name in ("train", "test"))
    if profile.screen_features_on:
        profile = _select_informative_features(
            train if profile.screen_features_on == "train" else split_df, profile
        )
    sizes, categories, quartiles = run_concurrently(
        spark,
        [
            lambda: class_sizes(train),
            lambda: fit_categories(train, profile.nominal),
            lambda: exact_quartiles(train, profile.numeric),
        ],
    )
    input_df = split_df
    if profile.cap_outliers:
        input_df = cap_outliers(train, quartiles).unionByName(test)
        quartiles = {name: stats.after_capping() for name, stats in quartiles.items()}
    encoding = Encoding(profile.ordinal, categories, compute_robust_scales(quartiles))
    encoded_df = input_df.select(
        RECORD_ID, "split", "label", encoding.features().alias("features")
    )
    examples_df = _select_example_columns(encoded_df.filter(col("split") == "train"))
    return PreparedDataset(
        split_df, encoded_df, Examples(examples_df, labelled.classes, sizes, encoding)
    )


def _select_informative_features(df: DataFrame, profile: Profile) -> Profile:
    ranking = mutual_information(df, profile.numeric, profile.categorical).collect()
    selected = {row.feature for row in ranking if row.kept}
    logger.info(
        "%s: %d of %d features carry information",
        profile.name,
        len(selected),
        len(profile.features),
    )
    return replace(
        profile,
        numeric=[name for name in profile.numeric if name in selected],
        ordinal={
            name: levels for name, levels in profile.ordinal.items() if name in selected
        },
        nominal=[name for name in profile.nominal if name in selected],
    )


def prepare(records: DataFrame, profile: Profile, run: Run) -> PreparedDataset:
    """Validate, profile, split, encode and rebalance the records, saving all outputs under ``run``.

    Raises ``SchemaError``, after writing the validation report, if the columns do not match the declared schema.
    """
    spark = records.sparkSession
    report = check_columns(records.columns, profile)
    storage.write_json(spark, run.artifact("validation.json"), report._asdict())
    if not report.validation_status:
        raise SchemaError(
            f"{profile.collection} has {report.column_count} of {len(profile.columns)} columns "
            f"and lacks {report.missing_columns}: {report.message}"
        )

    _, prepared = run_concurrently(
        spark,
        [
            lambda: write_snapshot(records, profile, run),
            lambda: split_and_encode(records, profile),
        ],
    )
    examples = prepared.train
    storage.write_json(spark, run.artifact("encoding.json"), asdict(examples.encoding))
    storage.write_json(
        spark,
        run.artifact("classes.json"),
        {"target": profile.target, "classes": examples.classes},
    )

    def write_split(split: str, folder: str) -> DataFrame:
        return materialize(
            prepared.encoded.filter(col("split") == split), run.table(folder)
        )

    train, test = run_concurrently(
        spark,
        [
            lambda: write_split("train", "train/origin=recorded"),
            lambda: write_split("test", "test"),
        ],
    )
    examples_df = _select_example_columns(train)
    sizes = examples.sizes
    if profile.oversample and can_stratify(sizes):
        synthetic = materialize(
            synthetic_rows(examples_df, sizes), run.table("train/origin=synthetic")
        )
        examples_df = examples_df.unionByName(synthetic.select(examples_df.columns))
        sizes = dict.fromkeys(sizes, max(sizes.values()))
    logger.info("%s: train rows by class are %s", profile.name, sizes)
    return PreparedDataset(
        prepared.records,
        train.unionByName(test),
        replace(examples, rows=examples_df, sizes=sizes),
    )
