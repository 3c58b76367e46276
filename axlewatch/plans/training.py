"""Jobs that fit, tune, compare and publish models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    greatest,
    lit,
    map_keys,
    octet_length,
    posexplode,
    struct,
)

from axlewatch.functions.csv_text import typed_cell
from axlewatch.learning import comparison, release
from axlewatch.learning.calibration import fit_calibrated
from axlewatch.learning.classifiers import SCORES_COLUMN, dot, evidence_to_predictions
from axlewatch.learning.families import (
    BASELINES,
    BoostingSettings,
    ForestSettings,
    LogisticSettings,
    Settings,
    SvmSettings,
    TrainingSet,
)
from axlewatch.learning.model import Model
from axlewatch.learning.preparation import (
    Examples,
    encode_all,
    prepare,
    split_and_encode,
)
from axlewatch.learning.search import SearchOptions, best_of, search, trial_table
from axlewatch.learning.training import (
    SUMMARY_COLUMNS,
    Outcome,
    TrainingOptions,
    challenge_deployed,
    train_profile,
)
from axlewatch.operators.lookup import lookup_join
from axlewatch.operators.validation import SchemaReport, check_deliveries, check_headers
from axlewatch.profiles import (
    CARS,
    ENGINE,
    PROFILES,
    RECORD_ID,
    VEHICLE,
    Profile,
    select_profiles,
)
from axlewatch.session import run_concurrently, create_literal_df, materialize
from axlewatch.sources.collections import Collections, with_documents
from axlewatch.sources.deliveries import csv_documents, declared_columns, with_record_id
from axlewatch.sources.feature_store import (
    DELIVERY,
    describe_deliveries,
    feature_store,
    rows_of_deliveries,
    stored_records,
)
from axlewatch.sources.tables import read_records, read_records_as_stored, read_table
from axlewatch.sources.workspace import Workspace

_FOREST_COLUMNS = ("trees", "max_depth", "min_leaf", "feature_rule")
_SCORE_COLUMNS = ("fold_f1", "cv_f1", "is_best")
_DELIVERY_PREDICTIONS_SCHEMA = "file_path string, row_no bigint, profile_name string, split string, label string, prediction string"
_CLASS_PROBABILITIES_SCHEMA = (
    "profile_name string, record_id bigint, class_name string, split string, label string, margin double, "
    "probability double"
)


def _positive_class_probability(name: str = "probability") -> Column:
    return col(SCORES_COLUMN)[1].alias(name)


def _select_binary_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.select(
        RECORD_ID, "split", "label", "prediction", _positive_class_probability()
    )


def _decode_prediction_labels(predictions: DataFrame, model: Model) -> DataFrame:
    decoded_cols = [
        model.class_name(col(column)).alias(column)
        for column in ("label", "prediction")
    ]
    return predictions.select(RECORD_ID, "split", *decoded_cols)


def _load_training_records(
    workspace: Workspace, data_dir: str, profile: Profile
) -> DataFrame:
    """Load a profile's record table plus any ingested deliveries that pass header validation."""
    records = read_records_as_stored(workspace.spark, data_dir, profile)
    collections = Collections(workspace)
    if not collections.table.exists():
        return records
    documents = collections.documents(profile.collection).withColumn(
        "header", map_keys("document")
    )
    # A collection can contain files that fail validation; exclude them from training.
    return with_documents(
        records,
        check_headers(documents, [profile]).filter("validation_status"),
        profile,
    )


def _train_profiles(
    workspace: Workspace,
    data_dir: str,
    profiles: Sequence[Profile],
    options: TrainingOptions,
) -> list[Outcome]:
    with release.run_log(workspace):
        datasets = [
            _load_training_records(workspace, data_dir, profile) for profile in profiles
        ]
        steps = [
            partial(train_profile, workspace, df, profile, options)
            for df, profile in zip(datasets, profiles)
        ]
        return run_concurrently(workspace.spark, steps)


def retrain_all_profiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: TrainingOptions = TrainingOptions(),
    profile_names: Sequence[str] = (),
    refresh: bool = False,
    profiles: Sequence[Profile] = PROFILES,
) -> DataFrame:
    """Train the named profiles (all by default) concurrently and return their metrics and promotion status.

    Unknown names are rejected before any work starts. If ``refresh`` is set, the delivered CSV files for those
    profiles are loaded into their collections first.
    """
    selected_profiles = select_profiles(profile_names, profiles)
    workspace = Workspace(spark, out_dir)
    if refresh:
        files = read_table(spark, data_dir, "stored_files")
        Collections(workspace).append(
            csv_documents(files, [profile.collection for profile in selected_profiles])
        )
    outcomes = _train_profiles(workspace, data_dir, selected_profiles, options)
    return create_literal_df(
        spark, [outcome.summary for outcome in outcomes], SUMMARY_COLUMNS
    )


def _select_valid_delivery_records(
    stored_df: DataFrame, report: DataFrame, profile: Profile
) -> DataFrame:
    """Return ``file_path``, ``row_no``, the declared columns and a record ID from a profile's valid deliveries.
    Records with more fields than their header are dropped."""
    in_collection = col("collection") == profile.collection
    valid_batches = report.filter(in_collection & col("validation_status")).select(
        "batch", "target_column"
    )
    lookup_bytes = (
        valid_batches.agg(
            F.sum(octet_length(concat("batch", "target_column")) + 32)
        ).first()[0]
        or 0
    )
    records = stored_records(stored_df.filter(in_collection & col("surplus").isNull()))
    records = lookup_join(
        records, valid_batches, "batch", spread_by="row_no", lookup_bytes=lookup_bytes
    )
    cells = col("cells")
    target_column = col("target_column")
    columns = dict(zip(profile.columns, declared_columns(cells, profile.columns)))
    columns[profile.target] = typed_cell(
        cells[target_column], profile.columns[profile.target]
    ).alias(profile.target)
    return with_record_id(
        records.filter(target_column.isNotNull()).select(
            "file_path", "row_no", *columns.values()
        )
    )


def train_from_deliveries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: TrainingOptions = TrainingOptions(),
    profiles: Sequence[Profile] = PROFILES,
) -> DataFrame:
    """Upsert delivered files into the feature store, train and publish a model per profile, and return predictions.

    Each profile is trained on all of its valid deliveries in the store, including previously ingested ones.
    Records are deduplicated, keeping the first file path and row number. Profiles without records are skipped.
    """
    workspace = Workspace(spark, out_dir)
    collections = [profile.collection for profile in profiles]
    store = feature_store(workspace)
    store.upsert(
        rows_of_deliveries(read_table(spark, data_dir, "stored_files"), collections)
    )
    stored_df = store.read(col("collection").isin(collections))
    validation_df = check_deliveries(describe_deliveries(stored_df), profiles)
    report = validation_df.select(
        *DELIVERY, "file_path", "row_count", "target_column", *SchemaReport._fields
    )
    report = workspace.table("delivery_validation").replace(report)
    empty_df = create_literal_df(spark, [], _DELIVERY_PREDICTIONS_SCHEMA)

    def train(profile: Profile) -> DataFrame:
        records = materialize(
            _select_valid_delivery_records(stored_df, report, profile)
        )
        if records.isEmpty():
            return empty_df
        outcome = train_profile(
            workspace, records.select(RECORD_ID, *profile.columns), profile, options
        )
        # Cleaning keeps the minimum record ID in each group of duplicates, so use that as the join key.
        first_source = F.min(struct("file_path", "row_no")).alias("first")
        lineage_df = records.groupBy(*profile.columns).agg(
            F.min(RECORD_ID).alias(RECORD_ID), first_source
        )
        predictions = _decode_prediction_labels(outcome.predictions, outcome.model)
        joined_df = predictions.join(lineage_df.select(RECORD_ID, "first.*"), RECORD_ID)
        return joined_df.withColumn("profile_name", lit(profile.name)).select(
            empty_df.columns
        )

    with release.run_log(workspace):
        return reduce(
            DataFrame.union,
            run_concurrently(spark, [partial(train, profile) for profile in profiles]),
        )


def train_vehicle_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: TrainingOptions = TrainingOptions(),
) -> DataFrame:
    """Tune, evaluate and publish the vehicle maintenance random forest, and return its predictions."""
    (outcome,) = _train_profiles(
        Workspace(spark, out_dir), data_dir, [VEHICLE], options
    )
    return _select_binary_predictions(outcome.predictions)


def train_cars_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: TrainingOptions = TrainingOptions(),
) -> DataFrame:
    """Tune a random forest and an SVM to predict the maintenance type, and publish the better model."""
    (outcome,) = _train_profiles(Workspace(spark, out_dir), data_dir, [CARS], options)
    predictions = _decode_prediction_labels(outcome.predictions, outcome.model)
    return predictions.withColumn("model_family", lit(outcome.model_family))


def train_engine_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: TrainingOptions = TrainingOptions(),
) -> DataFrame:
    """Tune, evaluate and publish the engine fault random forest, and return its predictions."""
    (outcome,) = _train_profiles(Workspace(spark, out_dir), data_dir, [ENGINE], options)
    return _select_binary_predictions(outcome.predictions)


def _fit_on_train_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    profile: Profile,
    settings: Settings,
) -> tuple[Model, DataFrame]:
    """Fit and save a model on the training split, without feature selection or outlier capping, and score all rows."""
    baseline_profile = replace(profile, screen_features_on=None, cap_outliers=False)
    prepared = split_and_encode(
        read_records(spark, data_dir, profile), baseline_profile
    )
    model = Model.train(settings, prepared.train)
    run = Workspace(spark, out_dir).start_run(profile.name)
    predictions = model.predict_encoded(prepared.encoded)
    steps = [
        partial(materialize, predictions, run.table(f"predictions/{settings.name}")),
        partial(model.save, spark, run),
    ]
    return model, run_concurrently(spark, steps)[0]


def train_random_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Fit and save the baseline random forest on the vehicle training split, and score all cleaned records."""
    _, predictions = _fit_on_train_split(spark, data_dir, out_dir, VEHICLE, settings)
    return _select_binary_predictions(predictions)


def train_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Fit and save the baseline boosted trees on the engine training split, and score all cleaned records."""
    _, predictions = _fit_on_train_split(spark, data_dir, out_dir, ENGINE, settings)
    return _select_binary_predictions(predictions)


def train_svm_kernel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: SvmSettings = SvmSettings(),
) -> DataFrame:
    """Fit and save an RBF-kernel SVM for the maintenance type, and score all cleaned car records."""
    model, predictions = _fit_on_train_split(spark, data_dir, out_dir, CARS, settings)
    return _decode_prediction_labels(predictions, model)


def calibrate_svm_probabilities(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: SvmSettings = SvmSettings(),
    profiles: Sequence[Profile] = (CARS, ENGINE),
) -> DataFrame:
    """Fit and save calibrated kernel SVMs, and return the margin and probability for each record and class.

    Training rows use out-of-fold margins. Classes absent from the training split are omitted,
    as are profiles with fewer than two classes.
    """
    workspace = Workspace(spark, out_dir)
    empty_df = create_literal_df(spark, [], _CLASS_PROBABILITIES_SCHEMA)

    def calibrate(profile: Profile) -> DataFrame:
        prepared = split_and_encode(read_records(spark, data_dir, profile), profile)
        examples = prepared.train
        if len(examples.sizes) < 2:
            return empty_df
        svm, train_df = fit_calibrated(settings, TrainingSet.of(examples))
        model = Model(examples.encoding, examples.classes, svm)
        model.save(spark, workspace.start_run(profile.name))

        test_df = svm.with_margins(comparison.held_out(prepared.encoded)).drop(
            "features"
        )
        margins = test_df.unionByName(
            train_df.withColumnRenamed("id", RECORD_ID).withColumn(
                "split", lit("train")
            )
        )
        scored_df = evidence_to_predictions(
            margins.withColumn("evidence", svm.evidence_from(col("margins")))
        )
        class_index = col("class_no")
        output_cols = {
            "profile_name": lit(profile.name),
            "class_name": model.class_name(class_index),
            "label": model.class_name(col("label")),
            "probability": col(SCORES_COLUMN)[class_index],
        }
        per_class_df = scored_df.select(
            "*", posexplode("margins").alias("class_no", "margin")
        )
        return (
            per_class_df.filter(class_index.isin(*examples.sizes))
            .withColumns(output_cols)
            .select(empty_df.columns)
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, [partial(calibrate, profile) for profile in profiles]),
    )


def _fit_linear_weights(
    spark: SparkSession, data_dir: str, out_dir: str | None, settings: Settings
) -> tuple[Examples, dict[str, float]]:
    """Fit and save a linear model on all engine records. With fewer than two classes, skip it and return no weights."""
    examples = encode_all(read_records(spark, data_dir, ENGINE), ENGINE)
    if len(examples.sizes) < 2:
        return examples, {}
    model = Model.train(settings, examples)
    model.save(spark, Workspace(spark, out_dir).start_run(ENGINE.name))
    weights = dict(zip(examples.encoding.feature_names, model.classifier.weights[1]))
    return examples, {**weights, "intercept": model.classifier.intercepts[1]}


def _build_weights_df(spark: SparkSession, weights: dict[str, float]) -> DataFrame:
    rows = [{"term": term, "weight": weight} for term, weight in weights.items()]
    return create_literal_df(spark, rows, "term string, weight double")


def train_logistic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the logistic regression baseline on all engine records to convergence, and return its weights."""
    _, weights = _fit_linear_weights(
        spark, data_dir, out_dir, LogisticSettings(tolerance=1e-10)
    )
    return _build_weights_df(spark, weights)


def _hinge_objective(examples: Examples, *weights: float) -> float:
    *coefficients, intercept = weights
    margin = (2 * col("label") - 1) * (dot(col("features"), coefficients) + intercept)
    loss = examples.rows.agg(F.sum(greatest(1 - margin, lit(0.0)))).first()[0]
    return sum(coefficient**2 for coefficient in coefficients) / 2 + loss


def train_svm_linear(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a linear SVM on all engine records, and return its weights and objective value."""
    settings = SvmSettings(kernel="linear", max_iterations=500, tolerance=1e-6)
    examples, weights = _fit_linear_weights(spark, data_dir, out_dir, settings)
    objective = _hinge_objective(examples, *weights.values()) if weights else None
    return _build_weights_df(spark, weights).withColumn(
        "objective", lit(objective).cast("double")
    )


def run_baseline_suite(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    baselines: Sequence[Settings] = BASELINES,
) -> DataFrame:
    """Fit the baseline models on the same rebalanced engine split, save a leaderboard and return the predictions."""
    workspace = Workspace(spark, out_dir)
    run = workspace.start_run(ENGINE.name)
    prepared = prepare(read_records_as_stored(spark, data_dir, ENGINE), ENGINE, run)
    training_set = TrainingSet.of(prepared.train)
    predictions = comparison.baseline_predictions(
        baselines, prepared.train, training_set, prepared.encoded, run
    )
    leaderboard = comparison.leaderboard(
        comparison.held_out_metrics(predictions), baselines
    )
    release.record_comparison(workspace, run, leaderboard, target=ENGINE.target)
    df = comparison.stacked(predictions)
    return df.select(
        RECORD_ID,
        "model_name",
        "split",
        "label",
        "prediction",
        _positive_class_probability("score"),
    )


def score_deployed_on_test(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    challenger: Settings = ForestSettings(trees=100, max_depth=8, min_leaf=5),
) -> DataFrame:
    """Compare a challenger with the deployed engine model on the same test split, and publish it if it is better.

    If no model is deployed yet, a logistic regression model is fitted and published first.
    """
    records = read_records_as_stored(spark, data_dir, ENGINE)
    return challenge_deployed(
        Workspace(spark, out_dir), records, ENGINE, challenger, LogisticSettings()
    )


def _tune(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    profile: Profile,
    options: SearchOptions,
) -> DataFrame:
    """Run a hyperparameter search on all cleaned records, then refit the best model on the full dataset and save it."""
    run = Workspace(spark, out_dir).start_run(profile.name)
    examples = encode_all(read_records(spark, data_dir, profile), profile)
    trials = search(examples, profile, run, options)
    Model.train(best_of(trials).settings, examples).save(spark, run)
    return trial_table(spark, trials)


def tune_random_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: SearchOptions = SearchOptions(),
) -> DataFrame:
    """Cross-validate hyperparameters for the vehicle random forest, save the best model and return all trials."""
    return _tune(spark, data_dir, out_dir, VEHICLE, options).select(
        "trial_no", *_FOREST_COLUMNS, *_SCORE_COLUMNS
    )


def tune_forest_or_svm(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: SearchOptions = SearchOptions(),
) -> DataFrame:
    """Cross-validate random forests and SVMs for the maintenance type, and save the best model."""
    return _tune(spark, data_dir, out_dir, CARS, options).drop("wave")


def tune_adaptive_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: SearchOptions = SearchOptions(),
) -> DataFrame:
    """Tune the engine random forest in rounds (``wave``), using earlier trial scores to propose new candidates."""
    trials = _tune(spark, data_dir, out_dir, ENGINE, replace(options, adaptive=True))
    return trials.select("trial_no", "wave", *_FOREST_COLUMNS, *_SCORE_COLUMNS)
