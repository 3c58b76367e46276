"""Model registry queries over manifest and baseline comparison documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    desc,
    get,
    lit,
    max_by,
    posexplode,
    shiftrightunsigned,
    size,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from axlewatch.functions.core import json_literal, string_array_literal
from axlewatch.functions.numbers import finite
from axlewatch.functions.text import non_empty
from axlewatch.operators.metrics import with_acceptance
from axlewatch.operators.ordering import (
    latest_first_sort_keys,
    top_per_group,
    with_running_aggregates,
    with_lag,
    with_row_number,
)
from axlewatch.session import create_literal_df
from axlewatch.sources.tables import METRICS

MANIFEST, BASELINES = "manifest", "baselines"
# Document stores, from highest to lowest priority.
STORES = ("database", "bucket", "disk")
MAX_RETAINED_DOCUMENTS = 5
HISTORY_KEYS = ("doc_kind", "profile_name")

# Display names for model families.
FAMILY_LABELS = {
    "ensemble-bagging": "Random Forest",
    "ensemble-bagging-hpo": "Random Forest (HPO)",
    "kernel-svm": "SVM",
    "kernel-svm-hpo": "SVM (HPO)",
    "ensemble-boosting": "Boosted Trees",
    "linear": "Logistic Regression",
}


def family_label(family: Column) -> Column:
    return coalesce(
        json_literal(FAMILY_LABELS, "map<string,string>")[family],
        non_empty(family),
        lit("Unknown"),
    )


def document_id(doc_kind: str, profile_name: Column, run_name: Column) -> Column:
    """Return a deterministic ID for a run's document, so the registry can detect duplicates on retry."""
    return shiftrightunsigned(xxhash64(lit(doc_kind), profile_name, run_name), 1)


def get_winning_model(models: Column) -> Column:
    """Return the first model flagged as the winner, or null if there is none."""
    return get(models, array_position(models["winner"], True).cast("int") - 1)


def first_non_empty(*model_lists: Column) -> Column:
    return coalesce(*[when(size(models) > 0, models) for models in model_lists])


def filter_database_documents(
    docs: DataFrame, doc_kind: str | None = None
) -> DataFrame:
    docs = docs.filter(col("store_name") == STORES[0])
    return docs if doc_kind is None else docs.filter(col("doc_kind") == doc_kind)


def get_latest_documents(
    docs: DataFrame, max_documents: int = MAX_RETAINED_DOCUMENTS
) -> DataFrame:
    """Return the latest documents per profile and kind, with a 1-based ``recency`` rank."""
    return top_per_group(
        docs,
        HISTORY_KEYS,
        [desc("created_at"), desc("doc_id")],
        max_documents,
        "recency",
    )


def retention_list(
    docs: DataFrame, max_documents: int = MAX_RETAINED_DOCUMENTS
) -> DataFrame:
    """Return each document's ``recency`` rank within its profile and kind, and a ``retained`` flag."""
    metadata = docs.select("doc_id", *HISTORY_KEYS, "created_at")
    ranked = with_row_number(
        metadata,
        HISTORY_KEYS,
        latest_first_sort_keys("created_at", "doc_id"),
        "recency",
    )
    return ranked.select(
        "doc_id",
        *HISTORY_KEYS,
        "recency",
        (col("recency") <= max_documents).alias("retained"),
    )


def _oldest_first_sort_keys() -> list[Column]:
    return [unix_micros("created_at"), col("doc_id")]


def promotions(comparisons: DataFrame) -> DataFrame:
    """Replay baseline comparisons chronologically and flag winners that beat the model deployed at the time.

    Accepted scores are strictly increasing, so the deployed model is the best earlier one with a positive F1.
    This reduces the replay to a running maximum.
    """
    scored = comparisons.select(
        "doc_id",
        "profile_name",
        "created_at",
        finite(get_winning_model(col("models"))["f1"]).alias("new_f1"),
    )
    running_maxima = {"deployed_f1": when(col("new_f1") > 0, col("new_f1"))}
    return with_acceptance(
        with_running_aggregates(
            scored, ["profile_name"], _oldest_first_sort_keys(), maxima=running_maxima
        )
    )


def metric_changes(manifests: DataFrame) -> DataFrame:
    """Return one row per manifest and metric, with the delta from the profile's previous manifest."""
    metric_values = array(*[finite(col("metrics")[metric]) for metric in METRICS])
    history = manifests.select(
        "doc_id", "profile_name", "created_at", metric_values.alias("new")
    )
    delta = col("new_value") - col("old_value")
    return (
        with_lag(
            history, ["profile_name"], _oldest_first_sort_keys(), col("new"), "old"
        )
        .select(
            "doc_id",
            "profile_name",
            "old",
            posexplode("new").alias("position", "new_value"),
        )
        .withColumn("old_value", get("old", col("position")))
        .select(
            "doc_id",
            get(string_array_literal(METRICS), col("position")).alias("metric"),
            "profile_name",
            "old_value",
            "new_value",
            delta.alias("delta"),
            when(delta > 0, "up")
            .when(delta < 0, "down")
            .when(delta == 0, "same")
            .alias("direction"),
        )
    )


def model_info(
    docs: DataFrame, expected_profiles: Sequence[str], only: str | None = None
) -> DataFrame:
    """Return each profile's current manifest and metrics; ``expected_profiles`` get a row even without documents.

    A manifest without models falls back to those in the baselines document. A manifest without an F1
    takes all metrics from the winning model. A single aggregation selects both documents for every profile.
    Pass ``only`` to restrict the result to one profile.
    """
    if only is not None:
        docs, expected_profiles = docs.filter(col("profile_name") == only), [only]
    store_rank = array_position(string_array_literal(STORES), col("store_name"))

    def select_current_document(doc_kind: str, *fields: str) -> Column:
        precedence = when(
            (col("doc_kind") == doc_kind) & (store_rank > 0),
            struct(-store_rank, "created_at", "doc_id"),
        )
        return max_by(struct(*fields), precedence).alias(doc_kind)

    expected = create_literal_df(
        docs.sparkSession,
        [{"profile_name": name} for name in expected_profiles],
        "profile_name string",
    )
    models = first_non_empty(col("manifest.models"), col("baselines.models"))
    winner = get_winning_model(models)
    manifest_metrics = col("manifest.metrics")
    use_winner_metrics = manifest_metrics["f1"].isNull() & winner.isNotNull()
    return (
        docs.unionByName(expected, allowMissingColumns=True)
        .groupBy("profile_name")
        .agg(
            select_current_document(
                MANIFEST,
                "doc_id",
                "store_name",
                "model_version",
                "promoted",
                "metrics",
                "models",
            ),
            select_current_document(BASELINES, "created_at", "models"),
        )
        .select(
            "profile_name",
            col("manifest.doc_id").alias("manifest_id"),
            col("manifest.store_name").alias("manifest_store"),
            "manifest.model_version",
            "manifest.promoted",
            col("baselines.created_at").alias("baselines_at"),
            coalesce(array_size(models), lit(0)).alias("model_count"),
            *[
                when(use_winner_metrics, winner[metric])
                .otherwise(manifest_metrics[metric])
                .alias(metric)
                for metric in METRICS
            ],
        )
    )
