"""Jobs that validate and score raw requests."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    struct,
    transform,
    when,
)

from axlewatch.functions import impacts, services
from axlewatch.functions.times import AS_OF
from axlewatch.learning.serving import score_requests, log_entries, serving_model
from axlewatch.operators.advice import with_advice
from axlewatch.operators.bands import SensorBands
from axlewatch.operators.requests import (
    ENVELOPE_COLUMNS,
    check_requests,
    deduplicate_requests,
)
from axlewatch.plans.intake import store_intake_requests
from axlewatch.profiles import (
    CARS,
    ENGINE,
    INPUT_FIELDS,
    PROFILE_NAMES,
    VEHICLE,
    Profile,
)
from axlewatch.session import run_concurrently, repartition_if_small
from axlewatch.sources.prediction_log import FORM, REQUEST, PredictionLog
from axlewatch.sources.price_list import load_prices
from axlewatch.sources.quarantine import AREA_COLUMN, accepted, with_area
from axlewatch.sources.request_store import get_request_table, with_partition_columns
from axlewatch.sources.tables import read_table
from axlewatch.sources.workspace import Workspace

_PREDICTION_COLUMNS = ("score", "label", "status")


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        deduplicate_requests(read_table(spark, data_dir, "score_requests"))
    )


def validate_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each request's validation outcome and invalid fields, and quarantine invalid requests with their body."""
    columns = ["request_id", "profile_name", "deliveries", "outcome", "bad_fields"]
    validated_df = check_requests(_requests(spark, data_dir)).select(
        *columns, "body", "reason"
    )
    table = Workspace(spark, out_dir).table(
        "request_validation", partition_by=[AREA_COLUMN]
    )
    return table.replace(with_area(validated_df)).select(columns)


def prepare_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid requests as typed rows partitioned by profile, and quarantine invalid requests."""
    validated_df = with_partition_columns(check_requests(_requests(spark, data_dir)))
    stored_df = get_request_table(Workspace(spark, out_dir), "requests").replace(
        validated_df
    )
    return accepted(stored_df).select(*ENVELOPE_COLUMNS, *INPUT_FIELDS)


def unknown_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unconfigured profile names in the requests and prediction log, with counts and first/last seen times."""

    def aggregate_unknown_profiles(
        source: str, table: str, timestamp_col: str, count_expr: Column
    ) -> DataFrame:
        return (
            read_table(spark, data_dir, table)
            .filter(~col("profile_name").isin(*PROFILE_NAMES))
            .groupBy(lit(source).alias("source"), "profile_name")
            .agg(
                count_expr.alias("occurrences"),
                F.min(timestamp_col).alias("first_seen"),
                F.max(timestamp_col).alias("last_seen"),
            )
        )

    request_counts_df = aggregate_unknown_profiles(
        "requests", "score_requests", "received_at", count_distinct("request_id")
    )
    return request_counts_df.unionByName(
        aggregate_unknown_profiles("log", "prediction_log", "ts", count("*"))
    )


def _score_and_log(
    workspace: Workspace,
    data_dir: str,
    profile: Profile,
    load_requests: Callable[[], DataFrame],
    origin: str,
    prefer_published: bool,
) -> DataFrame:
    """Validate requests and load the model concurrently, write the predictions, and log new ones (best effort)."""
    load_model = partial(serving_model, workspace, data_dir, profile, prefer_published)
    valid_df, model = run_concurrently(workspace.spark, [load_requests, load_model])
    predictions_df = workspace.table(f"{profile.name}_{origin}_answers").replace(
        score_requests(valid_df, model, profile)
    )
    PredictionLog(workspace).try_append_new(log_entries(predictions_df, origin), origin)
    return predictions_df


def _score_profile_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    profile: Profile,
    prefer_published: bool,
) -> DataFrame:
    workspace = Workspace(spark, out_dir)

    def load_valid_requests() -> DataFrame:
        validated_df = check_requests(
            _requests(spark, data_dir).filter(col("profile_name") == profile.name),
            [profile],
        )
        return accepted(
            workspace.table(
                f"{profile.name}_requests", partition_by=[AREA_COLUMN]
            ).replace(with_area(validated_df))
        )

    return _score_and_log(
        workspace, data_dir, profile, load_valid_requests, REQUEST, prefer_published
    )


def _with_service_and_impacts(
    predictions_df: DataFrame, prices: Mapping[str, services.Price]
) -> DataFrame:
    """Add the ``trigger_code``, its ``price`` and the ranked ``impacts`` to vehicle predictions."""
    inputs = struct(*VEHICLE.request_fields)
    return predictions_df.withColumns(
        {
            "trigger_code": services.trigger_code(inputs, col("score"), prices),
            "values": impacts.rule_inputs(inputs),
        }
    ).withColumns(
        {
            "price": services.price_of(col("trigger_code"), prices),
            "impacts": impacts.rank_impacts(col("values")),
        }
    )


def score_vehicle_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    prefer_published: bool = False,
) -> DataFrame:
    """Score and log vehicle requests, adding a priced service recommendation and the top five feature contributions."""
    predictions_df = _score_profile_requests(
        spark, data_dir, out_dir, VEHICLE, prefer_published
    )
    enriched_df = _with_service_and_impacts(
        predictions_df, load_prices(spark, data_dir)
    )
    top_impacts = F.slice("impacts", 1, impacts.TOP_REASONS)
    return enriched_df.select(
        "request_id",
        "probability",
        *_PREDICTION_COLUMNS,
        *[f"price.{name}" for name in ("service", *services.AMOUNT_FIELDS)],
        top_impacts["feature"].alias("top_features"),
        top_impacts["contribution"].alias("top_contributions"),
        transform(top_impacts["contribution"], impacts.direction).alias(
            "top_directions"
        ),
    )


def score_car_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    prefer_published: bool = False,
) -> DataFrame:
    """Score and log car sensor requests, returning the predicted maintenance type and anomaly status."""
    return _score_profile_requests(
        spark, data_dir, out_dir, CARS, prefer_published
    ).select("request_id", "predicted_type", *_PREDICTION_COLUMNS)


def score_engine_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    prefer_published: bool = False,
) -> DataFrame:
    """Score and log engine requests, returning the fault prediction and counts of out-of-range sensors."""
    bands = SensorBands(
        read_table(spark, data_dir, "sensor_ranges").filter(
            col("sensor_key").isin(*ENGINE.request_fields)
        )
    )
    predictions_df = bands.with_counts(
        _score_profile_requests(spark, data_dir, out_dir, ENGINE, prefer_published)
    )
    return predictions_df.select(
        "request_id", "probability", *_PREDICTION_COLUMNS, "alert_count", "watch_count"
    )


def advise_sensor_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    prefer_published: bool = False,
) -> DataFrame:
    """Score car and engine requests, and generate a headline and recommendation for each from the
    predicted status and the normal sensor ranges."""
    root = Workspace(spark, out_dir).root
    tasks = [
        partial(
            _score_profile_requests, spark, data_dir, root, profile, prefer_published
        )
        for profile in (CARS, ENGINE)
    ]
    entries_df = reduce(
        DataFrame.unionByName, map(log_entries, run_concurrently(spark, tasks))
    )
    advice_df = with_advice(
        entries_df, SensorBands(read_table(spark, data_dir, "sensor_ranges"))
    )
    return advice_df.select(
        col("log_id").alias("request_id"),
        "profile_name",
        "label",
        "status",
        "headline",
        "summary",
    )


def intake_service_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    current_year: int = AS_OF.year,
    prefer_published: bool = False,
) -> DataFrame:
    """Score valid service-desk forms, returning a prediction, confidence percentage and priced service for each."""
    workspace = Workspace(spark, out_dir)

    def load_intake_requests() -> DataFrame:
        return store_intake_requests(workspace, data_dir, current_year).withColumn(
            "profile_name", lit(VEHICLE.name)
        )

    predictions_df = _score_and_log(
        workspace, data_dir, VEHICLE, load_intake_requests, FORM, prefer_published
    )
    confidence = when(col("label") == 1, col("probability")).otherwise(
        1 - col("probability")
    )
    return _with_service_and_impacts(
        predictions_df, load_prices(spark, data_dir)
    ).select(
        "form_id",
        "probability",
        "label",
        "status",
        F.round(confidence * 100).cast("int").alias("confidence"),
        "trigger_code",
        "price.service",
        "price.cost_low",
        "price.cost_high",
        col("impacts")[0]["feature"].alias("top_feature"),
    )
