"""Streaming jobs that share their logic with the batch jobs and converge to the same results.

No watermark is set, so late data is never dropped. Appends are tagged with their micro-batch ID
and upserts write absolute values, so replaying a batch after a restart is idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    date_sub,
    explode,
    max_by,
    sequence,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from axlewatch.functions import services
from axlewatch.functions.times import utc_date, utc_midnight
from axlewatch.learning.serving import score_requests, log_entries, serving_model
from axlewatch.operators import drift, registry
from axlewatch.operators.bands import SensorBands
from axlewatch.operators.requests import check_requests
from axlewatch.profiles import COLLECTIONS, PROFILE_NAMES, PROFILES, VEHICLE
from axlewatch.session import run_concurrently
from axlewatch.sources.collections import Collections, load_report
from axlewatch.sources.commits import CommitTable
from axlewatch.sources.deliveries import csv_documents
from axlewatch.sources.prediction_log import REQUEST, PredictionLog
from axlewatch.sources.price_list import load_prices
from axlewatch.sources.quarantine import accepted
from axlewatch.sources.registry_store import Registry
from axlewatch.sources.request_store import get_request_table, with_partition_columns
from axlewatch.sources.snapshots import ensure_snapshots
from axlewatch.sources.tables import read_table, stream_table
from axlewatch.sources.workspace import Workspace
from axlewatch.streaming.runner import ROCKSDB_STATE_CONF, Pace, run_stream

WINDOW_DAYS = 7
_SALT_BUCKETS = 256
_DRIFT_WINDOWS_SCHEMA = "profile_name string, window_start timestamp, feature string, n_live bigint, psi double, verdict string"
_LOADED_FILES_SCHEMA = "collection string, modified_at timestamp, inserted_count bigint, rejected_count bigint, pushed boolean"


def _log(spark: SparkSession, data_dir: str, pace: Pace) -> DataFrame:
    return stream_table(spark, data_dir, "prediction_log", pace.files_per_batch)


def _build_upsert_writer(updates_df: DataFrame, table: CommitTable) -> DataStreamWriter:
    return updates_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )


def _deduplicate_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id``. Streaming deduplication has no partial aggregation before the shuffle,
    so deduplicate on a salted key first to keep a hot key from overloading a single task.
    """
    salt = (col("_metadata.row_index") % _SALT_BUCKETS).alias("salt")
    return (
        requests_df.select("*", salt)
        .dropDuplicates(["request_id", "salt"])
        .dropDuplicates(["request_id"])
        .drop("salt")
    )


def stream_score_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = Pace(),
    prefer_published: bool = False,
) -> DataFrame:
    """Score incoming requests for all profiles and log each prediction exactly once, even on redelivery.

    Models are loaded at startup and are not refreshed. Invalid requests are quarantined with a reason, and
    requests already scored by a batch job keep their existing prediction.
    """
    workspace = Workspace(spark, out_dir)
    model_loaders = [
        partial(serving_model, workspace, data_dir, profile, prefer_published)
        for profile in PROFILES
    ]
    models = run_concurrently(spark, model_loaders)
    request_table = get_request_table(workspace, "streamed_requests")
    prediction_log = PredictionLog(workspace)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        idempotency_token = f"requests{batch_id}"
        if request_table.holds(idempotency_token):
            # A replayed batch only commits its state if its rows are consumed, so force a no-op write.
            batch_df.write.format("noop").mode("append").save()
        valid_df = accepted(
            request_table.append(
                with_partition_columns(check_requests(batch_df)), idempotency_token
            )
        )
        prediction_dfs = [
            log_entries(
                score_requests(
                    valid_df.filter(col("profile_folder") == profile.name),
                    model,
                    profile,
                )
            )
            for profile, model in zip(PROFILES, models)
        ]
        prediction_log.append_new(
            reduce(DataFrame.unionByName, prediction_dfs), REQUEST, idempotency_token
        )

    deduplicated_df = _deduplicate_requests(
        stream_table(spark, data_dir, "score_requests", pace.files_per_batch)
    )
    run_stream(
        workspace,
        "score_log",
        deduplicated_df.writeStream.foreachBatch(score_batch),
        pace,
        ROCKSDB_STATE_CONF,
    )
    return (
        prediction_log.read()
        .filter(col("origin") == REQUEST)
        .select(
            col("log_id").alias("request_id"),
            "ts",
            "profile_name",
            "vin",
            "score",
            "label",
            "status",
        )
    )


def stream_band_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Append an alert for each out-of-range sensor reading. The query is stateless and requires no shuffle."""
    workspace = Workspace(spark, out_dir)
    bands = SensorBands(read_table(spark, data_dir, "sensor_ranges"))
    side = when(col("reading") < col("band.ok_low"), "low").otherwise("high")
    alerts_df = (
        bands.readings(_log(spark, data_dir, pace), "log_id", "ts", "vin")
        .filter(col("verdict") != "ok")
        .select(
            "log_id",
            "sensor_key",
            "ts",
            "vin",
            "reading",
            "verdict",
            side.alias("side"),
        )
    )
    path = workspace.path("band_alerts")
    run_stream(
        workspace,
        "band_alerts",
        alerts_df.writeStream.format("parquet").option("path", path),
        pace,
    )
    return spark.read.schema(alerts_df.schema).parquet(path)


def stream_drift_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain drift metrics over seven-day sliding windows that start at each UTC midnight.

    The streaming state counts each row once, by day and training bin. Only windows containing an updated day are
    recomputed, reading only their date partitions. The stream pins its own baseline distribution, because the
    accumulated counts would not match the bins of a later training snapshot.
    """
    workspace = Workspace(spark, out_dir)
    baseline = drift.filter_monitored_features(
        ensure_snapshots(
            Workspace(spark, workspace.path("drift_window_basis")), data_dir
        )
    )
    daily_counts_table = workspace.table(
        "daily_bin_counts",
        key=["log_date", *drift.CELL_COLUMNS],
        partition_by=["log_date"],
    )
    windows_table = workspace.table(
        "drift_windows", key=["profile_name", "window_start", "feature"]
    )
    window_start_date = explode(
        sequence(date_sub("log_date", WINDOW_DAYS - 1), "log_date")
    ).alias("first_day")

    def refresh_windows(updates_df: DataFrame, _: int) -> None:
        (updated_dates,) = (
            daily_counts_table.upsert(updates_df.repartition("log_date"))
            .agg(collect_set("log_date"))
            .first()
        )
        start_dates = {
            day - timedelta(offset)
            for day in updated_dates
            for offset in range(WINDOW_DAYS)
        }
        required_dates = {
            start_date + timedelta(offset)
            for start_date in start_dates
            for offset in range(WINDOW_DAYS)
        }
        windowed_df = daily_counts_table.read(
            col("log_date").isin(required_dates)
        ).select("*", window_start_date)
        counts_df = windowed_df.filter(col("first_day").isin(start_dates))
        psi_df = drift.compute_psi(counts_df, baseline, ["first_day"])
        window_start = utc_midnight(col("first_day")).alias("window_start")
        windows_table.upsert(
            psi_df.select(
                "profile_name", window_start, "feature", "n_live", "psi", "verdict"
            )
        )

    log_df = _log(spark, data_dir, pace).withColumn("log_date", utc_date(col("ts")))
    writer = drift.pooled_live_counts(
        log_df, baseline, ["log_date"]
    ).writeStream.outputMode("update")
    run_stream(
        workspace,
        "drift_windows",
        writer.foreachBatch(refresh_windows),
        pace,
        ROCKSDB_STATE_CONF,
    )
    return windows_table.read_as(_DRIFT_WINDOWS_SCHEMA)


def stream_service_costs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain daily counts, costs and labour hours for each recommended service."""
    workspace = Workspace(spark, out_dir)
    prices = load_prices(spark, data_dir)
    trigger_code = services.trigger_code(col("inputs"), col("score"), prices).alias(
        "trigger_code"
    )
    price = services.price_of(col("trigger_code"), prices)
    totals_df = (
        _log(spark, data_dir, pace)
        .filter(col("profile_name") == VEHICLE.name)
        .groupBy(utc_date(col("ts")).alias("log_date"), trigger_code)
        .agg(
            count("*").alias("predictions"),
            count_if(col("label") == 1).alias("required_count"),
        )
        .select(
            "log_date",
            "trigger_code",
            price["service"].alias("service"),
            "predictions",
            "required_count",
            *[
                (price[field] * col("required_count")).alias(field)
                for field in services.AMOUNT_FIELDS
            ],
        )
    )
    table = workspace.table("service_costs", key=["log_date", "trigger_code"])
    run_stream(workspace, "service_costs", _build_upsert_writer(totals_df, table), pace)
    return table.read_as(totals_df.schema.toNullable().toDDL())


def stream_vehicle_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain the latest status per vehicle and profile. Late rows are counted but never overwrite newer ones."""
    workspace = Workspace(spark, out_dir)
    statuses_df = (
        _log(spark, data_dir, pace)
        .filter(
            col("vin").isNotNull()
            & col("label").isNotNull()
            & col("profile_name").isin(*PROFILE_NAMES)
        )
        .groupBy("vin", "profile_name")
        .agg(
            max_by(
                struct("log_id", "ts", "label", "status"), struct("ts", "log_id")
            ).alias("latest"),
            count("*").alias("predictions"),
            count_if(col("label") == 1).alias("positive_count"),
        )
        .select("vin", "profile_name", "latest.*", "predictions", "positive_count")
    )
    table = workspace.table("vehicle_status", key=["vin", "profile_name"])
    run_stream(
        workspace,
        "vehicle_status",
        _build_upsert_writer(statuses_df, table),
        pace,
        ROCKSDB_STATE_CONF,
    )
    return table.read_as(statuses_df.schema.toNullable().toDDL())


def stream_csv_sync(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = Pace(),
    allow_list: Sequence[str] = COLLECTIONS,
) -> DataFrame:
    """Ingest each incoming CSV file into its collection exactly once and return load totals per collection."""
    workspace = Workspace(spark, out_dir)
    collections = Collections(workspace)
    audit_table = workspace.table("loaded_files")

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        idempotency_token = f"files{batch_id}"
        docs_df = collections.append(
            csv_documents(batch_df, allow_list), idempotency_token
        )
        audit_table.append(
            load_report(batch_df, docs_df, allow_list).filter("allowed"),
            idempotency_token,
        )

    files_df = stream_table(spark, data_dir, "stored_files", pace.files_per_batch)
    run_stream(
        workspace, "csv_sync", files_df.writeStream.foreachBatch(load_batch), pace
    )
    return (
        audit_table.read_as(_LOADED_FILES_SCHEMA)
        .groupBy("collection")
        .agg(
            count("*").alias("file_count"),
            count_if("pushed").alias("pushed_files"),
            F.sum("inserted_count").alias("inserted_count"),
            F.sum("rejected_count").alias("rejected_count"),
            F.max("modified_at").alias("last_modified_at"),
        )
    )


def stream_registry_latest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Merge incoming database documents into the registry, retaining the five latest per profile and kind."""
    workspace = Workspace(spark, out_dir)
    store = Registry(workspace)
    docs_df = registry.filter_database_documents(
        stream_table(spark, data_dir, "registry_docs", pace.files_per_batch)
    )
    run_stream(
        workspace,
        "registry",
        docs_df.writeStream.foreachBatch(lambda batch_df, _: store.merge(batch_df)),
        pace,
    )
    return store.read().select(
        "doc_id", *registry.HISTORY_KEYS, "created_at", "model_version", "recency"
    )
