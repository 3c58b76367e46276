"""Tests that streaming results match batch results regardless of micro-batch boundaries and restarts."""

import os
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from axlewatch.cli import available_jobs
from axlewatch.plans import scoring, scoring_sql
from axlewatch.profiles import COLLECTIONS
from axlewatch.sources.commits import CommitTable
from axlewatch.sources.prediction_log import PredictionLog
from axlewatch.sources.quarantine import filter_quarantined
from axlewatch.sources.workspace import Workspace
from axlewatch.streaming import jobs, jobs_sql
from axlewatch.streaming.runner import Pace
from tests.support import (
    assert_same_rows,
    read_arrow,
    collect_as_dicts,
    run_sql,
    utc,
    write_tables,
)


def run_stream_with_restarts(
    spark, job, source_dir, table_name, tmp_path, monkeypatch, fail_after_table=None
):
    """Stream a shuffled table in three chunks, restarting the job after the first. If ``fail_after_table`` is set,
    fail the second run right after it commits to that table, then restart. Return the final result and workspace.
    """
    data_dir = str(tmp_path / "data")
    out_dir = str(tmp_path / "out")
    write_tables(
        data_dir,
        **{
            name: read_arrow(source_dir, name)
            for name in (*COLLECTIONS, "repair_costs", "sensor_ranges")
        },
    )
    table = read_arrow(source_dir, table_name)
    first_chunk, *remaining_chunks = np.array_split(
        np.random.default_rng(3).permutation(len(table)), 3
    )

    write_tables(data_dir, **{table_name: table.take(first_chunk)})
    job(spark, data_dir, out_dir)
    for chunk in remaining_chunks:
        write_tables(data_dir, **{table_name: table.take(chunk)})
    # A new file must be processed even if it has an old modification time.
    os.utime(Path(data_dir, f"{table_name}.parquet", "part-2.parquet"), (1e9, 1e9))

    original_commit = CommitTable._commit

    def commit_then_fail(self, *args):
        commit_result = original_commit(self, *args)
        if self.path.endswith(f"/{fail_after_table}"):
            raise OSError("stopped on purpose")
        return commit_result

    if fail_after_table:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped on purpose"
        ):
            patch.setattr(CommitTable, "_commit", commit_then_fail)
            job(spark, data_dir, out_dir, Pace(files_per_batch=1))
    return job(spark, data_dir, out_dir, Pace(files_per_batch=1)), Workspace(
        spark, out_dir
    )


@pytest.mark.parametrize(
    ("job", "streamed", "stop_after", "sql"),
    [
        (jobs.stream_band_alerts, "prediction_log", None, jobs_sql.BAND_ALERTS),
        (
            jobs.stream_drift_windows,
            "prediction_log",
            "daily_bin_counts",
            jobs_sql.SLIDING_DRIFT,
        ),
        (
            jobs.stream_service_costs,
            "prediction_log",
            "service_costs",
            jobs_sql.DAILY_SERVICE_COSTS,
        ),
        (
            jobs.stream_vehicle_status,
            "prediction_log",
            "vehicle_status",
            jobs_sql.VEHICLE_STATUSES,
        ),
        (
            jobs.stream_registry_latest,
            "registry_docs",
            "registry",
            jobs_sql.LATEST_DOCUMENTS,
        ),
    ],
    ids=["alerts", "drift", "costs", "status", "registry"],
)
def test_restarted_stream_has_no_data_loss_or_duplicates(
    spark, small_tables, tmp_path, monkeypatch, job, streamed, stop_after, sql
):
    result_df, _ = run_stream_with_restarts(
        spark, job, small_tables, streamed, tmp_path, monkeypatch, stop_after
    )
    assert_same_rows(collect_as_dicts(result_df), run_sql(sql, small_tables))


def test_stream_scores_requests_exactly_once_and_matches_batch(
    spark, small_tables, tmp_path, monkeypatch
):
    result_df, workspace = run_stream_with_restarts(
        spark,
        jobs.stream_score_log,
        small_tables,
        "score_requests",
        tmp_path,
        monkeypatch,
        "prediction_log",
    )
    columns = ["request_id", "score", "label", "status"]
    streamed_rows = sorted(result_df.select(columns).collect())
    batch_jobs = (
        scoring.score_vehicle_requests,
        scoring.score_car_requests,
        scoring.score_engine_requests,
    )
    assert streamed_rows == sorted(
        row
        for job in batch_jobs
        for row in job(spark, small_tables, workspace.root).select(columns).collect()
    )

    invalid_ids = [
        row["request_id"]
        for row in run_sql(scoring_sql.REQUEST_OUTCOMES, small_tables)
        if row["outcome"] != "valid"
    ]
    assert sorted(
        row.request_id
        for row in filter_quarantined(
            workspace.table("streamed_requests").read()
        ).collect()
    ) == sorted(invalid_ids)


def test_batch_form_and_stream_scoring_share_prediction_log(
    spark, small_tables, out_dir
):
    vehicle_counts = [
        scoring.score_vehicle_requests(spark, small_tables, out_dir).count()
        for _ in range(2)
    ]
    forms_df = scoring.intake_service_forecast(spark, small_tables, out_dir)
    log = PredictionLog(Workspace(spark, out_dir))
    assert dict(log.read().groupBy("origin").count().collect()) == {
        "request": vehicle_counts[1],
        "form": forms_df.count(),
    }
    streamed_ids = [
        row.request_id
        for row in jobs.stream_score_log(spark, small_tables, out_dir).collect()
    ]
    assert sorted(streamed_ids) == sorted(
        row["request_id"] for row in run_sql(scoring_sql.TYPED_REQUESTS, small_tables)
    )


def test_drift_stream_bins_unseen_categories_together_and_prunes_dates(
    spark, small_tables, tmp_path, out_dir, monkeypatch
):
    def make_log_rows(days):
        return [
            {
                "log_id": i,
                "ts": utc(2026, 1, day),
                "profile_name": "cars",
                "inputs": {"maintenance_type": f"?{i}"},
            }
            for i, day in enumerate(days)
        ]

    record_tables = {name: read_arrow(small_tables, name) for name in COLLECTIONS}
    data_dir = write_tables(
        tmp_path / "data", prediction_log=make_log_rows(range(1, 31)), **record_tables
    )
    jobs.stream_drift_windows(spark, data_dir, out_dir)
    write_tables(data_dir, prediction_log=make_log_rows([15] * 5_000))

    read_dfs, original_read = [], CommitTable.read
    monkeypatch.setattr(
        CommitTable,
        "read",
        lambda *args: read_dfs.append(original_read(*args)) or read_dfs[-1],
    )
    monkeypatch.setattr("axlewatch.operators.drift.BROADCAST_BYTES", 0)
    windows_df = jobs.stream_drift_windows(spark, data_dir, out_dir)
    assert read_dfs[0].select("log_date").distinct().count() == 13
    assert Workspace(spark, out_dir).table("daily_bin_counts").read().count() == 30 * 4
    assert windows_df.filter("n_live = 5007").count() == 7


def test_streams_return_empty_results_without_input_files(
    spark, small_tables, tmp_path, out_dir
):
    static_tables = {
        name: read_arrow(small_tables, name)
        for name in (*COLLECTIONS, "repair_costs", "sensor_ranges")
    }
    data_dir = write_tables(tmp_path / "data", **static_tables)
    for name in ("prediction_log", "score_requests", "stored_files", "registry_docs"):
        Path(data_dir, f"{name}.parquet").mkdir()
    streaming_jobs = [
        job for name, job in available_jobs().items() if name.startswith("stream_")
    ]
    assert [job(spark, data_dir, out_dir).count() for job in streaming_jobs] == [0] * 7
