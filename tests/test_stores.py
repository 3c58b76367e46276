"""Tests of job outputs persisted in the workspace, including reruns and interrupted writes."""

import json
from datetime import timedelta
from pathlib import Path

import pytest
from axlewatch.plans import ingestion, insights, intake, monitoring, scoring
from axlewatch.profiles import CARS
from axlewatch.sources import commits, storage
from axlewatch.sources.prediction_log import LOG_COLUMNS, PredictionLog, look_back
from axlewatch.sources.price_list import BUILT_IN_PRICES, load_prices
from axlewatch.sources.quarantine import accepted, filter_quarantined
from axlewatch.sources.snapshots import load_snapshots, write_snapshot
from axlewatch.sources.tables import read_records, read_table
from axlewatch.sources.workspace import MANIFEST_FILE, Workspace
from tests.support import make_df, read_arrow, utc, write_tables


@pytest.fixture
def workspace(spark, out_dir):
    return Workspace(spark, out_dir)


def pairs(spark, *rows):
    return make_df(spark, rows, "name string, amount int")


def collect_sorted_tuples(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_append_skips_duplicate_idempotency_token(spark, workspace):
    table = workspace.table("log", partition_by=["name"])
    for amount, token in ((1, "first"), (2, "first"), (3, "second"), (4, ""), (4, "")):
        table.append(pairs(spark, ("007", amount)), token)
    assert collect_sorted_tuples(table.read()) == [
        ("007", 1),
        ("007", 3),
        ("007", 4),
        ("007", 4),
    ]


def test_failed_write_leaves_table_unchanged(spark, workspace, monkeypatch):
    table = workspace.table("totals")
    table.replace(pairs(spark, ("old", 1)))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(storage, "create_marker", None)
        table.replace(pairs(spark, ("lost", 2)))
    assert collect_sorted_tuples(table.read()) == [("old", 1)]
    table.replace(pairs(spark, ("new", 3)))
    assert collect_sorted_tuples(table.read()) == [("new", 3)]


def test_runs_have_unique_directories_and_are_listed_newest_first(spark, workspace):
    for name in ("12_31_2001_00_00_00", "01_01_2002_00_00_00", "scratch"):
        Path(workspace.path("runs", "cars", name)).mkdir(parents=True)
    first_run = workspace.start_run("cars")
    second_run = workspace.start_run("cars")
    assert [run.name for run in workspace.runs("cars")] == [
        second_run.name,
        first_run.name,
        "01_01_2002_00_00_00",
        "12_31_2001_00_00_00",
    ]


def test_load_snapshots_prefers_latest_run_and_falls_back_to_release(
    spark, workspace, small_tables
):
    def load_row_counts():
        distribution, missing_profiles = load_snapshots(workspace, ["cars"])
        return {
            feature.row_count for feature in distribution.features
        }, missing_profiles

    records_df = read_records(spark, small_tables, CARS)
    release = workspace.release_for(workspace.start_run("cars"))
    write_snapshot(records_df.limit(5), CARS, release)
    assert load_row_counts() == (set(), ["cars"])
    storage.write_json(spark, release.artifact(MANIFEST_FILE), {})
    assert load_row_counts() == ({5}, [])
    write_snapshot(records_df.limit(9), CARS, workspace.start_run("cars"))
    workspace.start_run("cars")
    assert load_row_counts() == ({9}, [])


def test_drift_reports_error_when_distribution_is_missing(
    spark, workspace, small_tables
):
    log_df = read_table(spark, small_tables, "prediction_log")
    (row,) = monitoring.report_drift(
        workspace, log_df, ["cars"], "7d", utc(2026, 1, 31)
    ).collect()
    assert (row.profile_name, row.feature, row.error) == (
        "cars",
        None,
        monitoring.NO_DISTRIBUTION_MESSAGE,
    )


def test_drift_report_uses_stored_snapshot_and_sorts_by_psi(
    spark, workspace, small_tables, tmp_path
):
    first_df = monitoring.drift_report(
        spark, small_tables, workspace.root, "30d", ["engine"]
    )
    report = workspace.table("drift_reports").read().toPandas()
    assert report.psi.is_monotonic_decreasing and set(
        zip(report.window, report.stable_below)
    ) == {("30d", 0.1)}
    log_only_dir = write_tables(
        tmp_path, prediction_log=read_arrow(small_tables, "prediction_log")
    )
    assert collect_sorted_tuples(
        monitoring.drift_report(spark, log_only_dir, workspace.root, "30d", ["engine"])
    ) == collect_sorted_tuples(first_df)


def test_no_drift_when_traffic_matches_training_data(spark, small_tables, tmp_path):
    records = read_arrow(small_tables, "car_records")
    log_rows = [
        {
            "log_id": row["record_id"],
            "ts": utc(2026, 1, 30),
            "profile_name": "cars",
            "inputs": row,
        }
        for row in records.to_pylist()
    ]
    report_df = monitoring.drift_report(
        spark,
        write_tables(tmp_path, car_records=records, prediction_log=log_rows),
        profile_names=["cars"],
    )
    assert [(row.psi, row.verdict) for row in report_df.collect()] == [
        (0.0, "stable")
    ] * 4


def test_backfill_rerun_overwrites_existing_dates(spark, workspace, small_tables):
    counts = [
        monitoring.drift_daily_history(spark, small_tables, workspace.root).count()
        for _ in range(2)
    ]
    assert counts == [workspace.table("drift_history").read().count()] * 2


def test_prediction_log_preserves_rows_and_prunes_partitions(
    spark, workspace, awkward_tables
):
    source_df = read_table(spark, awkward_tables, "prediction_log")
    store = PredictionLog(workspace)
    for _ in range(2):
        monitoring.write_prediction_log(spark, awkward_tables, workspace.root)
    assert repr(collect_sorted_tuples(store.read().select(*LOG_COLUMNS))) == repr(
        collect_sorted_tuples(source_df.union(source_df))
    )

    since = utc(2026, 1, 31) - timedelta(days=7)
    recent_df = store.look_back(["cars"], since)
    assert recent_df.count() == 2 * look_back(source_df, ["cars"], since).count() > 0
    assert (
        "PartitionFilters: [isnotnull(profile_folder"
        in recent_df._jdf.queryExecution().executedPlan().toString()
    )


def test_reingested_batch_overwrites_previous_version(spark, workspace, tmp_path):
    def ingest(dir_name, **batches):
        files = [
            (f"data/{batch}/car_records.jsonl", utc(2026, 1, 1), content)
            for batch, content in batches.items()
        ]
        ingestion.ingest_feature_store(
            spark, write_tables(tmp_path / dir_name, stored_files=files), workspace.root
        )

    ingest("first", a='{"x": 1}\n{"x": 2}', b='{"_id": 9, "x": "3"}', c='{"x": 4}')
    ingest("second", a='{"x": 5}', c="")
    documents_df = workspace.table("feature_store").read().where("document IS NOT NULL")
    assert collect_sorted_tuples(documents_df.select("batch", "document")) == [
        ("a", {"x": "5"}),
        ("b", {"x": "3"}),
    ]


def test_exports_are_loaded_as_tables_with_all_fields(spark, workspace, awkward_tables):
    ingestion.read_document_exports(spark, awkward_tables, workspace.root)
    cars_df = workspace.table("exports/of_car_records").read()
    assert cars_df.dtypes == [
        ("_", "double"),
        ("A", "string"),
        ("a_", "double"),
        ("b", "string"),
        ("ignored", "string"),
    ]
    assert cars_df.count() == 4 and (
        0.0,
        None,
        2.5,
        "[1]",
        None,
    ) in collect_sorted_tuples(cars_df)
    assert collect_sorted_tuples(
        filter_quarantined(workspace.table("export_documents").read()).select("line")
    ) == [("[1]",), ('{"a": 3} x',), ('{"cut',)]


@pytest.mark.parametrize(
    ("job", "table", "reason"),
    [
        (
            ingestion.read_csv_typed,
            "typed_vehicle_records",
            "more cells than the header",
        ),
        (
            ingestion.validate_source_files,
            "file_validation",
            "Columns are missing in dataframe.",
        ),
        (scoring.validate_requests, "request_validation", "bad_fields tire_pressure"),
        (scoring.prepare_requests, "requests", "unknown_profile"),
        (intake.vin_clean, "vin_forms", "too_short"),
        (intake.incomplete_forms, "complete_forms", "incomplete"),
        (intake.intake_to_requests, "intake_requests", "bad_fields odometer_reading"),
    ],
)
def test_invalid_rows_are_quarantined_with_reason(
    spark, workspace, awkward_tables, job, table, reason
):
    job(spark, awkward_tables, workspace.root)
    stored_df = workspace.table(table).read()
    assert reason in {row.reason for row in filter_quarantined(stored_df).collect()}
    assert accepted(stored_df).count() > 0


def test_missing_or_invalid_price_list_falls_back_to_built_in_prices(
    spark, small_tables, tmp_path
):
    assert (
        load_prices(
            spark, write_tables(tmp_path / "codeless", repair_costs=[{"cost_id": 1}])
        )
        == BUILT_IN_PRICES
    )
    data_dir = write_tables(
        tmp_path / "missing", prediction_log=read_arrow(small_tables, "prediction_log")
    )
    services = {row.service for row in insights.pick_service(spark, data_dir).collect()}
    assert len(services) > 5 and services <= {
        price.service for price in BUILT_IN_PRICES.values()
    }
    # Simulate a corrupt Parquet file.
    Path(data_dir, "repair_costs.parquet").write_text("not Parquet")
    assert load_prices(spark, data_dir) == BUILT_IN_PRICES


def test_small_upserts_are_compacted_without_rewriting_or_shuffling_base(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(commits, "MAX_LAYERS", 3)
    table = workspace.table("totals", key=["name"])
    base_df = table.upsert(
        spark.range(20_000).selectExpr("string(id) AS name", "0 AS amount")
    )
    for amount, name in enumerate("12131", 1):
        table.upsert(pairs(spark, (name, amount)))
    df = table.read()
    assert (
        collect_sorted_tuples(df.where("amount > 0")) == [("1", 5), ("2", 2), ("3", 4)]
        and len(df.collect()) == 20_000
    )
    assert (
        set(base_df.inputFiles()) < set(df.inputFiles())
        and len(table.superseded()) == 6
    )
    assert "SortMergeJoin" not in df._jdf.queryExecution().executedPlan().toString()


def test_empty_record_table_has_no_distribution_until_populated(
    spark, workspace, small_tables, tmp_path
):
    log_table = read_arrow(small_tables, "prediction_log")
    data_dir = write_tables(tmp_path / "data", car_records=[], prediction_log=log_table)
    assert monitoring.drift_report(
        spark, data_dir, workspace.root, profile_names=["cars"]
    ).isEmpty()
    assert (
        workspace.table("drift_reports").read().first().error
        == monitoring.NO_DISTRIBUTION_MESSAGE
    )
    write_tables(data_dir, car_records=read_arrow(small_tables, "car_records"))
    assert (
        monitoring.drift_report(
            spark, data_dir, workspace.root, profile_names=["cars"]
        ).count()
        == 4
    )


def test_wide_export_is_loaded_with_all_columns(spark, workspace, tmp_path):
    exports = {
        "wide": json.dumps({f"f'{i}": i for i in range(5_001)}),
        "narrow": '{"a": "b"}',
    }
    files = [
        (f"data/1/{name}.jsonl", utc(2026, 1, 1), content)
        for name, content in exports.items()
    ]
    ingestion.read_document_exports(
        spark, write_tables(tmp_path / "data", stored_files=files), workspace.root
    )
    wide_df = workspace.table("exports/of_wide").read()
    assert len(wide_df.columns) == 5_001 and collect_sorted_tuples(
        wide_df.select("f'5000")
    ) == [(5_000,)]
    assert collect_sorted_tuples(workspace.table("exports/of_narrow").read()) == [
        ("b",)
    ]
