"""Tests for the CLI, from file import to drift reporting."""

import json

import pytest

from axlewatch.cli import available_jobs, main
from axlewatch.profiles import CARS, profiles_from_json
from axlewatch.sources.workspace import Workspace


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    main(["jobs"])
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        listed_jobs.keys()
        == available_jobs().keys()
        >= {"drift_report", "stream_csv_sync", "retrain_all_profiles"}
    )


def test_imports_and_syncs_csv_directory(spark, tmp_path, out_dir):
    csv_path = tmp_path / "my tree" / "data" / "week 1" / "car_records.csv"
    csv_path.parent.mkdir(parents=True)
    csv_path.write_text("a,b\n1,2\n1,2,3\n")
    main(["import-files", str(tmp_path / "my tree"), "--data", str(tmp_path)])
    main(
        [
            "sync",
            "--data",
            str(tmp_path),
            "--out",
            out_dir,
            "--save",
            str(tmp_path / "report"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "report")).collect() == [
        ("data/week 1/car_records.csv", "car_records", True, 1, 1, True)
    ]


def test_drift_command_reads_from_workspace(spark, small_tables, out_dir, capsys):
    drift_args = [
        "drift",
        "engine",
        "--out",
        out_dir,
        "--window",
        "30d",
        "--now",
        "2026-01-31",
    ]
    main(["run", "write_prediction_log", "--data", small_tables, "--out", out_dir])
    main(drift_args)
    assert "no training distribution" in capsys.readouterr().out
    main(
        [
            "run",
            "snapshot_training_distribution",
            "--data",
            small_tables,
            "--out",
            out_dir,
            "--rows",
            "0",
        ]
    )
    main(drift_args)
    assert capsys.readouterr().out.count("|numeric") == 6


def test_model_info_filters_by_profile(spark, small_tables, capsys):
    main(["model-info", "cars", "--data", small_tables])
    output = capsys.readouterr().out
    assert "|cars " in output and "|engine" not in output


def test_train_rejects_unknown_profile(spark, small_tables, out_dir):
    with pytest.raises(ValueError, match="no such profile: boats"):
        main(["train", "boats", "--data", small_tables, "--out", out_dir])


def test_profile_config_overrides_only_specified_fields():
    search_space = {"trees": [5, 9], "max_depth": [2, 3], "min_leaf": [1, 1]}
    (profile,) = profiles_from_json(
        json.dumps([{"name": "cars", "oversample": True, "search_space": search_space}])
    )
    assert (profile.columns, profile.oversample, profile.search_space.trees) == (
        CARS.columns,
        True,
        [5, 9],
    )


def test_compaction_expires_earlier_commits(spark, out_dir, capsys):
    table = Workspace(spark, out_dir).table("numbers")
    for _ in range(2):
        table.add(spark.range(3))
    main(["compact", "numbers", "--out", out_dir])
    main(["expired", "--out", out_dir])
    assert len(capsys.readouterr().out.splitlines()) == 2 and table.read().count() == 6


def test_import_includes_empty_and_hidden_files(spark, tmp_path):
    file_contents = {
        "a.csv": "x",
        "logs/empty.log": "",
        "data/_b/c.csv": "y",
        "data/d/.e": "z",
        "_f": "",
        "_g=1/h": "w",
    }
    for path, text in file_contents.items():
        (tmp_path / "tree" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "tree" / path).write_text(text)
    main(["import-files", str(tmp_path / "tree"), "--data", str(tmp_path)])
    imported_df = spark.read.parquet(str(tmp_path / "stored_files.parquet")).filter(
        "modified_at > '2020-01-01'"
    )
    assert sorted(imported_df.select("file_path", "file_text").collect()) == sorted(
        file_contents.items()
    )


def test_configured_target_name_is_normalized_and_validated():
    assert profiles_from_json('[{"name": "cars", "target": "Maintenance Type"}]') == [
        CARS
    ]
    with pytest.raises(ValueError, match="none of its columns"):
        profiles_from_json('[{"name": "cars", "target": "colour"}]')
