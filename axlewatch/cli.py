"""Command-line interface: ``python -m axlewatch COMMAND``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from axlewatch import plans
from axlewatch.functions.times import parse_window
from axlewatch.learning.families import MAX_TRAIN_ROWS, build_baseline_settings
from axlewatch.learning.release import expired_folders
from axlewatch.learning.search import SearchOptions
from axlewatch.learning.training import TrainingOptions
from axlewatch.operators.registry import model_info
from axlewatch.plans.ingestion import ingest_file, sync_csv_collections
from axlewatch.plans.monitoring import report_drift
from axlewatch.plans.training import retrain_all_profiles, train_from_deliveries
from axlewatch.profiles import (
    COLLECTIONS,
    PROFILE_NAMES,
    PROFILES,
    profiles_from_json,
    select_profiles,
)
from axlewatch.session import build_session
from axlewatch.sources import storage
from axlewatch.sources.file_tree import read_text_files
from axlewatch.sources.prediction_log import PredictionLog, look_back
from axlewatch.sources.registry_store import Registry
from axlewatch.sources.tables import read_table, table_path
from axlewatch.sources.workspace import Workspace
from axlewatch.streaming import jobs as streaming_jobs
from axlewatch.streaming.runner import Pace


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return batch and streaming jobs by name: public functions whose first parameters are ``(spark, data_dir)``."""
    modules = [
        importlib.import_module(info.name)
        for info in pkgutil.iter_modules(plans.__path__, "axlewatch.plans.")
    ]
    return {
        name: function
        for module in (*modules, streaming_jobs)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = available_jobs()[args.job]
    job_options = {
        "out_dir": args.out,
        "pace": Pace(interval=args.every),
        "now": args.now,
        "current_year": args.now.year,
        "prefer_published": args.published,
    }
    accepted_params = inspect.signature(job).parameters
    return job(
        spark,
        args.data,
        **{
            name: value
            for name, value in job_options.items()
            if name in accepted_params
        },
    )


def _import_files(spark: SparkSession, args: argparse.Namespace) -> None:
    read_text_files(spark, args.folder).write.parquet(
        table_path(args.data, "stored_files")
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    (profile,) = select_profiles([args.profile])
    workspace = Workspace(spark, args.out)
    return ingest_file(
        workspace,
        profile.collection,
        args.batch,
        profile.columns,
        args.csv,
        args.export,
    )


def _sync(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return sync_csv_collections(spark, args.data, args.out, args.allow, args.preview)


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    profiles = (
        profiles_from_json(storage.read_text(spark, args.config))
        if args.config
        else PROFILES
    )
    search = SearchOptions(
        args.trials,
        args.folds,
        adaptive=args.adaptive,
        max_train_rows=args.max_train_rows,
    )
    options = TrainingOptions(search, build_baseline_settings(args.max_train_rows))
    if args.deliveries:
        return train_from_deliveries(
            spark,
            args.data,
            args.out,
            options,
            select_profiles(args.profiles, profiles),
        )
    return retrain_all_profiles(
        spark, args.data, args.out, options, args.profiles, args.refresh, profiles
    )


def _drift(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    workspace = Workspace(spark, args.out)
    since = args.now - parse_window(args.window)
    profile_names = args.profiles or PROFILE_NAMES
    if args.data:
        recent_df = look_back(
            read_table(spark, args.data, "prediction_log"), profile_names, since
        )
    else:
        recent_df = PredictionLog(workspace).look_back(profile_names, since)
    return report_drift(workspace, recent_df, profile_names, args.window, args.now)


def _model_info(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    docs = (
        read_table(spark, args.data, "registry_docs")
        if args.data
        else Registry(Workspace(spark, args.out)).read()
    )
    return model_info(docs, PROFILE_NAMES, only=args.profile)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    Workspace(spark, args.out).table(args.table).compact()


def _expired(spark: SparkSession, args: argparse.Namespace) -> None:
    for folder in expired_folders(Workspace(spark, args.out)):
        print(folder)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="axlewatch", description="Fleet-health analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    data_help = "folder of the input tables"
    out_help = "workspace folder, where jobs keep what they write"

    def add_command(
        name: str, action: Callable, summary: str, **path_options: bool
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(name, help=summary, description=summary)
        sub.set_defaults(action=action)
        for option, is_required in path_options.items():
            sub.add_argument(
                f"--{option}",
                required=is_required,
                help={"data": data_help, "out": out_help}[option],
            )
        sub.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to this new Parquet folder",
        )
        sub.add_argument(
            "--rows",
            type=int,
            default=50,
            help="rows to print when the result is not saved",
        )
        return sub

    def add_now_option(sub: argparse.ArgumentParser) -> None:
        sub.add_argument(
            "--now",
            type=_instant,
            default=datetime.now(UTC),
            help="the present, in ISO form and UTC",
        )

    commands.add_parser("jobs", help="list all jobs")

    run = add_command("run", _run, "run any job by name", data=True, out=False)
    run.add_argument("job", choices=sorted(available_jobs()), metavar="JOB")
    run.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep a streaming job running, such as '1 minute'",
    )
    run.add_argument(
        "--published",
        action="store_true",
        help="score with the published model, not the newest",
    )
    add_now_option(run)

    importer = add_command(
        "import-files",
        _import_files,
        "make the stored_files table from a folder tree",
        data=True,
    )
    importer.add_argument("folder")

    ingest = add_command(
        "ingest",
        _ingest,
        "put a CSV file or an export of any size into the feature store",
        out=True,
    )
    ingest.add_argument("profile", choices=PROFILE_NAMES)
    ingest.add_argument(
        "batch",
        help="the name of this delivery; an earlier one of that name is replaced",
    )
    ingest.add_argument("--csv", metavar="FILE")
    ingest.add_argument(
        "--export",
        metavar="FILE",
        help="JSON lines, read if the CSV file is missing or empty",
    )

    sync = add_command(
        "sync",
        _sync,
        "load delivered CSV files into their collections",
        data=True,
        out=True,
    )
    sync.add_argument(
        "--allow",
        nargs="*",
        default=COLLECTIONS,
        help="file stems to load; none means all",
    )
    sync.add_argument("--preview", action="store_true", help="report without writing")

    train = add_command(
        "train", _train, "train, compare and publish models", data=True, out=True
    )
    train.add_argument("profiles", nargs="*", help="all by default")
    train_source = train.add_mutually_exclusive_group()
    train_source.add_argument(
        "--refresh", action="store_true", help="load the delivered CSV files first"
    )
    train_source.add_argument(
        "--deliveries",
        action="store_true",
        help="learn from the feature store, not the tables",
    )
    train.add_argument(
        "--max-train-rows",
        type=int,
        default=MAX_TRAIN_ROWS,
        help="the rows that trees are fitted on",
    )
    train.add_argument("--trials", type=int, default=SearchOptions.trials)
    train.add_argument("--folds", type=int, default=SearchOptions.folds)
    train.add_argument(
        "--adaptive",
        action="store_true",
        help="propose trials from the scores of earlier ones",
    )
    train.add_argument(
        "--config",
        metavar="FILE",
        help="JSON list of profiles to use instead of the built-in ones",
    )

    drift = add_command(
        "drift",
        _drift,
        "compare recent requests with the stored training data",
        data=False,
        out=True,
    )
    drift.add_argument("profiles", nargs="*", help="all by default")
    drift.add_argument("--window", default="7d", help="look-back such as 7d or 12h")
    add_now_option(drift)

    info = add_command(
        "model-info", _model_info, "show the current model of one profile or of all"
    )
    info.add_argument("profile", nargs="?")
    info_source = info.add_mutually_exclusive_group(required=True)
    info_source.add_argument("--data", help=data_help)
    info_source.add_argument("--out", help=out_help)

    compact = add_command(
        "compact",
        _compact,
        "rewrite a workspace table as one commit, while no job writes it",
        out=True,
    )
    compact.add_argument("table")

    add_command(
        "expired",
        _expired,
        "list the workspace folders that nothing reads any more",
        out=True,
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in available_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return 0

    logging.basicConfig(format="{asctime} {levelname} {message}", style="{")
    logging.getLogger("axlewatch").setLevel(logging.INFO)
    result = args.action(build_session(), args)
    if result is not None and args.save:
        result.write.parquet(args.save)
    elif result is not None:
        result.show(args.rows, truncate=False)
    return 0
