"""Ingest a smartphone-sensing study, query its tables and report on it."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from sensemill.config import StudyConfig
from sensemill.ingest import inventory
from sensemill.ingest.daily_summary import refresh_daily_summary
from sensemill.ingest.ledger import finished_uploads, read_ledger
from sensemill.ingest.refresh import refresh_study
from sensemill.ingest.study_folder import ingest_study_folder
from sensemill.maintenance.compaction import compact_store
from sensemill.maintenance.erasure import erase_accounts
from sensemill.plans import (
    analyses,
    coverage,
    events,
    identity,
    reports,
    sensors,
    tables,
    timelines,
    uploads,
)
from sensemill.schemas import SENSORS
from sensemill.session import build_session
from sensemill.sources.csv_files import write_extract
from sensemill.sources.filesystem import escape_glob_path
from sensemill.sources.jdbc import SqlDatabase
from sensemill.sources.store import StudyStore
from sensemill.sources.uploads import list_files, pending, read_upload_list
from sensemill.streaming.coverage import refresh_live_coverage
from sensemill.streaming.uploads import start_upload_ingest_stream

Job = Callable[[SparkSession, str], DataFrame]

_MAX_DISPLAY_ROWS = 100


def jobs() -> dict[str, Job]:
    """Return the built-in jobs, keyed by name."""
    return {
        name: function
        for module in (
            reports,
            coverage,
            timelines,
            identity,
            analyses,
            sensors,
            events,
            uploads,
            tables,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    options = _parser().parse_args(argv)
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(name)s: %(message)s",
        filename=options.log_file,
    )
    logging.getLogger("sensemill").setLevel(options.log_level)
    try:
        options.command(options)
    except ValueError as error:
        logging.getLogger(__name__).debug("The command was refused", exc_info=True)
        raise SystemExit(f"sensemill: {error}") from error


def _ingest(options: Namespace) -> None:
    """Load a raw study folder into a store; subsequent runs are incremental."""
    store = _open_store_with_config(options)
    finished_df = (
        read_upload_list(store.spark, options.finished) if options.finished else None
    )
    ingest_study_folder(store, options.raw, options.sensors, finished_df)
    refresh_daily_summary(store)
    status_totals_df = (
        read_ledger(store).groupBy("sensor", "status").sum("n_events", "n_rows")
    )
    status_totals_df.orderBy("sensor", "status").show(_MAX_DISPLAY_ROWS)


def _refresh(options: Namespace) -> None:
    """Ingest new data, overwrite the stored participant report, and show coverage gains."""
    store = _open_store_with_config(options)
    finished_df = (
        read_upload_list(store.spark, options.finished) if options.finished else None
    )
    _output_result(
        refresh_study(store, options.raw, finished_df).orderBy("part_code_harm"),
        options,
    )


def _watch(options: Namespace) -> None:
    """Ingest uploads as they arrive in a raw study folder, and refresh the daily summary after every trigger."""
    store = _open_store_with_config(options)
    callbacks = [refresh_daily_summary, *[refresh_live_coverage] * options.live]
    start_upload_ingest_stream(
        store, options.raw, options.sensors, options.every, callbacks
    ).awaitTermination()


def _pending(options: Namespace) -> None:
    """List the uploads in a raw study folder that have not been fully ingested into a store."""
    store = StudyStore(_get_session(), options.store)
    _output_result(
        pending(list_files(store.spark, options.raw), finished_uploads(store)).drop(
            "path"
        ),
        options,
    )


def _list_jobs(options: Namespace) -> None:
    """List the jobs available to 'run'."""
    for name, job in jobs().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _run(options: Namespace) -> None:
    """Run a report or another built-in job."""
    job = jobs()[options.job]
    job_kwargs = {
        name: value
        for name in ("sensor", "output")
        if (value := getattr(options, name))
    }
    if unsupported_args := job_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise ValueError(f"{options.job} takes no --{min(unsupported_args)}")
    _output_result(job(_get_session(), options.folder, **job_kwargs), options)


def _sql(options: Namespace) -> None:
    """Run a Spark SQL query against the study's tables."""
    _output_result(
        tables.run_sql(_get_session(), options.folder, options.statement), options
    )


def _list_tables(options: Namespace) -> None:
    """List a store's tables with their sizes, or its orphaned folders."""
    store = StudyStore(_get_session(), options.store)
    if options.unused:
        print(*store.unused_folders(), sep="\n")
    else:
        inventory.table_totals(store).orderBy("table_name").show(
            _MAX_DISPLAY_ROWS, truncate=False
        )


def _drop(options: Namespace) -> None:
    """Drop one or all tables from a store."""
    store = StudyStore(_get_session(), options.store)
    if options.all:
        store.drop_all()
    else:
        store.drop(options.table)


def _compact(options: Namespace) -> None:
    """Compact small files in a store's tables."""
    compactions = compact_store(
        StudyStore(_get_session(), options.store), options.tables or None
    )
    for result in compactions:
        print(
            f"{result.table:30} {result.files_before} files before, {result.files_after} after"
        )
    _print_orphaned_folders(
        [folder for result in compactions for folder in result.left_behind],
        "To free their space",
    )


def _erase(options: Namespace) -> None:
    """Erase accounts from every table of a store."""
    store = StudyStore(_get_session(), options.store)
    accounts_df = store.spark.read.text(escape_glob_path(options.accounts)).selectExpr(
        "trim(value) AS user_id"
    )
    erased_counts_df, orphaned_folders = erase_accounts(store, accounts_df)
    erased_counts_df.orderBy("table_name").show(_MAX_DISPLAY_ROWS, truncate=False)
    _print_orphaned_folders(
        orphaned_folders, "Erased rows may still be on disk. To make the erasure final"
    )


def _print_orphaned_folders(folders: Sequence[str], reason: str) -> None:
    if folders:
        print(
            f"{reason}, clear these folders, which no table uses any more:",
            *folders,
            sep="\n",
        )


def _publish(options: Namespace) -> None:
    """Publish the sensor, survey and coaching tables to an external SQL database."""
    jdbc_options = json.loads(options.connection.read_text())
    database = SqlDatabase(jdbc_options.pop("url"), jdbc_options)
    tables.publish_to_sql_database(_get_session(), options.folder, database).orderBy(
        "table_name"
    ).show(_MAX_DISPLAY_ROWS)


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _open_store_with_config(options: Namespace) -> StudyStore:
    config = (
        StudyConfig.from_json(options.config.read_text()) if options.config else None
    )
    return StudyStore(_get_session(), options.store, config)


def _output_result(df: DataFrame, options: Namespace) -> None:
    if options.csv:
        write_extract(df, options.csv)
    elif options.parquet:
        df.write.parquet(options.parquet)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=80)


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="sensemill", description=__doc__)
    parser.add_argument(
        "--log-level", choices=["DEBUG", "INFO", "WARNING", "ERROR"], default="INFO"
    )
    parser.add_argument(
        "--log-file", help="write the log here instead of to the terminal"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, command: Callable[[Namespace], None]) -> ArgumentParser:
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    ingest = add_command("ingest", _ingest)
    watch = add_command("watch", _watch)
    list_pending = add_command("pending", _pending)
    refresh = add_command("refresh", _refresh)
    for subparser in (ingest, refresh, watch, list_pending):
        subparser.add_argument(
            "raw", help="the folder that holds phone/, ema/ and mongo_export/"
        )
        subparser.add_argument("store", help="the root of the study's tables")
    for subparser in (ingest, watch):
        subparser.add_argument(
            "--sensors", nargs="+", type=str.upper, choices=SENSORS, metavar="SENSOR"
        )
    for subparser in (ingest, refresh, watch):
        subparser.add_argument(
            "--config", type=Path, help="a JSON file with the study's protocol"
        )
    for subparser in (ingest, refresh):
        subparser.add_argument(
            "--finished", help="a text file of uploads to leave out, one path per line"
        )
    watch.add_argument(
        "--every", help="keep running and look this often, such as '10 minutes'"
    )
    watch.add_argument(
        "--live",
        action="store_true",
        help="also keep daily yield, sensed runs and silences current",
    )

    add_command("jobs", _list_jobs)
    run = add_command("run", _run)
    sql = add_command("sql", _sql)
    publish = add_command("publish", _publish)
    run.add_argument("job", choices=list(jobs()), metavar="job")
    run.add_argument("--sensor", help="for spans and runs of days: only this sensor")
    run.add_argument(
        "--output",
        metavar="FOLDER",
        help="for exports and charts: where they are written",
    )
    for subparser in (run, sql, publish):
        subparser.add_argument("folder", help="a store or a study dump")
    sql.add_argument("statement")
    publish.add_argument(
        "connection",
        type=Path,
        help="a JSON file with the 'url' and further JDBC options",
    )
    for subparser in (run, sql, list_pending, refresh):
        output_group = subparser.add_mutually_exclusive_group()
        output_group.add_argument(
            "--csv",
            metavar="FOLDER",
            help="write all rows as CSV instead of showing the first",
        )
        output_group.add_argument(
            "--parquet", metavar="FOLDER", help="write all rows as Parquet"
        )

    list_tables = add_command("tables", _list_tables)
    drop = add_command("drop", _drop)
    list_tables.add_argument("store")
    list_tables.add_argument(
        "--unused",
        action="store_true",
        help="list the folders that a retention job may clear",
    )
    drop.add_argument("store")
    target_group = drop.add_mutually_exclusive_group(required=True)
    target_group.add_argument("table", nargs="?")
    target_group.add_argument("--all", action="store_true")

    compact = add_command("compact", _compact)
    erase = add_command("erase", _erase)
    compact.add_argument("store")
    compact.add_argument("tables", nargs="*", help="by default all")
    erase.add_argument("store")
    erase.add_argument("accounts", help="a text file with one account per line")
    return parser
