"""Command-line interface, run as ``python -m usagelake``."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from usagelake.functions.dates import today
from usagelake.jobs import discover_jobs, parse_settings, get_default_settings
from usagelake.operators.expectations import FailurePolicy
from usagelake.plans.staging import refine
from usagelake.session import session_builder
from usagelake.sources.database import Database
from usagelake.sources.files import FORMATS, read_files
from usagelake.sources.message_log import ArchivedLog, KafkaLog, MessageLog
from usagelake.streaming import chain
from usagelake.streaming.ingestion import start_landing
from usagelake.streaming.launch import STREAMS, launch_stream
from usagelake.streaming.medallion import update_medallion
from usagelake.streaming.sinks import KEEP_RUNNING, StreamOptions, await_streams
from usagelake.tables import statistics
from usagelake.tables.lakehouse import Lakehouse
from usagelake.tables.loads import load_incremental
from usagelake.tables.maintenance import cluster, compact
from usagelake.tables.retention import RETENTION, expire_files


class UsageError(Exception):
    """Raised when command-line arguments are invalid or incompatible."""


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("usagelake").setLevel(logging.INFO)
    try:
        args.command(args)
    except UsageError as exc:
        parser.error(str(exc))


def _list_jobs(_: Namespace) -> None:
    """List all jobs with their descriptions and settings."""
    for name, job in discover_jobs().items():
        settings = (
            f" Settings: {', '.join(get_default_settings(job))}."
            if get_default_settings(job)
            else ""
        )
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}{settings}")


def _run_job(given: Namespace) -> None:
    """Run one job on the input tables."""
    job = discover_jobs().get(given.job)
    if job is None:
        raise UsageError(f"there is no job {given.job}; see the list command")
    if given.lake and "lake" not in inspect.signature(job).parameters:
        raise UsageError(
            f"{given.job} takes no lakehouse; use --output to keep its result"
        )
    try:
        settings = parse_settings(job, dict(given.set))
    except ValueError as exc:
        raise UsageError(str(exc)) from None

    if given.lake:
        settings["lake"] = _open_lakehouse(given)
    result_df = job(_session(given), given.data, **settings)
    if given.output:
        result_df.write.parquet(given.output)
    else:
        result_df.show(truncate=40)


def _ingest(given: Namespace) -> None:
    """Load Parquet, JSON or CSV files into a table."""
    table = _open_lakehouse(given).table_named(given.table)
    source_df = read_files(table.spark, given.location, given.format)
    if given.newer:
        load_incremental(table, source_df, given.newer, given.key)
    else:
        table.overwrite(source_df)


def _extract(given: Namespace) -> None:
    """Overwrite a table with the result of a JDBC query."""
    table = _open_lakehouse(given).table_named(given.table)
    database = Database(table.spark, given.url, given.options)
    table.overwrite(database.query(given.query, dict(given.set), given.split_by))


def _export(given: Namespace) -> None:
    """Truncate a relational database table and reload it from a lakehouse table."""
    table = _open_lakehouse(given).table_named(given.table)
    Database(table.spark, given.url, given.options).reload(given.target, table.read())


def _refine(given: Namespace) -> None:
    """Clean and validate the source table, then overwrite the target table with the result."""
    if unknown_keys := given.rules.keys() - {"cleaning", "expectations"}:
        raise UsageError(
            f"the rules may have cleaning and expectations, but not {', '.join(sorted(unknown_keys))}"
        )
    source, target = map(
        _open_lakehouse(given).table_named, (given.source, given.target)
    )
    cleaning_rules = given.rules.get("cleaning", [])
    expectations = given.rules.get("expectations", [])
    refine(
        source.read(), source.label, target, cleaning_rules, expectations, given.policy
    )


def _stream(given: Namespace) -> None:
    """Run streaming queries that update tables from the message log."""
    lake = _open_lakehouse(given)
    log = _open_message_log(given)
    options = _stream_options(given)
    await_streams(
        *(
            query
            for name in given.streams
            for query in launch_stream(name, log, lake, options)
        )
    )


def _medallion(given: Namespace) -> None:
    """Process new message log records and landing files from bronze to gold, and report on each table."""
    update_medallion(
        _open_lakehouse(given),
        _open_message_log(given),
        given.landing,
        given.as_of,
        given.progress,
    ).show(truncate=False)


def _rebuild_gold(given: Namespace) -> None:
    """Rebuild the daily metrics and user 360 gold tables from the cleaned silver events."""
    lake = _open_lakehouse(given)
    chain.publish_daily_metrics(lake)
    chain.publish_user_360(lake, given.as_of)


def _watch(given: Namespace) -> None:
    """Append each JSON file in a landing directory to a table exactly once."""
    await_streams(
        start_landing(
            given.folder,
            _open_lakehouse(given).table_named(given.table),
            _stream_options(given),
        )
    )


def _maintain_table(given: Namespace) -> None:
    """Compact or cluster a table, refresh its statistics, and list its files as in use, retained or expired."""
    table = _open_lakehouse(given).table_named(given.table)
    if given.cluster_by:
        cluster(table, given.cluster_by)
    else:
        compact(table)
    statistics.analyze_table(table.spark, table.name, with_columns=True)
    files_df = expire_files(table, timedelta(hours=given.retain_hours))
    files_df.groupBy("status").agg({"file": "count", "file_bytes": "sum"}).show()


def _list_tables(given: Namespace) -> None:
    """List the stored tables with their tags."""
    for table in _open_lakehouse(given).tables():
        print(
            table.label,
            *(f"{name}={value}" for name, value in sorted(table.tags().items())),
        )


def _session(given: Namespace) -> SparkSession:
    builder = session_builder(given.master)
    # The catalog tracks which files are current, so a lakehouse that persists across sessions needs a metastore.
    return (builder.enableHiveSupport() if given.lake else builder).getOrCreate()


def _open_lakehouse(given: Namespace) -> Lakehouse:
    return Lakehouse.at(_session(given), given.lake, given.prefix)


def _open_message_log(given: Namespace) -> MessageLog:
    spark = _session(given)
    return (
        KafkaLog(spark, given.kafka, given.options)
        if given.kafka
        else ArchivedLog(spark, given.archive)
    )


def _stream_options(given: Namespace) -> StreamOptions:
    return StreamOptions(None if given.once else given.interval, given.progress)


def assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def json_file(path: str) -> dict[str, Any]:
    return dict(json.loads(Path(path).read_text(encoding="utf-8")))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="usagelake", description="Build and query a usage lakehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help=_list_jobs.__doc__).set_defaults(
        command=_list_jobs
    )

    def add_command(
        name: str, handler: Callable[[Namespace], None], needs_lake: bool = True
    ) -> ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(command=handler)
        command_parser.add_argument(
            "--lake", required=needs_lake, help="folder of the lakehouse"
        )
        command_parser.add_argument(
            "--prefix",
            default="",
            help="prefix of the lakehouse's schemas, such as dev_",
        )
        command_parser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        return command_parser

    assignment_kwargs = {
        "action": "append",
        "default": [],
        "type": assignment,
        "metavar": "NAME=VALUE",
    }
    connection_kwargs = {
        "type": json_file,
        "default": {},
        "help": "JSON file of connection settings, such as credentials",
    }
    table_help = "a table of the lakehouse, such as bronze.events"

    run_parser = add_command("run", _run_job, needs_lake=False)
    run_parser.add_argument("job")
    run_parser.add_argument(
        "--data", required=True, help="folder with the input tables"
    )
    run_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it some rows are shown",
    )
    run_parser.add_argument(
        "--set",
        **assignment_kwargs,
        help="dates as 2024-04-01 or today, periods as 30m, 24h or 7d, lists as a,b",
    )

    ingest_parser = add_command("ingest", _ingest)
    ingest_parser.add_argument("location", help="a file or folder")
    ingest_parser.add_argument("table", help=table_help)
    ingest_parser.add_argument("--format", choices=FORMATS, default="parquet")
    ingest_parser.add_argument(
        "--newer",
        metavar="COLUMN",
        help="append the rows beyond this column's greatest stored value",
    )
    ingest_parser.add_argument(
        "--key",
        nargs="+",
        default=(),
        metavar="COLUMN",
        help="also append new rows at that value",
    )

    extract_parser = add_command("extract", _extract)
    extract_parser.add_argument(
        "query", help="SQL for the database, with :name for each parameter"
    )
    extract_parser.add_argument("table", help=table_help)
    extract_parser.add_argument(
        "--set", **assignment_kwargs, help="a text parameter of the query"
    )
    partitioning_group = extract_parser.add_mutually_exclusive_group(required=True)
    partitioning_group.add_argument(
        "--split-by", help="whole-number or date column by which tasks share the read"
    )
    partitioning_group.add_argument(
        "--small",
        action="store_true",
        help="the result is small enough for one task to read",
    )

    export_parser = add_command("export", _export)
    export_parser.add_argument("table", help=table_help)
    export_parser.add_argument("target", help="a table of the database")
    for subparser in (extract_parser, export_parser):
        subparser.add_argument("--url", required=True, help="JDBC URL of the database")
        subparser.add_argument("--options", **connection_kwargs)

    refine_parser = add_command("refine", _refine)
    refine_parser.add_argument("source", help=table_help)
    refine_parser.add_argument("target")
    refine_parser.add_argument(
        "--rules",
        type=json_file,
        required=True,
        help="JSON file with cleaning and expectations",
    )
    refine_parser.add_argument(
        "--policy",
        type=FailurePolicy,
        choices=list(FailurePolicy),
        default=FailurePolicy.WARN,
    )

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("streams", nargs="+", choices=STREAMS)
    medallion_parser = add_command("medallion", _medallion)
    medallion_parser.add_argument(
        "--landing", required=True, help="folder in which the gateway's JSON files land"
    )
    for subparser in (stream_parser, medallion_parser):
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--kafka", metavar="SERVERS", help="bootstrap servers"
        )
        source_group.add_argument("--archive", help="Parquet file or folder of records")
        subparser.add_argument("--options", **connection_kwargs)

    for subparser in (add_command("summarise", _rebuild_gold), medallion_parser):
        subparser.add_argument(
            "--as-of",
            type=date.fromisoformat,
            default=today(),
            help="the day to measure recency from",
        )

    watch_parser = add_command("watch", _watch)
    watch_parser.add_argument("folder")
    watch_parser.add_argument("table", help=table_help)
    for subparser in (stream_parser, watch_parser):
        subparser.add_argument(
            "--interval",
            default=KEEP_RUNNING.interval,
            help="how often to look for more",
        )
        subparser.add_argument(
            "--once", action="store_true", help="stop after catching up"
        )
    for subparser in (stream_parser, watch_parser, medallion_parser):
        subparser.add_argument(
            "--progress", help="folder for checkpoints, if not in the lakehouse"
        )

    maintenance_parser = add_command("tidy", _maintain_table)
    maintenance_parser.add_argument("table", help=table_help)
    maintenance_parser.add_argument("--cluster-by", nargs="+", metavar="COLUMN")
    maintenance_parser.add_argument(
        "--retain-hours", type=float, default=RETENTION / timedelta(hours=1)
    )
    add_command("tables", _list_tables)
    return parser
