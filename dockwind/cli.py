"""Command-line interface. A scheduler calls `land` every few minutes and `daily` once a day."""

import argparse
import sys
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from dockwind.catalog import discover_queries
from dockwind.errors import JobError
from dockwind.functions.clock import LOCAL_OFFSET
from dockwind.models.feeds import FEEDS
from dockwind.plans.autodetect import (
    create_case_sensitive_session,
    load_with_detected_schema,
)
from dockwind.plans.collector import load_collector
from dockwind.plans.daily import (
    CHECK_RESULTS,
    RUN_SUMMARY,
    catch_up,
    land_logs,
    run_day,
)
from dockwind.session import build_session
from dockwind.sources.answer_files import day_glob, read_response_files
from dockwind.sources.landing_zone import LandingZone, load_day
from dockwind.sources.replay import read_stream
from dockwind.store import Store
from dockwind.streaming import file_facts, observations, request_logs, stations

# Streaming job name -> (job function, source tables).
STREAMS = {
    "version-gate": (request_logs.gate_polls, ["weather_polls"]),
    "feed-pairing": (request_logs.pair_feeds, ["weather_polls", "bike_fetches"]),
    "bike-fact": (file_facts.load_bike_files, ["landed_files"]),
    "weather-fact": (file_facts.load_weather_files, ["landed_files"]),
    "station-status": (stations.track_status, ["bike_snapshots"]),
    "stockout-alerts": (stations.raise_alerts, ["bike_snapshots"]),
    "county-windows": (observations.summarise_counties, ["weather_records"]),
    "rain-spells": (observations.track_rain, ["weather_records"]),
}


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write new responses from the two request logs to the landing zone."""
    land_logs(spark, args.data_dir, args.landing_root)


def _import_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import a collector's files, one response per file, into the landing zone."""
    pattern = day_glob("*", args.day) if args.day else "*"
    files = read_response_files(spark, args.folder, args.feed_id, pattern)
    for feed in FEEDS:
        LandingZone(spark, args.landing_root, feed.kind).deposit(files)


def _daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the previous day into the warehouse and run the data quality checks."""
    run_args = (spark, args.landing_root, args.warehouse_root, args.run_date)
    options = {"strict": args.strict, "complete_days": not args.overwrite_days}
    options["database"] = args.database
    if args.catch_up:
        store = catch_up(*run_args, **options)
    else:
        store = run_day(*run_args, full_refresh=args.full_refresh, **options)
    if last_day := store.days(RUN_SUMMARY)[-1:]:
        store.read(RUN_SUMMARY, last_day).show(truncate=False)
        store.read(CHECK_RESULTS, last_day).filter("NOT passed").show(
            100, truncate=False
        )


def _load_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean and load the previous day directly from a collector's folders."""
    with Store(spark, args.warehouse_root) as store:
        outcomes = load_collector(
            args.collector_root, store, args.run_date, args.strict
        )
    outcomes.groupBy("kind", "outcome").count().show()


def _autodetect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the previous day into raw tables using schema inference."""
    day = load_day(args.run_date)
    with Store(create_case_sensitive_session(spark), args.warehouse_root) as store:
        for feed in FEEDS:
            files = LandingZone(store.spark, args.landing_root, feed.kind).files([day])
            load_with_detected_schema(files, feed.kind, day, store, args.strict)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet files that appear in INBOX/TABLE."""
    job, tables = STREAMS[args.job]
    streams = [read_stream(spark, f"{args.inbox}/{name}", name) for name in tables]
    job(*streams, args.root, args.every)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query on the input tables."""
    _write_or_show(discover_queries()[args.name](spark, args.data_dir), args.output)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run Spark SQL on the published tables under a root directory."""
    Store(spark, args.root).register_views()
    _write_or_show(spark.sql(args.statement), args.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dockwind", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler, *positionals: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    add_command("land", _land, "data_dir", "landing_root")

    import_cmd = add_command("import-files", _import_files, "folder", "landing_root")
    import_cmd.add_argument("--feed-id", type=int, default=1)
    import_cmd.add_argument(
        "--day", type=date.fromisoformat, help="only this folder day"
    )

    today = (datetime.now(UTC) + timedelta(microseconds=LOCAL_OFFSET)).date()
    daily_cmd = add_command("daily", _daily, "landing_root", "warehouse_root")
    daily_cmd.add_argument("--run-date", type=date.fromisoformat, default=today)
    daily_cmd.add_argument(
        "--strict", action="store_true", help="stop instead of quarantining"
    )
    daily_cmd.add_argument(
        "--overwrite-days",
        action="store_true",
        help="new fact rows replace their UTC days",
    )
    daily_cmd.add_argument(
        "--database", help="offer the tables by name in this catalog database"
    )
    mode_group = daily_cmd.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--full-refresh", action="store_true", help="rebuild from all days"
    )
    mode_group.add_argument(
        "--catch-up", action="store_true", help="run each day not yet loaded"
    )

    for load_cmd in (
        add_command("load-folders", _load_folders, "collector_root", "warehouse_root"),
        add_command("autodetect", _autodetect, "landing_root", "warehouse_root"),
    ):
        load_cmd.add_argument("--run-date", type=date.fromisoformat, default=today)
        load_cmd.add_argument(
            "--strict", action="store_true", help="stop instead of quarantining"
        )

    stream_cmd = add_command("stream", _stream)
    stream_cmd.add_argument("job", choices=STREAMS)
    stream_cmd.add_argument("inbox")
    stream_cmd.add_argument("root")
    stream_cmd.add_argument(
        "--every", help="keep running at this interval, such as '10 minutes'"
    )

    query_cmd = add_command("query", _query)
    query_cmd.add_argument(
        "name", choices=discover_queries(), metavar="name", help="%(choices)s"
    )
    query_cmd.add_argument("data_dir")

    for report_cmd in (query_cmd, add_command("sql", _sql, "root", "statement")):
        report_cmd.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _parser().parse_args(argv)
    try:
        args.run(spark or build_session(), args)
    except JobError as error:
        sys.exit(f"dockwind: {error}")
