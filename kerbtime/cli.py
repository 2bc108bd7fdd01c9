"""The command line: one command per job. The exit status is 1 if a load or a model failed."""

import logging
import re
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kerbtime.catalogue import discover_queries
from kerbtime.outcomes import FAILED
from kerbtime.plans.dashboard import tiles
from kerbtime.plans.ingest import feeds, timetable
from kerbtime.plans.quality.findings import split_incomplete
from kerbtime.plans.warehouse import publish as publishing
from kerbtime.plans.warehouse.build import build_warehouse, get_mart_path
from kerbtime.plans.warehouse.mart import OtpMart, get_mart_table
from kerbtime.plans.warehouse.models import SOURCE_NAMES
from kerbtime.plans.warehouse.route_names import RouteMappingTracker
from kerbtime.session import start_session
from kerbtime.sinks.catalog import register_external_table
from kerbtime.sinks.scratch import write_table
from kerbtime.sources.schemas import FEED_TABLES
from kerbtime.sources.snapshots import FILES_PER_BATCH, stream_feed, stream_landing
from kerbtime.sources.tables import Tables
from kerbtime.streaming.ingest import SnapshotIngest, UniqueReadings
from kerbtime.streaming.job import StreamJob
from kerbtime.streaming.late_positions import LatePositions
from kerbtime.streaming.monitors import DelayWindows, FleetBoard, LiveMart
from kerbtime.streaming.spells import DelayAlerts, DutySessions

log = logging.getLogger(__name__)

LIVE_TABLES = {
    "mart": LiveMart,
    "delay-windows": DelayWindows,
    "delay-alerts": DelayAlerts,
    "late-positions": LatePositions,
    "fleet-board": FleetBoard,
    "duty-sessions": DutySessions,
    "readings": UniqueReadings,
}

Command = Callable[[SparkSession, Namespace], int | None]

_DATE_ARG_OPTIONS = {"type": date.fromisoformat, "metavar": "DAY"}
_OUTPUT_ARG_OPTIONS = {
    "metavar": "FOLDER",
    "help": "store the result in a new folder, as Parquet",
}


def ingest(spark: SparkSession, options: Namespace) -> int:
    """Convert the raw snapshots of some months into the lake's two feed tables."""
    lake = Tables(spark, options.lake)
    months = options.first, options.last or options.first
    ledger = feeds.backfill(options.landing, lake, *months, redo=options.redo)
    return _report_outcomes(ledger.orderBy("feed", "month").collect())


def load_timetable(spark: SparkSession, options: Namespace) -> int:
    """Replace the lake's timetable tables with a year's CSV files."""
    lake = Tables(spark, options.lake)
    return _report_outcomes(
        timetable.load_timetable(options.files, lake, options.year, options.by_header)
    )


def load_mapping(spark: SparkSession, options: Namespace) -> int:
    """Replace the lake's lookup from the feed's route ids to the timetable's with a CSV file."""
    lake = Tables(spark, options.lake)
    return _report_outcomes(
        [timetable.load_table(options.file, lake, "route_id_mapping")]
    )


def register(spark: SparkSession, options: Namespace) -> None:
    """Name the lake's feed tables in the catalog, or name them anew, without copying them."""
    for feed in FEED_TABLES:
        table = feeds.get_feed_table(Tables(spark, options.lake), feed)
        register_external_table(f"{options.database}.{feed}", table)


def build(spark: SparkSession, options: Namespace) -> int:
    """Build and check the models, and extend the on-time mart if its inputs pass."""
    lake = Tables(spark, options.lake)
    sources = {name: lake[name] for name in SOURCE_NAMES if name not in FEED_TABLES}
    sources |= {feed: lake.history(feed) for feed in FEED_TABLES}
    if options.quarantine:
        for feed in FEED_TABLES:
            sources[feed], incomplete = split_incomplete(feed, sources[feed])
            set_aside = write_table(
                incomplete, f"{options.warehouse}/quarantine/{feed}"
            )
            log.info("%s: set %d incomplete rows aside", feed, set_aside.row_count)
    outcomes = build_warehouse(
        spark,
        sources,
        options.warehouse,
        full_refresh=options.full_refresh,
        redo_days=options.redo_days,
        check_since=options.check_since,
    )
    return _report_outcomes(outcomes)


def audit(spark: SparkSession, options: Namespace) -> None:
    """Show where the stored mart differs from a full build, without changing it."""
    lake = Tables(spark, options.lake)
    _write_or_print(
        _mart(lake, options).drift(lake["trip_updates"]).orderBy("dt", "route_id"),
        options,
    )


def repair(spark: SparkSession, options: Namespace) -> None:
    """Rewrite the mart days that late-filed snapshots belong to, and show what changed."""
    lake = Tables(spark, options.lake)
    RouteMappingTracker(spark, options.warehouse).adopt(lake["route_id_mapping"])
    corrections = _mart(lake, options).repair(
        lake.history("trip_updates"), options.since
    )
    _write_or_print(corrections.orderBy("dt", "route_id"), options)


def restate(spark: SparkSession, options: Namespace) -> None:
    """Apply the current route mapping to the stored days that earlier ones were used for."""
    lake = Tables(spark, options.lake)
    route_names = RouteMappingTracker(spark, options.warehouse)
    route_names.adopt(lake["route_id_mapping"])
    mart = _mart(lake, options)
    corrections = mart.recount_routes(
        lake.history("trip_updates"), route_names.outdated()
    )
    route_names.settle()
    _write_or_print(corrections.orderBy("dt", "route_id"), options)


def publish(spark: SparkSession, options: Namespace) -> None:
    """Name the feeds, the timetable, the models and the mart in the catalog, or name them anew."""
    publishing.publish(Tables(spark, options.lake), options.warehouse, options.dataset)


def dashboard(spark: SparkSession, options: Namespace) -> None:
    """Show the headline figures, the daily trend and the worst routes from the stored mart."""
    mart = get_mart_table(spark, get_mart_path(options.warehouse)).read()
    data = tiles.dataset(mart, Tables(spark, options.lake)["routes"])
    days = tiles.DateRange(options.first, options.last)
    _print_rows(tiles.compute_kpis(data, {"selected": days}).drop("range_name"))
    if options.route is None:
        _print_rows(tiles.compute_network_trend(data, days).orderBy("dt"))
    else:
        _print_rows(
            tiles.get_route_trend(data, options.route, days).orderBy("dt", "route_id")
        )
    _print_rows(tiles.rank_worst_routes(data, days, options.min_observations))


def watch(spark: SparkSession, options: Namespace) -> None:
    """Flatten snapshot files as they arrive, resuming where the last run stopped."""
    files = stream_landing(spark, options.landing, options.files_per_batch)
    _start_streaming_job(
        SnapshotIngest(spark, options.folder), [files], options.every
    ).awaitTermination()


def follow(spark: SparkSession, options: Namespace) -> None:
    """Keep a live table current from snapshot files, with a record of the unreadable ones."""
    job = LIVE_TABLES[options.table].over(Tables(spark, options.lake), options.folder)
    source = spark, options.landing, options.files_per_batch
    screen = SnapshotIngest(spark, f"{options.folder}/files", feeds=())
    own_files = stream_landing(*source, "{" + ",".join(job.streams) + "}")
    running = [
        _start_streaming_job(
            job, [stream_feed(*source, feed) for feed in job.streams], options.every
        ),
        _start_streaming_job(screen, [own_files], options.every),
    ]
    while running:
        running = [query for query in running if not query.awaitTermination(1)]
    _print_rows(job.result())


def run(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query over a folder of tables, and show or store its result."""
    _write_or_print(discover_queries()[options.query](spark, options.lake), options)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run the command that the arguments name and return the exit status."""
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        print(
            "\n".join(
                f"{name:30}{query.__doc__}"
                for name, query in discover_queries().items()
            )
        )
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("kerbtime").setLevel(logging.INFO)
    return options.job(start_session(options.master), options) or 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="kerbtime", description=__doc__)
    parser.add_argument(
        "--master", help="a Spark master; by default the one spark-submit names"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")

    def command(job: Command, *folders: str) -> Callable:
        name = job.__name__.replace("_", "-")
        subparser = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        subparser.set_defaults(job=job)
        for folder in folders:
            subparser.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        return subparser.add_argument

    option = command(ingest, "landing", "lake")
    option("first", type=_month, help="the first month, as yyyy-MM")
    option("last", type=_month, nargs="?", help="the last month; by default the first")
    option("--redo", action="store_true", help="convert loaded months again")

    option = command(load_timetable, "lake")
    option("files", help="a path with {table} and perhaps {year} in it")
    option("--year", type=int, default=timetable.DEFAULT_YEAR)
    option(
        "--by-position",
        dest="by_header",
        action="store_false",
        help="ignore the headers",
    )

    command(load_mapping, "lake")(
        "file", help="columns route_id_rt and route_id_static"
    )
    command(register, "lake")("--database", default="default")

    option = command(build, "lake", "warehouse")
    option("--full-refresh", action="store_true", help="replace the whole mart")
    option(
        "--redo-days",
        type=int,
        default=0,
        help="also redo this many of the last stored days",
    )
    option(
        "--quarantine",
        action="store_true",
        help="first set aside feed rows that lack a key",
    )
    option(
        "--check-since",
        **_DATE_ARG_OPTIONS,
        help="of rows filed earlier, check only those to be counted",
    )

    command(publish, "lake", "warehouse")(
        "dataset", help="the database that holds the names"
    )
    command(audit, "lake", "warehouse")("--output", **_OUTPUT_ARG_OPTIONS)
    command(restate, "lake", "warehouse")("--output", **_OUTPUT_ARG_OPTIONS)

    option = command(repair, "lake", "warehouse")
    option("--output", **_OUTPUT_ARG_OPTIONS)
    option(
        "--since",
        **_DATE_ARG_OPTIONS,
        help="look for late rows only among those filed from this day on",
    )

    option = command(dashboard, "lake", "warehouse")
    option("--first", **_DATE_ARG_OPTIONS)
    option("--last", **_DATE_ARG_OPTIONS)
    option(
        "--route",
        metavar="LABEL",
        help="show this route's trend instead of the network's",
    )
    option("--min-observations", type=int, default=tiles.MIN_OBSERVATIONS)

    def streaming_command(job: Command, *folders: str) -> Callable:
        option = command(job, "landing", "folder", *folders)
        option(
            "--every",
            help="an interval such as '5 minutes'; without it, catch up and stop",
        )
        option("--files-per-batch", type=int, default=FILES_PER_BATCH)
        return option

    streaming_command(watch)
    streaming_command(follow, "lake")("table", choices=LIVE_TABLES)

    option = command(run, "lake")
    option(
        "query", choices=discover_queries(), metavar="QUERY", help="see 'kerbtime list'"
    )
    option("--output", **_OUTPUT_ARG_OPTIONS)
    return parser


def _month(text: str) -> str:
    if not re.fullmatch(r"\d{4}-(0[1-9]|1[0-2])", text):
        raise ArgumentTypeError(f"{text} is not a month as yyyy-MM")
    return text


def _mart(lake: Tables, options: Namespace) -> OtpMart:
    return OtpMart(
        get_mart_path(options.warehouse), lake["stop_times"], lake["route_id_mapping"]
    )


def _start_streaming_job(
    job: StreamJob, streams: Sequence[DataFrame], every: str | None
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return job.start(*streams, **trigger)


def _report_outcomes(outcomes: Iterable[tuple]) -> int:
    statuses = set()
    for outcome in outcomes:
        print(*("-" if value is None else value for value in outcome), sep="\t")
        statuses.add(outcome.status)
    return int(FAILED in statuses)


def _write_or_print(rows: DataFrame, options: Namespace) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        _print_rows(rows)


def _print_rows(rows: DataFrame) -> None:
    """Print every row, holding one partition at a time."""
    for values in chain([rows.columns], rows.toLocalIterator()):
        print(
            "", *("NULL" if value is None else value for value in values), "", sep="|"
        )
    print()
