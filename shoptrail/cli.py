"""Load a web shop's page views and purchases into tables, and report on them."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections import Counter
from collections.abc import Callable, Sequence
from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators.cleaning import clean
from shoptrail.operators.constraints import violation_counts
from shoptrail.plans import browsing, dashboard, load, merging, publish, retention
from shoptrail.plans.history import History
from shoptrail.queries import discover_queries
from shoptrail.schemas import (
    PURCHASES,
    TARGET_TABLES,
    USER_BROWSING,
    VIEWS,
    Feed,
    TableSpec,
)
from shoptrail.session import build_session
from shoptrail.settings import DatabaseSettings
from shoptrail.sources.csv_files import read_feed_csv
from shoptrail.sources.database import Database
from shoptrail.sources.scratch import release_scratch, stage
from shoptrail.sources.tables import Table, Warehouse
from shoptrail.streaming.jobs import COMPACTIONS, JOBS
from shoptrail.streaming.runtime import StreamContext, await_all_queries

Command = Callable[[SparkSession, Namespace], int | None]

_TARGETS = {spec.name: spec for spec in TARGET_TABLES}
_BROWSING_MODES = {
    "append": browsing.append_new,
    "upsert": browsing.upsert,
    "reload-days": browsing.reload_days,
}


def _read_raw_feed(spark: SparkSession, args: Namespace, feed: Feed) -> DataFrame:
    path = args.views if feed is VIEWS else args.purchases
    if args.format == "csv":
        return read_feed_csv(spark, path, feed)
    return spark.read.parquet(path).select(*feed.columns)


def _read_raw_feeds(spark: SparkSession, args: Namespace) -> dict[Feed, DataFrame]:
    return {feed: _read_raw_feed(spark, args, feed) for feed in (VIEWS, PURCHASES)}


def _get_database(spark: SparkSession) -> Database:
    settings = DatabaseSettings.from_environment()
    if not settings:
        raise SystemExit("Set SHOPTRAIL_DB_URL to the database's JDBC address.")
    return Database(spark, settings)


def _get_browsing_table(spark: SparkSession, args: Namespace) -> Table:
    warehouse = Warehouse(spark, args.warehouse)
    load.require_no_deliveries(warehouse)
    return warehouse.table(USER_BROWSING)


def _print_counts(name: str, counts: Counter[str]) -> None:
    actions = (
        f"{counts[action]} {action}" for action in ("inserted", "updated", "deleted")
    )
    print(f"{name}: {', '.join(actions)}")


def _sync_tables(
    warehouse: Warehouse, database: Database, specs: Sequence[TableSpec]
) -> None:
    for spec, changes in publish.sync_tables(warehouse, database, specs).items():
        counts = Counter(dict(changes.groupBy("action").count().collect()))
        _print_counts(f"database table {database.table_name(spec)}", counts)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load a delivery into the six target tables. Safe to rerun after an interruption."""
    warehouse = Warehouse(spark, args.warehouse)
    database = args.sync and _get_database(spark)
    changes = load.load_delivery(warehouse, _read_raw_feeds(spark, args), args.delivery)
    for spec, counts in changes.items():
        _print_counts(spec.name, counts)
    if not changes:
        print(f"Delivery {args.delivery} is loaded already.")
    if database:
        _sync_tables(warehouse, database, TARGET_TABLES)


def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the six target tables from all events, keeping no history."""
    load.rebuild(Warehouse(spark, args.warehouse), _read_raw_feeds(spark, args))


def _load_checked(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the six target tables, quarantining rows that violate their constraints."""
    load.load_checked(Warehouse(spark, args.warehouse), _read_raw_feeds(spark, args))


def _check(spark: SparkSession, args: Namespace) -> int:
    """Count constraint violations in the stored tables. Exit with status 1 if there are any."""
    warehouse = Warehouse(spark, args.warehouse)
    total_violations = 0
    for spec in map(_TARGETS.get, args.tables):
        counts = violation_counts(warehouse.read(spec), spec).first().asDict()
        print(
            f"{spec.name}: {', '.join(f'{name}={count}' for name, count in counts.items())}"
        )
        total_violations += sum(counts.values()) - counts["row_count"]
    return 1 if total_violations else 0


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Refresh all chart datasets from the target tables."""
    warehouse = Warehouse(spark, args.warehouse)
    dashboard.refresh_dashboard(
        _get_database(spark) if args.from_database else warehouse, warehouse
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Copy target tables to the database, excluding rows that it would reject."""
    warehouse = Warehouse(spark, args.warehouse)
    database = _get_database(spark)
    for spec in map(_TARGETS.get, args.tables):
        added = publish.publish_table(
            spec, warehouse.read(spec), database, warehouse, args.replace
        )
        print(f"{database.table_name(spec)}: {added} rows added")


def _sync(spark: SparkSession, args: Namespace) -> None:
    """Apply the inserts, updates and deletes since the last sync to the database."""
    specs = [_TARGETS[name] for name in args.tables]
    _sync_tables(Warehouse(spark, args.warehouse), _get_database(spark), specs)


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Move sessions that ended before a cutoff date to an archive warehouse."""
    live = Warehouse(spark, args.warehouse)
    archive = Warehouse(spark, args.into)
    cutoff = datetime.combine(args.before, time(), timezone.utc)
    for spec, row_count in retention.archive_sessions(live, archive, cutoff).items():
        print(f"{spec.name}: {row_count} rows moved")


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the data appended by loads and streams. Run only while neither is active."""
    warehouse = Warehouse(spark, args.warehouse)
    History(warehouse).compact()
    for spec in TARGET_TABLES:
        merging.compact(warehouse.table(spec))
    for compact in COMPACTIONS:
        compact(warehouse)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export target tables as sorted CSV files, each to a new directory under the output path."""
    warehouse = Warehouse(spark, args.warehouse)
    for spec in map(_TARGETS.get, args.tables):
        publish.export_table(spec, warehouse.read(spec), f"{args.output}/{spec.name}")


def _adopt_browsing(spark: SparkSession, args: Namespace) -> None:
    """Import an existing Parquet browsing table into the warehouse, once per source path."""
    _get_browsing_table(spark, args).append(
        spark.read.parquet(args.source), run_id=args.source
    )


def _update_browsing(spark: SparkSession, args: Namespace) -> None:
    """Load cleaned page views into the browsing table only."""
    table = _get_browsing_table(spark, args)
    _BROWSING_MODES[args.mode](
        table, stage(clean(_read_raw_feed(spark, args, VIEWS), VIEWS), "views")
    )


def _repair_browsing(spark: SparkSession, args: Namespace) -> None:
    """Write a copy of the browsing table that meets its constraints; quarantine invalid rows."""
    warehouse = Warehouse(spark, args.warehouse)
    browsing.repair_browsing_table(warehouse.read(USER_BROWSING), warehouse)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run streaming jobs over the files in an inbox, resuming from their checkpoints."""
    warehouse = Warehouse(spark, args.warehouse)
    context = StreamContext(args.inbox, warehouse, args.interval, args.files_per_batch)
    await_all_queries([query for name in args.jobs for query in JOBS[name](context)])


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query against an archive directory."""
    result = discover_queries()[args.name](spark, args.archive)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="shoptrail", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)

    warehouse, views, purchases, tables = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="the folder of the tables"
    )
    views.add_argument("--views", required=True, help="a file or folder of page views")
    views.add_argument(
        "--format", choices=("csv", "parquet"), default="csv", help="default: csv"
    )
    purchases.add_argument(
        "--purchases", required=True, help="a file or folder of purchases"
    )
    tables.add_argument(
        "--tables",
        nargs="+",
        choices=_TARGETS,
        default=list(_TARGETS),
        help="default: all six",
    )

    def add_command(
        name: str, handler: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        doc = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name, help=doc, description=doc, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    load_parser = add_command("load", _load, views, purchases, warehouse)
    load_parser.add_argument(
        "--delivery",
        required=True,
        help="a name for these files; each name is loaded only once",
    )
    load_parser.add_argument(
        "--sync", action="store_true", help="then bring the database up to date"
    )
    add_command("rebuild", _rebuild, views, purchases, warehouse)
    add_command("load-checked", _load_checked, views, purchases, warehouse)
    add_command("check", _check, warehouse, tables)
    add_command("dashboard", _dashboard, warehouse).add_argument(
        "--from-database",
        action="store_true",
        help="read the targets from the database",
    )
    add_command("publish", _publish, warehouse, tables).add_argument(
        "--replace",
        action="store_true",
        help="replace the tables' rows instead of adding to them",
    )
    add_command("sync", _sync, warehouse, tables)
    archive_parser = add_command("archive", _archive, warehouse)
    archive_parser.add_argument(
        "--before", required=True, type=date.fromisoformat, help="a UTC date"
    )
    archive_parser.add_argument(
        "--into", required=True, help="the folder of the archived tables"
    )
    add_command("compact", _compact, warehouse)
    add_command("export", _export, warehouse, tables).add_argument(
        "--output", required=True
    )
    add_command("adopt-browsing", _adopt_browsing, warehouse).add_argument(
        "--source", required=True
    )
    add_command("update-browsing", _update_browsing, views, warehouse).add_argument(
        "--mode", choices=_BROWSING_MODES, required=True
    )
    add_command("repair-browsing", _repair_browsing, warehouse)

    stream_parser = add_command("stream", _stream, warehouse)
    stream_parser.add_argument(
        "jobs", nargs="+", choices=JOBS, metavar="JOB", help=", ".join(JOBS)
    )
    stream_parser.add_argument(
        "--inbox", required=True, help="the folder in which feed files land"
    )
    stream_parser.add_argument(
        "--interval", help='keep running, with a batch every e.g. "1 minute"'
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="work through a backlog in steps"
    )

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see: shoptrail list"
    )
    query_parser.add_argument(
        "--archive", required=True, help="the folder of the archived tables"
    )
    query_parser.add_argument(
        "--output", help="write all rows to this new Parquet folder"
    )
    query_parser.add_argument(
        "--rows", type=int, default=20, help="otherwise, show this many"
    )
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(discover_queries().items()):
            print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(message)s")
    logging.getLogger("shoptrail").setLevel(logging.INFO)
    spark = build_session(f"shoptrail {args.command}")
    try:
        return args.run(spark, args) or 0
    finally:
        release_scratch()
