"""The command line: run a job against a warehouse, or a query against a data folder."""

import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ordertrail import queries, streaming
from ordertrail.campaign import Campaign
from ordertrail.errors import DataError, LoadMismatchError
from ordertrail.feeds import FEEDS
from ordertrail.plans.bronze import ingest_exports, ingest_tables
from ordertrail.plans.database import (
    ForeignTable,
    database_report,
    publish_layer,
    verify_layer,
)
from ordertrail.plans.gate import UNREADABLE_EVENTS, publish_if_parseable
from ordertrail.plans.refresh import (
    WarehouseRefresh,
    run_full_refresh,
    build_warehouse_performance_report,
)
from ordertrail.plans.stored_reports import REPORTS, StoredLayers
from ordertrail.policy import DEFAULT_POLICY, CampaignPolicy
from ordertrail.quality.profiles import feed_shapes
from ordertrail.session import start_session
from ordertrail.sources.database import Database
from ordertrail.sources.scratch import stage
from ordertrail.sources.warehouse import BRONZE, LAYERS, Warehouse
from ordertrail.tables.calendar import DEFAULT_CALENDAR, Calendar

STREAM_JOBS = {
    "billing": streaming.BillingUpkeep,
    "conversions": streaming.ConversionUpkeep,
    "route-events": streaming.EventRouter,
    "first-sends": streaming.FirstSends,
    "hourly-monitor": streaming.HourlyRuleMonitor,
    "sessions": streaming.UserSessions,
    "users": streaming.UserDimension,
    "install-conversion": streaming.InstallConversion,
    "billing-match": streaming.OrderBillingMatch,
}


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest CSV exports, rebuild every table and show the KPIs."""
    return run_full_refresh(
        args.exports, Warehouse(spark, args.warehouse), **_campaign_settings(args)
    )


def land(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite the bronze tables from a folder of exports."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.format == "csv":
        return ingest_exports(args.exports, warehouse)
    ingest_tables(
        {feed: f"{args.exports}/{feed.name}" for feed in FEEDS}, args.format, warehouse
    )
    return feed_shapes(Campaign.from_warehouse(warehouse).feeds)


def watch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append newly arrived CSV exports to the bronze tables."""
    ingest_job = streaming.ExportLanding(args.exports, Warehouse(spark, args.warehouse))
    ingest_job.start(args.every, args.files_per_batch).awaitTermination()
    return ingest_job.read()


def gate(spark: SparkSession, args: Namespace) -> None:
    """Publish the parsed events, or fail if any payload cannot be parsed."""
    warehouse = Warehouse(spark, args.warehouse)
    if not publish_if_parseable(
        Campaign.from_warehouse(warehouse).raw_events, warehouse
    ).published:
        raise DataError(
            f"unreadable events are listed in {warehouse.path(*UNREADABLE_EVENTS)}"
        )


def refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild silver, gold and both reports from bronze."""
    warehouse = Warehouse(spark, args.warehouse)
    refresh_job = WarehouseRefresh(
        Campaign.from_warehouse(warehouse, **_campaign_settings(args)),
        warehouse,
        args.build_id,
    )
    refresh_job.run()
    return refresh_job.summary()


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a report from the stored tables (by default, the KPIs and their breakdowns)."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.name:
        return StoredLayers(warehouse, args.policy).report(args.name)
    return build_warehouse_performance_report(warehouse, args.policy)


def fetch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the KPIs and their breakdowns from a database's gold schema, written by any tool."""
    return database_report(_create_database(spark, args), args.layout, args.policy)


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run Spark SQL on the stored tables, using qualified names such as gold.fact_conversion."""
    Warehouse(spark, args.warehouse).register()
    return spark.sql(args.statement)


def publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy a layer into a SQL database and reconcile the loaded rows with the source."""
    warehouse = Warehouse(spark, args.warehouse)
    database = _create_database(spark, args)
    tables = {
        name: warehouse.read(args.layer, name) for name in warehouse.tables(args.layer)
    }
    if not tables:
        raise DataError(f"the {args.layer} layer has no tables")
    publish_layer(database, args.layer, tables)
    comparison = stage(verify_layer(database, args.layer, tables), "load-check")
    mismatched_tables = [
        row.table_name for row in comparison.collect() if row.differing_rows
    ]
    if mismatched_tables:
        raise LoadMismatchError(
            f"the database's rows differ in {', '.join(mismatched_tables)}"
        )
    return comparison


def stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally update a table from the bronze files that the watch command appends."""
    warehouse = Warehouse(spark, args.warehouse)
    job = STREAM_JOBS[args.job](
        spark, f"{args.warehouse}/streams/{args.job}", args.policy
    )
    source_paths = (warehouse.path(BRONZE, feed.table) for feed in job.feeds)
    job.follow(*source_paths, every=args.every, files_per_batch=args.files_per_batch)
    return job.read()


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a folder of bronze Parquet tables."""
    return queries.by_name()[args.name](spark, args.data_dir)


def _campaign_settings(args: Namespace) -> dict:
    return {"policy": args.policy, "calendar": Calendar(args.first_day, args.last_day)}


def _create_database(spark: SparkSession, args: Namespace) -> Database:
    options = json.loads(args.connection.read_text(encoding="utf-8"))
    return Database(spark, options.pop("url"), options, args.connections)


def _layout_file(path: str) -> dict[str, ForeignTable]:
    tables = json.loads(Path(path).read_text(encoding="utf-8"))
    return {name: ForeignTable(**table) for name, table in tables.items()}


def _policy_file(path: str) -> CampaignPolicy:
    settings = json.loads(Path(path).read_text(encoding="utf-8"))
    if "cutoff" in settings:
        settings["cutoff"] = datetime.fromisoformat(settings["cutoff"])
    return CampaignPolicy(**settings)


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


_ARGUMENTS = {
    "exports": {"help": "folder that holds FEED/NAME.csv"},
    "warehouse": {"help": "root folder of the warehouse"},
    "data_dir": {"help": "folder that holds raw_events.parquet and the other feeds"},
    "name": {
        "choices": sorted(queries.by_name()),
        "metavar": "name",
        "help": "%(choices)s",
    },
    "job": {"choices": STREAM_JOBS},
    "layer": {"choices": LAYERS},
    "statement": {"help": "a Spark SQL statement"},
    "connection": {
        "type": Path,
        "help": "JSON file of JDBC options: url, user, password",
    },
    "--name": {"choices": sorted(REPORTS), "metavar": "NAME", "help": "%(choices)s"},
    "--layout": {
        "type": _layout_file,
        "help": "JSON file of each gold table's name and columns",
    },
    "--format": {"choices": ["csv", "json", "orc", "parquet"], "default": "csv"},
    "--connections": {"type": int, "default": 8, "help": "JDBC connections per table"},
    "--build-id": {
        "help": "keep the tables that an earlier run with this id completed"
    },
    "--policy": {
        "type": _policy_file,
        "default": DEFAULT_POLICY,
        "help": "JSON file of settings",
    },
    "--first-day": {"type": date.fromisoformat, "default": DEFAULT_CALENDAR.first_day},
    "--last-day": {"type": date.fromisoformat, "default": DEFAULT_CALENDAR.last_day},
    "--every": {
        "type": _seconds,
        "help": "keep running, and poll at this interval in seconds",
    },
    "--files-per-batch": {"type": int},
    "--output": {"help": "write the whole result as Parquet to this new folder"},
    "--show": {
        "type": int,
        "default": 60,
        "help": "rows to print when there is no --output",
    },
}

_CAMPAIGN_OPTIONS = "--policy --first-day --last-day"
_COMMANDS: dict[Callable, str] = {
    run: f"exports warehouse {_CAMPAIGN_OPTIONS}",
    land: "exports warehouse --format",
    watch: "exports warehouse --every --files-per-batch",
    gate: "warehouse",
    refresh: f"warehouse --build-id {_CAMPAIGN_OPTIONS}",
    report: "warehouse --name --policy",
    fetch: "connection --layout --connections --policy",
    sql: "warehouse statement",
    publish: "warehouse layer connection --connections",
    stream: "warehouse job --policy --every --files-per-batch",
    query: "name data_dir",
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="ordertrail", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for action, arguments in _COMMANDS.items():
        subparser = subparsers.add_parser(action.__name__, help=action.__doc__)
        subparser.set_defaults(action=action)
        for argument in [*arguments.split(), "--output", "--show"]:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ordertrail").setLevel(logging.INFO)
    try:
        result = args.action(start_session(), args)
    except DataError as error:
        print(f"ordertrail: {error}", file=sys.stderr)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.show, truncate=False)
    return 0
