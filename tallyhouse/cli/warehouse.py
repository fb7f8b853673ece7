"""CLI commands that load, build and publish the warehouse."""

from __future__ import annotations

import argparse
import logging
from datetime import date
from decimal import Decimal

from pyspark.sql import SparkSession

from tallyhouse.cli.common import Commands, deliver, show, add_output_argument
from tallyhouse.operators.warehouse.rules import GoldenDay
from tallyhouse.operators.warehouse.staging import stage_raw_tables
from tallyhouse.plans import catalog, loading, refresh
from tallyhouse.plans.incremental import DailyFacts, UserDimension
from tallyhouse.plans.order_history import OrderHistory
from tallyhouse.runtime.files import Folder
from tallyhouse.sources.stored import ReleaseStore
from tallyhouse.sources.tables import read_raw_tables, read_table

log = logging.getLogger(__name__)


def load(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load the latest valid delivery of text extracts. Fail if the most recent delivery was rejected."""
    report = loading.load_deliveries(
        read_table(spark, args.input, "landing_lines"),
        ReleaseStore(Folder(spark, args.raw)),
    )
    sorted_report = report.orderBy("delivery_no", ascending=False)
    show(sorted_report)
    return all(row.accepted for row in sorted_report.take(1))


def refresh_marts(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Build, test and publish the marts. Fail without publishing if any test fails."""
    if args.raw:
        raw_tables = loading.read_loaded_raw_tables(
            ReleaseStore(Folder(spark, args.raw))
        )
    else:
        raw_tables = read_raw_tables(spark, args.input)
    golden_days = [
        GoldenDay(date.fromisoformat(day), int(dau), Decimal(revenue), int(orders))
        for day, dau, revenue, orders in args.golden
    ]
    warehouse = refresh.Warehouse(Folder(spark, args.warehouse))
    refresh_fn = refresh.quarantined_refresh if args.quarantine else refresh.refresh
    result = refresh_fn(raw_tables, warehouse, golden_days)
    if result.published and args.catalog:
        _warn_of_temporary_catalog(spark)
        catalog.register_marts(warehouse)
    show(result.report.orderBy("passed", "table_name", "column_name"))
    return result.published


def materialize(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Publish staging views and mart tables to the catalog without running data tests."""
    _warn_of_temporary_catalog(spark)
    raw_relations = catalog.raw_file_relations(spark, args.input)
    print(
        *catalog.materialize_layers(
            raw_relations, refresh.Warehouse(Folder(spark, args.warehouse))
        ),
        sep="\n",
    )
    return True


def apply_increment(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Merge a folder of new users, events and orders into the daily facts and user dimension, once per increment name."""
    staged = stage_raw_tables(read_raw_tables(spark, args.input))
    folder = Folder(spark, args.warehouse)
    facts = DailyFacts(folder / "daily_facts")
    facts.apply(args.name, staged.events, staged.orders)
    UserDimension(folder / "user_dimension").merge(args.name, staged)
    show(facts.read().orderBy("date", ascending=False))
    return True


def order_versions(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Apply new deliveries to the order history, then report all versions or a snapshot as of a delivery."""
    history = OrderHistory(Folder(spark, args.history))
    if args.input:
        history.update(read_table(spark, args.input, "landing_lines"))
    return deliver(
        history.read() if args.as_of is None else history.as_of(args.as_of), args
    )


def register(commands: Commands) -> None:
    """Register the warehouse subcommands and their arguments."""
    commands.add("load", load, "input", "raw")

    subparser = commands.add("refresh", refresh_marts, "warehouse")
    source_group = subparser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--input", metavar="FOLDER", help="folder of raw Parquet tables"
    )
    source_group.add_argument(
        "--raw", metavar="FOLDER", help="folder that the load command filled"
    )
    subparser.add_argument(
        "--quarantine",
        action="store_true",
        help="set unsound rows aside instead of failing on them",
    )
    subparser.add_argument(
        "--catalog",
        action="store_true",
        help="point the catalog's mart tables at what is published",
    )
    golden_metavar = "DATE", "DAU", "REVENUE", "ORDERS"
    subparser.add_argument(
        "--golden",
        nargs=4,
        action="append",
        default=[],
        metavar=golden_metavar,
        help="known figures of a day",
    )

    commands.add("materialize", materialize, "input", "warehouse")
    commands.add("increment", apply_increment, "input", "warehouse").add_argument(
        "--name", required=True
    )

    subparser = add_output_argument(commands.add("orders", order_versions, "history"))
    subparser.add_argument(
        "--input", metavar="FOLDER", help="apply this folder's text extracts first"
    )
    subparser.add_argument(
        "--as-of",
        type=int,
        metavar="DELIVERY",
        help="report the orders as they stood after it",
    )


def _warn_of_temporary_catalog(spark: SparkSession) -> None:
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        log.warning(
            "No metastore is configured, so the published names end with this command; the files stay"
        )
