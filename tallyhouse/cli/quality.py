"""CLI commands that run data-quality suites and report on their history."""

from __future__ import annotations

import argparse
import uuid
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession

from tallyhouse.cli.common import (
    Commands,
    deliver,
    resolve_now,
    add_now_argument,
    add_output_argument,
)
from tallyhouse.operators.quality import history
from tallyhouse.plans.onboarding import onboard_tables
from tallyhouse.plans.quality import QualityHistory, export_records, run_quality
from tallyhouse.runtime.files import Folder
from tallyhouse.schemas import MONITORED_TABLES
from tallyhouse.sources.database import Database
from tallyhouse.sources.stored import ReleaseStore
from tallyhouse.sources.suites import load_suites
from tallyhouse.sources.tables import TableReader, make_folder_reader, restrict_reader

RUN_REPORTS = {
    "results": history.run_results,
    "scores": history.run_scores,
    "failing": history.failing_checks,
}
HISTORY_REPORTS = {
    "all-results": partial(history.run_results, all_runs=True),
    "trends": history.score_trends,
    "summary": history.run_summaries,
    "regressions": history.score_regressions,
    "streaks": history.failure_streaks,
}
# Reports are sorted by whichever of these columns they contain: oldest run first, then by table within a run.
REPORT_ORDER = ("row_no", "run_ts", "run_id", "table_name", "column_name", "check_name")


def quality(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a folder of suites, score the tables and append the run to the history."""
    reader = _get_table_reader(spark, args)
    store = QualityHistory(Folder(spark, args.history))
    run = run_quality(
        load_suites(args.suites),
        restrict_reader(reader, args.allow),
        store,
        args.run_id,
        resolve_now(args),
    )
    print(
        f"Run {run.run_id} at {run.run_ts.isoformat()}: {run.failed_checks} of {run.total_checks} checks failed"
    )
    for table, score in sorted(run.scores.items()):
        print(f"{score:8.4f}  {table}")
    return all(score >= args.min_score for score in run.scores.values())


def onboard(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Generate suites from a baseline table, write one file per monitored table, and do a trial run."""
    suites_folder = Folder(spark, f"file:{Path(args.suites).resolve()}")
    trial_results = onboard_tables(
        _get_table_reader(spark, args),
        args.baseline,
        args.measures,
        args.tables,
        suites_folder,
        resolve_now(args),
    )
    return deliver(
        trial_results.orderBy("table_name", "check_name", "column_name"), args
    )


def history_report(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Report on one quality run (the latest by default) or on the full history."""
    results = QualityHistory(Folder(spark, args.history)).read()
    if args.report in RUN_REPORTS:
        report = RUN_REPORTS[args.report](results, args.run_id)
    else:
        report = HISTORY_REPORTS[args.report](results)
    return deliver(
        report.orderBy(*(name for name in REPORT_ORDER if name in report.columns)), args
    )


def export(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Export the history's results, latest scores and trends as JSON lines."""
    target = ReleaseStore(Folder(spark, args.output))
    for name in export_records(
        QualityHistory(Folder(spark, args.history)).read(), target
    ):
        print(target.location(name))
    return True


def register(commands: Commands) -> None:
    """Register the data-quality subcommands and their arguments."""
    subparser = _add_source_arguments(
        add_now_argument(commands.add("quality", quality, "suites", "history"))
    )
    subparser.add_argument(
        "--allow",
        nargs="+",
        default=list(MONITORED_TABLES),
        metavar="TABLE",
        help="what suites may read",
    )
    subparser.add_argument(
        "--run-id",
        default=uuid.uuid4().hex,
        help="a run is stored once; by default a new id",
    )
    subparser.add_argument(
        "--min-score", type=float, default=0, help="fail if a table scores less"
    )

    subparser = _add_source_arguments(
        add_output_argument(commands.add("onboard", onboard, "suites"))
    )
    subparser.add_argument(
        "--baseline", required=True, metavar="TABLE", help="the trusted table"
    )
    subparser.add_argument(
        "--measures",
        nargs="+",
        default=[],
        metavar="COLUMN",
        help="the columns that get a range check",
    )
    subparser.add_argument(
        "--tables",
        nargs="+",
        required=True,
        metavar="TABLE",
        help="the tables to monitor",
    )
    subparser.set_defaults(now=None)

    subparser = add_output_argument(commands.add("history", history_report, "history"))
    subparser.add_argument("report", choices=[*RUN_REPORTS, *HISTORY_REPORTS])
    subparser.add_argument("--run-id")

    commands.add("export", export, "history", "output")


def _add_source_arguments(
    subparser: argparse.ArgumentParser,
) -> argparse.ArgumentParser:
    source_group = subparser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--input",
        metavar="FOLDER",
        help="read tables from this folder instead of the catalog",
    )
    source_group.add_argument(
        "--jdbc-url", help="read tables from this database instead of the catalog"
    )
    split_metavar = "TABLE", "COLUMN"
    subparser.add_argument(
        "--split",
        nargs=2,
        action="append",
        default=[],
        metavar=split_metavar,
        help="read in parallel ranges",
    )
    return subparser


def _get_table_reader(spark: SparkSession, args: argparse.Namespace) -> TableReader:
    if args.jdbc_url:
        return Database(spark, args.jdbc_url, split_columns=dict(args.split)).read
    return make_folder_reader(spark, args.input) if args.input else spark.table
