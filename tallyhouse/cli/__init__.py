"""One command per job. The exit status is 0 on success, 1 on a failed check and 2 on an error."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyhouse.cli import metrics, quality, warehouse
from tallyhouse.cli.common import Commands, deliver, add_output_argument
from tallyhouse.queries.index import all_queries
from tallyhouse.runtime.scratch import freeing_scratch
from tallyhouse.runtime.session import build_session

log = logging.getLogger(__name__)


def query(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a predefined query over a folder of input tables."""
    return deliver(all_queries()[args.name](spark, args.input), args)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    commands = Commands(parser)
    for module in (warehouse, metrics, quality):
        module.register(commands)
    subparser = add_output_argument(commands.add("query", query, "input"))
    subparser.add_argument("name", choices=all_queries(), metavar="NAME")
    subparser.formatter_class = argparse.RawDescriptionHelpFormatter
    subparser.epilog = "\n".join(
        f"{name}: {inspect.getdoc(query_fn)}"
        for name, query_fn in all_queries().items()
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        with freeing_scratch():
            return 0 if args.run(spark or build_session(), args) else 1
    except (ValueError, FileNotFoundError) as error:
        log.error("%s", error)
    except Exception:
        log.exception("The job failed")
    return 2
