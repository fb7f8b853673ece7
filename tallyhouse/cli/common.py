"""Shared CLI helpers for arguments, output and signal handling."""

from __future__ import annotations

import argparse
import inspect
import signal
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.times import utc

MAX_DISPLAY_ROWS = 100

Command = Callable[[SparkSession, argparse.Namespace], bool]
"""Runs a job and returns its verdict."""


class Commands:
    """Registry of CLI subcommands."""

    def __init__(self, parser: argparse.ArgumentParser):
        self._parsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        self, name: str, handler: Command, *folder_options: str
    ) -> argparse.ArgumentParser:
        """Add a subcommand with its required folder options, using the handler's docstring as help text."""
        subparser = self._parsers.add_parser(
            name, help=inspect.getdoc(handler), description=inspect.getdoc(handler)
        )
        subparser.set_defaults(run=handler)
        for option in folder_options:
            subparser.add_argument(f"--{option}", required=True, metavar="FOLDER")
        return subparser


def add_now_argument(subparser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    """Add the ``--now`` option, which overrides the current time."""
    subparser.add_argument(
        "--now", type=utc, help="ISO-8601 time; by default the wall clock"
    )
    return subparser


def add_output_argument(subparser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    """Add the ``--output`` option, which writes the report to a folder."""
    subparser.add_argument(
        "--output",
        metavar="FOLDER",
        help=f"write all rows to this new folder, and not {MAX_DISPLAY_ROWS} here",
    )
    return subparser


def resolve_now(args: argparse.Namespace) -> datetime:
    """Return ``--now`` if given, otherwise the current UTC time."""
    return args.now or datetime.now(timezone.utc)


def show(df: DataFrame, limit: int | None = None) -> None:
    """Print the first rows without truncating values."""
    df.show(limit or MAX_DISPLAY_ROWS, truncate=False)


def deliver(
    df: DataFrame, args: argparse.Namespace, display_limit: int | None = None
) -> bool:
    """Write a report as Parquet if ``--output`` is given, otherwise print it."""
    if args.output:
        df.write.parquet(args.output)
    else:
        show(df, display_limit)
    return True


@contextmanager
def stop_signal() -> Iterator[threading.Event]:
    """Yield an event that is set on SIGINT or SIGTERM to request a graceful shutdown."""
    stop_event = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
