"""Onboard tables to quality monitoring: derive check suites from a trusted baseline, then save and run them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tallyhouse.operators.frames import create_local_df
from tallyhouse.operators.quality.derivation import derive_strictest_expectations
from tallyhouse.operators.quality.suites import evaluate_suites
from tallyhouse.runtime.files import Folder
from tallyhouse.sources.suites import load_suites, write_suites
from tallyhouse.sources.tables import TableReader

_LIMITS_SCHEMA = "table_name string, check_no int, min_value double, max_value double, threshold double"


def onboard_tables(
    reader: TableReader,
    baseline: str,
    measures: Sequence[str],
    tables: Sequence[str],
    folder: Folder,
    now: datetime,
) -> DataFrame:
    """Assign each table the strictest suite that the baseline passes, and return each check's limits and result.

    The suites are reloaded from ``folder`` before evaluation, so the results match what the quality job will report.
    """
    write_suites(
        folder, tables, derive_strictest_expectations(reader(baseline), measures)
    )
    suites = [suite for suite in load_suites(folder) if suite.table in tables]
    limits = [
        (
            suite.table,
            check_no,
            check.get("min"),
            check.get("max"),
            check.get("threshold"),
        )
        for suite in suites
        for check_no, check in enumerate(suite.checks, 1)
    ]
    return (
        evaluate_suites(folder.spark, suites, reader, now)
        .join(
            create_local_df(folder.spark, limits, _LIMITS_SCHEMA),
            ["table_name", "check_no"],
        )
        .select(
            "table_name",
            "check_name",
            "column_name",
            "min_value",
            "max_value",
            "threshold",
            "score",
            "passed",
        )
    )
