"""Data quality job and its persisted run history."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from tallyhouse.functions.numbers import FLOAT_TYPES, finite_or_null
from tallyhouse.functions.times import utc, format_utc_timestamp
from tallyhouse.operators.frames import create_local_df
from tallyhouse.operators.quality import history
from tallyhouse.operators.quality.checks import CheckType
from tallyhouse.operators.quality.scoring import PERFECT_SCORE
from tallyhouse.operators.quality.suites import RESULTS_SCHEMA, Suite, evaluate_suites
from tallyhouse.runtime.files import Folder
from tallyhouse.runtime.scratch import freeing_scratch
from tallyhouse.schemas import INPUT_TABLES
from tallyhouse.sources.stored import ReleaseStore, StoredTable
from tallyhouse.sources.tables import TableReader

HISTORY_SCHEMA = f"{INPUT_TABLES['check_results']}, table_score double"


class QualityHistory:
    """Append-only store of check results from every run, each with its table's score."""

    def __init__(self, folder: Folder):
        self.table = StoredTable(folder, HISTORY_SCHEMA)

    def append(self, results_df: DataFrame, batch_name: str) -> None:
        """Normalise, score and append results of complete runs. Idempotent per batch name; empty input is a no-op."""
        if not results_df.isEmpty():
            self.table.append(history.with_table_scores(results_df), batch_name)

    def read(self) -> DataFrame:
        """Read all stored results."""
        return self.table.read()


class QualityRun(NamedTuple):
    """Results and summary statistics of a stored quality run."""

    run_id: str
    run_ts: datetime
    results: DataFrame
    scores: dict[str, float]
    total_checks: int
    failed_checks: int


def run_quality(
    suites: Sequence[Suite],
    reader: TableReader,
    store: QualityHistory,
    run_id: str,
    now: datetime | str,
    check_types: Mapping[str, CheckType] | None = None,
) -> QualityRun:
    """Run every suite, score the tables and append the run to the history. A suite without checks scores 100.

    Idempotent per ``run_id``: a rerun leaves the history unchanged and returns the stored run.
    """
    batch_name, now = f"run {run_id}", utc(now)
    if not store.table.has(batch_name):
        with freeing_scratch():
            results_df = evaluate_suites(
                store.table.spark, suites, reader, now, check_types
            )
            store.append(_with_run_metadata(results_df, run_id, now), batch_name)
    stored_df = store.read().where(F.col("run_id") == run_id)
    checks = (
        stored_df.select("run_ts", "table_name", "table_score", "passed")
        .toArrow()
        .to_pylist()
    )
    scores = {suite.table: PERFECT_SCORE for suite in suites if not suite.checks}
    scores.update((check["table_name"], check["table_score"]) for check in checks)
    run_ts = utc(checks[0]["run_ts"]) if checks else now
    return QualityRun(
        run_id,
        run_ts,
        stored_df,
        scores,
        len(checks),
        sum(not check["passed"] for check in checks),
    )


def export_records(results_df: DataFrame, target: ReleaseStore) -> dict[str, DataFrame]:
    """Export ``results``, the latest run's ``scores`` and all score ``trends`` as JSON Lines.

    The three datasets atomically replace any previous export. Returns them as read back with their declared schemas.
    """
    exports = {
        "results": results_df,
        "scores": history.run_scores(results_df),
        "trends": history.score_trends(results_df),
    }
    return target.publish(
        {name: to_json_records(df) for name, df in exports.items()}, "json"
    )


def to_json_records(df: DataFrame) -> DataFrame:
    """Make rows JSON-safe by formatting timestamps as UTC strings and replacing NaN and infinities with null."""

    def to_json_safe_column(field: StructField) -> Column:
        column = F.col(field.name)
        if isinstance(field.dataType, TimestampType):
            return format_utc_timestamp(column)
        return (
            finite_or_null(column)
            if isinstance(field.dataType, FLOAT_TYPES)
            else column
        )

    return df.select(
        *(to_json_safe_column(field).alias(field.name) for field in df.schema)
    )


def _with_run_metadata(
    results_df: DataFrame, run_id: str, run_ts: datetime
) -> DataFrame:
    """Add run metadata and a sequential ``result_id`` in table and check order. There is one row per declared check."""
    sorted_results = sorted(results_df.to(StructType.fromDDL(RESULTS_SCHEMA)).collect())
    rows = [
        (result_id, run_id, run_ts, *result)
        for result_id, result in enumerate(sorted_results, 1)
    ]
    return create_local_df(
        results_df.sparkSession,
        rows,
        f"result_id bigint, run_id string, run_ts timestamp, {RESULTS_SCHEMA}",
    )
