"""Streaming data quality and drift monitors. Their state is limited to a few counters per hour or day."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.quality.drift import PSI_THRESHOLD
from tallyhouse.operators.quality.timeline import (
    BaselineBins,
    RatioCheck,
    daily_drift,
    hourly_quality,
)
from tallyhouse.runtime.files import Folder
from tallyhouse.sources.stored import StoredTable, UpsertTable
from tallyhouse.streaming.runner import Job, Runner


class QualityMonitor:
    """Tracks null and range check scores per hour of ``time_col``. Rows with a null timestamp go to ``undated``."""

    def __init__(
        self,
        folder: Folder,
        schema: str,
        time_col: str,
        checks: Mapping[str, RatioCheck],
    ):
        score_fields = "".join(f"{name} double, " for name in checks)
        hourly_schema = f"hour_start timestamp, n_rows bigint, {score_fields}passed boolean, quality_score double"
        self.hours = UpsertTable(folder / "hours", hourly_schema, ["hour_start"])
        self.undated = StoredTable(folder / "undated", schema)
        self.time = time_col
        self.shares = checks

    def start(self, df: DataFrame, runner: Runner) -> Job:
        """Start the queries that upsert each batch's updated hourly scores and store rows with a null timestamp."""
        scores_job = runner.upsert(
            "hourly-quality",
            hourly_quality(df, self.time, self.shares),
            self.hours.upsert,
        )
        return scores_job + runner.start(
            "undated", df.where(F.isnull(self.time)), self.undated.append_if_any
        )


class DriftMonitor:
    """Tracks a column's PSI per day of ``time_col``, against baseline bins that are fixed on the first run."""

    def __init__(
        self,
        folder: Folder,
        time_col: str,
        column: str,
        threshold: float = PSI_THRESHOLD,
    ):
        self.days = UpsertTable(
            folder / "days",
            "date date, n_current bigint, psi double, passed boolean",
            ["date"],
        )
        self.bins = StoredTable(
            folder / "bins", "bin_no int, lower_edge double, n_baseline bigint"
        )
        self.time = time_col
        self.column = column
        self.threshold = threshold

    def start(self, df: DataFrame, baseline_df: DataFrame, runner: Runner) -> Job:
        """Start the query that upserts updated daily PSI. Restarts reuse the stored bins so the counts stay valid."""
        if not self.bins.exists():
            self.bins.replace(BaselineBins.histogram(baseline_df, self.column))
        drift_df = daily_drift(
            df,
            self.time,
            self.column,
            BaselineBins.of(self.bins.read()),
            self.threshold,
        )
        return runner.upsert("daily-drift", drift_df, self.days.upsert)
