"""Streaming aggregations that deduplicate their input, regardless of redeliveries or late arrivals.

With unbounded lateness, deduplication state can never expire. It is kept in a Parquet table instead of the
state store, so it uses no executor memory, only the hourly or daily partitions that a batch affects are
read, and heavily duplicated rows can be reduced map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.times import HOUR, MINUTE, period_index
from tallyhouse.operators.metrics import windows
from tallyhouse.operators.metrics.messages import TEXT_FIELDS
from tallyhouse.operators.warehouse.staging import EVENT_DATE
from tallyhouse.plans.incremental import DailyFacts
from tallyhouse.plans.metrics import WindowCounts
from tallyhouse.runtime.files import Folder
from tallyhouse.schemas import EVENT_FIELDS
from tallyhouse.sources.stored import InsertOnlyTable
from tallyhouse.streaming.runner import Job, Runner


class DeduplicatedMetrics:
    """Window metrics over deduplicated events. Producers reuse IDs, so the deduplication key is all five fields."""

    def __init__(self, folder: Folder, window_seconds: int = MINUTE):
        dedup_key = [*TEXT_FIELDS, "event_ts"]
        self.seen = InsertOnlyTable(
            folder / "seen", EVENT_FIELDS, dedup_key, period_index("event_ts", HOUR)
        )
        self.summary = WindowCounts(folder / "counts")
        self.window_seconds = window_seconds

    def apply(self, events_df: DataFrame, batch_name: str) -> None:
        """Insert previously unseen events and add them to the window counts."""
        deduplicated_df = (
            windows.filter_valid_events(events_df).select(*self.seen.key).distinct()
        )
        self.summary.add(
            self.seen.insert_new(deduplicated_df, batch_name),
            self.window_seconds,
            batch_name,
        )

    def read(self) -> DataFrame:
        """Read the two rate metrics for each window."""
        return (
            self.summary.read()
            .withColumns(windows.rate_columns(self.window_seconds))
            .drop(*windows.COUNT_COLUMNS)
        )


def track_deduplicated_metrics(
    events_df: DataFrame, metrics: DeduplicatedMetrics, runner: Runner
) -> Job:
    """Start a streaming job that maintains deduplicated event metrics across batches and restarts."""
    return runner.start("distinct-metrics", events_df, metrics.apply)


def track_active_users(
    raw_events_df: DataFrame, facts: DailyFacts, runner: Runner
) -> Job:
    """Start a streaming job that maintains daily active users from raw warehouse events, even if they are days late."""
    user_dates_df = raw_events_df.selectExpr("user_id", EVENT_DATE)
    return runner.start(
        "active-users",
        user_dates_df,
        lambda batch_df, batch_name: facts.apply(batch_name, batch_df),
    )
