"""Windowed metrics with bounded retention, and alerting on closed windows.

A watermark advances between micro-batches, so the events it drops depend on processing speed.
Here, flush boundaries are derived from event arrival times. A job working through a backlog handles several flushes
in one micro-batch, yet drops the same events and writes the same metrics and alerts as a job with no lag.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import DAY, period_index
from tallyhouse.operators.frames import union_tables
from tallyhouse.operators.metrics import windows
from tallyhouse.operators.metrics.alerts import AlertRules
from tallyhouse.operators.metrics.lateness import (
    RetentionPolicy,
    arrival_extent_aggregates,
    aggregate_on_time_arrivals,
)
from tallyhouse.plans.metrics import MetricStore
from tallyhouse.runtime.files import Folder
from tallyhouse.runtime.session import fits_broadcast
from tallyhouse.sources.stored import UpsertTable
from tallyhouse.streaming.runner import Job, Runner

RETAINED_METRICS_SCHEMA = f"window_start double, {windows.COUNT_FIELDS}, events_per_minute double, conversion_rate double"


class RetainedMetrics:
    """A metrics table whose windows close once they fall outside the retention period.

    Each batch upserts every window that was open, whether or not it changed. Its output is therefore a full snapshot
    of the working state: the next batch reads only that snapshot, and a restart never reopens a closed window.
    """

    def __init__(self, folder: Folder, retention: RetentionPolicy):
        self.table = UpsertTable(
            folder,
            RETAINED_METRICS_SCHEMA,
            ["window_start"],
            period_index("window_start", DAY),
        )
        self.retention = retention
        self._extent = arrival_extent_aggregates(retention)
        self._rates = windows.rate_columns(retention.window_seconds)
        self._event_counts = windows.event_count_aggs()
        self._summed_counts = windows.count_rollup_aggs()
        self._latest_files = set()
        self._latest_start = -math.inf

    def apply(self, events_df: DataFrame, batch_id: str) -> DataFrame:
        """Aggregate on-time events and return the upserted rows. The end of the batch is also a flush boundary.

        A batch below Spark's broadcast threshold is aggregated in a single task, as shuffle overhead would dominate.
        """
        previous_df = self.table.read_last_batch(before=batch_id)
        previous_latest_start = self._newest_start(previous_df)
        is_retry = self.table.has(batch_id)
        is_small = fits_broadcast(events_df) and fits_broadcast(previous_df)
        events_df = events_df.coalesce(1) if is_small else events_df
        [(single_flush, batch_latest_start)] = events_df.select(*self._extent).collect()
        on_time_df = aggregate_on_time_arrivals(
            events_df, self.retention, *self._event_counts, lone_flush=single_flush
        )
        open_windows_df = union_tables([on_time_df, previous_df], fill=True).where(
            ~self.retention.is_closed(previous_latest_start)
        )
        counts_df = (
            (open_windows_df.coalesce(1) if is_small else open_windows_df)
            .groupBy("window_start")
            .agg(*self._summed_counts)
        )
        upserted_df = self.table.upsert(
            counts_df.withColumns(self._rates), batch_id, is_small
        )
        if not is_retry:
            self._latest_files = set(upserted_df.inputFiles())
            self._latest_start = (
                previous_latest_start
                if batch_latest_start is None
                else max(previous_latest_start, batch_latest_start)
            )
        return upserted_df

    def closed_by(self, upserted_df: DataFrame) -> DataFrame:
        """Return metrics for the windows closed by a batch, given that batch's upserted rows."""
        closed_df = upserted_df.where(
            self.retention.is_closed(self._newest_start(upserted_df))
        )
        return windows.counts_to_metrics(
            closed_df.select("window_start", *windows.COUNT_COLUMNS),
            self.retention.window_seconds,
        )

    def end_days(self, batch_id: str) -> set[int]:
        """Return the days on which a stored batch's windows can end, using only partition metadata."""
        whole_days = self.retention.window_seconds // DAY
        return {
            day + whole_days + offset
            for day in self.table.partitions_of_batch(batch_id)
            for offset in (0, 1)
        }

    def read(self) -> DataFrame:
        """Read each window's metrics with a ``closed`` flag."""
        is_closed = self.retention.is_closed(
            get_latest_window_start(self.table.read_last_batch())
        )
        return self.table.read().select(
            "window_start", *windows.METRIC_NAMES, is_closed.alias("closed")
        )

    def _newest_start(self, stored_df: DataFrame) -> float:
        """Return a stored batch's latest window start. Stored files are immutable, so the last result is cached."""
        input_files = set(stored_df.inputFiles())
        if not input_files or input_files != self._latest_files:
            self._latest_files, self._latest_start = (
                input_files,
                get_latest_window_start(stored_df),
            )
        return self._latest_start


def process_with_retention(
    events_df: DataFrame, metrics: RetainedMetrics, runner: Runner
) -> Job:
    """Maintain metrics from events in arrival order, dropping events that belong to closed windows."""
    runner.pin(
        window_seconds=metrics.retention.window_seconds,
        retention_windows=metrics.retention.windows,
    )
    return runner.start("retained-metrics", events_df, metrics.apply)


def alert_on_closed_windows(
    events_df: DataFrame,
    metrics: RetainedMetrics,
    rules: AlertRules,
    store: MetricStore,
    runner: Runner,
) -> Job:
    """Evaluate alert rules once per window, when it closes, to avoid false alerts on partial data."""

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        closed_df = metrics.closed_by(metrics.apply(batch_df, batch_id))
        store.insert_alerts(rules.breaches(closed_df), days=metrics.end_days(batch_id))

    runner.pin(
        window_seconds=metrics.retention.window_seconds,
        retention_windows=metrics.retention.windows,
    )
    return runner.start("closed-window-alerts", events_df, process_batch)


def get_latest_window_start(df: DataFrame) -> float:
    """Return the latest ``window_start``, or negative infinity if the DataFrame is empty."""
    latest_row = df.select("window_start").orderBy(F.desc("window_start")).first()
    return latest_row.window_start if latest_row else -math.inf
