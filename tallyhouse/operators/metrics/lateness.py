"""Identify late events for a processor that keeps a limited number of windows open.

At each flush, the processor closes windows that start more than the retention period before the newest
window it has seen. Events in the same flush therefore never make each other late.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import HOUR, MINUTE, window_start
from tallyhouse.operators.metrics.windows import assign_windows, is_valid_event
from tallyhouse.operators.ordered import OrderedGroups
from tallyhouse.runtime.scratch import checkpoint_to_scratch


@dataclass(frozen=True)
class RetentionPolicy:
    """Window duration, number of windows kept open behind the newest, and flush interval in arrival time."""

    window_seconds: int = MINUTE
    windows: int = 30
    flush_seconds: int = 5

    @property
    def seconds(self) -> int:
        """Retention period: the time between the starts of the oldest open window and the newest."""
        return self.windows * self.window_seconds

    def flush_number(self) -> Column:
        """Return the index of the flush that follows an event's arrival."""
        return F.floor(F.unix_seconds("received_at") / self.flush_seconds)

    def is_closed(self, max_window_start: Column | float) -> Column:
        """Return whether a window is closed once the window starting at ``max_window_start`` has been seen."""
        return F.col("window_start") < max_window_start - self.seconds


def aggregate_arrivals(
    events: DataFrame, retention: RetentionPolicy, *agg_exprs: Column
) -> DataFrame:
    """Aggregate events by ``window_start`` and the ``flush`` that follows their arrival."""
    flush = retention.flush_number().alias("flush")
    return (
        assign_windows(events, retention.window_seconds)
        .groupBy(flush, "window_start")
        .agg(*agg_exprs)
    )


def with_lag(arrivals: DataFrame, retention: RetentionPolicy) -> DataFrame:
    """Add ``lag`` to aggregated arrivals: how far each window starts behind the newest window in earlier flushes."""
    # Windows are sorted ascending within a flush, so preceding rows from the same flush never increase the lag.
    ordered = OrderedGroups.in_time(
        arrivals, [], "flush", "window_start", span=HOUR / retention.flush_seconds
    )
    with_running_max = ordered.max_before("newest", F.col("window_start"))
    return with_running_max.withColumn(
        "lag", F.expr("greatest(newest - window_start, 0d)")
    ).drop("newest")


def arrival_extent_aggregates(retention: RetentionPolicy) -> list[Column]:
    """Return aggregates for whether events share one flush (``lone_flush``) and the ``newest`` window start, if any."""
    flush = retention.flush_number()
    start = F.when(
        is_valid_event(), window_start(F.col("event_ts"), retention.window_seconds)
    )
    return [
        F.min(flush).eqNullSafe(F.max(flush)).alias("lone_flush"),
        F.max(start).alias("newest"),
    ]


def aggregate_on_time_arrivals(
    events: DataFrame,
    retention: RetentionPolicy,
    *agg_exprs: Column,
    lone_flush: bool = False,
) -> DataFrame:
    """Aggregate arrivals, dropping those whose window an earlier flush closed. A single flush needs no sorting."""
    arrivals = aggregate_arrivals(events, retention, *agg_exprs)
    if lone_flush:
        return arrivals
    return (
        with_lag(checkpoint_to_scratch(arrivals), retention)
        .where(F.col("lag") <= retention.seconds)
        .drop("lag")
    )


def audit_late_events(
    events: DataFrame, retention: RetentionPolicy = RetentionPolicy()
) -> DataFrame:
    """Return each window's event count, the number that would be dropped as late, and the last arrival time."""
    arrivals = aggregate_arrivals(
        events,
        retention,
        F.count("*").alias("n"),
        F.max("received_at").alias("received_at"),
    )
    return (
        with_lag(checkpoint_to_scratch(arrivals), retention)
        .groupBy("window_start")
        .agg(
            F.sum("n").alias("n_events"),
            F.expr(f"sum(if(lag > {retention.seconds}, n, 0))").alias("n_late"),
            F.max("received_at").alias("last_received_at"),
        )
    )


def compute_retention_losses(
    events: DataFrame,
    window_counts: Sequence[int],
    retention: RetentionPolicy = RetentionPolicy(),
) -> DataFrame:
    """Count dropped events and incomplete windows for each number of retained windows in ``window_counts``."""
    arrivals = with_lag(
        checkpoint_to_scratch(
            aggregate_arrivals(events, retention, F.count("*").alias("n"))
        ),
        retention,
    )
    is_late = f"lag > retention_windows * {retention.window_seconds}"
    by_window = (
        arrivals.withColumn("retention_windows", F.explode(F.lit(list(window_counts))))
        .groupBy("retention_windows", "window_start")
        .agg(F.sum("n").alias("n"), F.expr(f"sum(if({is_late}, n, 0)) as late"))
    )
    return by_window.groupBy("retention_windows").agg(
        F.expr("sum(late) as n_dropped"),
        F.expr("sum(late) / sum(n) as dropped_share"),
        F.expr("count_if(late > 0) as n_short_windows"),
    )
