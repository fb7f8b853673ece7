"""Event-time window counts and the metrics derived from them: events per minute and conversion rate.

The streaming jobs use these same operators, so backfill results match streaming results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import safe_divide
from tallyhouse.functions.times import MINUTE, is_valid_event_time, window_start
from tallyhouse.runtime.scratch import checkpoint_to_scratch

# The shop's known event types, which are reported even when their count is zero.
EVENT_TYPES = ("page_view", "session_start", "add_to_cart", "purchase")
EVENTS_PER_MINUTE, CONVERSION_RATE = METRIC_NAMES = (
    "events_per_minute",
    "conversion_rate",
)

RATE_EVENT_TYPES = ("page_view", "purchase")
COUNT_COLUMNS = ("total", *RATE_EVENT_TYPES)
COUNT_FIELDS = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)


def is_valid_event() -> Column:
    """Return a predicate matching events that have a type and a valid event time."""
    return F.isnotnull("event_type") & is_valid_event_time("event_ts")


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Keep the events that have a type and a valid event time."""
    return events.where(is_valid_event())


def assign_windows(events: DataFrame, window_seconds: int = MINUTE) -> DataFrame:
    """Add half-open tumbling window bounds to each valid event."""
    start = window_start(F.col("event_ts"), window_seconds)
    return filter_valid_events(events).withColumns(
        {"window_start": start, "window_end": start + window_seconds}
    )


def assign_sliding_windows(
    events: DataFrame, window_seconds: int, slide_seconds: int
) -> DataFrame:
    """Explode each valid event into one row per window containing it. Windows start at multiples of the slide."""
    latest_start = window_start(F.col("event_ts"), slide_seconds)
    if window_seconds <= 0 or window_seconds % slide_seconds:
        raise ValueError(
            f"A window of {window_seconds} seconds is no multiple of its slide of {slide_seconds}"
        )
    starts = F.array(
        *(latest_start - offset for offset in range(0, window_seconds, slide_seconds))
    )
    return filter_valid_events(events).withColumn("window_start", F.explode(starts))


def event_count_aggs(event_types: Sequence[str] = RATE_EVENT_TYPES) -> list[Column]:
    """Return aggregate expressions for the ``total`` event count and a count for each of ``event_types``."""
    return [
        F.count("*").alias("total"),
        *(F.count_if(F.col("event_type") == name).alias(name) for name in event_types),
    ]


def window_counts(
    events: DataFrame,
    window_seconds: int,
    event_types: Sequence[str] = RATE_EVENT_TYPES,
) -> DataFrame:
    """Compute ``event_count_aggs`` for each non-empty tumbling window."""
    return (
        assign_windows(events, window_seconds)
        .groupBy("window_start", "window_end")
        .agg(*event_count_aggs(event_types))
    )


def count_rollup_aggs() -> list[Column]:
    """Return aggregate expressions that roll up the counts from ``event_count_aggs``."""
    return [F.sum(name).alias(name) for name in COUNT_COLUMNS]


def rate_columns(window_seconds: int | Column = MINUTE) -> dict[str, Column]:
    """Derive both metrics from a window's counts. The conversion rate is 0 without page views, and may exceed 1."""
    return {
        EVENTS_PER_MINUTE: F.col("total") / (window_seconds / MINUTE),
        CONVERSION_RATE: safe_divide("purchase", "page_view", if_empty=0.0),
    }


def counts_to_metrics(
    counts: DataFrame, window_seconds: int | Column = MINUTE
) -> DataFrame:
    """Convert each window's counts into one row per metric."""
    key_columns = [name for name in counts.columns if name not in COUNT_COLUMNS]
    wide_metrics = counts.withColumns(
        {
            "window_end": F.col("window_start") + window_seconds,
            **rate_columns(window_seconds),
        }
    )
    return wide_metrics.unpivot(
        [*key_columns, "window_end"], list(METRIC_NAMES), "metric", "value"
    )


def pivot_metrics(metrics: DataFrame) -> DataFrame:
    """Pivot to one row per window, with a column for each of the two metrics."""
    metric_aggs = (
        F.max(F.when(F.col("metric") == name, F.col("value"))).alias(name)
        for name in METRIC_NAMES
    )
    return metrics.groupBy("window_start", "window_end").agg(*metric_aggs)


def window_metrics(
    events: DataFrame, window_sizes: Sequence[int] = (MINUTE,)
) -> DataFrame:
    """Compute both metrics for each window size. Events are counted once at the GCD of the sizes, then rolled up."""
    if min(window_sizes) <= 0:
        raise ValueError(
            f"A window must be longer than 0 seconds, not {min(window_sizes)}"
        )
    base_counts = window_counts(events, math.gcd(*window_sizes))
    windows = (
        F.struct(
            F.lit(size).alias("window_seconds"),
            window_start(F.col("window_start"), size).alias("window_start"),
        )
        for size in sorted(set(window_sizes))
    )
    counts = base_counts.select(F.inline(F.array(*windows)), *COUNT_COLUMNS)
    if len(set(window_sizes)) > 1:
        counts = counts.groupBy("window_seconds", "window_start").agg(
            *count_rollup_aggs()
        )
    return counts_to_metrics(counts, F.col("window_seconds"))


def count_by_known_type(events: DataFrame, window_seconds: int = MINUTE) -> DataFrame:
    """Count each window's events in total and by known type, grouping all other types as ``n_other``."""
    counts = window_counts(events, window_seconds, EVENT_TYPES)
    return counts.selectExpr("*", f"total - {' - '.join(EVENT_TYPES)} as n_other")


def tumbling_counts(events: DataFrame, window_seconds: int = MINUTE) -> DataFrame:
    """Count each window's events by type. Known types are zero-filled; other types appear only where they occur."""
    window_columns = ["window_start", "window_end"]
    by_type = assign_windows(events, window_seconds).groupBy(
        *window_columns, "event_type"
    )
    type_counts = checkpoint_to_scratch(by_type.agg(F.count("*").alias("n_events")))
    known_type_aggs = (
        F.expr(f"struct('{name}', sum(if(event_type = '{name}', n_events, 0)))")
        for name in EVENT_TYPES
    )
    totals = type_counts.groupBy(*window_columns).agg(
        F.array(*known_type_aggs).alias("known"), F.sum("n_events").alias("total")
    )
    known_counts = totals.select(
        *window_columns, F.inline("known").alias("event_type", "n_events"), "total"
    )
    other_counts = type_counts.where(~F.col("event_type").isin(*EVENT_TYPES)).join(
        totals.drop("known"), window_columns
    )
    return known_counts.unionByName(other_counts)
