"""Queries on the metrics and alerts tables: deduplication, time series, gap detection and health checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import is_finite
from tallyhouse.functions.times import MINUTE, format_time_of_day
from tallyhouse.operators.keyed import first_per_key, last_per_key
from tallyhouse.operators.metrics.windows import METRIC_NAMES
from tallyhouse.operators.ordered import OrderedGroups

METRIC_KEY = ("window_start", "metric")
ALERT_KEY = ("ts", "metric")
HEALTH_LOOKBACK_WINDOWS = 30
RECENT_METRICS_LIMIT = 500
RECENT_ALERTS_LIMIT = 100


def deduplicate_metrics(writes: DataFrame) -> DataFrame:
    """Deduplicate a log of metric writes, keeping the latest per window and metric."""
    return last_per_key(writes, METRIC_KEY, ["created_at", "write_id"]).drop("write_id")


def deduplicate_alerts(attempts: DataFrame) -> DataFrame:
    """Deduplicate a log of alert inserts, keeping the earliest per timestamp and metric."""
    return first_per_key(attempts, ALERT_KEY, ["created_at", "attempt_id"]).drop(
        "attempt_id"
    )


def filter_by_lookback(
    metrics: DataFrame,
    now: float | Column,
    lookback_windows: int,
    window_seconds: int = MINUTE,
) -> DataFrame:
    """Keep the metric rows that start at most ``lookback_windows`` windows before ``now`` (epoch seconds)."""
    return metrics.where(
        F.col("window_start") >= now - lookback_windows * window_seconds
    )


def rank_by_recency(df: DataFrame, time_column: str) -> DataFrame:
    """Add row numbers to metrics or alerts, ordered by time descending and then by metric name."""
    return (
        OrderedGroups.in_ranges(df, [], [F.desc(time_column), "metric"])
        .numbered("row_no")
        .select("row_no", *df.columns)
    )


def newest(df: DataFrame, time_column: str, limit: int) -> DataFrame:
    """Return the latest ``limit`` metrics or alerts with row numbers. Each task shuffles only its local top N."""
    order_by = F.desc(time_column), "metric"
    row_no = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    return df.orderBy(*order_by).limit(limit).select(row_no.alias("row_no"), "*")


def metric_series(
    metrics: DataFrame, metric_names: Sequence[str] = METRIC_NAMES
) -> DataFrame:
    """Number the points of the given metrics in time order and label them with the UTC time of day."""
    selected_metrics = metrics.where(F.col("metric").isin(*metric_names))
    points = OrderedGroups.in_time(
        selected_metrics, ["metric"], "window_start"
    ).numbered("point_no")
    time_label = format_time_of_day(F.col("window_start")).alias("time_label")
    return points.select("metric", "window_start", "point_no", time_label, "value")


def get_latest_metric_values(metrics: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return each metric's value in its latest window, along with the total alert count.

    Unless ``metrics`` is empty, both ``METRIC_NAMES`` are always included and default to 0 if absent.
    """
    default_metrics = metrics.limit(1).select(
        F.explode(F.lit(list(METRIC_NAMES))).alias("metric")
    )
    latest = (
        metrics.unionByName(default_metrics, allowMissingColumns=True)
        .groupBy("metric")
        .agg(
            F.max("window_start").alias("window_start"),
            F.expr("coalesce(max_by(value, window_start), 0d) as value"),
        )
    )
    return latest.withColumn(
        "total_alerts", _count_distinct_keys(alerts, ALERT_KEY).scalar()
    )


def find_metric_gaps(metrics: DataFrame, window_seconds: int = MINUTE) -> DataFrame:
    """Find the ranges of missing windows between each metric's first and last window."""
    windows = metrics.where(is_finite("window_start")).select(*METRIC_KEY).distinct()
    window_pairs = OrderedGroups.in_time(
        windows, ["metric"], "window_start"
    ).with_previous()
    gaps = window_pairs.where(
        f"window_start - previous.window_start > {window_seconds}"
    ).selectExpr(
        "metric",
        f"previous.window_start + {window_seconds} as gap_start",
        "window_start as gap_end",
    )
    return gaps.withColumn(
        "n_missing", F.ceil((F.col("gap_end") - F.col("gap_start")) / window_seconds)
    )


def stream_health(
    metrics: DataFrame,
    alerts: DataFrame,
    now: float,
    lookback_windows: int = HEALTH_LOOKBACK_WINDOWS,
    window_seconds: int = MINUTE,
) -> DataFrame:
    """Return a one-row summary. The stream is healthy if it has recent metrics and at least one stored alert."""
    recent_count = _count_distinct_keys(
        filter_by_lookback(metrics, now, lookback_windows, window_seconds), METRIC_KEY
    )
    counts = recent_count.toDF("recent_metrics").withColumn(
        "n_alerts", _count_distinct_keys(alerts, ALERT_KEY).scalar()
    )
    return counts.withColumn("healthy", F.expr("recent_metrics > 0 and n_alerts > 0"))


def _count_distinct_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    return df.select(*key_columns).distinct().agg(F.count("*").alias("n"))
