"""Batch queries for messages, window metrics, alerts and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.times import MINUTE
from tallyhouse.operators.metrics import (
    alerts,
    anomalies,
    lateness,
    messages,
    series,
    sessions,
    windows,
)
from tallyhouse.plans import metrics as jobs
from tallyhouse.queries import NOW
from tallyhouse.runtime.scratch import scratch_folder
from tallyhouse.sources.replay import split_into_ranges
from tallyhouse.sources.stored import ReleaseStore
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.topics import FolderTopic

NOW_SECONDS = NOW.timestamp()
RETENTION_CHOICES = (0, 5, 15, 30, 60, 120)

_METRIC_COLUMNS = ("window_start", "window_end", "metric", "value")


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each event as a JSON message and return the messages with their parsed fields."""
    topic = FolderTopic(scratch_folder(spark, "topic"))
    topic.publish(read_table(spark, data_dir, "stream_events"))
    return messages.parse_event_fields(topic.read()).selectExpr(
        "string(msg_key) as msg_key",
        "string(msg_value) as msg_value",
        *messages.TEXT_FIELDS,
        "event_ts",
    )


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each topic message into a typed event, or flag it as incomplete or undecodable."""
    target = ReleaseStore(scratch_folder(spark, "decoded"))
    events_df, rejected_df = jobs.decode_and_store_messages(
        read_table(spark, data_dir, "topic_messages"), target
    )
    combined_df = events_df.unionByName(rejected_df, allowMissingColumns=True)
    return combined_df.select(
        "message_id", "outcome", *messages.TEXT_FIELDS, "event_ts"
    )


def normalize_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each message's event time to UTC and assign its one-minute window."""
    return messages.normalize_event_time(read_table(spark, data_dir, "topic_messages"))


def assign_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid event with the bounds of its one-minute window."""
    return windows.assign_windows(read_table(spark, data_dir, "stream_events"))


def tumbling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per one-minute tumbling window, in total and by type."""
    return windows.tumbling_counts(read_table(spark, data_dir, "stream_events"))


def events_per_minute(
    spark: SparkSession, data_dir: str, window_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Compute each window's event count and events-per-minute rate."""
    return _rates(spark, data_dir, window_seconds).select(
        "window_start", "window_end", "total", "events_per_minute"
    )


def conversion_rate(
    spark: SparkSession, data_dir: str, window_seconds: int = MINUTE
) -> DataFrame:
    """Compute each window's conversion rate, with the underlying page view and purchase counts."""
    return _rates(spark, data_dir, window_seconds).drop("total", "events_per_minute")


def window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event rate and conversion rate over one-minute and five-minute windows."""
    return windows.window_metrics(
        read_table(spark, data_dir, "stream_events"), [MINUTE, 5 * MINUTE]
    )


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late events that arrived after each window closed, assuming a retention of 30 windows."""
    return lateness.audit_late_events(read_table(spark, data_dir, "stream_events"))


def retention_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late events each candidate retention setting would drop, to help tune retention."""
    return lateness.compute_retention_losses(
        read_table(spark, data_dir, "stream_events"), RETENTION_CHOICES
    )


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly session funnel: start, page view, cart and purchase."""
    return sessions.session_funnel(read_table(spark, data_dir, "stream_events"))


def upsert_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the metric write log as batched upserts (last write wins) and return the metrics table."""
    store = jobs.MetricStore(scratch_folder(spark, "metrics"))
    for batch_df in split_into_ranges(
        read_table(spark, data_dir, "metric_writes"), "created_at"
    ):
        store.upsert_metrics(series.deduplicate_metrics(batch_df))
    return store.metrics.read()


def insert_alerts_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the alert insert log in batches (first write wins) and return the alerts table."""
    store = jobs.MetricStore(scratch_folder(spark, "alerts"))
    for batch_df in split_into_ranges(
        read_table(spark, data_dir, "alert_writes"), "created_at"
    ):
        jobs.apply_alert_attempts(batch_df, store)
    return store.alerts.read()


def metrics_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the metrics table from stored events and return each row with its backfill outcome."""
    store = jobs.MetricStore(scratch_folder(spark, "metrics"))
    store.upsert_metrics(_read_current_metrics(spark, data_dir))
    return jobs.backfill_metrics(read_table(spark, data_dir, "stream_events"), store)


def threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert and its message for every threshold breach in the full metric history."""
    rules = alerts.AlertRules(read_table(spark, data_dir, "alert_rules"))
    return rules.breaches(_read_current_metrics(spark, data_dir)).select(
        "window_start", "metric", "ts", "value", "threshold", "message"
    )


def alerter_pass(
    spark: SparkSession, data_dir: str, now: float = NOW_SECONDS
) -> DataFrame:
    """Run the alerter once over the last 20 windows and return all alerts, flagging new ones with ``is_new``."""
    rules = alerts.AlertRules(read_table(spark, data_dir, "alert_rules"))
    store = jobs.MetricStore(scratch_folder(spark, "alerts"))
    existing_df = store.insert_alerts(_read_stored_alerts(spark, data_dir))
    new_df = jobs.run_alerter_pass(
        _read_current_metrics(spark, data_dir), store, rules, now
    )
    columns = "ts", "metric", "value", "threshold"
    return existing_df.selectExpr(*columns, "false as is_new").unionByName(
        new_df.selectExpr(*columns, "true as is_new")
    )


def adaptive_metric_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each metric value with the value expected from its history and flag anomalies."""
    return anomalies.detect_anomalies(_read_current_metrics(spark, data_dir))


def alert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate open-window alerts per metric: confirmed alerts, false positives and missed breaches."""
    rules = alerts.AlertRules(read_table(spark, data_dir, "alert_rules"))
    return alerts.evaluate_alert_outcomes(
        read_table(spark, data_dir, "metric_writes"), rules
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group alerts from consecutive windows into incidents."""
    return alerts.group_alert_episodes(_read_stored_alerts(spark, data_dir))


def recent_metrics(
    spark: SparkSession, data_dir: str, now: float = NOW_SECONDS
) -> DataFrame:
    """Return the metric rows from the last 20 windows, most recent first."""
    recent_df = series.filter_by_lookback(
        _read_current_metrics(spark, data_dir), now, alerts.LOOKBACK_WINDOWS
    )
    return series.rank_by_recency(recent_df.select(*_METRIC_COLUMNS), "window_start")


def newest_metrics(
    spark: SparkSession, data_dir: str, limit: int = series.RECENT_METRICS_LIMIT
) -> DataFrame:
    """Return the latest ``limit`` rows of the metrics table."""
    return series.newest(
        _read_current_metrics(spark, data_dir).select(*_METRIC_COLUMNS),
        "window_start",
        limit,
    )


def newest_alerts(
    spark: SparkSession, data_dir: str, limit: int = series.RECENT_ALERTS_LIMIT
) -> DataFrame:
    """Return the latest ``limit`` rows of the alerts table."""
    return series.newest(_read_stored_alerts(spark, data_dir), "ts", limit)


def metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event rate and conversion rate time series for charting, with time-of-day labels."""
    return series.metric_series(_read_current_metrics(spark, data_dir))


def latest_metric_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each metric and the alert count."""
    return series.get_latest_metric_values(
        _read_current_metrics(spark, data_dir),
        read_table(spark, data_dir, "alert_writes"),
    )


def metric_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing windows in each metric, which threshold alerts cannot detect."""
    return series.find_metric_gaps(read_table(spark, data_dir, "metric_writes"))


def stream_health(
    spark: SparkSession, data_dir: str, now: float = NOW_SECONDS
) -> DataFrame:
    """Report whether recent metrics are being written and whether any alert has been stored."""
    metric_writes_df, alert_writes_df = (
        read_table(spark, data_dir, table)
        for table in ("metric_writes", "alert_writes")
    )
    return series.stream_health(metric_writes_df, alert_writes_df, now)


def _rates(spark: SparkSession, data_dir: str, window_seconds: int) -> DataFrame:
    counts_df = windows.window_counts(
        read_table(spark, data_dir, "stream_events"), window_seconds
    )
    return counts_df.withColumns(windows.rate_columns(window_seconds))


def _read_current_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.deduplicate_metrics(read_table(spark, data_dir, "metric_writes"))


def _read_stored_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.deduplicate_alerts(read_table(spark, data_dir, "alert_writes"))
