"""Queries that run the streaming jobs to completion over stored tables and return their persisted output."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import HOUR, epoch_micros
from tallyhouse.operators.metrics import windows
from tallyhouse.operators.metrics.alerts import AlertRules
from tallyhouse.operators.metrics.lateness import RetentionPolicy
from tallyhouse.operators.quality.timeline import RatioCheck
from tallyhouse.plans.incremental import DailyFacts
from tallyhouse.plans.metrics import MetricStore
from tallyhouse.runtime.files import Folder
from tallyhouse.runtime.scratch import scratch_folder, temporary_folder
from tallyhouse.runtime.session import bytes_per_wave, estimate_size_bytes
from tallyhouse.schemas import MESSAGES_SCHEMA, MONITORED_ORDERS_SCHEMA
from tallyhouse.sources.replay import EVERY_POSITION, REPLAY_BATCHES, Cuts, Replay
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.tables import read_table, table_path
from tallyhouse.sources.topics import FolderTopic
from tallyhouse.streaming import (
    alerting,
    carts,
    distinct,
    monitors,
    processor,
    retention,
    visits,
)
from tallyhouse.streaming.runner import Runner

HOURLY_FLUSHES = RetentionPolicy(flush_seconds=HOUR)
RESTART_AT = datetime(2026, 6, 14, 11, 30, 30, tzinfo=timezone.utc)
ORDER_SHARES = {
    "null_score": RatioCheck("amount"),
    "amount_score": RatioCheck("amount", (0, 10_000)),
    "quantity_score": RatioCheck("quantity", (1, 10), "info"),
}

log = logging.getLogger(__name__)


def stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic from the beginning and archive each message exactly once."""
    folder = scratch_folder(spark, "archive")
    archive = StoredTable(folder / "messages", MESSAGES_SCHEMA)
    Runner(folder / "checkpoint", None).run(
        partial(processor.archive_topic, _open_topic(spark, data_dir), archive)
    )
    return archive.read()


def stream_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and return the stored per-minute event rate and conversion rate."""
    store = _consume_topic(spark, data_dir, rules=None)
    return store.metrics.read().select("window_start", "window_end", "metric", "value")


def stream_event_to_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end and return alerts for windows still in breach, with alert-time and final values."""
    rules = AlertRules(read_table(spark, data_dir, "alert_rules"))
    store = _consume_topic(spark, data_dir, rules)
    log.info("Reached the end of the topic; %s", store.describe())
    final_breaches_df = rules.breaches(store.metrics.read()).selectExpr(
        "ts", "metric", "threshold", "value as final_value"
    )
    return final_breaches_df.join(
        store.alerts.read().selectExpr("ts", "metric", "value as alert_value"),
        ["ts", "metric"],
    )


def stream_resume(
    spark: SparkSession, data_dir: str, restart_at: datetime = RESTART_AT
) -> DataFrame:
    """Stop and restart the processor, returning each window's event rate at the stop and its final metrics."""
    store = MetricStore(scratch_folder(spark, "metrics"))
    with _replay_context(
        _read_stream_events(spark, data_dir),
        _arrival_micros(),
        [epoch_micros(restart_at) - 1],
    ) as (replay, runner):
        processor.process_events(replay.stream(), store, runner).feed(replay, [0])
        rate_at_stop_df = store.metrics.read().where(
            F.col("metric") == windows.EVENTS_PER_MINUTE
        )
        processor.process_events(replay.stream(), store, runner).feed(replay, [1])
    return (
        windows.pivot_metrics(store.metrics.read())
        .join(
            rate_at_stop_df.selectExpr("window_start", "value as rate_at_stop"),
            "window_start",
            "left",
        )
        .select("window_start", "rate_at_stop", *windows.METRIC_NAMES)
    )


def stream_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update per-minute counts by event type from out-of-order events."""
    counts_table = processor.open_window_counts_table(scratch_folder(spark, "counts"))
    with _replay_context(_read_stream_events(spark, data_dir), _arrival_micros()) as (
        replay,
        runner,
    ):
        processor.count_by_type(replay.stream(), counts_table, runner).feed(replay)
    return counts_table.read()


def stream_sliding_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics over five-minute sliding windows with a one-minute slide interval."""
    store = MetricStore(scratch_folder(spark, "sliding-metrics"))
    with _replay_context(_read_stream_events(spark, data_dir), _arrival_micros()) as (
        replay,
        runner,
    ):
        processor.process_sliding_windows(replay.stream(), store, runner).feed(replay)
    return windows.pivot_metrics(store.metrics.read())


def stream_dedup_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute metrics, deduplicating redelivered events."""
    metrics = distinct.DeduplicatedMetrics(scratch_folder(spark, "distinct-metrics"))
    with _replay_context(
        read_table(spark, data_dir, "stream_events"), _arrival_micros()
    ) as (replay, runner):
        distinct.track_deduplicated_metrics(replay.stream(), metrics, runner).feed(
            replay
        )
    return metrics.read()


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events with a 30-minute inactivity gap and return each visit's duration, events and purchases."""
    store = visits.VisitStore(scratch_folder(spark, "visits"))
    with _replay_context(
        _read_stream_events(spark, data_dir, "session_id"), _arrival_micros()
    ) as (replay, runner):
        visits.track_visits(replay.stream(), store, runner).feed(replay)
    return store.read()


def stream_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each cart as purchased within 30 minutes, abandoned or open. Late-arriving purchases update its status."""
    store = carts.CartStore(scratch_folder(spark, "carts"))
    with _replay_context(
        _read_stream_events(spark, data_dir, "session_id"), _arrival_micros()
    ) as (replay, runner):
        carts.track_carts(replay.stream(), store, runner).feed(replay)
    return store.read()


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute metrics and flag closed windows, using hourly flushes and 30-window retention."""
    metrics = retention.RetainedMetrics(
        scratch_folder(spark, "retained-metrics"), HOURLY_FLUSHES
    )
    with _replay_context(
        _read_stream_events(spark, data_dir),
        HOURLY_FLUSHES.flush_number(),
        EVERY_POSITION,
    ) as (replay, runner):
        retention.process_with_retention(replay.stream(), metrics, runner).feed(replay)
    return metrics.read()


def stream_closed_window_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised at window close, using hourly flushes and 30-window retention."""
    rules = AlertRules(read_table(spark, data_dir, "alert_rules"))
    store = MetricStore(scratch_folder(spark, "alerts"))
    metrics = retention.RetainedMetrics(
        scratch_folder(spark, "retained-metrics"), HOURLY_FLUSHES
    )
    with _replay_context(
        _read_stream_events(spark, data_dir),
        HOURLY_FLUSHES.flush_number(),
        EVERY_POSITION,
    ) as (replay, runner):
        retention.alert_on_closed_windows(
            replay.stream(), metrics, rules, store, runner
        ).feed(replay)
    return store.alerts.read().select("ts", "metric", "value", "threshold")


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the metric writes and alert on each window's first threshold breach, including open windows."""
    rules = AlertRules(read_table(spark, data_dir, "alert_rules"))
    store = MetricStore(scratch_folder(spark, "alerts"))
    with _replay_context(
        read_table(spark, data_dir, "metric_writes"), F.unix_micros("created_at")
    ) as (replay, runner):
        alerting.alert_on_writes(replay.stream(), rules, store, runner).feed(replay)
    return store.alerts.read().selectExpr(
        "ts", "metric", "value", "threshold", "created_at as raised_at"
    )


def stream_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily active users and event counts from warehouse events that may arrive days late."""
    facts = DailyFacts(scratch_folder(spark, "daily-facts"))
    events_df = read_table(spark, data_dir, "raw_events").select(
        "event_id", "user_id", "event_ts"
    )
    with _replay_context(events_df, F.col("event_id")) as (replay, runner):
        distinct.track_active_users(replay.stream(), facts, runner).feed(replay)
    return facts.read().select("date", "dau", "n_events")


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null and range scores for incoming orders per event-time hour."""
    monitor = monitors.QualityMonitor(
        scratch_folder(spark, "quality"),
        MONITORED_ORDERS_SCHEMA,
        "created_at",
        ORDER_SHARES,
    )
    with _replay_context(
        read_table(spark, data_dir, "orders_drifted"), F.col("id")
    ) as (replay, runner):
        monitor.start(replay.stream(), runner).feed(replay)
    return monitor.hours.read()


def stream_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the daily drift of incoming order amounts against the baseline."""
    monitor = monitors.DriftMonitor(
        scratch_folder(spark, "drift"), "created_at", "amount"
    )
    orders_df = read_table(spark, data_dir, "orders_drifted").select(
        "id", "amount", "created_at"
    )
    with _replay_context(orders_df, F.col("id")) as (replay, runner):
        monitor.start(
            replay.stream(), read_table(spark, data_dir, "orders_clean"), runner
        ).feed(replay)
    return monitor.days.read()


def _open_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Open the stored topic for reading in several size-limited micro-batches, as far as its file layout allows."""
    target_batch_bytes = (
        estimate_size_bytes(read_table(spark, data_dir, "topic_messages"))
        // REPLAY_BATCHES
        + 1
    )
    return FolderTopic(
        Folder(spark, table_path(data_dir, "topic_messages")),
        min(target_batch_bytes, bytes_per_wave(spark)),
    )


def _consume_topic(
    spark: SparkSession, data_dir: str, rules: AlertRules | None
) -> MetricStore:
    folder = scratch_folder(spark, "live-path")
    topic = _open_topic(spark, data_dir)
    store = MetricStore(folder)
    Runner(folder / "checkpoint", flush_seconds=None).run(
        partial(processor.process_topic, topic, store, rules=rules)
    )
    return store


@contextmanager
def _replay_context(
    rows: DataFrame, position: Column, cuts: Cuts = None
) -> Iterator[tuple[Replay, Runner]]:
    """Yield a replay of ``rows`` and a runner that flushes as soon as a micro-batch arrives."""
    with temporary_folder(rows.sparkSession, "replay") as folder:
        replay = Replay(rows, position, folder, cuts)
        before_batch = replay.withdraw_processed if cuts == EVERY_POSITION else None
        yield replay, Runner(
            folder / "checkpoint", flush_seconds=0, before_batch=before_batch
        )


def _read_stream_events(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "stream_events").select(
        *columns, "event_type", "event_ts", "received_at"
    )


def _arrival_micros() -> Column:
    return F.unix_micros("received_at")
