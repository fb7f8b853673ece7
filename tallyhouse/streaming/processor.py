"""Compute windowed metrics from a stream. Each micro-batch upserts the changed windows, including open ones.

Jobs over decoded events keep their running counts in Spark's state store. The job over raw messages also writes
rejected records. A streaming aggregation cannot produce that second output, so the job keeps its counts in a table.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import MINUTE
from tallyhouse.operators.metrics import messages, windows
from tallyhouse.operators.metrics.alerts import AlertRules
from tallyhouse.plans.metrics import MetricStore, WindowCounts
from tallyhouse.runtime.files import Folder
from tallyhouse.runtime.scratch import cached
from tallyhouse.sources.stored import StoredTable, UpsertTable
from tallyhouse.sources.topics import Topic
from tallyhouse.streaming.retention import get_latest_window_start
from tallyhouse.streaming.runner import Job, Runner

MAX_CLOCK_LEAD_SECONDS = 10 * MINUTE


def process_topic(
    topic: Topic,
    store: MetricStore,
    runner: Runner,
    window_seconds: int = MINUTE,
    retention_windows: int | None = None,
    rules: AlertRules | None = None,
) -> Job:
    """Start a streaming job that computes metrics from topic messages and stores alerts if ``rules`` is set.

    Each message is decoded once, then either counted or written to the rejects table. Counts are stored alongside the
    checkpoint. Without ``retention_windows``, late events are always accepted. With it, events more than that many
    windows behind the latest are rejected as late. Events timestamped well after their arrival are then also rejected
    as premature, because a single one would close every window up to its own.
    """
    if retention_windows is not None and not topic.keeps_order:
        raise ValueError(
            "This topic's batches come out of order, so a retention would drop timely events"
        )
    counts = WindowCounts(runner.checkpoint / "window-counts")

    def classify_messages(batch_df: DataFrame, batch_id: str) -> DataFrame:
        if retention_windows is None:
            return messages.decode_events(batch_df)
        latest_start = get_latest_window_start(
            counts.read(batch_id, partitions=sorted(counts.partitions(batch_id))[-1:])
        )
        is_late = F.col("event_ts") < latest_start - retention_windows * window_seconds
        decoded_df = messages.decode_events(batch_df, MAX_CLOCK_LEAD_SECONDS)
        return decoded_df.withColumn(
            "outcome", F.when(is_late, messages.LATE).otherwise(F.col("outcome"))
        )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        reject_col = F.when(
            F.col("outcome") != messages.EVENT, F.struct(*store.rejects.schema.names)
        )
        with cached(
            classify_messages(batch_df, batch_id).select(
                "event_type", "event_ts", reject_col.alias("reject")
            )
        ) as decoded_df:
            store.rejects.append_if_any(
                decoded_df.where("reject is not null").select("reject.*"), batch_id
            )
            updated_counts_df = counts.add(
                decoded_df.where("reject is null"), window_seconds, batch_id
            )
        _store_and_alert(
            store, rules, windows.counts_to_metrics(updated_counts_df, window_seconds)
        )

    stream_df = topic.subscribe()
    runner.pin(window_seconds=window_seconds)
    return runner.start("messages", stream_df, process_batch)


def archive_topic(topic: Topic, archive: StoredTable, runner: Runner) -> Job:
    """Archive each raw message exactly once, so metrics can be rebuilt after the broker's retention expires."""
    return runner.start("archive", topic.subscribe(), archive.append)


def process_events(
    events_df: DataFrame,
    store: MetricStore,
    runner: Runner,
    window_seconds: int = MINUTE,
    retention_windows: int | None = None,
    rules: AlertRules | None = None,
) -> Job:
    """Maintain tumbling-window metrics and, if ``rules`` is set, store each window's first breach.

    Without ``retention_windows``, late events are always accepted, at the cost of three counters of state per window.
    With it, a watermark evicts windows more than that many behind the latest and drops their events.
    """
    windowed_df = windows.assign_windows(events_df, window_seconds)
    windowed_df = windowed_df.withColumn("ends_at", F.timestamp_seconds("window_end"))
    if retention_windows is not None:
        # The watermark evicts windows ending at or before it, so add one window to keep the oldest retained one.
        windowed_df = windowed_df.withWatermark(
            "ends_at", f"{(retention_windows + 1) * window_seconds} seconds"
        )
    counts_df = windowed_df.groupBy("ends_at", "window_start").agg(
        *windows.event_count_aggs()
    )
    runner.pin(window_seconds=window_seconds, keeps_all=retention_windows is None)
    metrics_df = windows.counts_to_metrics(counts_df, window_seconds)
    return runner.upsert("metrics", metrics_df, partial(_store_and_alert, store, rules))


def process_sliding_windows(
    events_df: DataFrame,
    store: MetricStore,
    runner: Runner,
    window_seconds: int = 5 * MINUTE,
    slide_seconds: int = MINUTE,
) -> Job:
    """Maintain sliding-window metrics, which give smoother rates than one-minute windows."""
    windowed_df = windows.assign_sliding_windows(
        events_df, window_seconds, slide_seconds
    )
    metrics_df = windows.counts_to_metrics(
        windowed_df.groupBy("window_start").agg(*windows.event_count_aggs()),
        window_seconds,
    )
    runner.pin(window_seconds=window_seconds, slide_seconds=slide_seconds)
    return runner.upsert("sliding-metrics", metrics_df, store.upsert_metrics)


def open_window_counts_table(folder: Folder) -> UpsertTable:
    """Open the table that ``count_by_type`` maintains."""
    count_fields = ", ".join(
        f"{name} bigint" for name in ("total", *windows.EVENT_TYPES, "n_other")
    )
    return UpsertTable(
        folder,
        f"window_start double, window_end double, {count_fields}",
        ["window_start"],
    )


def count_by_type(
    events_df: DataFrame,
    table: UpsertTable,
    runner: Runner,
    window_seconds: int = MINUTE,
) -> Job:
    """Maintain per-window counts by event type. A late event updates its event-time window."""
    counts_df = windows.count_by_known_type(events_df, window_seconds)
    runner.pin(window_seconds=window_seconds)
    return runner.upsert("counts", counts_df, table.upsert)


def _store_and_alert(
    store: MetricStore, rules: AlertRules | None, metrics: DataFrame
) -> None:
    upserted_df = store.upsert_metrics(metrics)
    if rules:
        store.insert_alerts(rules.breaches(upserted_df))
