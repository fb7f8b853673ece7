"""Metric and alert tables, and the batch jobs that write to them."""

from __future__ import annotations

import logging
import math
import sys
from collections.abc import Container, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import DAY, MINUTE, period_index
from tallyhouse.operators.keyed import first_per_key, last_per_key
from tallyhouse.operators.metrics import messages, series, windows
from tallyhouse.operators.metrics.alerts import LOOKBACK_WINDOWS, AlertRules
from tallyhouse.runtime.files import Folder
from tallyhouse.schemas import MESSAGES_SCHEMA
from tallyhouse.sources.stored import (
    InsertOnlyTable,
    ReleaseStore,
    StoredTable,
    UpsertTable,
)

METRICS_SCHEMA = "window_start double, metric string, window_end double, value double, created_at timestamp"
ALERTS_SCHEMA = "ts double, metric string, value double, threshold double, message string, created_at timestamp"
REJECTS_SCHEMA = f"{MESSAGES_SCHEMA}, outcome string"

log = logging.getLogger(__name__)


class MetricStore:
    """Tables for the streaming pipeline: metrics (last write wins), alerts (first write wins) and rejected messages."""

    def __init__(self, folder: Folder):
        self.metrics = UpsertTable(
            folder / "metrics",
            METRICS_SCHEMA,
            series.METRIC_KEY,
            period_index("window_start", DAY),
        )
        self.alerts = InsertOnlyTable(
            folder / "alerts", ALERTS_SCHEMA, series.ALERT_KEY, period_index("ts", DAY)
        )
        self.rejects = StoredTable(folder / "rejects", REJECTS_SCHEMA)

    def metrics_since(self, epoch_seconds: float) -> DataFrame:
        """Read metrics from the day containing ``epoch_seconds`` onward, pruning earlier partitions."""
        return self.metrics.read(
            partitions=range(math.floor(epoch_seconds / DAY), sys.maxsize)
        )

    def upsert_metrics(self, metrics_df: DataFrame) -> DataFrame:
        """Upsert one row per window and metric, and return the rows as stored."""
        return self.metrics.upsert(_with_created_at(metrics_df))

    def insert_alerts(
        self,
        alerts_df: DataFrame,
        order: Sequence[str] = (),
        days: Container[int] | None = None,
    ) -> DataFrame:
        """Insert and return alerts that are not yet stored. If given, ``order`` selects the first row per key.

        If given, ``days`` must include the day partition of every alert.
        """
        candidates_df = (
            first_per_key(alerts_df, series.ALERT_KEY, order) if order else alerts_df
        )
        return self.alerts.insert_new(_with_created_at(candidates_df), partitions=days)

    def describe(self) -> str:
        """Return a summary of whether the metrics and alerts tables contain any rows."""
        tables = {"metrics": self.metrics, "alerts": self.alerts}
        return "; ".join(
            f"{name} written: {'no' if table.is_empty() else 'yes'}"
            for name, table in tables.items()
        )


class WindowCounts(UpsertTable):
    """Running event counts by window. Each batch reads and writes only the day partitions it affects."""

    def __init__(self, folder: Folder):
        schema = f"window_start double, {windows.COUNT_FIELDS}"
        super().__init__(
            folder, schema, ["window_start"], period_index("window_start", DAY)
        )

    def add(
        self, events_df: DataFrame, window_seconds: int, batch_id: str
    ) -> DataFrame:
        """Add a batch of events and return the updated counts for its windows. Idempotent per ``batch_id``."""

        def merge_counts(new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
            return (
                new_df.unionByName(existing_df)
                .groupBy("window_start")
                .agg(*windows.count_rollup_aggs())
            )

        return self.merge(
            windows.window_counts(events_df, window_seconds).drop("window_end"),
            merge_counts,
            batch_id,
        )


def apply_alert_attempts(attempts_df: DataFrame, store: MetricStore) -> int:
    """Insert a batch of logged alert attempts. Returns the number attempted, not the number inserted."""
    store.insert_alerts(series.deduplicate_alerts(attempts_df))
    attempt_count = attempts_df.count()
    log.info("Attempted to insert %d alerts", attempt_count)
    return attempt_count


def run_alerter_pass(
    metrics_df: DataFrame,
    store: MetricStore,
    rules: AlertRules,
    now: float,
    lookback_windows: int = LOOKBACK_WINDOWS,
    window_seconds: int = MINUTE,
) -> DataFrame:
    """Evaluate the alert rules on recent windows, store each breach once, and return the new alerts.

    If windows of different sizes breach with the same metric and end time, only the shortest is kept.
    """
    breaches_df = rules.breaches(
        series.filter_by_lookback(metrics_df, now, lookback_windows, window_seconds)
    )
    return store.insert_alerts(
        last_per_key(breaches_df, series.ALERT_KEY, ["window_start"])
    )


def backfill_metrics(
    events_df: DataFrame, store: MetricStore, window_seconds: int = MINUTE
) -> DataFrame:
    """Recompute and upsert metrics from stored events. Returns the full table with each row's ``merge_action``."""
    key_cols = list(series.METRIC_KEY)
    previous_df = store.metrics.read().selectExpr(*key_cols, "value as old_value")
    recomputed_df = store.upsert_metrics(
        windows.window_metrics(events_df, [window_seconds])
    )
    action_sql = "case when recomputed is null then 'kept' when old_value is null then 'inserted' else 'replaced' end"
    return (
        store.metrics.read()
        .join(previous_df, key_cols, "left")
        .join(
            recomputed_df.selectExpr(*key_cols, "true as recomputed"), key_cols, "left"
        )
        .selectExpr(
            *key_cols,
            "window_end",
            "value",
            "old_value",
            f"{action_sql} as merge_action",
        )
    )


def decode_and_store_messages(
    messages_df: DataFrame, target: ReleaseStore
) -> tuple[DataFrame, DataFrame]:
    """Decode and store messages, and return the stored typed events and the rejects with their original bytes.

    Both outputs come from a single partitioned write, so each message is parsed only once.
    """
    is_rejected = F.col("outcome") != messages.EVENT
    raw_cols = {
        name: F.when(is_rejected, F.col(name)) for name in ("msg_key", "msg_value")
    }
    decoded_df = messages.decode_events(messages_df).withColumns(
        {**raw_cols, "rejected": is_rejected.cast("int")}
    )
    stored_df = target.publish({"decoded": decoded_df}, partition_by=["rejected"])[
        "decoded"
    ].drop("rejected")
    return messages.get_valid_events(stored_df), messages.get_rejected_messages(
        stored_df
    )


def _with_created_at(df: DataFrame) -> DataFrame:
    """Add ``created_at`` with the current timestamp unless the column already exists, as in rows from a log."""
    return (
        df
        if "created_at" in df.columns
        else df.withColumn("created_at", F.current_timestamp())
    )
