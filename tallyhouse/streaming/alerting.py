"""Generate alerts from a stream of metric updates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.times import MINUTE, epoch_seconds
from tallyhouse.operators.metrics.alerts import LOOKBACK_WINDOWS, AlertRules
from tallyhouse.operators.metrics.series import filter_by_lookback
from tallyhouse.plans.metrics import MetricStore
from tallyhouse.streaming.runner import Job, Runner


def alert_on_writes(
    writes_df: DataFrame,
    rules: AlertRules,
    store: MetricStore,
    runner: Runner,
    lookback_windows: int = LOOKBACK_WINDOWS,
    window_seconds: int = MINUTE,
) -> Job:
    """Evaluate alert rules on metrics that were within the lookback when written, and store each window's first breach.

    The alert is retained even if later writes for the same window no longer breach the rule.
    """
    recent_df = filter_by_lookback(
        writes_df, epoch_seconds("created_at"), lookback_windows, window_seconds
    )

    def write_alerts(batch_df: DataFrame, batch_name: str) -> None:
        store.insert_alerts(rules.breaches(batch_df), order=["created_at", "write_id"])

    return runner.start("alerts", recent_df, write_alerts)
