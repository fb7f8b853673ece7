"""Session analytics: splitting sessions into visits and computing the purchase funnel.

Events can be heavily skewed towards one session, so no operator here sorts a session's events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import HOUR, MINUTE, window_start
from tallyhouse.operators.keyed import skew_aware_join
from tallyhouse.operators.metrics.windows import filter_valid_events
from tallyhouse.operators.ordered import merge_spans
from tallyhouse.runtime.scratch import materialize

IDLE_TIMEOUT_SECONDS = 30 * MINUTE


def aggregate_partial_visits(
    events: DataFrame, idle_seconds: int = IDLE_TIMEOUT_SECONDS
) -> DataFrame:
    """Pre-aggregate each session's events into buckets of ``idle_seconds``, which cannot span two visits."""
    buckets = _session_events(events).groupBy(
        "session_id", window_start(F.col("event_ts"), idle_seconds).alias("at")
    )
    return buckets.agg(
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        F.count("*").alias("n_events"),
        F.count_if(F.col("event_type") == "purchase").alias("n_purchases"),
    ).drop("at")


def merge_visits(
    partial_visits: DataFrame,
    idle_seconds: int = IDLE_TIMEOUT_SECONDS,
    *extra_aggs: Column,
) -> DataFrame:
    """Merge partial or previously merged visits. A gap of more than ``idle_seconds`` starts a new visit."""
    count_aggs = (F.sum(name).alias(name) for name in ("n_events", "n_purchases"))
    return merge_spans(
        partial_visits, ["session_id"], idle_seconds, [*count_aggs, *extra_aggs]
    )


def session_funnel(events: DataFrame) -> DataFrame:
    """Count the sessions reaching each funnel step in order (start, view, cart, purchase), by hour of entry.

    The earliest start and the latest purchase give the widest interval. A session completes the funnel if and
    only if its first view after that start is no later than its last add-to-cart before that purchase.
    """
    events = _session_events(events)
    start_ts, view_ts, cart_ts, purchase_ts = map(
        _event_time_for_type, ("session_start", "page_view", "add_to_cart", "purchase")
    )
    session_bounds = (
        events.where("event_type in ('session_start', 'purchase')")
        .groupBy("session_id")
        .agg(
            F.min(start_ts).alias("entered"), F.max(purchase_ts).alias("last_purchase")
        )
        .where("entered is not null")
    )
    funnel_events = events.where(
        "event_type in ('session_start', 'page_view', 'add_to_cart')"
    )
    sessions = (
        skew_aware_join(funnel_events, materialize(session_bounds), "session_id")
        .groupBy("session_id")
        .agg(
            F.min("entered").alias("entered"),
            F.min(F.when(view_ts >= F.col("entered"), view_ts)).alias("viewed"),
            F.max(cart_ts).alias("last_cart"),
            F.max(F.when(cart_ts <= F.col("last_purchase"), cart_ts)).alias(
                "last_paid_cart"
            ),
        )
    )
    return sessions.groupBy(
        window_start(F.col("entered"), HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("n_started"),
        F.count("viewed").alias("n_viewed"),
        F.expr("count_if(last_cart >= viewed)").alias("n_carted"),
        F.expr("count_if(last_paid_cart >= viewed)").alias("n_purchased"),
    )


def _session_events(events: DataFrame) -> DataFrame:
    return (
        filter_valid_events(events)
        .where("session_id is not null")
        .select("session_id", "event_type", "event_ts")
    )


def _event_time_for_type(event_type: str) -> Column:
    return F.when(F.col("event_type") == event_type, F.col("event_ts"))
