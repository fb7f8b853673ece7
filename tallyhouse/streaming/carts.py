"""Maintain a table of cart states (purchased, abandoned or open) from the session-keyed event stream.

A stream-stream join would need a watermark, but lateness here is unbounded: a purchase may arrive before its cart,
or long after the cart was marked abandoned. Instead, carts and purchases are stored in hourly partitions, and each
batch recomputes only the partitions that its events can affect and those with carts that are timing out.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import HOUR, MICROS, is_valid_event_time, period_index
from tallyhouse.operators.frames import create_local_df, union_tables
from tallyhouse.operators.metrics.carts import (
    CART,
    CART_TIMEOUT_SECONDS,
    PURCHASE,
    get_session_event_times,
    match_carts_to_purchases,
)
from tallyhouse.runtime.files import Folder
from tallyhouse.sources.stored import InsertOnlyTable, StoredTable, UpsertTable
from tallyhouse.streaming.runner import Job, Runner

CARTS_SCHEMA = "session_id string, cart_ts double, purchase_ts double, state string"
PURCHASES_SCHEMA = "session_id string, purchase_ts double"


class CartStore:
    """Cart states keyed by session and cart time. Timeouts use stream time: the latest arrival time of any event."""

    def __init__(self, folder: Folder, patience_seconds: int = CART_TIMEOUT_SECONDS):
        self.table = UpsertTable(
            folder / "carts",
            CARTS_SCHEMA,
            ["session_id", "cart_ts"],
            period_index("cart_ts", HOUR),
        )
        self.purchases = InsertOnlyTable(
            folder / "purchases",
            PURCHASES_SCHEMA,
            ["session_id", "purchase_ts"],
            period_index("purchase_ts", HOUR),
        )
        self.clock = StoredTable(folder / "clock", "seconds double")
        self.patience_seconds = patience_seconds

    def apply(self, events_df: DataFrame, batch_name: str) -> None:
        """Upsert the carts that this batch creates, matches to a purchase or causes to time out.

        Every step is idempotent and stream time advances last, so an interruption cannot leave a timed-out cart open.
        """
        cart_hours, purchase_hours, max_arrival_time = _extent(events_df)
        previous_time = max(
            (row.seconds for row in self.clock.read().take(1)), default=-math.inf
        )
        current_time = max(previous_time, max_arrival_time)
        if purchase_hours:
            self.purchases.insert_new(
                get_session_event_times(events_df, PURCHASE, "purchase_ts"), batch_name
            )

        offsets = range(self.patience_seconds // HOUR + 2)
        hours = (
            cart_hours
            | {hour - offset for hour in purchase_hours for offset in offsets}
            | self._falling_due(previous_time, current_time)
        )
        if hours:
            purchases_df = self.purchases.read(
                partitions={hour + offset for hour in hours for offset in offsets}
            )
            states_df = match_carts_to_purchases(
                self._known_carts(events_df, hours),
                purchases_df,
                current_time,
                self.patience_seconds,
            )
            self.table.upsert(
                states_df.where("not (stored <=> struct(purchase_ts, state))"),
                batch_name,
            )
        if current_time > previous_time:
            self.clock.replace(
                create_local_df(self.clock.spark, [(current_time,)], self.clock.schema)
            )

    def read(self) -> DataFrame:
        """Read the current state of each cart."""
        return self.table.read()

    def _falling_due(self, previous_time: float, current_time: float) -> set[int]:
        """Return the hourly partitions that may contain a cart timing out between the two stream times."""
        earliest_deadlines = {
            hour: hour * HOUR + self.patience_seconds
            for hour in self.table.partitions()
        }
        return {
            hour
            for hour, deadline in earliest_deadlines.items()
            if previous_time < current_time
            and previous_time - HOUR <= deadline < current_time
        }

    def _known_carts(self, events_df: DataFrame, hours: set[int]) -> DataFrame:
        """Union and deduplicate incoming carts and existing carts in ``hours``. ``stored`` holds any existing state."""
        key = self.table.key
        existing_df = self.table.read(partitions=hours).select(
            *key, F.struct("purchase_ts", "state").alias("stored")
        )
        carts_df = union_tables(
            [existing_df, get_session_event_times(events_df, CART, "cart_ts")],
            fill=True,
        )
        return carts_df.groupBy(*key).agg(F.max("stored").alias("stored"))


def track_carts(events_df: DataFrame, store: CartStore, runner: Runner) -> Job:
    """Start a streaming job that maintains cart states across batches and restarts."""
    runner.pin(patience_seconds=store.patience_seconds)
    return runner.start("carts", events_df, store.apply)


def _extent(events_df: DataFrame) -> tuple[set[int], set[int], float]:
    """Compute the hours with carts, the hours with purchases and the latest arrival time in a single scan."""
    hour = F.when(is_valid_event_time("event_ts"), period_index("event_ts", HOUR))
    hour_aggs = (
        F.collect_set(F.when(F.col("event_type") == event_type, hour))
        for event_type in (CART, PURCHASE)
    )
    cart_hours, purchase_hours, arrival_micros = events_df.agg(
        *hour_aggs, F.max(F.unix_micros("received_at"))
    ).first()
    return (
        set(cart_hours),
        set(purchase_hours),
        -math.inf if arrival_micros is None else arrival_micros / MICROS,
    )
