"""Match carts to purchases and detect cart abandonment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import MINUTE, is_valid_event_time
from tallyhouse.operators.frames import union_tables
from tallyhouse.operators.ordered import OrderedGroups

CART, PURCHASE = "add_to_cart", "purchase"
CART_TIMEOUT_SECONDS = 30 * MINUTE


def get_session_event_times(
    events: DataFrame, event_type: str, time_column: str
) -> DataFrame:
    """Return distinct pairs of session id and event time (as ``time_column``) for an event type. Both must be valid."""
    valid_events = events.where(
        (F.col("event_type") == event_type)
        & F.isnotnull("session_id")
        & is_valid_event_time("event_ts")
    )
    return valid_events.select(
        "session_id", F.col("event_ts").alias(time_column)
    ).distinct()


def match_carts_to_purchases(
    carts: DataFrame,
    purchases: DataFrame,
    now: float,
    timeout_seconds: int = CART_TIMEOUT_SECONDS,
) -> DataFrame:
    """Add the matching ``purchase_ts`` and a ``state`` to each cart (``session_id``, ``cart_ts``).

    A cart matches the session's first purchase between the cart time and its timeout, inclusive. An unmatched
    cart is ``abandoned`` once ``now`` is past the timeout, and ``open`` until then.

    A join would produce every cart-purchase pair in a busy session. Instead, the inputs are unioned and sorted by
    descending time in one-minute buckets, and each cart takes the nearest preceding purchase in that order.
    """
    combined = union_tables([carts, purchases], fill=True).withColumn(
        "backwards", -F.coalesce("cart_ts", "purchase_ts")
    )
    # A purchase has a null cart_ts, so it sorts before a cart with the same timestamp.
    ordered = OrderedGroups.in_time(
        combined, ["session_id"], "backwards", "cart_ts", span=MINUTE
    )
    with_next_purchase = ordered.max_before(
        "next_purchase", -F.col("purchase_ts")
    ).where("cart_ts is not null")

    deadline = F.col("cart_ts") + timeout_seconds
    next_purchase = -F.col("next_purchase")
    is_within_timeout = next_purchase <= deadline
    outcome_columns = {
        "purchase_ts": F.when(is_within_timeout, next_purchase),
        "state": F.when(is_within_timeout, "purchased")
        .when(deadline < now, "abandoned")
        .otherwise("open"),
    }
    return with_next_purchase.withColumns(outcome_columns).drop(
        "backwards", "next_purchase"
    )
