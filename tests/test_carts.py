"""Test cart tracking with late-arriving purchases, batch boundaries and mid-batch failures."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.times import DAY
from tallyhouse.operators.metrics.carts import match_carts_to_purchases
from tallyhouse.sources.replay import EVERY_POSITION, Replay
from tallyhouse.streaming.carts import CartStore, track_carts
from tallyhouse.streaming.runner import Runner
from tests.support import assert_rows, readable_only, stopping_at, stream_events


def cart(session, time, arrival=0):
    return session, "add_to_cart", float(time), arrival


def purchase(session, time, arrival=0):
    return session, "purchase", float(time), arrival


def make_heartbeat_event(arrival):
    return None, None, math.nan, arrival


def test_idle_cart_times_out_and_is_corrected_by_late_purchases(spark, folder):
    store = CartStore(folder)
    steps = [
        (cart("s", 3000, 3000), None, "open"),
        (make_heartbeat_event(4800), None, "open"),
        (make_heartbeat_event(4801), None, "abandoned"),
        (purchase("s", 4800, 3 * DAY), 4800, "purchased"),
        (purchase("s", 3000, 0), 3000, "purchased"),
    ]
    for batch_id, (event, purchase_ts, state) in enumerate(steps):
        store.apply(stream_events(spark, [event, event]), str(batch_id))
        assert_rows(store.read(), [("s", 3000, purchase_ts, state)])


def test_out_of_order_events_match_brute_force_result(spark, folder):
    rng = random.Random(5)
    events = [
        rng.choice([cart, cart, purchase])(
            rng.choice("abcde"), 600 * rng.randint(-12, 24), rng.randint(0, 9000)
        )
        for _ in range(200)
    ]
    store = CartStore(folder)
    for batch_id in range(3):
        invalid_events = [
            cart(None, 5),
            cart("a", math.nan),
            cart("a", 2e10),
            purchase("a", math.inf),
        ]
        store.apply(
            stream_events(spark, events[batch_id::3] + invalid_events), str(batch_id)
        )

    now = max(arrival for *_, arrival in events)
    expected = set()
    for session, _, cart_ts, _ in (
        event for event in events if event[1] == "add_to_cart"
    ):
        purchase_times = [
            event[2]
            for event in events
            if event[:2] == (session, "purchase") and 0 <= event[2] - cart_ts <= 1800
        ]
        state = (
            "purchased"
            if purchase_times
            else "abandoned" if now > cart_ts + 1800 else "open"
        )
        expected.add((session, cart_ts, min(purchase_times, default=None), state))
    assert {state for *_, state in expected} == {"purchased", "abandoned", "open"}
    assert_rows(store.read(), expected)


@pytest.mark.parametrize("part, step", [("table", "upsert"), ("clock", "replace")])
def test_mid_batch_failure_does_not_lose_or_duplicate_carts(spark, folder, part, step):
    events = [cart("a", 0), cart("b", 0), purchase("a", 9, 2000), cart("c", 1990, 2000)]
    replay = Replay(
        stream_events(spark, events),
        F.unix_seconds("received_at"),
        folder / "replay",
        EVERY_POSITION,
    )
    store = CartStore(folder)
    runner = Runner(folder / "checkpoint", flush_seconds=0)
    track_carts(replay.stream(), store, runner).feed(replay, [0])
    with stopping_at(getattr(store, part), step):
        track_carts(replay.stream(), store, runner).feed(replay, [1])
    with track_carts(replay.stream(), CartStore(folder), runner) as job:
        job.catch_up()
    assert_rows(
        store.read(),
        [
            ("a", 0, 9, "purchased"),
            ("b", 0, None, "abandoned"),
            ("c", 1990, None, "open"),
        ],
    )


def test_batch_reads_only_affected_partitions_and_writes_only_changed_rows(
    spark, folder
):
    store, today = CartStore(folder), 5 * DAY
    history = [
        event
        for ts in range(0, today + 1, DAY)
        for event in (cart("a", ts, ts), purchase("b", ts))
    ]
    store.apply(stream_events(spark, [*history, cart("c", today)]), "history")
    with readable_only(store.table, 0, 5 * 24), readable_only(
        store.purchases, 0, 5 * 24
    ):
        store.apply(
            stream_events(
                spark, [cart("b", 0, today), purchase("a", today + 1, today + 1)]
            ),
            "new",
        )
    assert_rows(
        store.table.read_last_batch(),
        [("b", 0, 0, "purchased"), ("a", today, today + 1, "purchased")],
    )


def test_skewed_session_is_distributed_across_tasks(spark, as_if_large):
    # Generate 128 carts per second for one hour, with a purchase at each whole second.
    carts_df = spark.range(128 * 3600).selectExpr(
        "'hot' as session_id", "id / 128 as cart_ts"
    )
    purchases_df = spark.range(3601).selectExpr(
        "'hot' as session_id", "double(id) as purchase_ts"
    )
    matched_df = match_carts_to_purchases(carts_df, purchases_df, now=0.0).withColumn(
        "task", F.spark_partition_id()
    )
    task_stats_df = matched_df.groupBy("task").agg(
        F.count("*"), F.expr("every(purchase_ts <=> ceil(cart_ts))")
    )
    _, row_counts, matches_correct = zip(*task_stats_df.collect())
    assert all(matches_correct) and sum(row_counts) == 128 * 3600
    assert max(row_counts) < sum(row_counts) / 3
