"""Tests for window metrics, alerts and the batch jobs that store them."""

import math
import random

import pytest

from tallyhouse.operators.frames import create_local_df
from tallyhouse.operators.metrics import anomalies, series, windows
from tallyhouse.operators.metrics.alerts import AlertRules, group_alert_episodes
from tallyhouse.operators.metrics.lateness import audit_late_events
from tallyhouse.operators.metrics.sessions import session_funnel
from tallyhouse.plans import metrics as jobs
from tallyhouse.sources.tables import read_table
from tests.odd_rows import NOW
from tests.support import assert_rows, collect_sorted_rows, stream_events, table


def make_metrics_df(spark, *rows):
    return create_local_df(
        spark, rows, "window_start double, metric string, value double"
    ).selectExpr("*", "window_start + 60 as window_end")


def test_known_event_types_are_zero_filled(spark):
    events = stream_events(
        spark,
        [
            ("s", "page_view", 100.0, 0),
            ("s", "purchase", 119.9, 0),
            ("s", "Purchase", 60.0, 0),
        ],
    )
    counts = {
        "page_view": 1,
        "session_start": 0,
        "add_to_cart": 0,
        "purchase": 1,
        "Purchase": 1,
    }
    assert_rows(
        windows.tumbling_counts(events),
        [(60, 120, event_type, n, 3) for event_type, n in counts.items()],
    )


@pytest.mark.parametrize(
    ("size", "views", "purchases", "rate", "conversion"),
    [
        (60, 100, 10, 110, 0.1),
        (30, 4, 1, 10, 0.25),
        (120, 0, 2, 1, 0),
        (60, 1, 3, 4, 3),
    ],
)
def test_rates_scale_with_window_size_and_handle_zero_page_views(
    spark, size, views, purchases, rate, conversion
):
    events = stream_events(
        spark,
        [("s", "page_view", 1.0, 0)] * views + [("s", "purchase", 2.0, 0)] * purchases,
    )
    result = windows.window_metrics(events, [size])
    assert_rows(
        result,
        [
            (size, 0, size, "events_per_minute", rate),
            (size, 0, size, "conversion_rate", conversion),
        ],
    )


def test_window_sizes_are_validated(spark):
    with pytest.raises(ValueError, match="longer than 0"):
        windows.window_metrics(stream_events(spark, []), [60, 0])
    with pytest.raises(ValueError, match="no multiple"):
        windows.assign_sliding_windows(stream_events(spark, []), 90, 60)


@pytest.mark.parametrize(
    ("op", "breaching"), [("gt", [6]), ("ge", [5, 6]), ("lt", [4]), ("le", [4, 5])]
)
def test_comparison_operators_at_threshold(spark, op, breaching):
    metrics = make_metrics_df(
        spark,
        *((0.0, "m", value) for value in (4.0, 5.0, 6.0, math.nan)),
        (0.0, "M", 6.0),
    )
    assert_rows(
        AlertRules.of(spark, {"m": (op, 5)}).breaches(metrics).select("value"),
        zip(breaching),
    )


def test_default_alert_rules(spark):
    metrics = make_metrics_df(
        spark, (2000.0, "events_per_minute", 720.0), (70.0, "conversion_rate", 0.001)
    )
    assert_rows(
        AlertRules.of(spark).breaches(metrics).select("ts", "message"),
        [
            (2060, "events_per_minute=720.0000 breached threshold (> 300.0)"),
            (130, "conversion_rate=0.0010 breached threshold (< 0.02)"),
        ],
    )
    assert_rows(
        AlertRules.of(spark).breaches(metrics.drop("window_end")).select("ts"),
        [(2000,), (70,)],
    )


@pytest.mark.parametrize(
    "broken",
    [
        [("m", "between", 1.0)],
        [("m", "GT", 1.0)],
        [("m", "gt", None)],
        [("m", "gt", 1.0)] * 2,
    ],
)
def test_invalid_rule_raises_before_metrics_are_read(spark, broken):
    with pytest.raises(ValueError, match="'m'"):
        AlertRules(table(spark, "alert_rules", [("sound", "lt", 1.0), *broken]))


def test_alerter_rerun_inserts_no_duplicates(spark, folder):
    store = jobs.MetricStore(folder)
    rules = AlertRules.of(spark)
    first_batch = make_metrics_df(
        spark,
        (NOW - 1200.0, "events_per_minute", 400.0),
        (NOW - 1260.0, "events_per_minute", 400.0),
    )
    assert jobs.run_alerter_pass(first_batch, store, rules, NOW).count() == 1
    assert jobs.run_alerter_pass(
        make_metrics_df(spark, (NOW - 1200.0, "events_per_minute", 500.0)),
        store,
        rules,
        NOW,
    ).isEmpty()
    assert_rows(
        store.alerts.read().select("message"),
        [("events_per_minute=400.0000 breached threshold (> 300.0)",)],
    )


def test_alert_attempt_count_includes_duplicates(spark, folder, odd_data):
    store = jobs.MetricStore(folder)
    attempts = read_table(spark, odd_data, "alert_writes")
    attempt_counts = [
        jobs.apply_alert_attempts(batch, store)
        for batch in (attempts, attempts.limit(0), attempts)
    ]
    assert attempt_counts == [400, 0, 400]
    assert_rows(store.alerts.read(), series.deduplicate_alerts(attempts))


def test_backfill_is_idempotent(spark, folder):
    store = jobs.MetricStore(folder)
    events = stream_events(spark, [("s", "page_view", 1.0, 0)])
    store.upsert_metrics(
        make_metrics_df(spark, (0.0, "events_per_minute", 9.0), (0.0, "cart_rate", 0.5))
    )
    first, second = (
        jobs.backfill_metrics(events, store).drop("window_start", "window_end")
        for _ in range(2)
    )
    unchanged_row = ("cart_rate", 0.5, 0.5, "kept")
    assert_rows(
        first,
        [
            unchanged_row,
            ("events_per_minute", 1, 9, "replaced"),
            ("conversion_rate", 0, None, "inserted"),
        ],
    )
    assert_rows(
        second,
        [
            unchanged_row,
            ("events_per_minute", 1, 1, "replaced"),
            ("conversion_rate", 0, 0, "replaced"),
        ],
    )


def test_event_is_late_only_after_prior_flush(spark):
    arrivals = [(6000.0, 0), (0.0, 4.9), (4200.0, 5), (4199.0, 5), (0.0, 9_999_999)]
    audit = audit_late_events(
        stream_events(spark, [("s", "click", *arrival) for arrival in arrivals])
    )
    assert_rows(
        audit.drop("last_received_at"),
        [(6000, 1, 0), (0, 2, 1), (4200, 1, 0), (4140, 1, 1)],
    )


def test_alert_episode_can_span_multiple_days(spark):
    alerts = (
        spark.range(-100, 4_000)
        .where("id != 3500")
        .selectExpr("double(id * 60) as ts", "'m' as metric", "1d as value")
    )
    assert_rows(
        group_alert_episodes(alerts),
        [("m", -6_000, 209_940, 3_600, 1, 1), ("m", 210_060, 239_940, 499, 1, 1)],
    )


def test_session_funnel_matches_reference_implementation(spark, as_if_large):
    rng = random.Random(5)
    steps = ["session_start", "page_view", "add_to_cart", "purchase"]
    sessions = [
        [(rng.choice(steps), float(rng.randint(0, 4))) for _ in range(8)]
        for _ in range(400)
    ]
    step_counts = [0] * len(steps)
    for session in sessions:
        step_ts = -math.inf
        for i, step in enumerate(steps):
            step_ts = min(
                (
                    ts
                    for event_type, ts in session
                    if event_type == step and ts >= step_ts
                ),
                default=math.inf,
            )
            step_counts[i] += step_ts < math.inf
    events = stream_events(
        spark,
        [
            (str(n), *event, 0)
            for n, session in enumerate(sessions)
            for event in session
        ],
    )
    assert_rows(session_funnel(events), [(0, *step_counts)])


def test_blockwise_anomaly_detection_matches_sequential_ewma(spark):
    alpha, rng = 0.5, random.Random(2)
    block_size = anomalies.compute_warmup_rows(alpha)
    values = [rng.gauss(100, 5) for _ in range(3 * block_size + 7)]
    values[block_size - 1] = 1e150
    expected = [(0.0, None, False)]
    ewma = values[0]
    variance = 0.0
    for n_prior, value in enumerate(values[1:], 1):
        error = value - ewma
        expected.append(
            (
                n_prior * 60.0,
                ewma,
                n_prior >= 20 and abs(error) > 3 * math.sqrt(variance) + 1e-9,
            )
        )
        ewma = ewma + alpha * error
        variance = (1 - alpha) * (variance + alpha * error * error)
    result = anomalies.detect_anomalies(
        make_metrics_df(spark, *((n * 60.0, "m", x) for n, x in enumerate(values))),
        alpha,
    )
    assert (
        sorted(
            collect_sorted_rows(result.select("window_start", "expected", "is_anomaly"))
        )
        == expected
    )
