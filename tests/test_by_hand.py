"""Test complex reports on small inputs against manually computed results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from tallyhouse.functions.times import DAY, HOUR
from tallyhouse.operators.frames import create_local_df
from tallyhouse.operators.metrics import series
from tallyhouse.operators.metrics.alerts import AlertRules, evaluate_alert_outcomes
from tallyhouse.operators.metrics.lateness import (
    RetentionPolicy,
    compute_retention_losses,
)
from tallyhouse.operators.quality import history
from tallyhouse.operators.quality.timeline import RatioCheck, score_quality_as_of
from tallyhouse.operators.warehouse import engagement, marts
from tallyhouse.operators.warehouse.staging import stage_raw_tables
from tests.odd_rows import VALID_RAW_TABLES
from tests.support import assert_rows, at, collect_sorted_rows, stream_events, table

MONDAY = date(2024, 1, 1)


def make_user_dates(spark, rows, date_column="event_date"):
    return create_local_df(
        spark,
        [(user_id, MONDAY + timedelta(day)) for user_id, day in rows],
        f"user_id long, {date_column} date",
    )


def results(spark, rows):
    """Build check results from (run ID, epoch seconds, table name, score) tuples; only a score of 1 passes."""
    records = [
        (0, run_id, at(ts), table_name, "c", "check", score == 1, score, "info", "")
        for run_id, ts, table_name, score in rows
    ]
    return table(spark, "check_results", records)


def make_metric_writes(spark, rows):
    """Build metric writes from (window start, metric, value, write time in epoch seconds) tuples."""
    records = [
        (n, start, start + 60, metric, value, at(write_ts))
        for n, (start, metric, value, write_ts) in enumerate(rows)
    ]
    return table(spark, "metric_writes", records)


def test_rolling_active_users(spark):
    daily_rows = collect_sorted_rows(
        engagement.rolling_active_users(
            make_user_dates(spark, [(1, 0), (1, 0), (2, 0), (1, 3), (3, 33)])
        )
    )
    actual = {(day - MONDAY).days: tuple(metrics) for day, *metrics in daily_rows}
    expected = {
        0: (2, 2, 2, 1),
        3: (1, 2, 2, 0.5),
        6: (0, 2, 2, 0),
        7: (0, 1, 2, 0),
        10: (0, 0, 2, 0),
    }
    expected |= {29: (0, 0, 2, 0), 30: (0, 0, 1, 0), 32: (0, 0, 1, 0), 33: (1, 1, 1, 1)}
    assert len(actual) == 34 and expected.items() <= actual.items()


def test_cohort_retention_ignores_activity_before_signup(spark):
    users_df = make_user_dates(spark, [(1, 0), (2, 6), (3, 7)], "signup_date")
    events_df = make_user_dates(
        spark, [(1, 1), (1, 2), (2, 5), (2, 7), (1, 13), (1, 21), (3, 6), (9, 1)]
    )
    expected = [(MONDAY, 0, 2, 1, 0.5), (MONDAY, 1, 2, 2, 1), (MONDAY, 3, 2, 1, 0.5)]
    assert_rows(engagement.cohort_retention(users_df, events_df), expected)


def test_failure_streaks(spark):
    scores_by_table = {
        "flaky": [0, 1, 0, 0, 0, 1, 1, 0, 0],
        "mended": [0, 0, 1],
        "sound": [1, 1],
        "broken": [0],
    }
    rows = [
        (f"r{n}", n, name, float(score))
        for name, scores in scores_by_table.items()
        for n, score in enumerate(scores)
    ]
    actual_df = history.failure_streaks(
        results(spark, [*rows, ("r0", 0, "broken", 1.0)])
    ).drop("column_name", "check_name")
    expected = [("flaky", 9, 6, 4, 3, 2), ("mended", 3, 2, 1, 2, 0)]
    expected += [("sound", 2, 0, 0, 0, 0), ("broken", 1, 1, 0, 1, 1)]
    assert_rows(actual_df, expected)


def test_score_regression_requires_drop_of_more_than_five_points(spark):
    rows = [
        ("a", 1, "t", 0.9),
        ("b", 2, "t", 0.85),
        ("c", 3, "other", 0.1),
        ("d", 4, "t", 0.7999),
        ("e", 4, "t", 1.0),
    ]
    assert_rows(
        history.score_regressions(results(spark, rows)),
        [("t", "d", at(4), 79.99, "b", 85)],
    )


def test_pivot_uses_max_score_for_runs_with_same_timestamp(spark):
    rows = [
        ("a", 1, "x", 0.2),
        ("a", 1, "x", 0.4),
        ("b", 1, "x", 0.25),
        ("c", 2, "y", 1.0),
        ("d", 3, "z", 1.0),
    ]
    assert_rows(
        history.pivot_score_trends(results(spark, rows), ["x", "y"]),
        [(at(1), 30, None), (at(2), None, 100)],
    )


def test_metric_gaps_span_multiple_days(spark):
    rows = [(float(start), "m", 1.0, 0) for start in (0, 60, 60, 240, 2 * DAY)] + [
        (120.0, "other", 1.0, 0)
    ]
    assert_rows(
        series.find_metric_gaps(make_metric_writes(spark, rows)),
        [("m", 120, 240, 2), ("m", 300, 2 * DAY, 2_875)],
    )


def test_latest_values_default_missing_headline_metric_to_zero(spark):
    rates = [(60.0, "events_per_minute", 3.0, 0), (0.0, "events_per_minute", 9.0, 5)]
    metrics_df = make_metric_writes(spark, [*rates, (0.0, "m", 7.0, 0)])
    alerts_df = table(
        spark,
        "alert_writes",
        [(0, ts, "m", 1.0, 0.0, "", at(0)) for ts in (60.0, 60.0, 120.0)],
    )
    expected = [
        ("events_per_minute", 60, 3, 2),
        ("conversion_rate", None, 0, 2),
        ("m", 0, 7, 2),
    ]
    assert_rows(series.get_latest_metric_values(metrics_df, alerts_df), expected)


def test_reconciliation_accounts_for_unknown_users_and_detects_incorrect_dimension(
    spark,
):
    noon = datetime(2024, 1, 11, 12)
    orphan_rows = {
        "raw_events": [
            (n, user_id, "click", noon, "s") for n, user_id in enumerate((8, 8, 9), 10)
        ],
        "raw_orders": [
            (10, 9, Decimal("-4.00"), noon, "completed"),
            (11, 7, Decimal("1.00"), noon, "placed"),
        ],
    }
    staged = stage_raw_tables(
        {
            name: table(spark, name, rows + orphan_rows.get(name, []))
            for name, rows in VALID_RAW_TABLES.items()
        }
    )
    expected_revenue = "revenue", Decimal("26.50"), Decimal("30.50"), -4, 1, False
    expected_counts = [
        ("events", 6, 3, 3, 2, False),
        ("completed_orders", 3, 2, 1, 1, False),
    ]
    assert_rows(marts.reconcile(staged), [*expected_counts, expected_revenue])

    reconciliation_df = marts.reconcile(
        staged,
        marts.dim_users(staged._replace(events=staged.events.where("event_id > 1"))),
    )
    assert_rows(
        reconciliation_df.where(
            "source_total != dimension_total + unknown_total"
        ).select("measure"),
        [("events",)],
    )


def test_backfill_scores_quality_as_of_each_midnight(spark):
    orders_df = create_local_df(
        spark,
        [(1.0, at(12 * HOUR)), (None, at(DAY))],
        "amount double, created_at timestamp",
    )
    start_date = date(1970, 1, 1)
    actual_df = score_quality_as_of(
        orders_df,
        "created_at",
        {"filled": RatioCheck("amount")},
        start_date,
        start_date + timedelta(4),
        32,
    )
    expected = [
        (0, 1, 0, 50),
        (1, 1, 1, 100),
        (2, 0.5, 1, 75),
        (2, 0.5, 0.5, 50),
        (2, 0.5, 0, 25),
    ]
    assert_rows(
        actual_df,
        [
            (start_date + timedelta(day), *metrics)
            for day, metrics in enumerate(expected)
        ],
    )


def test_alert_outcomes(spark):
    confirmed = [(0.0, "m", 9.0, 10), (0.0, "m", 8.0, 20)]
    false_alarm = [(60.0, "m", 9.0, 70), (60.0, "m", 1.0, 80)]
    missed = [(start, "m", 9.0, DAY) for start in (120.0, 180.0)]
    metrics_df = make_metric_writes(
        spark, [*confirmed, *false_alarm, *missed, (240.0, "m", 5.0, 250)]
    )
    assert_rows(
        evaluate_alert_outcomes(metrics_df, AlertRules.of(spark, {"m": ("gt", 5.0)})),
        [("m", 1, 1, 2)],
    )


def test_retention_losses(spark):
    first_flush = (300, 0)
    second_flush = (0, 1, 180, 240, 900, 300)
    events = [
        ("s", "click", float(ts), n)
        for n, timestamps in enumerate((first_flush, second_flush))
        for ts in timestamps
    ]
    actual_df = compute_retention_losses(
        stream_events(spark, events), [0, 1, 2, 5], RetentionPolicy(flush_seconds=1)
    )
    assert_rows(
        actual_df, [(0, 4, 4 / 8, 3), (1, 3, 3 / 8, 2), (2, 2, 2 / 8, 1), (5, 0, 0, 0)]
    )
