"""Tests that models outperform simple baselines on holdout data and do not leak future data into training."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.frames import create_local_df
from tallyhouse.operators.models import forecast, propensity, segments
from tallyhouse.operators.models.drift_classifier import classify_drift
from tallyhouse.operators.models.evaluation import area_under_roc
from tallyhouse.operators.warehouse.staging import stage_raw_tables
from tallyhouse.queries import models
from tallyhouse.sources.tables import read_raw_tables
from tests.support import assert_rows, connect_duckdb, table


def auc(scores, labels):
    positives = labels.sum()
    return (
        (pd.Series(scores).rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def test_area_under_roc_gives_ties_half_credit(spark, as_if_large):
    rng = np.random.default_rng(1)
    labels = rng.random(900) < 0.3
    scores = rng.integers(0, 40, 900) + 9 * labels
    df = create_local_df(
        spark, zip(scores.tolist(), labels.tolist()), "score int, label boolean"
    )
    assert area_under_roc(df, "score", "label") == pytest.approx(auc(scores, labels))
    assert area_under_roc(df.where("label"), "score", "label") is None


def test_drift_classifier_outperforms_amount_baseline(spark, medium_data):
    scored = models.drift_classifier(spark, medium_data).toArrow().to_pandas()
    holdout_count_sql = """select count(*) from (from orders_clean union all from orders_drifted)
                  where floor(epoch(created_at)) % 2 = 1"""
    assert (
        len(scored)
        == connect_duckdb(medium_data).sql(holdout_count_sql).fetchall()[0][0]
    )
    is_drifted = scored.table_name == "orders_drifted"
    assert (
        auc(scored.p_drifted, is_drifted)
        > auc(scored.amount.fillna(0), is_drifted) + 0.03
    )
    assert (
        scored.groupby(["amount", "quantity", "status"], dropna=False)
        .p_drifted.nunique()
        .max()
        == 1
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_drift_classifier_is_no_worse_than_amount_baseline_on_mean_shift(spark, seed):
    rng = np.random.default_rng(seed)
    is_current = np.arange(12_000) >= 6_000
    columns = (
        rng.normal(100 + 20 * is_current, 20),
        *rng.integers(1, 9, (2, 12_000)),
        is_current,
    )
    rows = zip(range(12_000), *(column.tolist() for column in columns))
    orders = create_local_df(
        spark,
        rows,
        "id long, amount double, quantity long, status long, current boolean",
    )
    result = classify_drift(
        orders,
        F.col("current"),
        F.col("id") % 2 == 0,
        ["amount", "quantity"],
        ["status"],
    )
    assert result.auc >= auc(columns[0][1::2], is_current[1::2]) - 1e-12


def test_forecast_uses_long_term_history(spark):
    def forecast_at_3am(initial_event_hour):
        hour_offset_sql = f"24 * id + if(id < 28, {initial_event_hour}, 12)"
        events = spark.range(52 * 7).selectExpr(
            f"timestampadd(hour, {hour_offset_sql}, timestamp_ntz '2023-01-02') as event_ts"
        )
        result = forecast.forecast_traffic(
            events.selectExpr("*", "date(event_ts) as event_date"), date(2024, 1, 1)
        )
        return result.where("hour(hour_start) = 3").first().forecast_events

    assert forecast_at_3am(3) > forecast_at_3am(12) == 0


def test_forecast_outperforms_seasonal_naive_and_mean_baselines(spark, medium_data):
    predictions = (
        models.traffic_forecast(spark, medium_data)
        .toArrow()
        .to_pandas()
        .sort_values("hour_start")
    )
    timestamps = (
        connect_duckdb(medium_data).sql("select event_ts from raw_events").df().event_ts
    )
    counts = (
        timestamps.dt.floor("h")
        .value_counts()
        .reindex(pd.date_range("2024-03-11", periods=504, freq="h"), fill_value=0)
    )
    last_week = counts.to_numpy()[:168]
    actual = counts.to_numpy()[168:]
    assert list(predictions.hour_start) == list(counts.index[168:]) and list(
        predictions.actual_events
    ) == list(actual)
    errors = [
        np.mean((predicted - actual) ** 2)
        for predicted in (
            predictions.forecast_events,
            np.tile(last_week, 2),
            last_week.mean(),
        )
    ]
    assert errors[0] < min(errors[1:])


def test_forecast_is_robust_to_spike_and_isolated_old_event(spark):
    steady_df = spark.range(28 * 24).selectExpr(
        "timestampadd(hour, id, timestamp_ntz '2024-01-01') as event_ts"
    )
    spike_df = spark.range(5_000).selectExpr("timestamp_ntz '2024-01-27 09:00:00'")
    old_event_df = spark.range(1).selectExpr("timestamp_ntz '2023-06-01'")
    events = (
        steady_df.union(spike_df)
        .union(old_event_df)
        .selectExpr("event_ts", "date(event_ts) as event_date")
    )
    assert_rows(
        forecast.forecast_traffic(events, date(2024, 1, 29), weeks=1).select(
            "forecast_events"
        ),
        [(1,)] * 168,
    )


@pytest.mark.parametrize(
    "hourly_rate",
    [
        pytest.param(
            lambda day, hour: np.where(day % 7 == 5, 120, 20), id="busy Saturdays"
        ),
        pytest.param(lambda day, hour: np.where(day > 41, 60, 20) + hour, id="a step"),
        pytest.param(
            lambda day, hour: (20 + day) * (1 + hour / 12), id="steady growth"
        ),
        pytest.param(
            lambda day, hour: 3 * np.where(day % 7 < 5, hour, 23 - hour),
            id="other hours at weekends",
        ),
    ],
)
def test_forecast_outperforms_seasonal_naive_across_traffic_patterns(
    spark, hourly_rate
):
    counts = np.random.default_rng(1).poisson(
        hourly_rate(*np.divmod(np.arange(91 * 24), 24))
    )
    events = create_local_df(
        spark, enumerate(counts.tolist()), "hour int, n int"
    ).selectExpr(
        "timestampadd(hour, hour, timestamp_ntz '2024-01-01') as event_ts",
        "explode(array_repeat(1, n))",
    )
    predictions = forecast.forecast_traffic(
        events.selectExpr("*", "date(event_ts) as event_date"), date(2024, 3, 18)
    )
    mse = np.mean(
        [
            (row.forecast_events - row.actual_events) ** 2
            for row in predictions.collect()
        ]
    )
    assert mse < np.mean((np.tile(counts[-504:-336], 2) - counts[-336:]) ** 2)


@pytest.mark.parametrize(("history_days", "daily_rate"), [(430, 0.002), (28, 0.01)])
def test_propensity_learns_from_long_and_short_histories(
    spark, history_days, daily_rate
):
    cutoff, n_users = datetime(2024, 3, 4), 2_000
    rates = np.where(np.arange(n_users) % 4, daily_rate, 10 * daily_rate)
    has_order = (
        np.random.default_rng(2).random((n_users, history_days + 28)) < rates[:, None]
    )
    history_start = cutoff - timedelta(days=history_days)
    orders = [
        (n, user_id, Decimal("1.00"), history_start + timedelta(days=day), "completed")
        for n, (user_id, day) in enumerate(np.argwhere(has_order).tolist())
    ]
    users = [
        (user_id, history_start.date(), "se", "free") for user_id in range(n_users)
    ]
    raw = {"raw_users": users, "raw_events": [], "raw_orders": orders}
    staged = stage_raw_tables(
        {name: table(spark, name, rows) for name, rows in raw.items()}
    )
    scored = (
        propensity.predict_purchase_propensity(staged, cutoff.date())
        .orderBy("user_id")
        .toArrow()
        .to_pandas()
    )
    assert (
        auc(scored.p_buy, scored.bought)
        >= auc(has_order[:, :history_days].sum(1), scored.bought) - 0.01
    )
    assert np.mean((scored.p_buy - scored.bought) ** 2) < scored.bought.var(ddof=0)


def test_propensity_outperforms_order_count_baseline(spark, medium_data):
    scored = (
        models.purchase_propensity(spark, medium_data)
        .toArrow()
        .to_pandas()
        .sort_values("user_id", ignore_index=True)
    )
    ground_truth = (
        connect_duckdb(medium_data)
        .sql("""select user_id, count(*) filter (order_ts < '2024-03-04') as earlier,
                  count(*) filter (order_ts >= '2024-03-04' and order_ts < '2024-04-01') > 0 as bought
           from raw_users left join (from raw_orders where lower(trim(status, ' ')) = 'completed') using (user_id)
           where signup_date < '2024-03-04' group by 1 order by 1""")
        .df()
    )
    assert list(scored.user_id) == list(ground_truth.user_id) and list(
        scored.bought
    ) == list(ground_truth.bought)
    assert auc(scored.p_buy, ground_truth.bought) > auc(
        ground_truth.earlier, ground_truth.bought
    )
    assert np.mean((scored.p_buy - ground_truth.bought) ** 2) < ground_truth.bought.var(
        ddof=0
    )


def test_forecast_and_propensity_do_not_leak_future_data(spark, small_data):
    staged = stage_raw_tables(read_raw_tables(spark, small_data))
    cutoff = date(2024, 3, 4)
    pre_cutoff = staged._replace(
        events=staged.events.where(f"event_date < '{cutoff}'"),
        orders=staged.orders.where(f"order_date < '{cutoff}'"),
    )
    assert_rows(
        *(
            propensity.predict_purchase_propensity(tables, cutoff).drop("bought")
            for tables in (staged, pre_cutoff)
        )
    )
    assert_rows(
        *(
            forecast.forecast_traffic(tables.events, cutoff).drop("actual_events")
            for tables in (staged, pre_cutoff)
        )
    )


@pytest.mark.parametrize("data", ["medium_data", "small_data", "odd_data"])
def test_segments_converge_with_inertia_no_higher_than_activity_quintiles(
    request, spark, data
):
    segmented = models.user_segments(spark, request.getfixturevalue(data))
    users = segmented.toArrow().to_pandas().sort_values(["n_events", "user_id"])
    points = np.log1p(users[list(segments.MEASURES)].to_numpy(float).clip(0))
    points = (points - points.mean(0)) / points.std(0)
    assert set(users.segment) == set(range(5))
    distances = np.stack(
        [((points - points[users.segment == n].mean(0)) ** 2).sum(1) for n in range(5)],
        1,
    )
    assigned_distances = distances[np.arange(len(users)), users.segment]
    assert np.mean(assigned_distances <= distances.min(1) + 1e-12) >= 0.99
    assert assigned_distances.sum() <= sum(
        ((group - group.mean(0)) ** 2).sum() for group in np.array_split(points, 5)
    )


def segment_users_by_events(spark, event_counts):
    schema = "user_id long, n_events long, n_completed_orders long, lifetime_revenue decimal(14,2)"
    dim_users = create_local_df(
        spark,
        [(n, count, 1, Decimal("-1.00")) for n, count in enumerate(event_counts)],
        schema,
    )
    return segments.segment_users(dim_users).collect()


@pytest.mark.parametrize("n_points", [1, 3, 5, 6])
def test_rare_points_form_separate_segments(spark, n_points):
    event_counts = [0] * 500 + [1_000 + n for n in range(n_points - 1)]
    assert {
        user.segment for user in segment_users_by_events(spark, event_counts)
    } == set(range(min(n_points, 5)))


def test_segmentation_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(segments, "_MAX_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        segment_users_by_events(spark, range(50))


def test_outliers_do_not_cause_large_clusters_to_merge(spark):
    users = segment_users_by_events(spark, [0, 1, 3, 7, 15] * 1_000 + [40, 90, 200])
    assert {
        (user.n_events, user.segment) for user in users if user.n_events < 40
    } == set(zip([0, 1, 3, 7, 15], range(5)))


@pytest.mark.parametrize("data", ["odd_data", "empty_data"])
def test_predictions_are_within_bounds_on_edge_case_and_empty_tables(
    request, spark, data
):
    data_dir = request.getfixturevalue(data)
    assert all(
        0 <= row.p_drifted <= 1
        for row in models.drift_classifier(spark, data_dir).collect()
    )
    assert all(
        0 <= row.p_buy <= 1
        for row in models.purchase_propensity(spark, data_dir).collect()
    )
    assert all(
        0 <= row.segment < 5 for row in models.user_segments(spark, data_dir).collect()
    )
    predictions = models.traffic_forecast(spark, data_dir).collect()
    assert len(predictions) == 336 and all(
        0 <= row.forecast_events < np.inf for row in predictions
    )
