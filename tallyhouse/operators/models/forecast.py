"""Hourly traffic forecasting from the recent level and weekly and daily seasonality.

Spark aggregates the events to hourly counts. Estimates from those counts use medians, so the forecast
is robust to outages, traffic spikes and one-off level shifts.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame

from tallyhouse.functions.numbers import double_array_sql

HOURS_PER_WEEK = 7 * 24

# All weeks contribute, with weights that decay exponentially at this half-life.
_HALF_LIFE_WEEKS = 13
# Number of recent weeks used to estimate the current level.
_RECENT_WEEKS = 3
# Days above this multiple of their expected traffic are outliers and are excluded from the hourly profile.
_OUTLIER_FACTOR = 3


def forecast_traffic(events: DataFrame, start: date, weeks: int = 2) -> DataFrame:
    """Return forecast and actual hourly event counts from ``start``, fitting on all staged events before it."""
    # Collects one row per hour that has events.
    past_counts = _hourly_counts(
        events.where(f"event_ts < timestamp_ntz '{start}'"), start
    ).toArrow()
    week_numbers, hours_of_week = np.divmod(
        past_counts["hour_no"].to_numpy(), HOURS_PER_WEEK
    )
    active_weeks, week_indices = np.unique(week_numbers, return_inverse=True)
    history = np.zeros((len(active_weeks), HOURS_PER_WEEK))
    history[week_indices, hours_of_week] = past_counts["count"].to_numpy()
    forecast = _extrapolate(history.reshape(-1, 7, 24), weeks)

    end = start + timedelta(weeks=weeks)
    actual_events = events.where(
        f"event_ts >= timestamp_ntz '{start}' and event_ts < timestamp_ntz '{end}'"
    )
    hours = events.sparkSession.range(weeks * HOURS_PER_WEEK, numPartitions=1).toDF(
        "hour_no"
    )
    return hours.join(
        _hourly_counts(actual_events, start), "hour_no", "left"
    ).selectExpr(
        f"timestampadd(hour, hour_no, timestamp_ntz '{start}') as hour_start",
        "coalesce(count, 0) as actual_events",
        f"{double_array_sql(forecast.ravel())}[hour_no] as forecast_events",
    )


def _hourly_counts(events: DataFrame, start: date) -> DataFrame:
    hours = events.selectExpr(
        f"datediff(event_date, date '{start}') * 24L + hour(event_ts) as hour_no"
    )
    return hours.groupBy("hour_no").count()


def _extrapolate(history: np.ndarray, weeks: int) -> np.ndarray:
    """Forecast counts by week, day and hour: project each week's level, then distribute it over days and hours."""
    if not len(history):
        return np.zeros((weeks, 7, 24))
    daily_totals = history.sum(axis=2)
    weekly_totals = history.sum(axis=(1, 2))
    recency_weights = 0.5 ** (np.arange(len(history))[::-1] / _HALF_LIFE_WEEKS)
    # Downweight near-empty weeks so they have little influence even when there are many of them.
    weights = recency_weights * np.minimum(
        weekly_totals / np.median(weekly_totals[-_RECENT_WEEKS:]), 1
    )
    day_shares = _normalize_counts(
        _weighted_median(_normalize_counts(daily_totals), weights)
    )
    levels = np.median(
        daily_totals[:, day_shares > 0] / day_shares[day_shares > 0], axis=1
    )
    diffs_and_weights = np.diff(levels), np.minimum(weights[:-1], weights[1:])
    trend = _weighted_median(*diffs_and_weights) if len(levels) > _RECENT_WEEKS else 0.0
    current_level = np.median(
        [level + trend * age for age, level in enumerate(levels[::-1][:_RECENT_WEEKS])]
    )
    forecast_levels = np.maximum(current_level + trend * np.arange(1, weeks + 1), 0)
    day_weights = recency_weights[:, None] * (
        daily_totals <= _OUTLIER_FACTOR * np.outer(levels, day_shares)
    )
    return np.outer(forecast_levels, day_shares)[:, :, None] * _hour_shares(
        history * day_weights[:, :, None]
    )


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.quantile(values, 0.5, axis=0, weights=weights, method="inverted_cdf")


def _hour_shares(history: np.ndarray) -> np.ndarray:
    """Blend each weekday's hourly profile with the pooled one, weighted by reliability across odd and even weeks."""
    pooled_profile = _normalize_counts(history.sum(axis=(0, 1)))
    residuals, even_residuals, odd_residuals = (
        _normalize_counts(subset.sum(axis=0) + pooled_profile) - pooled_profile
        for subset in (history, history[::2], history[1::2])
    )
    reliability = (even_residuals * odd_residuals).sum() / (
        (residuals * residuals).sum() or 1
    )
    return pooled_profile + np.clip(reliability, 0, 1) * residuals


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    """Scale the last axis to sum to 1. All-zero counts become a uniform distribution."""
    filled = np.where(counts.any(axis=-1, keepdims=True), counts, 1)
    return filled / filled.sum(axis=-1, keepdims=True)
