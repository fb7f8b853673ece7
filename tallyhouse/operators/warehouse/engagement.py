"""User engagement metrics: rolling active users, cohort retention and mergeable distinct-count sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.times import week_start
from tallyhouse.operators.warehouse.marts import total
from tallyhouse.runtime.scratch import checkpoint_to_scratch

TRAILING_DAYS = {"dau": 1, "wau": 7, "mau": 30}

# Retain 2**14 hashes (at most 128 kB per day). Counts are exact up to that many users, with 0.8% standard error above.
SKETCH_BITS = 14
DAILY_SKETCHES_SCHEMA = "date date, n_events bigint, users binary"


def rolling_active_users(events_df: DataFrame) -> DataFrame:
    """Count distinct users in the trailing 1-, 7- and 30-day windows ending on each calendar day.

    To count each user once, an active date applies only until that user's next active date. Users are
    pre-aggregated by active date and gap to their next activity, which leaves at most 30 rows per day
    to explode across the calendar.
    """
    max_window_days = max(TRAILING_DAYS.values())
    # Deduplicate to one row per user per day, which limits skew from very active users.
    user_days_df = events_df.select(
        F.col("event_date").alias("date"), "user_id"
    ).distinct()
    gap_days = F.datediff(
        F.lead("date").over(Window.partitionBy("user_id").orderBy("date")), "date"
    )
    gaps_df = user_days_df.withColumn("days", F.least(gap_days, F.lit(max_window_days)))
    intervals_df = checkpoint_to_scratch(gaps_df.groupBy("date", "days").count())
    exploded_df = intervals_df.select(
        "date", "count", F.explode(F.sequence(F.lit(0), F.col("days") - 1)).alias("age")
    )
    counts_df = exploded_df.groupBy(F.date_add("date", "age").alias("date")).agg(
        *(
            total(F.when(F.col("age") < days, F.col("count"))).alias(name)
            for name, days in TRAILING_DAYS.items()
        )
    )
    date_range_df = intervals_df.agg(
        F.min("date").alias("first"), F.max("date").alias("last")
    )
    calendar_df = date_range_df.selectExpr(
        "explode(sequence(unix_date(first), unix_date(last))) as day"
    )
    return (
        calendar_df.select(F.date_from_unix_date("day").alias("date"))
        .join(counts_df, "date", "left")
        .fillna(0)
        .withColumn("stickiness", F.try_divide("dau", "mau"))
    )


def cohort_retention(users_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Compute weekly retention for each signup-week cohort, ignoring activity before signup."""
    cohorts_df = users_df.select(
        "user_id", "signup_date", week_start("signup_date").alias("cohort_week")
    )
    cohort_sizes_df = cohorts_df.groupBy("cohort_week").agg(
        F.count("*").alias("cohort_size")
    )
    weekly_df = events_df.groupBy(
        "user_id", week_start("event_date").alias("week")
    ).agg(F.max("event_date").alias("last"))
    active_counts_df = (
        weekly_df.join(cohorts_df, "user_id")
        .where(F.col("last") >= F.col("signup_date"))
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no"),
        )
        .agg(F.count("*").alias("n_active"))
    )
    return active_counts_df.join(cohort_sizes_df, "cohort_week").selectExpr(
        "cohort_week",
        "week_no",
        "cohort_size",
        "n_active",
        "n_active / cohort_size as retention",
    )


def build_daily_sketches(events_df: DataFrame) -> DataFrame:
    """Build a theta sketch of each day's users. Duplicates and row order do not affect the estimate."""
    by_date = events_df.groupBy(F.col("event_date").alias("date"))
    return by_date.agg(
        F.count("*").alias("n_events"),
        F.theta_sketch_agg("user_id", SKETCH_BITS).alias("users"),
    )


def estimate_active_users(sketches_df: DataFrame) -> DataFrame:
    """Estimate daily, weekly and monthly active users by merging the daily sketches."""
    grains = {
        "day": F.col("date"),
        "week": week_start("date"),
        "month": F.trunc("date", "month"),
    }
    periods_df = sketches_df.withColumns(grains).unpivot(
        ["n_events", "users"], list(grains), "grain", "period_start"
    )
    return periods_df.groupBy("grain", "period_start").agg(
        F.sum("n_events").alias("n_events"),
        F.theta_sketch_estimate(F.theta_union_agg("users", SKETCH_BITS)).alias(
            "approx_users"
        ),
    )
