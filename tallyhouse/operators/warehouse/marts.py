"""Daily fact tables, the user dimension and related reporting metrics.

Events and orders are aggregated before any join, so very active users do not cause join skew.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.id_sets import id_bits, id_word
from tallyhouse.operators.frames import union_tables
from tallyhouse.operators.warehouse.staging import StagedTables

COMPLETED = "completed"
REVENUE = "decimal(14,2)"
GRAND_TOTAL_TYPE = "decimal(22,2)"


def total(column: Column | str, data_type: str = "long") -> Column:
    """Return the exact sum cast to ``data_type``, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0)).cast(data_type)


def completed(orders_df: DataFrame) -> DataFrame:
    """Filter to completed orders, which count as revenue. Refunds are excluded, not subtracted."""
    return orders_df.where(F.col("status") == COMPLETED)


def daily_activity(events_df: DataFrame) -> DataFrame:
    """Aggregate staged events into daily user bitmaps (``user_word``, ``user_bits``) and ``n_events`` counts."""
    by_date_and_word = events_df.groupBy(
        F.col("event_date").alias("date"), id_word("user_id").alias("user_word")
    )
    return by_date_and_word.agg(
        id_bits("user_id").alias("user_bits"), F.count("*").alias("n_events")
    )


def daily_active_users(events_df: DataFrame) -> DataFrame:
    """Count distinct users for each day that has events."""
    return (
        daily_activity(events_df)
        .groupBy("date")
        .agg(total(F.bit_count("user_bits")).alias("dau"))
    )


def revenue_by_day(orders_df: DataFrame) -> DataFrame:
    """Compute daily revenue and order counts from completed orders, omitting days with none."""
    by_date = completed(orders_df).groupBy(F.col("order_date").alias("date"))
    return by_date.agg(
        F.sum("amount").cast(REVENUE).alias("revenue"), F.count("*").alias("n_orders")
    )


def user_event_rollup(events_df: DataFrame) -> DataFrame:
    """Compute each user's event count and first and last event timestamps."""
    return events_df.groupBy("user_id").agg(
        F.count("*").alias("n_events"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
    )


def user_order_rollup(orders_df: DataFrame) -> DataFrame:
    """Compute the completed order count and lifetime revenue for each user with an order of any status."""
    is_completed = F.col("status") == COMPLETED
    return orders_df.groupBy("user_id").agg(
        F.count_if(is_completed).alias("n_completed_orders"),
        total(F.when(is_completed, F.col("amount")), REVENUE).alias("lifetime_revenue"),
    )


def dim_users(staged: StagedTables, keep_unknown: bool = False) -> DataFrame:
    """Join users to their event and order rollups. Users with no activity get zeros and null timestamps.

    With ``keep_unknown``, user IDs found only in events or orders are included with null profile columns.
    """
    join_type = "full" if keep_unknown else "left"
    return (
        staged.users.join(user_event_rollup(staged.events), "user_id", join_type)
        .join(user_order_rollup(completed(staged.orders)), "user_id", join_type)
        .fillna(0, ["n_events", "n_completed_orders", "lifetime_revenue"])
    )


MARTS: Mapping[str, Callable[[StagedTables], DataFrame]] = {
    "fct_daily_active_users": lambda staged: daily_active_users(staged.events),
    "fct_revenue_by_day": lambda staged: revenue_by_day(staged.orders),
    "dim_users": dim_users,
}


def build_marts(staged: StagedTables) -> dict[str, DataFrame]:
    """Build the three marts, keyed by published table name."""
    return {name: build(staged) for name, build in MARTS.items()}


def day_kpis(raw_tables: Mapping[str, DataFrame], day: date) -> DataFrame:
    """Compute one day's KPIs and the table row counts directly from the raw tables.

    The result is independent of all models, so it can supply the expected values for mart tests.
    """

    def filter_to_day(table: str, time_col: str) -> DataFrame:
        next_day = day + timedelta(days=1)
        return raw_tables[table].where(
            f"{time_col} >= timestamp_ntz '{day}' and {time_col} < timestamp_ntz '{next_day}'"
        )

    def count_rows(df: DataFrame) -> Column:
        return df.agg(F.count("*")).scalar()

    sales_df = completed(filter_to_day("raw_orders", "order_ts"))
    return sales_df.agg(
        total("amount", REVENUE).alias("revenue"), F.count("*").alias("n_orders")
    ).select(
        F.lit(day).alias("date"),
        count_rows(
            filter_to_day("raw_events", "event_ts")
            .select("user_id")
            .dropna()
            .distinct()
        ).alias("dau"),
        "revenue",
        "n_orders",
        count_rows(raw_tables["raw_users"]).alias("n_users"),
        count_rows(raw_tables["raw_events"]).alias("n_events"),
        count_rows(raw_tables["raw_orders"]).alias("n_orders_total"),
    )


def revenue_by_segment(dim_df: DataFrame) -> DataFrame:
    """Report users, active users, buyers and revenue by plan and country."""
    segments_df = dim_df.groupBy("plan", "country").agg(
        F.count("*").alias("n_users"),
        F.count_if(F.col("n_events") > 0).alias("n_active"),
        F.count_if(F.col("n_completed_orders") > 0).alias("n_buyers"),
        F.sum("n_completed_orders").alias("n_completed_orders"),
        total("lifetime_revenue", GRAND_TOTAL_TYPE).alias("revenue"),
    )
    return segments_df.withColumn(
        "revenue_per_user", F.col("revenue").cast("double") / F.col("n_users")
    )


def reconcile(staged: StagedTables, dim_df: DataFrame | None = None) -> DataFrame:
    """Reconcile user dimension totals with source totals, and report the amounts attributable to unknown users.

    The dimension is built from ``staged`` by default. Source totals bypass its rollups, so rollup bugs are detected.
    """
    dim_df = dim_users(staged) if dim_df is None else dim_df
    measures = {
        "events": "n_events",
        "completed_orders": "n_completed_orders",
        "revenue": "lifetime_revenue",
    }
    events_df = staged.events.selectExpr("user_id", "1 as events")
    sales_df = completed(staged.orders).selectExpr(
        "user_id", "1 as completed_orders", "amount as revenue"
    )
    per_user_df = (
        union_tables([events_df, sales_df], fill=True)
        .groupBy("user_id")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    flagged_df = per_user_df.join(
        staged.users.selectExpr("user_id", "true as known").distinct(),
        "user_id",
        "left",
    )
    dim_totals = F.struct(
        *(
            total(column, GRAND_TOTAL_TYPE).alias(name)
            for name, column in measures.items()
        )
    )

    def sum_measure(name: str) -> Column:
        unmatched = F.when(F.isnull("known"), F.col(name))
        fields = total(name, GRAND_TOTAL_TYPE).alias("all"), total(
            unmatched, GRAND_TOTAL_TYPE
        ).alias("unknown")
        return F.struct(*fields, F.count(unmatched).alias("n_users")).alias(name)

    totals_df = flagged_df.agg(*map(sum_measure, measures)).withColumn(
        "dimension", dim_df.agg(dim_totals).scalar()
    )
    stack_args = (
        f"'{name}', {name}.all, dimension.{name}, {name}.unknown, {name}.n_users"
        for name in measures
    )
    output_cols = (
        "measure, source_total, dimension_total, unknown_total, n_unknown_users"
    )
    report_df = totals_df.selectExpr(
        f"stack({len(measures)}, {', '.join(stack_args)}) as ({output_cols})"
    )
    return report_df.withColumn(
        "reconciled", F.col("source_total") == F.col("dimension_total")
    )
