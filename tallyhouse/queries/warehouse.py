"""Warehouse queries: staging models, marts, data tests, and load and refresh jobs."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.frames import prepend_literal_columns, union_tables
from tallyhouse.operators.warehouse import constraints, engagement, marts, rules
from tallyhouse.operators.warehouse.staging import (
    STAGING_MODELS,
    StagedTables,
    stage_raw_tables,
    stage_events,
    stage_orders,
    stage_users,
)
from tallyhouse.plans import catalog, loading, refresh
from tallyhouse.plans.incremental import DailyFacts, UserDimension
from tallyhouse.plans.order_history import OrderHistory
from tallyhouse.runtime.scratch import scratch_folder
from tallyhouse.sources.replay import split_into_ranges
from tallyhouse.sources.stored import ReleaseStore, UpsertTable
from tallyhouse.sources.tables import read_raw_tables, read_table

GOLDEN_DATE = date(2024, 1, 11)
KNOWN_ACTIVE_USERS = [(GOLDEN_DATE, 57), (date(2024, 2, 13), 0)]
KNOWN_REVENUE = [
    (GOLDEN_DATE, Decimal("1175.29"), 35),
    (date(2024, 2, 20), Decimal("0.00"), 0),
]
LATEST_PERIOD_START = date(2024, 3, 1)

UNIQUE_KEYS = {
    "raw_events": "event_id",
    "stream_events": "event_id",
    "orders_clean": "id",
    "orders_drifted": "id",
}

# Columns summed as control totals to verify each published relation.
_COUNT_TOTALS = {
    "fct_daily_active_users": "dau",
    "fct_revenue_by_day": "n_orders",
    "dim_users": "n_events",
}
_MONEY_TOTALS = {
    "stg_orders": "amount",
    "fct_revenue_by_day": "revenue",
    "dim_users": "lifetime_revenue",
}


def stg_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged users with normalized country and plan."""
    return stage_users(read_table(spark, data_dir, "raw_users"))


def stg_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged events with a normalized type, a trimmed session ID and an event date."""
    return stage_events(read_table(spark, data_dir, "raw_events"))


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged orders with a decimal amount, a normalized status and an order date."""
    return stage_orders(read_table(spark, data_dir, "raw_orders"))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily count of distinct users with at least one event."""
    return marts.daily_active_users(stg_events(spark, data_dir))


def revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue and order count for completed orders."""
    return marts.revenue_by_day(stg_orders(spark, data_dir))


def user_event_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count and first and last event timestamps for each user ID with events."""
    return marts.user_event_rollup(stg_events(spark, data_dir))


def user_order_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completed order count and revenue for each user ID with orders."""
    return marts.user_order_rollup(stg_orders(spark, data_dir))


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user dimension with lifetime activity and revenue."""
    return marts.dim_users(stage_raw_tables(read_raw_tables(spark, data_dir)))


def day_kpis(spark: SparkSession, data_dir: str, day: date = GOLDEN_DATE) -> DataFrame:
    """Compute one day's active users, revenue and orders from the raw tables, plus table row counts."""
    return marts.day_kpis(read_raw_tables(spark, data_dir), day)


def revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate users, activity, buyers and revenue by plan and country."""
    return marts.revenue_by_segment(dim_users(spark, data_dir))


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source totals with the user dimension and report differences due to unknown users."""
    return marts.reconcile(stage_raw_tables(read_raw_tables(spark, data_dir)))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, trailing 7-day and trailing 30-day active user counts."""
    return engagement.rolling_active_users(stg_events(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly retention rate for each signup-week cohort."""
    return engagement.cohort_retention(
        stg_users(spark, data_dir), stg_events(spark, data_dir)
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active users per day, week and month from persisted daily sketches."""
    sketches = UpsertTable(
        scratch_folder(spark, "user-sketches"),
        engagement.DAILY_SKETCHES_SCHEMA,
        ["date"],
    )
    sketches.upsert(engagement.build_daily_sketches(stg_events(spark, data_dir)))
    return engagement.estimate_active_users(sketches.read())


def check_not_null(
    spark: SparkSession, data_dir: str, table: str = "orders_drifted"
) -> DataFrame:
    """Return rows that contain nulls, with one output row per null column."""
    df = read_table(spark, data_dir, table)
    return constraints.broken_rows(
        df, {name: constraints.NotNull(name) for name in df.columns}, "column_name"
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys in the event and order tables."""

    def find_duplicate_keys(table: str, key: str) -> DataFrame:
        violations = constraints.Unique(key).violations(
            read_table(spark, data_dir, table)
        )
        return prepend_literal_columns(
            violations.selectExpr(f"string({key}) as key_value", "n_rows"),
            table_name=table,
            column_name=key,
        )

    return union_tables(
        find_duplicate_keys(table, key) for table, key in UNIQUE_KEYS.items()
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unexpected plans, event types and statuses in the raw and staging layers."""
    violation_dfs = []
    for model in STAGING_MODELS.values():
        raw_df = read_table(spark, data_dir, model.source)
        for column in rules.ACCEPTED_LABELS.keys() & raw_df.columns:
            constraint = constraints.AcceptedValues(
                column, rules.ACCEPTED_LABELS[column]
            )
            for layer, df in (("raw", raw_df), ("staging", model(raw_df))):
                violations = constraint.violations(df).withColumnRenamed(
                    column, "bad_value"
                )
                violation_dfs.append(
                    prepend_literal_columns(violations, layer=layer, column_name=column)
                )
    return union_tables(violation_dfs)


def check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return negative order amounts and negative daily revenue totals."""

    def find_negative_values(
        df: DataFrame, table: str, key: str, column: str
    ) -> DataFrame:
        violations = constraints.AcceptedRange(column, minimum=0).violations(df)
        report_df = violations.selectExpr(
            f"string({key}) as row_key",
            f"cast({column} as {marts.REVENUE}) as bad_value",
        )
        return prepend_literal_columns(report_df, table_name=table, column_name=column)

    orders = stg_orders(spark, data_dir)
    revenue_violations = find_negative_values(
        marts.revenue_by_day(orders), "fct_revenue_by_day", "date", "revenue"
    )
    return find_negative_values(orders, "stg_orders", "order_id", "amount").unionByName(
        revenue_violations
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned events and orders whose user ID has no matching user."""
    raw_tables = read_raw_tables(spark, data_dir)
    user_foreign_key = constraints.Relationship("user_id", raw_tables["raw_users"])
    child_df = union_tables(
        prepend_literal_columns(
            raw_tables[table].selectExpr(f"{key} as row_id", "user_id"),
            table_name=table,
        )
        for table, key in (("raw_events", "event_id"), ("raw_orders", "order_id"))
    )
    return user_foreign_key.violations(child_df).select(
        "table_name", "row_id", "user_id"
    )


def events_before_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that precede the user's signup date or have no matching user."""
    return constraints.events_before_signup(
        stg_users(spark, data_dir), stg_events(spark, data_dir)
    )


def assert_dau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reference dates that are missing from the mart or do not match the expected DAU."""
    return rules.known_active_users(KNOWN_ACTIVE_USERS).violations(
        daily_active_users(spark, data_dir)
    )


def assert_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reference dates that are missing from the mart or do not match the expected revenue or order count."""
    return rules.known_revenue(KNOWN_REVENUE).violations(
        revenue_by_day(spark, data_dir)
    )


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh, publishing only if all tests pass, and return the test report."""
    warehouse = refresh.Warehouse(scratch_folder(spark, "warehouse"))
    return refresh.refresh(read_raw_tables(spark, data_dir), warehouse).report


def quarantined_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh with invalid rows quarantined and return the published facts and quarantine counts per day."""
    warehouse = refresh.Warehouse(scratch_folder(spark, "warehouse"))
    result = refresh.quarantined_refresh(read_raw_tables(spark, data_dir), warehouse)
    if not result.published:
        raise RuntimeError(
            f"Tests failed despite the quarantine; see {warehouse.test_report.folder.path}"
        )
    metric_dfs = [
        warehouse.releases.read("fct_daily_active_users"),
        warehouse.releases.read("fct_revenue_by_day"),
        warehouse.quarantine("stg_events").selectExpr(
            "event_date as date", "1 as events_set_aside"
        ),
        warehouse.quarantine("stg_orders").selectExpr(
            "order_date as date", "1 as orders_set_aside"
        ),
    ]
    grouped_by_date = union_tables(metric_dfs, fill=True).groupBy("date")
    return grouped_by_date.agg(
        marts.total("dau").alias("dau"),
        marts.total("revenue", marts.REVENUE).alias("revenue"),
        *(
            marts.total(name).alias(name)
            for name in ("n_orders", "events_set_aside", "orders_set_aside")
        ),
    )


def materialize_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging views and mart tables to the catalog and return their row counts and control totals."""

    def summarize_relation(qualified_name: str) -> DataFrame:
        schema, relation = qualified_name.split(".")
        count_column = _COUNT_TOTALS.get(relation)
        money_column = _MONEY_TOTALS.get(relation)
        totals = spark.table(qualified_name).agg(
            F.count("*").alias("n_rows"),
            (marts.total(count_column) if count_column else F.lit(None)).alias(
                "count_total"
            ),
            (
                marts.total(money_column, marts.GRAND_TOTAL_TYPE)
                if money_column
                else F.lit(None)
            ).alias("money_total"),
        )
        kind = (
            "view"
            if spark.catalog.getTable(qualified_name).tableType == "VIEW"
            else "table"
        )
        return prepend_literal_columns(
            totals, schema_name=schema, relation=relation, kind=kind
        )

    raw_relations = catalog.raw_file_relations(spark, data_dir)
    published_names = catalog.materialize_layers(
        raw_relations, refresh.Warehouse(scratch_folder(spark, "warehouse"))
    )
    return union_tables(map(summarize_relation, published_names))


def raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest valid delivery of CSV extracts and return validation results for all deliveries."""
    lines = read_table(spark, data_dir, "landing_lines")
    return loading.load_deliveries(lines, ReleaseStore(scratch_folder(spark, "raw")))


def load_and_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from CSV extracts to published marts and return the test report."""
    raw_store = ReleaseStore(scratch_folder(spark, "raw"))
    loading.load_deliveries(read_table(spark, data_dir, "landing_lines"), raw_store)
    warehouse = refresh.Warehouse(scratch_folder(spark, "warehouse"))
    return refresh.refresh(loading.read_loaded_raw_tables(raw_store), warehouse).report


def landing_orders_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge deliveries in ascending order and return the latest version of each order."""
    merged_orders = loading.MergedOrders(scratch_folder(spark, "merged-orders"))
    merged_orders.merge(read_table(spark, data_dir, "landing_lines"))
    return merged_orders.read()


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 order history, with each version's validity range (delivery numbers) and end reason."""
    history = OrderHistory(scratch_folder(spark, "order-history"))
    history.update(read_table(spark, data_dir, "landing_lines"))
    return history.read()


def daily_facts_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily facts incrementally from batches of events and orders in ID order."""
    facts = DailyFacts(scratch_folder(spark, "daily-facts"))
    event_batches = split_into_ranges(stg_events(spark, data_dir), "event_id")
    order_batches = split_into_ranges(stg_orders(spark, data_dir), "order_id")
    for batch_index, (new_events, new_orders) in enumerate(
        zip(event_batches, order_batches)
    ):
        facts.apply(f"increment {batch_index}", new_events, new_orders)
    return facts.read().drop("n_events")


def dim_users_incremental(
    spark: SparkSession, data_dir: str, period_start: date = LATEST_PERIOD_START
) -> DataFrame:
    """Merge the latest period into the user dimension and return each user with their merge action."""
    staged_tables = stage_raw_tables(read_raw_tables(spark, data_dir))
    history_filters = [
        F.col(date_column) < period_start
        for date_column in ("signup_date", "event_date", "order_date")
    ]
    dimension = UserDimension(scratch_folder(spark, "dim-users"))
    dimension.merge(
        "history",
        StagedTables(
            *(
                df.where(is_history)
                for df, is_history in zip(staged_tables, history_filters)
            )
        ),
    )
    dimension.merge(
        "latest",
        StagedTables(
            *(
                df.where(~is_history)
                for df, is_history in zip(staged_tables, history_filters)
            )
        ),
    )
    return dimension.read("latest")
