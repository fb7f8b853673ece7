"""Queries for scored data quality checks, end-to-end quality runs and table profiling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import utc
from tallyhouse.operators.frames import (
    prepend_literal_columns,
    create_local_df,
    union_tables,
)
from tallyhouse.operators.quality import checks, clipping, profiling, timeline
from tallyhouse.operators.quality.samples import sample
from tallyhouse.operators.quality.scoring import with_suite_score
from tallyhouse.operators.quality.suites import Suite, evaluate_suites
from tallyhouse.operators.warehouse.marts import build_marts
from tallyhouse.operators.warehouse.staging import stage_raw_tables
from tallyhouse.plans.loading import MonitoredTables
from tallyhouse.plans.onboarding import onboard_tables
from tallyhouse.plans.quality import QualityHistory, run_quality
from tallyhouse.queries import NOW
from tallyhouse.runtime.scratch import scratch_folder
from tallyhouse.schemas import MONITORED_TABLES
from tallyhouse.sources.suites import load_suites
from tallyhouse.sources.tables import (
    make_folder_reader,
    read_raw_tables,
    read_table,
    restrict_reader,
    select,
)

SUITES = Path(__file__).parent / "suites"
AMOUNT_BOUNDS = (0, 10_000)
ORDER_STATUSES = ("pending", "paid", "shipped", "delivered", "cancelled")
MARTS_CHECKED_AT = datetime(2024, 4, 1, 6, tzinfo=timezone.utc)
RAW_ORDERS_CHECKED_AT = datetime(2024, 4, 2, 6, tzinfo=timezone.utc)

# Schema check cases: case name -> (table, expected columns).
EXPECTED_SCHEMAS = {
    "standard": (
        "orders_drifted",
        {
            "id": "int",
            "amount": "float",
            "quantity": "int",
            "status": "string",
            "created_at": "datetime",
        },
    ),
    "changed": (
        "orders_drifted",
        {
            "id": "BIGINT",
            "amount": "int",
            "quantity": "float",
            "status": "bool",
            "created_at": "date",
            "Status": "text",
            "region": "any",
        },
    ),
    "names_only": ("orders_drifted", ["id", "coupon"]),
    "empty": ("orders_drifted", []),
    "warehouse": (
        "raw_orders",
        {
            "order_id": "number",
            "amount": "decimal",
            "order_ts": "timestamp",
            "status": "uuid",
        },
    ),
}
NULL_THRESHOLDS = {
    "id": 0.01,
    "amount": 0,
    "quantity": 0.01,
    "status": 0.01,
    "created_at": 0.01,
    "discount": 0.01,
}
RANGES = (
    {"column": "amount", "min": 0, "max": 10_000},
    {"column": "quantity", "min": 1, "threshold": 0.95},
    {"column": "status", "max": 10},
    {"column": "discount", "min": 0, "max": 1},
)
# Freshness SLAs: table -> [(timestamp column, maximum age in hours)].
ALLOWED_AGES = {
    "orders_clean": [("created_at", 48), ("updated_at", 24)],
    "orders_drifted": [
        ("created_at", 0),
        ("created_at", 24),
        ("created_at", 48),
        ("created_at", 72),
    ],
    "raw_events": [("event_ts", 24)],
}
CUSTOM_TYPES = {
    "unique_check": checks.unique_check,
    "allowed_values_check": checks.allowed_values_check,
    "row_count_check": checks.row_count_check,
}
CUSTOM_CHECKS = (
    {"type": "null_check", "column": "amount", "severity": "warning"},
    {"type": "unique_check", "column": "id", "severity": "critical"},
    {
        "type": "allowed_values_check",
        "column": "status",
        "values": ORDER_STATUSES,
        "severity": "info",
    },
    {"type": "row_count_check", "min_rows": 1_000, "severity": "High"},
    {"type": "pattern_check", "column": "status", "severity": "critical"},
)
PROFILED_TABLES = ("raw_events", "stream_events", "orders_drifted")
BOUNDED_COLUMNS = (
    ("orders_clean", "amount"),
    ("orders_drifted", "amount"),
    ("orders_drifted", "quantity"),
    ("raw_orders", "amount"),
)


def table_scan(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Read the drifted orders as of ``now`` using parameterized SQL and the table allowlist."""
    reader = restrict_reader(make_folder_reader(spark, data_dir), MONITORED_TABLES)
    return select(
        spark,
        reader,
        "select * from {orders_drifted} where (created_at > :now) is not true",
        now=utc(now),
    )


def schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing columns and type mismatches for each expected schema, without reading any rows."""
    reader = make_folder_reader(spark, data_dir)
    rows = []
    for case_name, (table, columns) in EXPECTED_SCHEMAS.items():
        result = checks.schema_check(
            checks.Target(table, reader(table).schema, NOW), {"columns": columns}
        )
        violations = result.figures["missing"], result.figures["mismatched"]
        rows.append((case_name, *violations, result.score, not any(violations)))
    schema = "case_name string, missing string, mismatched string, score double, passed boolean"
    return create_local_df(spark, rows, schema)


def null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the missing-value ratio of each column in the monitored tables against its threshold."""
    settings = [
        {"column": column, "threshold": threshold}
        for column, threshold in NULL_THRESHOLDS.items()
    ]
    results_df = _run_checks(
        spark, data_dir, "null_check", dict.fromkeys(MONITORED_TABLES, settings)
    )
    return results_df.select(
        "table_name", "column_name", "n_rows", "n_missing", "score", "passed", "detail"
    )


def range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the fraction of numeric values within bounds for each monitored column."""
    results_df = _run_checks(
        spark, data_dir, "range_check", dict.fromkeys(MONITORED_TABLES, RANGES)
    )
    return results_df.select(
        "table_name",
        "column_name",
        "n_values",
        "n_in_range",
        "score",
        "passed",
        "detail",
    )


def freshness_check(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Score the age of each table's latest row against its freshness SLAs."""
    settings = {
        table: [{"column": column, "max_age_hours": hours} for column, hours in slas]
        for table, slas in ALLOWED_AGES.items()
    }
    return _run_checks(spark, data_dir, "freshness_check", settings, now).select(
        "table_name",
        "column_name",
        F.col("sla_hours").cast("int"),
        "newest",
        "age_hours",
        "score",
        "passed",
    )


def custom_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and score registered custom checks alongside a built-in check. An unregistered check type fails."""
    suite = Suite("orders_drifted", CUSTOM_CHECKS)
    results_df = with_suite_score(
        evaluate_suites(
            spark, [suite], make_folder_reader(spark, data_dir), NOW, CUSTOM_TYPES
        )
    )
    return results_df.select(
        "check_name", "column_name", "severity", "score", "passed", "table_score"
    )


def quality_suite(
    spark: SparkSession, data_dir: str, now: datetime = RAW_ORDERS_CHECKED_AT
) -> DataFrame:
    """Run the suite configured for raw orders and return per-check results with the table score."""
    results_df = with_suite_score(
        evaluate_suites(
            spark, load_suites(SUITES / "raw"), make_folder_reader(spark, data_dir), now
        )
    )
    return results_df.select(
        "check_no",
        "check_name",
        "column_name",
        "severity",
        "score",
        "passed",
        "table_score",
    )


def quality_run(
    spark: SparkSession, data_dir: str, run_id: str = "orders", now: datetime = NOW
) -> DataFrame:
    """Run the quality suites on the monitored tables and return the results appended to the history."""
    reader = restrict_reader(make_folder_reader(spark, data_dir), MONITORED_TABLES)
    history = QualityHistory(scratch_folder(spark, "history"))
    run = run_quality(load_suites(SUITES / "orders"), reader, history, run_id, now)
    return run.results.select(
        "table_name",
        "check_name",
        "column_name",
        "severity",
        "passed",
        "score",
        "table_score",
    )


def mart_quality_scores(
    spark: SparkSession, data_dir: str, now: datetime = MARTS_CHECKED_AT
) -> DataFrame:
    """Run the quality suites on the warehouse marts and return the results appended to the history."""
    marts = build_marts(stage_raw_tables(read_raw_tables(spark, data_dir)))
    history = QualityHistory(scratch_folder(spark, "history"))
    run = run_quality(
        load_suites(SUITES / "marts"), marts.__getitem__, history, "marts", now
    )
    return run.results.select(
        "table_name", "check_name", "column_name", "score", "passed", "table_score"
    )


def daily_quality_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2026, 5, 15),
    last: date = date(2026, 6, 15),
) -> DataFrame:
    """Backfill null, range and freshness scores as of midnight on each day from ``first`` to ``last``."""
    ratio_checks = {
        "null_score": timeline.RatioCheck("amount"),
        "range_score": timeline.RatioCheck("amount", AMOUNT_BOUNDS),
    }
    orders_df = read_table(spark, data_dir, "orders_drifted")
    return timeline.score_quality_as_of(
        orders_df, "created_at", ratio_checks, first, last, max_age_hours=48
    )


def table_replace(spark: SparkSession, data_dir: str, loads: int = 2) -> DataFrame:
    """Overwrite the monitored tables ``loads`` times and return their final contents."""
    tables = MonitoredTables(scratch_folder(spark, "monitored"))
    for _ in range(loads):
        tables.replace(
            {name: read_table(spark, data_dir, name) for name in MONITORED_TABLES}
        )
    return union_tables(
        prepend_literal_columns(tables.read(name), table_name=name)
        for name in MONITORED_TABLES
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values and approximate distinct counts for every column of the event and order tables."""
    profiles = {
        table: profiling.profile_columns(read_table(spark, data_dir, table))
        for table in PROFILED_TABLES
    }
    return union_tables(
        prepend_literal_columns(profile_df, table_name=table)
        for table, profile_df in profiles.items()
    )


def robust_range_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest range-check bounds for amounts and quantities, using sigma clipping to exclude outliers."""
    samples = {
        (table, column): sample(read_table(spark, data_dir, table), column)
        for table, column in BOUNDED_COLUMNS
    }
    return clipping.compute_sigma_clipped_bounds(spark, samples)


def suite_from_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the strictest schema, null and range checks the clean orders pass, and run them on both order tables."""
    reader = make_folder_reader(spark, data_dir)
    suites_folder = scratch_folder(spark, "suites")
    return onboard_tables(
        reader,
        "orders_clean",
        ["amount", "quantity"],
        list(MONITORED_TABLES),
        suites_folder,
        NOW,
    )


def _run_checks(
    spark: SparkSession,
    data_dir: str,
    check_type: str,
    settings: Mapping[str, Sequence[checks.Settings]],
    now: datetime = NOW,
) -> DataFrame:
    suites = [
        Suite(table, [{"type": check_type, **check} for check in settings[table]])
        for table in settings
    ]
    return evaluate_suites(spark, suites, make_folder_reader(spark, data_dir), now)
