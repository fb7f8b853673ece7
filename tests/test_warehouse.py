"""Tests for constraints and warehouse job output after a success, a failure and a rerun."""

import os
from datetime import date
from decimal import Decimal

import pytest
from tallyhouse.operators.warehouse import marts
from tallyhouse.operators.warehouse.landing import parse_lines, validate_deliveries
from tallyhouse.operators.warehouse.staging import (
    StagedTables,
    stage_raw_tables,
    stage_users,
)
from tallyhouse.plans import catalog, loading
from tallyhouse.plans.incremental import DailyFacts, UserDimension
from tallyhouse.queries import warehouse as queries
from tallyhouse.sources.stored import ReleaseStore
from tallyhouse.sources.tables import read_raw_tables, read_table
from tests.odd_rows import DAY, VALID_RAW_TABLES
from tests.support import (
    assert_rows,
    with_scan_counter,
    connect_duckdb,
    collect_sorted_rows,
    stopping_at,
    table,
)


def make_raw_tables(spark, **extra_rows):
    return {
        name: table(spark, name, rows + extra_rows.get(name, []))
        for name, rows in VALID_RAW_TABLES.items()
    }


def failed_tests(result):
    return collect_sorted_rows(
        result.report.where("not passed").select("table_name", "test_name", "failures")
    )


def test_staging_trims_only_spaces_and_is_idempotent(spark):
    staged = stage_users(
        table(
            spark,
            "raw_users",
            [(1, DAY, " ÖSTERREICH ", "\tPRO\xa0"), (2, DAY, "  ", "A B")],
        )
    )
    assert_rows(staged, [(1, DAY, "österreich", "\tpro\xa0"), (2, DAY, "", "a b")])
    assert_rows(stage_users(staged), staged)


def test_lowercasing_is_locale_independent(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale("tr", "TR"))
    try:
        assert_rows(
            stage_users(table(spark, "raw_users", [(1, DAY, "ÖSTERREICH", "I")])),
            [(1, DAY, "österreich", "i")],
        )
    finally:
        locale.setDefault(original_locale)


def test_inactive_user_has_zero_totals_and_null_timestamps(spark):
    inactive_user = marts.dim_users(stage_raw_tables(make_raw_tables(spark))).where(
        "user_id = 3"
    )
    assert_rows(
        inactive_user, [(3, DAY, "jp", "enterprise", 0, None, None, 0, Decimal("0.00"))]
    )


def test_rejected_delivery_leaves_loaded_tables_unchanged(spark, folder, odd_data):
    lines = read_table(spark, odd_data, "landing_lines")
    raw_store = ReleaseStore(folder)

    def load_and_count_rows(delivery_no):
        loading.load_deliveries(lines.where(f"delivery_no = {delivery_no}"), raw_store)
        return [df.count() for df in loading.read_loaded_raw_tables(raw_store).values()]

    assert [load_and_count_rows(delivery_no) for delivery_no in (9, 1, 5, 2, 2)] == [
        [0, 0, 0],
        [2, 2, 2],
        [2, 2, 2],
        [1, 2, 2],
        [1, 2, 2],
    ]
    assert_rows(
        loading.read_loaded_raw_tables(raw_store)["raw_users"],
        [(2, date(2024, 2, 29), " se ", "Pro")],
    )


def test_line_with_null_target_table_rejects_delivery(spark):
    lines = table(
        spark,
        "landing_lines",
        [(1, 1, "raw_users", "1,2024-01-01,SE,free"), (2, 1, None, "1")],
    )
    report = validate_deliveries(lines).select("target_table", "n_bad", "accepted")
    assert_rows(report, [("raw_users", 0, False), (None, 1, False)])


def test_malformed_lines_have_rejection_reason(spark):
    # Synthetic lines, deliberately malformed for this test.
    expected_reasons = {
        None: "null_line",
        "1,2": "wrong_field_count",
        "1,,3,2024-01-01 00:00:00,x": "empty_field",
        "+1,2,3,2024-01-01 00:00:00,x": "invalid_order_id",
        "1,2,3e2,2024-01-01 00:00:00,x": "invalid_amount",
        "1,2,3,2024-01-01 23:59:60,x": "invalid_order_ts",
        "1,2,3,2024-01-01 23:59:59,x": None,
    }
    lines = table(
        spark,
        "landing_lines",
        [(n, 1, "raw_orders", line) for n, line in enumerate(expected_reasons)],
    )
    assert_rows(
        parse_lines(lines, "raw_orders").select("csv_line", "reason"),
        expected_reasons.items(),
    )


def test_merging_single_deliveries_is_idempotent_and_order_independent(
    spark, folder, odd_data
):
    lines = read_table(spark, odd_data, "landing_lines")
    merged = loading.MergedOrders(folder)
    for delivery_no in (2, 5, 9, 1, 9, 2):
        merged.merge(lines.where(f"delivery_no = {delivery_no}"))
    assert_rows(merged.read(), queries.landing_orders_merge(spark, odd_data))
    assert merged.quarantine.read().count() == 6


def test_long_backlog_commits_per_delivery_and_scans_input_once(spark, folder):
    lines = [
        (n, n, "raw_orders", f"{n % 30},1,{n},2024-01-01 00:00:00,placed")
        for n in range(40)
    ]
    merged = loading.MergedOrders(folder)
    instrumented_lines, get_scan_count = with_scan_counter(
        table(spark, "landing_lines", lines)
    )
    merged.merge(instrumented_lines)
    actual = merged.read().select("order_id", "first_delivery_no", "last_delivery_no")
    assert_rows(actual, [(n, n, n + 30 if n < 10 else n) for n in range(30)])
    # Expect 40 delivery commits plus one compaction commit.
    assert merged.orders.commits.newest().sequence == 41 and get_scan_count() == 1


def test_incremental_load_recovers_after_crash_and_rewrites_only_affected_dates(
    spark, folder, odd_data
):
    staged = stage_raw_tables(read_raw_tables(spark, odd_data))
    is_late = "event_date = date '2024-01-11' and event_id % 2 = 0"
    DailyFacts(folder).apply(
        "bulk", staged.events.where(f"not ({is_late})"), staged.orders
    )

    interrupted_facts = DailyFacts(folder)
    with stopping_at(interrupted_facts.summary, "upsert"):
        interrupted_facts.apply("late", staged.events.where(is_late))
    facts = DailyFacts(folder)
    previous_files = set(facts.read().inputFiles())
    for _ in range(2):
        facts.apply("late", staged.events.where(is_late))

    assert_rows(
        facts.read().drop("n_events"), queries.daily_facts_incremental(spark, odd_data)
    )
    assert_rows(
        spark.read.parquet(*set(facts.read().inputFiles()) - previous_files).select(
            "date"
        ),
        [(DAY,)],
    )


def test_user_dimension_merge_handles_late_arriving_users_and_is_idempotent(
    spark, folder
):
    staged = stage_raw_tables(make_raw_tables(spark))
    dimension = UserDimension(folder)
    dimension.merge("activity", staged._replace(users=staged.users.limit(0)))
    assert dimension.read("activity").isEmpty()
    for _ in range(2):
        dimension.merge(
            "users",
            StagedTables(staged.users, staged.events.limit(0), staged.orders.limit(0)),
        )
        dimension.merge("activity", staged)
    assert_rows(
        dimension.read("users"), marts.dim_users(staged).selectExpr("*", "'inserted'")
    )


def test_replacing_monitored_tables_overwrites_data_and_validates_names(
    spark, folder, odd_data
):
    tables = loading.MonitoredTables(folder)
    orders = read_table(spark, odd_data, "orders_clean")
    tables.replace({"orders_clean": orders})
    tables.replace({"orders_clean": orders.limit(0)})
    with pytest.raises(ValueError, match="allowed"):
        tables.replace({"orders_clean": orders, "../elsewhere": orders})
    assert tables.read("orders_clean").isEmpty()


@pytest.mark.parametrize("data", ["medium_data", "odd_data", "empty_data"])
def test_approx_active_users_match_exact_counts_within_tolerance(request, spark, data):
    data_dir = request.getfixturevalue(data)
    exact = connect_duckdb(data_dir).sql(
        """select grain, date_trunc(grain, event_ts)::date, count(*), count(distinct user_id)
           from (select *, unnest(['day', 'week', 'month']) as grain from raw_events) group by 1, 2"""
    )
    estimates = collect_sorted_rows(queries.approx_active_users(spark, data_dir))
    for estimated_row, exact_row in zip(
        estimates, collect_sorted_rows(exact.to_arrow_table()), strict=True
    ):
        assert estimated_row[:3] == exact_row[:3] and estimated_row[3] == pytest.approx(
            exact_row[3], rel=0.05, abs=2
        )
