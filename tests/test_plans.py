"""Tests for the query plan properties that jobs rely on at scale."""

import re

import pytest

from tallyhouse.operators.metrics import messages
from tallyhouse.operators.quality import history
from tallyhouse.operators.quality.suites import Suite, evaluate_suites
from tallyhouse.queries import NOW
from tallyhouse.queries.index import all_queries
from tallyhouse.runtime.session import configured
from tallyhouse.schemas import MONITORED_TABLES
from tallyhouse.sources.tables import read_table
from tests.support import assert_rows, with_scan_counter, get_executed_plan


@pytest.fixture
def plan(spark, small_data):
    with configured(spark, {"spark.sql.maxMetadataStringLength": 2_000}):
        yield lambda name: get_executed_plan(all_queries()[name](spark, small_data))


def test_daily_active_users_prunes_unused_columns(plan):
    assert "ReadSchema: struct<user_id:bigint,event_ts:timestamp_ntz>" in plan(
        "daily_active_users"
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("day_kpis", "GreaterThanOrEqual(event_ts"),
        ("assert_dau", "GreaterThanOrEqual(event_ts"),
        ("stream_health", "GreaterThanOrEqual(window_start"),
        ("metric_series", "In(metric"),
        ("failing_checks", "EqualTo(run_id"),
        ("check_not_null", "IsNull(amount)"),
    ],
)
def test_filters_are_pushed_down(plan, name, pushed):
    assert any(
        pushed in filters
        for filters in re.findall(r"PushedFilters: (.*?), ReadSchema", plan(name))
    )


@pytest.mark.parametrize(
    ("name", "tables"), [("quality_suite", 1), ("null_check", 2), ("window_metrics", 1)]
)
def test_each_table_is_scanned_once(plan, name, tables):
    assert plan(name).count("FileScan") == tables


def test_dim_users_shuffles_each_input_once(plan, as_if_large):
    assert plan("dim_users").count("Exchange") == 3


def test_newest_metrics_avoids_global_sort(plan):
    assert "TakeOrderedAndProject" in plan(
        "newest_metrics"
    ) and "rangepartitioning" not in plan("newest_metrics")


def test_filtering_decoded_messages_does_not_reparse_json(spark, small_data):
    events = messages.get_valid_events(
        messages.decode_events(read_table(spark, small_data, "topic_messages"))
    )
    assert (
        get_executed_plan(events.where("event_ts > 0")).count(
            "from_json(StructField(items"
        )
        == 1
    )


def test_table_scores_use_broadcast_join_for_skewed_run(spark, as_if_large):
    results = spark.range(3_000).selectExpr(
        "if(id < 2000, 'huge', string(id)) as run_id",
        "timestamp_seconds(0) as run_ts",
        "'t' as table_name",
        "'info' as severity",
        "double(id % 2) as score",
    )
    scored_df = history.with_table_scores(results)
    assert "BroadcastHashJoin" in get_executed_plan(scored_df)
    assert_rows(
        scored_df.groupBy("table_score").count(), [(50, 2_000), (0, 500), (100, 500)]
    )


def test_drift_checks_on_same_column_share_one_scan(spark, small_data, as_if_large):
    tracked_tables = {
        name: with_scan_counter(read_table(spark, small_data, name))
        for name in MONITORED_TABLES
    }
    check = {
        "type": "drift_check",
        "column": "amount",
        "baseline_table": "orders_clean",
    }
    suites = [
        Suite(name, [check, {**check, "threshold": 0.5}]) for name in tracked_tables
    ]
    assert (
        len(
            evaluate_suites(
                spark, suites, lambda name: tracked_tables[name][0], NOW
            ).collect()
        )
        == 4
    )
    assert [get_scan_count() for _, get_scan_count in tracked_tables.values()] == [1, 1]


def test_session_funnel_computes_session_boundaries_once(plan, as_if_large):
    assert len(re.findall(r"FileScan.*stream_events", plan("session_funnel"))) <= 2
