"""Verify that skew-aware operators, which split large groups, match their single-task equivalents."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators import keyed
from tallyhouse.operators.frames import create_local_df
from tallyhouse.operators.ordered import BLOCK_COLUMN, OrderedGroups, merge_spans
from tests.support import assert_rows, get_executed_plan


def ordered_window():
    return Window.partitionBy("key").orderBy("time")


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which half of the rows have key 0 and some have a null key."""
    return spark.range(3_000).selectExpr(
        "case when id % 2 = 0 then 0 when id % 7 > 0 then id % 7 end as key",
        "double(id * 1000 - 50000) as time",
        "bigint(hash(id) % 100) as amount",
    )


@pytest.fixture(params=["in_time", "in_ranges"])
def ordered(request, rows, as_if_large):
    return (
        OrderedGroups.in_time(rows, ["key"], "time")
        if request.param == "in_time"
        else OrderedGroups.in_ranges(rows, ["key"], ["time"])
    )


def test_hot_key_is_split_across_blocks(ordered):
    assert (
        ordered.rows.groupBy("key", BLOCK_COLUMN).count().agg(F.max("count")).first()[0]
        < 600
    )


def test_running_sums_and_totals(rows, ordered):
    expected_df = rows.select(
        "*",
        F.sum("amount").over(ordered_window()),
        F.sum("amount").over(Window.partitionBy("key")),
    )
    assert_rows(
        ordered.running_sums({"so_far": F.col("amount")}, {"overall": "so_far"}),
        expected_df,
    )


def test_row_numbers(rows, ordered):
    assert_rows(
        ordered.numbered("n"), rows.select("*", F.row_number().over(ordered_window()))
    )


def test_with_previous_matches_lag(rows, ordered):
    actual_df = ordered.with_previous("amount").selectExpr(
        "key", "time", "previous.amount"
    )
    assert_rows(
        actual_df, rows.select("key", "time", F.lag("amount").over(ordered_window()))
    )


def test_max_before_matches_max_over_preceding_rows(rows, ordered):
    expected_df = rows.select(
        "*",
        F.max("amount").over(
            ordered_window().rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    assert_rows(ordered.max_before("record", F.col("amount")), expected_df)


def test_merge_spans_merges_nested_intervals(spark):
    spans = [
        ("k", 0.0, 100.0),
        ("k", 10.0, 20.0),
        ("k", 105.0, 105.0),
        ("k", 110.5, 111.0),
    ]
    merged_df = merge_spans(
        create_local_df(spark, spans, "key string, first_ts double, last_ts double"),
        ["key"],
        5,
        [F.count("*")],
    )
    assert_rows(merged_df, [("k", 0.0, 105.0, 3), ("k", 110.5, 111.0, 1)])


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_skew_aware_join_broadcasts_hot_keys_of_large_lookup_table(
    spark, rows, as_if_large, how
):
    lookup_df = spark.range(4).selectExpr("id as key", "id * 10 as found")
    joined_df = keyed.skew_aware_join(rows, lookup_df, "key", how=how)
    assert_rows(joined_df, rows.join(lookup_df, "key", how))
    assert "BroadcastHashJoin" in get_executed_plan(joined_df)
