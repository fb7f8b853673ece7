"""Tests for generating quality suites from a baseline table."""

import math

import pytest

from tallyhouse.cli import main
from tallyhouse.operators.frames import create_local_df
from tallyhouse.plans.onboarding import onboard_tables
from tallyhouse.queries import NOW
from tests.support import assert_rows


@pytest.fixture
def read(spark):
    baseline_rows = [
        (0.1 + 0.2, "", None),
        (math.nan, "a", None),
        (math.inf, "b", None),
    ]
    live_rows = [(0.3, 1, 5), (1e300, None, -5), (None, 2, None), (1.0, 3, 0)]
    return {
        "trusted": create_local_df(
            spark, baseline_rows, "`net.amount` double, no string, unused bigint"
        ),
        "live": create_local_df(
            spark, live_rows, "`net.amount` double, no bigint, unused int"
        ),
    }.get


def test_suite_file_preserves_full_precision_of_bounds(read, folder):
    results = onboard_tables(
        read, "trusted", ["net.amount", "unused"], ["trusted", "live"], folder, NOW
    ).collect()
    assert [row.passed for row in results if row.table_name == "trusted"] == [True] * 6
    assert {row[1:] for row in results if row.table_name == "live"} == {
        ("schema_check", "", None, None, None, 2 / 3, False),
        ("null_check", "net.amount", None, None, 1 / 3, 0.75, True),
        ("null_check", "no", None, None, 0.0, 0.75, False),
        ("null_check", "unused", None, None, 1.0, 0.75, True),
        ("range_check", "net.amount", 0.1 + 0.2, math.inf, 1.0, 2 / 3, False),
        ("range_check", "unused", None, None, 1.0, 1.0, True),
    }


def test_unknown_measure_raises_without_writing_suite(read, folder):
    with pytest.raises(ValueError, match="lacks the measures"):
        onboard_tables(read, "trusted", ["price"], ["live"], folder, NOW)
    assert not folder.names()


def test_generated_suites_run_in_quality_job_and_are_not_overwritten(
    spark, tmp_path, small_data, capsys
):
    path_args = f"--input {small_data} --suites {tmp_path}/suites"
    onboard_args = f"onboard {path_args} --baseline orders_clean --measures amount quantity --tables orders_clean".split()
    assert main(onboard_args, spark) == 0
    assert main(f"quality {path_args} --history {tmp_path}/history".split(), spark) == 0
    assert "0 of 8 checks failed" in capsys.readouterr().out
    assert main([*onboard_args, "orders_drifted"], spark) == 2
    assert [path.name for path in tmp_path.glob("suites/*.yml")] == ["orders_clean.yml"]
