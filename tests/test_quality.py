"""Tests for data quality checks, suites, table scores and run history."""

import json
from math import inf, nan
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.frames import create_local_df
from tallyhouse.operators.quality import history
from tallyhouse.operators.quality.checks import Verdict
from tallyhouse.operators.quality.scoring import compute_table_scores
from tallyhouse.operators.quality.suites import Suite, evaluate_suites
from tallyhouse.plans.quality import QualityHistory, export_records, run_quality
from tallyhouse.queries.quality import schema_check
from tallyhouse.sources.stored import ReleaseStore
from tallyhouse.sources.suites import load_suites
from tallyhouse.sources.tables import read_table
from tests.odd_rows import NOW
from tests.support import assert_rows, at


def check(spark, values, data_type="double", check_types=None, **settings):
    df = create_local_df(spark, zip(values), f"`x.y` {data_type}")
    suite = Suite.of({"table": "t", "checks": [{"column": "x.y", **settings}]})
    return evaluate_suites(spark, [suite], {"t": df}.get, at(NOW), check_types).first()


@pytest.mark.parametrize(
    ("values", "threshold", "passed", "score", "detail"),
    [
        ([1, 2, inf], 0, True, 1, "null_fraction=0.0000 (0/3) threshold=0.0000"),
        (
            [1, None, 3, nan],
            0.1,
            False,
            0.5,
            "null_fraction=0.5000 (2/4) threshold=0.1000",
        ),
        (
            [1] * 9 + [None],
            0.1,
            True,
            0.9,
            "null_fraction=0.1000 (1/10) threshold=0.1000",
        ),
        (
            [1] * 31 + [None],
            0,
            False,
            31 / 32,
            "null_fraction=0.0312 (1/32) threshold=0.0000",
        ),
        ([], 0, True, 1, "Table 't' is empty; null fraction is 0/0."),
    ],
)
def test_null_check(spark, values, threshold, passed, score, detail):
    result = check(spark, values, type="null_check", threshold=threshold)
    assert (result.passed, result.score, result.detail, result.severity) == (
        passed,
        score,
        detail,
        "warning",
    )


@pytest.mark.parametrize(
    ("values", "settings", "passed", "score"),
    [
        ([0, None, 100, nan], {"min": 0, "max": 100}, True, 1),
        ([-5, 20, 30, inf], {"min": 0, "max": 100}, False, 0.5),
        ([10] * 9 + [-1], {"min": 0, "max": 100, "threshold": 0.9}, True, 0.9),
        ([-1000, 0, 5000], {"min": 0, "max": None}, False, 2 / 3),
        ([None], {"min": 0}, True, 1),
    ],
)
def test_range_check(spark, values, settings, passed, score):
    result = check(spark, values, type="range_check", **settings)
    assert (result.passed, result.score) == (passed, score)


@pytest.mark.parametrize(
    ("ages", "allowed", "passed", "score"),
    [
        ([2, 5], 24, True, 1),
        ([24], 24, True, 1),
        ([30, 40], 24, False, 0.75),
        ([48], 24, False, 0),
        ([-3], 0, True, 1),
        ([1], 0, False, 0),
        ([], 24, False, 0),
    ],
)
def test_freshness_check(spark, ages, allowed, passed, score):
    result = check(
        spark,
        [at(NOW - 3600 * age) for age in ages],
        "timestamp",
        type="freshness_check",
        max_age_hours=allowed,
    )
    assert (result.passed, result.score) == (passed, score)


def test_freshness_check_parses_strings_and_reports_detail(spark):
    assert (
        check(spark, ["junk"], "string", type="freshness_check").detail
        == "No parseable timestamps in 'x.y'."
    )
    assert check(
        spark, ["2026-06-13 00:00:00", "junk"], "string", type="freshness_check"
    ).detail == (
        "newest=2026-06-13T00:00:00+00:00 now=2026-06-14T12:00:00+00:00 age_hours=36.00 sla_hours=24.00"
    )


def test_schema_check_is_critical_and_reports_mismatches(spark):
    result = check(spark, [], type="schema_check", columns={"x.y": "INT", "z": "any"})
    assert (result.passed, result.score, result.severity) == (False, 0, "critical")
    assert result.detail == (
        "0/2 expected columns present & typed; missing=['z']; type_mismatch=['x.y (expected INT, got double)']"
    )


def test_schema_check_on_order_tables(spark, small_data):
    expected = [
        ("standard", "", "", 1, True),
        ("changed", "Status,region", "amount,status", 3 / 7, False),
        ("names_only", "coupon", "", 0.5, False),
        ("empty", "", "", 1, True),
        ("warehouse", "", "", 1, True),
    ]
    assert_rows(schema_check(spark, small_data), expected)


@pytest.mark.parametrize(
    "check_type", ["null_check", "range_check", "freshness_check", "drift_check"]
)
def test_check_fails_on_missing_column(spark, check_type):
    result = check(spark, [1], type=check_type, column="X.Y")
    assert (result.passed, result.score, result.detail) == (
        False,
        0,
        "Column 'X.Y' not found in table 't'.",
    )


def test_unknown_check_type_fails_with_warning_severity(spark):
    result = check(spark, [1], type="volume_check", severity="critical")
    assert (result.passed, result.severity, result.detail) == (
        False,
        "warning",
        "Unknown check type: 'volume_check'",
    )


def test_missing_setting_error_identifies_check(spark):
    with pytest.raises(
        ValueError, match="Check 1 of table 't' lacks the setting 'column'"
    ):
        evaluate_suites(
            spark,
            [Suite("t", [{"type": "null_check"}])],
            lambda name: spark.range(1),
            at(NOW),
        )


def test_custom_check_types_can_be_registered(spark):
    def mean_check(table, settings):
        mean = F.avg(table.values(settings["column"]))
        return Verdict(mean / settings["at_least"], figures={"mean": mean})

    result = check(
        spark,
        [1, 2, nan],
        check_types={"mean_check": mean_check},
        type="mean_check",
        at_least=3,
    )
    assert (result.passed, result.score, result.mean) == (False, 0.5, 1.5)


def test_drift_check_with_inline_baseline(spark):
    unchanged = check(
        spark, [1, 2, 3, 4], type="drift_check", baseline=[1, 2, 3, 4], bins=2
    )
    assert (unchanged.passed, unchanged.score) == (True, 1)
    assert (
        unchanged.detail
        == "PSI=0.0000 (threshold=0.2000) KS=0.0000 bins=2 n_baseline=4 n_current=4"
    )
    drifted = check(spark, [8, 9], type="drift_check", baseline=[1, 2, 3, 4], bins=2)
    assert (drifted.passed, drifted.score, drifted.ks) == (False, 0, 1)
    skipped = check(spark, [nan], type="drift_check", baseline=[1, 2])
    assert (skipped.passed, skipped.detail) == (
        True,
        "No baseline or no current data; drift check skipped.",
    )


@pytest.mark.parametrize(
    "settings",
    [{}, {"baseline": []}, {"baseline_table": "t", "baseline_column": "absent"}],
)
def test_drift_check_raises_without_valid_baseline(spark, settings):
    with pytest.raises(ValueError, match="baseline|absent"):
        check(spark, [1], type="drift_check", **settings)


@pytest.mark.parametrize(
    ("results", "score"),
    [
        ([("critical", 1), ("warning", 1), ("warning", 0.5), ("info", 0)], 75),
        ([("critical", 0), ("info", 1)], 25),
        (
            [
                ("critical", 1),
                ("warning", 0.92),
                ("warning", 849 / 920),
                ("info", 1),
                ("warning", 0),
                ("warning", 0),
            ],
            64.0471,
        ),
        ([("Critical", 7), (None, nan)], 50),
        ([], 100),
    ],
)
def test_scores_are_weighted_by_severity(spark, results, score):
    assert (
        compute_table_scores(
            create_local_df(spark, results, "severity string, score double"), []
        ).first()[0]
        == score
    )


def test_suite_files_require_table_name(tmp_path):
    (tmp_path / "good.yaml").write_text("table: t\nchecks: [{type: freshness_check}]")
    (tmp_path / "notes.txt").write_text("not a suite")
    assert load_suites(tmp_path) == [
        Suite("t", [{"type": "freshness_check", "column": "created_at"}])
    ]
    (tmp_path / "nameless.yml").write_text("checks: []")
    with pytest.raises(ValueError, match="nameless.yml"):
        load_suites(tmp_path)


def test_history_is_append_only_and_idempotent_per_run_id(spark, folder):
    suites = [
        Suite("t", [{"type": "null_check", "column": "x"}]),
        Suite("unchecked", []),
    ]
    store = QualityHistory(folder)

    def run_checks(run_id, epoch_seconds, *values):
        return run_quality(
            suites,
            lambda name: create_local_df(spark, zip(values), "x int"),
            store,
            run_id,
            at(epoch_seconds),
        )

    first = run_checks("a", 1, 1)
    second = run_checks("b", 2, 1, None)
    rerun = run_checks("a", 3, None)
    assert first.scores == rerun.scores == {"t": 100, "unchecked": 100}
    assert (second.scores["t"], second.total_checks, second.failed_checks) == (50, 1, 1)
    history_df = store.read()
    assert_rows(
        history.score_trends(history_df),
        [("a", at(1), "t", 100), ("b", at(2), "t", 50)],
    )
    assert_rows(history.run_scores(history_df, "a"), [("a", at(1), "t", 100)])
    assert_rows(
        history.run_results(history_df, all_runs=True).select("row_no", "run_id"),
        [(1, "b"), (2, "a")],
    )
    assert (
        history.failing_checks(history_df).first().detail
        == "null_fraction=0.5000 (1/2) threshold=0.0000"
    )


def test_run_without_results_writes_nothing(spark, folder):
    run = run_quality(
        [Suite("t", [])],
        lambda name: spark.range(1),
        QualityHistory(folder),
        "a",
        at(0),
    )
    assert (run.scores, run.total_checks, folder.names()) == ({"t": 100}, 0, [])


def test_export_writes_valid_json_and_replaces_previous_export(spark, folder, odd_data):
    results = read_table(spark, odd_data, "check_results")
    target = ReleaseStore(folder)
    export_records(results.limit(5), target)
    export_records(results, target)
    expected = {
        "results": results,
        "scores": history.run_scores(results),
        "trends": history.score_trends(results),
    }
    for name, expected_df in expected.items():
        lines = [
            line
            for part_file in Path(urlparse(target.location(name)).path).glob("*.json")
            for line in part_file.read_text().splitlines()
        ]
        assert len(lines) == expected_df.count()
        assert all(
            list(json.loads(line, parse_constant=pytest.fail)) == expected_df.columns
            for line in lines
        )
