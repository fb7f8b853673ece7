"""Reports on the results of many quality runs. They take raw results and the stored history alike."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.keyed import skew_aware_join
from tallyhouse.operators.ordered import OrderedGroups
from tallyhouse.operators.quality.scoring import normalized, compute_table_scores

RUN_KEY = ("run_id", "run_ts")
TABLE_SCORE_KEY = (*RUN_KEY, "table_name")
CHECK_KEY = ("table_name", "column_name", "check_name")

# Runs may share a time; the id then decides.
_RUN_ORDER = ("run_ts", "run_id")


def get_latest_run(results: DataFrame) -> DataFrame:
    """Find the id and time of the newest run; no row if there is none."""
    return results.select(*RUN_KEY).orderBy(*map(F.desc, _RUN_ORDER)).limit(1)


def filter_by_run(results: DataFrame, run_id: str | None = None) -> DataFrame:
    """Keep the results of one run, by default the latest. The id is a literal, so other runs' files are skipped."""
    if run_id is None and (latest := get_latest_run(results).select("run_id").first()):
        run_id = latest.run_id
    return results.where(F.col("run_id") == F.lit(run_id))


def with_table_scores(results: DataFrame) -> DataFrame:
    """Normalise results and stamp each with the score of its table in its run."""
    return skew_aware_join(
        normalized(results).drop("table_score"), score_trends(results), *TABLE_SCORE_KEY
    )


def score_trends(results: DataFrame) -> DataFrame:
    """Score every table in every run that checked it."""
    return compute_table_scores(results, TABLE_SCORE_KEY)


def run_scores(results: DataFrame, run_id: str | None = None) -> DataFrame:
    """Score the tables of one run, by default the latest."""
    return score_trends(filter_by_run(results, run_id))


def run_results(
    results: DataFrame, run_id: str | None = None, all_runs: bool = False
) -> DataFrame:
    """Number results in report order: those of one run, by default the latest, or of all runs, newest first."""
    order = ["table_name", "check_name", "result_id"]
    if all_runs:
        listed = OrderedGroups.in_ranges(
            results, [], [*map(F.desc, _RUN_ORDER), *order]
        )
    else:
        listed = OrderedGroups.in_ranges(filter_by_run(results, run_id), [], order)
    return listed.numbered("row_no").select("row_no", *results.columns)


def failing_checks(results: DataFrame, run_id: str | None = None) -> DataFrame:
    """List the checks that failed in one run, by default the latest."""
    failed = normalized(filter_by_run(results, run_id).where("not passed"))
    return failed.select("result_id", *CHECK_KEY, "severity", "score", "detail")


def run_summaries(results: DataFrame) -> DataFrame:
    """Count each run's checks and tables, and find its lowest and highest table score."""
    tables = compute_table_scores(
        results,
        TABLE_SCORE_KEY,
        F.count("*").alias("checks"),
        F.count_if("passed").alias("passed"),
    )
    return tables.groupBy(*RUN_KEY).agg(
        F.sum("checks").alias("total_checks"),
        F.expr("sum(checks - passed)").alias("failed_checks"),
        F.sum("passed").alias("passed_checks"),
        F.count("*").alias("n_tables"),
        F.min("table_score").alias("lowest_score"),
        F.max("table_score").alias("highest_score"),
    )


def pivot_score_trends(results: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Show the chosen tables' scores side by side, by run time. Of runs that share a time, the best counts."""
    scores = score_trends(results.where(F.col("table_name").isin(*tables)))
    best = (
        F.max(F.when(F.col("table_name") == name, F.col("table_score"))).alias(name)
        for name in tables
    )
    return scores.groupBy("run_ts").agg(*best)


def score_regressions(results: DataFrame, max_drop: float = 5) -> DataFrame:
    """Find the scores that lie more than ``max_drop`` points below their table's previous one."""
    pairs = OrderedGroups.in_ranges(
        score_trends(results), ["table_name"], _RUN_ORDER
    ).with_previous("table_score")
    before, after = (
        F.col(name).cast("decimal(7,4)")
        for name in ("previous.table_score", "table_score")
    )
    return pairs.where(before - after > max_drop).selectExpr(
        "table_name",
        *RUN_KEY,
        "table_score",
        "previous.run_id as previous_run_id",
        "previous.table_score as previous_score",
    )


def failure_streaks(results: DataFrame) -> DataFrame:
    """Tell lasting failures from flaky checks: count each check's runs, failures, flips and streaks.

    The failures of one streak all have the same number of passes before them, which thus names the streak.
    A streak makes one flip if a pass precedes it and another if one follows.
    """
    outcomes = results.groupBy(*CHECK_KEY, *RUN_KEY).agg(
        F.bool_and("passed").alias("passed")
    )
    counted = OrderedGroups.in_ranges(outcomes, CHECK_KEY, _RUN_ORDER).running_sums(
        {"passes": F.col("passed").cast("long")}
    )
    streaks = counted.groupBy(*CHECK_KEY, "passes").agg(
        F.count_if(~F.col("passed")).alias("length")
    )
    flips = "2 * count_if(length > 0) - count_if(passes = 0) - if(max_by(length, passes) > 0, 1, 0)"
    return streaks.groupBy(*CHECK_KEY).agg(
        F.expr("max(passes) + sum(length)").alias("n_runs"),
        F.sum("length").alias("n_failed"),
        F.expr(flips).alias("n_flips"),
        F.max("length").alias("longest_streak"),
        F.max_by("length", "passes").alias("current_streak"),
    )
