"""Reports on historical data quality results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.quality import history, scoring
from tallyhouse.plans import quality as jobs
from tallyhouse.runtime.scratch import scratch_folder
from tallyhouse.sources.replay import split_into_ranges
from tallyhouse.sources.stored import ReleaseStore
from tallyhouse.sources.tables import read_table

CHARTED_TABLES = ("invoices", "payments", "shipments", "subscriptions")


def normalize_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp each result's score and normalise its severity."""
    return scoring.normalized(_read_check_results(spark, data_dir))


def append_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all results in batches of complete runs and return the resulting quality history."""
    store = jobs.QualityHistory(scratch_folder(spark, "history"))
    for batch_no, batch_df in enumerate(
        split_into_ranges(_read_check_results(spark, data_dir), "run_ts", parts=2)
    ):
        store.append(batch_df, f"batch {batch_no}")
    return store.read().drop("detail")


def export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the results to JSON and read them back as a downstream consumer would."""
    return jobs.export_records(
        _read_check_results(spark, data_dir),
        ReleaseStore(scratch_folder(spark, "export")),
    )["results"]


def latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID and timestamp of the latest run."""
    return history.get_latest_run(_read_check_results(spark, data_dir))


def run_results(
    spark: SparkSession,
    data_dir: str,
    run_id: str | None = None,
    all_runs: bool = False,
) -> DataFrame:
    """Return the results of the latest run, a given run or all runs, in report order."""
    return history.run_results(_read_check_results(spark, data_dir), run_id, all_runs)


def run_scores(
    spark: SparkSession, data_dir: str, run_id: str | None = None
) -> DataFrame:
    """Return each table's score for the given run, defaulting to the latest."""
    return history.run_scores(_read_check_results(spark, data_dir), run_id)


def failing_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the checks that failed in the latest run."""
    return history.failing_checks(_read_check_results(spark, data_dir))


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each run with its pass/fail counts and its minimum and maximum table scores."""
    return history.run_summaries(_read_check_results(spark, data_dir))


def quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one overall score per run, aggregating checks across all tables."""
    return scoring.compute_table_scores(
        _read_check_results(spark, data_dir), history.RUN_KEY
    ).withColumnRenamed("table_score", "score")


def quality_scores_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each table's score across all runs, for ranking tables by long-term quality."""
    return scoring.compute_table_scores(
        _read_check_results(spark, data_dir), ["table_name"]
    )


def score_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one score per run and table."""
    return history.score_trends(_read_check_results(spark, data_dir))


def score_trend_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot scores to one row per run timestamp and one column per charted table."""
    return history.pivot_score_trends(
        _read_check_results(spark, data_dir), CHARTED_TABLES
    )


def score_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the runs in which a table's score dropped by more than five points from its previous run."""
    return history.score_regressions(_read_check_results(spark, data_dir))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each check's failures, pass/fail transitions and failure streaks across all runs."""
    return history.failure_streaks(_read_check_results(spark, data_dir))


def _read_check_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "check_results")
