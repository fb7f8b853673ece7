"""Distribution drift of the monitored orders against their baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import week_start
from tallyhouse.operators.frames import (
    prepend_literal_columns,
    create_local_df,
    union_tables,
)
from tallyhouse.operators.quality import drift, profiling
from tallyhouse.operators.quality.samples import unpivot_numeric_columns, sample
from tallyhouse.operators.quality.suites import (
    DRIFT_CHECK,
    Suite,
    resolve_baseline_sample,
    evaluate_suites,
)
from tallyhouse.operators.warehouse.marts import completed
from tallyhouse.operators.warehouse.staging import stage_orders
from tallyhouse.queries import NOW
from tallyhouse.runtime.scratch import scratch_folder
from tallyhouse.schemas import MONITORED_TABLES
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.tables import make_folder_reader, read_table

BASELINE_TABLE = "orders_clean"
CURRENT_TABLE = "orders_drifted"
MEASURES = ("amount", "quantity")

# Maps each checked column to the baseline column it is compared with.
BASELINE_COLUMNS = {"amount": "amount", "quantity": "quantity", "discount": "amount"}
# Baseline configurations for the current amounts, keyed by case name.
BASELINES = {
    "inline": {
        "baseline": [10, 25, 25, 40, 55, 80, 150, 400],
        "baseline_table": BASELINE_TABLE,
    },
    "empty_list": {"baseline": [], "baseline_table": BASELINE_TABLE},
    "other_table": {"baseline_table": "raw_orders"},
    "other_column": {"baseline_table": BASELINE_TABLE, "baseline_column": "quantity"},
    "constant": {"baseline": [50, 50, 50]},
}

_BY_COLUMN = ["column_name"]


def quantile_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact decile bin edges of each baseline measure."""
    return drift.compute_bin_edges(
        _read_measures(spark, data_dir, BASELINE_TABLE), _BY_COLUMN
    )


def drift_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count baseline and current values in each of the baseline's decile bins."""
    return drift.histogram(
        *_read_baseline_and_current(spark, data_dir), _BY_COLUMN
    ).drop("lower_edge", "upper_edge")


def psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Population Stability Index (PSI) and its severity band for each measure."""
    stats_df = _fill_missing_measures(
        drift.compute_psi(*_read_baseline_and_current(spark, data_dir), _BY_COLUMN)
    )
    return stats_df.select(
        "column_name", "n_bins", "psi", drift.psi_band(F.col("psi")).alias("band")
    )


def ks_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's exact Kolmogorov-Smirnov (KS) distance and the value at which it occurs."""
    return _fill_missing_measures(
        drift.compute_ks_distance(
            *_read_baseline_and_current(spark, data_dir), _BY_COLUMN
        )
    )


def drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a pass/fail PSI check on each monitored column against its baseline."""
    checks = [
        {
            "type": DRIFT_CHECK,
            "column": column,
            "baseline_table": BASELINE_TABLE,
            "baseline_column": baseline_column,
        }
        for column, baseline_column in BASELINE_COLUMNS.items()
    ]
    suites = [Suite(table, checks) for table in MONITORED_TABLES]
    results_df = evaluate_suites(
        spark, suites, make_folder_reader(spark, data_dir), NOW
    )
    return results_df.select(
        "table_name", "column_name", "psi", "ks", "score", "passed"
    )


def drift_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PSI of the current amounts against inline and table-based baselines."""
    reader = make_folder_reader(spark, data_dir)
    baselines_df = union_tables(
        prepend_literal_columns(
            resolve_baseline_sample(spark, {"column": "amount", **config}, reader),
            case_name=case_name,
        )
        for case_name, config in BASELINES.items()
    )
    current_df = sample(reader(CURRENT_TABLE), "amount").withColumn(
        "case_name", F.explode(F.lit(list(BASELINES)))
    )
    stats_df = drift.compute_psi(baselines_df, current_df, ["case_name"])
    cases_df = create_local_df(spark, zip(BASELINES), "case_name string")
    return drift.fill_missing_groups(stats_df, cases_df).select(
        "case_name", "n_baseline", "n_bins", "psi"
    )


def drift_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate drift in order amounts, segmented by order status."""
    baseline_df, current_df = (
        sample(
            read_table(spark, data_dir, table).where("status is not null"),
            "amount",
            "status",
        )
        for table in (BASELINE_TABLE, CURRENT_TABLE)
    )
    return drift.evaluate_drift(baseline_df, current_df, ["status"])


def weekly_amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate week-over-week drift in completed order amounts."""
    orders_df = completed(stage_orders(read_table(spark, data_dir, "raw_orders")))
    current_df = sample(
        orders_df, "amount", week_start("order_date").alias("week_start")
    )
    return drift.evaluate_drift(
        current_df.withColumn("week_start", F.date_add("week_start", 7)),
        current_df,
        ["week_start"],
    )


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PSI of the order status distribution and each status's contribution to it."""
    baseline_df, current_df = (
        read_table(spark, data_dir, table) for table in (BASELINE_TABLE, CURRENT_TABLE)
    )
    return drift.compute_category_drift(baseline_df, current_df, "status")


def approx_baseline_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate baseline deciles in a single pass, without shuffling the raw values."""
    samples_df = union_tables(
        prepend_literal_columns(
            unpivot_numeric_columns(read_table(spark, data_dir, table), columns),
            table_name=table,
        )
        for table, columns in ((BASELINE_TABLE, MEASURES), ("raw_orders", ["amount"]))
    )
    return profiling.approx_deciles(samples_df, ["table_name", "column_name"])


def approx_ks_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's KS distance against a compact, stored quantile summary of the baseline."""
    baseline_df, current_df = (
        profiling.summarize_quantiles(df, _BY_COLUMN)
        for df in _read_baseline_and_current(spark, data_dir)
    )
    store = StoredTable(
        scratch_folder(spark, "baseline"),
        f"column_name string, {profiling.SUMMARY_FIELDS}",
    )
    store.replace(baseline_df)
    estimates_df = profiling.approx_ks(store.read(), current_df, _BY_COLUMN)
    return _fill_missing_measures(estimates_df).withColumnRenamed("ks", "approx_ks")


def _read_measures(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return unpivot_numeric_columns(read_table(spark, data_dir, table), MEASURES)


def _read_baseline_and_current(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _read_measures(spark, data_dir, BASELINE_TABLE), _read_measures(
        spark, data_dir, CURRENT_TABLE
    )


def _fill_missing_measures(stats_df: DataFrame) -> DataFrame:
    return drift.fill_missing_groups(
        stats_df,
        create_local_df(stats_df.sparkSession, zip(MEASURES), "column_name string"),
    )
