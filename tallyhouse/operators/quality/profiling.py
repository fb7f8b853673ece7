"""Column profiling to help define expectations, and low-cost approximate summaries of large baselines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import missing_to_null
from tallyhouse.functions.text import quoted
from tallyhouse.operators.frames import union_tables
from tallyhouse.operators.quality.samples import (
    SIDE_COUNT_COLUMNS,
    pooled,
    sum_side_counts,
)

# A quantile's rank error is at most n_values / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
# A summary with this many points approximates the CDF to within 0.0012.
SUMMARY_POINTS = 1_000
SUMMARY_FIELDS = "n_values bigint, quantiles array<double>"
# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_DISTINCT_BITS = 14


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's exact missing count and approximate distinct count in a single scan."""
    profiles = []
    for field in df.schema:
        value = missing_to_null(F.col(quoted(field.name)), field.dataType)
        # Hash first, because the HLL sketch supports few types and ignores empty strings.
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), _DISTINCT_BITS
        )
        profiles.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.count("*").alias("n_rows"),
                F.count_if(value.isNull()).alias("n_missing"),
                F.hll_sketch_estimate(sketch).alias("approx_distinct"),
            )
        )
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def summarize_quantiles(
    samples_df: DataFrame, by: Sequence[str], n_points: int = SUMMARY_POINTS
) -> DataFrame:
    """Aggregate each sample to its exact ``n_values`` and approximate ``quantiles`` at 1/n_points, ..., 1."""
    probabilities = ", ".join(
        f"{point / n_points!r}d" for point in range(1, n_points + 1)
    )
    quantiles = F.expr(
        f"percentile_approx(value, array({probabilities}), {QUANTILE_ACCURACY})"
    )
    return samples_df.groupBy(*by).agg(
        F.count("*").alias("n_values"), quantiles.alias("quantiles")
    )


def approx_deciles(samples_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the nine inner deciles of each sample, within the rank error set by ``QUANTILE_ACCURACY``."""
    edges_df = summarize_quantiles(samples_df, by, 10).selectExpr(
        "*", "posexplode(slice(quantiles, 1, 9)) as (at, edge)"
    )
    return edges_df.selectExpr(*by, "at + 1 as decile", "n_values", "edge")


def approx_ks(
    baseline_df: DataFrame, current_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Estimate the KS distance from two quantile summaries, to within the sum of their errors.

    Each sample is approximated by its summary, including ties, so group size is bounded by the two summaries' points.
    """
    quantile_dfs = (
        df.select(*by, F.explode("quantiles").alias("value"))
        for df in (baseline_df, current_df)
    )
    window = Window.partitionBy(*by)
    baseline_cdf, current_cdf = (
        F.try_divide(
            F.sum(count_col).over(window.orderBy("value")),
            F.sum(count_col).over(window),
        )
        for count_col in SIDE_COUNT_COLUMNS
    )
    cdf_diffs_df = sum_side_counts(pooled(*quantile_dfs), [*by, "value"]).select(
        *by, F.abs(baseline_cdf - current_cdf).alias("ks")
    )
    size_dfs = (
        df.selectExpr(*by, f"n_values as {count_col}")
        for df, count_col in zip((baseline_df, current_df), SIDE_COUNT_COLUMNS)
    )
    agg_exprs = (F.max(name).alias(name) for name in (*SIDE_COUNT_COLUMNS, "ks"))
    return (
        union_tables([cdf_diffs_df, *size_dfs], fill=True)
        .groupBy(*by)
        .agg(*agg_exprs)
        .fillna(0)
    )
