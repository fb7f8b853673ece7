"""Exact per-group drift statistics between a baseline sample and a current sample.

Bin edges are the baseline's quantiles. A value on an edge falls in the upper bin, and the outer bins are
unbounded. Histograms and the PSI rank only the baseline, and count the current sample without shuffling it.
Groups with no values are omitted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import bin_index
from tallyhouse.functions.text import quoted
from tallyhouse.operators.keyed import skew_aware_join
from tallyhouse.operators.quality.ranks import RankedValues
from tallyhouse.operators.quality.samples import (
    SIDE_COUNT_COLUMNS,
    as_baseline,
    as_current,
    pooled,
    sum_side_counts,
)
from tallyhouse.runtime.scratch import checkpoint_to_scratch, materialize

DEFAULT_BINS = 10
PSI_THRESHOLD = 0.2
# Floor on bin proportions, which keeps the logarithm finite for empty bins.
MIN_PROPORTION = 1e-6
# Conventional PSI bands, each mapped to its exclusive upper bound.
PSI_BANDS = {"stable": 0.1, "moderate": 0.25, "significant": math.inf}


def compute_bin_edges(
    baseline_df: DataFrame, by: Sequence[str], bins: int = DEFAULT_BINS
) -> DataFrame:
    """Return each group's bin edges. Duplicate quantiles are merged, so a baseline of one or two values has a single bin."""
    return _explode_bins(RankedValues(as_baseline(baseline_df), by).summary(bins), by)


def histogram(
    baseline_df: DataFrame,
    current_df: DataFrame,
    by: Sequence[str],
    bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Count baseline and current values in each baseline bin, including empty bins."""
    groups_df, counts_df = _count_in_baseline_bins(baseline_df, current_df, by, bins)
    return (
        _explode_bins(groups_df, by)
        .join(counts_df, [*by, "bin_no"], "left")
        .fillna(0, SIDE_COUNT_COLUMNS)
    )


def compute_psi(
    baseline_df: DataFrame,
    current_df: DataFrame,
    by: Sequence[str],
    bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Return each group's ``n_baseline``, ``n_current``, ``psi`` (Population Stability Index) and ``n_bins``."""
    return _psi_by_group(
        *_count_in_baseline_bins(baseline_df, current_df, by, bins), by
    )


def compute_ks_distance(
    baseline_df: DataFrame, current_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return each group's sample sizes, Kolmogorov-Smirnov distance ``ks``, and smallest ``at_value`` where it occurs."""
    return RankedValues(pooled(baseline_df, current_df), by).summary().drop("cuts")


def compute_drift_statistics(
    baseline_df: DataFrame,
    current_df: DataFrame,
    by: Sequence[str],
    bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Return the ``compute_psi`` columns plus ``ks`` in one scan. With a single bin, only ``ks`` can detect drift."""
    return compute_drift_from_counts(pooled(baseline_df, current_df), by, bins)


def compute_drift_from_counts(
    value_counts_df: DataFrame, by: Sequence[str], bins: int = DEFAULT_BINS
) -> DataFrame:
    """Like ``compute_drift_statistics``, for values that already have ``n_baseline`` and ``n_current`` counts."""
    ranks = RankedValues(value_counts_df, by)
    groups_df = materialize(ranks.summary(bins).select(*by, "cuts", "ks"))
    return _psi_by_group(
        groups_df, _count_in_bins(ranks.counts, groups_df, by, bins), by
    )


def evaluate_drift(
    baseline_df: DataFrame,
    current_df: DataFrame,
    by: Sequence[str],
    threshold: float = PSI_THRESHOLD,
) -> DataFrame:
    """Check the PSI against ``threshold`` for each group with values in both samples, using per-group bins."""
    stats_df = compute_drift_statistics(baseline_df, current_df, by).where(
        "n_baseline > 0 and n_current > 0"
    )
    return stats_df.drop("n_bins").withColumn("passed", F.col("psi") <= threshold)


def fill_missing_groups(stats_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Return a row for every group in ``groups_df``, defaulting to zero drift for groups with no values."""
    defaults = {"n_baseline": 0, "n_current": 0, "n_bins": 1, "psi": 0.0, "ks": 0.0}
    fill_values = {
        name: value for name, value in defaults.items() if name in stats_df.columns
    }
    join_keys = [name for name in groups_df.columns if name in stats_df.columns]
    return groups_df.join(stats_df, join_keys, "left").fillna(fill_values)


def compute_category_drift(
    baseline_df: DataFrame, current_df: DataFrame, column: str
) -> DataFrame:
    """Return counts and PSI terms for each category of a column, including those found in only one sample."""
    categories_df = pooled(
        baseline_df.select(quoted(column)), current_df.select(quoted(column))
    ).dropna()
    return compute_psi_from_counts(
        checkpoint_to_scratch(sum_side_counts(categories_df, [column]))
    )


def compute_psi_from_counts(counts_df: DataFrame) -> DataFrame:
    """Add each bin's ``psi_term`` and the total ``psi``, given precomputed ``n_baseline`` and ``n_current``."""
    proportions = (
        F.try_divide(count_col, counts_df.agg(F.sum(count_col)).scalar())
        for count_col in SIDE_COUNT_COLUMNS
    )
    terms_df = counts_df.withColumn("psi_term", psi_term(*proportions))
    return terms_df.withColumn("psi", terms_df.agg(F.sum("psi_term")).scalar())


def psi_term(baseline_proportion: Column, current_proportion: Column) -> Column:
    """Compute one bin's contribution to the PSI, or 0 if either proportion is null."""
    expected, actual = (
        F.greatest(p, F.lit(MIN_PROPORTION))
        for p in (baseline_proportion, current_proportion)
    )
    has_both = baseline_proportion.isNotNull() & current_proportion.isNotNull()
    return F.when(has_both, (actual - expected) * F.ln(actual / expected)).otherwise(
        0.0
    )


def psi_band(psi: Column) -> Column:
    """Return the ``PSI_BANDS`` label for a PSI value."""
    return F.coalesce(
        *(F.when(psi < upper_bound, band) for band, upper_bound in PSI_BANDS.items())
    )


def _count_in_baseline_bins(
    baseline_df: DataFrame, current_df: DataFrame, by: Sequence[str], bins: int
) -> tuple[DataFrame, DataFrame]:
    ranks = RankedValues(as_baseline(baseline_df), by)
    groups_df = materialize(ranks.summary(bins).select(*by, "cuts"))
    return groups_df, _count_in_bins(
        ranks.counts.unionByName(as_current(current_df)), groups_df, by, bins
    )


def _count_in_bins(
    value_counts_df: DataFrame, groups_df: DataFrame, by: Sequence[str], bins: int
) -> DataFrame:
    binned_df = skew_aware_join(value_counts_df, groups_df, *by, how="left").withColumn(
        "bin_no", bin_index("value", "cuts", bins)
    )
    return sum_side_counts(binned_df, [*by, "bin_no"])


def _psi_by_group(
    groups_df: DataFrame, counts_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    # Each group is already aggregated to one row per bin, so the window partitions are small.
    proportions = (
        F.try_divide(count_col, F.sum(count_col).over(Window.partitionBy(*by)))
        for count_col in SIDE_COUNT_COLUMNS
    )
    totals_df = sum_side_counts(
        counts_df.withColumn("psi", psi_term(*proportions)),
        by,
        F.sum("psi").alias("psi"),
    )
    n_bins_df = groups_df.withColumn("cuts", F.size("cuts") + 1).withColumnRenamed(
        "cuts", "n_bins"
    )
    return totals_df.join(n_bins_df, list(by), "left").fillna(1, "n_bins")


def _explode_bins(groups_df: DataFrame, by: Sequence[str]) -> DataFrame:
    bins_df = groups_df.selectExpr("*", "explode(sequence(0, size(cuts))) as bin_no")
    return bins_df.selectExpr(
        *by,
        "bin_no",
        "get(cuts, bin_no - 1) as lower_edge",
        "get(cuts, bin_no) as upper_edge",
    )
