"""Exact quantiles and Kolmogorov-Smirnov distances for samples of any size.

Spark's exact ``percentile`` collects a group's values in a single task. This module instead aggregates samples to
counts per distinct value and derives ranks from running sums over balanced range partitions. No group has to be
sorted in a single task, and the cost does not grow with the number of groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ordered import BLOCK_COLUMN, OrderedGroups
from tallyhouse.operators.quality.samples import sum_side_counts

# Round bin edges so that floating-point error from interpolation cannot move a value on an edge into another bin.
CUT_DECIMALS = 6


class RankedValues:
    """Each group's sorted distinct values with their baseline and current ``counts``, computed in one scan."""

    def __init__(self, value_counts_df: DataFrame, by: Sequence[str]):
        self._by = by
        self._ordered = OrderedGroups.in_ranges(
            sum_side_counts(value_counts_df, [*by, "value"]), by, ["value"]
        )
        self.counts = self._ordered.rows.drop(BLOCK_COLUMN)

    def summary(self, bins: int = 1) -> DataFrame:
        """Return one summary row per group.

        ``cuts`` holds the baseline's distinct quantiles at 0, 1/bins, ..., 1, excluding the lowest and highest.
        ``ks`` is the maximum difference between the two empirical CDFs and ``at_value`` the smallest value where it
        occurs; they are 0 and null if either sample is empty. ``n_baseline`` and ``n_current`` are the sample sizes.
        """
        if bins < 1:
            raise ValueError(f"There must be at least one bin, not {bins}")
        ranked_df = self._ordered.running_sums(
            {"baseline_upto": F.col("n_baseline"), "current_upto": F.col("n_current")},
            totals={"baseline_total": "baseline_upto", "current_total": "current_upto"},
        )
        # Cross-multiply the integer counts instead of dividing, so that equal CDF differences compare exactly equal.
        cdf_diff_sql = "abs(baseline_upto::decimal(17,0) * current_total - current_upto::decimal(17,0) * baseline_total)"
        neighbor_sql = (
            f"if({_is_quantile_neighbor(bins)}, struct(baseline_upto, value), null)"
        )
        groups_df = ranked_df.groupBy(*self._by, "baseline_total", "current_total").agg(
            F.expr(f"max(struct({cdf_diff_sql} as gap, -value as negated)) as widest"),
            F.expr(f"sort_array(collect_list({neighbor_sql})) as neighbours"),
        )
        return groups_df.selectExpr(
            "*", f"{_distinct_quantiles(bins)} as quantiles"
        ).selectExpr(
            *self._by,
            "baseline_total as n_baseline",
            "current_total as n_current",
            "slice(quantiles, 2, greatest(size(quantiles) - 2, 0)) as cuts",
            "coalesce(try_divide(double(widest.gap), double(baseline_total) * current_total), 0d) as ks",
            "if(least(baseline_total, current_total) > 0, -widest.negated, null) as at_value",
        )


def _is_quantile_neighbor(bins: int) -> str:
    """Build a SQL predicate for the baseline values needed to interpolate quantiles (at most two per quantile)."""
    previous_rank = "greatest(baseline_upto - n_baseline - 1, 0)"
    last_rank = "greatest(baseline_total - 1, 1)"
    next_quantile = f"({previous_rank} * {bins} + {last_rank} - 1) div {last_rank}"
    return f"n_baseline > 0 and ({next_quantile}) * (baseline_total - 1) div {bins} < baseline_upto"


def _distinct_quantiles(bins: int) -> str:
    """Build SQL for the distinct quantiles, interpolating quantile ``q`` at the zero-based rank ``(n - 1) * q / bins``."""
    scaled_rank = "(baseline_total - 1) * q"
    low, high = (
        f"get(filter(neighbours, it -> it.baseline_upto > {scaled_rank} div {bins} + {offset}), 0).value"
        for offset in (0, 1)
    )
    weight = f"({scaled_rank} % {bins} / {bins})"
    interpolated = f"nanvl((1 - {weight}) * {low} + {weight} * {high}, {low})"
    quantile = f"round(if({weight} = 0 or {low} = {high}, {low}, {interpolated}), {CUT_DECIMALS})"
    return f"array_distinct(transform(sequence(0, {bins}), q -> {quantile}))"
