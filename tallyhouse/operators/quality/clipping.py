"""Estimate range bounds from data with outliers using iterative sigma clipping."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import double_array_sql, is_finite
from tallyhouse.operators.frames import (
    prepend_literal_columns,
    create_local_df,
    union_tables,
)
from tallyhouse.runtime.scratch import checkpoint_to_scratch

BOUNDS_SCHEMA = (
    "table_name string, column_name string, n_values bigint, n_kept bigint, n_rounds int, "
    "lower_bound double, upper_bound double"
)
# Moments centred more than this many standard deviations from the mean lose precision and are recomputed.
_MAX_OFFSET_DEVIATIONS = 100
# Values above this magnitude are scaled down by its square to avoid overflow when they are squared.
_LARGE_MAGNITUDE = 2.0**300
# Prevents rounding error from clipping a value that lies exactly on a bound.
_TIE_TOLERANCE_FACTOR = 1 + 1e-11


@dataclass
class _ClippingState:
    """Clipping state for one column. Clipped values stay excluded, so one interval defines the retained values."""

    low: float = -math.inf
    high: float = math.inf
    centre: float = 0.0
    unit: float = 1.0
    n_values: int = 0
    n_kept: int = 0
    n_rounds: int = 0
    bounds: tuple[float | None, float | None] = (None, None)

    def advance(self, stats: Row, n_sigma: float, max_rounds: int) -> bool:
        """Update the state from the moments of the retained values and return whether another pass is needed."""
        self.n_values, self.n_kept = self.n_values or stats.n, stats.n
        if self.n_rounds == max_rounds:
            return False
        scale = (
            _LARGE_MAGNITUDE * _LARGE_MAGNITUDE
            if max(-stats.least, stats.greatest) > _LARGE_MAGNITUDE
            else 1.0
        )
        if scale != self.unit or not stats.least <= self.centre <= stats.greatest:
            self.unit, self.centre = scale, min(
                max(self.centre, stats.least), stats.greatest
            )
            return True
        mean = self.centre + scale * stats.offset
        stddev = scale * math.sqrt(max(stats.square - stats.offset * stats.offset, 0.0))
        if abs(mean - self.centre) > _MAX_OFFSET_DEVIATIONS * stddev:
            self.centre = mean
            return True
        self.n_rounds += 1
        self.centre, self.bounds = mean, (
            mean - n_sigma * stddev,
            mean + n_sigma * stddev,
        )
        half_width = n_sigma * stddev * _TIE_TOLERANCE_FACTOR
        self.low, self.high = max(self.low, mean - half_width), min(
            self.high, mean + half_width
        )
        return stats.least < self.low or stats.greatest > self.high


def compute_sigma_clipped_bounds(
    spark: SparkSession,
    samples: Mapping[tuple[str, str], DataFrame],
    n_sigma: float = 3,
    max_rounds: int = 50,
) -> DataFrame:
    """Return mean +/- ``n_sigma`` standard deviations for each (table, column) sample after sigma clipping.

    Clipping stops at convergence or after ``max_rounds``. The tables are scanned once to count each distinct
    finite value. Each iteration then runs one aggregation over the counts of all columns, returning a row per column.
    """
    values_df = union_tables(
        prepend_literal_columns(sample_df, sample_no=index)
        for index, sample_df in enumerate(samples.values())
    )
    counts_df = checkpoint_to_scratch(
        values_df.where(is_finite("value")).groupBy("sample_no", "value").count()
    )
    states = [_ClippingState() for _ in samples]
    active_indices = list(range(len(states)))
    while active_indices:
        moments = _compute_moments(counts_df, states, active_indices).collect()
        active_indices = [
            row.sample_no
            for row in moments
            if states[row.sample_no].advance(row, n_sigma, max_rounds)
        ]
    rows = [
        (*key, state.n_values, state.n_kept, state.n_rounds, *state.bounds)
        for key, state in zip(samples, states)
    ]
    return create_local_df(spark, rows, BOUNDS_SCHEMA)


def _compute_moments(
    counts_df: DataFrame, states: list[_ClippingState], active_indices: list[int]
) -> DataFrame:
    """Compute moments of the retained values about each column's centre. Passing bounds as arrays avoids repeated codegen."""
    lower_bounds = double_array_sql(
        state.low if index in active_indices else math.inf
        for index, state in enumerate(states)
    )
    upper_bounds = double_array_sql(state.high for state in states)
    centres = double_array_sql(state.centre / state.unit for state in states)
    scales = double_array_sql(state.unit for state in states)
    return (
        counts_df.where(
            f"value between {lower_bounds}[sample_no] and {upper_bounds}[sample_no]"
        )
        .selectExpr(
            "*", f"value / {scales}[sample_no] - {centres}[sample_no] as distance"
        )
        .groupBy("sample_no")
        .agg(
            F.expr("sum(count) as n"),
            F.expr("sum(count * distance) / sum(count) as offset"),
            F.expr("sum(count * distance * distance) / sum(count) as square"),
            F.expr("min(value) as least"),
            F.expr("max(value) as greatest"),
        )
    )
