"""Helpers for samples: DataFrames with a ``value`` column of type double and any grouping columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import as_number
from tallyhouse.functions.text import quoted

SIDE_COUNT_COLUMNS = ("n_baseline", "n_current")


def sample(df: DataFrame, column: str, *group_cols: str | Column) -> DataFrame:
    """Select all numeric values of a column, keeping infinities and dropping nulls, NaN and non-numeric strings."""
    return df.select(*group_cols, _numeric_column(df, column).alias("value")).where(
        "value is not null"
    )


def unpivot_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot the numeric values of several columns into ``column_name`` and ``value`` in a single scan."""
    structs = (
        F.struct(
            F.lit(name).alias("column_name"), _numeric_column(df, name).alias("value")
        )
        for name in columns
    )
    return df.select(F.inline(F.array(*structs))).where("value is not null")


def as_baseline(df: DataFrame) -> DataFrame:
    """Add count columns that mark each row as one baseline observation."""
    return df.selectExpr("*", "1L as n_baseline", "0L as n_current")


def as_current(df: DataFrame) -> DataFrame:
    """Add count columns that mark each row as one current observation."""
    return df.selectExpr("*", "0L as n_baseline", "1L as n_current")


def pooled(baseline_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Union the baseline and current samples, adding count columns that mark each row's source."""
    return as_baseline(baseline_df).unionByName(as_current(current_df))


def sum_side_counts(df: DataFrame, by: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Sum the baseline and current counts per group, along with any extra aggregations."""
    return df.groupBy(*map(quoted, by)).agg(
        *(F.expr(f"sum({name}) as {name}") for name in SIDE_COUNT_COLUMNS), *extra_aggs
    )


def _numeric_column(df: DataFrame, column: str) -> Column:
    if column not in df.columns:
        raise ValueError(f"Column {column!r} is not among {df.columns}")
    return as_number(F.col(quoted(column)), df.schema[column].dataType)
