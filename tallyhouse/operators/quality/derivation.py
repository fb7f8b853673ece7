"""Derive a table's expectations from a trusted baseline."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tallyhouse.functions.numbers import as_number, safe_divide, missing_to_null
from tallyhouse.functions.text import quoted
from tallyhouse.operators.quality.checks import matches_type

# Logical type names used in a derived schema, with narrower types listed first.
_LOGICAL_TYPE_NAMES = ("int", "float", "string", "bool", "datetime")


def derive_strictest_expectations(
    baseline_df: DataFrame, measure_cols: Sequence[str]
) -> dict[str, Any]:
    """Return the ``schema`` and ``checks`` of the strictest suite that the baseline passes, using a single scan.

    Each column's null rate is capped at its baseline rate, and each of ``measure_cols`` must stay within its baseline
    minimum and maximum. A measure with no values is unbounded, and an empty baseline allows no missing values.
    """
    column_types = {column.name: column.dataType for column in baseline_df.schema}
    if missing_cols := [name for name in measure_cols if name not in column_types]:
        raise ValueError(f"The baseline lacks the measures {missing_cols}")

    def null_rate_expr(name: str) -> Column:
        is_missing = F.isnull(missing_to_null(F.col(quoted(name)), column_types[name]))
        return safe_divide(F.count_if(is_missing), F.count("*"), if_empty=0.0)

    def min_max_expr(name: str) -> Column:
        numeric_col = as_number(F.col(quoted(name)), column_types[name])
        return F.array(F.min(numeric_col), F.max(numeric_col))

    null_rates, ranges = baseline_df.agg(
        F.array(*map(null_rate_expr, column_types)),
        F.array(*map(min_max_expr, measure_cols)),
    ).first()
    null_checks = [
        {"type": "null_check", "column": name, "threshold": rate}
        for name, rate in zip(column_types, null_rates)
    ]
    range_checks = [
        {
            "type": "range_check",
            "column": name,
            "min": low,
            "max": high,
            "threshold": 1.0,
        }
        for name, (low, high) in zip(measure_cols, ranges)
    ]
    return {
        "schema": {
            name: _get_logical_type(data_type)
            for name, data_type in column_types.items()
        },
        "checks": [{"type": "schema_check"}, *null_checks, *range_checks],
    }


def _get_logical_type(data_type: DataType) -> str:
    return next(
        (name for name in _LOGICAL_TYPE_NAMES if matches_type(data_type, name)),
        data_type.simpleString(),
    )
