"""Aggregate check results into a table score: a severity-weighted mean from 0 to 100."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Weight of a check in its table's score, by severity.
SEVERITY_WEIGHTS = {"info": 1, "warning": 2, "critical": 3}
DEFAULT_SEVERITY = "warning"
PERFECT_SCORE = 100.0


def normalized(results: DataFrame) -> DataFrame:
    """Clamp ``score`` to [0, 1], treating null and NaN as 0, and replace an unknown ``severity`` with the default."""
    severity = F.col("severity")
    return results.withColumns(
        {
            "score": F.expr("least(greatest(nanvl(score, 0d), 0d), 1d)"),
            "severity": F.when(severity.isin(*SEVERITY_WEIGHTS), severity).otherwise(
                DEFAULT_SEVERITY
            ),
        }
    )


def compute_table_scores(
    results: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute each group's ``table_score`` to four decimal places, based on ``score`` rather than ``passed``.

    If ``by`` is empty, return a single row, with a score of 100 when there are no results.
    """
    return normalized(results).groupBy(*by).agg(_table_score(), *extra_aggs)


def with_suite_score(results: DataFrame) -> DataFrame:
    """Add ``table_score`` to suite results. Uses a window, since declared suites have few results per table."""
    return normalized(results).select(
        "*", _table_score("over (partition by table_name)")
    )


def _table_score(over_clause: str = "") -> Column:
    weight_sql = (
        "case severity "
        + " ".join(f"when '{name}' then {w}" for name, w in SEVERITY_WEIGHTS.items())
        + " end"
    )
    # Sum as decimals so that row order cannot affect the rounding.
    mean_sql = f"100 * double(sum({weight_sql} * cast(score as decimal(17,16))) {over_clause}) / sum({weight_sql}) {over_clause}"
    return F.expr(f"coalesce(bround({mean_sql}, 4), {PERFECT_SCORE}d) as table_score")
