"""Event-time data quality metrics: hourly scores, daily drift and historical as-of scores.

The hourly and daily metrics each use a single aggregation, so they also support streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import (
    as_number,
    bin_index,
    double_array_sql,
    safe_divide,
    missing_to_null,
)
from tallyhouse.functions.times import DAY, MICROS, utc_date, utc_hour
from tallyhouse.operators.quality import drift
from tallyhouse.operators.quality.checks import age_hours, freshness_score
from tallyhouse.operators.quality.samples import unpivot_numeric_columns, sample
from tallyhouse.operators.quality.scoring import DEFAULT_SEVERITY, SEVERITY_WEIGHTS


class RatioCheck(NamedTuple):
    """A null check, or a range check if ``bounds`` is set. Its valid and total counts are additive over time."""

    column: str
    bounds: tuple[float, float] | None = None
    severity: str = DEFAULT_SEVERITY

    def counts(self, df: DataFrame) -> tuple[Column, Column]:
        """Return aggregate expressions for the number of valid rows and the number of evaluated rows."""
        column_and_type = F.col(self.column), df.schema[self.column].dataType
        if self.bounds is None:
            return F.count(missing_to_null(*column_and_type)), F.count("*")
        numeric_value = as_number(*column_and_type)
        return F.count_if(numeric_value.between(*self.bounds)), F.count(numeric_value)


class BaselineBins(NamedTuple):
    """The cut points and per-bin counts of a baseline distribution."""

    cuts: list[float]
    counts: list[int]

    @staticmethod
    def histogram(
        df: DataFrame, column: str, num_bins: int = drift.DEFAULT_BINS
    ) -> DataFrame:
        """Build a histogram of a column using exact quantile bins."""
        values_df = unpivot_numeric_columns(df, [column])
        return drift.histogram(
            values_df, values_df.where("false"), ["column_name"], num_bins
        )

    @classmethod
    def of(cls, histogram_df: DataFrame) -> BaselineBins:
        """Build baseline bins by collecting a histogram (one row per bin) to the driver."""
        bin_rows = sorted(histogram_df.collect(), key=lambda row: row.bin_no)
        return cls(
            [row.lower_edge for row in bin_rows[1:]],
            [row.n_baseline for row in bin_rows] or [0],
        )


def hourly_quality(
    df: DataFrame, time_col: str, checks: Mapping[str, RatioCheck]
) -> DataFrame:
    """Compute each check's score and their weighted mean per UTC hour. An hour passes if all scores are 1."""
    by_hour = df.where(F.isnotnull(time_col)).groupBy(
        utc_hour(time_col).alias("hour_start")
    )
    scores = (
        safe_divide(*check.counts(df), if_empty=1.0).alias(name)
        for name, check in checks.items()
    )
    weights = {name: SEVERITY_WEIGHTS[check.severity] for name, check in checks.items()}
    weighted_sum_sql = " + ".join(
        f"{weight} * {name}" for name, weight in weights.items()
    )
    return by_hour.agg(F.count("*").alias("n_rows"), *scores).selectExpr(
        "*",
        " and ".join(f"{name} = 1" for name in checks) + " as passed",
        f"100 * ({weighted_sum_sql}) / {sum(weights.values())} as quality_score",
    )


def daily_drift(
    df: DataFrame,
    time_col: str,
    column: str,
    baseline: BaselineBins,
    threshold: float = drift.PSI_THRESHOLD,
) -> DataFrame:
    """Compute the population stability index (PSI) for each UTC day against fixed baseline bins."""
    bin_indices = range(len(baseline.counts))
    values_df = sample(
        df.where(F.isnotnull(time_col)), column, utc_date(time_col).alias("date")
    )
    binned_df = values_df.withColumn(
        "bin_no", bin_index("value", double_array_sql(baseline.cuts), len(bin_indices))
    )
    daily_df = binned_df.groupBy("date").agg(
        F.count("*").alias("n_current"),
        *(F.expr(f"count_if(bin_no = {i}) as bin_{i}") for i in bin_indices),
    )
    baseline_ratios = (
        F.expr(f"try_divide({count}L, {sum(baseline.counts)}L)")
        for count in baseline.counts
    )
    psi = sum(
        drift.psi_term(ratio, F.expr(f"bin_{i} / n_current"))
        for i, ratio in enumerate(baseline_ratios)
    )
    return daily_df.select("date", "n_current", psi.alias("psi")).withColumn(
        "passed", F.col("psi") <= threshold
    )


def score_quality_as_of(
    df: DataFrame,
    time_col: str,
    checks: Mapping[str, RatioCheck],
    start: date,
    end: date,
    max_age_hours: float,
) -> DataFrame:
    """Score the table as of each UTC midnight from ``start`` to ``end`` inclusive, weighting all checks equally.

    Each row is aggregated once, under the earliest as-of date that includes it. The unpartitioned
    window for the running totals therefore processes only one row per requested day.
    """
    counts = {}
    for name, check in checks.items():
        counts[f"{name}_good"], counts[f"{name}_judged"] = check.counts(df)
    counts["n_rows"] = F.count("*")
    first_as_of = F.greatest(F.date_add(utc_date(time_col), 1), F.lit(start)).alias(
        "as_of"
    )
    daily_df = (
        df.where(F.isnotnull(time_col))
        .groupBy(first_as_of)
        .agg(
            F.max(time_col).alias("newest"),
            *(count.alias(name) for name, count in counts.items()),
        )
    )
    calendar_df = df.sparkSession.range((end - start).days + 1, numPartitions=1)
    window = Window.orderBy("as_of")
    cumulative_df = (
        calendar_df.select(
            F.date_add(F.lit(start), F.col("id").cast("int")).alias("as_of")
        )
        .join(daily_df, "as_of", "left")
        .withColumns(
            {name: F.sum(name).over(window) for name in counts}
            | {"newest": F.max("newest").over(window)}
        )
    )
    age = age_hours(F.col("newest"), F.unix_date("as_of").cast("long") * (DAY * MICROS))
    scores = {
        name: safe_divide(f"{name}_good", f"{name}_judged", if_empty=1.0)
        for name in checks
    }
    scores["freshness_score"] = freshness_score(age, max_age_hours)
    table_score = f"100 * ({' + '.join(scores)}) / {len(scores)} as table_score"
    return cumulative_df.withColumns(scores).selectExpr(
        "as_of", "coalesce(n_rows, 0) as n_rows", *scores, table_score
    )
