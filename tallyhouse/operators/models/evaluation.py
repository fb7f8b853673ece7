"""Ranking metrics for model evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ordered import OrderedGroups


def area_under_roc(df: DataFrame, score_column: str, label_column: str) -> float | None:
    """Compute the exact ROC AUC: the probability that a positive outscores a negative, with ties counting half.

    Returns None unless both classes are present.
    """
    score_counts = df.groupBy(score_column).agg(
        F.count_if(label_column).alias("positives"),
        F.count_if(~F.col(label_column)).alias("negatives"),
    )
    ranked = OrderedGroups.in_ranges(score_counts, [], [score_column]).running_sums(
        {"negatives_upto": F.col("negatives")}
    )
    u_statistic_sql = "sum(positives * (negatives_upto - negatives / 2))"
    return ranked.selectExpr(
        f"try_divide({u_statistic_sql}, double(sum(positives)) * sum(negatives))"
    ).first()[0]
