"""Multivariate drift detection using a classifier trained to distinguish current rows from baseline rows.

The model is naive Bayes, fitted with a single aggregation regardless of table size. A numeric feature's log odds
are a smooth trend plus linearly interpolated residuals per quantile bin; a categorical feature uses those of its bin.
Trends and residuals are shrunk, and zeroed unless statistically significant, so a column without drift adds no
noise, and after a simple shift the scores rank rows exactly as the shifted column does.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import (
    bin_index,
    double_array_sql,
    finite_or_null,
    nan_to_null,
)
from tallyhouse.operators.models.evaluation import area_under_roc

NUMERIC_BINS = 32
TEXT_BINS = 512

# Smooth each bin with this many rows, split by the class prior, so that sparse bins carry little weight.
_PRIOR_PSEUDOCOUNT = 2
_QUANTILE_ACCURACY = 1_000
# An effect is significant if its chi-squared statistic exceeds the null mean by this many standard deviations.
_SIGNIFICANCE = 6
_MISSING_BIN = -1


class DriftClassifierResult(NamedTuple):
    """The held-out rows scored with ``p_drifted``, and the ROC AUC of that score; 0.5 means no drift."""

    scored: DataFrame
    auc: float | None


class _BinStats(NamedTuple):
    """One feature's non-empty bins in order: index, mean scaled value, log odds minus the prior, inverse variance."""

    numbers: np.ndarray
    places: np.ndarray
    log_odds: np.ndarray
    precisions: np.ndarray

    def where(self, mask: np.ndarray) -> _BinStats:
        return _BinStats(*(field[mask] for field in self))


def classify_drift(
    df: DataFrame,
    is_current: Column,
    is_training: Column,
    numbers: Sequence[str],
    labels: Sequence[str],
) -> DriftClassifierResult:
    """Fit on the training rows' numeric (``numbers``) and categorical (``labels``) columns, then score the rest."""
    scaled_columns, numeric_bins = _encode_numeric_features(
        df.where(is_training), numbers
    )
    categorical_bins = [F.pmod(F.hash(name), F.lit(TEXT_BINS)) for name in labels]
    encoded = df.withColumns({"_is_current": is_current, **scaled_columns})
    features = [
        *zip(numeric_bins, map(F.col, scaled_columns)),
        *((bin_no, F.lit(0.0)) for bin_no in categorical_bins),
    ]
    prior, bin_stats = _collect_bin_stats(encoded.where(is_training), features)
    log_odds_terms = [
        *map(_numeric_log_odds, scaled_columns, bin_stats),
        *map(_categorical_log_odds, categorical_bins, bin_stats[len(scaled_columns) :]),
    ]
    scored = encoded.where(~is_training).withColumn(
        "p_drifted", 1 / (1 + F.exp(-sum(log_odds_terms, F.lit(prior))))
    )
    return DriftClassifierResult(
        scored.drop("_is_current", *scaled_columns),
        area_under_roc(scored, "p_drifted", "_is_current"),
    )


def _encode_numeric_features(
    training: DataFrame, numbers: Sequence[str]
) -> tuple[dict[str, Column], list[Column]]:
    """Return each numeric column's scaled value and quantile bin. Arctan scaling keeps order but bounds outliers."""
    probabilities = F.expr(
        double_array_sql(step / NUMERIC_BINS for step in range(1, NUMERIC_BINS))
    )
    values = [nan_to_null(F.col(name).cast("double")) for name in numbers]
    quantile_aggs = [
        F.percentile_approx(finite_or_null(value), probabilities, _QUANTILE_ACCURACY)
        for value in values
    ]
    scaled_columns, bins = {}, []
    for i, (value, quantiles) in enumerate(
        zip(values, training.agg(*quantile_aggs).first() if values else ())
    ):
        edges = sorted(set(quantiles or [0.0]))
        scaled_columns[f"_place_{i}"] = F.atan(
            (value - edges[len(edges) // 2]) / (edges[-1] - edges[0] or 1.0)
        )
        bin_no = bin_index(numbers[i], double_array_sql(edges), len(edges) + 1)
        bins.append(F.when(value.isNull(), _MISSING_BIN).otherwise(bin_no))
    return scaled_columns, bins


def _collect_bin_stats(
    training: DataFrame, features: Sequence[tuple[Column, Column]]
) -> tuple[float, list[_BinStats]]:
    """Return the prior log odds and each feature's bin statistics. Collects at most ``TEXT_BINS`` rows per feature."""
    feature_structs = F.array(
        *(
            F.struct(bin_no.alias("bin"), scaled_value.alias("place"))
            for bin_no, scaled_value in features
        )
    )
    bin_counts = (
        training.select(
            "_is_current", F.posexplode(feature_structs).alias("feature", "cell")
        )
        .groupBy("feature", "cell.bin")
        .agg(
            F.avg("cell.place"),
            F.count_if("_is_current"),
            F.count_if(~F.col("_is_current")),
        )
    )
    feature_ids, bin_ids, bin_means, current, baseline = (
        np.array(sorted(bin_counts.collect()), float).reshape(-1, 5).T
    )
    p_current = (1 + current[feature_ids == 0].sum()) / (
        2 + (current + baseline)[feature_ids == 0].sum()
    )
    prior = math.log(p_current / (1 - p_current))
    current = current + _PRIOR_PSEUDOCOUNT * p_current
    baseline = baseline + _PRIOR_PSEUDOCOUNT * (1 - p_current)
    bins = _BinStats(
        bin_ids.astype(int),
        bin_means,
        np.log(current / baseline) - prior,
        1 / (1 / current + 1 / baseline),
    )
    return prior, [bins.where(feature_ids == i) for i in range(len(features))]


def _numeric_log_odds(place: str, bins: _BinStats) -> Column:
    """Return the log-odds contribution of the scaled column ``place``. Missing values use a separate bin."""
    missing = bins.where(bins.numbers == _MISSING_BIN)
    observed = bins.where(bins.numbers != _MISSING_BIN)
    missing_log_odds = F.lit(
        float(_shrink_effects(missing.log_odds, missing.precisions, 1).sum())
    )
    if not len(observed.numbers):
        return F.when(F.isnull(place), missing_log_odds).otherwise(0.0)

    intercept, mean_value = np.average(
        [observed.log_odds, observed.places], axis=1, weights=observed.precisions
    )
    offsets = observed.places - mean_value
    sum_of_squares = observed.precisions @ offsets**2
    slope = _shrink_effects(
        observed.precisions
        @ (offsets * (observed.log_odds - intercept))
        / (sum_of_squares or 1),
        sum_of_squares,
        1,
    )
    residuals = _shrink_effects(
        observed.log_odds - intercept - slope * offsets,
        observed.precisions,
        len(offsets),
    )

    terms = [
        f"({intercept + residuals[0]:.17e}d) + ({slope:.17e}d) * ({place} - ({mean_value:.17e}d))"
    ]
    for start, width, delta in zip(
        observed.places, np.diff(observed.places), np.diff(residuals)
    ):
        if delta and width > 0:
            terms.append(
                f"({delta:.17e}d) * least(greatest(({place} - ({start:.17e}d)) / {width:.17e}d, 0d), 1d)"
            )
    return F.coalesce(F.expr(" + ".join(terms)), missing_log_odds)


def _categorical_log_odds(bin_no: Column, bins: _BinStats) -> Column:
    weights = np.zeros(TEXT_BINS)
    weights[bins.numbers] = _shrink_effects(
        bins.log_odds, bins.precisions, len(bins.numbers)
    )
    return F.get(F.expr(double_array_sql(weights)), bin_no)


def _shrink_effects(
    effects: np.ndarray, precisions: np.ndarray, degrees_of_freedom: int
) -> np.ndarray:
    """Shrink estimated effects to discount sampling noise, or zero them if they are not significant."""
    chi_squared = np.sum(precisions * effects**2)
    threshold = degrees_of_freedom + _SIGNIFICANCE * math.sqrt(2 * degrees_of_freedom)
    return effects * (
        1 - degrees_of_freedom / chi_squared if chi_squared > threshold else 0
    )
