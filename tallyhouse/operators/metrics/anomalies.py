"""Anomaly detection using an exponentially weighted moving average (EWMA) and variance."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import is_finite
from tallyhouse.operators.ordered import OrderedGroups

_RESULT_SCHEMA = "metric string, window_start double, value double, expected double, is_anomaly boolean"
# Keeps rounding noise from being flagged while the variance is 0.
_NOISE_TOLERANCE = 1e-9


def detect_anomalies(
    metrics: DataFrame,
    alpha: float = 0.1,
    z_threshold: float = 3.0,
    min_history: int = 20,
) -> DataFrame:
    """Compare each finite value with its metric's EWMA and variance as of the previous window.

    The recurrence is sequential, but after ``compute_warmup_rows(alpha)`` rows the contribution of its
    initial state underflows a double. Each series is therefore split into blocks of that length, which
    are computed independently and in parallel, each using the previous block as warm-up.
    """
    block_size = compute_warmup_rows(alpha)
    finite_metrics = metrics.where(is_finite("value")).select(
        "metric", "window_start", "value"
    )
    numbered = OrderedGroups.in_time(
        finite_metrics, ["metric"], "window_start"
    ).running_sums({"row_no": F.lit(1).cast("long")}, totals={"n_rows": "row_no"})
    current_block, last_block = (
        f"({name} - 1) div {block_size}" for name in ("row_no", "n_rows")
    )
    blocks = numbered.selectExpr(
        *finite_metrics.columns,
        "row_no",
        f"explode(sequence({current_block}, least({current_block} + 1, {last_block}))) as block",
    )
    detector = _make_ewma_detector(alpha, z_threshold, min_history, block_size)
    return blocks.groupBy("metric", "block").applyInArrow(detector, _RESULT_SCHEMA)


def compute_warmup_rows(alpha: float) -> int:
    """Return the number of EWMA updates needed to decay the largest double below the smallest positive double."""
    if not 0 < alpha < 1:
        raise ValueError(
            f"The weight of a new value must lie between 0 and 1, not {alpha}"
        )
    return math.ceil(
        (math.log(math.ulp(0.0)) - math.log(sys.float_info.max)) / math.log1p(-alpha)
    )


def _make_ewma_detector(
    alpha: float, z_threshold: float, min_history: int, block_size: int
) -> Callable[[pa.Table], pa.Table]:
    """Build the per-block detector as a closure, so executors can run it without this package installed."""

    def detect_in_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("row_no")
        values = block["value"].to_numpy().tolist()
        start_index = block["row_no"][0].as_py() - 1
        ewma = values[0]
        variance = 0.0
        expected = []
        is_anomaly = []
        for n_prior_rows, value in enumerate(values, start_index):
            error = value - ewma
            expected.append(ewma if n_prior_rows else None)
            is_anomaly.append(
                n_prior_rows >= min_history
                and abs(error) > z_threshold * math.sqrt(variance) + _NOISE_TOLERANCE
            )
            ewma += alpha * error
            variance = (1 - alpha) * (variance + alpha * error * error)
        result = block.select(["metric", "window_start", "value"])
        result = result.append_column("expected", pa.array(expected, pa.float64()))
        result = result.append_column("is_anomaly", pa.array(is_anomaly, pa.bool_()))
        return result.slice(block["block"][0].as_py() * block_size - start_index)

    return detect_in_block
