"""Data mixing with time-varying source weights, using only built-in Spark functions.

Training time runs from 0 to 1. A source's *schedule* is a piecewise linear function, given as weights at evenly spaced
knots. Its integral determines the source's share of the word budget, and its integral up to a given time is the
cumulative demand for those words. The source's documents are randomly ordered and concatenated, for multiple epochs
if needed. Each copy's *position* is the time at which cumulative demand reaches its midpoint, so sorting by position
interleaves all sources according to their schedules.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.llm.common.columns import quoted_col, uniform, word_count
from tallyhouse.operators.keyed import last_per_key, skew_aware_join
from tallyhouse.operators.ordered import OrderedGroups
from tallyhouse.runtime.scratch import materialize
from tallyhouse.runtime.session import shuffle_partitions

# Schedules with mean weights 1, 2 and 3: the lowest tier ramps down during training and the highest ramps up.
RISING_TIERS = ((1.5, 1.0, 0.5), (2.0, 2.0, 2.0), (2.5, 3.0, 3.5))

_BLOCKS_PER_PARTITION = 16


@dataclass(frozen=True)
class MixingBudget:
    """Word budget for the mix: a fraction ``share`` of the corpus, with each source capped at ``max_epochs`` epochs."""

    share: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 <= self.share < math.inf and 0 < self.max_epochs < math.inf):
            raise ValueError(
                f"Expected a finite share from 0 and finite, positive epochs: {self}"
            )


def assign_tiered_schedules(
    docs: DataFrame,
    tiers: Sequence[Sequence[float]] = RISING_TIERS,
    *,
    source_column: str = "source",
) -> DataFrame:
    """Assign tier schedules to sources round-robin, in code point order with the null source last."""
    sources = docs.select(quoted_col(source_column).alias("source")).distinct()
    numbered = OrderedGroups.in_ranges(
        sources, [], [F.asc_nulls_last("source")]
    ).numbered("number")
    tier = ((F.col("number") - 1) % len(tiers)).cast("int")
    return numbered.select(
        "source",
        F.get(F.lit([list(weights) for weights in tiers]), tier).alias("weights"),
    )


def build_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    budget: MixingBudget = MixingBudget(),
    *,
    size: Column | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Return every row as the struct ``doc``, with ``source``, ``size``, ``source_size``, ``target`` and ``positions``.

    ``schedules`` has ``source`` and ``weights`` columns; a single weight means a constant schedule. ``size`` defaults
    to the word count of ``text``. Targets are proportional to the schedule integrals, capped at ``max_epochs``
    times the source size, with any excess redistributed. A document is included in full once per position,
    so a source deviates from its target by at most half a document.

    Null is treated as a regular source. A source with no schedule, or with a negative, null or non-finite weight,
    has target 0. If a source has multiple schedules, the one that sorts last is used. Documents of size 0, including
    null texts, get no positions. Duplicate rows count as separate documents, and rows with the same ID, source and size
    are interchangeable. Otherwise the result is deterministic for a given seed. Empty input returns an empty result.
    """
    size = (
        word_count(F.col("text"))
        if size is None
        else F.greatest(size.cast("long"), F.lit(0))
    )
    doc_id = quoted_col(id_column)
    source = quoted_col(source_column)
    with_sizes = docs.select(
        F.struct("*").alias("doc"),
        _null_safe_join_key(source),
        doc_id.alias("id"),
        size.alias("size"),
    )

    # Bucket each source by ranges of a random sort key so that no task processes an entire source.
    n_blocks = _BLOCKS_PER_PARTITION * shuffle_partitions(docs.sparkSession)
    bucketed = with_sizes.withColumn("lot", uniform(F.lit(budget.seed), "id", "size"))
    bucketed = bucketed.withColumn("block", F.floor(F.col("lot") * n_blocks))
    block_sizes = materialize(
        bucketed.groupBy("source", "block").agg(F.sum("size").alias("size"))
    )
    offsets = block_sizes.select(
        "source",
        "block",
        _exclusive_cumulative_size(Window.partitionBy("source").orderBy("block")).alias(
            "start"
        ),
    )
    offsets = materialize(
        offsets.join(_targets(block_sizes, schedules, budget), "source")
    )
    with_offsets = bucketed.join(offsets, ["source", "block"], "left")

    block_window = Window.partitionBy("source", "block").orderBy("lot", "id", "size")
    with_offsets = with_offsets.withColumn(
        "middle",
        F.col("start") + _exclusive_cumulative_size(block_window) + F.col("size") / 2,
    )
    epochs = F.sequence(F.lit(0), F.lit(math.ceil(budget.max_epochs) - 1))
    midpoints = F.transform(
        epochs, lambda epoch: F.col("middle") + epoch * F.col("source_size")
    )
    selected_midpoints = F.filter(
        midpoints, lambda midpoint: (midpoint < F.col("target")) & (F.col("size") > 0)
    )
    positions = F.transform(
        selected_midpoints,
        lambda midpoint: _invert_cumulative_demand(midpoint / F.col("target")),
    )
    source = F.col("source.name").alias("source")
    return with_offsets.select(
        "doc", source, "size", "source_size", "target", positions.alias("positions")
    )


def sort_by_training_order(curriculum: DataFrame) -> DataFrame:
    """Explode a curriculum into its selected documents, with their original columns, range-sorted by position."""
    exploded = curriculum.select(
        "doc", "source", F.explode("positions").alias("position")
    )
    return exploded.orderBy("position", "source").select("doc.*")


def add_training_step(docs: DataFrame, *columns: str) -> DataFrame:
    """Select columns from a table written in training order and add each row's zero-based ``step``.

    Spark does not guarantee file read order, so the step is derived from the file path and row index.
    It is null unless the rows are read directly from Parquet files.
    """
    try:
        metadata = docs.metadataColumn("_metadata")
        rows = docs.select(
            *columns,
            metadata.file_path.alias("_file"),
            metadata.row_index.alias("_row"),
        )
    except AnalysisException:
        return docs.select(*columns, F.lit(None).cast("long").alias("step"))
    file_ends = OrderedGroups.in_ranges(
        rows.groupBy("_file").count(), [], ["_file"]
    ).running_sums({"end": F.col("count")})
    file_starts = materialize(
        file_ends.select(
            "_file", (file_ends["end"] - file_ends["count"]).alias("_first")
        )
    )
    return skew_aware_join(rows, file_starts, "_file").select(
        *columns, (F.col("_first") + F.col("_row")).alias("step")
    )


def _targets(
    block_sizes: DataFrame, schedules: DataFrame, budget: MixingBudget
) -> DataFrame:
    """Return each source's ``source_size``, ``target``, ``weights`` and cumulative ``areas`` at each knot."""
    source_sizes = block_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        source_sizes.join(_integrate_schedules(schedules), "source", "left").fillna(
            0, ["mean_weight"]
        )
    )
    weight = F.col("mean_weight")
    cap = F.col("source_size") * float(budget.max_epochs)

    # Water-filling: increase the words per unit of weight until no additional source reaches its cap.
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= words_per_weight * weight
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, words_per_weight * weight))
        words_per_weight = (budget.share * total_words - capped_words) / uncapped_weight
        prev_n_capped = n_capped


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Integrate with the trapezoidal rule and unit knot spacing. This is exact for piecewise linear schedules."""
    weights, areas = F.col("weights"), F.col("areas")
    keyed = schedules.select(
        _null_safe_join_key(F.col("source")),
        weights.cast("array<double>").alias("weights"),
    )
    valid = keyed.where(
        (F.size(weights) > 0)
        & F.forall(weights, lambda weight: (weight >= 0) & (weight < math.inf))
    )
    valid = valid.withColumn(
        "weights",
        F.when(F.size(weights) == 1, F.concat(weights, weights)).otherwise(weights),
    )
    cumulative_areas = F.aggregate(
        F.sequence(F.lit(1), F.size(weights) - 1),
        F.array(F.lit(0.0)).cast("array<double>"),
        lambda acc, i: F.array_append(
            acc, acc[i - 1] + (weights[i - 1] + weights[i]) / 2
        ),
    )
    integrated = last_per_key(valid, ["source"], ["weights"]).withColumn(
        "areas", cumulative_areas
    )
    return integrated.withColumn(
        "mean_weight", F.element_at(areas, -1) / (F.size(areas) - 1)
    )


def _invert_cumulative_demand(fraction: Column) -> Column:
    """Return the time when demand reaches ``fraction`` of its total: find the segment and solve its quadratic."""
    weights, areas = F.col("weights"), F.col("areas")
    demand = fraction * F.element_at(areas, -1)
    n_segments = F.size(areas) - 1
    segment = (
        F.least(F.size(F.filter(areas, lambda area: area < demand)), n_segments) - 1
    )
    remaining = demand - areas[segment]
    start_weight = weights[segment]
    slope = weights[segment + 1] - weights[segment]
    weight_at_demand = F.sqrt(
        F.greatest(start_weight * start_weight + 2 * slope * remaining, F.lit(0.0))
    )
    return (segment + 2 * remaining / (start_weight + weight_at_demand)) / n_segments


def _null_safe_join_key(source: Column) -> Column:
    """Wrap the source in a struct so that nulls compare equal in joins."""
    return F.struct(source.cast("string").alias("name")).alias("source")


def _exclusive_cumulative_size(window: WindowSpec) -> Column:
    return F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col("size")
