"""Running totals, row numbers and lagged values over groups too large for one task.

A standard window function sends a whole group to one task. Here each group is split into consecutive blocks.
Each block is aggregated to one row, and these aggregates give every block an *opening* row that carries the
state of the preceding blocks. The window function then runs on each block independently.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.times import DAY
from tallyhouse.runtime.scratch import checkpoint_to_scratch
from tallyhouse.runtime.session import shuffle_partitions

BLOCK_COLUMN = "_block"

_IS_OPENING_COLUMN = "_is_opening"


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped, ordered rows with a ``BLOCK_COLUMN`` that is non-decreasing in each group's sort order."""

    rows: DataFrame
    by: Sequence[str]
    order: Sequence[str | Column]
    n_blocks: int | None = None

    @classmethod
    def in_time(
        cls,
        df: DataFrame,
        by: Sequence[str],
        time_column: str,
        *tiebreakers: str,
        span: float = DAY,
    ) -> OrderedGroups:
        """Order rows aggregated by window or interval. Blocks are ``span``-sized time buckets, needing no extra job."""
        return cls(
            df.withColumn(
                BLOCK_COLUMN, F.floor(F.nanvl(time_column, F.lit(math.inf)) / span)
            ),
            by,
            [time_column, *tiebreakers],
        )

    @classmethod
    def in_ranges(
        cls, df: DataFrame, by: Sequence[str], order: Sequence[str | Column]
    ) -> OrderedGroups:
        """Order arbitrary rows. Blocks are range partitions, so they are balanced regardless of value distribution.

        Spark resamples the range boundaries in every job, so a checkpoint keeps them stable.
        """
        partitioned = checkpoint_to_scratch(
            df.repartitionByRange(*by, *order).withColumn(
                BLOCK_COLUMN, F.spark_partition_id()
            )
        )
        return cls(partitioned, by, order, shuffle_partitions(df.sparkSession))

    def numbered(self, name: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        return self.running_sums({name: F.lit(1).cast("long")})

    def running_sums(
        self, exprs: Mapping[str, Column], totals: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Add the cumulative sum of each expression, including the current row.

        ``totals`` maps additional output column names to the keys of ``exprs`` to sum over the whole group.
        """
        totals = totals or {}
        df = self.rows.withColumns(dict(exprs))
        block_sums = df.groupBy(*self.by, BLOCK_COLUMN).agg(
            *(F.sum(name).alias(name) for name in exprs)
        )
        group_window = self._across_blocks().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        opening_rows = block_sums.withColumns(
            {name: F.sum(name).over(_before(self._across_blocks())) for name in exprs}
            | {
                name: F.sum(source_column).over(group_window)
                for name, source_column in totals.items()
            }
        )
        running_window = self._within_block().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return self._continued(
            df,
            opening_rows,
            {name: F.sum(name).over(running_window) for name in exprs}
            | {name: F.first(name).over(running_window) for name in totals},
        )

    def max_before(self, name: str, value: Column) -> DataFrame:
        """Add the maximum of ``value`` over the group's preceding rows, or null for its first row."""
        return self._look_back(
            name, value, lambda window: F.max(name).over(_before(window))
        )

    def with_previous(self, *columns: str) -> DataFrame:
        """Add a ``previous`` struct with the preceding row's sort columns and ``columns``.

        The sort order must be given as column names, sorted ascending.
        """
        return self._look_back(
            "previous", F.struct(*self.order, *columns), F.lag("previous").over
        )

    def _look_back(
        self, name: str, value: Column, window_fn: Callable[[WindowSpec], Column]
    ) -> DataFrame:
        df = self.rows.withColumn(name, value)
        block_maxima = df.groupBy(*self.by, BLOCK_COLUMN).agg(F.max(name).alias(name))
        opening_rows = block_maxima.withColumn(name, window_fn(self._across_blocks()))
        return self._continued(
            df, opening_rows, {name: window_fn(self._within_block())}
        )

    def _continued(
        self, df: DataFrame, opening_rows: DataFrame, columns: dict[str, Column]
    ) -> DataFrame:
        combined = df.unionByName(
            opening_rows.withColumn(_IS_OPENING_COLUMN, F.lit(True)),
            allowMissingColumns=True,
        )
        if self.n_blocks:
            # Hash partitioning would cause skew, sending several large blocks to one task and none to another.
            combined = combined.repartitionById(self.n_blocks, BLOCK_COLUMN)
        return (
            combined.withColumns(columns)
            .where(F.isnull(_IS_OPENING_COLUMN))
            .drop(_IS_OPENING_COLUMN, BLOCK_COLUMN)
        )

    def _across_blocks(self) -> WindowSpec:
        return Window.partitionBy(*self.by).orderBy(BLOCK_COLUMN)

    def _within_block(self) -> WindowSpec:
        return Window.partitionBy(*self.by, BLOCK_COLUMN).orderBy(
            F.desc(_IS_OPENING_COLUMN), *self.order
        )


def merge_spans(
    spans: DataFrame, by: Sequence[str], max_gap: float, aggs: Sequence[Column]
) -> DataFrame:
    """Merge each group's intervals (``first_ts`` to ``last_ts``) that are at most ``max_gap`` apart.

    ``aggs`` aggregate the remaining columns. Callers limit the number of intervals per group by merging
    in stages: first within time buckets, then across them.
    """
    window = Window.partitionBy(*by).orderBy("first_ts", "last_ts")
    max_previous_end = F.max("last_ts").over(_before(window))
    is_new_span = F.coalesce(
        F.col("first_ts") - max_previous_end > max_gap, F.lit(True)
    )
    with_span_ids = spans.withColumn("_span", is_new_span).withColumn(
        "_span", F.count_if("_span").over(window)
    )
    bounds = F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    return with_span_ids.groupBy(*by, "_span").agg(*bounds, *aggs).drop("_span")


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
