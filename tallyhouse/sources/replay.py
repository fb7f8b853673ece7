"""Replay stored rows in order, as incremental batches or as a stream, to backfill a job's output."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.runtime.files import Folder

REPLAY_BATCHES = 3
EVERY_POSITION = "every position"

Cuts = Sequence[int] | Literal["every position"] | None

_BATCH_COLUMN = "replay_batch"
_QUANTILE_ACCURACY_PER_PART = 50


def compute_split_points(
    df: DataFrame, position: Column, parts: int = REPLAY_BATCHES
) -> list[int]:
    """Compute the values of an integer ``position`` column that split the rows into roughly equal parts.

    Split points are strictly increasing and below the maximum position, so a skewed value cannot collapse them all.
    """
    quantiles = [i / parts for i in range(1, parts + 1)]
    bounds = (
        df.agg(
            F.percentile_approx(
                position, quantiles, _QUANTILE_ACCURACY_PER_PART * parts
            )
        ).first()[0]
        or [0] * parts
    )
    for i in reversed(range(parts - 1)):
        bounds[i] = min(bounds[i], bounds[i + 1] - 1)
    return bounds[:-1]


def split_into_ranges(
    df: DataFrame, column: str, parts: int = REPLAY_BATCHES
) -> list[DataFrame]:
    """Split rows into consecutive ranges of a non-null integer or timestamp column. Equal values share a range.

    Each range is a simple predicate on the column, so it reads only the files that overlap it.
    """
    value = F.col(column)
    is_timestamp = dict(df.dtypes)[column] == "timestamp"
    remaining_df, range_dfs = df, []
    for split_point in compute_split_points(
        df, F.unix_micros(value) if is_timestamp else value, parts
    ):
        bound = F.timestamp_micros(F.lit(split_point)) if is_timestamp else split_point
        range_dfs.append(remaining_df.where(value <= bound))
        remaining_df = df.where(value > bound)
    return [*range_dfs, remaining_df]


def write_partition_folders(
    df: DataFrame, partition_col: Column, folder: Folder
) -> dict[int | None, Folder]:
    """Write rows partitioned by an integer column in one pass. Return the folders in ascending order, null last."""
    df.withColumn(_BATCH_COLUMN, partition_col).write.partitionBy(
        _BATCH_COLUMN
    ).parquet(folder.path)
    values = (
        name.removeprefix(f"{_BATCH_COLUMN}=")
        for name in folder.names()
        if name.startswith(_BATCH_COLUMN)
    )
    folders = {
        int(value) if value.lstrip("-").isdigit() else None: folder
        / f"{_BATCH_COLUMN}={value}"
        for value in values
    }
    return {
        value: folders[value]
        for value in sorted(folders, key=lambda value: (value is None, value))
    }


class Replay:
    """A file stream source that replays stored rows one batch at a time.

    Each split point is the inclusive upper bound of a batch's ``position``, and null positions come last. By default
    batches are roughly equal in size. With ``EVERY_POSITION``, each distinct position is its own batch.
    Rows are copied once, in parallel across executors, so a large batch spans multiple files.
    """

    def __init__(
        self, df: DataFrame, position: Column, folder: Folder, split_points: Cuts = None
    ):
        self._schema = df.schema
        self._inbox = (folder / "inbox").create()
        self._processed: list[int] = []
        if split_points == EVERY_POSITION:
            # Without this shuffle, unsorted input would produce one file per task and position.
            rebalanced_df = df.withColumn(_BATCH_COLUMN, position).hint(
                "rebalance", _BATCH_COLUMN
            )
            self._waiting = list(
                write_partition_folders(
                    rebalanced_df, F.col(_BATCH_COLUMN), folder / "waiting"
                ).values()
            )
        else:
            split_points = (
                compute_split_points(df, position)
                if split_points is None
                else split_points
            )
            batch_col = F.lit(len(split_points))
            for batch_index, split_point in reversed(list(enumerate(split_points))):
                batch_col = F.when(position <= split_point, batch_index).otherwise(
                    batch_col
                )
            self._waiting = list(
                map(
                    write_partition_folders(df, batch_col, folder / "waiting").get,
                    range(len(split_points) + 1),
                )
            )
        self.batches = range(len(self._waiting))

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame that reads batches as they are delivered."""
        reader = self._inbox.spark.readStream.schema(self._schema)
        return reader.option("recursiveFileLookup", True).parquet(self._inbox.path)

    def deliver(self, batch_index: int) -> None:
        """Move a batch into the source directory. Like a streaming checkpoint, this relies on an atomic rename."""
        if staged_dir := self._waiting[batch_index]:
            staged_dir.move_to(self._inbox / f"batch-{batch_index}")

    def mark_processed(self, batch_index: int) -> None:
        """Record that the stream has committed a delivered batch and will not read it again."""
        if self._waiting[batch_index]:
            self._processed.append(batch_index)

    def withdraw_processed(self) -> None:
        """Move processed batches out of the source directory, which Spark lists in full on every trigger.

        Moving a folder during a listing can make it fail, so call this only while the stream is processing a batch.
        """
        while self._processed:
            batch_index = self._processed.pop()
            (self._inbox / f"batch-{batch_index}").move_to(self._waiting[batch_index])
