"""Incrementally sessionise the session-keyed event stream into a visits table.

Spark's session windows need a watermark for incremental updates, but this job accepts arbitrarily late events. Each
batch is therefore aggregated into partial visits and merged with the stored visits for the same sessions and days.
Partial visits stored in different day partitions are merged on read, so a batch only scans its own partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import DAY, period_index
from tallyhouse.operators.frames import union_tables
from tallyhouse.operators.metrics.sessions import (
    IDLE_TIMEOUT_SECONDS,
    merge_visits,
    aggregate_partial_visits,
)
from tallyhouse.runtime.files import Folder
from tallyhouse.sources.stored import UpsertTable
from tallyhouse.streaming.runner import Job, Runner

VISITS_SCHEMA = "session_id string, first_ts double, last_ts double, n_events bigint, n_purchases bigint"


class VisitStore:
    """Visits keyed by session and start time. ``absorbed`` soft-deletes a visit that a late event merged into an earlier one."""

    def __init__(self, folder: Folder, idle_seconds: int = IDLE_TIMEOUT_SECONDS):
        day_partition = period_index("first_ts", DAY)
        self.table = UpsertTable(
            folder,
            f"{VISITS_SCHEMA}, absorbed boolean",
            ["session_id", "first_ts"],
            day_partition,
        )
        self.idle_seconds = idle_seconds

    def apply(self, events_df: DataFrame, batch_id: str) -> None:
        """Upsert the visits that the events start, extend or merge."""
        self.table.merge(
            aggregate_partial_visits(events_df, self.idle_seconds),
            self._changed_visits,
            batch_id,
            on=["session_id"],
        )

    def read(self) -> DataFrame:
        """Read one row per visit, including visits still in progress."""
        return merge_visits(self.table.read().where("not absorbed"), self.idle_seconds)

    def _changed_visits(
        self, partial_visits_df: DataFrame, stored_df: DataFrame
    ) -> DataFrame:
        """Return a row for each changed visit, plus a tombstone for each stored visit that it absorbed."""
        existing_df = stored_df.where("not absorbed").withColumn(
            "stored_as", F.col("first_ts")
        )
        merged_df = merge_visits(
            union_tables([partial_visits_df, existing_df], fill=True),
            self.idle_seconds,
            F.collect_list("stored_as").alias("stored_as"),
            F.bool_or(F.isnull("stored_as")).alias("changed"),
        )
        updates_df = merged_df.where("changed").selectExpr(
            "*", "explode(array_union(stored_as, array(first_ts))) as key_ts"
        )
        return updates_df.withColumns(
            {"absorbed": F.expr("key_ts != first_ts"), "first_ts": F.col("key_ts")}
        )


def track_visits(events_df: DataFrame, store: VisitStore, runner: Runner) -> Job:
    """Maintain the visits table from a stream of events."""
    return runner.start("visits", events_df, store.apply)
