"""Incremental mart updates whose cost scales with the batch size rather than the full history.

Each batch's ID is recorded with the rows it writes, so after a restart completed batches
are skipped and partially applied batches are resumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import union_tables
from tallyhouse.operators.warehouse import marts
from tallyhouse.operators.warehouse.staging import StagedTables
from tallyhouse.runtime.files import Folder
from tallyhouse.schemas import RAW_TABLES
from tallyhouse.sources.stored import StoredTable, UpsertTable

_DAILY_SUM_FIELDS = f"n_events bigint, revenue {marts.REVENUE}, n_orders bigint"
DAILY_DETAILS_SCHEMA = (
    f"date date, user_word bigint, user_bits bigint, {_DAILY_SUM_FIELDS}"
)
DAILY_FACTS_SCHEMA = f"date date, dau bigint, {_DAILY_SUM_FIELDS}"
USER_DIMENSION_SCHEMA = (
    f"{RAW_TABLES['raw_users']}, n_events bigint, first_event_ts timestamp_ntz, last_event_ts timestamp_ntz, "
    f"n_completed_orders bigint, lifetime_revenue {marts.REVENUE}, inserted_by string, changed_by string"
)


class DailyFacts:
    """Daily active users, events and revenue. Late-arriving rows update the facts for their original date.

    Distinct user counts are not additive across batches, so each batch appends its daily user bitmaps to a log.
    The affected dates are then re-aggregated from their log partitions.
    """

    def __init__(self, folder: Folder):
        self.log = StoredTable(
            folder / "log", DAILY_DETAILS_SCHEMA, F.unix_date("date")
        )
        self.summary = UpsertTable(folder / "facts", DAILY_FACTS_SCHEMA, ["date"])

    def apply(
        self, batch_id: str, events_df: DataFrame, orders_df: DataFrame | None = None
    ) -> None:
        """Apply a batch of staged events and orders, and upsert the facts for the affected dates."""
        if self.summary.has(batch_id):
            return
        revenue_dfs = [] if orders_df is None else [marts.revenue_by_day(orders_df)]
        self.log.append(
            union_tables([marts.daily_activity(events_df), *revenue_dfs], fill=True),
            batch_id,
        )
        details_df = self.log.read(partitions=self.log.partitions_of_batch(batch_id))
        sum_exprs = [
            F.sum(name).alias(name) for name in ("n_events", "revenue", "n_orders")
        ]
        bitmaps_df = details_df.groupBy("date", "user_word").agg(
            F.bit_or("user_bits").alias("user_bits"), *sum_exprs
        )
        daily_df = bitmaps_df.groupBy("date").agg(
            F.sum(F.bit_count("user_bits")).alias("dau"), *sum_exprs
        )
        self.summary.upsert(daily_df.fillna(0), batch_id)

    def read(self) -> DataFrame:
        """Read one row per day that has an event or a completed order."""
        revenue_per_user = F.try_divide(F.col("revenue").cast("double"), "dau")
        return self.summary.read().withColumn("revenue_per_user", revenue_per_user)


class UserDimension:
    """The user dimension, merged incrementally on ``user_id``.

    Activity for a late-arriving user is stored in a placeholder row, hidden from readers until the user record arrives.
    """

    def __init__(self, folder: Folder):
        self.table = UpsertTable(folder, USER_DIMENSION_SCHEMA, ["user_id"])

    def merge(self, batch_id: str, staged: StagedTables) -> None:
        """Merge new users and activity, rewriting only the affected users."""
        if self.table.has(batch_id):
            return
        incoming_tables = staged._replace(
            users=staged.users.withColumn("inserted_by", F.lit(batch_id))
        )
        changes = marts.dim_users(incoming_tables, keep_unknown=True).withColumn(
            "changed_by", F.lit(batch_id)
        )
        self.table.merge(changes, _merge_user_changes, batch_id)

    def read(self, latest_batch_id: str) -> DataFrame:
        """Read all known users, with the ``merge_action`` that the latest batch applied to each."""
        merge_action = (
            F.when(F.col("inserted_by") == latest_batch_id, "inserted")
            .when(F.col("changed_by") == latest_batch_id, "updated")
            .otherwise("unchanged")
        )
        known_users_df = self.table.read().where("inserted_by is not null")
        return known_users_df.withColumn("merge_action", merge_action).drop(
            "inserted_by", "changed_by"
        )


def _merge_user_changes(changes: DataFrame, stored: DataFrame) -> DataFrame:
    profile_cols = "signup_date", "country", "plan"
    additive_cols = "n_events", "n_completed_orders", "lifetime_revenue"
    joined_df = changes.alias("new").join(stored.alias("old"), "user_id", "left")
    return joined_df.selectExpr(
        "user_id",
        *(f"coalesce(new.{name}, old.{name}) as {name}" for name in profile_cols),
        *(f"new.{name} + coalesce(old.{name}, 0) as {name}" for name in additive_cols),
        "least(new.first_event_ts, old.first_event_ts) as first_event_ts",
        "greatest(new.last_event_ts, old.last_event_ts) as last_event_ts",
        "coalesce(old.inserted_by, new.inserted_by) as inserted_by",
        "new.changed_by",
    )
