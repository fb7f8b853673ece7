"""Staging models: a typed, cleaned projection of each raw table. No rows are dropped.

Models are defined as SQL expressions so that DataFrames and catalog views share one definition.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

EVENT_DATE = "cast(event_ts as date) as event_date"


def _normalize_label(column: str) -> str:
    """Return SQL that trims and lowercases a column. The explicit collation makes it locale-independent."""
    return f"lower(trim({column}) collate UNICODE) collate UTF8_BINARY as {column}"


class StagingModel(NamedTuple):
    """A staging model, defined by its raw source table and select expressions."""

    source: str
    columns: tuple[str, ...]

    def __call__(self, raw: DataFrame) -> DataFrame:
        return raw.selectExpr(*self.columns)

    def beside(self, raw: DataFrame) -> tuple[DataFrame, dict[str, str]]:
        """Return ``raw`` with changed or derived columns added as ``staged_*``, and a name-to-alias mapping."""
        noop_casts = {
            f"cast({name} as {data_type}) as {name}" for name, data_type in raw.dtypes
        }
        derived_cols = [
            column.rpartition(" as ")
            for column in self.columns
            if column not in noop_casts
        ]
        combined_df = raw.selectExpr(
            "*",
            *(f"{expression} as staged_{name}" for expression, _, name in derived_cols),
        )
        return combined_df, {name: f"staged_{name}" for *_, name in derived_cols}

    def sql(self, relation: str) -> str:
        """Return the model as a SQL query on ``relation``."""
        return f"select {', '.join(self.columns)} from {relation}"


stage_users = StagingModel(
    "raw_users",
    (
        "cast(user_id as bigint) as user_id",
        "cast(signup_date as date) as signup_date",
        _normalize_label("country"),
        _normalize_label("plan"),
    ),
)
stage_events = StagingModel(
    "raw_events",
    (
        "cast(event_id as bigint) as event_id",
        "cast(user_id as bigint) as user_id",
        _normalize_label("event_type"),
        "cast(event_ts as timestamp_ntz) as event_ts",
        EVENT_DATE,
        "trim(session_id) as session_id",
    ),
)
stage_orders = StagingModel(
    "raw_orders",
    (
        "cast(order_id as bigint) as order_id",
        "cast(user_id as bigint) as user_id",
        "cast(amount as decimal(12,2)) as amount",
        "cast(order_ts as timestamp_ntz) as order_ts",
        "cast(order_ts as date) as order_date",
        _normalize_label("status"),
    ),
)

STAGING_MODELS = {
    "stg_users": stage_users,
    "stg_events": stage_events,
    "stg_orders": stage_orders,
}


class StagedTables(NamedTuple):
    """The output DataFrames of the three staging models."""

    users: DataFrame
    events: DataFrame
    orders: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        """Return the staged DataFrames keyed by published model name."""
        return dict(zip(STAGING_MODELS, self))


def stage_raw_tables(raw: Mapping[str, DataFrame]) -> StagedTables:
    """Stage ``raw_users``, ``raw_events`` and ``raw_orders``."""
    return StagedTables(
        *(model(raw[model.source]) for model in STAGING_MODELS.values())
    )
