"""SCD Type 2 order history, with validity ranges expressed as delivery numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.schemas import RAW_TABLES

ORDER_VERSIONS_SCHEMA = (
    f"{RAW_TABLES['raw_orders']}, valid_from int, valid_to int, end_reason string"
)
ORDER_VALUE_COLUMNS = ("user_id", "amount", "order_ts", "status")


def merge_order_versions(
    open_versions_df: DataFrame,
    orders_df: DataFrame,
    delivery_no: int,
    is_complete: bool,
) -> DataFrame:
    """Merge a delivery's orders into the open versions, and return the unchanged, closed and new versions.

    Both inputs have one row per order, so the join has no hot key. An order missing from the delivery is closed
    only if the delivery ``is_complete``; otherwise it may have been on a line that failed to parse.
    """
    existing_df = open_versions_df.select(
        "order_id", F.struct(*ORDER_VALUE_COLUMNS).alias("old"), "valid_from"
    )
    incoming_df = orders_df.select(
        "order_id", F.struct(*ORDER_VALUE_COLUMNS).alias("new")
    )
    old = F.col("old")
    new = F.col("new")
    delivery_col = F.lit(delivery_no)

    end_reason = F.when(old != new, "changed").when(
        new.isNull() & F.lit(is_complete), "removed"
    )
    old_version = _version_struct(
        old,
        F.col("valid_from"),
        F.when(end_reason.isNotNull(), delivery_col),
        end_reason,
    )
    new_version = _version_struct(
        F.when(~new.eqNullSafe(old), new), delivery_col, F.lit(None), F.lit(None)
    )
    return (
        existing_df.join(incoming_df, "order_id", "full")
        .select("order_id", F.inline(F.array(old_version, new_version)))
        .where("content is not null")
        .select("order_id", "content.*", "valid_from", "valid_to", "end_reason")
    )


def orders_as_of(versions_df: DataFrame, delivery_no: int) -> DataFrame:
    """Return a snapshot of the orders immediately after the given delivery was applied."""
    is_closed = F.coalesce(F.col("valid_to") <= delivery_no, F.lit(False))
    return versions_df.where((F.col("valid_from") <= delivery_no) & ~is_closed).select(
        "order_id", *ORDER_VALUE_COLUMNS
    )


def _version_struct(
    content: Column, valid_from: Column, valid_to: Column, end_reason: Column
) -> Column:
    return F.struct(
        content.alias("content"),
        valid_from.alias("valid_from"),
        valid_to.cast("int").alias("valid_to"),
        end_reason.cast("string").alias("end_reason"),
    )
