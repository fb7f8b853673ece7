"""Deduplication and joins that keep partitions balanced when keys are skewed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import quoted
from tallyhouse.runtime.session import fits_broadcast

MAX_HOT_KEYS = 1_000

_HOT_KEY_SAMPLE_FRACTION = 0.01


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the last row for each key. Using an aggregation shuffles at most one row per key per task."""
    return _deduplicate_by_key(df, keys, order_by, F.max_by)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row for each key. Using an aggregation shuffles at most one row per key per task."""
    return _deduplicate_by_key(df, keys, order_by, F.min_by)


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a lookup table with unique keys, without sending a hot key to a single task.

    A lookup table under Spark's broadcast threshold uses a regular join. For a larger one, only the rows for the
    ``MAX_HOT_KEYS`` most frequent keys are broadcast, and the remaining keys use a shuffle join.
    """
    join_keys = list(keys)
    if fits_broadcast(lookup_df):
        return df.join(lookup_df, join_keys, how)
    is_hot = _build_hot_key_predicate(df, keys)
    hot_joined = df.where(is_hot).join(
        F.broadcast(lookup_df.where(is_hot).dropDuplicates(join_keys)), join_keys, how
    )
    return hot_joined.unionByName(df.where(~is_hot).join(lookup_df, join_keys, how))


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    columns = df.columns
    value_columns = [name for name in columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_columns), F.struct(*order_by)).alias("picked")
    )
    return deduplicated.selectExpr(
        *(
            quoted(name) if name in keys else f"picked.{quoted(name)}"
            for name in columns
        )
    )


def _build_hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a predicate for the most frequent keys in a sample. It affects the join strategy, never the result."""
    hash_expr = f"xxhash64({', '.join(map(quoted, keys))})"
    counts = (
        df.select(*keys)
        .sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy(F.expr(hash_expr))
        .count()
    )
    hot_keys = counts.where("count > 1").orderBy(F.desc("count")).take(MAX_HOT_KEYS)
    return F.expr(
        f"{hash_expr} in ({', '.join(f'{row[0]}L' for row in hot_keys)})"
        if hot_keys
        else "false"
    )
