"""Row selection utilities: deterministic bounded sampling and filtering by id with minimal shuffling."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.common.columns import uniform

MAX_BROADCAST_IDS = 1_000_000
MAX_FILTER_BITS = 1 << 29

_FILTER_BITS_PER_ID = 32
_BITMAP_BITS = 32_768


def bounded_sample(df: DataFrame, fraction: Column, limit: int) -> DataFrame:
    """Sample about ``fraction`` of the distinct rows by content hash, returning at most ``limit`` rows."""
    sample_score = uniform(*df.columns) / fraction
    return df.where(sample_score < 1).distinct().orderBy(sample_score).limit(limit)


def might_contain(value: Column, ids_df: DataFrame) -> Column:
    """Test whether an integer may be in a single-column DataFrame, with rare false positives and no false negatives.

    Applied before a join, this keeps most texts out of the shuffle. It uses a single-hash Bloom filter capped at
    ``MAX_FILTER_BITS`` (64 MB); exceeding its capacity only raises the false positive rate.
    """
    n_bitmaps = min(
        ids_df.count() * _FILTER_BITS_PER_ID // _BITMAP_BITS + 1,
        MAX_FILTER_BITS // _BITMAP_BITS,
    )

    def bit_index(id_col: Column) -> Column:
        return F.pmod(F.xxhash64(id_col.cast("long")), n_bitmaps * _BITMAP_BITS)

    one_based_bit = bit_index(ids_df[0]) + 1
    bitmaps_df = ids_df.groupBy(F.bitmap_bucket_number(one_based_bit)).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(one_based_bit))
    )
    bitmaps = np.zeros((n_bitmaps, _BITMAP_BITS // 8), np.uint8)
    for bucket_number, bitmap in bitmaps_df.collect():
        bitmaps[bucket_number - 1] = np.frombuffer(bitmap, np.uint8)

    def is_bit_set(bit_indices: pa.Array) -> pa.Array:
        byte_index, bit_offset = np.divmod(bit_indices.to_numpy(), 8)
        return pa.array(bitmaps.ravel()[byte_index] >> bit_offset & 1 == 1)

    return F.arrow_udf(is_bit_set, "boolean")(bit_index(value))


def filter_by_ids(
    df: DataFrame, ids_df: DataFrame, max_broadcast: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Semi-join ``df`` to ``ids_df``, a materialized DataFrame whose only column is the integer join key.

    Up to ``max_broadcast`` ids are broadcast. Above that, rows are prefiltered with a Bloom filter and then shuffled.
    """
    (join_key,) = ids_df.columns
    if ids_df.count() <= max_broadcast:
        return df.join(F.broadcast(ids_df), join_key, "left_semi")
    return df.where(might_contain(F.col(join_key), ids_df)).join(
        ids_df, join_key, "left_semi"
    )
