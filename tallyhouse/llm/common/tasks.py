"""Utilities for running NumPy code inside Spark tasks on chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import chain, pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tallyhouse.llm.common.arrays import flatten_text_bytes, iter_segment_slices
from tallyhouse.llm.common.columns import sanitize_text
from tallyhouse.runtime.session import estimate_size_bytes

T = TypeVar("T")

Group = Mapping[str, np.ndarray]
"""The rows of one group, as a mapping from column name to values."""

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 10_000

_SMALL_INPUT_BYTES = 64 << 20
_SLICE_LENGTH = 4096


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input with few files across all cores. Larger inputs already have enough partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    needs_repartition = (
        estimate_size_bytes(df) <= _SMALL_INPUT_BYTES
        and 0 < len(df.inputFiles()) < parallelism
    )
    return df.repartition(parallelism) if needs_repartition else df


def apply_text_udf(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    *,
    chunk_bytes: int = CHUNK_BYTES,
    chunk_rows: int = CHUNK_ROWS,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF. It receives chunks of complete, non-null texts."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_with_memory_release(batches):
            for chunk in iter_chunks(texts, chunk_bytes, chunk_rows):
                yield func(chunk).cast(arrow_type)

    # Marked nondeterministic so that Spark does not re-evaluate the UDF for every filter and field that uses its result.
    return F.arrow_udf(process_batches, spark_type).asNondeterministic()(
        sanitize_text(text)
    )


def iter_chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES, max_rows: int = CHUNK_ROWS
) -> Iterator[pa.Array]:
    """Split a batch at text boundaries, so that working memory scales with the chunk size or the longest text."""
    return (
        texts[chunk_slice]
        for chunk_slice in iter_segment_slices(
            flatten_text_bytes(texts)[1], max_bytes, max_rows
        )
    )


def iter_with_memory_release(batches: Iterator[T]) -> Iterator[T]:
    """Yield batches, releasing unused Arrow memory after each one because Spark reuses its Python workers."""
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()


def sum_partition_vectors(
    docs_df: DataFrame,
    text: Column,
    func: Callable[[Iterator[pa.Array]], np.ndarray],
    length: int,
) -> np.ndarray:
    """Compute one vector per partition by applying ``func`` to its text batches, and return the sum.

    Vectors are summed in slices on the executors, so the driver collects one vector regardless of partition count.
    """

    def compute_vector_slices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vector = func(
            batch.column(0) for batch in iter_with_memory_release(batches)
        ).astype(np.float64)
        offsets = np.append(np.arange(0, length, _SLICE_LENGTH), length).astype(
            np.int32
        )
        yield pa.record_batch(
            {"start": offsets[:-1], "values": pa.ListArray.from_arrays(offsets, vector)}
        )

    slices_df = docs_df.select(sanitize_text(text).alias("text")).mapInArrow(
        compute_vector_slices, "start int, values array<double>"
    )
    sums_df = slices_df.groupBy("start").agg(
        vector_to_array(Summarizer.sum(array_to_vector("values")))
    )
    total = np.zeros(length)
    for start, values in sums_df.collect():
        total[start : start + len(values)] = values
    return total


def map_groups(
    df: DataFrame,
    key_columns: Sequence[str],
    func: Callable[[Group], Sequence[np.ndarray]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group and return its output columns as a DataFrame.

    Key columns must be integers, and the caller must bound the group size. Unlike ``applyInArrow``, this
    transfers many groups per batch, which matters when most groups have only two rows.
    """
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, offsets in _rebatch_by_group(batches, key_columns):
            columns = {
                name: batch[name].to_numpy(zero_copy_only=False)
                for name in batch.schema.names
            }
            results = [
                func({name: values[start:stop] for name, values in columns.items()})
                for start, stop in pairwise(offsets)
            ]
            yield pa.record_batch(
                [np.concatenate(parts) for parts in zip(*results)], schema=arrow_schema
            )

    return (
        df.repartition(*key_columns)
        .sortWithinPartitions(*key_columns)
        .mapInArrow(process_partition, schema)
    )


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key_columns: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Rebatch sorted input into small batches of complete groups, yielding each with its group offsets."""
    buffer = None
    for chunk in chain.from_iterable(
        map(_split_batch, iter_with_memory_release(batches))
    ):
        buffer = chunk if buffer is None else pa.concat_batches([buffer, chunk])
        key_changed = np.any(
            [np.diff(buffer[name].to_numpy()) != 0 for name in key_columns], axis=0
        )
        if group_ends := (np.flatnonzero(key_changed) + 1).tolist():
            yield buffer[: group_ends[-1]], [0, *group_ends]
            buffer = buffer[group_ends[-1] :]
    if buffer:
        yield buffer, [0, len(buffer)]


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    rows_per_chunk = len(batch) * CHUNK_BYTES // max(batch.nbytes, 1) + 1
    return (
        batch[start : start + rows_per_chunk]
        for start in range(0, len(batch), rows_per_chunk)
    )
