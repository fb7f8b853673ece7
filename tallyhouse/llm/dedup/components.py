"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.keyed import skew_aware_join
from tallyhouse.runtime.scratch import materialize, stores_result

EDGE_SCHEMA = "vertex long, parent long"
EDGES_PER_TASK = 500_000

_CHUNK_ROWS = 64


@stores_result
def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``vertex`` to the smallest vertex in its component, its ``parent``. Root vertices have no row.

    Each iteration contracts every partition's edges into stars, then uses pointer jumping to replace each parent
    with its own parent. Edges are partitioned by their larger endpoint, which has at most one edge per task, so the
    centre of a huge star causes no skew. Each iteration is materialized to truncate the lineage.
    """
    endpoints = F.greatest("vertex", "parent").alias("vertex"), F.least(
        "vertex", "parent"
    ).alias("parent")
    links = materialize(links.select(*endpoints).where("vertex != parent").distinct())
    partition_columns = ["vertex", "parent"]
    while True:
        n_partitions = links.count() // links_per_task + 1
        stars_df = links.repartition(n_partitions, *partition_columns).mapInArrow(
            _contract_partition, EDGE_SCHEMA
        )
        if n_partitions == 1:
            return stars_df
        stars_df = materialize(stars_df.distinct())
        grandparents_df = materialize(
            stars_df.groupBy(F.col("vertex").alias("parent")).agg(
                F.min("parent").alias("above")
            )
        )
        with_grandparent_df = materialize(
            skew_aware_join(stars_df, grandparents_df, "parent", how="left")
        )
        if (
            stars_df.count() == grandparents_df.count()
            and with_grandparent_df.where("above is not null").isEmpty()
        ):
            return stars_df
        links = with_grandparent_df.select(
            "vertex", F.coalesce("above", "parent").alias("parent")
        )
        partition_columns = ["vertex"]


def contract_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Contract edges into stars rooted at the smallest vertex of each component, preserving connectivity."""
    if len(src) <= 1:
        return np.maximum(src, dst), np.minimum(src, dst)
    vertices, vertex_indices = np.unique([src, dst], return_inverse=True)
    u, v = vertex_indices.reshape(2, -1)
    root = np.arange(len(vertices))
    while len(u):
        np.minimum.at(root, np.maximum(u, v), np.minimum(u, v))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        is_unmerged = root[u] != root[v]
        u, v = root[u[is_unmerged]], root[v[is_unmerged]]
    is_leaf = vertices != vertices[root]
    return vertices[is_leaf], vertices[root[is_leaf]]


def contract_adjacency_matrix(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Contract a ``left`` by ``right`` adjacency matrix into stars, in chunks to avoid building the full edge list."""
    stars = np.empty((2, 0), left.dtype)
    for start in range(0, len(left), _CHUNK_ROWS):
        rows, columns = np.nonzero(adjacency[start : start + _CHUNK_ROWS])
        stars = contract_edges(
            *np.concatenate((stars, (left[start + rows], right[columns])), axis=1)
        )
    return tuple(stars)


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if buffered_batches := list(batches):
        edges = pa.Table.from_batches(buffered_batches)
        yield pa.record_batch(
            list(
                contract_edges(*(endpoints.to_numpy() for endpoints in edges.columns))
            ),
            edges.column_names,
        )
