"""Near-duplicate detection for embeddings by cosine similarity.

Identical vectors are deduplicated first. Each distinct vector gets a learned binary code. Vectors that share a key
in any Hamming table become candidate pairs, which are verified by exact cosine similarity on the original vectors.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.common.arrays import make_struct_array
from tallyhouse.llm.common.columns import quoted_col
from tallyhouse.llm.common.selection import bounded_sample
from tallyhouse.llm.common.tasks import Group
from tallyhouse.llm.dedup.components import (
    connected_components,
    contract_adjacency_matrix,
)
from tallyhouse.llm.dedup.crowds import NO_CLUSTER, DenseClusters
from tallyhouse.llm.dedup.quantisation import Quantiser, fit_quantiser, unit
from tallyhouse.llm.dedup.tiles import compare_blocks, assign_blocks
from tallyhouse.operators.keyed import skew_aware_join
from tallyhouse.runtime.scratch import materialize, stores_result

_MATCH_SCHEMA = "member long, n_links long, vertex long, parent long"
_CHUNK_ROWS = 1_000


@dataclass(frozen=True)
class VectorDedupConfig:
    """Similarity and partitioning settings for near-duplicate vector search.

    A pair with cosine similarity ``threshold`` is found with probability ``recall``; more similar pairs have higher
    recall. The quantiser is trained on at most ``sample_rows`` distinct vectors, but all rows are indexed. Each task
    holds two blocks of about ``block_rows`` vectors.
    """

    threshold: float = 0.98
    recall: float = 0.999
    sample_rows: int = 5_000
    block_rows: int = 512

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1
            and 0 < self.recall < 1
            and min(self.sample_rows, self.block_rows) >= 1
        ):
            raise ValueError(
                f"Expected a threshold and a recall between 0 and 1, and positive sizes: {self}"
            )


def find_near_duplicate_vectors(
    embeddings_df: DataFrame,
    closeness: VectorDedupConfig = VectorDedupConfig(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    ``n_links`` counts the other rows that match directly. ``component_id`` is the smallest id in the connected
    component, and that vector is kept. If ``label_column`` is set, only rows with the same label are compared.

    A row is kept and matches nothing if its id or label is null, or if its vector is null, empty, all zeros, or
    contains a null or non-finite element. Vectors of different dimensions never match. Duplicate rows match
    each other. Other columns are ignored, and empty input produces an empty result.
    """
    vec_id = quoted_col(id_column).cast("long")
    vector = quoted_col(vector_column)
    label = quoted_col(label_column) if label_column else F.lit(0)
    is_valid = vec_id.isNotNull() & label.isNotNull() & _is_finite_nonzero(vector)
    digest = F.struct(
        *(
            F.xxhash64(F.lit(field_name), label, vector).alias(field_name)
            for field_name in ("high", "low")
        )
    )
    vectors_df = embeddings_df.select(
        vec_id.alias("vec_id"),
        vector.alias("vector"),
        F.xxhash64(label, F.size(vector)).alias("scope"),
        F.when(is_valid, digest).alias("digest"),
    )
    components_df = _compute_vector_components(
        vectors_df.where("digest is not null"), closeness
    )
    component_id = F.coalesce("component_id", "vec_id")
    return skew_aware_join(
        vectors_df.select("vec_id", "digest"), components_df, "digest", how="left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    """Check that all elements are finite and at least one is non-zero. Spark orders NaN above infinity."""
    max_abs = F.greatest(F.abs(F.array_max(vector)), F.abs(F.array_min(vector)))
    return (max_abs > 0) & (max_abs < float("inf")) & ~F.exists(vector, F.isnull)


@stores_result
def _compute_vector_components(
    rows: DataFrame, closeness: VectorDedupConfig
) -> DataFrame:
    deduplicated_df = rows.groupBy("digest", "scope").agg(
        F.min("vec_id").alias("vertex"),
        F.count("*").alias("copies"),
        F.first("vector").alias("vector"),
    )
    distinct_df = materialize(
        deduplicated_df.withColumn("member", F.monotonically_increasing_id())
    )
    matches_df = materialize(_search_buckets(distinct_df, closeness))
    match_counts_df = matches_df.groupBy("member").agg(
        F.sum("n_links").alias("n_links")
    )
    components_df = connected_components(matches_df.select("vertex", "parent"))
    return (
        distinct_df.join(match_counts_df, "member", "left")
        .join(components_df, "vertex", "left")
        .selectExpr(
            "digest",
            "coalesce(n_links, 0) + copies - 1 as n_links",
            "nvl(parent, vertex) as component_id",
        )
    )


def _search_buckets(distinct_df: DataFrame, closeness: VectorDedupConfig) -> DataFrame:
    """Compare vectors within each hash bucket. Vectors are shuffled only to buckets where they have candidates.

    Matches within a dense cluster are counted in bulk, so pairs within a bucket's largest cluster are skipped.
    """
    quantiser, clusters = _fit_index(distinct_df, closeness)
    encoded_df = distinct_df.withColumn(
        "code", _encode_vector(F.col("vector"), quantiser, clusters)
    )
    codes_df = materialize(
        encoded_df.select("member", "scope", "vertex", "copies", "code.*")
    )
    entries_df = codes_df.select(
        "member", "scope", "crowd", F.posexplode("keys").alias("table", "key")
    )
    buckets_df = entries_df.select(
        F.xxhash64("scope", "table", "key").alias("group"), "member", "table", "crowd"
    )

    in_cluster = F.col("crowd") != NO_CLUSTER
    largest_clusters_df = materialize(
        buckets_df.where(in_cluster)
        .groupBy("group")
        .agg(F.min("crowd").alias("leader"))
    )
    outside_largest_cluster = ~F.col("crowd").eqNullSafe(F.col("leader"))
    blocks_df = assign_blocks(
        skew_aware_join(buckets_df, largest_clusters_df, "group", how="left"),
        F.lit(1 / closeness.block_rows),
        outside_largest_cluster,
    )
    block_vectors_df = blocks_df.drop("crowd", "leader").join(
        codes_df.join(distinct_df.select("member", "vector"), "member"), "member"
    )
    matches_df = compare_blocks(
        block_vectors_df, partial(_rerank, closeness.threshold), _MATCH_SCHEMA
    )
    return matches_df.union(_link_cluster_members(codes_df.where(in_cluster)))


def _link_cluster_members(members_df: DataFrame) -> DataFrame:
    clusters_df = members_df.groupBy("scope", "crowd").agg(
        F.sum("copies").alias("size"), F.min("vertex").alias("parent")
    )
    with_cluster_df = skew_aware_join(
        members_df, materialize(clusters_df), "scope", "crowd"
    )
    return with_cluster_df.selectExpr(
        "member", "size - copies as n_links", "vertex", "parent"
    )


def _fit_index(
    distinct_df: DataFrame, closeness: VectorDedupConfig
) -> tuple[Quantiser, DenseClusters]:
    n_vectors = max(distinct_df.count(), 1)
    sample_df = bounded_sample(
        distinct_df.select("vector"),
        F.lit(closeness.sample_rows / n_vectors),
        closeness.sample_rows,
    )
    sample = list(sample_df.toArrow().column(0).to_numpy()) or [np.ones(1)]
    quantiser = fit_quantiser(sample, n_vectors, closeness.threshold, closeness.recall)
    return quantiser, DenseClusters.find(sample, closeness.threshold)


def _encode_vector(
    vector: Column, quantiser: Quantiser, clusters: DenseClusters
) -> Column:
    def encode_batch(vectors: pa.Array) -> pa.Array:
        dims = vectors.value_lengths().to_numpy()
        keys = np.empty((len(vectors), quantiser.n_tables), np.int64)
        cluster_ids = np.empty(len(vectors), np.int32)
        for dim in np.unique(dims):
            row_indices = np.flatnonzero(dims == dim)
            for chunk_indices in np.array_split(
                row_indices, len(row_indices) // _CHUNK_ROWS + 1
            ):
                unit_vectors = unit(
                    vectors.take(chunk_indices).flatten().to_numpy().reshape(-1, dim)
                )
                keys[chunk_indices], cluster_ids[chunk_indices] = quantiser.keys(
                    unit_vectors
                ), clusters.of(unit_vectors)
        key_lists = pa.ListArray.from_arrays(
            np.arange(0, keys.size + 1, quantiser.n_tables), keys.ravel()
        )
        return make_struct_array(keys=key_lists, crowd=cluster_ids)

    return F.arrow_udf(encode_batch, "struct<keys: array<long>, crowd: int>")(vector)


def _rerank(threshold: float, left: Group, right: Group) -> list[np.ndarray]:
    """Count each member's matches within a block pair, and map it to the smallest vertex in its local component.

    Two vectors may collide in several tables. Only the first collision is used, to avoid double counting.
    """
    empty_result = [np.empty(0, np.int64)] * 4
    if not (len(left["member"]) and len(right["member"])):
        return empty_result
    in_same_cluster = np.equal.outer(left["crowd"], right["crowd"]) & (
        right["crowd"] != NO_CLUSTER
    )
    is_candidate = np.equal.outer(left["scope"], right["scope"]) & ~in_same_cluster
    if left is right:
        is_candidate = np.triu(is_candidate, 1)
    earlier_keys = (
        np.stack(block["keys"]).T[: left["table"][0]] for block in (left, right)
    )
    for left_keys, right_keys in zip(*earlier_keys):
        is_candidate &= left_keys[:, None] != right_keys
        if not is_candidate.any():
            return empty_result

    is_match = is_candidate & (
        unit(np.stack(left["vector"])) @ unit(np.stack(right["vector"])).T >= threshold
    )
    n_links = np.concatenate((is_match @ right["copies"], left["copies"] @ is_match))
    members, vertices = (
        np.concatenate((left[name], right[name]))[n_links > 0]
        for name in ("member", "vertex")
    )
    parent_by_vertex = dict(
        zip(*contract_adjacency_matrix(is_match, left["vertex"], right["vertex"]))
    )
    parents = np.array(
        [parent_by_vertex.get(vertex, vertex) for vertex in vertices], np.int64
    )
    return [members, n_links[n_links > 0], vertices, parents]
