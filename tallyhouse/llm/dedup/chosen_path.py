"""Chosen Path set similarity search (Christiani, Pagh and Sivertsen, 2018).

Each tree node samples positions of the MinHash signature and routes a set to child nodes keyed by its tokens at
those positions. Similar sets tend to share nodes, while dissimilar sets separate quickly. Small nodes are compared
exhaustively and large nodes are split again, so the depth adapts to the data. Multiple independent trees are used
to reach the target recall.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.common.tasks import Group, map_groups
from tallyhouse.llm.dedup.components import EDGE_SCHEMA, contract_adjacency_matrix
from tallyhouse.llm.dedup.shingles import SIGNATURE_LENGTH, signature_matrix
from tallyhouse.operators.frames import union_tables
from tallyhouse.operators.keyed import skew_aware_join
from tallyhouse.runtime.scratch import materialize

_MAX_TOKENS_PER_STEP = 16
_MAX_TREES = 100
_PLANNED_STEPS = 4
_SHARED_CHILDREN = 1.5
_SIGNATURE_DEVIATIONS = 4
_CENTRE_PROBES = 12


@dataclass(frozen=True)
class ForestConfig:
    """Forest parameters for finding a pair with similarity ``threshold`` with probability ``recall``.

    Recall is higher for more similar pairs. Nodes with at most ``node_limit`` sets are compared exhaustively.
    """

    threshold: float = 0.8
    recall: float = 0.999
    node_limit: int = 1024

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.node_limit >= 2
        ):
            raise ValueError(
                f"Expected 0 < threshold <= 1, 0 < recall < 1 and node_limit >= 2: {self}"
            )

    @property
    def tokens_per_step(self) -> int:
        """Number of tokens that gives a pair at the threshold a collision probability of about 1/3 per child."""
        return min(
            range(1, _MAX_TOKENS_PER_STEP + 1),
            key=lambda n: (abs(self.threshold**n - 1 / 3), -n),
        )

    @property
    def n_children(self) -> int:
        """Fan-out at which a pair at the threshold shares more than one child on average, sustaining recall at depth."""
        return math.ceil(_SHARED_CHILDREN / self.threshold**self.tokens_per_step)

    @property
    def n_trees(self) -> int:
        """Number of trees needed for the target recall at the planned depth. A tree misses pairs with no shared path.

        All trees use the same signatures, so the miss probability is averaged over the pair's signature agreement.
        """
        n, p = SIGNATURE_LENGTH, self.threshold
        agreement_pmf = np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)], float
        )
        collision_prob, miss_prob = (
            np.linspace(0, 1, n + 1) ** self.tokens_per_step,
            0.0,
        )
        for _ in range(_PLANNED_STEPS):
            miss_prob = (1 - collision_prob * (1 - miss_prob)) ** self.n_children
        return next(
            (
                tree_count
                for tree_count in range(1, _MAX_TREES)
                if agreement_pmf @ miss_prob**tree_count <= 1 - self.recall
            ),
            _MAX_TREES,
        )

    @property
    def least_agreement(self) -> float:
        """High-confidence lower bound on the fraction of matching signature positions for a pair at the threshold."""
        std_dev = math.sqrt(self.threshold * (1 - self.threshold) / SIGNATURE_LENGTH)
        return self.threshold - _SIGNATURE_DEVIATIONS * std_dev

    @property
    def dense_agreement(self) -> float:
        """Similarity above which branching replicates a dense cluster faster than it splits it."""
        core_similarity = self.n_children ** (-1 / self.tokens_per_step)
        return core_similarity / (2 - core_similarity)


def find_candidate_edges(signatures_df: DataFrame, config: ForestConfig) -> DataFrame:
    """Return edges between ``(member, signature)`` rows that may be similar. They still need exact verification.

    Only connectivity is preserved: a node with n similar sets produces n - 1 edges.
    """
    paths_df = signatures_df.withColumn(
        "group", F.explode(F.sequence(F.lit(1), F.lit(config.n_trees)))
    )
    is_small = F.col("count") <= config.node_limit
    edge_dfs = []
    while True:
        children_df = _expand_to_children(paths_df, config)
        node_sizes_df = materialize(
            children_df.groupBy("group").count().where("count > 1")
        )
        members_df = materialize(skew_aware_join(children_df, node_sizes_df, "group"))
        edge_dfs.append(
            _compare_exhaustively(
                members_df.where(is_small).join(signatures_df, "member"), config
            )
        )
        if node_sizes_df.where(~is_small).isEmpty():
            return union_tables(edge_dfs)
        cluster_edges_df, paths_df = _prune_dense_clusters(
            members_df.where(~is_small).drop("count").join(signatures_df, "member"),
            config,
        )
        edge_dfs.append(cluster_edges_df)


def select_group_centres(members_df: DataFrame) -> DataFrame:
    """Return each ``group`` with its ``centre``: the member most similar to the group's consensus signature.

    Among edited copies of a text, that is the original or the copy with the fewest edits.
    """
    with_consensus_df = skew_aware_join(
        members_df,
        materialize(_probe_groups(members_df).select("group", "consensus")),
        "group",
    )
    scored_df = with_consensus_df.select(
        "group",
        "member",
        _signature_similarity("signature", "consensus").alias("closeness"),
    )
    return scored_df.groupBy("group").agg(
        F.max_by("member", F.struct("closeness", "member")).alias("centre")
    )


def _probe_groups(members_df: DataFrame) -> DataFrame:
    """Summarise each ``group`` from a small sample of its members.

    ``centre`` is the sampled member most similar to the others, and ``density`` is its mean similarity to them.
    ``consensus`` holds the sample's most common token at each position.
    """
    probe_exprs = [
        F.min_by(
            F.struct("member", "signature"), F.xxhash64("group", "member", F.lit(seed))
        )
        for seed in range(_CENTRE_PROBES)
    ]
    probes_df = members_df.groupBy("group").agg(
        F.array_distinct(F.array(*probe_exprs)).alias("probes")
    )
    schema = "group long, centre long, centre_signature binary, density double, consensus binary"
    return map_groups(
        probes_df.select("group", F.inline("probes")),
        ["group"],
        _summarise_probes,
        schema,
    )


def _expand_to_children(paths_df: DataFrame, config: ForestConfig) -> DataFrame:
    """Assign each set to its child nodes. A node's hash determines which signature positions it samples."""

    def select_token(token_index: int) -> Column:
        position = F.pmod(
            F.xxhash64("group", "child", F.lit(token_index)), SIGNATURE_LENGTH
        ).cast("int")
        return F.substring("signature", position + 1, 1)

    children_df = paths_df.withColumn(
        "child", F.explode(F.sequence(F.lit(1), F.lit(config.n_children)))
    )
    node_id = F.xxhash64(
        "group", "child", *map(select_token, range(config.tokens_per_step))
    )
    return children_df.select(node_id.alias("group"), "member")


def _compare_exhaustively(nodes_df: DataFrame, config: ForestConfig) -> DataFrame:
    min_matches = math.floor(config.least_agreement * SIGNATURE_LENGTH)

    def find_node_edges(node: Group) -> tuple[np.ndarray, np.ndarray]:
        signatures = signature_matrix(node["signature"])
        is_candidate = np.zeros((len(signatures), len(signatures)), bool)
        for row in range(1, len(signatures)):
            is_candidate[row, :row] = (signatures[:row] == signatures[row]).sum(
                axis=1, dtype=np.uint16
            ) >= min_matches
        return contract_adjacency_matrix(is_candidate, node["member"], node["member"])

    return map_groups(
        nodes_df.select("group", "member", "signature"),
        ["group"],
        find_node_edges,
        EDGE_SCHEMA,
    )


def _prune_dense_clusters(
    large_nodes_df: DataFrame, config: ForestConfig
) -> tuple[DataFrame, DataFrame]:
    """Remove dense clusters of near-duplicates from large nodes, since further branching would not split them.

    Members close to a dense node's centre are pruned from the search. By the triangle inequality, their matches lie
    at most ``1 - threshold`` farther out, so every member within that radius gets an edge to the centre. Returns
    these edges and the remaining rows to split further.
    """
    large_nodes_df = materialize(large_nodes_df)
    with_centre_df = skew_aware_join(
        large_nodes_df,
        materialize(_probe_groups(large_nodes_df).drop("consensus")),
        "group",
    )
    similarity = _signature_similarity("signature", "centre_signature")
    scored_df = materialize(
        with_centre_df.withColumn("closeness", similarity).drop("centre_signature")
    )

    def is_near_dense_centre(margin: float) -> Column:
        return (F.col("density") >= config.dense_agreement) & (
            F.col("closeness") >= config.dense_agreement - margin
        )

    edges_df = scored_df.where(is_near_dense_centre(1 - config.threshold)).selectExpr(
        "member as vertex", "centre as parent"
    )
    return edges_df, scored_df.where(~is_near_dense_centre(0)).select(
        "group", "member", "signature"
    )


def _summarise_probes(probes: Group) -> list[np.ndarray]:
    order = np.argsort(probes["member"])
    signatures = signature_matrix(probes["signature"][order])
    votes = (signatures[:, None] == signatures).sum(axis=1)
    consensus = signatures[votes.argmax(axis=0), np.arange(SIGNATURE_LENGTH)].tobytes()
    density = (votes.mean(axis=1) - 1) / max(len(signatures) - 1, 1)
    centre_columns = (
        probes[name][order[[density.argmax()]]]
        for name in ("group", "member", "signature")
    )
    return [*centre_columns, density.max(keepdims=True), np.array([consensus], object)]


def _signature_similarity(left_column: str, right_column: str) -> Column:
    """Return the fraction of matching positions between two signature columns."""

    def compute_match_fraction(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            (
                signature_matrix(left.to_pylist())
                == signature_matrix(right.to_pylist())
            ).mean(axis=1)
        )

    return F.arrow_udf(compute_match_fraction, "double")(left_column, right_column)
