"""Near-duplicate detection for documents, based on the Jaccard similarity of their word shingles.

Documents with identical shingle sets are deduplicated first. A chosen-path search over MinHash signatures then finds
candidate groups, and only their texts are shuffled, to verify edges against the full shingle sets.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.common.columns import quoted_col, sanitize_text
from tallyhouse.llm.common.selection import might_contain, filter_by_ids
from tallyhouse.llm.common.tasks import Group, apply_text_udf, repartition_if_small
from tallyhouse.llm.dedup.chosen_path import (
    ForestConfig,
    find_candidate_edges,
    select_group_centres,
)
from tallyhouse.llm.dedup.components import (
    EDGE_SCHEMA,
    connected_components,
    contract_adjacency_matrix,
)
from tallyhouse.llm.dedup.shingles import (
    SKETCH_SCHEMA,
    intersection_sizes,
    shingle_sets,
    sketches,
)
from tallyhouse.llm.dedup.tiles import compare_blocks, assign_blocks
from tallyhouse.operators.keyed import skew_aware_join
from tallyhouse.runtime.scratch import materialize, stores_result


@dataclass(frozen=True)
class TextDedupConfig:
    """Similarity and block size settings for near-duplicate detection.

    Edges are verified in blocks of at most roughly ``block_documents`` texts or ``block_shingles`` shingles. These
    two settings limit memory per task and do not affect the result.
    """

    shingle_words: int = 5
    forest: ForestConfig = ForestConfig()
    block_documents: int = 1_000
    block_shingles: int = 500_000

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.block_documents, self.block_shingles) < 1:
            raise ValueError(f"Shingles and blocks must not be empty: {self}")


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: TextDedupConfig = TextDedupConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    IDs must be integers. Each connected component is labelled with its smallest document ID, and that document is kept.
    Pairs below the similarity threshold never get an edge. Shingles are compared by their 64-bit hashes.

    Null texts and texts without words have no shingles and match nothing. Rows with a null ID also match nothing;
    they get a null component and are kept. Duplicate rows get identical results. Each ID is assumed to identify one
    text; if it has several, the edges of one may be attributed to the others. Other columns are ignored, and empty
    input returns an empty result.
    """
    texts = docs.select(
        quoted_col(id_column).cast("long").alias("member"),
        quoted_col(text_column).alias("text"),
    )
    sketch = apply_text_udf(
        F.col("text"), partial(sketches, width=similarity.shingle_words), SKETCH_SCHEMA
    )
    sketched = materialize(
        repartition_if_small(texts)
        .select("member", sketch.alias("sketch"))
        .select("member", "sketch.*")
    )

    valid_sketches = sketched.where("member is not null and n_shingles > 0")
    digest_components = _compute_set_components(valid_sketches, texts, similarity)
    digest = F.when(F.isnotnull("member"), F.col("digest")).alias("digest")
    joined = skew_aware_join(
        sketched.select("member", "n_shingles", digest),
        digest_components,
        "digest",
        how="left",
    )
    component = F.coalesce("component_id", "member")
    return joined.select(
        F.col("member").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("member")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: TextDedupConfig = TextDedupConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate group, preserving all columns.

    At most one row is kept per ID. Rows with a null ID or without words are not near-duplicates and are kept.
    """
    groups = find_near_duplicate_groups(
        docs, similarity, id_column=id_column, text_column=text_column
    )
    id_stats = groups.groupBy("doc_id").agg(
        F.every("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    duplicate_ids = materialize(
        id_stats.where("doc_id is not null and (not kept or n_rows > 1)").drop("n_rows")
    )

    # Shuffle only the rows that might be dropped.
    doc_id = quoted_col(id_column).cast("long")
    is_candidate = doc_id.isNotNull() & might_contain(
        doc_id, duplicate_ids.select("doc_id")
    )
    candidates = docs.where(is_candidate).select(
        doc_id.alias("doc_id"),
        F.struct("*").alias("row"),
        F.xxhash64(quoted_col(text_column)).alias("lot"),
    )
    retained = candidates.join(duplicate_ids.where("not kept"), "doc_id", "left_anti")
    deduplicated = retained.groupBy("doc_id").agg(F.min_by("row", "lot").alias("row"))
    return docs.where(~is_candidate).union(deduplicated.select("row.*"))


@stores_result
def _compute_set_components(
    sketched: DataFrame, texts: DataFrame, similarity: TextDedupConfig
) -> DataFrame:
    distinct_sets = materialize(
        sketched.groupBy("digest", "n_shingles", "signature").agg(
            F.min("member").alias("member")
        )
    )
    candidates = connected_components(
        find_candidate_edges(
            distinct_sets.select("member", "signature"), similarity.forest
        )
    )
    roots = candidates.selectExpr("parent as vertex", "parent").distinct()
    members = (
        candidates.union(roots)
        .toDF("member", "group")
        .join(distinct_sets.drop("digest"), "member")
    )
    components = connected_components(
        _verify_candidate_edges(materialize(members), texts, similarity)
    )
    joined = distinct_sets.join(
        components, distinct_sets.member == components.vertex, "left"
    )
    return joined.select("digest", F.coalesce("parent", "member").alias("component_id"))


def _verify_candidate_edges(
    members: DataFrame, texts: DataFrame, similarity: TextDedupConfig
) -> DataFrame:
    """Compare full shingle sets and return edges spanning the connected components within each candidate group.

    A group that fits in one block is compared in a single pass. In a larger group, every member is first compared
    with the group's centre. Members that match it are already connected, so only the unmatched members are then
    compared with the whole group.
    """
    block_fraction = (
        1 / similarity.block_documents + F.col("n_shingles") / similarity.block_shingles
    )
    loads = members.select(
        "group", "member", F.least(block_fraction, F.lit(1.0)).alias("load")
    )
    candidate_texts = filter_by_ids(texts, members.select("member")).withColumn(
        "text", sanitize_text(F.col("text"))
    )
    candidate_texts = materialize(candidate_texts.distinct())

    def find_edges(df: DataFrame, is_active: Column) -> DataFrame:
        blocks = assign_blocks(df, F.col("load"), is_active).select(
            "group", "member", "block", "n_partners"
        )
        return compare_blocks(
            blocks.join(candidate_texts, "member"),
            partial(_link_similar_sets, similarity),
            EDGE_SCHEMA,
        )

    large_groups = materialize(
        loads.groupBy("group")
        .agg(F.sum("load").alias("load"))
        .where("load > 1")
        .select("group")
    )
    if large_groups.isEmpty():
        return find_edges(loads, F.lit(True))
    centres = materialize(
        select_group_centres(skew_aware_join(members, large_groups, "group"))
    )
    with_centres = materialize(skew_aware_join(loads, centres, "group", how="left"))
    first_pass_edges = materialize(
        find_edges(with_centres, F.expr("centre is null or member = centre"))
    )
    matched = first_pass_edges.select(
        F.explode(F.array("vertex", "parent")).alias("member"),
        F.lit(True).alias("linked"),
    )
    non_centres = materialize(
        with_centres.where("member != centre").join(
            matched.distinct(), "member", "left"
        )
    )
    return first_pass_edges.union(find_edges(non_centres, F.isnull("linked")))


def _link_similar_sets(
    similarity: TextDedupConfig, left: Group, right: Group
) -> tuple[np.ndarray, np.ndarray]:
    def build_shingle_sets(block: Group) -> list[np.ndarray]:
        return shingle_sets(
            pa.array(block["text"], pa.string()), similarity.shingle_words
        )

    left_sets = build_shingle_sets(left)
    right_sets = left_sets if left is right else build_shingle_sets(right)
    overlap_sizes = intersection_sizes(left_sets, right_sets)
    union_sizes = (
        np.add.outer(list(map(len, left_sets)), list(map(len, right_sets)))
        - overlap_sizes
    )
    threshold = Fraction(similarity.forest.threshold).limit_denominator()
    is_similar = (
        overlap_sizes * threshold.denominator >= union_sizes * threshold.numerator
    )
    return contract_adjacency_matrix(
        np.triu(is_similar, 1) if left is right else is_similar,
        left["member"],
        right["member"],
    )
