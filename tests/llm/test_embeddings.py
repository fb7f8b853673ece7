"""Tests for near-duplicate embedding detection against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from tallyhouse.llm.dedup.embeddings import (
    VectorDedupConfig,
    find_near_duplicate_vectors,
)
from tallyhouse.llm.dedup.quantisation import fit_quantiser, fit_rotation, unit
from tallyhouse.operators.frames import create_local_df
from tests.llm.corpus import (
    collect_records,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import assert_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def find_duplicate_groups(spark, rows, config=VectorDedupConfig()):
    embeddings_df = with_conflicting_columns(
        create_local_df(spark, rows, EMBEDDINGS_SCHEMA)
    )
    return find_near_duplicate_vectors(embeddings_df, config, label_column="label")


def rotate_vectors(vectors, cosine, rng):
    noise = rng.standard_normal(vectors.shape)
    orthogonal = unit(noise - vectors * np.sum(noise * vectors, axis=1, keepdims=True))
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_duplicate_groups(vectors, labels):
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.98) & np.equal.outer(
        labels, labels
    )
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()) - 1, root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def test_counts_are_exact_with_dense_cluster_and_heavily_duplicated_vector(
    spark, as_if_large
):
    rng = np.random.default_rng(1)
    base_vectors = unit(rng.standard_normal((250, 32)))
    cluster = rotate_vectors(np.tile(base_vectors[0], (150, 1)), 0.99, rng)
    vectors = np.vstack(
        [
            base_vectors,
            3 * rotate_vectors(base_vectors[1:50], 0.995, rng),
            cluster,
            np.tile(cluster[0], (150, 1)),
        ]
    )
    vectors = rng.permutation(vectors)
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    result_df = find_duplicate_groups(
        spark, rows, VectorDedupConfig(recall=1 - 1e-7, sample_rows=200, block_rows=40)
    )
    assert_rows(result_df, brute_force_duplicate_groups(vectors, labels))


def test_large_near_duplicate_clusters_are_counted_without_pairwise_comparison(spark):
    jitter_expr = "transform(sequence(0, 15), at -> if(at = id % 2, 1d, 0d) + hash(id, at) / 2e12)"
    embeddings_df = spark.range(100_000).selectExpr(
        "id as vec_id", f"{jitter_expr} as embedding"
    )
    result_df = (
        find_near_duplicate_vectors(embeddings_df)
        .groupBy("n_links", "component_id")
        .count()
    )
    assert_rows(result_df, [(49_999, 0, 50_000), (49_999, 1, 50_000)])


def test_high_recall_at_threshold_and_no_matches_below_it(spark):
    rng = np.random.default_rng(2)
    originals = unit(rng.standard_normal((1_000, 64)) + 0.7)
    vectors = np.vstack(
        [
            originals,
            rotate_vectors(originals[:500], 0.9801, rng),
            rotate_vectors(originals[500:], 0.9799, rng),
        ]
    )
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    n_links = np.array(
        [
            row["n_links"]
            for row in collect_records(
                find_duplicate_groups(spark, rows, VectorDedupConfig(sample_rows=300))
            )
        ]
    )
    expected = np.array(
        [
            row[1]
            for row in brute_force_duplicate_groups(vectors, np.zeros(len(vectors)))
        ]
    )
    assert (
        expected.sum() == 1_000 and (n_links <= expected).all() and n_links.sum() >= 990
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ] * 2
    duplicates = [
        (20, [1.0, 2.0], 0),
        (20, [1.0, 2.0], 0),
        (21, [1e-200, 2e-200], 0),
        (22, [1e200, 2e200], 0),
    ]
    singletons = [
        (30, [1.0, 2.0], 1),
        (31, [1.0, 2.0], None),
        (32, [1.0, 2.0], None),
        (33, [1.0, 2.0, 0.0], 0),
    ]
    singletons += [(34, [-1.0, -2.0], 0), (35, [4.0], 0), (None, [1.0, 2.0], 0)]
    singletons += [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors)]
    expected = [
        *((vec_id, 3, 20, vec_id == 20) for vec_id, *_ in duplicates),
        *((vec_id, 0, vec_id, True) for vec_id, *_ in singletons),
    ]
    assert_rows(find_duplicate_groups(spark, [*singletons, *duplicates]), expected)


def test_handles_empty_input(spark):
    assert_rows(find_duplicate_groups(spark, []), [])


@pytest.mark.parametrize(
    "sample", [[[1.0]], [[2.0], [-1.0]], [[1.0, 1.0]], [[1.0, 0.0], [2.0, 0.0]]]
)
def test_quantiser_fitted_on_degenerate_sample_produces_keys(sample):
    quantiser = fit_quantiser(list(np.array(sample)), len(sample), 0.98, 0.999)
    assert quantiser.keys(unit(np.ones((3, 5)))).shape == (3, quantiser.n_tables)


@pytest.mark.parametrize("width", [2, 3, 16, 300, 3_000])
def test_quantiser_maintains_recall_across_dimensions(width):
    rng = np.random.default_rng(width)
    vectors = unit(rng.standard_normal((1_200, width)) / np.arange(1, width + 1) ** 0.5)
    quantiser = fit_quantiser([*vectors[:200], np.ones(100_000)], 10**9, 0.98, 0.999)
    keys = quantiser.keys(vectors[200:])
    neighbour_keys = quantiser.keys(rotate_vectors(vectors[200:], 0.98, rng))
    assert (keys == neighbour_keys).any(axis=1).mean() >= 0.99


def test_learned_rotation_reduces_quantisation_error_and_balances_bits():
    rng = np.random.default_rng(3)
    projected = rng.standard_normal((2_000, 8)) * [8, 4, 2, 1, 1, 1, 0.2, 0.1]
    rotation = fit_rotation(projected, rng)
    assert np.allclose(rotation @ rotation.T, np.eye(8))
    assert np.abs(projected @ rotation).sum() > 1.4 * np.abs(projected).sum()
    assert np.allclose((projected @ rotation > 0).mean(axis=0), 0.5, atol=0.05)
