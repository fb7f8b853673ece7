"""Tests for near-duplicate text detection against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import pytest

from tallyhouse.llm import queries, queries_sql
from tallyhouse.llm.dedup.chosen_path import ForestConfig
from tallyhouse.llm.dedup.components import EDGE_SCHEMA, connected_components
from tallyhouse.llm.dedup.texts import (
    TextDedupConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tallyhouse.operators.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    split_lowercase_words,
    generate_text,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows


def brute_force_duplicate_groups(texts, width):
    def get_shingles(text):
        words = split_lowercase_words(text)
        return (
            {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
            if words
            else set()
        )

    shingle_sets = list(map(get_shingles, texts))
    pairs = (
        (a, b) for a, b in combinations(range(len(shingle_sets)), 2) if shingle_sets[a]
    )
    overlaps = ((a, b, len(shingle_sets[a] & shingle_sets[b])) for a, b in pairs)
    edges = [
        (a, b)
        for a, b, n in overlaps
        if 100 * n >= 80 * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]
    return [
        (n, len(shingle_sets[n]), root, n == root)
        for n, root in reference_connected_components(
            range(len(shingle_sets)), edges
        ).items()
    ]


def numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def test_groups_edge_case_long_and_transitively_similar_texts(spark):
    rng = Random(1)
    long_text = generate_text(rng, 60_000)
    chained_texts = [
        numbered_words(8 * step, 8 * step + 100) for step in (3, 0, 5, 1, 4, 2)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        apply_random_edits(rng, long_text, 900),
        apply_random_edits(rng, long_text, 9_000),
        *chained_texts,
    ]
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), TextDedupConfig(shingle_words=2)
    )
    assert_rows(groups_df, brute_force_duplicate_groups(texts, 2))


def test_matches_pairs_at_threshold_but_not_below(spark):
    texts = []
    for pair_index in range(300):
        texts += [
            numbered_words(200 * pair_index, 200 * pair_index + length)
            for length in (104, 84 - pair_index % 2)
        ]
    expected = brute_force_duplicate_groups(texts, 5)
    assert sum(not is_kept for *_, is_kept in expected) == 150
    assert_rows(find_near_duplicate_groups(documents(spark, texts)), expected)


def test_splitting_large_clusters_preserves_duplicate_groups(spark, as_if_large):
    rng = Random(2)
    original = generate_text(rng, 120)
    shared_prefix = generate_text(rng, 60)
    near_duplicates = [
        apply_random_edits(rng, original, rng.randint(0, 16)) for _ in range(200)
    ]
    prefixed_texts = [
        f"{shared_prefix} {generate_text(rng, rng.randint(3, 60))}" for _ in range(150)
    ]
    texts = [
        *near_duplicates,
        *prefixed_texts,
        *(apply_random_edits(rng, text, 2) for text in prefixed_texts[:40]),
        *[generate_text(rng, 50)] * 200,
    ]
    rng.shuffle(texts)
    low_limit_config = TextDedupConfig(
        shingle_words=2, forest=ForestConfig(node_limit=24), block_documents=40
    )
    assert_rows(
        find_near_duplicate_groups(documents(spark, texts), low_limit_config),
        brute_force_duplicate_groups(texts, 2),
    )


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    text = numbered_words(0, 100)
    other_text = numbered_words(200, 300)
    rows = [
        (7, text),
        (3, text + " more"),
        (5, other_text),
        (5, other_text),
        (None, text),
        (None, text),
        (8, None),
        (9, None),
    ]
    docs_df = with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, text string")
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows(deduplicated_df.select("doc_id", "text"), [*rows[1:3], *rows[4:]])


def test_handles_empty_input(spark):
    assert_rows(drop_near_duplicates(documents(spark, [])), [])


def test_report_matches_reference_sql(spark, small_data):
    report_df = queries.near_duplicate_documents(spark, small_data)
    assert_matches_sql(report_df, queries_sql.NEAR_DUPLICATE_DOCUMENTS_SQL, small_data)


def test_finds_connected_components_across_tasks(spark):
    rng = Random(3)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(400, 600)),
        (-5, 700),
        (700, -5),
        (800, 800),
    ]
    roots = reference_connected_components(
        {vertex for edge in edges for vertex in edge}, edges
    )
    components_df = connected_components(
        create_local_df(spark, edges, EDGE_SCHEMA), links_per_task=170
    )
    assert_rows(
        components_df,
        [(vertex, root) for vertex, root in roots.items() if vertex != root],
    )


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8, 0.95, 1.0])
def test_first_branching_step_meets_target_recall(threshold):
    config = ForestConfig(threshold)
    miss_probability = (1 - threshold**config.tokens_per_step) ** (
        config.n_children * config.n_trees
    )
    assert miss_probability <= 1 - config.recall


def test_rejects_invalid_config():
    with pytest.raises(ValueError, match="threshold"):
        ForestConfig(threshold=0)
    with pytest.raises(ValueError, match="empty"):
        TextDedupConfig(shingle_words=0)
