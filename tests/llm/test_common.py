"""Tests for the helpers shared by the corpus operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tallyhouse.llm.common.arrays import Words, flatten_text_bytes
from tallyhouse.llm.common.selection import bounded_sample, might_contain, filter_by_ids
from tallyhouse.llm.common.tasks import (
    iter_chunks,
    map_groups,
    apply_text_udf,
    sum_partition_vectors,
)
from tallyhouse.runtime.session import configured
from tests.llm.corpus import EDGE_CASE_TEXTS, split_words
from tests.support import assert_rows, get_executed_plan, collect_sorted_rows


def test_tokenisation_matches_reference_on_sliced_array():
    texts = pa.array([text or "" for text in EDGE_CASE_TEXTS])[2:]
    words = Words.of(texts)
    actual = [
        words.values[start:stop].to_pylist()
        for start, stop in zip(words.bounds, words.bounds[1:])
    ]
    assert actual == [split_words(text) for text in EDGE_CASE_TEXTS[2:]]
    assert (
        flatten_text_bytes(texts)[0].tobytes() == "".join(EDGE_CASE_TEXTS[2:]).encode()
    )


def test_iter_chunks_never_splits_a_text():
    texts = pa.array(["aaa", "bb", "c" * 20, "", "", "", "d"])
    assert [len(chunk) for chunk in iter_chunks(texts, max_bytes=5, max_rows=3)] == [
        2,
        1,
        3,
        1,
    ]


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # The text is corrupted on purpose.
    df = spark.sql("select string(x'61ff62') as text")
    assert_rows(
        df.select(apply_text_udf(F.col("text"), lambda texts: texts, "string")),
        [("a\ufffdb",)],
    )


def test_map_groups_preserves_groups_across_arrow_batches(spark):
    df = spark.range(100).selectExpr("bigint(sqrt(id)) as key")
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
        sizes_df = map_groups(
            df,
            ["key"],
            lambda group: (group["key"][:1], [len(group["key"])]),
            "key long, n long",
        )
        assert_rows(sizes_df, [(key, 2 * key + 1) for key in range(10)])


def test_sums_vectors_across_partitions(spark):
    def count_values(batches):
        return np.bincount(
            [int(text) for batch in batches for text in batch.to_pylist()],
            minlength=9_000,
        )

    total = sum_partition_vectors(
        spark.range(0, 18_000, 1, 5),
        (F.col("id") % 9_000).cast("string"),
        count_values,
        9_000,
    )
    assert (total == 2).all()


def test_might_contain_has_no_false_negatives_and_few_false_positives(spark):
    ids_df = spark.range(-30_000, 30_000, 10)
    matched_ids = {
        row[0]
        for row in collect_sorted_rows(
            spark.range(-30_000, 30_000).where(might_contain(F.col("id"), ids_df))
        )
    }
    assert matched_ids >= set(range(-30_000, 30_000, 10)) and len(matched_ids) < 9_000


def test_filter_by_ids_broadcasts_only_within_threshold(spark, as_if_large):
    for threshold in (9, 10):
        filtered_df = filter_by_ids(
            spark.range(50), spark.range(0, 100, 10), max_broadcast=threshold
        )
        assert ("BroadcastHashJoin" in get_executed_plan(filtered_df)) == (
            threshold == 10
        )
        assert_rows(filtered_df, zip(range(0, 50, 10)))


def test_sample_is_bounded_and_independent_of_partitioning_and_duplicates(spark):
    df = spark.range(1_000)
    sample = collect_sorted_rows(bounded_sample(df, F.lit(0.5), 20))
    assert len(set(sample)) == 20
    assert sample == collect_sorted_rows(
        bounded_sample(df.union(df).repartition(3), F.lit(0.5), 20)
    )
