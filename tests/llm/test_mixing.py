"""Tests for curriculum mixing: per-source targets, document sampling and training order."""

import math
import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.mixing import (
    MixingBudget,
    build_curriculum,
    sort_by_training_order,
    add_training_step,
    assign_tiered_schedules,
)
from tallyhouse.operators.frames import create_local_df
from tallyhouse.runtime.session import configured
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_records,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows, get_executed_plan, collect_sorted_rows

SCHEDULES_SCHEMA = "source string, weights array<double>"


def plan(spark, sizes, schedules, budget=MixingBudget()):
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate(
            (source, size) for source in sizes for size in sizes[source]
        )
    ]
    docs_df = with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, source string, n long")
    )
    return build_curriculum(
        docs_df,
        create_local_df(spark, schedules.items(), SCHEDULES_SCHEMA),
        budget,
        size=F.col("n"),
    )


def sum_size_by_source(curriculum_df):
    return curriculum_df.groupBy("source", "target").agg(
        F.sum(F.col("size") * F.size("positions"))
    )


def test_redistributes_excess_budget_from_capped_sources(spark):
    sizes = {"tiny": [10], "small": [25] * 4, "large": [10] * 60, None: [10] * 29}
    schedules = {
        "tiny": [1.0],
        "small": [0.0, 2.0],
        "large": [1.0, 1.0],
        None: [0.0, 2.0, 0.0],
    }
    actual = {
        source: (target, sampled_size)
        for source, target, sampled_size in collect_sorted_rows(
            sum_size_by_source(plan(spark, sizes, schedules))
        )
    }
    assert actual["tiny"] == (30, 30) and actual["small"] == (300, 300)
    assert actual["large"] == actual[None] == (335, pytest.approx(335, abs=5))


def test_positions_follow_inverse_cdf_of_schedule(spark):
    schedules = {
        "rising": [0.0, 2.0],
        "falling": [2.0, 0.0],
        "paused": [3.0, 0.0, 0.0, 3.0],
    }
    cdf_by_source = {
        "rising": lambda t: t * t,
        "falling": lambda t: 1 - (1 - t) ** 2,
        "paused": lambda t: (1 - max(1 - 3 * t, 0) ** 2 + max(3 * t - 2, 0) ** 2) / 2,
    }
    curriculum_df = plan(
        spark, dict.fromkeys(schedules, [4] * 25), schedules, MixingBudget(share=2)
    )
    samples = collect_sorted_rows(
        curriculum_df.select("source", F.explode("positions"))
    )
    for source, cdf in cdf_by_source.items():
        cdf_values = sorted(
            cdf(position) for name, position in samples if name == source
        )
        assert cdf_values == pytest.approx([(i + 0.5) / 50 for i in range(50)])


def test_sources_with_invalid_or_missing_schedules_are_not_sampled(spark):
    schedules = {
        "good": [1.0],
        "zero": [0.0],
        "minus": [-1.0, 3.0],
        "nan": [math.nan],
        "hole": [1.0, None],
        "none": [],
    }
    curriculum_df = plan(
        spark, dict.fromkeys([*schedules, "unlisted"], [10]), schedules
    )
    assert_rows(
        sum_size_by_source(curriculum_df),
        [
            (source, *[30 * (source == "good")] * 2)
            for source in [*schedules, "unlisted"]
        ],
    )


def test_training_order_is_preserved_on_write_and_independent_of_partitioning(
    spark, folder, as_if_large
):
    rng = Random(1)
    sizes = {
        "hot": [rng.randint(1, 99) for _ in range(400)],
        "late": [rng.randint(1, 99) for _ in range(100)],
    }
    schedules = {"hot": [2.0, 0.0], "late": [0.0, 2.0]}
    ordered_df = sort_by_training_order(plan(spark, sizes, schedules))
    assert "rangepartitioning" in get_executed_plan(ordered_df) and not re.search(
        "Python|Arrow|SinglePartition", get_executed_plan(ordered_df)
    )
    ordered_df.write.parquet(folder.path)
    with configured(spark, {"spark.sql.shuffle.partitions": 3}):
        samples = (
            plan(spark, sizes, schedules)
            .select(F.explode("positions"), "source", "doc.doc_id")
            .collect()
        )
    expected = [(doc_id, step) for step, (*_, doc_id) in enumerate(sorted(samples))]
    assert_rows(add_training_step(spark.read.parquet(folder.path), "doc_id"), expected)


def test_assigns_tiers_in_code_point_order_with_nulls_last(spark):
    docs_df = create_local_df(
        spark, [("é",), (None,), ("a",), ("Z",), ("a",), ("",)], "source string"
    )
    result_df = assign_tiered_schedules(docs_df, [[1.0], [2.0], [3.0]]).select(
        "source", F.get("weights", 0)
    )
    assert_rows(result_df, [("", 1), ("Z", 2), ("a", 3), ("é", 1), (None, 2)])


def test_handles_edge_case_and_duplicate_rows(spark):
    base_df = documents(spark, [*EDGE_CASE_TEXTS, "long " * 100_000]).withColumn(
        "doc_id", F.nullif("doc_id", F.lit(4))
    )
    docs_df = base_df.union(base_df).withColumn("source", F.lit(None).cast("string"))
    curriculum_df = build_curriculum(docs_df, assign_tiered_schedules(docs_df)).select(
        "size", F.size("positions")
    )
    sizes = [*(len(split_words(text)) for text in EDGE_CASE_TEXTS), 100_000] * 2
    assert_rows(curriculum_df, [(size, min(size, 1)) for size in sizes])


def test_handles_empty_input(spark):
    docs_df = documents(spark, [])
    mixed_df = sort_by_training_order(
        build_curriculum(docs_df, assign_tiered_schedules(docs_df))
    )
    assert mixed_df.dtypes == docs_df.dtypes and mixed_df.isEmpty()


def test_report_meets_every_target_within_half_a_document(spark, medium_data):
    docs = collect_records(queries.read_corpus_table(spark, medium_data))
    report = collect_records(queries.source_mix(spark, medium_data))
    assert [row["size"] for row in report] == [
        len(split_words(doc["text"])) for doc in docs
    ]
    target_by_scale = Counter()
    for index, source in enumerate(sorted({doc["source"] for doc in docs})):
        rows = [row for doc, row in zip(docs, report) if doc["source"] == source]
        sizes, target = [row["size"] for row in rows], rows[0]["target"]
        assert all(
            row["source_size"] == sum(sizes) and row["taken"] <= 3 * row["size"]
            for row in rows
        )
        assert sum(row["taken"] for row in rows) == pytest.approx(
            target, abs=max(sizes) / 2
        )
        target_by_scale[
            "capped" if target == 3 * sum(sizes) else round(target / (index % 3 + 1), 6)
        ] += target
    assert len(
        target_by_scale.keys() - {"capped"}
    ) == 1 and target_by_scale.total() == pytest.approx(
        sum(row["size"] for row in report)
    )
