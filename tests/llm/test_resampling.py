"""Tests for importance resampling against reference n-gram counts and expected sampling probabilities."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.scoring.resampling import fit_log_ratios, resample
from tallyhouse.operators.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    split_lowercase_words,
    generate_text,
    collect_records,
)
from tests.support import assert_rows


def ngrams(text):
    words = split_lowercase_words(text)
    return [*words, *zip([None, *words], words)]


def test_log_weights_match_reference_likelihood_ratios(spark):
    target_texts = ["good text here", "Good text again", "one"]
    raw_texts = [
        *target_texts,
        "spam spam spam",
        "good spam",
        *EDGE_CASE_TEXTS,
        "text " * 300_000,
    ]
    target_counts, raw_counts = (
        Counter(ngram for text in texts for ngram in ngrams(text))
        for texts in (target_texts, raw_texts)
    )

    def log_ratio(ngram):
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + 2**16)
        return math.log(
            (target_counts[ngram] + 2**16 * raw_prob)
            / (target_counts.total() + 2**16)
            / raw_prob
        )

    log_ratios = fit_log_ratios(
        documents(spark, target_texts), documents(spark, raw_texts), bucket_bits=16
    )
    actual = collect_records(resample(documents(spark, raw_texts), log_ratios, 3))
    assert [row["log_weight"] for row in actual] == pytest.approx(
        [sum(map(log_ratio, ngrams(text))) for text in raw_texts]
    )
    sorted_rows = sorted(actual, key=lambda row: -row["gumbel_key"])
    assert [(row["rank"], row["kept"]) for row in sorted_rows] == [
        (rank, rank <= 3) for rank in range(1, len(raw_texts) + 1)
    ]


def test_samples_documents_in_proportion_to_weight(spark, as_if_large):
    # The unigram and bigram of a one-word text together triple its weight; an empty text has neither.
    sampled_df = resample(
        documents(spark, ["word", ""] * 10_000), np.full(4, math.log(3) / 2), 1_000
    ).where("kept")
    assert sum(row["n_words"] for row in collect_records(sampled_df)) == pytest.approx(
        750, abs=45
    )


def test_prefers_unseen_text_from_target_distribution(spark):
    rng = Random(1)
    target_texts = [generate_text(rng, 200) for _ in range(200)]
    raw_df = documents(
        spark,
        [
            (
                generate_text(rng, 200)
                if n % 2
                else generate_text(rng, 200, "ka lo mi xx zz")
            )
            for n in range(200)
        ],
    )
    ranked_df = resample(
        raw_df,
        fit_log_ratios(documents(spark, target_texts), raw_df, bucket_bits=10),
        100,
    )
    assert_rows(
        ranked_df.where("kept").select("doc_id"), [(n,) for n in range(1, 200, 2)]
    )


def test_resampling_is_deterministic_with_ties_and_null_ids(spark):
    docs_df = create_local_df(
        spark,
        [(1, "same")] * 5 + [(None, "same"), (None, None)],
        "doc_id long, text string",
    )
    first_run_df, second_run_df = (
        resample(df, np.zeros(4), 4) for df in (docs_df, docs_df.repartition(3))
    )
    assert_rows(first_run_df, second_run_df)
    assert first_run_df.where("kept").count() == 4


def test_ranks_duplicate_rows_without_partition_skew(spark, as_if_large):
    ranked_df = resample(
        create_local_df(spark, [(1, "same")] * 4_000, "doc_id long, text string"),
        np.zeros(4),
        10,
    )
    partition_ids, ranks = zip(
        *ranked_df.selectExpr("spark_partition_id()", "rank").collect()
    )
    assert sorted(ranks) == list(range(1, 4_001))
    assert max(Counter(partition_ids).values()) < 1_000


def test_handles_empty_inputs(spark):
    empty_df = documents(spark, [])
    assert np.allclose(fit_log_ratios(empty_df, documents(spark, ["some text"])), 0)
    assert_rows(resample(empty_df, fit_log_ratios(empty_df, empty_df), 5), [])


def test_report_keeps_high_quality_documents(spark, medium_data):
    labelled_df = queries.quality_resampling(spark, medium_data).join(
        queries.read_corpus_table(spark, medium_data, "labels"), "doc_id"
    )
    keep_rates = dict(
        labelled_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] > 0.95 and keep_rates[0] < 0.5
