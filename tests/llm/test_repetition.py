"""Tests for the text quality rules against reference n-gram and line counts."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.scoring.repetition import (
    QualityRules,
    drop_low_quality,
    evaluate_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_records,
    split_words,
)
from tests.support import assert_rows, get_executed_plan


def evaluate_rules(spark, texts, rules=QualityRules()):
    quality_df = (
        documents(spark, texts)
        .coalesce(2)
        .select("doc_id", evaluate_quality(F.col("text"), rules).alias("it"))
    )
    return collect_records(quality_df.select("doc_id", "it.*"))


def reference_text_metrics(text):
    words = split_words(text)
    line_counts = Counter(
        line for line in (text or "").split("\n") if split_words(line)
    )
    word_chars = sum(map(len, words))

    def find_repeated_positions(n):
        ngrams = list(zip(*(words[offset:] for offset in range(n))))
        ngram_counts = Counter(ngrams)
        return {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(n)
        }

    repeated_line_chars = sum(
        (count - 1) * len("".join(split_words(line)))
        for line, count in line_counts.items()
    )
    return {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": line_counts.total() - len(line_counts),
        "n_repeat_words": len(find_repeated_positions(3)),
        "base_failed": len(words) < 50
        or 100 * len(find_repeated_positions(3)) > 50 * len(words),
        "line_coverage": repeated_line_chars / max(word_chars, 1),
        "ngram_coverage": [
            sum(len(words[i]) for i in find_repeated_positions(n)) / max(word_chars, 1)
            for n in (4, 6, 8, 10)
        ],
    }


def test_metrics_match_reference_counts(spark):
    rng = Random(1)
    fragments = ["a ", "a ", "b ", "A ", "éé ", "#|", "\n", "\t", "a b a b a b a b\n"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *random_texts,
        generate_text(rng, 40_000, "a b") + "x" * 1_200_000,
    ]
    for text, row in zip(texts, evaluate_rules(spark, texts), strict=True):
        assert reference_text_metrics(text).items() <= row.items()


def test_each_rule_reports_its_rejection_reason(spark):
    def unique_words(start, stop):
        return " ".join(f"w{number:03d}" for number in range(start, stop))

    cases = {
        unique_words(0, 50): None,
        unique_words(0, 49): "too_short",
        f"{unique_words(0, 30)} {unique_words(0, 30)}": "repeated_words",
        "".join(
            f"{unique_words(3 * n, 3 * n + 3)}\nsubscribe-to-our-newsletter\n"
            for n in range(20)
        ): "repeated_lines",
        f"{unique_words(0, 81)} {unique_words(0, 19)}": "repeated_10_grams",
        f"{unique_words(0, 90)} {unique_words(0, 10)}": None,
        unique_words(0, 60).replace(" ", "## "): "symbols",
    }
    actual = [(row["reason"], row["kept"]) for row in evaluate_rules(spark, cases)]
    assert actual == [(reason, not reason) for reason in cases.values()]


def test_rule_thresholds_are_configurable(spark):
    lenient_rules = QualityRules(
        min_words=0, max_repeat_word_share=1, max_line_coverage=1, max_ngram_coverage={}
    )
    assert all(
        row["kept"] for row in evaluate_rules(spark, EDGE_CASE_TEXTS, lenient_rules)
    )


@pytest.mark.parametrize("n_good", [0, 2])
def test_filter_preserves_columns_and_avoids_shuffle(spark, n_good):
    docs_df = documents(
        spark, [generate_text(Random(2), 80)] * n_good + EDGE_CASE_TEXTS * n_good
    )
    assert_rows(drop_low_quality(docs_df), docs_df.where(F.col("doc_id") < n_good))
    assert "Exchange" not in get_executed_plan(drop_low_quality(docs_df))


def test_report_rejects_only_low_quality_or_short_documents(spark, medium_data):
    report_df = queries.repetition_verdicts(spark, medium_data)
    assert get_executed_plan(report_df).count("ArrowEvalPython") == 1
    labelled_df = report_df.join(
        queries.read_corpus_table(spark, medium_data, "labels"), "doc_id"
    )
    assert labelled_df.where("kept != (quality = 1 and n_words >= 50)").isEmpty()
