"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and processes its entire input table."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.common.columns import is_held_out, word_count
from tallyhouse.llm.common.selection import filter_by_ids
from tallyhouse.llm.common.tasks import repartition_if_small
from tallyhouse.llm.dedup.embeddings import find_near_duplicate_vectors
from tallyhouse.llm.dedup.texts import TextDedupConfig, find_near_duplicate_groups
from tallyhouse.llm.mixing import build_curriculum, assign_tiered_schedules
from tallyhouse.llm.pii.detection import fit_span_tagger, personal_data
from tallyhouse.llm.pii.patterns import PII_PATTERNS
from tallyhouse.llm.pii.starter import build_synthetic_table
from tallyhouse.llm.scoring.language_id import fit_language_identifier, predict_language
from tallyhouse.llm.scoring.language_model import fit_language_model, score_documents
from tallyhouse.llm.scoring.repetition import evaluate_quality
from tallyhouse.llm.scoring.resampling import fit_log_ratios, resample
from tallyhouse.llm.tokenizer.bpe import Tokenizer, encode_and_decode
from tallyhouse.llm.urls import ALLOW, BLOCK, apply_url_rules, build_rule_table
from tallyhouse.runtime.scratch import materialize
from tallyhouse.sources.tables import table_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def load_multilingual_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the BPE ranks from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Tokenizer.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / RANK_FILE
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose two-word shingles have a Jaccard similarity of 0.8 or more."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir), TextDedupConfig(shingle_words=2)
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a recurrent language model trained on a 90% split."""
    docs = read_corpus_table(spark, data_dir)
    held_out = is_held_out(F.col("doc_id"), 10)
    model = fit_language_model(docs.where(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``, with counts and a digest of the pattern matches."""
    pii_spans = personal_data(
        F.col("text"), fit_span_tagger(build_synthetic_table(spark))
    )
    pattern_spans = F.filter("found", lambda span: span.by_pattern)

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return (
        repartition_if_small(read_corpus_table(spark, data_dir))
        .select("doc_id", pii_spans.alias("found"))
        .select(
            "doc_id",
            *(count_matches(pattern.kind) for pattern in PII_PATTERNS),
            F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
            format_spans(F.col("found")).alias("spans"),
        )
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to ``URL_RULES``. Pages that match no rule are allowed."""
    return apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), build_rule_table(spark, URL_RULES)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language from its text, using a classifier trained on an 80% split."""
    docs = read_corpus_table(spark, data_dir)
    held_out = is_held_out(F.col("doc_id"), 5)
    prediction = predict_language(
        F.col("text"), fit_language_identifier(docs.where(~held_out))
    )
    return (
        repartition_if_small(docs)
        .select("doc_id", prediction.alias("found"))
        .select("doc_id", held_out.alias("held_out"), "found.*")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix with weights 1, 2, 3, ..., ordered by first use."""
    docs = repartition_if_small(read_corpus_table(spark, data_dir))
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    )
    curriculum = build_curriculum(
        doc_sizes, assign_tiered_schedules(doc_sizes), size=F.col("size")
    )
    sampled_words = (F.col("size") * F.size("positions")).alias("taken")
    first_position = F.get("positions", 0).alias("position")
    report = curriculum.select(
        "doc.doc_id", "size", "source_size", "target", sampled_words, first_position
    )
    return report.orderBy(F.asc_nulls_last("position"), "doc_id")


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the documents most similar to those labelled good.

    The sampling fraction is the fraction of labelled documents that are good. A document is good only if all its
    labels are positive. If there are no labels, every document is kept.
    """
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    labels = read_corpus_table(spark, data_dir, "labels").dropna(
        subset=["doc_id", "quality"]
    )
    doc_labels = materialize(
        labels.groupBy("doc_id").agg(F.every(F.col("quality") == 1).alias("is_good"))
    )
    n_good, n_labelled = doc_labels.agg(F.count_if("is_good"), F.count("*")).first()
    target_docs = filter_by_ids(docs, doc_labels.where("is_good").select("doc_id"))
    return resample(
        docs,
        fit_log_ratios(target_docs, docs),
        round(docs.count() * (n_good / n_labelled if n_labelled else 1)),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within each label, group the vectors with a cosine similarity of 0.98 or more."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), label_column="label"
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    evaluated = repartition_if_small(read_corpus_table(spark, data_dir)).select(
        "doc_id", evaluate_quality(F.col("text")).alias("found")
    )
    metrics = evaluated.select("doc_id", "found.*")
    return metrics.withColumn("ngram_coverage", F.array_max("ngram_coverage"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every text, returning the token count and digests of the token ids and decoded text."""
    docs = repartition_if_small(read_corpus_table(spark, data_dir))
    tokenizer = load_multilingual_tokenizer()
    return docs.select(
        "doc_id", encode_and_decode(F.col("text"), tokenizer).alias("trip")
    ).select(
        "doc_id",
        F.size("trip.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("trip.ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )
