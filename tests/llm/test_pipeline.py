"""End-to-end tests for the corpus pipeline. All PII here is synthetic."""

from random import Random

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.llm.queries import load_multilingual_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    collect_records,
)


def run(docs_df, folder):
    spark = docs_df.sparkSession
    docs_df.write.parquet((folder / "documents.parquet").path)
    tokens_df = corpus_pipeline.run(spark, folder.path, (folder / "stages").path)
    stage_outputs = {
        name: spark.read.parquet((folder / "stages" / name).path)
        for name, _ in corpus_pipeline.STAGES[:-1]
    }
    assert all(stage_df.dtypes == docs_df.dtypes for stage_df in stage_outputs.values())
    return {
        name: collect_records(stage_df) for name, stage_df in stage_outputs.items()
    }, collect_records(tokens_df)


def test_applies_every_stage(spark, folder):
    rng = Random(1)
    clean_texts = [generate_text(rng, 200) for _ in range(40)]
    pii_text = f"{generate_text(rng, 100)} write to someone@example.org"
    dirty_texts = [
        pii_text,
        clean_texts[0],
        apply_random_edits(rng, clean_texts[1], 2),
        "spam and eggs " * 40,
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(spark, clean_texts + dirty_texts).withColumn(
        "source", F.nullif("source", F.lit("src1"))
    )
    stage_outputs, token_rows = run(docs_df.union(docs_df.where("doc_id = 5")), folder)

    assert [doc["doc_id"] for doc in stage_outputs["quality_rules"]] == sorted(
        [*range(43), 5]
    )
    assert [doc["doc_id"] for doc in stage_outputs["near_duplicates"]] == list(
        range(41)
    )
    expected_texts = [*clean_texts, pii_text.replace("someone@example.org", "[EMAIL]")]
    assert [
        (doc["text"], doc["n_chars"]) for doc in stage_outputs["personal_data"]
    ] == [(text, len(text)) for text in expected_texts]

    source_counts = [
        sum(doc["source"] == source for doc in stage_outputs["source_mix"])
        for source in ("src0", "src2", None)
    ]
    assert all(
        abs(count - 40.5 * weight / 6) <= 1
        for count, weight in zip(source_counts, (1, 2, 3))
    )
    assert sorted(row["step"] for row in token_rows) == list(range(sum(source_counts)))
    decoded_texts = (
        load_multilingual_tokenizer()
        .decode(pa.array([row["token_ids"] for row in token_rows]))
        .to_pylist()
    )
    assert decoded_texts == [
        expected_texts[doc["doc_id"]].encode() for doc in stage_outputs["source_mix"]
    ]


def test_output_is_empty_when_all_documents_are_filtered_out(spark, folder):
    stage_outputs, token_rows = run(documents(spark, EDGE_CASE_TEXTS), folder)
    assert not any(stage_outputs.values()) and not token_rows


def test_redaction_and_tokenization_handle_edge_case_texts(spark):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    assert collect_records(
        corpus_pipeline.redact_personal_data(spark, docs_df, "")
    ) == collect_records(docs_df)
    token_rows = collect_records(corpus_pipeline.tokenize(spark, docs_df, ""))
    assert [(row["step"], row["n_tokens"] > 0) for row in token_rows] == [
        (None, bool(text)) for text in EDGE_CASE_TEXTS
    ]
