"""Convert raw documents to token ids in training order: ``python corpus_pipeline.py DATA_DIR OUTPUT_DIR``.

Each stage is written to Parquet and read back by the next, so losing an executor recomputes at most part of one stage.
All stages except the last preserve their input columns, including any extra ones, and accept empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.common.tasks import repartition_if_small
from tallyhouse.llm.dedup.texts import drop_near_duplicates
from tallyhouse.llm.mixing import (
    build_curriculum,
    sort_by_training_order,
    add_training_step,
    assign_tiered_schedules,
)
from tallyhouse.llm.pii.detection import fit_span_tagger, redact_text
from tallyhouse.llm.pii.starter import build_synthetic_table
from tallyhouse.llm.queries import load_multilingual_tokenizer, read_corpus_table
from tallyhouse.llm.scoring.repetition import drop_low_quality
from tallyhouse.llm.tokenizer.bpe import encode_text
from tallyhouse.runtime.files import Folder
from tallyhouse.runtime.scratch import freeing_scratch, scratch_folder
from tallyhouse.runtime.session import build_session

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8_000_000


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules. Null and empty texts are dropped as too short."""
    return drop_low_quality(_limit_arrow_batch_size(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping each group's smallest id and one of any repeated rows."""
    return drop_near_duplicates(_limit_arrow_batch_size(docs))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type, keeping all rows and recomputing ``n_chars`` where the text changes."""
    redacted_text = redact_text(
        F.col("text"), fit_span_tagger(build_synthetic_table(spark))
    )
    df = repartition_if_small(_limit_arrow_batch_size(docs)).select(
        F.struct("*").alias("doc"), redacted_text.alias("text")
    )
    doc = df.doc.withField("text", df.text)
    if "n_chars" in docs.columns:
        doc = doc.withField(
            "n_chars",
            F.when(df.text != df.doc.text, F.length("text")).otherwise(df.doc.n_chars),
        )
    return df.select(doc.alias("doc")).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times according to the curriculum, and sort into training order."""
    return sort_by_training_order(
        build_curriculum(repartition_if_small(docs), assign_tiered_schedules(docs))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, training ``step``, ``token_ids`` and token count."""
    numbered_df = repartition_if_small(
        add_training_step(_limit_arrow_batch_size(docs), "doc_id", "text")
    )
    tokens_df = numbered_df.select(
        "doc_id",
        "step",
        encode_text(F.col("text"), load_multilingual_tokenizer()).alias("token_ids"),
    )
    return tokens_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the token table.

    Each stage's output is written under ``output_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.
    The run fails rather than overwrite an existing table.
    """
    output = (
        Folder(spark, output_dir) if output_dir else scratch_folder(spark, "corpus")
    )
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        with freeing_scratch():
            stage(spark, docs, sf_dir).write.parquet((output / name).path)
        docs = spark.read.parquet((output / name).path)
    return docs


def _limit_arrow_batch_size(docs: DataFrame) -> DataFrame:
    """Lower the session's Arrow batch size limit unless it is already set. This does not affect results.

    Several copies of each batch are held outside the executor heap, while the mixing stage's sort fills the heap itself.
    """
    conf = docs.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, de-duplicate, redact, mix and tokenise a corpus."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the table of each stage")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir, arguments.output_dir)
