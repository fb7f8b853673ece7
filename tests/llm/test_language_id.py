"""Tests for language identification on synthetic languages, where related languages share most syllables."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.scoring.language_id import (
    fit_language_identifier,
    ngram_features,
    predict_language,
)
from tallyhouse.operators.frames import create_local_df
from tests.llm.corpus import documents, generate_text, collect_records
from tests.support import assert_rows

SYLLABLES = {
    "da": "sk en er og de ig øj",
    "nb": "sk en er og de ig øy",
    "sv": "sk en er och de ig ä",
    "es": "la os ra de co ción",
    "pt-BR": "la os ra de co ção",
    "zh": "的 是 不 了 在",
}


def identify(spark, texts, identifier):
    predictions_df = documents(spark, texts).select(
        "doc_id", predict_language(F.col("text"), identifier).alias("it")
    )
    return collect_records(predictions_df.select("doc_id", "it.*"))


@pytest.fixture(scope="module")
def identifier(spark):
    rng = Random(1)
    rows = [
        (generate_text(rng, 40, SYLLABLES[lang]), lang)
        for lang in list(SYLLABLES) * 40 + ["da"] * 360
    ]
    rows += [rows[0]] * 300 + [(None, "xx"), ("123", "xx"), ("no label", None)]
    return fit_language_identifier(
        create_local_df(spark, rows, "text string, lang string"), sample_rows=200
    )


def test_related_languages_share_a_family_with_pairwise_classifiers(identifier):
    assert {
        family: len(classifiers.pairs)
        for family, classifiers in identifier.within.items()
    } == {
        "germanic": 3,
        "romance": 1,
        "zh": 0,
    }


def test_distinguishes_related_languages_on_unseen_text(spark, identifier):
    rng, languages = Random(2), list(SYLLABLES) * 30
    predictions = identify(
        spark,
        [generate_text(rng, 30, SYLLABLES[lang]).upper() for lang in languages],
        identifier,
    )
    assert (
        np.mean([row["lang_pred"] == lang for row, lang in zip(predictions, languages)])
        >= 0.97
    )
    assert all(0 < row["score"] <= 1 for row in predictions)


def test_long_text_is_not_truncated(spark, identifier):
    rng = Random(3)
    text = generate_text(rng, 5_000, SYLLABLES["sv"]) + generate_text(
        rng, 200_000, SYLLABLES["es"]
    )
    assert identify(spark, [text], identifier)[0]["lang_pred"] == "es"


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    predictions = identify(spark, [None, "", " 12 !? 🙂", "я", "a"], identifier)
    assert [(row["lang_pred"], row["score"]) for row in predictions[:3]] == [
        ("und", 0)
    ] * 3
    assert all(row["lang_pred"] in SYLLABLES for row in predictions[3:])


def test_features_do_not_depend_on_neighbouring_rows():
    texts = ["ab", "", "wörter und mehr", "c"]
    per_row_features = [ngram_features(pa.array([text]), 10)[0] for text in texts]
    assert np.array_equal(ngram_features(pa.array(texts), 10), per_row_features)


def test_handles_empty_input(spark):
    untrained_identifier = fit_language_identifier(documents(spark, []))
    assert identify(spark, ["words"], untrained_identifier)[0]["lang_pred"] == "und"
    assert_rows(
        documents(spark, []).select(
            predict_language(F.col("text"), untrained_identifier)
        ),
        [],
    )


def test_rejects_high_cardinality_label_column(spark):
    with pytest.raises(ValueError, match="languages"):
        fit_language_identifier(
            spark.range(600).selectExpr("'word' as text", "id as lang")
        )


def test_report_is_accurate_on_held_out_documents(spark, medium_data):
    docs = collect_records(queries.read_corpus_table(spark, medium_data))
    report = collect_records(queries.document_languages(spark, medium_data))
    assert [row["held_out"] for row in report] == [
        zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0 for doc in docs
    ]
    assert (
        np.mean(
            [
                row["lang_pred"] == doc["lang"]
                for doc, row in zip(docs, report)
                if row["held_out"]
            ]
        )
        >= 0.97
    )
