"""Tests for the GRU against a reference implementation, and for document scores against a unigram baseline."""

import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.common.arrays import lengths_to_offsets
from tallyhouse.llm.scoring import gru
from tallyhouse.llm.scoring.language_model import fit_language_model, score_documents
from tallyhouse.operators.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    split_lowercase_words,
    generate_text,
    collect_records,
)
from tests.support import assert_rows

TINY_ARCHITECTURE = gru.GRUConfig(n_classes=3, n_slots=4, hidden=5, window=4)


def random_weights(rng):
    return rng.normal(0, 0.5, sum(map(math.prod, TINY_ARCHITECTURE.shapes)))


def reference_gru_score(flat_weights, symbols):
    def sigmoid(values):
        return 1 / (1 + np.exp(-values))

    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    weights = gru.unflatten_weights(flat_weights, TINY_ARCHITECTURE)
    state = np.zeros(TINY_ARCHITECTURE.hidden)
    log_likelihood = 0.0
    for previous, symbol in zip([gru.END_TOKEN, *symbols], symbols):
        input_proj = weights.embedding[:, previous]
        hidden_proj = state @ weights.recurrent
        update_gate, reset_gate = sigmoid(input_proj[:2] + hidden_proj[:2])
        state = update_gate * state + (1 - update_gate) * np.tanh(
            input_proj[2] + reset_gate * hidden_proj[2]
        )
        class_id, slot = divmod(symbol, TINY_ARCHITECTURE.n_slots)
        log_likelihood += log_softmax(
            weights.classes @ state + weights.class_bias[:, 0]
        )[class_id]
        log_likelihood += log_softmax(
            weights.slots[class_id] @ state + weights.slot_bias[class_id, :, 0]
        )[slot]
    return log_likelihood


def reference_unigram_scores(training_texts, texts):
    counts = Counter(
        token
        for text in training_texts
        for token in [*split_lowercase_words(text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for text in texts:
        token_counts = [counts[token] for token in [*split_lowercase_words(text), None]]
        yield len(token_counts), sum(map(bool, token_counts)), pytest.approx(
            sum(math.log10((count + 0.1) / smoothed_total) for count in token_counts)
        )


def test_batched_scores_match_per_document_reference():
    rng = np.random.default_rng(1)
    flat_weights = random_weights(rng)
    sequences = [
        [*rng.integers(1, TINY_ARCHITECTURE.n_symbols, length), gru.END_TOKEN]
        for length in (0, 3_000, 5, 0, 700, 1, 2_500, 90)
    ]
    actual = gru.log_likelihoods(
        flat_weights,
        TINY_ARCHITECTURE,
        np.concatenate(sequences),
        lengths_to_offsets([len(seq) for seq in sequences]),
    )
    assert actual == pytest.approx(
        [reference_gru_score(flat_weights, seq) for seq in sequences]
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    flat_weights = random_weights(rng)
    state = rng.normal(0, 0.5, (3, TINY_ARCHITECTURE.hidden))
    inputs, targets = rng.integers(0, TINY_ARCHITECTURE.n_symbols, (2, 6, 3))
    inputs[3, 1] = gru.END_TOKEN

    def forward(weights):
        return gru.ForwardPass(
            gru.unflatten_weights(weights, TINY_ARCHITECTURE), state, inputs, targets
        )

    gradient = np.zeros_like(flat_weights)
    forward(flat_weights).backpropagate(
        gru.unflatten_weights(gradient, TINY_ARCHITECTURE)
    )
    perturbations = 1e-6 * np.eye(len(flat_weights))
    differences = [
        forward(flat_weights + delta).log_probabilities()
        - forward(flat_weights - delta).log_probabilities()
        for delta in perturbations
    ]
    assert gradient == pytest.approx(
        -np.mean(differences, axis=(1, 2)) / 2e-6, abs=1e-7
    )


def test_unigram_scores_match_reference_for_edge_cases_and_words_outside_shortlist(
    spark, as_if_large
):
    rng = Random(3)
    training_texts = [*EDGE_CASE_TEXTS, *(generate_text(rng, 40) for _ in range(30))]
    texts = [*training_texts, "unseen words only", generate_text(rng, 30_000)]
    model = fit_language_model(
        documents(spark, training_texts), TINY_ARCHITECTURE, shortlist_words=0
    )
    results = collect_records(score_documents(documents(spark, texts), model))
    assert [
        (row["n_tokens"], row["n_known"], row["base_score"]) for row in results
    ] == list(reference_unigram_scores(training_texts, texts))
    assert all(-math.inf < row["score"] < 0 for row in results)

    duplicates_df = create_local_df(
        spark,
        [(1, texts[-3]), (1, texts[-3]), (None, texts[-3])],
        "doc_id long, text string",
    )
    scores = [
        row["score"] for row in collect_records(score_documents(duplicates_df, model))
    ]
    assert scores == pytest.approx([results[-3]["score"]] * 3)


def test_model_learns_word_order(spark):
    rng = Random(4)
    cycle = [f"w{i}" for i in range(20)] * 3
    training_texts = [
        " ".join(cycle[rng.randrange(20) :][: rng.randint(20, 40)])
        for _ in range(1_500)
    ]
    model = fit_language_model(documents(spark, training_texts).coalesce(2))
    eval_texts = " ".join(cycle[:40]), " ".join(rng.sample(cycle[:40], 40))
    ordered, shuffled = collect_records(
        score_documents(documents(spark, eval_texts), model)
    )
    assert ordered["base_score"] == pytest.approx(shuffled["base_score"])
    assert (
        ordered["score"] > ordered["base_score"] / 3
        and shuffled["score"] < shuffled["base_score"]
    )


def test_handles_empty_input(spark):
    model = fit_language_model(documents(spark, []), TINY_ARCHITECTURE)
    assert_rows(score_documents(documents(spark, []), model), [])
    scored_df = score_documents(documents(spark, ["two words", None]), model)
    assert_rows(
        scored_df.selectExpr("n_tokens", "n_known", "base_score", "score < 0"),
        [(3, 0, 0, True), (1, 0, 0, True)],
    )


def test_report_scores_beat_unigram_baseline_on_held_out_documents(spark, medium_data):
    texts = [
        row["text"]
        for row in collect_records(queries.read_corpus_table(spark, medium_data))
    ]
    report = collect_records(queries.document_likelihoods(spark, medium_data))
    assert [row["held_out"] for row in report] == [
        zlib.crc32(str(row["doc_id"]).encode()) % 10 == 0 for row in report
    ]
    training_texts = [text for text, row in zip(texts, report) if not row["held_out"]]
    assert [
        (row["n_tokens"], row["n_known"], row["base_score"]) for row in report
    ] == list(reference_unigram_scores(training_texts, texts))
    assert {row["train_tokens"] for row in report} == {
        sum(len(split_lowercase_words(text)) + 1 for text in training_texts)
    }
    assert (
        np.mean([row["score"] > row["base_score"] for row in report if row["held_out"]])
        > 0.9
    )
