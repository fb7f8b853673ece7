"""Tests for PII detection and redaction. All addresses, numbers and secrets here are synthetic."""

import hashlib
import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.pii.crf import OUTSIDE_LABEL, LinearChainCRF
from tallyhouse.llm.pii.detection import fit_span_tagger, personal_data, redact_text
from tallyhouse.llm.pii.patterns import find_pattern_spans
from tallyhouse.llm.pii.starter import (
    LABELLED_TEXT_SCHEMA,
    generate_synthetic_examples,
    build_synthetic_table,
)
from tallyhouse.operators.frames import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_records
from tests.support import assert_rows

PII_TYPES = ["email", "ip", "card", "phone"]


def reference_pii_matches(text):
    def extract_digits(match):
        return [int(char) for char in re.findall("[0-9]", match)]

    def passes_luhn_check(match):
        doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
        return (
            sum(
                doubled[digit] if i % 2 else digit
                for i, digit in enumerate(extract_digits(match)[::-1])
            )
            % 10
            == 0
        )

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 12 <= len(extract_digits(match)) <= 19
            and passes_luhn_check(match),
        ),
        (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    ]
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in zip(PII_TYPES, rules)
        for match in re.finditer(pattern, text or "")
        if is_valid(match.group())
    ]


def path_score(crf, features, labels):
    transition_score = sum(
        crf.transitions[pair]
        for pair in pairwise([OUTSIDE_LABEL, *labels, OUTSIDE_LABEL])
    )
    return transition_score + sum(
        crf.emissions[row, label].sum() for row, label in zip(features, labels)
    )


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_span_tagger(build_synthetic_table(spark))


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a.@+- (é10",
                "255",
                "256",
                "1.2.",
                "0007",
                "4111 1111 ",
                "1111",
                "x.y",
                "+49 301",
            ]
        )
    )
)
def test_pattern_spans_match_reference_regexes(fragments):
    text = "".join(fragments)
    assert [
        span for _, span in find_pattern_spans(pa.array([text]))
    ] == reference_pii_matches(text)


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(1)
    crf = LinearChainCRF(rng.normal(size=(9, 3)), rng.normal(size=(3, 3)) * 2)
    features = rng.integers(0, 9, (19, 2))
    offsets = np.array([0, 1, 7, 9, 14, 19])
    best_paths = [
        max(
            product(range(3), repeat=stop - start),
            key=lambda path: path_score(crf, features[start:stop], path),
        )
        for start, stop in pairwise(offsets)
    ]
    assert crf.decode(features, offsets).tolist() == [
        label for path in best_paths for label in path
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    weights = rng.normal(size=(7, 3))
    offsets = np.array([0, 1, 4, 6])
    features = rng.integers(0, 4, (6, 2))
    labels = rng.integers(0, 3, 6)

    def loss(params):
        crf = LinearChainCRF(params[:4], params[4:])
        total = 0.0
        for start, stop in pairwise(offsets):
            scores = [
                path_score(crf, features[start:stop], path)
                for path in product(range(3), repeat=stop - start)
            ]
            total += np.logaddexp.reduce(scores) - path_score(
                crf, features[start:stop], labels[start:stop]
            )
        return total

    expected = [
        (loss(weights + delta) - loss(weights - delta)) / 2e-6
        for delta in 1e-6 * np.eye(21).reshape(21, 7, 3)
    ]
    gradient = np.vstack(
        LinearChainCRF(weights[:4], weights[4:]).gradients(features, labels, offsets)
    )
    assert gradient.ravel() == pytest.approx(expected, abs=1e-6)


def test_tagger_is_accurate_on_held_out_examples(tagger):
    texts, spans = zip(*generate_synthetic_examples(1_000, seed=99))
    predicted = set(tagger.spans(pa.array(texts)))
    expected = {(i, span) for i, text_spans in enumerate(spans) for span in text_spans}
    assert len(predicted & expected) >= 0.95 * max(len(predicted), len(expected))


def test_redacts_pii_and_preserves_other_text(spark, tagger):
    redactions = {
        "écrivez à ada.l@mail.example.org 🙂 ou 10.0.0.12.": "écrivez à [EMAIL] 🙂 ou [IP].",
        "card 4111 1111 1111 1111, not 4111 1111 1111 1112": "card [CARD], not 4111 1111 1111 1112",
        "please call +1 (202) 555-0147 today": "please call [PHONE] today",
        "please call (202) 555-0147 today": "please call [PHONE] today",
        "a letter for Mrs. Example Person came": "a letter for Mrs. [NAME] came",
        "write to someone [at] example [dot] com soon": "write to [EMAIL] soon",
        'set token = "0123456789abcdef0123456789abcdef01234567" first': 'set token = "[SECRET]" first',
    }
    clean_texts = [
        "Version 2.0 came out on 2021-03-04 at 10:30, with 12 fixes.",
        "It's 1984 and he's 42.",
        *EDGE_CASE_TEXTS,
    ]
    actual = collect_records(
        documents(spark, [*redactions, *clean_texts]).select(
            "doc_id", redact_text(F.col("text"), tagger).alias("new")
        )
    )
    assert [row["new"] for row in actual] == [*redactions.values(), *clean_texts]


def test_detects_pii_at_end_of_long_repetitive_text(spark, tagger):
    texts = [f"{fragment * 200_000} and a@b.org" for fragment in ("a", "7", "é ")] + [
        "1 " * 20_000 + "and a@b.org"
    ]
    last_span = F.element_at(personal_data(F.col("text"), tagger), -1)
    expected = [("email", len(text) - 7, len(text), True) for text in texts]
    assert_rows(
        documents(spark, texts).select(last_span.alias("last")).select("last.*"),
        expected,
    )


def test_tagger_learns_new_pii_types_from_custom_training_data(spark):
    rows = [(f"badge B{n:04d} opens room {n}", [("badge", 6, 11)]) for n in range(60)]
    labelled_df = create_local_df(
        spark, [*rows, (None, None), ("x", [(None, 0, 1), None])], LABELLED_TEXT_SCHEMA
    )
    redacted_col = redact_text(F.col("text"), fit_span_tagger(labelled_df))
    assert_rows(
        documents(spark, ["badge B9876 opens room 71"]).select(redacted_col),
        [("badge [BADGE] opens room 71",)],
    )


def test_handles_empty_inputs(spark):
    redacted_col = redact_text(
        F.col("text"), fit_span_tagger(create_local_df(spark, [], LABELLED_TEXT_SCHEMA))
    )
    assert_rows(
        documents(spark, ["7 and a@b.org", ""]).select(redacted_col),
        [("7 and [EMAIL]",), ("",)],
    )
    assert_rows(documents(spark, []).select(redacted_col), [])


def test_report_includes_all_pattern_spans_and_does_not_flag_plain_prose(
    spark, medium_data
):
    docs = collect_records(queries.read_corpus_table(spark, medium_data))
    for doc, row in zip(
        docs,
        collect_records(queries.personal_data_spans(spark, medium_data)),
        strict=True,
    ):
        spans = sorted(reference_pii_matches(doc["text"]), key=lambda span: span[1])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [row[f"n_{pii_type}"] for pii_type in PII_TYPES] == [
            sum(span[0] == pii_type for span in spans) for pii_type in PII_TYPES
        ]
        assert set(serialized_spans) <= set(row["spans"].split(","))
        assert re.search("[0-9@]", doc["text"]) or not row["spans"]
