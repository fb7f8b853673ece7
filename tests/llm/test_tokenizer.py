"""Tests for byte-pair encoding, using tiktoken as the reference implementation."""

import base64
import hashlib
import os
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.tokenizer.bpe import SPLIT_PATTERN, Tokenizer, decoded, encode_text
from tallyhouse.operators.frames import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, collect_records
from tests.support import assert_rows, get_executed_plan

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def tokenizer():
    return queries.load_multilingual_tokenizer()


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        (Path(os.environ["TOKENIZER_DIR"]) / queries.RANK_FILE)
        .read_bytes()
        .splitlines()
    )
    return make_tiktoken_encoder(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(
        st.text(
            st.characters(max_codepoint=0x7FF) | st.sampled_from(" \n'stlreva1🙂漢")
        )
    )
)
def test_arbitrary_text_matches_tiktoken_and_round_trips(
    tokenizer, expected_ids, texts
):
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_encoding_matches_tiktoken_across_code_points(tokenizer, expected_ids):
    chars = [
        chr(code_point)
        for code_point in range(0x33500)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f"{char}'s {char} " for char in chars[i : i + 16])
        for i in range(0, len(chars), 16)
    ]
    actual = tokenizer.encode(pa.array(texts)).to_pylist()
    assert not [text for text, ids in zip(texts, actual) if ids != expected_ids(text)]


@pytest.mark.parametrize("n_texts", [3, 600])
def test_merges_leftmost_on_ties_and_supports_arbitrary_rank_order(n_texts):
    rng = Random(n_texts)
    tokens = sorted(
        {"".join(rng.choices("ab", k=rng.randint(2, 6))).encode() for _ in range(60)}
    )
    ranks = BYTE_RANKS | {
        token: 300 + 2 * rank
        for rank, token in enumerate(rng.sample(tokens, len(tokens)))
    }
    texts = ["".join(rng.choices("aab", k=rng.randint(1, 40))) for _ in range(n_texts)]
    assert Tokenizer(ranks).encode(pa.array(texts)).to_pylist() == list(
        map(make_tiktoken_encoder(ranks), texts)
    )


def test_edge_case_and_long_texts_round_trip(spark, tokenizer, expected_ids):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "a" * 30_000,
        " " * 9_000 + "x",
        generate_text(rng, 6_000).replace(" ", ""),
    ] * 2
    encoded_df = documents(spark, texts).select(
        "doc_id", encode_text(F.col("text"), tokenizer).alias("ids")
    )
    expected = [
        (n, expected_ids(text or ""), (text or "").encode())
        for n, text in enumerate(texts)
    ]
    assert_rows(encoded_df.select("*", decoded(F.col("ids"), tokenizer)), expected)


def test_unknown_ids_decode_to_null(spark):
    cases = [([104, 105], b"hi"), ([195], b"\xc3"), ([], b"")]
    cases += [(ids, None) for ids in (None, [None], [-1], [97, 256])]
    ids_df = create_local_df(spark, [(ids,) for ids, _ in cases], "ids array<int>")
    assert_rows(
        ids_df.select("ids", decoded(F.col("ids"), Tokenizer(BYTE_RANKS))), cases
    )


def test_handles_empty_input(spark, tokenizer):
    assert_rows(
        documents(spark, []).select(
            decoded(encode_text(F.col("text"), tokenizer), tokenizer)
        ),
        [],
    )


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="255 are missing"):
        Tokenizer({b"a": 0})


def test_report_hashes_token_ids_and_decoded_bytes(spark, small_data, expected_ids):
    def build_expected_row(doc):
        ids = expected_ids(doc["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), doc["text"])
        )
        return doc["doc_id"], len(ids), *digests

    report_df = queries.token_round_trip(spark, small_data)
    assert get_executed_plan(report_df).count("over_texts(") == 1
    assert_rows(
        report_df,
        map(
            build_expected_row,
            collect_records(queries.read_corpus_table(spark, small_data)),
        ),
    )
