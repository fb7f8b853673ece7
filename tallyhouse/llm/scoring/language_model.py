"""Score documents by their likelihood under a recurrent language model trained on the corpus.

A text's tokens are its ASCII-lowercased words followed by an end token. The network predicts *symbols*: the most
frequent words each have a dedicated symbol, and all others are hashed by suffix into the remaining symbols. Within
a symbol, a word's probability is proportional to its smoothed corpus count. The model is thus a distribution over
the whole vocabulary, however large, and every shared symbol reserves some mass for out-of-vocabulary words.

The vocabulary stays in a DataFrame. Tasks receive a shortlist of the most frequent words, and rarer words are looked
up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.common.arrays import (
    Words,
    lengths_to_offsets,
    flatten_text_bytes,
    segment_sums,
    make_struct_array,
)
from tallyhouse.llm.common.columns import quoted_col, sanitize_text, uniform
from tallyhouse.llm.common.tasks import (
    iter_chunks,
    apply_text_udf,
    iter_with_memory_release,
    repartition_if_small,
    sum_partition_vectors,
)
from tallyhouse.llm.scoring.gru import (
    END_TOKEN,
    GRUConfig,
    init_weights,
    log_likelihoods,
    train,
)
from tallyhouse.operators.keyed import skew_aware_join
from tallyhouse.runtime.scratch import materialize

SMOOTHING = 0.1

# Right shifts, indexed by word length, that extract a suffix of up to three bytes from the four bytes at a word's end.
_SUFFIX_SHIFTS = np.array([32, 24, 16, 8], np.uint32)
_SPLIT_BYTES = 2 << 20
_COUNT_BYTES = 16 << 20
_STREAM_BYTES = 32 << 20
_WORD_COUNT_SCHEMA = pa.schema({"word": pa.string(), "count": pa.int64()})
_SCORE_SCHEMA = (
    "struct<n_tokens: long, network: double, log_counts: double, rare: array<string>>"
)


@dataclass(frozen=True)
class Lexicon:
    """The vocabulary shortlist sent to tasks: the most frequent words and their counts, in descending order.

    The first ``n_own`` words have dedicated symbols, numbered after ``END_TOKEN``.
    """

    words: pa.Array
    counts: np.ndarray
    n_documents: int
    n_symbols: int

    @property
    def n_own(self) -> int:
        return min(len(self.words), self.n_symbols // 4)

    def places(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in the shortlist, or -1 if it is absent."""
        return _lookup_word_indices(words, self.words)

    def symbols(self, words: pa.Array, indices: np.ndarray | None = None) -> np.ndarray:
        """Return each word's symbol. Pass precomputed shortlist ``indices`` to skip the lookup."""
        indices = (
            _lookup_word_indices(words, self.words[: self.n_own])
            if indices is None
            else indices
        )
        data, offsets = flatten_text_bytes(words)
        last_four_bytes = np.ndarray(
            len(data) + 1, "<u4", np.pad(data, (4, 0)), strides=1
        )[offsets[1:]]
        suffixes = last_four_bytes >> _SUFFIX_SHIFTS.take(np.diff(offsets), mode="clip")
        suffix_buckets = self.n_own + (
            suffixes * np.uint32(0x9E3779B1) * np.int64(self.n_symbols - 1 - self.n_own)
            >> 32
        )
        symbols = 1 + np.where(
            (indices >= 0) & (indices < self.n_own), indices, suffix_buckets
        )
        return symbols.astype(np.min_scalar_type(self.n_symbols))


@dataclass(frozen=True)
class Network:
    """The part of the model sent to every task. ``symbol_mass`` holds the total smoothed count of each symbol."""

    architecture: GRUConfig
    weights: np.ndarray
    lexicon: Lexicon
    symbol_mass: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """The network and the full ``(word, count)`` training vocabulary. Both totals include the end token."""

    network: Network
    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int


def fit_language_model(
    docs: DataFrame,
    config: GRUConfig = GRUConfig(),
    *,
    n_averagings: int = 3,
    shortlist_words: int = 200_000,
    text_column: str = "text",
) -> LanguageModel:
    """Build the vocabulary and train the network for one epoch. Null text is treated as empty.

    The texts are split into ``n_averagings`` training rounds, each about four times as large as the previous one.
    In each round, every task trains a copy of the network on its partition, and the copies are averaged, weighted
    by token count. Tasks keep no state between rounds, so they are safe to retry. ``shortlist_words`` limits the
    vocabulary sent to tasks and does not affect the model. Empty input produces a model with an empty vocabulary.
    """
    texts = repartition_if_small(
        docs.select(sanitize_text(quoted_col(text_column)).alias("text"))
    )
    partial_counts = texts.mapInArrow(_count_words, "word string, count long")
    token_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    totals = token_counts.agg(
        F.sum("count"), F.count("*"), F.sum(F.when(F.isnull("word"), F.col("count")))
    ).first()
    n_tokens, n_distinct, n_documents = (total or 0 for total in totals)

    vocabulary = token_counts.where("word is not null")
    top_words = _collect_top_words(vocabulary, max(shortlist_words, config.n_symbols))
    lexicon = Lexicon(
        top_words["word"].combine_chunks(),
        top_words["count"].to_numpy(),
        n_documents,
        config.n_symbols,
    )
    mass = _symbol_mass(vocabulary, lexicon)
    network = Network(config, init_weights(config, mass), lexicon, mass)

    for low, high in pairwise(
        [0.0, *(4.0**-power for power in reversed(range(n_averagings)))]
    ):
        round_texts = texts.where(
            F.width_bucket(uniform("text"), F.lit(low), F.lit(high), 1) == 1
        )
        weighted_sums = sum_partition_vectors(
            round_texts,
            F.col("text"),
            partial(_train_partition, network),
            len(network.weights) + 1,
        )
        if weighted_sums[-1]:
            network = replace(
                network,
                weights=(weighted_sums[:-1] / weighted_sums[-1]).astype(np.float32),
            )
    return LanguageModel(network, vocabulary, n_tokens, n_distinct)


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score each row, returning ``doc_id`` and:

    - ``n_tokens`` and ``n_known``: the token count and the number of those tokens seen in training;
    - ``base_score``: the log10 probability under the smoothed unigram model;
    - ``score`` and ``perplexity``: the log10 probability and perplexity under the network, with the hidden state
      carried across the full text.

    Null or empty text is scored as a single end token. Rows are scored independently, so null and duplicate ids do
    not affect the scores. Other columns are ignored, and empty input produces an empty result.
    """
    score_struct = apply_text_udf(
        quoted_col(text_column),
        partial(_score_texts, model.network),
        _SCORE_SCHEMA,
        chunk_bytes=_STREAM_BYTES,
    )
    scored = repartition_if_small(docs).select(
        quoted_col(id_column).alias("doc_id"), score_struct.alias("found")
    )
    scored = materialize(
        scored.select("doc_id", "found.*", F.monotonically_increasing_id().alias("row"))
    )

    # Tasks scored words outside the shortlist as unseen. Correct the scores for those in the full vocabulary.
    known_rare_words = skew_aware_join(
        scored.select("row", F.explode("rare").alias("word")), model.vocabulary, "word"
    )
    corrections = known_rare_words.groupBy("row").agg(
        F.count("*").alias("n_seen"),
        F.sum(F.log10(F.col("count") / SMOOTHING + 1)).alias("gain"),
    )
    joined = (
        scored.withColumn("rare", F.size("rare"))
        .join(corrections, "row", "left")
        .fillna(0, ["n_seen", "gain"])
    )

    n_tokens = F.col("n_tokens")
    log_counts = F.col("log_counts") + F.col("gain")
    n_unknown = F.col("rare") - F.col("n_seen") + int(model.n_tokens == 0)
    score = F.col("network") + log_counts
    return joined.select(
        "doc_id",
        n_tokens,
        (n_tokens - n_unknown).alias("n_known"),
        (
            log_counts
            - n_tokens * math.log10(model.n_tokens + SMOOTHING * (model.n_distinct + 1))
        ).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / n_tokens).alias("perplexity"),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts for each batch. The end token is represented by a null word."""
    for batch in iter_with_memory_release(batches):
        for texts in iter_chunks(batch[0], _COUNT_BYTES):
            words = pa.chunked_array(
                [Words.lowered(chunk).values for chunk in iter_chunks(texts)]
            )
            yield pa.record_batch(
                words.value_counts().flatten(), schema=_WORD_COUNT_SCHEMA
            )
        yield pa.record_batch([[None], [len(batch)]], schema=_WORD_COUNT_SCHEMA)


def _collect_top_words(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect the most frequent words, using a log-scale count histogram to prune most others before sorting."""
    histogram = (
        vocabulary.groupBy(F.length(F.bin("count")).alias("n_bits")).count().collect()
    )
    n_words, min_count = 0, 1
    for n_bits, bucket_size in sorted(histogram, reverse=True):
        if n_words < limit:
            n_words = n_words + bucket_size
            min_count = 1 << n_bits - 1
    return (
        vocabulary.where(F.col("count") >= min_count)
        .orderBy(F.desc("count"), "word")
        .limit(limit)
        .toArrow()
    )


def _symbol_mass(vocabulary: DataFrame, lexicon: Lexicon) -> np.ndarray:
    def encode_words(words: pa.Array) -> pa.Array:
        return pa.array(lexicon.symbols(words), pa.int32())

    mass = np.zeros(lexicon.n_symbols)
    mass[END_TOKEN] = lexicon.n_documents + SMOOTHING
    mass[1 + lexicon.n_own :] = SMOOTHING
    by_symbol = vocabulary.select(
        F.arrow_udf(encode_words, "int")("word").alias("symbol"), "count"
    ).groupBy("symbol")
    for symbol, count, n_words in by_symbol.agg(F.sum("count"), F.count("*")).collect():
        mass[symbol] += count + SMOOTHING * n_words
    return mass


def _train_partition(network: Network, batches: Iterator[pa.Array]) -> np.ndarray:
    """Train on one partition and return the weights scaled by the token count, with that count appended."""

    def encode_texts(texts: pa.Array) -> np.ndarray:
        word_chunks = (Words.lowered(chunk) for chunk in iter_chunks(texts))
        return np.concatenate(
            [
                _append_end_tokens(network.lexicon.symbols(words.values), words)
                for words in word_chunks
            ]
        )

    streams = (
        encode_texts(texts)
        for batch in batches
        for texts in iter_chunks(batch, _STREAM_BYTES)
    )
    weights, n_seen = train(network.weights, network.architecture, streams)
    return np.append(weights, 1.0) * n_seen


def _score_texts(network: Network, texts: pa.Array) -> pa.StructArray:
    """Score texts using only the shortlist, treating all other words as unseen.

    ``log_counts`` sums the log10 of the tokens' smoothed counts. The ``network`` field is the log10 probability of
    their symbols minus the log10 of those symbols' masses, so the two add up to the text's score.
    """
    lexicon = network.lexicon
    log_count = np.log10(np.append(lexicon.counts, 0) + SMOOTHING)
    log_mass = np.log10(network.symbol_mass)
    chunk_results, rare_words = [], []
    for chunk in iter_chunks(texts, _SPLIT_BYTES):
        words = Words.lowered(chunk)
        indices = lexicon.places(words.values)
        symbols = lexicon.symbols(words.values, indices)
        sums = (
            segment_sums(values, words.bounds)
            for values in (log_count[indices], log_mass[symbols])
        )
        chunk_results.append(
            (_append_end_tokens(symbols, words), np.diff(words.bounds) + 1, *sums)
        )
        is_rare = indices < 0
        rare_words.append(
            pa.ListArray.from_arrays(
                lengths_to_offsets(is_rare)[words.bounds], words.values.filter(is_rare)
            )
        )
    stream, n_tokens, log_counts, log_masses = map(np.concatenate, zip(*chunk_results))
    log_probs = log_likelihoods(
        network.weights, network.architecture, stream, lengths_to_offsets(n_tokens)
    )
    return make_struct_array(
        n_tokens=n_tokens,
        network=log_probs / math.log(10) - log_masses - log_mass[END_TOKEN],
        log_counts=log_counts + log_mass[END_TOKEN],
        rare=pa.concat_arrays(rare_words),
    )


def _append_end_tokens(symbols: np.ndarray, words: Words) -> np.ndarray:
    return np.insert(symbols, words.bounds[1:], END_TOKEN)


def _lookup_word_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    return pc.index_in(words.cast(vocabulary.type), vocabulary).fill_null(-1).to_numpy()
