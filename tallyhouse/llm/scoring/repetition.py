"""Quality filters based on the fraction of a text covered by repeated n-grams and duplicate lines.

The metrics follow Rae et al. (2021). Each n-gram length extends the rolling hash of the previous length, and only
where the shorter n-gram was itself repeated, so longer n-grams add very little cost on ordinary prose.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from tallyhouse.llm.common.arrays import (
    ROLLING_BASE,
    Words,
    lengths_to_offsets,
    flatten_text_bytes,
    offsets_to_segment_ids,
    mix64,
    make_struct_array,
)
from tallyhouse.llm.common.columns import quoted_col
from tallyhouse.llm.common.tasks import apply_text_udf, repartition_if_small

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3

_VERDICT_SCHEMA = """struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long,
    base_failed: boolean, kept: boolean, reason: string, line_coverage: double, ngram_coverage: array<double>>"""
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a text must meet. Coverage is a fraction of the characters in words.

    An n-gram's first occurrence also counts as covered, so a passage repeated once covers twice its length. The
    thresholds account for this: they accept a repeated heading or paragraph but reject mostly repetitive text.
    """

    min_words: int = 50
    max_repeat_word_share: float = 0.5
    max_line_coverage: float = 0.3
    max_ngram_coverage: Mapping[int, float] = field(
        default_factory=lambda: {4: 0.5, 6: 0.45, 8: 0.4, 10: 0.35}
    )
    max_symbols_per_word: float = 0.1


def evaluate_quality(text: Column, rules: QualityRules = QualityRules()) -> Column:
    """Compute quality metrics over the full text and check them against ``rules``. Returns a struct of:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``SYMBOLS``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in three-word windows that occur more than once;
    - ``base_failed``: whether the text is too short or has too many such repeated words;
    - ``kept`` and ``reason``: whether all rules passed, and the first failed rule or null;
    - ``line_coverage``, and ``ngram_coverage`` for the configured n-gram lengths in ascending order.

    Null text is treated as empty: all metrics are 0, and it fails as too short.
    """
    return apply_text_udf(text, partial(_evaluate_texts, rules=rules), _VERDICT_SCHEMA)


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), *, text_column: str = "text"
) -> DataFrame:
    """Return the rows that pass ``rules``, with all columns. Rows, including duplicates, are evaluated independently."""
    return repartition_if_small(docs).where(
        evaluate_quality(quoted_col(text_column), rules).kept
    )


def _evaluate_texts(texts: pa.Array, rules: QualityRules) -> pa.StructArray:
    words = Words.of(texts)
    char_offsets = lengths_to_offsets(pc.utf8_length(words.values).to_numpy())
    n_words = np.diff(words.bounds)
    word_chars = np.diff(char_offsets[words.bounds])
    data, byte_offsets = flatten_text_bytes(texts)
    n_symbols = np.diff(
        np.searchsorted(np.flatnonzero(_IS_SYMBOL.take(data)), byte_offsets)
    )
    n_dup_lines, dup_line_chars = _count_duplicate_lines(texts, char_offsets)
    line_coverage = dup_line_chars / np.maximum(word_chars, 1)

    ngram_lengths = sorted(rules.max_ngram_coverage)
    covered_words, coverage = {}, {}
    for n, starts in _repeated_ngrams(words, max([REPEAT_WINDOW, *ngram_lengths])):
        stops = np.minimum(starts + n, np.append(starts[1:], words.bounds[-1]))
        text_offsets = np.searchsorted(starts, words.bounds)
        covered_words[n] = np.diff(lengths_to_offsets(stops - starts)[text_offsets])
        covered_chars = np.diff(
            lengths_to_offsets(char_offsets[stops] - char_offsets[starts])[text_offsets]
        )
        coverage[n] = covered_chars / np.maximum(word_chars, 1)

    violations = {
        "too_short": n_words < rules.min_words,
        "repeated_words": covered_words[REPEAT_WINDOW]
        > rules.max_repeat_word_share * n_words,
        "repeated_lines": line_coverage > rules.max_line_coverage,
        **{
            f"repeated_{n}_grams": coverage[n] > rules.max_ngram_coverage[n]
            for n in ngram_lengths
        },
        "symbols": n_symbols > rules.max_symbols_per_word * n_words,
    }
    violation_matrix = np.array(list(violations.values()))
    passes_rules = ~violation_matrix.any(axis=0)
    return make_struct_array(
        n_words=n_words,
        word_chars=word_chars,
        n_symbols=n_symbols,
        n_dup_lines=n_dup_lines,
        n_repeat_words=covered_words[REPEAT_WINDOW],
        base_failed=violations["too_short"] | violations["repeated_words"],
        kept=passes_rules,
        reason=pa.array(list(violations)).take(
            pa.array(violation_matrix.argmax(axis=0), mask=passes_rules)
        ),
        line_coverage=line_coverage,
        ngram_coverage=np.reshape(
            [coverage[n] for n in ngram_lengths], (len(ngram_lengths), len(texts))
        ).T.tolist(),
    )


def _repeated_ngrams(words: Words, max_length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n from 1 to ``max_length`` with the start indices of the n-grams repeated within the same text."""
    text_ids = offsets_to_segment_ids(words.bounds)
    hashes = mix64(_factorise_per_text(words.values, text_ids) + np.uint64(1))
    remaining_words = words.bounds[text_ids + 1] - np.arange(len(text_ids))
    starts = np.arange(len(text_ids))
    rolling_hashes = np.zeros_like(hashes)
    for n in range(1, max_length + 1):
        in_bounds = remaining_words[starts] >= n
        starts = starts[in_bounds]
        rolling_hashes = (
            rolling_hashes[in_bounds] * ROLLING_BASE + hashes[starts + n - 1]
        )
        ngram_ids = pa.array(rolling_hashes).dictionary_encode().indices.to_numpy()
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        rolling_hashes = rolling_hashes[is_repeated]
        yield n, starts


def _count_duplicate_lines(
    texts: pa.Array, char_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each text, count the non-blank lines that duplicate an earlier line and the characters in their words."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.values
    offsets = line_lists.offsets.to_numpy()
    line_chars = np.diff(char_offsets[Words.of(lines).bounds])
    _, first_indices = np.unique(
        _factorise_per_text(lines, offsets_to_segment_ids(offsets)), return_index=True
    )
    line_chars[first_indices] = 0
    return np.diff(lengths_to_offsets(line_chars > 0)[offsets]), np.diff(
        lengths_to_offsets(line_chars)[offsets]
    )


def _factorise_per_text(values: pa.Array, text_ids: np.ndarray) -> np.ndarray:
    """Encode values as integers, with one code per distinct ``(text_id, value)`` pair."""
    return (text_ids << 32 | values.dictionary_encode().indices.to_numpy()).astype(
        np.uint64
    )
