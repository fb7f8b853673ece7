"""PII tagging with a conditional random field (CRF) over word shape features.

A token's features are the shapes of the tokens in its context window, plus word identities for those that are frequent
in the training data. The CRF is constrained: a token can be tagged as PII only within ``CONTEXT_RADIUS`` tokens of a
*cue*, which is a token containing a digit or a word that mostly occurs near PII in the training data ("mrs",
"password", "@"). Every token is scanned, but those outside this radius split the text into short sequences that are
decoded as a batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from tallyhouse.llm.pii.crf import OUTSIDE_LABEL, LinearChainCRF
from tallyhouse.llm.pii.patterns import Span
from tallyhouse.llm.pii.shapes import DIGIT, N_SHAPES, Tokens

CONTEXT_RADIUS = 6

_NEIGHBOURS = range(-4, 4)
_FINE_NEIGHBOURS = range(-4, 5)
_MIN_WORD_COUNT = 6
_CUE_DISTANCE = 3
_MIN_CUE_FRACTION = 0.9


@dataclass(frozen=True)
class SpanTagger:
    """A trained CRF tagger with BIO labels: 0 is outside, and kind ``k`` uses ``2k + 1`` (B) and ``2k + 2`` (I)."""

    kinds: Sequence[str]
    words: pd.Index
    cues: np.ndarray
    field: LinearChainCRF

    @classmethod
    def fit(cls, texts: pa.Array, spans: Sequence[Sequence[Span]]) -> SpanTagger:
        """Train on texts and their labelled spans. A token belongs to the span containing its start offset."""
        tokens = Tokens.of(texts)
        kinds = sorted({span.kind for text_spans in spans for span in text_spans})
        labels = _encode_bio_labels(tokens, spans, kinds)

        keys, key_indices, counts = np.unique(
            tokens.keys, return_inverse=True, return_counts=True
        )
        n_near_pii = np.bincount(
            key_indices[
                _find_nearby_tokens(tokens, labels != OUTSIDE_LABEL, _CUE_DISTANCE)
            ],
            minlength=len(keys),
        )
        has_digit = np.bincount(key_indices, tokens.traits & DIGIT, len(keys)) > 0
        in_vocab = (counts >= _MIN_WORD_COUNT) & ~has_digit
        vocab = pd.Index(keys[in_vocab])
        cues = keys[in_vocab & (n_near_pii >= _MIN_CUE_FRACTION * counts)]

        candidates, bounds = _build_chains(tokens, cues)
        features, n_features = _features(tokens, candidates, vocab)
        crf = LinearChainCRF.fit(
            features, labels[candidates], bounds, n_features, 2 * len(kinds) + 1
        )
        return cls(kinds, vocab, cues, crf)

    def spans(self, texts: pa.Array) -> Iterator[tuple[int, Span]]:
        """Yield a ``(row, span)`` pair for each predicted PII span."""
        tokens = Tokens.of(texts)
        candidates, bounds = _build_chains(tokens, self.cues)
        labels = self.field.decode(_features(tokens, candidates, self.words)[0], bounds)

        kind_ids = (labels - 1) // 2
        is_boundary = np.ones(len(labels) + 1, bool)
        is_boundary[1:-1] = (kind_ids[1:] != kind_ids[:-1]) | (labels[1:] % 2 == 1)
        is_boundary[bounds] = True
        is_start = (labels != OUTSIDE_LABEL) & is_boundary[:-1]
        is_end = (labels != OUTSIDE_LABEL) & is_boundary[1:]
        rows = tokens.text_of(candidates[is_start])
        starts, ends = tokens.code_points(
            np.stack(
                (tokens.starts[candidates[is_start]], tokens.ends[candidates[is_end]])
            ),
            rows,
        )
        for row, kind_id, start, end in zip(
            rows.tolist(), kind_ids[is_start].tolist(), starts.tolist(), ends.tolist()
        ):
            yield row, Span(self.kinds[kind_id], start, end)


def _encode_bio_labels(
    tokens: Tokens, spans: Sequence[Sequence[Span]], kinds: Sequence[str]
) -> np.ndarray:
    offsets = tokens.code_points(
        tokens.starts, tokens.text_of(np.arange(len(tokens.starts)))
    )
    labels = np.full(len(offsets), OUTSIDE_LABEL)
    for start, end, text_spans in zip(tokens.bounds, tokens.bounds[1:], spans):
        for span in text_spans:
            span_labels = labels[
                slice(
                    *start + np.searchsorted(offsets[start:end], (span.start, span.end))
                )
            ]
            span_labels[:] = 2 * kinds.index(span.kind) + 2
            span_labels[:1] -= 1
    return labels


def _find_nearby_tokens(
    tokens: Tokens, is_anchor: np.ndarray, radius: int
) -> np.ndarray:
    """Return the indices of tokens within ``radius`` of an anchor token in the same text."""
    anchors = np.flatnonzero(is_anchor)
    text_indices = tokens.text_of(anchors)
    is_near = np.zeros(len(is_anchor), bool)
    for shift in range(-radius, radius + 1):
        is_near[
            np.clip(
                anchors + shift,
                tokens.bounds[text_indices],
                tokens.bounds[text_indices + 1] - 1,
            )
        ] = True
    return np.flatnonzero(is_near)


def _build_chains(tokens: Tokens, cues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate token indices for the CRF and the bounds of the contiguous sequences they form."""
    candidates = _find_nearby_tokens(
        tokens,
        (tokens.traits & DIGIT > 0) | pd.Index(tokens.keys).isin(cues),
        CONTEXT_RADIUS,
    )
    is_start = (np.diff(candidates, prepend=-2) > 1) | (
        np.diff(tokens.text_of(candidates), prepend=-1) > 0
    )
    return candidates, np.append(np.flatnonzero(is_start), len(candidates))


def _features(
    tokens: Tokens, candidates: np.ndarray, vocab: pd.Index
) -> tuple[np.ndarray, int]:
    """Return a row of feature indices for each candidate token, and the total number of features."""
    text_indices = tokens.text_of(candidates)
    columns, cardinalities = [], []
    for shift in _FINE_NEIGHBOURS:
        neighbours = np.clip(
            candidates + shift,
            tokens.bounds[text_indices],
            tokens.bounds[text_indices + 1] - 1,
        )
        coarse, fine = tokens.shapes(neighbours)
        feature_groups = [(fine, N_SHAPES)]
        if shift in _NEIGHBOURS:
            feature_groups += [
                (coarse, N_SHAPES),
                (vocab.get_indexer(tokens.keys[neighbours]) + 1, len(vocab) + 1),
            ]
        for values, cardinality in feature_groups:
            # Neighbours outside the text boundaries get feature value 0.
            columns.append(
                (
                    sum(cardinalities) + values * (neighbours == candidates + shift)
                ).astype(np.int32)
            )
            cardinalities.append(cardinality)
    return np.stack(columns, axis=1), sum(cardinalities)
