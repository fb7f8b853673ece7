"""PII detection and redaction for documents, using regex patterns and a trained tagger."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.common.columns import sanitize_text
from tallyhouse.llm.common.selection import bounded_sample
from tallyhouse.llm.common.tasks import apply_text_udf
from tallyhouse.llm.pii.patterns import PII_PATTERNS, Span, find_pattern_spans
from tallyhouse.llm.pii.tagger import SpanTagger

_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
)
_KIND_ORDER = {pattern.kind: rank for rank, pattern in enumerate(PII_PATTERNS)}


def fit_span_tagger(labelled: DataFrame, *, sample_rows: int = 10_000) -> SpanTagger:
    """Train on at most ``sample_rows`` distinct rows of ``text`` and ``spans``, each a sentence or paragraph.

    A span is a struct of ``kind``, ``start`` and ``end``, with offsets in code points. Null texts and span lists are
    treated as empty, and incomplete spans are ignored. A table without spans produces a tagger that detects nothing.
    """
    rows = labelled.select(sanitize_text(F.col("text")).alias("text"), "spans")
    sample = bounded_sample(
        rows, F.lit(sample_rows / max(rows.count(), 1)), sample_rows
    ).toArrow()
    spans = [
        [
            Span(span["kind"], span["start"], span["end"])
            for span in text_spans or ()
            if span and None not in span.values()
        ]
        for text_spans in sample["spans"].to_pylist()
    ]
    return SpanTagger.fit(sample["text"].combine_chunks(), spans)


def personal_data(text: Column, tagger: SpanTagger) -> Column:
    """Return the PII in the full text as structs of ``kind``, ``start``, ``end`` (exclusive) and ``by_pattern``.

    All pattern matches are included, plus any tagger spans that do not duplicate one. Results are sorted by start
    offset, then by kind: email, ip, card, phone, others. A null or empty text returns an empty array.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        findings = _detect_spans(texts, tagger)
        rows = [
            [
                {**span._asdict(), "by_pattern": by_pattern}
                for span, by_pattern in findings[row]
            ]
            for row in range(len(texts))
        ]
        return pa.array(rows)

    return apply_text_udf(text, detect_batch, _FINDINGS_SCHEMA)


def redact_text(text: Column, tagger: SpanTagger) -> Column:
    """Replace PII with placeholders such as ``[EMAIL]``. Overlapping spans are merged and use the first span's kind.

    The rest of the text is unchanged, and null texts stay null.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted = [None] * len(texts)
        for row, findings in _detect_spans(texts, tagger).items():
            redacted[row] = _redact_spans(
                texts[row].as_py(), [span for span, _ in findings]
            )
        return pa.array(redacted, pa.string())

    return F.coalesce(apply_text_udf(text, redact_batch, "string"), text)


def _detect_spans(
    texts: pa.Array, tagger: SpanTagger
) -> dict[int, list[tuple[Span, bool]]]:
    findings_by_row = defaultdict(list)
    covered = defaultdict(set)
    for row, span in find_pattern_spans(texts):
        findings_by_row[row].append((span, True))
        for key in (row, span.kind), row:
            covered[key].update(range(span.start, span.end))
    for row, span in tagger.spans(texts):
        offsets = range(span.start, span.end)
        if covered[row, span.kind].isdisjoint(offsets) and not covered[row].issuperset(
            offsets
        ):
            findings_by_row[row].append((span, False))
    for findings in findings_by_row.values():
        findings.sort(
            key=lambda finding: (
                finding[0].start,
                _KIND_ORDER.get(finding[0].kind, len(_KIND_ORDER)),
            )
        )
    return findings_by_row


def _redact_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
