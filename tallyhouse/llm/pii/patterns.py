"""Regex matching and validation for fixed-format PII.

The patterns run in linear time, even on long runs of digits or letters.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Span(NamedTuple):
    """A text span with code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


class PiiPattern(NamedTuple):
    """Detection rule for one kind of PII. ``hint`` is a cheap prefilter that matches any text ``pattern`` detects PII in."""

    kind: str
    hint: str
    pattern: re.Pattern
    is_valid: Callable[[str], bool]


def _has_domain(match: str) -> bool:
    return "@" in match


def _has_valid_octets(match: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in match.split(".")
    )


def _passes_luhn(match: str) -> bool:
    digits = [int(char) for char in reversed(match) if char.isdigit()]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


def _has_valid_phone_length(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15


PII_PATTERNS = (
    # A run without a domain is consumed in full and rejected by the validator, to avoid retrying at every character.
    PiiPattern(
        "email",
        "@",
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        _has_domain,
    ),
    PiiPattern(
        "ip",
        r"[0-9]\.[0-9]+\.[0-9]",
        re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        _has_valid_octets,
    ),
    PiiPattern(
        "card", r"[0-9][0-9 -]{11}", re.compile(r"[0-9](?:[ -]?[0-9])++"), _passes_luhn
    ),
    PiiPattern(
        "phone",
        r"\+[0-9]",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        _has_valid_phone_length,
    ),
)


def find_pattern_spans(texts: pa.Array) -> Iterator[tuple[int, Span]]:
    """Yield ``(row, span)`` pairs. Matches of each kind are leftmost and non-overlapping; invalid ones are dropped."""
    for kind, prefilter, pattern, is_valid in PII_PATTERNS:
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, prefilter).to_numpy(zero_copy_only=False)
        ).tolist():
            for match in pattern.finditer(texts[row].as_py()):
                if is_valid(match.group()):
                    yield row, Span(kind, *match.span())
