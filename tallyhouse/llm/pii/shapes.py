"""Batch tokenisation and word shape features.

A token is an alphanumeric run or a single ASCII punctuation character. Non-ASCII characters are treated as letters.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyhouse.llm.common.arrays import flatten_text_bytes

UPPER = 1
LOWER = 2
DIGIT = 4
NOT_HEX = 8
SIGN = 16
N_SHAPES = 352

_KEY_BYTES = 8
_LENGTH_BIN_EDGES = np.array([2, 3, 4, 5, 6, 7, 9, 10, 12, 16, 20, 32, 48])
_N_SIGNS = 128


def _get_char_flags(character: str) -> int:
    if not character.isascii():
        return LOWER | NOT_HEX
    if not character.isalnum():
        return SIGN * (character in string.punctuation)
    char_class = (
        DIGIT if character.isdigit() else UPPER if character.isupper() else LOWER
    )
    return char_class | NOT_HEX * (character not in string.hexdigits)


_CHAR_FLAGS = np.array([_get_char_flags(chr(byte)) for byte in range(256)], np.uint8)
_KEY_MASKS = np.array(
    [(1 << 8 * length) - 1 for length in range(_KEY_BYTES + 1)], np.uint64
)
_LOWERCASE_MASK = np.uint64(int.from_bytes(b" " * _KEY_BYTES))


@dataclass(frozen=True)
class Tokens:
    """Tokens for a batch of texts. Text ``i`` starts at byte offset ``text_bounds[i]`` and token index ``bounds[i]``.

    ``traits`` is the bitwise OR of each token's character flags. ``keys`` holds its first eight bytes, case-folded.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    traits: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        data, text_bounds = flatten_text_bytes(texts)
        flags = _CHAR_FLAGS.take(data)
        is_visible = flags > 0
        is_alphanumeric = flags & SIGN - 1 > 0
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~(is_alphanumeric[:-1] & is_alphanumeric[1:])
        is_boundary[text_bounds] = True
        starts = np.flatnonzero(is_visible & is_boundary[:-1])
        ends = np.flatnonzero(is_visible & is_boundary[1:]) + 1
        byte_windows = np.ndarray(
            len(data), "<u8", np.pad(data, (0, _KEY_BYTES)), strides=1
        )
        keys = (byte_windows[starts] | _LOWERCASE_MASK) & _KEY_MASKS.take(
            ends - starts, mode="clip"
        )
        bounds = np.searchsorted(starts, text_bounds)
        return cls(
            data,
            text_bounds,
            bounds,
            starts,
            ends,
            np.bitwise_or.reduceat(flags, starts),
            keys,
        )

    def text_of(self, token_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each of the given tokens."""
        return np.searchsorted(self.bounds, token_indices, side="right") - 1

    def shapes(self, token_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return coarse and fine shape IDs for the given tokens, both less than ``N_SHAPES``.

        Each punctuation character has its own shape. The coarse shape encodes case, digits and preceding whitespace.
        The fine shape encodes case, digits, binned length and whether the token could be hexadecimal.
        """
        starts = self.starts[token_indices]
        flags = self.traits[token_indices].astype(np.int64)
        first_byte = self.data[starts].astype(np.int64)
        is_capital = _CHAR_FLAGS[first_byte].astype(np.int64) & UPPER
        is_adjacent = (self.ends[token_indices - 1] == starts) & (
            token_indices != self.bounds[self.text_of(token_indices)]
        )
        length_bin = np.searchsorted(
            _LENGTH_BIN_EDGES, self.ends[token_indices] - starts, side="right"
        )
        coarse = np.where(
            flags == SIGN, first_byte, _N_SIGNS + (flags & ~NOT_HEX) * 2 + is_capital
        )
        return coarse * 2 + is_adjacent, np.where(
            flags == SIGN, first_byte, _N_SIGNS + length_bin * SIGN + flags
        )

    def code_points(self, offsets: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets relative to the start of the given texts."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts = self.text_bounds[text_indices]
        return (
            offsets
            - text_starts
            - (
                np.searchsorted(continuations, offsets)
                - np.searchsorted(continuations, text_starts)
            )
        )
