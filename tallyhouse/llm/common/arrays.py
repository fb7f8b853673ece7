"""Flat NumPy representations of a batch of texts: bytes, words and word hashes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Odd multiplier for the polynomial rolling hash of word n-grams: 2^64 divided by the golden ratio.
ROLLING_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, flattened in order. Text ``i`` spans ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split on ASCII whitespace only: space and the control characters from tab to carriage return."""
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        return cls(
            tokens.values.filter(is_word),
            lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
        )

    @classmethod
    def lowered(cls, texts: pa.Array) -> Words:
        """Lowercase ASCII letters, then split into words."""
        return cls.of(pc.ascii_lower(texts))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across processes."""
        encoded = self.values.dictionary_encode()
        unique_words = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )[encoded.indices.to_numpy()]


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment in double precision; an empty segment sums to 0."""
    return np.bincount(
        offsets_to_segment_ids(offsets), values, len(offsets) - 1
    ).astype(np.float64)


def iter_segment_slices(
    offsets: np.ndarray, max_length: int, max_segments: int
) -> Iterator[slice]:
    """Yield slices of as many whole segments as fit both limits; an oversized segment gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop_by_length = (
            int(np.searchsorted(offsets, offsets[start] + max_length, side="right")) - 1
        )
        stop = min(max(stop_by_length, start + 1), start + max_segments)
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix that distributes 64-bit values evenly."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def make_struct_array(**fields: object) -> pa.StructArray:
    """Build an Arrow struct array from equal-length columns."""
    return pa.record_batch(fields).to_struct_array()
