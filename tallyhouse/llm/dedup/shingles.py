"""Word shingling, MinHash signatures and set intersection sizes."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from tallyhouse.llm.common.arrays import ROLLING_BASE, Words, mix64, make_struct_array

SIGNATURE_LENGTH = 256
SKETCH_SCHEMA = "struct<n_shingles: long, digest: binary, signature: binary>"

_PERMUTATIONS = (
    mix64(np.arange(1, SIGNATURE_LENGTH + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_CHUNK_SIZE = 1024


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``width`` lowercased words, as sorted 64-bit hashes.

    A text with fewer than ``width`` words produces one shingle, and a text with no words produces none.
    """
    words = Words.lowered(texts)
    word_hashes = words.hashes()
    sets = []
    for start, stop in pairwise(words.bounds.tolist()):
        shingle_width = max(min(width, stop - start), 1)
        shingles = word_hashes[start : stop - shingle_width + 1]
        for offset in range(1, shingle_width):
            shingles = (
                shingles * ROLLING_BASE
                + word_hashes[start + offset : stop - shingle_width + 1 + offset]
            )
        shingles = np.sort(shingles)
        sets.append(
            np.concatenate((shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]))
        )
    return sets


def sketches(texts: pa.Array, width: int) -> pa.StructArray:
    """Return the size, digest and MinHash signature of each text's shingle set. The last two are null if it is empty."""
    sets = shingle_sets(texts, width)
    return make_struct_array(
        n_shingles=[len(shingles) for shingles in sets],
        digest=[
            xxh3_128_digest(shingles) if len(shingles) else None for shingles in sets
        ],
        signature=[
            _minhash_signature(shingles) if len(shingles) else None for shingles in sets
        ],
    )


def signature_matrix(signatures: Sequence[bytes]) -> np.ndarray:
    """Stack signatures into a matrix. The fraction of matching positions in two rows estimates Jaccard similarity."""
    return np.frombuffer(b"".join(signatures), np.uint8).reshape(-1, SIGNATURE_LENGTH)


def intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the intersection size of every pair of left and right sets by multiplying binary incidence matrices.

    If ``left`` and ``right`` are the same object, the diagonal is not meaningful.
    """
    sets = left if left is right else [*left, *right]
    rows = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    rows, shingles = rows[order], shingles[order]

    # Only shingles that occur in at least two sets become matrix columns.
    is_first = np.concatenate(([True], shingles[1:] != shingles[:-1], [True]))
    is_shared = ~(is_first[:-1] & is_first[1:])
    rows = rows[is_shared]
    columns = np.cumsum(is_first[:-1][is_shared]) - 1

    sizes = np.zeros((len(left), len(right)), np.int64)
    chunk_starts = np.searchsorted(
        columns, np.arange(0, columns.max(initial=-1) + 1, _CHUNK_SIZE)
    )
    for start, stop in pairwise([*chunk_starts, len(columns)]):
        incidence = np.zeros((len(sets), _CHUNK_SIZE), np.float32)
        incidence[rows[start:stop], columns[start:stop] % _CHUNK_SIZE] = 1
        sizes += (
            incidence[: len(left)] @ incidence[len(sets) - len(right) :].T
        ).astype(np.int64)
    return sizes


def _minhash_signature(shingles: np.ndarray) -> bytes:
    """Compute the minimum shingle hash under each permutation and rehash it to one byte."""
    tokens = (shingles >> 32).astype(np.uint32)[:, None]
    min_hashes = np.min(
        [
            (tokens[start : start + _CHUNK_SIZE] * _PERMUTATIONS).min(axis=0)
            for start in range(0, len(tokens), _CHUNK_SIZE)
        ],
        0,
    )
    return (min_hashes * ROLLING_BASE >> 56).astype(np.uint8).tobytes()
