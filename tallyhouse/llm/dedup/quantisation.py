"""Binary codes for unit vectors using iterative quantisation (ITQ; Gong and Lazebnik, 2011).

Vectors are projected onto their principal components and rotated to lie as close as possible to the vertices of a
hypercube; the signs form the code. For multi-index hashing (Norouzi, Punjani and Fleet, 2012), the code is split into
one key per Hamming table. Codes that differ in fewer bits than there are tables are guaranteed to share a key.
"""

from __future__ import annotations

import math
import statistics
from dataclasses import dataclass

import numpy as np

MAX_TABLES = 64
MAX_KEY_BITS = 32

_MAX_WIDTH = 1024
_MAX_DIRECTIONS = 128
_ROTATION_STEPS = 20
_MIN_PROBES = 4_000
_EMPTY_KEYS_PER_VECTOR = 4


@dataclass(frozen=True)
class Quantiser:
    """A learned mapping from unit vectors to one key per hash table."""

    mean: np.ndarray
    projection: np.ndarray
    key_bits: int
    n_tables: int

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector and split its binary code into one integer key per table."""
        bits = (
            _resize_vectors(vectors, len(self.mean)) - self.mean
        ) @ self.projection > 0
        return bits.reshape(len(vectors), self.n_tables, self.key_bits) @ (
            1 << np.arange(self.key_bits)
        )


def fit_quantiser(
    sample: list[np.ndarray], n_vectors: int, threshold: float, recall: float
) -> Quantiser:
    """Fit a quantiser so that vectors with cosine similarity ``threshold`` share a key with probability ``recall``.

    Key length grows logarithmically with ``n_vectors``, so unrelated vectors rarely collide. Codes longer than the
    vector dimension use additional rotations, each with its own random initialisation. Half of the sample is held
    out and rotated by the threshold angle to form validation pairs. These determine the number of tables, and the
    keys are then shortened until the recall measured on the pairs reaches the target.
    """
    rng = np.random.default_rng(0)
    dim = min(statistics.mode(map(len, sample)), _MAX_WIDTH)
    vectors = np.vstack([_resize_vectors(unit(vector[None]), dim) for vector in sample])
    vectors = unit(vectors[vectors.any(axis=1)])
    if dim == 1 or len(vectors) < 2:
        return Quantiser(np.zeros(dim), np.zeros((dim, 0)), key_bits=0, n_tables=1)

    train_vectors = vectors[::2]
    validation_pairs = _generate_pairs_at_cosine(threshold, vectors[1::2], rng)
    # Shrink the mean as if the origin were in the sample, so that centring never produces a zero vector.
    mean = train_vectors.sum(axis=0) / (len(train_vectors) + 1)
    centred = train_vectors - mean
    pca_basis = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -_MAX_DIRECTIONS:]

    left, right = (unit((side - mean) @ pca_basis) for side in validation_pairs)
    bit_match_probs = (
        1 - np.arccos(np.clip(np.sum(left * right, axis=1), -1, 1)) / math.pi
    )
    target_bits = min(
        math.ceil(math.log2(_EMPTY_KEYS_PER_VECTOR * n_vectors)),
        MAX_KEY_BITS,
        pca_basis.shape[1],
    )
    key_bits, n_tables = _choose_table_layout(bit_match_probs, target_bits, recall)
    n_rotations = key_bits * n_tables // pca_basis.shape[1] + 1
    projection = np.hstack(
        [pca_basis @ fit_rotation(centred @ pca_basis, rng) for _ in range(n_rotations)]
    )
    while True:
        quantiser = Quantiser(
            mean, projection[:, : key_bits * n_tables], key_bits, n_tables
        )
        if (
            np.equal(*map(quantiser.keys, validation_pairs)).any(axis=1).mean()
            >= recall
        ):
            return quantiser
        key_bits -= 1


def fit_rotation(projected: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit the ITQ rotation by alternating sign quantisation with an orthogonal Procrustes update."""
    rotation = _random_rotation(projected.shape[1], rng)
    for _ in range(_ROTATION_STEPS):
        u, _, vt = np.linalg.svd(projected.T @ np.sign(projected @ rotation))
        rotation = u @ vt
    return rotation


def unit(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise finite, non-zero rows without overflow or underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _generate_pairs_at_cosine(
    cosine: float, vectors: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Pair unit vectors with randomly rotated copies at the given cosine, repeating them to reach ``_MIN_PROBES``."""
    probes = np.resize(vectors, (max(len(vectors), _MIN_PROBES), vectors.shape[1]))
    noise = rng.standard_normal(probes.shape)
    orthogonal = unit(noise - probes * np.sum(noise * probes, axis=1, keepdims=True))
    return probes, cosine * probes + math.sqrt(1 - cosine**2) * orthogonal


def _choose_table_layout(
    bit_match_probs: np.ndarray, target_bits: int, recall: float
) -> tuple[int, int]:
    """Choose the longest keys, then the fewest tables, that reach ``recall`` given the per-bit match probabilities."""
    for key_bits in range(target_bits, 0, -1):
        miss_probs = (1 - bit_match_probs[:, None] ** key_bits) ** np.arange(
            1, MAX_TABLES + 1
        )
        if (meets_recall := miss_probs.mean(axis=0) <= 1 - recall).any():
            return key_bits, int(meets_recall.argmax()) + 1
    return 0, 1


def _random_rotation(dim: int, rng: np.random.Generator) -> np.ndarray:
    return np.linalg.qr(rng.standard_normal((dim, dim))).Q


def _resize_vectors(vectors: np.ndarray, width: int) -> np.ndarray:
    """Resize vectors to ``width`` dimensions: zero-pad shorter ones, and sum consecutive segments of longer ones."""
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % width)))
    return padded.reshape(len(vectors), -1, width).sum(axis=1)
