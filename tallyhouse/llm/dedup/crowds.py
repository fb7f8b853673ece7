"""Large dense clusters of near-duplicate vectors, whose edges can be counted without pairwise comparison.

Two vectors within half the threshold angle of the same centre are guaranteed to match. Centres are estimated from
a sample, so a cluster is detected if it holds more than about 0.1% of the distinct vectors. Missing a cluster
increases the runtime but does not change the result.
"""

from __future__ import annotations

import math
import statistics
from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.dedup.quantisation import unit

NO_CLUSTER = -1

_MIN_CLUSTER_SAMPLES = 5
_CHUNK_ROWS = 256
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class DenseClusters:
    """Unit-length ``centres``, largest cluster first, and the minimum ``cosine`` between a member and its centre."""

    centres: np.ndarray
    cosine: float

    @classmethod
    def find(cls, sample: list[np.ndarray], threshold: float) -> DenseClusters:
        """Cluster the sample greedily, taking the centroid of the largest remaining neighbourhood as each centre."""
        dim = statistics.mode(map(len, sample))
        vectors = unit(np.stack([vector for vector in sample if len(vector) == dim]))
        chunks = np.split(vectors, range(_CHUNK_ROWS, len(vectors), _CHUNK_ROWS))
        is_neighbour = np.vstack([chunk @ vectors.T >= threshold for chunk in chunks])
        centres = []
        n_neighbours = is_neighbour.sum(axis=1)
        while n_neighbours.max() >= _MIN_CLUSTER_SAMPLES:
            members = np.flatnonzero(is_neighbour[n_neighbours.argmax()])
            centres.append(vectors[members].mean(axis=0))
            n_neighbours -= is_neighbour[:, members].sum(axis=1)
            is_neighbour[:, members] = False
        return cls(
            unit(np.reshape(centres, (-1, dim))),
            math.sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN,
        )

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of the first cluster containing each unit vector, or ``NO_CLUSTER``."""
        if not len(self.centres) or vectors.shape[1] != self.centres.shape[1]:
            return np.full(len(vectors), NO_CLUSTER)
        is_member = vectors @ self.centres.T >= self.cosine
        return np.where(is_member.any(axis=1), is_member.argmax(axis=1), NO_CLUSTER)
