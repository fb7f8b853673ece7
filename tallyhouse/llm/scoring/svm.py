"""One-versus-one linear support vector machines."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

_COST = 4.0
_MAX_EPOCHS = 30
_TOLERANCE = 0.05
# Sigmoid slope, chosen so that a sample on the margin gets a pairwise probability of 0.95.
_MARGIN_SLOPE = 3.0


@dataclass(frozen=True)
class OneVsOneSVM:
    """A classifier with one binary SVM per pair of classes. A positive margin predicts the pair's first class."""

    classes: np.ndarray
    pairs: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, train_indices: np.ndarray
    ) -> OneVsOneSVM:
        """Train on the given feature rows. With a single class, no SVM is fitted and that class is always predicted."""
        classes = np.unique(labels[train_indices])
        pairs = np.array(list(combinations(range(len(classes)), 2)), np.int64).reshape(
            -1, 2
        )
        weights = np.zeros((len(pairs), features.shape[1]), np.float32)
        for pair_index, (first, second) in enumerate(classes[pairs]):
            sample_indices = train_indices[
                np.isin(labels[train_indices], (first, second))
            ]
            weights[pair_index] = _fit_binary_svm(
                features,
                sample_indices,
                np.where(labels[sample_indices] == first, 1.0, -1.0),
            )
        return cls(classes, pairs, weights)

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most pairwise votes and its minimum pairwise probability.

        Ties are broken by that probability, then by class name.
        """
        pairwise_probs = np.ones((len(features), len(self.classes), len(self.classes)))
        first, second = self.pairs.T
        pairwise_probs[:, first, second] = (
            1 + np.tanh(_MARGIN_SLOPE / 2 * (features @ self.weights.T))
        ) / 2
        pairwise_probs[:, second, first] = 1 - pairwise_probs[:, first, second]
        min_probs = pairwise_probs.min(axis=2)
        best = ((pairwise_probs > 0.5).sum(axis=2) + min_probs / 2).argmax(axis=1)
        return self.classes[best], min_probs[np.arange(len(best)), best]


def _fit_binary_svm(
    features: np.ndarray, train_indices: np.ndarray, signs: np.ndarray
) -> np.ndarray:
    """Minimise the hinge loss by dual coordinate descent (Hsieh et al., 2008). Assumes row norms of at most 1."""
    weights = np.zeros(features.shape[1], np.float32)
    duals = [0.0] * len(train_indices)
    samples = list(zip(train_indices.tolist(), signs.tolist()))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(samples)).tolist():
            row, sign = samples[i]
            step = min(
                max(1 - sign * float(features[row] @ weights), -duals[i]),
                _COST - duals[i],
            )
            if step:
                duals[i] += step
                weights += step * sign * features[row]
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights
