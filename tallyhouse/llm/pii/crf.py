"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) over batches of sequences.

Each token is a row of feature indices. Label 0 is ``OUTSIDE_LABEL``, the implicit start and end state of a sequence.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

OUTSIDE_LABEL = 0

_EPOCHS = 12
_CHAINS_PER_UPDATE = 64
_LEARNING_RATE = 0.3
_PENALTY = 0.002


@dataclass(frozen=True)
class LinearChainCRF:
    """CRF weights: ``emissions[feature, label]`` and ``transitions[label, next_label]``."""

    emissions: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        bounds: np.ndarray,
        n_features: int,
        n_labels: int,
    ) -> LinearChainCRF:
        """Maximise the L2-regularised conditional likelihood of labelled sequences with mini-batch AdaGrad."""
        weights = np.zeros((n_features + n_labels, n_labels))
        model = cls(weights[:n_features], weights[n_features:])
        squared_grad_sum = np.ones_like(weights)
        rng = np.random.default_rng(0)
        n_chains = len(bounds) - 1
        for _ in range(_EPOCHS if n_chains else 0):
            for batch in np.array_split(
                rng.permutation(n_chains), n_chains // _CHAINS_PER_UPDATE + 1
            ):
                rows = np.concatenate(
                    [np.arange(bounds[chain], bounds[chain + 1]) for chain in batch]
                )
                lengths = bounds[batch + 1] - bounds[batch]
                gradient = np.vstack(
                    model.gradients(
                        features[rows], labels[rows], np.append(0, lengths.cumsum())
                    )
                )
                gradient += _PENALTY * weights
                squared_grad_sum += gradient**2
                weights -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
        return model

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the most likely labels using batched Viterbi decoding. Ties resolve to the lower label."""
        best_scores = self._scores(features, bounds)
        timesteps = _rows_by_timestep(bounds)
        for prev_rows, rows in pairwise(timesteps):
            best_scores[rows] += (
                best_scores[prev_rows[: len(rows)], :, None] + self.transitions
            ).max(axis=1)
        labels = best_scores.argmax(axis=1)
        for rows in reversed(timesteps[1:]):
            labels[rows - 1] = (
                best_scores[rows - 1] + self.transitions.T[labels[rows]]
            ).argmax(axis=1)
        return labels

    def gradients(
        self, features: np.ndarray, labels: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of the negative log-likelihood: expected counts minus observed counts."""
        scores = self._scores(features, bounds)
        timesteps = _rows_by_timestep(bounds)
        exp_transitions = np.exp(self.transitions)
        potentials = _normalise_rows(np.exp(scores - scores.max(axis=1, keepdims=True)))
        forward = potentials.copy()
        backward = np.ones_like(potentials)
        for rows in timesteps[1:]:
            forward[rows] = _normalise_rows(
                forward[rows - 1] @ exp_transitions * potentials[rows]
            )
        transition_grad = np.zeros_like(exp_transitions)
        for rows in reversed(timesteps[1:]):
            weighted_backward = potentials[rows] * backward[rows]
            prev_backward = weighted_backward @ exp_transitions.T
            normalisers = (forward[rows - 1] * prev_backward).sum(axis=1, keepdims=True)
            transition_grad += exp_transitions * (
                forward[rows - 1].T @ (weighted_backward / normalisers)
            )
            np.subtract.at(transition_grad, (labels[rows - 1], labels[rows]), 1)
            backward[rows - 1] = _normalise_rows(prev_backward)

        errors = _normalise_rows(forward * backward)
        errors[np.arange(len(labels)), labels] -= 1
        transition_grad[OUTSIDE_LABEL] += errors[bounds[:-1]].sum(axis=0)
        transition_grad[:, OUTSIDE_LABEL] += errors[bounds[1:] - 1].sum(axis=0)
        errors_by_label = (error.repeat(features.shape[1]) for error in errors.T)
        emission_grad = [
            np.bincount(features.ravel(), error, len(self.emissions))
            for error in errors_by_label
        ]
        return np.transpose(emission_grad), transition_grad

    def _scores(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        scores = sum(self.emissions.take(column, axis=0) for column in features.T)
        scores[bounds[:-1]] += self.transitions[OUTSIDE_LABEL]
        scores[bounds[1:] - 1] += self.transitions[:, OUTSIDE_LABEL]
        return scores


def _rows_by_timestep(bounds: np.ndarray) -> list[np.ndarray]:
    """Return the token row indices for each timestep, ordered by descending sequence length."""
    lengths = np.diff(bounds)
    starts = bounds[:-1][np.argsort(-lengths, kind="stable")]
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))
    return [starts[:count] + step for step, count in enumerate(batch_sizes[:-1])]


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
