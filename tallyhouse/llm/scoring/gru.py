"""A gated recurrent network (Cho et al., 2014) over symbols, with a class-factored softmax (Goodman, 2001).

Symbol ``s`` is slot ``s % n_slots`` of class ``s // n_slots``, so a prediction takes two small softmaxes and not
one large one. Many streams run side by side as *lanes*, a *window* of steps at a time. The state goes on from one
window to the next and is cleared after ``END``; gradients stop at the window's start.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.common.arrays import lengths_to_offsets

END_TOKEN = 0

_MAX_LANES = 512
_MIN_LANES = 16
_MIN_UPDATES = 48
_ADAM_BETAS = 0.9, 0.99
_ADAM_EPSILON = 1e-5


@dataclass(frozen=True)
class GRUConfig:
    """The network's sizes, and how it is trained."""

    n_classes: int = 32
    n_slots: int = 32
    hidden: int = 16
    window: int = 16
    learning_rate: float = 0.02

    @property
    def n_symbols(self) -> int:
        return self.n_classes * self.n_slots

    @property
    def shapes(self) -> list[tuple[int, ...]]:
        """The shapes of the fields of ``Weights``."""
        slots = self.n_classes, self.n_slots
        gates = [(3, self.n_symbols, self.hidden), (3, self.hidden, self.hidden)]
        return [
            *gates,
            (self.n_classes, self.hidden),
            (self.n_classes, 1),
            (*slots, self.hidden),
            (*slots, 1),
        ]


class Weights(NamedTuple):
    """Views into one flat vector. Gates are stacked in the order update, reset, candidate."""

    embedding: np.ndarray
    recurrent: np.ndarray
    classes: np.ndarray
    class_bias: np.ndarray
    slots: np.ndarray
    slot_bias: np.ndarray


def unflatten_weights(flat: np.ndarray, architecture: GRUConfig) -> Weights:
    """Look at a flat vector as the network's matrices."""
    bounds = pairwise(
        lengths_to_offsets([math.prod(shape) for shape in architecture.shapes])
    )
    return Weights(
        *(
            flat[start:stop].reshape(shape)
            for (start, stop), shape in zip(bounds, architecture.shapes)
        )
    )


def init_weights(architecture: GRUConfig, symbol_mass: np.ndarray) -> np.ndarray:
    """Return a network that predicts every symbol by its share of the mass, whatever came before."""
    random = np.random.default_rng(0)
    flat = np.zeros(sum(map(math.prod, architecture.shapes)), np.float32)
    weights = unflatten_weights(flat, architecture)
    hidden = architecture.hidden
    weights.embedding[:] = random.normal(0, 0.5, weights.embedding.shape)
    # Update gates range from fast to slow, so that some units remember more than one window from the start.
    weights.embedding[0] += np.linspace(-2, 4, hidden, dtype=np.float32)
    weights.recurrent[:] = random.normal(
        0, 0.3 / math.sqrt(hidden), weights.recurrent.shape
    )
    mass = symbol_mass.reshape(architecture.n_classes, architecture.n_slots)
    weights.class_bias[:, 0] = np.log(mass.sum(axis=1) / mass.sum())
    weights.slot_bias[:, :, 0] = np.log(mass / mass.sum(axis=1, keepdims=True))
    return flat


def train(
    flat: np.ndarray, architecture: GRUConfig, streams: Iterable[np.ndarray]
) -> tuple[np.ndarray, int]:
    """Pass once over streams of documents that each close with ``END``, by truncated backpropagation and Adam.

    Returns the new weights and the number of symbols seen.
    """
    flat, gradient, mean, square = flat.copy(), *np.zeros((3, len(flat)), flat.dtype)
    weights = unflatten_weights(flat, architecture)
    gradients = unflatten_weights(gradient, architecture)
    (fast, slow), n_updates, n_seen = _ADAM_BETAS, 0, 0
    for stream in streams:
        n_seen += len(stream)
        n_lanes = min(
            max(len(stream) // (architecture.window * _MIN_UPDATES), _MIN_LANES),
            _MAX_LANES,
        )
        # The last lane is filled up from the stream's beginning.
        filled = np.resize(stream, n_lanes * math.ceil(len(stream) / n_lanes))
        inputs, targets = (
            side.reshape(n_lanes, -1).T
            for side in (np.insert(filled[:-1], 0, END_TOKEN), filled)
        )
        state = np.zeros((n_lanes, architecture.hidden), flat.dtype)
        for at in range(0, len(targets), architecture.window):
            steps = slice(at, at + architecture.window)
            window = ForwardPass(weights, state, inputs[steps], targets[steps])
            window.backpropagate(gradients)
            state = window.final_state
            n_updates = n_updates + 1
            mean += (1 - fast) * (gradient - mean)
            square += (1 - slow) * (gradient * gradient + _ADAM_EPSILON**2 - square)
            rate = architecture.learning_rate / math.sqrt(1 + n_updates / _MIN_UPDATES)
            flat -= (
                rate
                * math.sqrt(1 - slow**n_updates)
                / (1 - fast**n_updates)
                * mean
                / np.sqrt(square)
            )
    return flat, n_seen


def log_likelihoods(
    flat: np.ndarray, architecture: GRUConfig, stream: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return the natural log probability of each whole document of a stream. Each closes with ``END``."""
    weights = unflatten_weights(flat, architecture)
    lengths = np.diff(bounds)
    lanes, offsets = _pack_sequences(lengths)
    places = [
        (lane, slice(offset, offset + length))
        for lane, offset, length in zip(lanes, offsets, lengths)
    ]
    packed = np.full(
        (lanes.max() + 1, (offsets + lengths).max() + 1), END_TOKEN, stream.dtype
    )
    inputs, targets = packed[:, :-1], packed[:, 1:]
    for place, (start, stop) in zip(places, pairwise(bounds)):
        targets[place] = stream[start:stop]

    logs = np.empty(targets.shape, flat.dtype)
    state = np.zeros((len(packed), architecture.hidden), flat.dtype)
    # Without gradients, the window's length changes nothing, so few lanes take longer windows.
    n_steps = architecture.window * (_MAX_LANES // len(packed))
    for at in range(0, targets.shape[1], n_steps):
        steps = slice(at, at + n_steps)
        window = ForwardPass(weights, state, inputs[:, steps].T, targets[:, steps].T)
        state, logs[:, steps] = window.final_state, window.log_probabilities().T
    return np.array([logs[place].sum(dtype=np.float64) for place in places])


class ForwardPass:
    """The forward pass over ``steps x lanes`` symbols, with all that the backward pass needs.

    The loops over steps work in place, since new arrays would cost as much as the arithmetic.
    """

    def __init__(
        self,
        weights: Weights,
        state: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
    ):
        self._weights = weights
        self._inputs = np.ascontiguousarray(inputs)
        self._restarts = [np.flatnonzero(ended) for ended in self._inputs == END_TOKEN]
        self._recur(state)
        self._predict(targets.ravel())

    def log_probabilities(self) -> np.ndarray:
        """Return the log probability of every target: that of its class times that of its slot there."""
        logs = self._of_class.chosen_logs() + self._of_slot.chosen_logs()
        return logs.take(self._targets.places).reshape(self._inputs.shape)

    def backpropagate(self, gradients: Weights) -> None:
        """Write the gradient of the window's mean negative log probability. This uses the window up."""
        of_states = self._output_gradients(gradients)
        # By step: the gradients of the candidate's recalled part, both gates and the candidate, before squashing.
        of_sums = np.empty((4, *of_states.shape), of_states.dtype)
        backward = np.ascontiguousarray(
            self._weights.recurrent[[2, 0, 1]].transpose(0, 2, 1)
        )
        carried = np.zeros_like(self.final_state)
        for step in reversed(range(len(of_states))):
            update, reset, candidate = self._gates[:, step]
            of_recalled, of_update, of_reset, of_candidate = of_sums[:, step]
            renewed = np.add(carried, of_states[step], out=of_states[step])
            renewed -= np.multiply(renewed, update, out=carried)
            np.subtract(self._after[step], candidate, out=of_update)
            of_update *= renewed
            np.subtract(1, np.square(candidate, out=of_candidate), out=of_candidate)
            of_candidate *= renewed
            np.subtract(
                of_candidate,
                np.multiply(of_candidate, reset, out=of_recalled),
                out=of_reset,
            )
            of_reset *= self._recalled[step]
            for through_weights in of_sums[:3, step] @ backward:
                carried += through_weights
            carried[self._restarts[step]] = 0

        of_sums = of_sums.reshape(4, self._inputs.size, -1)
        gradients.recurrent[[2, 0, 1]] = (
            self._before.reshape(of_sums.shape[1:]).T @ of_sums[:3]
        )
        self._embedding_gradients(of_sums[1:], gradients)

    def _recur(self, state: np.ndarray) -> None:
        self._gates = self._weights.embedding.take(self._inputs, axis=1)
        self._before, self._recalled, self._after = np.empty_like(self._gates)
        sums = np.empty((3, *state.shape), state.dtype)
        for step, (before, recalled, after) in enumerate(
            zip(self._before, self._recalled, self._after)
        ):
            update, reset, candidate = gates = self._gates[:, step]
            before[:] = state
            before[self._restarts[step]] = 0
            both = np.matmul(before, self._weights.recurrent, out=sums)[:2]
            # The logistic function, as (1 + tanh(x / 2)) / 2.
            both += gates[:2]
            both *= 0.5
            np.tanh(both, out=both)
            both += 1
            np.multiply(both, 0.5, out=gates[:2])
            candidate += np.multiply(reset, sums[2], out=recalled)
            state = np.subtract(before, np.tanh(candidate, out=candidate), out=after)
            state *= update
            state += candidate
        self.final_state = state

    def _predict(self, targets: np.ndarray) -> None:
        weights = self._weights
        self._targets = _ClassIndex.of(targets, weights)
        self._features = self._after.reshape(len(targets), -1).take(
            self._targets.order, axis=0
        )
        class_logits = weights.classes @ self._features.T
        class_logits += weights.class_bias
        slot_logits = np.empty(
            (weights.slots.shape[1], len(targets)), class_logits.dtype
        )
        for matrix, rows in zip(weights.slots, self._targets.rows):
            np.matmul(matrix, self._features[rows].T, out=slot_logits[:, rows])
        slot_logits += weights.slot_bias[:, :, 0].T.repeat(
            [rows.stop - rows.start for rows in self._targets.rows], 1
        )
        self._of_class = _Softmax(class_logits, self._targets.classes)
        self._of_slot = _Softmax(slot_logits, self._targets.slots)

    def _output_gradients(self, gradients: Weights) -> np.ndarray:
        """Write the gradients of both output layers, and return those of the states."""
        class_errors = self._of_class.errors()
        slot_errors = self._of_slot.errors()
        ones = np.ones((len(self._features), 1), class_errors.dtype)
        gradients.classes[:], gradients.class_bias[:] = (
            class_errors @ self._features,
            class_errors @ ones,
        )
        of_features = class_errors.T @ self._weights.classes
        for group, rows in enumerate(self._targets.rows):
            errors = slot_errors[:, rows]
            gradients.slots[group], gradients.slot_bias[group] = (
                errors @ self._features[rows],
                errors @ ones[rows],
            )
            of_features[rows] += errors.T @ self._weights.slots[group]
        return of_features.take(self._targets.places, axis=0).reshape(self._after.shape)

    def _embedding_gradients(self, of_gates: np.ndarray, gradients: Weights) -> None:
        """Sum the gates' gradients by input symbol, as a product with a 0/1 matrix for each class."""
        inputs = _ClassIndex.of(self._inputs.ravel(), self._weights)
        n_slots = self._weights.slots.shape[1]
        in_slot = np.eye(n_slots, dtype=of_gates.dtype)
        for group, rows in enumerate(inputs.rows):
            sums = in_slot.take(inputs.slots[rows], axis=0).T @ of_gates.take(
                inputs.order[rows], axis=1
            )
            gradients.embedding[:, group * n_slots : (group + 1) * n_slots] = sums


class _ClassIndex(NamedTuple):
    """Symbols in sorted ``order``, so that the ``rows`` of a class need one matrix product. ``places`` undoes it."""

    order: np.ndarray
    places: np.ndarray
    classes: np.ndarray
    slots: np.ndarray
    rows: list[slice]

    @classmethod
    def of(cls, symbols: np.ndarray, weights: Weights) -> _ClassIndex:
        n_classes, n_slots, _ = weights.slots.shape
        order = np.argsort(symbols, kind="stable")
        places = np.empty_like(order)
        places[order] = np.arange(len(order))
        ordered = symbols.take(order)
        classes = ordered // n_slots
        rows = [
            slice(*ends)
            for ends in pairwise(
                np.searchsorted(classes, range(n_classes + 1)).tolist()
            )
        ]
        return cls(order, places, classes, ordered - classes * n_slots, rows)


class _Softmax:
    """The distributions that the columns of a matrix of logits give, each with one chosen row. Works in place."""

    def __init__(self, logits: np.ndarray, chosen: np.ndarray):
        logits -= logits.max(axis=0)
        self._chosen = chosen.astype(np.intp) * len(chosen) + np.arange(len(chosen))
        self._chosen_logits = logits.take(self._chosen)
        self._weights = np.exp(logits, out=logits)
        self._totals = np.ones(len(logits), logits.dtype) @ self._weights

    def chosen_logs(self) -> np.ndarray:
        return self._chosen_logits - np.log(self._totals)

    def errors(self) -> np.ndarray:
        """Return the gradient of the mean negative log probability with respect to the logits."""
        self._weights *= 1 / (self._totals * len(self._chosen))
        self._weights.ravel()[self._chosen] -= 1 / len(self._chosen)
        return self._weights


def _pack_sequences(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Give every document a lane and an offset there: the longest first, each into the emptiest lane."""
    n_lanes = min(math.ceil(lengths.sum() / lengths.max()), _MAX_LANES)
    filled = [(0, lane) for lane in range(n_lanes)]
    lanes, offsets = np.empty((2, len(lengths)), np.int64)
    for document in np.argsort(-lengths, kind="stable").tolist():
        offset, lane = filled[0]
        lanes[document], offsets[document] = lane, offset
        heapq.heapreplace(filled, (offset + int(lengths[document]), lane))
    return lanes, offsets
