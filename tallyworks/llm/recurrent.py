"""A gated recurrent network over a fixed set of units, with a class-factored softmax.

Units are numbered so that ``unit // class_size`` is their class, and a unit's probability is that of its class times
its own within the class. Many texts are read side by side in lanes. Arrays over time have the shape
(steps, features, lanes), so that each step works on contiguous memory.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tallyworks.llm.blocks import lengths_to_offsets

END_UNIT_ID = 0
UNIT_TYPE = np.dtype("<u2")

_MAX_LANES = 512
_MIN_UPDATES = 200
_SCORED_AT_ONCE = 8192
_FIRST_DECAY, _SECOND_DECAY = 0.9, 0.99


class Weights(NamedTuple):
    """Gates are stacked as update, reset and candidate. The last column of an output matrix is its bias."""

    embedding: np.ndarray
    input: np.ndarray
    gate_bias: np.ndarray
    recurrent: np.ndarray
    classes: np.ndarray
    members: np.ndarray

    @classmethod
    def initial(cls, frequencies: np.ndarray, size: int, seed: int) -> Weights:
        """A network that predicts the units by their ``frequencies``, given as classes by members."""
        random = np.random.default_rng(seed)
        classes = np.zeros((len(frequencies), size + 1))
        members = np.zeros((*frequencies.shape, size + 1))
        classes[:, -1], members[..., -1] = np.log(frequencies.sum(axis=1)), np.log(
            frequencies
        )
        embedding = random.normal(0, 0.3, (frequencies.size, size))
        input, recurrent = random.normal(0, size**-0.5, (2, 3 * size, size))
        # Update gates start out mostly keeping the state.
        gate_bias = np.repeat([1.0, 0.0, 0.0], size)[:, None]
        return cls(
            *(
                part.astype(np.float32)
                for part in (embedding, input, gate_bias, recurrent, classes, members)
            )
        )

    def flat(self) -> np.ndarray:
        return np.concatenate([part.ravel() for part in self])

    def viewing(self, flat: np.ndarray) -> Weights:
        """Weights of these shapes whose values are those of ``flat``."""
        parts = np.split(flat, np.cumsum([part.size for part in self])[:-1])
        return Weights(
            *(
                values.reshape(part.shape)
                for values, part in zip(parts, self, strict=True)
            )
        )


@dataclass
class ForwardPass:
    """The network's pass over a few steps: the log-probability of every target, and what backpropagation needs."""

    weights: Weights
    previous: np.ndarray
    targets: np.ndarray
    state: np.ndarray

    def __post_init__(self) -> None:
        self._predict(self._advance())

    def _advance(self) -> np.ndarray:
        """Read the ``previous`` units, leaving the last state in ``state``. An end clears the state."""
        weights, size = self.weights, len(self.state)
        self._embedded = weights.embedding.take(self.previous, axis=0)
        self._gates = weights.input @ self._embedded.mT
        self._gates += weights.gate_bias
        self._continues = (self.previous != END_UNIT_ID).astype(self.state.dtype)
        self._recalled = np.empty_like(self._gates)
        self._held, states = np.empty(
            (2, len(self.previous), *self.state.shape), self.state.dtype
        )
        for step, gates in enumerate(self._gates):
            held = np.multiply(self.state, self._continues[step], out=self._held[step])
            recalled = np.matmul(weights.recurrent, held, out=self._recalled[step])
            switches = gates[: 2 * size]
            candidate = gates[2 * size :]
            switches += recalled[: 2 * size]
            _sigmoid_in_place(switches)
            candidate += switches[size:] * recalled[2 * size :]
            np.tanh(candidate, out=candidate)
            self.state = np.add(
                candidate, switches[:size] * (held - candidate), out=states[step]
            )
        return states

    def _predict(self, states: np.ndarray) -> None:
        """Apply both softmaxes. Targets are sorted by class, so that each class is one matrix product."""
        class_count, class_size, width = self.weights.members.shape
        classes, members = np.divmod(self.targets.ravel(), class_size)
        self._order = np.argsort(classes, kind="stable")
        self._chosen = classes[self._order], members[self._order]
        self._runs = [
            slice(*edges)
            for edges in pairwise(
                lengths_to_offsets(np.bincount(classes, minlength=class_count))
            )
        ]
        features = np.ones((*self.targets.shape, width), states.dtype)
        features[..., :-1] = states.mT
        self._features = features.reshape(-1, width).take(self._order, axis=0)

        within_class = np.empty((class_size, len(classes)), states.dtype)
        for matrix, run in zip(self.weights.members, self._runs, strict=True):
            np.matmul(matrix, self._features[run].T, out=within_class[:, run])
        self._outputs = self.weights.classes @ self._features.T, within_class
        self.log_probabilities = np.empty(self.targets.shape, states.dtype)
        self.log_probabilities.ravel()[self._order] = sum(
            map(_softmax_in_place, self._outputs, self._chosen)
        )

    def gradient(self, shares: np.ndarray) -> Weights:
        """The gradient of minus the log-probabilities, weighted by ``shares``. It stops at the window's first step."""
        weights, size = self.weights, len(self.state)
        d_classes, d_members, d_states = self._output_gradient(shares)
        d_gates = np.empty_like(self._gates)
        d_recalled = np.empty_like(self._gates)
        flowing = 0
        for step in reversed(range(len(d_gates))):
            update, reset, candidate = self._gates[step].reshape(3, size, -1)
            d_update, d_reset, d_candidate = d_gates[step].reshape(3, size, -1)
            d_state = d_states[step] + flowing
            kept = d_state * update
            renewed = d_state - kept
            np.multiply(renewed, 1 - candidate * candidate, out=d_candidate)
            np.multiply(renewed * update, self._held[step] - candidate, out=d_update)
            let_through = np.multiply(
                d_candidate, reset, out=d_recalled[step, 2 * size :]
            )
            np.multiply(
                let_through * (1 - reset), self._recalled[step, 2 * size :], out=d_reset
            )
            d_recalled[step, : 2 * size] = d_gates[step, : 2 * size]
            flowing = (kept + weights.recurrent.T @ d_recalled[step]) * self._continues[
                step
            ]

        units = self.previous.ravel().astype(np.intp)
        d_embedded = (weights.input.T @ d_gates).swapaxes(0, 1)
        d_embedding = [
            np.bincount(units, feature.ravel(), len(weights.embedding))
            for feature in d_embedded
        ]
        return Weights(
            embedding=np.stack(d_embedding, axis=1).astype(d_gates.dtype),
            input=(d_gates @ self._embedded).sum(axis=0),
            gate_bias=d_gates.sum(axis=0).sum(axis=1, keepdims=True),
            recurrent=(d_recalled @ self._held.mT).sum(axis=0),
            classes=d_classes,
            members=d_members,
        )

    def _output_gradient(
        self, shares: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shares = shares.ravel()[self._order]
        of_class, within_class = errors = [
            probabilities * shares for probabilities in self._outputs
        ]
        for error, chosen in zip(errors, self._chosen, strict=True):
            error[chosen, np.arange(len(chosen))] -= shares
        d_sorted = of_class.T @ self.weights.classes
        d_members = np.empty_like(self.weights.members)
        for number, run in enumerate(self._runs):
            d_members[number] = within_class[:, run] @ self._features[run]
            d_sorted[run] += within_class[:, run].T @ self.weights.members[number]
        places = np.empty_like(self._order)
        places[self._order] = np.arange(len(places))
        d_states = (
            d_sorted.take(places, axis=0).reshape(*self.targets.shape, -1)[..., :-1].mT
        )
        return of_class @ self._features, d_members, np.ascontiguousarray(d_states)


def train(start: Weights, units: np.ndarray, steps: int, rate: float) -> Weights:
    """One pass of Adam over a stream of ended texts, backpropagating through windows of ``steps`` units.

    The stream is cut into lanes, and each lane's state is carried from one window into the next. The learning
    ``rate`` falls linearly to zero.
    """
    lanes = int(np.clip(len(units) // (steps * _MIN_UPDATES), 1, _MAX_LANES))
    length = -(-len(units) // lanes)

    def in_lanes(values: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(
            np.pad(values, (0, lanes * length - len(values))).reshape(lanes, length).T
        )

    previous = in_lanes(np.roll(units, 1))
    targets = in_lanes(units)
    shares = in_lanes(np.full(len(units), 1 / (steps * lanes), np.float32))
    values = start.flat()
    weights = start.viewing(values)
    mean = np.zeros_like(values)
    square = np.zeros_like(values)
    state = np.zeros((weights.recurrent.shape[1], lanes), np.float32)
    for update, first in enumerate(range(0, length, steps), start=1):
        span = slice(first, first + steps)
        window = ForwardPass(weights, previous[span], targets[span], state)
        state = window.state
        gradient = window.gradient(shares[span]).flat()
        gradient /= max(1, np.linalg.norm(gradient))
        mean += (1 - _FIRST_DECAY) * (gradient - mean)
        square += (1 - _SECOND_DECAY) * (gradient * gradient - square)
        correction = (1 - _SECOND_DECAY**update) ** 0.5 / (1 - _FIRST_DECAY**update)
        values -= (
            rate * (1 - first / length) * correction * mean / (np.sqrt(square) + 1e-8)
        )
    return weights


def log_likelihoods(
    weights: Weights, units: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """The natural log-probability of each ended text. A text stays in one lane, so its state is never cut."""
    sizes = np.diff(offsets).tolist()
    lanes = min(len(units) // max(sizes), _MAX_LANES)
    filled = [(0, lane) for lane in range(lanes)]
    places = {}
    for text in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        first, lane = filled[0]
        places[text] = slice(first, first + sizes[text]), lane
        heapq.heapreplace(filled, (first + sizes[text], lane))

    grid = np.full((max(filled)[0] + 1, lanes), END_UNIT_ID, UNIT_TYPE)
    previous, targets = grid[:-1], grid[1:]
    for text, place in places.items():
        targets[place] = units[offsets[text] : offsets[text + 1]]
    scores = np.empty(targets.shape, np.float32)
    state = np.zeros((weights.recurrent.shape[1], lanes), np.float32)
    steps = _SCORED_AT_ONCE // lanes
    for first in range(0, len(targets), steps):
        span = slice(first, first + steps)
        window = ForwardPass(weights, previous[span], targets[span], state)
        state, scores[span] = window.state, window.log_probabilities
    return np.array(
        [scores[places[text]].sum(dtype=np.float64) for text in range(len(sizes))]
    )


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values += 1
    values *= 0.5


def _softmax_in_place(logits: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Turn each column into probabilities, and return the logarithm of the ``chosen`` row's."""
    logits -= logits.max(axis=0)
    own = logits[chosen, np.arange(len(chosen))]
    totals = np.exp(logits, out=logits).sum(axis=0)
    logits *= 1 / totals
    return own - np.log(totals)
