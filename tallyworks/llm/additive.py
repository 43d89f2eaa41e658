"""A generalised additive classifier with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

Features are binned, and the log-odds are a sum of lookup tables: one per feature and one per selected pair. The tables
are fitted by cyclic (round-robin) boosting of shallow trees, so one feature's effect is not attributed to another.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from itertools import combinations

import numpy as np

BINS = 256
PAIR_BINS = 32

_L2_REGULARIZATION = 5.0


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters.

    Attributes:
        cycles, depth: Number of trees per feature, and their maximum depth.
        pairs, pair_cycles: Number of interaction terms, and trees per term. Each tree splits once on each feature.
        learning_rate: Shrinkage factor applied to each tree before it is added to its table.
    """

    cycles: int = 60
    depth: int = 2
    pairs: int = 8
    pair_cycles: int = 30
    learning_rate: float = 0.05


@dataclass(frozen=True)
class Term:
    """A lookup table indexed by the bins of one feature, or by the coarser bins of a feature pair."""

    features: tuple[int, ...]
    table: np.ndarray

    def cells(self, bins: np.ndarray) -> np.ndarray:
        term_bins = bins[list(self.features)] // (BINS // len(self.table))
        return np.ravel_multi_index(tuple(term_bins), self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier defined by per-feature bin ``edges``, an ``intercept`` and additive ``terms``."""

    edges: list[np.ndarray]
    intercept: float
    terms: list[Term]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        settings: BoostingSettings = BoostingSettings(),
    ) -> AdditiveModel:
        """Fit to a feature matrix and 0/1 labels. If either class is absent, predict the smoothed positive rate."""
        num_positives = int(labels.sum())
        intercept = float(
            np.log((num_positives + 1) / (len(labels) - num_positives + 1))
        )
        if num_positives in (0, len(labels)):
            return cls([], intercept, [])
        edges = [_compute_bin_edges(column) for column in features.T]
        bins = _bin_features(features, edges)
        margins = np.full(len(labels), intercept)
        main_effects = [
            Term((feature,), np.zeros(BINS)) for feature in range(len(edges))
        ]
        _boost(main_effects, settings.cycles, bins, labels, margins, settings)

        grad_hess = _compute_gradients_and_hessians(labels, margins)
        interactions = [
            Term(pair, np.zeros((PAIR_BINS, PAIR_BINS)))
            for pair in combinations(range(len(edges)), 2)
        ]
        interactions.sort(
            key=lambda term: -_fit_interaction_tree(
                _build_histogram(term, term.cells(bins), grad_hess)
            )[1]
        )
        _boost(
            interactions[: settings.pairs],
            settings.pair_cycles,
            bins,
            labels,
            margins,
            settings,
        )
        return cls(edges, intercept, main_effects + interactions[: settings.pairs])

    @classmethod
    def from_json(cls, text: str) -> AdditiveModel:
        payload = json.loads(text)
        terms = [
            Term(tuple(term["features"]), np.array(term["table"]))
            for term in payload["terms"]
        ]
        return cls(
            [np.array(feature_edges) for feature_edges in payload["edges"]],
            payload["intercept"],
            terms,
        )

    def to_json(self) -> str:
        return json.dumps(asdict(self), default=np.ndarray.tolist)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        bins = _bin_features(features, self.edges)
        margins = np.full(len(features), self.intercept)
        for term in self.terms:
            margins += term.table.take(term.cells(bins))
        return _sigmoid(margins)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return bin edges at the midpoint between each quantile and the next distinct value."""
    distinct_values = np.unique(values)
    quantiles = np.quantile(values, np.arange(1, BINS) / BINS, method="lower")
    lower_indices = np.unique(
        np.searchsorted(distinct_values, quantiles).clip(
            max=max(len(distinct_values) - 2, 0)
        )
    )
    return (
        distinct_values[lower_indices]
        + distinct_values.take(lower_indices + 1, mode="clip")
    ) / 2


def _bin_features(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.array(
        [
            np.searchsorted(feature_edges, features[:, index])
            for index, feature_edges in enumerate(edges)
        ]
    )


def _boost(
    terms: list[Term],
    cycles: int,
    bins: np.ndarray,
    labels: np.ndarray,
    margins: np.ndarray,
    settings: BoostingSettings,
) -> None:
    """Run ``cycles`` boosting rounds of one tree per term, updating the tables and ``margins`` in place."""
    cells_by_term = [term.cells(bins) for term in terms]
    for _ in range(cycles):
        for term, cells in zip(terms, cells_by_term, strict=True):
            histogram = _build_histogram(
                term, cells, _compute_gradients_and_hessians(labels, margins)
            )
            leaf_values = (
                _fit_univariate_tree(histogram, settings.depth)
                if term.table.ndim == 1
                else _fit_interaction_tree(histogram)[0]
            )
            update = settings.learning_rate * leaf_values
            np.add(term.table, update, out=term.table)
            margins += update.take(cells)


def _compute_gradients_and_hessians(
    labels: np.ndarray, margins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative gradient and the Hessian of the log loss for each row."""
    probabilities = _sigmoid(margins)
    return labels - probabilities, probabilities * (1 - probabilities)


def _build_histogram(
    term: Term, cells: np.ndarray, grad_hess: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    return np.array(
        [
            np.bincount(cells, values, term.table.size).reshape(term.table.shape)
            for values in grad_hess
        ]
    )


def _fit_univariate_tree(histogram: np.ndarray, depth: int) -> np.ndarray:
    """Fit a single-feature tree using the highest-gain splits and return the leaf value for each bin."""
    left_sums = histogram.cumsum(axis=1)
    total = left_sums[:, -1:]
    left_sums = left_sums[:, :-1]
    gains = (
        _gain(left_sums) + _gain(total - left_sums) - _gain(total)
        if depth
        else np.empty(0)
    )
    if not (gains > 0).any():
        return np.full(histogram.shape[1], _leaf_value(total))
    split = gains.argmax() + 1
    return np.concatenate(
        [
            _fit_univariate_tree(histogram[:, :split], depth - 1),
            _fit_univariate_tree(histogram[:, split:], depth - 1),
        ]
    )


def _fit_interaction_tree(histogram: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit the best tree with one split on each of two features and return its per-cell leaf values and gain."""
    top_left = histogram.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    quadrants = np.stack(
        [top_left, top - top_left, left - top_left, total - top - left + top_left],
        axis=1,
    )
    gains = _gain(quadrants).sum(axis=0)
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    indices = np.arange(len(gains))
    return (
        _leaf_value(quadrants[:, :, row, column])[
            2 * (indices[:, None] > row) + (indices > column)
        ],
        gains[row, column],
    )


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + _L2_REGULARIZATION)


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * _leaf_value(sums)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
