"""A generalised additive model with pairwise interactions (GA2M), following Lou, Caruana, Gehrke and Hooker (2013).

The log odds are a sum of lookup tables, each indexed by the bins of one or two features. The tables are learned by
cyclic boosting: for each term in turn, a shallow tree is fitted to the gradients of the logistic loss, scaled by the
learning rate and added to that term's table. Interactions are selected and boosted after the main effects.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from pagetide.llm.training import sigmoid

_NUM_BINS = 64
# Number of adjacent bins merged along each axis of an interaction table.
_PAIR_COARSENING = 4
_L2_PENALTY = 1.0

Term = tuple[int, ...]


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier with bin ``edges`` per feature and lookup ``tables`` per term (one or two features)."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        num_rounds: int = 100,
        pairs: int = 6,
        learning_rate: float = 0.1,
    ) -> AdditiveModel:
        """Fit the model to a feature matrix with one row per label. With no training rows, it always predicts 0.5."""
        prior = (labels.sum() + 0.5) / (len(labels) + 1)
        model = cls(
            [_compute_bin_edges(values) for values in features.T],
            float(np.log(prior / (1 - prior))),
            {},
        )
        bins = model._bins(features)
        model._boost(
            [(feature,) for feature in range(len(bins))],
            bins,
            labels,
            num_rounds,
            learning_rate,
        )
        model._boost(
            model._strongest_pairs(bins, labels)[:pairs],
            bins,
            labels,
            num_rounds // 2,
            learning_rate,
        )
        return model

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return sigmoid(self._logits(self._bins(features)))

    def _bins(self, features: np.ndarray) -> np.ndarray:
        return np.array(
            [
                np.searchsorted(edges, values)
                for edges, values in zip(self.edges, features.T)
            ]
        )

    def _logits(self, bins: np.ndarray) -> np.ndarray:
        logits = np.full(bins.shape[1], self.intercept)
        for term, table in self.tables.items():
            logits += table.take(_cell_indices(term, bins))
        return logits

    def _boost(
        self,
        terms: list[Term],
        bins: np.ndarray,
        labels: np.ndarray,
        num_rounds: int,
        learning_rate: float,
    ) -> None:
        logits = self._logits(bins)
        cells = {term: _cell_indices(term, bins) for term in terms}
        for _ in range(num_rounds):
            for term in terms:
                tree = learning_rate * _grow_tree(
                    _build_gradient_histogram(
                        term, cells[term], sigmoid(logits), labels
                    )
                )
                self.tables[term] = self.tables.get(term, 0) + tree
                logits += tree.take(cells[term])

    def _strongest_pairs(self, bins: np.ndarray, labels: np.ndarray) -> list[Term]:
        """Rank all feature pairs by the loss reduction from one more tree over the pair, highest first."""
        probs = sigmoid(self._logits(bins))

        def compute_gain(pair: Term) -> float:
            hist = _build_gradient_histogram(
                pair, _cell_indices(pair, bins), probs, labels
            )
            return float((_grow_tree(hist) * hist[0]).sum())

        return sorted(combinations(range(len(bins)), 2), key=compute_gain, reverse=True)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return bin edges near the quantiles, each at the midpoint of two adjacent distinct values."""
    distinct = np.unique(values)
    if len(distinct) < 2:
        return np.empty(0)
    quantile_indices = np.searchsorted(
        distinct,
        np.quantile(values, np.arange(1, _NUM_BINS) / _NUM_BINS, method="lower"),
    )
    lower_indices = np.unique(np.minimum(quantile_indices, len(distinct) - 2))
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _term_shape(term: Term) -> tuple[int, ...]:
    return (_NUM_BINS,) if len(term) == 1 else (_NUM_BINS // _PAIR_COARSENING,) * 2


def _cell_indices(term: Term, bins: np.ndarray) -> np.ndarray:
    """Return each row's index into the flattened lookup table of ``term``."""
    return np.ravel_multi_index(
        bins[list(term)] * _term_shape(term)[0] // _NUM_BINS, _term_shape(term)
    )


def _build_gradient_histogram(
    term: Term, cells: np.ndarray, probs: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return per-cell sums of the negative gradient and the Hessian of the loss, stacked on the first axis."""
    derivatives = labels - probs, probs * (1 - probs)
    return np.array(
        [
            np.bincount(cells, weights, np.prod(_term_shape(term))).reshape(
                _term_shape(term)
            )
            for weights in derivatives
        ]
    )


def _grow_tree(hist: np.ndarray) -> np.ndarray:
    """Fit a four-leaf regression tree to a gradient histogram and return the Newton step for each cell.

    An interaction tree splits on one feature, then splits each child on the other. The splits are optimised jointly,
    because in a pure interaction the first split has no gain on its own.
    """
    if hist.ndim == 2:
        return np.concatenate(
            [
                _fit_stump(child)
                for child in np.split(
                    hist, [_compute_split_gains(hist).argmax() + 1], axis=1
                )
            ]
        )
    return max(
        _fit_interaction_tree(hist),
        _fit_interaction_tree(hist.swapaxes(1, 2)).T,
        key=lambda tree: (tree * hist[0]).sum(),
    )


def _fit_interaction_tree(hist: np.ndarray) -> np.ndarray:
    left = hist.cumsum(axis=1)
    right = left[:, -1:] - left
    best_split = (
        _compute_split_gains(left).max(axis=-1)
        + _compute_split_gains(right).max(axis=-1)
    ).argmax()
    return np.where(
        np.arange(hist.shape[1])[:, None] <= best_split,
        _fit_stump(left[:, best_split]),
        _fit_stump(right[:, best_split]),
    )


def _fit_stump(hist: np.ndarray) -> np.ndarray:
    """Find the best split of a single-feature histogram and return the Newton step for each cell."""
    leaves = np.split(
        hist, [_compute_split_gains(hist).argmax() + 1] if hist.size else [], axis=1
    )
    return np.concatenate(
        [
            np.full(len(grad), grad.sum() / (hess.sum() + _L2_PENALTY))
            for grad, hess in leaves
        ]
    )


def _compute_split_gains(hist: np.ndarray) -> np.ndarray:
    """Return the loss reduction from splitting after each cell along the last axis."""
    left = hist.cumsum(axis=-1)
    return sum(
        grad**2 / (hess + _L2_PENALTY) for grad, hess in (left, left[..., -1:] - left)
    )
