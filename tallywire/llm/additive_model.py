"""A generalised additive model with pairwise interactions, trained by cyclic boosting of shallow trees.

The trees are not stored. Each tree's leaf values are added to the lookup table of its feature or feature
pair, so a prediction sums one cell per table and each table can be interpreted as a shape function.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from tallywire.llm.arrays import sigmoid

_RIDGE = 1.0
_MAX_LEAF_VALUE = 4.0


@dataclass(frozen=True)
class Term:
    """The log-odds contribution of a feature or feature pair, as a lookup table with one axis of bins per feature."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def flat(cls, features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
        """Create a zero-initialised term. ``edges`` holds the bin edges of all features."""
        term_edges = tuple(edges[feature] for feature in features)
        return cls(
            features,
            term_edges,
            np.zeros([len(bin_edges) + 1 for bin_edges in term_edges]),
        )

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened lookup table."""
        bins = [
            np.searchsorted(edges, rows[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose log-odds are an intercept plus the sum of its terms."""

    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of features."""
        logits = np.full(len(rows), self.intercept)
        for term in self.terms:
            logits += term.table.take(term.cells(rows))
        return sigmoid(logits)


def fit_additive_model(
    rows: np.ndarray,
    labels: np.ndarray,
    *,
    bins: int = 64,
    pair_bins: int = 16,
    pairs: int = 8,
    rounds: int = 60,
    learning_rate: float = 0.05,
) -> AdditiveModel:
    """Fit one main effect per feature, then the ``pairs`` interactions that best explain the residuals.

    With no training rows, the model always predicts 0.5.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(rows):
        return AdditiveModel(intercept, ())
    logits = np.full(len(rows), intercept)
    features = range(rows.shape[1])
    main_edges, pair_edges = (
        [_bin_edges(column, n_bins) for column in rows.T]
        for n_bins in (bins, pair_bins)
    )

    def boost(terms: list[Term]) -> None:
        cells_by_term = [term.cells(rows) for term in terms]
        for _ in range(rounds):
            for term, cells in zip(terms, cells_by_term):
                update = (
                    learning_rate
                    * _fit_shallow_tree(
                        _gradient_histograms(term, cells, logits, labels)
                    )[0]
                )
                term.table[...] += update
                logits[:] += update.take(cells)

    main_effects = [Term.flat((feature,), main_edges) for feature in features]
    boost(main_effects)
    candidates = [Term.flat(pair, pair_edges) for pair in combinations(features, 2)]
    candidates.sort(
        key=lambda term: -_fit_shallow_tree(
            _gradient_histograms(term, term.cells(rows), logits, labels)
        )[1]
    )
    boost(candidates[:pairs])
    return AdditiveModel(intercept, (*main_effects, *candidates[:pairs]))


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Place bin edges midway between adjacent values, at quantiles and in the widest gaps, which often separate classes."""
    distinct = np.unique(values)
    quantiles = np.quantile(
        values,
        np.linspace(0, 1, n_bins - n_bins // 4, endpoint=False)[1:],
        method="lower",
    )
    split_indices = np.union1d(
        np.searchsorted(distinct, quantiles),
        np.argsort(-np.diff(distinct))[: n_bins // 4],
    )
    split_indices = split_indices[split_indices < len(distinct) - 1]
    return (distinct[split_indices] + distinct[split_indices + 1]) / 2


def _gradient_histograms(
    term: Term, cells: np.ndarray, logits: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Sum the log-loss residuals and Hessians per cell, as two histograms shaped like the term's table."""
    predicted = sigmoid(logits)
    stats = labels - predicted, predicted * (1 - predicted)
    return np.array(
        [
            np.bincount(cells, weights, term.table.size).reshape(term.table.shape)
            for weights in stats
        ]
    )


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _RIDGE)


def _split_gains(histograms: np.ndarray) -> np.ndarray:
    """Compute the gain of splitting after each bin of the last axis."""
    left_sums = histograms.cumsum(axis=-1)
    return _gain(left_sums) + _gain(left_sums[..., -1:] - left_sums)


def _fit_stump(histograms: np.ndarray) -> np.ndarray:
    """Find the best single split and return each bin's leaf value."""
    leaf_values = np.zeros(histograms.shape[1])
    split = _split_gains(histograms).argmax() + 1
    for leaf in (slice(split), slice(split, None)):
        residual, hessian = histograms[:, leaf].sum(axis=1)
        leaf_values[leaf] = np.clip(
            residual / (hessian + _RIDGE), -_MAX_LEAF_VALUE, _MAX_LEAF_VALUE
        )
    return leaf_values


def _fit_shallow_tree(histograms: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit a depth-two tree and return its table of leaf values and its gain.

    For a feature pair, the root splits on one feature and each child on the other. All three splits are chosen jointly.
    """
    if histograms.ndim == 2:
        children = np.split(histograms, [_split_gains(histograms).argmax() + 1], axis=1)
        trees = [
            np.concatenate([_fit_stump(child) for child in children if child.size])
        ]
    else:
        trees = [
            _fit_interaction_tree(histograms),
            _fit_interaction_tree(histograms.transpose(0, 2, 1)).T,
        ]
    return max(
        ((tree, float(np.sum(tree * histograms[0]))) for tree in trees),
        key=lambda result: result[1],
    )


def _fit_interaction_tree(histograms: np.ndarray) -> np.ndarray:
    left = histograms.cumsum(axis=1)
    right = left[:, -1:] - left
    split = (_split_gains(left).max(axis=1) + _split_gains(right).max(axis=1)).argmax()
    return np.where(
        np.arange(histograms.shape[1])[:, None] <= split,
        _fit_stump(left[:, split]),
        _fit_stump(right[:, split]),
    )
