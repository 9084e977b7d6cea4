"""A generalised additive model with pairwise interactions (GA2M) for binary classification.

Based on Lou et al., "Accurate Intelligible Models with Pairwise Interactions" (2013). Each feature
and each selected pair has a lookup table over bins. Cyclic gradient boosting adds one shallow tree
to each table per cycle, so a row's log-odds is a sum of entries that can be inspected and plotted.
"""

from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np

_BINS, _PAIR_BINS = 128, 16
_LEAVES = 3
# L2 regularisation added to each leaf's Hessian, which shrinks leaves that have few rows.
_RIDGE = 2.0


@dataclass(frozen=True)
class BoostingConfig:
    cycles: int = 120
    pairs: int = 6
    pair_cycles: int = 40
    learning_rate: float = 0.05


@dataclass
class Term:
    """The log-odds contribution of a feature or pair. ``table`` has one axis per feature."""

    features: tuple[int, ...]
    edges: list[np.ndarray]
    table: np.ndarray

    def cells(self, values: np.ndarray) -> np.ndarray:
        bins = [
            edges.searchsorted(values[:, i])
            for i, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass
class AdditiveModel:
    intercept: float
    terms: list[Term]

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of the feature matrix."""
        log_odds = np.full(len(values), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(values))
        return _sigmoid(log_odds)


def fit_additive_model(
    values: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return AdditiveModel(intercept, [])
    log_odds = np.full(len(labels), intercept)
    feature_indices = range(values.shape[1])

    main_effects = _init_terms(values, list(combinations(feature_indices, 1)), _BINS)
    _boost(main_effects, values, labels, log_odds, config.cycles, config.learning_rate)

    def score_interaction(term: Term) -> float:
        return _fit_pair_tree(
            _gradient_histogram(term, term.cells(values), labels, log_odds)
        )[0]

    candidates = _init_terms(values, list(combinations(feature_indices, 2)), _PAIR_BINS)
    interactions = sorted(candidates, key=score_interaction, reverse=True)[
        : config.pairs
    ]
    _boost(
        interactions, values, labels, log_odds, config.pair_cycles, config.learning_rate
    )
    return AdditiveModel(intercept, main_effects + interactions)


def _init_terms(
    values: np.ndarray, groups: list[tuple[int, ...]], n_bins: int
) -> list[Term]:
    edges = [
        np.unique(np.quantile(column, np.arange(1, n_bins) / n_bins))
        for column in values.T
    ]
    return [
        Term(
            group,
            [edges[i] for i in group],
            np.zeros([len(edges[i]) + 1 for i in group]),
        )
        for group in groups
    ]


def _boost(
    terms: list[Term],
    values: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    cycles: int,
    learning_rate: float,
) -> None:
    cells_by_term = [term.cells(values) for term in terms]
    for _ in range(cycles):
        for term, cells in zip(terms, cells_by_term):
            hist = _gradient_histogram(term, cells, labels, log_odds)
            tree = (
                _fit_single_feature_tree(hist)
                if term.table.ndim == 1
                else _fit_pair_tree(hist)[1]
            )
            term.table += learning_rate * tree
            log_odds += (learning_rate * tree).take(cells)


def _gradient_histogram(
    term: Term, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Sum the log loss's negative gradient and Hessian per cell, stacked along the last axis."""
    probabilities = _sigmoid(log_odds)
    derivatives = labels - probabilities, probabilities * (1 - probabilities)
    sums = [np.bincount(cells, weights, term.table.size) for weights in derivatives]
    return np.stack(sums, axis=-1).reshape(*term.table.shape, 2)


def _fit_single_feature_tree(hist: np.ndarray, leaves: int = _LEAVES) -> np.ndarray:
    """Grow a tree best-first to at most ``leaves`` leaves and return each bin's leaf value."""
    splits = [0, len(hist)]
    for _ in range(min(leaves, len(hist)) - 1):
        gains = np.full(len(hist), -np.inf)
        for start, end in pairwise(splits):
            leaf = hist[start:end]
            gains[start + 1 : end] = _split_scores(leaf) - _leaf_score(leaf.sum(axis=0))
        splits = sorted([*splits, int(gains.argmax())])
    neg_gradient, hessian = np.add.reduceat(hist, splits[:-1]).T
    return np.repeat(neg_gradient / (hessian + _RIDGE), np.diff(splits))


def _fit_pair_tree(hist: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the score and cell values of the best tree that splits on each feature in turn."""
    trees = []
    for axis in (0, 1):
        grid = hist.swapaxes(0, axis)
        left = grid.cumsum(axis=0)[:-1]
        children = np.stack([left, grid.sum(axis=0) - left])
        scores = _split_scores(children).max(axis=-1).sum(axis=0)
        split = int(scores.argmax())
        subtrees = [
            _fit_single_feature_tree(child, leaves=2) for child in children[:, split]
        ]
        cell_values = np.repeat(subtrees, [split + 1, len(grid) - split - 1], axis=0)
        trees.append((scores[split], cell_values.swapaxes(0, axis)))
    return max(trees, key=lambda tree: tree[0])


def _split_scores(hist: np.ndarray) -> np.ndarray:
    """Return the sum of the left and right leaf scores for each split between adjacent bins."""
    cumulative = hist.cumsum(axis=-2)
    left = cumulative[..., :-1, :]
    return _leaf_score(left) + _leaf_score(cumulative[..., -1:, :] - left)


def _leaf_score(sums: np.ndarray) -> np.ndarray:
    return sums[..., 0] ** 2 / (sums[..., 1] + _RIDGE)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
