"""Fit a rule ensemble on a bounded sample, with rules from boosted trees and lasso weights.

The sample is only a few megabytes, so it is fitted with NumPy. Spark ML would need hundreds of jobs
and a generated class with one column per candidate rule.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_LEARNING_RATE = 0.2
_ROW_SUBSAMPLE_RATE = 0.7
_FEATURE_SUBSAMPLE_RATE = 0.4
_MAX_NEWTON_STEPS = 50
_MAX_COORDINATE_STEPS = 5000
_TOLERANCE = 1e-7


class Split(NamedTuple):
    """A decision tree condition on whether a feature is above a threshold."""

    feature: int
    above: bool
    threshold: float


def generate_tree_paths(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int,
    max_depth: int,
    min_rows: int,
    seed: int,
) -> Iterator[tuple[tuple[Split, ...], np.ndarray]]:
    """Fit boosted regression trees and yield the decision path and row mask of each non-root node.

    Each tree is fitted to the residuals of the previous ones, so rare subgroups also get rules.
    """
    rng = np.random.default_rng(seed)
    residuals = labels - labels.mean()
    n_features = features.shape[1]
    for _ in range(n_trees):
        sample_mask = rng.random(len(labels)) < _ROW_SUBSAMPLE_RATE
        nodes = [((), np.ones(len(labels), bool))]
        for path, node_mask in nodes:
            train_mask = node_mask & sample_mask
            best_split = None
            if len(path) < max_depth and train_mask.sum() >= 2 * min_rows:
                feature_idx = rng.permutation(n_features)[
                    : max(1, round(_FEATURE_SUBSAMPLE_RATE * n_features))
                ]
                best_split = _find_best_split(
                    features[train_mask], residuals[train_mask], feature_idx, min_rows
                )
            if best_split:
                feature, threshold = best_split
                for above in (False, True):
                    child_mask = node_mask & (
                        (features[:, feature] > threshold) == above
                    )
                    nodes.append(
                        ((*path, Split(feature, above, threshold)), child_mask)
                    )
            elif train_mask.any():
                residuals[node_mask] -= _LEARNING_RATE * residuals[train_mask].mean()
        yield from nodes[1:]


def _find_best_split(
    features: np.ndarray, residuals: np.ndarray, feature_idx: np.ndarray, min_rows: int
) -> tuple[int, float] | None:
    """Return the feature and midpoint threshold that most reduce the squared error, if any do."""
    order = np.argsort(features[:, feature_idx], axis=0, kind="stable")
    values = features[order, feature_idx]
    left_sums = np.cumsum((residuals - residuals.mean())[order], axis=0)
    n_left = np.arange(1, len(residuals))[:, None]
    is_valid = (values[1:] > values[:-1]) & (
        np.minimum(n_left, n_left[::-1]) >= min_rows
    )
    gains = is_valid * left_sums[:-1] ** 2 / (n_left * n_left[::-1])
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    if gains[row, column] < _TOLERANCE:
        return None
    return int(feature_idx[column]), float(values[row : row + 2, column].mean())


def fit_lasso_logistic(
    rule_matrix: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the intercept and sparse weights, one per boolean column of `rule_matrix`.

    Uses Newton steps to minimise the mean log loss plus `penalty` times the L1 norm of the weights
    of the standardised columns. Duplicate rows are first collapsed into sample weights.
    """
    packed = np.packbits(np.column_stack([rule_matrix, labels > 0]), axis=1)
    _, unique_idx, counts = np.unique(
        packed, axis=0, return_index=True, return_counts=True
    )
    design = np.column_stack([np.ones(len(unique_idx)), rule_matrix[unique_idx]])
    targets = labels[unique_idx]
    sample_weights = counts / len(labels)
    support = sample_weights @ design
    penalties = penalty * np.sqrt(np.maximum(support * (1 - support), 0))

    def objective(weights: np.ndarray) -> float:
        log_odds = design @ weights
        return sample_weights @ (
            np.logaddexp(0, log_odds) - targets * log_odds
        ) + penalties @ abs(weights)

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -(design @ weights)))
        gradient = (sample_weights * (probs - targets)) @ design
        hessian = (design.T * (sample_weights * probs * (1 - probs))) @ design
        prev_loss = objective(weights)
        proposed = _solve_quadratic_lasso(gradient, hessian, weights, penalties)
        while objective(proposed) > prev_loss + _TOLERANCE:
            proposed = (proposed + weights) / 2
        weights = proposed
        if prev_loss - objective(weights) < _TOLERANCE * prev_loss:
            break
    return weights


def _solve_quadratic_lasso(
    gradient: np.ndarray,
    hessian: np.ndarray,
    initial_weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Minimise the L1-penalised quadratic approximation of the loss by greedy coordinate descent."""
    weights = initial_weights.copy()
    curvature = hessian.diagonal() + _TOLERANCE**2
    for _ in range(_MAX_COORDINATE_STEPS):
        unpenalised = weights - gradient / curvature
        thresholded = np.sign(unpenalised) * np.maximum(
            abs(unpenalised) - penalties / curvature, 0
        )
        gains = (thresholded - weights) ** 2 * curvature
        best_idx = gains.argmax()
        if gains[best_idx] < _TOLERANCE**2:
            break
        gradient = gradient + hessian[best_idx] * (
            thresholded[best_idx] - weights[best_idx]
        )
        weights[best_idx] = thresholded[best_idx]
    return weights
