"""Cumulative-link ordinal regression on sparse binary features (McCullagh, 1980).

The model is ``P(grade > j) = sigmoid(score - thresholds[j])``. All thresholds share the same
feature weights, so the probabilities are always monotonic in ``j``.
"""

from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 400
_TOLERANCE = 1e-7
_MIN_THRESHOLD_GAP = 1e-3


@dataclass(frozen=True)
class Examples:
    """Weighted training examples in COO format: row ``rows[k]`` has feature ``features[k]``. Grades are zero-based."""

    rows: np.ndarray
    features: np.ndarray
    grades: np.ndarray
    weights: np.ndarray


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return ``P(grade > j)`` for each score and each threshold ``j``."""
    return _sigmoid(scores[:, None] - thresholds)


def score_residuals(
    scores: np.ndarray, grades: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return the derivative of each row's log likelihood with respect to its score."""
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    return 1 - _sigmoid(scores - bounds[grades]) - _sigmoid(scores - bounds[grades + 1])


def base_thresholds(grade_weights: np.ndarray) -> np.ndarray:
    """Return thresholds that reproduce the grade distribution at score 0. Absent grades get a pseudocount of 0.5."""
    cumulative = np.cumsum(np.maximum(grade_weights, 0.5))
    return np.log(cumulative[:-1] / (cumulative[-1] - cumulative[:-1]))


def fit_ordinal(
    examples: Examples, n_features: int, n_grades: int, lasso: float, ridge: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit non-negative weights and increasing thresholds by penalized maximum likelihood.

    Uses accelerated projected gradient descent. The parameters are the weights, the first threshold
    and the gaps between consecutive thresholds, so only box constraints are needed.
    """
    rows = examples.rows
    features = examples.features
    grades = examples.grades
    row_weights = examples.weights
    grade_weights = np.bincount(grades, row_weights, n_grades)

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:n_features]
        gaps = params[n_features + 1 :]
        bounds = np.concatenate([[-np.inf], np.cumsum(params[n_features:]), [np.inf]])
        scores = np.bincount(rows, weights[features], len(grades))
        lower_logits = bounds[grades] - scores
        upper_logits = scores - bounds[grades + 1]
        loss = row_weights @ (
            np.logaddexp(0, lower_logits) + np.logaddexp(0, upper_logits)
        )
        loss += (
            lasso * weights.sum()
            + ridge / 2 * weights @ weights
            - grade_weights[1:-1] @ np.log(-np.expm1(-gaps))
        )

        lower_grad = row_weights * _sigmoid(lower_logits)
        upper_grad = row_weights * _sigmoid(upper_logits)
        weight_grad = (
            np.bincount(features, (upper_grad - lower_grad)[rows], n_features)
            + lasso
            + ridge * weights
        )
        threshold_grad = (
            np.bincount(grades, lower_grad, n_grades)[1:]
            - np.bincount(grades, upper_grad, n_grades)[:-1]
        )
        gap_grad = np.cumsum(threshold_grad[::-1], dtype=float)[::-1]
        gap_grad[1:] += grade_weights[1:-1] * np.exp(-gaps) / np.expm1(-gaps)
        return loss, np.concatenate([weight_grad, gap_grad])

    lower_bounds = np.concatenate(
        [np.zeros(n_features), [-np.inf], np.full(n_grades - 2, _MIN_THRESHOLD_GAP)]
    )
    feature_counts = np.bincount(features, row_weights[rows], n_features)
    scales = 1 + np.concatenate(
        [feature_counts, np.full(n_grades - 1, row_weights.sum())]
    )
    best = lookahead = np.concatenate(
        [np.zeros(n_features), np.diff(base_thresholds(grade_weights), prepend=0)]
    )
    best_loss = np.inf
    step_size = 1.0
    momentum_steps = 0
    for _ in range(_MAX_ITERATIONS):
        lookahead_loss, gradient = loss_and_gradient(lookahead)
        while True:
            candidate = np.maximum(
                lookahead - step_size * gradient / scales, lower_bounds
            )
            delta, (loss, _) = candidate - lookahead, loss_and_gradient(candidate)
            if (
                loss
                <= lookahead_loss
                + gradient @ delta
                + scales @ delta**2 / (2 * step_size)
                + _TOLERANCE
            ):
                break
            step_size /= 2
        if abs(best_loss - loss) <= _TOLERANCE * (1 + loss):
            break
        if loss > best_loss:
            lookahead, momentum_steps = best, 0
        else:
            lookahead = np.maximum(
                candidate + momentum_steps / (momentum_steps + 3) * (candidate - best),
                lower_bounds,
            )
            best = candidate
            best_loss = loss
            step_size = 1.2 * step_size
            momentum_steps = momentum_steps + 1
    return best[:n_features], np.cumsum(best[n_features:])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
