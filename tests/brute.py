"""Brute-force reference implementations for verifying the library's distributed statistics."""

import math
from itertools import permutations

import numpy as np

from lapsewatch.schema import CATEGORICAL_COLUMNS, NUMERIC_INPUTS


def auc(scores, labels):
    scores = np.asarray(scores, float)
    labels = np.asarray(labels, bool)
    return (1 + np.sign(scores[labels][:, None] - scores[~labels]).mean()) / 2


def encode(train, pdf, scaler="minmax"):
    """Return the feature names and matrix for ``pdf``, encoded as fitted on ``train`` (both pandas DataFrames)."""
    features = {
        f"{name}={value}": pdf[name] == value
        for name in CATEGORICAL_COLUMNS
        for value in sorted(set(train[name]))[1:]
    }
    for name in NUMERIC_INPUTS:
        train_values = train[name].astype(float)
        center, scale = {
            "minmax": (train_values.min(), train_values.max() - train_values.min()),
            "standard": (train_values.mean(), train_values.std(ddof=0)),
            "robust": (
                train_values.median(),
                train_values.quantile(0.75) - train_values.quantile(0.25),
            ),
            "none": (0, 1),
        }[scaler]
        features[name] = (pdf[name] - center) / (scale or 1)
    return list(features), np.column_stack(list(features.values())).astype(float)


def sigmoid(margins):
    return np.exp(-np.logaddexp(0, -margins))


def logistic_objective(x, y, weights, intercept, c):
    margins = x @ weights + intercept
    return np.abs(weights).sum() + c * (np.logaddexp(0, margins) - y * margins).sum()


def fit_l1_logistic_reference(x, y, c, n_iter=3000):
    """Fit the weights and intercept by accelerated proximal gradient descent on standardised features."""
    mean = x.mean(axis=0)
    scale = np.where(x.std(axis=0) > 0, x.std(axis=0), 1)
    z = np.column_stack([(x - mean) / scale, np.ones(len(x))])
    step_size = 4 / (c * np.linalg.norm(z, 2) ** 2)
    penalty = np.append(1 / scale, 0)
    weights = lookahead = np.zeros(z.shape[1])
    for iteration in range(n_iter):
        gradient_update = lookahead - step_size * c * (
            z.T @ (sigmoid(z @ lookahead) - y)
        )
        thresholded = np.sign(gradient_update) * np.maximum(
            np.abs(gradient_update) - step_size * penalty, 0
        )
        weights, lookahead = thresholded, thresholded + iteration / (iteration + 3) * (
            thresholded - weights
        )
    return weights[:-1] / scale, weights[-1] - weights[:-1] @ (mean / scale)


def fit_kernel_svm(x, y):
    """Fit an exact quadratic-kernel SVM by SMO on the dual problem and return its decision function."""
    gamma = 1 / (x.shape[1] * x.var())
    signs = np.where(y, 1.0, -1.0)
    kernel = (gamma * x @ x.T) ** 2
    duals, gradient = np.zeros(len(x)), signs.copy()
    lower = np.minimum(signs, 0)
    upper = np.maximum(signs, 0)
    while True:
        i, j = (
            np.where(duals < upper, gradient, -np.inf).argmax(),
            np.where(duals > lower, gradient, np.inf).argmin(),
        )
        if gradient[i] - gradient[j] < 1e-3:
            return (
                lambda samples: (gamma * samples @ x.T) ** 2 @ duals
                + (gradient[i] + gradient[j]) / 2
            )
        curvature = max(kernel[i, i] + kernel[j, j] - 2 * kernel[i, j], 1e-12)
        step = min(
            upper[i] - duals[i],
            duals[j] - lower[j],
            (gradient[i] - gradient[j]) / curvature,
        )
        duals[[i, j]] += step, -step
        gradient -= step * (kernel[i] - kernel[j])


def find_nearest(points, ids, query, k):
    """Return the indices and distances of the ``k`` nearest points, breaking ties by smaller ID."""
    distances = np.sqrt(((points - query) ** 2).sum(axis=1))
    indices = np.lexsort((ids, distances.round(10)))[:k]
    return indices, distances[indices]


def gini_impurity(left, right):
    return sum(2 * labels.sum() * (1 - labels.mean()) for labels in (left, right)) / (
        len(left) + len(right)
    )


def shapley_values(value_fn, n_players):
    """Return each player's mean marginal contribution to ``value_fn(coalition)`` over all permutations."""
    values = np.zeros(n_players)
    for order in permutations(range(n_players)):
        for size, player in enumerate(order):
            values[player] += value_fn(order[: size + 1]) - value_fn(order[:size])
    return values / math.factorial(n_players)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    previous_row[j + 1] + 1,
                    row[j] + 1,
                    previous_row[j] + (left_char != right_char),
                )
            )
    return row[-1]
