"""A support-vector classifier with the quadratic kernel ``(gamma * x . x')^2``.

The kernel equals the dot product of the pairwise feature products, so the classifier is fitted
as a linear SVM over those products. Training cost is linear in the row count, and no kernel
matrix or support vectors are stored.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, struct

from lapsewatch.functions.numbers import sigmoid
from lapsewatch.functions.sql import quote_identifier
from lapsewatch.ml.base import FitSpec, RiskModel
from lapsewatch.ml.encoding import DesignMatrix
from lapsewatch.ml.newton import Hessian, Ridge, WeightShape, Terms, minimize, softplus
from lapsewatch.ml.scans import Solver

# (smoothing width, solver tolerance) pairs for the hinge loss, in order of decreasing width.
SMOOTHING_SCHEDULE = (
    (0.2, 2e-2),
    (0.05, 1e-3),
    (0.0125, 1e-3),
    (0.003, 1e-3),
    (0.0005, 1e-3),
)
DUALITY_GAP_TOLERANCE = 0.005

# At zero weights all rows have equal curvature, so the first step points to the least-squares fit, but overshoots.
FIRST_STEP = 0.55

# The Hessian only sets the search direction, so it skips low-curvature rows and is summed in single precision.
NEGLIGIBLE_CURVATURE = 1e-3
PRODUCTS_PER_BLOCK = 1 << 19


@dataclass(frozen=True)
class SvmModel(RiskModel):
    """An SVM whose margin is a quadratic form of the features. Its sigmoid ranks shoppers but is not calibrated.

    The one-hot indicators of the highest-cardinality column are mutually exclusive, so ``form`` covers only the
    other features ``x``. ``by_level`` has one row per level: its additional weights on ``x``, then a constant.
    """

    family = "svm"
    scores_in_python = True
    form: list[list[float]]
    by_level: list[list[float]]
    intercept: float

    def margins(self, design: DesignMatrix) -> np.ndarray:
        """Compute the margins of encoded rows within a task."""
        return _margins(design, self.form, self.by_level, self.intercept)

    def transform(self, df: DataFrame) -> DataFrame:
        @arrow_udf("double")
        def margin(raw_features: pa.Array) -> pa.Array:
            design = self.encoding.design(
                pa.RecordBatch.from_struct_array(raw_features)
            )
            return pa.array(
                self.margins(design), mask=~np.isfinite(design.x).all(axis=1)
            )

        scored_df = df.withColumn(
            "margin", margin(struct(*map(quote_identifier, self.encoding.columns)))
        )
        return scored_df.withColumn("risk", sigmoid(col("margin")))


class KernelFeatureMap(NamedTuple):
    """The kernel's explicit feature map, with every feature scaled by ``gamma``.

    Shared feature ``f`` is ``factor[f] * x[first[f]] * x[second[f]]``. The features of a row's level are
    ``x`` followed by 1, times ``level_factor``.
    """

    gamma: float
    first: np.ndarray
    second: np.ndarray
    factor: np.ndarray
    level_factor: np.ndarray
    shape: WeightShape

    def parameters(
        self, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Convert feature weights to the equivalent ``form``, ``by_level`` and ``intercept``."""
        (by_level, shared), upper = self.shape.split(weights), np.zeros(
            (self.shape.own - 1,) * 2
        )
        upper[self.first, self.second] = self.gamma * self.factor * shared[:-1]
        return (
            (upper + upper.T) / 2,
            self.gamma * self.level_factor * by_level,
            shared[-1],
        )


def build_feature_map(
    num_levels: int, num_dense: int, variance: float
) -> KernelFeatureMap:
    """Build the feature map, deriving ``gamma`` from the feature count and the variance over all feature values."""
    gamma = 1 / ((num_levels + num_dense) * variance) if variance > 0 else 1.0
    first, second = np.triu_indices(num_dense)
    factors = np.where(first == second, 1, np.sqrt(2)), np.append(
        np.full(num_dense, np.sqrt(2)), 1
    )
    return KernelFeatureMap(
        gamma,
        first,
        second,
        *factors,
        WeightShape(num_levels, num_dense + 1, len(first) + 1)
    )


def svm_solver(fit: FitSpec) -> Solver[SvmModel]:
    """Minimise half the squared L2 norm of the weights plus ``c`` times the total hinge loss.

    Newton's method needs a smooth loss. The smoothing width is reduced until the resulting
    duality gap is within ``DUALITY_GAP_TOLERANCE``, relative to the loss.
    """
    level_mask = fit.encoding.in_widest
    num_rows, total, sum_squares = yield _pooled_sums
    num_values = num_rows * len(level_mask)
    variance = sum_squares / num_values - (total / num_values) ** 2 if num_values else 0
    feature_map = build_feature_map(level_mask.sum(), np.sum(~level_mask), variance)

    mean_squared_norm = sum_squares / num_rows if sum_squares else 1.0
    shape = feature_map.shape
    loss_fn = partial(
        _loss_terms, feature_map, mean_squared_norm, fit.candidate.loss_weight
    )
    ridge = Ridge(1e-6)
    weights = np.zeros(shape.size)
    weights = FIRST_STEP * ridge.target(
        weights, Terms.from_flat((yield partial(loss_fn, 1.0, weights)), shape)
    )
    for width, tolerance in SMOOTHING_SCHEDULE:
        solution = yield from minimize(
            partial(loss_fn, width), ridge, shape, weights, tolerance
        )
        weights = solution.weights
        if solution.terms.smoothing_gap <= DUALITY_GAP_TOLERANCE * solution.terms.loss:
            break
    return SvmModel(
        fit.encoding, *(param.tolist() for param in feature_map.parameters(weights))
    )


def _pooled_sums(design: DesignMatrix, _: np.ndarray) -> np.ndarray:
    num_active = np.count_nonzero(design.levels >= 0)
    return np.array(
        [
            len(design.x),
            num_active + design.x.sum(),
            num_active + np.square(design.x).sum(),
        ]
    )


def _margins(
    design: DesignMatrix, form: np.ndarray, by_level: np.ndarray, intercept: float
) -> np.ndarray:
    x, dim = design.x, design.x.shape[1]
    level_weights = np.append(by_level, np.zeros(dim + 1)).reshape(-1, dim + 1)[
        design.levels
    ]
    return (
        np.einsum(
            "ij,ij->i", x @ np.reshape(form, (dim, dim)) + level_weights[:, :-1], x
        )
        + level_weights[:, -1]
        + intercept
    )


def _loss_terms(
    products: KernelFeatureMap,
    usual_norm: float,
    c: float,
    width: float,
    weights: np.ndarray,
    design: DesignMatrix,
    y: np.ndarray,
) -> np.ndarray:
    """Return the smoothed hinge loss, gradient, Hessian and duality gap, flattened and scaled by ``c``.

    Pairwise products are materialised only for the Hessian, and only for rows near the margin.
    Outliers get a larger smoothing width because their margins change sharply with each step.
    """
    (levels, x), (gamma, first, second, factor, level_factor, shape) = design, products
    widths = width * np.maximum(
        1, (np.einsum("ij,ij->i", x, x) + (levels >= 0)) / usual_norm
    )
    signs = np.where(y, -1.0, 1.0)
    violation = 1 + signs * _margins(design, *products.parameters(weights))
    loss, slope, curvature = softplus(violation / widths)
    grad_terms = np.vstack([x.T, np.ones(len(x))]) * (signs * slope)
    level_grad = (
        np.transpose(
            [np.bincount(levels + 1, term, shape.levels + 1)[1:] for term in grad_terms]
        )
        * level_factor
    )
    gradient = np.append(
        gamma * np.append(level_grad, factor * (grad_terms @ x)[first, second]),
        signs @ slope,
    )

    hessian = Hessian.zeros(shape)
    near_margin = np.flatnonzero(curvature > NEGLIGIBLE_CURVATURE)
    for rows in np.array_split(
        near_margin, 1 + len(near_margin) * shape.shared // PRODUCTS_PER_BLOCK
    ):
        sqrt_curvature = np.sqrt(curvature[rows] / widths[rows])
        scaled = (
            np.vstack([x[rows].T, np.ones(len(rows))]) * np.sqrt(gamma * sqrt_curvature)
        ).astype(np.float32, order="C")
        features = np.empty((shape.shared, len(rows)), np.float32)
        np.multiply(scaled[first], scaled[second], out=features[:-1])
        features[-1] = sqrt_curvature
        hessian.add_rows(levels[rows], (scaled * scaled[-1]).T, features.T)
    per_level = level_factor
    shared = np.append(factor, 1)
    hessian = Hessian(
        *map(
            np.multiply,
            hessian,
            (
                np.outer(per_level, per_level),
                np.outer(per_level, shared),
                np.outer(shared, shared),
            ),
        )
    )
    duality_gap = np.maximum(violation, 0).sum() - slope @ violation
    return c * Terms(widths @ loss, gradient, hessian, duality_gap).flat()
