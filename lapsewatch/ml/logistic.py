"""Logistic regression with an L1 penalty."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from lapsewatch.functions.numbers import sigmoid
from lapsewatch.functions.sql import nested_literal, double_literal
from lapsewatch.ml.base import FitSpec, RiskModel
from lapsewatch.ml.encoding import DesignMatrix, Encoding
from lapsewatch.ml.newton import Hessian, Lasso, WeightShape, Terms, minimize, softplus
from lapsewatch.ml.preprocessing import UNSCALED
from lapsewatch.ml.scans import Solver

TOLERANCE = 1e-7


@dataclass(frozen=True)
class LogisticModel(RiskModel):
    """A weight per encoded input. Scoring stays in built-in functions.

    ``objective`` is the minimised quantity, if the weights were fitted. ``decimals`` cuts the
    margin short, so that shoppers whose margins are equal on paper tie exactly.
    """

    family = "logistic"
    weights: list[float]
    intercept: float
    objective: float | None = None
    decimals: int | None = None

    @classmethod
    def over_raw_columns(
        cls, intercept: float, weights: Mapping[str, float], decimals: int | None = None
    ) -> "LogisticModel":
        """A model with given weights on unscaled numeric columns."""
        return cls(
            Encoding({}, dict.fromkeys(weights, UNSCALED)),
            list(weights.values()),
            intercept,
            None,
            decimals,
        )

    def margins(self, design: DesignMatrix) -> np.ndarray:
        """The log-odds of decline of encoded rows inside a task."""
        weights = np.array(self.weights)
        in_widest = self.encoding.in_widest
        return (
            np.append(weights[in_widest], 0)[design.levels]
            + design.x @ weights[~in_widest]
            + self.intercept
        )

    def transform(self, df: DataFrame) -> DataFrame:
        encoding = self.encoding
        first = len(self.weights) - len(self.encoding.scalings)
        by_code = nested_literal([0, *self.weights[:first]], "array<double>")
        lookups = [
            by_code[col("_codes")[place] + 1] for place in range(len(encoding.levels))
        ]
        scaled = (scaling.sql(name) for name, scaling in encoding.scalings.items())
        products = [
            f"{double_literal(weight)} * {value}"
            for weight, value in zip(self.weights[first:], scaled)
        ]
        margin = sum(
            lookups, expr(" + ".join([double_literal(self.intercept), *products]))
        )
        margin = margin if self.decimals is None else F.round(margin, self.decimals)
        scored = encoding.with_codes(df).withColumn("margin", margin).drop("_codes")
        return scored.withColumn("risk", sigmoid(col("margin")))


def logistic_solver(fit: FitSpec) -> Solver[LogisticModel]:
    """Minimise the sum of absolute weights plus ``c`` times the summed log loss.

    The intercept is not penalised.
    """
    in_widest = fit.encoding.in_widest
    shape = WeightShape(in_widest.sum(), 1, np.sum(~in_widest) + 1)
    terms = partial(_loss_terms, shape, fit.candidate.loss_weight)
    best = yield from minimize(
        terms, Lasso(1e-10), shape, np.zeros(shape.size), TOLERANCE
    )
    weights = np.empty(len(in_widest))
    weights[in_widest], weights[~in_widest] = np.split(
        best.weights[:-1], [shape.levels]
    )
    return LogisticModel(
        fit.encoding, weights.tolist(), float(best.weights[-1]), best.objective
    )


def _loss_terms(
    shape: WeightShape,
    c: float,
    weights: np.ndarray,
    design: DesignMatrix,
    y: np.ndarray,
) -> np.ndarray:
    (levels, x), (by_level, shared), signs = (
        design,
        shape.split(weights),
        np.where(y, -1.0, 1.0),
    )
    loss, slope, curvature = softplus(
        signs * (np.append(by_level, 0)[levels] + x @ shared[:-1] + shared[-1])
    )
    slope *= signs
    gradient = np.concatenate(
        [np.bincount(levels + 1, slope, shape.levels + 1)[1:], slope @ x, [slope.sum()]]
    )
    weighted = np.empty((len(x), shape.shared), order="F")
    hessian = Hessian.zeros(shape)
    weighted[:, -1] = np.sqrt(curvature)
    np.multiply(x, weighted[:, -1:], out=weighted[:, :-1])
    hessian.add_rows(levels, weighted[:, -1:], weighted)
    return c * Terms(loss.sum(), gradient, hessian).flat()
