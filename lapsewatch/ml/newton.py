"""Newton's method for penalised linear classifiers.

On a cluster, training cost is dominated by data scans. The Hessian can be aggregated in the same
scan as the gradient, so Newton's method needs 5-12 scans, shared by all models in a search,
whereas the ``pyspark.ml`` solvers need 20-100 per model. The levels of a categorical column are
mutually exclusive, so the Hessian's size is linear in the number of levels of the
highest-cardinality column. The same solver and stopping criterion therefore work at any cardinality.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from lapsewatch.ml.scans import Solver

MAX_SCANS = 200
SUFFICIENT_DECREASE = 1e-4
SMALLEST_STEP = 1e-9


class WeightShape(NamedTuple):
    """Layout of the weight vector.

    Each of the highest-cardinality column's ``levels`` has ``own`` weights. These are followed by
    ``shared`` weights, the last of which is the intercept.
    """

    levels: int
    own: int
    shared: int

    @property
    def size(self) -> int:
        return self.levels * self.own + self.shared

    def split(self, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split a vector into its per-level part (one row per level) and its shared part."""
        return (
            vector[: -self.shared].reshape(self.levels, self.own),
            vector[-self.shared :],
        )


class Hessian(NamedTuple):
    """A symmetric block-arrowhead matrix, with zeros between different levels.

    ``blocks`` holds the per-level diagonal blocks, ``edges`` the level-by-shared blocks, and
    ``corner`` the shared-by-shared block.
    """

    blocks: np.ndarray
    edges: np.ndarray
    corner: np.ndarray

    @classmethod
    def zeros(cls, shape: WeightShape) -> "Hessian":
        return cls(
            np.zeros((*shape[:2], shape.own)),
            np.zeros(shape),
            np.zeros((shape.shared, shape.shared)),
        )

    def add_rows(
        self, levels: np.ndarray, level_x: np.ndarray, shared_x: np.ndarray
    ) -> None:
        """Accumulate row outer products in place. Rows must be sorted by level; level -1 has no per-level weights."""
        self.corner[:] += shared_x.T @ shared_x
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(levels, prepend=-1)), len(levels)]
        ):
            self.blocks[levels[start]] += level_x[start:stop].T @ level_x[start:stop]
            self.edges[levels[start]] += level_x[start:stop].T @ shared_x[start:stop]

    def damped(self, damping: float, diagonal_shift: np.ndarray) -> "Hessian":
        """Return a copy with ``damping * (diagonal + 1) + diagonal_shift`` added to the diagonal."""

        def damp_diagonal(matrices: np.ndarray, shift: np.ndarray) -> np.ndarray:
            return matrices + np.eye(matrices.shape[-1]) * (
                damping * (matrices + 1) + shift[..., None]
            )

        level_shift, shared_shift = WeightShape(*self.edges.shape).split(diagonal_shift)
        return Hessian(
            damp_diagonal(self.blocks, level_shift),
            self.edges,
            damp_diagonal(self.corner, shared_shift),
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        level_part, shared_part = WeightShape(*self.edges.shape).split(vector)
        level_product = (
            np.einsum("lij,lj->li", self.blocks, level_part) + self.edges @ shared_part
        )
        return np.append(
            level_product,
            np.tensordot(level_part, self.edges) + self.corner @ shared_part,
        )

    def solve(self, rhs: np.ndarray, free_mask: np.ndarray) -> np.ndarray:
        """Solve for the weights in ``free_mask`` via the Schur complement of the level blocks, fixing the rest at zero."""
        shape = WeightShape(*self.edges.shape)
        (level_rhs, shared_rhs), (level_mask, shared_mask) = shape.split(
            rhs * free_mask
        ), shape.split(free_mask)
        blocks = np.where(
            level_mask[:, :, None] & level_mask[:, None], self.blocks, np.eye(shape.own)
        )
        corner = np.where(
            shared_mask[:, None] & shared_mask, self.corner, np.eye(shape.shared)
        )
        edges = self.edges * (level_mask[:, :, None] & shared_mask)
        block_solutions = np.linalg.inv(blocks) @ np.dstack([edges, level_rhs])
        schur_system = np.column_stack([corner, shared_rhs]) - np.tensordot(
            edges, block_solutions, ((0, 1), (0, 1))
        )
        shared_solution = np.linalg.solve(schur_system[:, :-1], schur_system[:, -1])
        return np.append(
            block_solutions[..., -1] - block_solutions[..., :-1] @ shared_solution,
            shared_solution,
        )


class Terms(NamedTuple):
    """The loss, gradient and Hessian, summed over rows."""

    loss: float
    gradient: np.ndarray
    hessian: Hessian
    smoothing_gap: float = 0.0

    def flat(self) -> np.ndarray:
        return np.concatenate(
            [
                [self.loss, self.smoothing_gap],
                self.gradient,
                *map(np.ravel, self.hessian),
            ]
        )

    @classmethod
    def from_flat(cls, flat: np.ndarray, shape: WeightShape) -> "Terms":
        zero_hessian = Hessian.zeros(shape)
        (loss, gap), gradient, *parts = np.split(
            flat,
            np.cumsum(
                [2, shape.size, zero_hessian.blocks.size, zero_hessian.edges.size]
            ),
        )
        hessian = Hessian(
            *(
                part.reshape(template.shape)
                for part, template in zip(parts, zero_hessian)
            )
        )
        return cls(float(loss), gradient, hessian, float(gap))


class Optimum(NamedTuple):
    """The best weights found so far, with their penalised objective value and loss terms."""

    weights: np.ndarray
    objective: float
    terms: Terms


def softplus(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute ``ln(1 + exp(v))`` and its first two derivatives without overflow."""
    exp_neg_abs = np.exp(-np.abs(values))
    sigmoid_abs = 1 / (1 + exp_neg_abs)
    derivative = np.where(values > 0, sigmoid_abs, exp_neg_abs * sigmoid_abs)
    return (
        np.maximum(values, 0) + np.log1p(exp_neg_abs),
        derivative,
        exp_neg_abs * sigmoid_abs**2,
    )


@dataclass(frozen=True)
class Ridge:
    """L2 penalty: half the squared norm of the weights. ``damping`` compensates for error in the Hessian."""

    damping: float

    def value(self, weights: np.ndarray) -> float:
        return float(weights[:-1] @ weights[:-1]) / 2

    def target(self, weights: np.ndarray, terms: Terms) -> np.ndarray:
        """Return the weights that minimise the penalised quadratic approximation of the loss."""
        penalty_mask = np.append(np.ones(len(weights) - 1), 0)
        hessian = terms.hessian.damped(self.damping, penalty_mask)
        return weights - hessian.solve(
            terms.gradient + penalty_mask * weights, np.ones(len(weights), bool)
        )


@dataclass(frozen=True)
class Lasso:
    """L1 penalty: the sum of absolute weights. ``damping`` keeps steps finite when features are collinear."""

    damping: float

    def value(self, weights: np.ndarray) -> float:
        return float(np.abs(weights[:-1]).sum())

    def target(self, weights: np.ndarray, terms: Terms) -> np.ndarray:
        """Minimise the penalised quadratic approximation of the loss with an active-set method.

        With fixed signs, the problem is a linear system. Weights that would change sign are set to
        zero: all at once if that gives a lower objective, otherwise only the first to reach zero. Once
        no signs change, zero weights whose gradient magnitude exceeds the penalty enter the active set.
        """
        hessian = terms.hessian.damped(self.damping, np.zeros(len(weights)))
        rhs = hessian.times(weights) - terms.gradient

        def approximate_objective(point: np.ndarray) -> float:
            return point @ (hessian.times(point) / 2 - rhs) + self.value(point)

        point, signs = weights, np.append(np.sign(weights[:-1]), 0)
        for _ in range(10 * len(weights)):
            free_mask = np.append(signs[:-1] != 0, True)
            solution = hessian.solve(rhs - signs, free_mask)
            if (crossings := np.flatnonzero(solution * signs < 0)).size:
                step_sizes = point[crossings] / (point[crossings] - solution[crossings])
                point = point + step_sizes.min() * (solution - point)
                solution[crossings] = 0
                first_crossings = crossings[step_sizes == step_sizes.min()]
                point, zero_indices = (
                    (solution, crossings)
                    if approximate_objective(solution) < approximate_objective(point)
                    else (point, first_crossings)
                )
                point[zero_indices] = signs[zero_indices] = 0
                continue
            point, gradient = solution, np.where(
                free_mask, 0, hessian.times(solution) - rhs
            )
            kkt_violations = np.abs(gradient) > 1 + 1e-6
            if not kkt_violations.any():
                break
            signs[kkt_violations] = -np.sign(gradient[kkt_violations])
        return point


def minimize(
    loss_fn: Callable[..., np.ndarray],
    penalty: Ridge | Lasso,
    shape: WeightShape,
    initial_weights: np.ndarray,
    tolerance: float,
) -> Solver[Optimum]:
    """Take Newton steps until the predicted relative decrease in the objective is within ``tolerance``.

    ``loss_fn(weights, x, y)`` returns a batch's flattened :class:`Terms`. Steps that fail the Armijo
    condition are shortened by a backtracking line search with quadratic interpolation.
    """

    def evaluate(weights: np.ndarray) -> Solver[Optimum]:
        terms = Terms.from_flat((yield partial(loss_fn, weights)), shape)
        return Optimum(weights, terms.loss + penalty.value(weights), terms)

    best, step_size = (yield from evaluate(initial_weights)), None
    for _ in range(MAX_SCANS):
        if step_size is None:
            target = penalty.target(best.weights, best.terms)
            direction, step_size = target - best.weights, 1.0
            predicted_decrease = (
                penalty.value(best.weights)
                - penalty.value(target)
                - best.terms.gradient @ direction
            )
        if (
            predicted_decrease <= tolerance * max(best.objective, 1.0)
            or step_size < SMALLEST_STEP
        ):
            return best
        trial = yield from evaluate(best.weights + step_size * direction)
        actual_decrease = best.objective - trial.objective
        if actual_decrease >= SUFFICIENT_DECREASE * step_size * predicted_decrease:
            best, step_size = trial, None
        else:
            step_size *= np.clip(
                step_size
                * predicted_decrease
                / (2 * (step_size * predicted_decrease - actual_decrease)),
                0.1,
                0.5,
            )
    raise RuntimeError(f"The fit did not converge in {MAX_SCANS} scans.")
