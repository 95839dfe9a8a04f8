"""Batched Newton's method for many small convex problems that share each pass over the data."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from riskloom.arrays import row_chunks, sigmoid

MAX_PASSES = 60
SINGULARITY_TOLERANCE = 1e-12

# Maps signed margins (positive if correctly classified) to the loss, its negative gradient and its second derivative.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


class Solution(NamedTuple):
    """The coefficients of each problem, and whether it converged to a unique finite optimum."""

    coefficients: np.ndarray
    converged: np.ndarray


def log_loss(margin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    error_prob = sigmoid(-margin)
    return np.logaddexp(0, -margin), error_prob, error_prob * (1 - error_prob)


def squared_hinge(margin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hinge = np.maximum(1 - margin, 0)
    return hinge**2, 2 * hinge, 2.0 * (hinge > 0)


def sums_width(coefficient_ct: int) -> int:
    """Return the number of values per problem in `loss_sums`: the loss, gradient and upper triangle of the Hessian."""
    return 1 + coefficient_ct + coefficient_ct * (coefficient_ct + 1) // 2


def loss_sums(
    loss_fn: Loss,
    x: np.ndarray,
    label: np.ndarray,
    weights: np.ndarray,
    coefficients: np.ndarray,
) -> np.ndarray:
    """Sum each problem's weighted loss, gradient and Hessian over a batch of rows.

    `label` is 0 or 1, and `weights` has one row per problem.
    """
    sign = 2.0 * label - 1
    triu_rows, triu_cols = np.triu_indices(x.shape[1])
    sums = np.zeros((len(coefficients), sums_width(x.shape[1])))
    for chunk in row_chunks(len(x), max(len(triu_rows), len(coefficients)) // 2):
        signed_x = x[chunk] * sign[chunk, None]
        chunk_weights = weights[:, chunk]
        loss, neg_gradient, curvature = loss_fn(coefficients @ signed_x.T)
        sums[:, 0] += (chunk_weights * loss).sum(axis=1)
        sums[:, 1 : 1 + x.shape[1]] -= (chunk_weights * neg_gradient) @ signed_x
        sums[:, 1 + x.shape[1] :] += (chunk_weights * curvature) @ (
            signed_x[:, triu_rows] * signed_x[:, triu_cols]
        )
    return sums


def minimise(
    evaluate: Callable[[np.ndarray, np.ndarray], np.ndarray],
    start: np.ndarray,
    ridge: np.ndarray | float = 0.0,
    tolerance: float = 1e-7,
) -> Solution:
    """Minimise each problem's loss plus an L2 penalty of `ridge` times half its squared coefficients.

    `evaluate(problems, coefficients)` makes one pass over the data and returns the `loss_sums` of the listed
    problems. A step that increases the objective is halved. A problem fails to converge if its Hessian is singular,
    as with collinear features, or if its steps never shrink, as with separable classes.
    """
    problem_ct, coefficient_ct = start.shape
    ridge = np.broadcast_to(ridge, start.shape)
    coefficients = start.astype(float)
    step = np.zeros(start.shape)
    best_objective = np.full(problem_ct, np.inf)
    converged = np.zeros(problem_ct, bool)
    active_problems = np.arange(problem_ct)
    for _ in range(MAX_PASSES):
        if not len(active_problems):
            break
        candidates = coefficients[active_problems] + step[active_problems]
        sums = evaluate(active_problems, candidates)
        objective = (
            sums[:, 0] + (ridge[active_problems] * candidates**2).sum(axis=1) / 2
        )
        improved = objective <= best_objective[active_problems] * (1 + 1e-10)
        rejected = active_problems[~improved]
        accepted = active_problems[improved]
        step[rejected] /= 2
        coefficients[accepted], best_objective[accepted] = (
            candidates[improved],
            objective[improved],
        )

        gradient = (
            sums[improved, 1 : 1 + coefficient_ct]
            + ridge[accepted] * coefficients[accepted]
        )
        hessian = _unpack_symmetric(
            sums[improved, 1 + coefficient_ct :], coefficient_ct
        ) + ridge[accepted, :, None] * np.eye(coefficient_ct)
        solvable = ridge[accepted].all(axis=1)
        eigenvalues = np.linalg.eigvalsh(hessian[~solvable])
        solvable[~solvable] = eigenvalues[:, 0] > SINGULARITY_TOLERANCE * np.maximum(
            eigenvalues[:, -1], 1
        )
        accepted = accepted[solvable]
        step[accepted] = -np.linalg.solve(
            hessian[solvable], gradient[solvable, :, None]
        )[:, :, 0]

        within_tol = np.abs(step[accepted]).max(axis=1) <= tolerance * (
            1 + np.abs(coefficients[accepted]).max(axis=1)
        )
        converged[accepted[within_tol]] = True
        coefficients[accepted[within_tol]] += step[accepted[within_tol]]
        active_problems = np.union1d(rejected, accepted[~within_tol])
    return Solution(coefficients, converged)


def _unpack_symmetric(upper_triangles: np.ndarray, size: int) -> np.ndarray:
    triu_rows, triu_cols = np.triu_indices(size)
    matrices = np.empty((len(upper_triangles), size, size))
    matrices[:, triu_rows, triu_cols] = matrices[:, triu_cols, triu_rows] = (
        upper_triangles
    )
    return matrices
