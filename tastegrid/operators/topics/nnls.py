"""Batched NumPy solver for the small non-negative least squares (NNLS) problems in topic model tasks."""

import numpy as np

from tastegrid.scale.convergence import iterate_with_limit

# Limits memory per batch, since the solver allocates a square matrix per row.
_MAX_CELLS_PER_BATCH = 2**22

# Tolerance for the KKT optimality conditions, relative to the row's largest absolute target.
_TOLERANCE = 1e-12

_MAX_SWAPS_PER_TOPIC = 100


def solve_nonnegative(gram: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """For each row t of `targets`, return the w >= 0 that minimises `w @ gram @ w / 2 - t @ w`.

    `gram` must be positive definite. Block principal pivoting (Kim and Park, 2011) finds the exact
    minimiser, and a row's result does not depend on the other rows of the batch.
    """
    solutions = np.zeros_like(targets)
    batch_size = max(1, _MAX_CELLS_PER_BATCH // max(1, gram.size))
    active_rows = np.flatnonzero((targets > 0).any(axis=1))
    for start in range(0, len(active_rows), batch_size):
        rows = active_rows[start : start + batch_size]
        solutions[rows] = _solve_by_block_pivoting(gram, targets[rows])
    return solutions


def _solve_by_block_pivoting(gram: np.ndarray, targets: np.ndarray) -> np.ndarray:
    solutions = np.empty_like(targets)
    rows = np.arange(len(targets))
    free = targets > 0
    min_violations = np.full(len(targets), len(gram) + 1)
    for _ in iterate_with_limit(
        "non-negative least squares", _MAX_SWAPS_PER_TOPIC * len(gram)
    ):
        candidate = _solve_free_variables(gram, targets, free)
        solutions[rows] = np.maximum(candidate, 0)
        gradient = np.einsum("ij,nj->ni", gram, candidate) - targets
        threshold = -_TOLERANCE * np.abs(targets).max(axis=1, keepdims=True)
        infeasible = np.where(free, candidate * gram.diagonal(), gradient) < threshold
        violations = infeasible.sum(axis=1)
        # Swapping every infeasible variable is fast but can cycle. Swapping only the first guarantees termination.
        first_infeasible = infeasible & (infeasible.cumsum(axis=1) == 1)
        free = free ^ np.where(
            (violations < min_violations)[:, None], infeasible, first_infeasible
        )
        min_violations = np.minimum(min_violations, violations)
        rows, targets, free, min_violations = (
            arr[violations > 0] for arr in (rows, targets, free, min_violations)
        )
        if not len(rows):
            break
    return solutions


def _solve_free_variables(
    gram: np.ndarray, targets: np.ndarray, free: np.ndarray
) -> np.ndarray:
    """Solve for each row's free variables with the rest fixed at 0. Rows with the same free set share an inverse.

    Nearly identical topics make the system ill-conditioned, and rounding error in the inverse would make pivoting
    cycle forever. Rows with a residual above tolerance are re-solved by Gaussian elimination, which removes it.
    """
    packed = np.ascontiguousarray(np.packbits(free, axis=1))
    _, unique_rows, pattern_ids = np.unique(
        packed.view(f"S{packed.shape[1]}").ravel(),
        return_index=True,
        return_inverse=True,
    )
    both_free = free[unique_rows, :, None] & free[unique_rows, None, :]
    systems = np.where(both_free, gram, np.eye(len(gram)))
    candidate = np.einsum(
        "nij,nj->ni", (np.linalg.inv(systems) * both_free)[pattern_ids], targets
    )
    residuals = np.abs(np.einsum("ij,nj->ni", gram, candidate) - targets) * free
    inexact = residuals.max(axis=1) > _TOLERANCE * np.abs(targets).max(axis=1)
    candidate[inexact] = np.linalg.solve(
        systems[pattern_ids[inexact]], (targets * free)[inexact, :, None]
    )[:, :, 0]
    return candidate
