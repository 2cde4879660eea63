"""Distributed solver for sparse linear systems with one unknown per graph node.

Uses the conjugate gradient method with Jacobi (diagonal) preconditioning, in the form of Chronopoulos and Gear
(1989), which needs one pass over the edges per iteration. Each iteration collects only three scalars to the driver.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tastegrid.scale.scratch import materialize_measured, release

_STATE_COLUMNS = ["diagonal", "solution", "residual", "direction", "direction_image"]

logger = logging.getLogger(__name__)


def solve(
    equations: DataFrame,
    coupling: Callable[[DataFrame], DataFrame],
    tolerance: float,
    max_iterations: int = 2000,
) -> DataFrame:
    """Solve `diagonal * x - coupling(x) = target` and return x as rows of `key` and `value`.

    `equations` has one row of `key`, `diagonal` and `target` per unknown. `coupling` maps a vector of
    `key` and `value` to rows with the same schema, which are summed per key. The system must be symmetric
    and positive definite. Iteration stops once no residual exceeds `tolerance` times its diagonal.
    """
    state = equations.selectExpr(
        "key",
        "double(diagonal) AS diagonal",
        "0D AS solution",
        "double(target) AS residual",
        "0D AS direction",
        "0D AS direction_image",
    )
    squared_norm = float("inf")
    alpha = 1.0
    previous_checkpoint = None
    for iteration in range(max_iterations):
        checkpoint, metrics = materialize_measured(
            _with_residual_product(state, coupling),
            size=expr("sum(residual * residual / diagonal)"),
            curvature=expr("sum(residual_image * residual / diagonal)"),
            worst=expr("coalesce(max(abs(residual / diagonal)), 0)"),
        )
        logger.info(
            "solver iteration %d: worst residual %.3g", iteration, metrics["worst"]
        )
        if previous_checkpoint is not None:
            release(previous_checkpoint)
        if metrics["worst"] <= tolerance:
            return checkpoint.selectExpr("key", "solution AS value")
        beta = metrics["size"] / squared_norm
        squared_norm = metrics["size"]
        alpha = squared_norm / (metrics["curvature"] - beta * squared_norm / alpha)
        state = _advance_state(checkpoint, beta, alpha)
        previous_checkpoint = checkpoint
    raise RuntimeError(
        f"the linear system did not converge in {max_iterations} iterations"
    )


def _with_residual_product(
    state: DataFrame, coupling: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add `residual_image`, the system matrix times the scaled residual. Uses a union and a sum to avoid a join."""
    coupling_terms = coupling(state.selectExpr("key", "residual / diagonal AS value"))
    return (
        state.unionByName(coupling_terms, allowMissingColumns=True)
        .groupBy("key")
        .agg(*(expr(f"sum({name}) AS {name}") for name in (*_STATE_COLUMNS, "value")))
        .selectExpr(
            "key", *_STATE_COLUMNS, "residual - coalesce(value, 0) AS residual_image"
        )
    )


def _advance_state(state: DataFrame, beta: float, alpha: float) -> DataFrame:
    direction = f"(residual / diagonal + {beta}D * direction)"
    direction_image = f"(residual_image + {beta}D * direction_image)"
    return state.selectExpr(
        "key",
        "diagonal",
        f"solution + {alpha}D * {direction} AS solution",
        f"residual - {alpha}D * {direction_image} AS residual",
        f"{direction} AS direction",
        f"{direction_image} AS direction_image",
    )
