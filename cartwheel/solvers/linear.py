"""Matrix-free solver for large, sparse linear systems."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.solvers import ConvergenceError
from cartwheel.workspace import materialize_with_metrics


def solve_system(
    equations: DataFrame,
    matvec: Callable[[DataFrame], DataFrame],
    tolerance: float,
    max_iterations: int = 500,
) -> DataFrame:
    """Solve the positive definite system ``(D - C) x = t``; return ``id`` and ``solution``.

    ``equations`` has one row per ``id``, with its entry of the ``diagonal`` D and its ``target`` t.
    ``matvec`` multiplies a vector by the symmetric matrix C: it takes rows of ``id`` and ``value``
    and returns (id, term) rows, which the solver sums by id.

    Uses the Chronopoulos and Gear (1989) variant of preconditioned conjugate gradients, which needs
    one Spark action per iteration. Stops when the maximum absolute residual is at most
    ``tolerance``.
    """
    diagonal = F.col("diagonal")
    residual = F.col("residual")
    image = F.col("image")
    solution, direction, direction_image = map(
        F.col, ("solution", "direction", "direction_image")
    )
    precond_residual = residual / diagonal
    state = equations.select(
        "id", "diagonal", F.col("target").alias("residual")
    ).withColumns(
        dict.fromkeys(("solution", "direction", "direction_image"), F.lit(0.0))
    )
    state_cols = state.columns
    # Combine each unknown's state row and its terms in one aggregation to avoid a join.
    agg_exprs = [F.max(name).alias(name) for name in state_cols[1:]]
    agg_exprs.append((F.max(residual) - F.zeroifnull(F.sum("term"))).alias("image"))
    metric_exprs = {
        "size": F.sum(residual * precond_residual),
        "curvature": F.sum(image * precond_residual),
        "worst": F.zeroifnull(F.max(F.abs(residual))),
    }
    alpha = previous_gamma = None
    for _ in range(max_iterations):
        terms = matvec(state.select("id", precond_residual.alias("value"))).toDF(
            "id", "term"
        )
        state = (
            state.unionByName(terms, allowMissingColumns=True)
            .groupBy("id")
            .agg(*agg_exprs)
        )
        state, metrics = materialize_with_metrics(state, "iteration", **metric_exprs)
        if metrics["worst"] <= tolerance:
            return state.select("id", "solution")
        gamma = metrics["size"]
        curvature = metrics["curvature"]
        beta = gamma / previous_gamma if alpha else 0.0
        alpha = gamma / (curvature - beta * gamma / alpha if alpha else curvature)
        previous_gamma = gamma
        next_direction = precond_residual + beta * direction
        next_direction_image = image + beta * direction_image
        updates = [
            residual - alpha * next_direction_image,
            solution + alpha * next_direction,
            next_direction,
            next_direction_image,
        ]
        state = state.select("id", diagonal, *updates).toDF(*state_cols)
    raise ConvergenceError(f"An equation is still off by more than {tolerance}")
