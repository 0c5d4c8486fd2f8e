"""Tests for the iterative connected components and linear system solvers."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.solvers import ConvergenceError
from cartwheel.solvers.components import connected_components
from cartwheel.solvers.linear import solve_system
from tests.support import assert_rows_equal, collect_sorted_tuples


def test_chain_and_star_graphs_each_form_one_component(spark):
    chain_edges = [(node, node + 1) for node in range(300)]
    star_edges = [(1_000, node) for node in range(1_001, 1_200)]
    edges_df = spark.createDataFrame(
        [*chain_edges, *star_edges, *star_edges, (5_000, 5_000)], "a int, b int"
    )
    nodes_by_component = connected_components(edges_df).groupBy("component")
    actual_df = nodes_by_component.agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert collect_sorted_tuples(actual_df, "nodes") == [
        (list(range(301)),),
        (list(range(1_000, 1_200)),),
    ]


WEIGHTS = np.array(
    [[0, 1, 2, 0], [1, 0, 3, 0], [2, 3, 0, 0], [0, 0, 0, 0]], dtype=float
)
EQUATIONS = [(0, 4.0, 1.0), (1, 5.0, -2.0), (2, 6.0, 0.0), (3, 2.0, 3.0)]


@pytest.fixture
def solve(spark):
    entries = [
        (*index, float(weight)) for index, weight in np.ndenumerate(WEIGHTS) if weight
    ]
    matrix_df = spark.createDataFrame(entries, "id int, other int, weight double")
    equations_df = spark.createDataFrame(
        EQUATIONS, "id int, diagonal double, target double"
    )

    def compute_coupling(values_df):
        return matrix_df.join(values_df, "id").select(
            "other", F.col("weight") * F.col("value")
        )

    return lambda **options: solve_system(
        equations_df, compute_coupling, tolerance=1e-9, **options
    )


def test_solution_matches_direct_solver(solve):
    _, diagonal, target = zip(*EQUATIONS)
    assert_rows_equal(
        solve(), list(enumerate(np.linalg.solve(np.diag(diagonal) - WEIGHTS, target)))
    )


def test_solver_raises_when_not_converged(solve):
    with pytest.raises(ConvergenceError):
        solve(max_iterations=2)
