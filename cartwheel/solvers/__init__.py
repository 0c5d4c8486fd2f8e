"""Iterative algorithms on DataFrames.

Each iteration is materialized, so losing an executor requires recomputing at most one iteration.
"""


class ConvergenceError(RuntimeError):
    """Raised when an iterative algorithm fails to converge. No partial result is returned."""
