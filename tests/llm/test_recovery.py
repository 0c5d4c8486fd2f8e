"""Tests that multi-stage operators recover from repeated loss of executor data."""

from __future__ import annotations

import pytest

from cartwheel.llm import queries
from tests import test_recovery as recovery
from tests.support import get_sample_dir, collect_sorted_tuples

unreliable_executors = recovery.unreliable_executors


@pytest.mark.parametrize(
    "name",
    [
        "near_duplicate_groups",
        "stored_tokens",
        "repeated_span_removal",
        "benchmark_overlap",
    ],
)
def test_results_are_unchanged_after_executor_loss(spark, request, name):
    query = getattr(queries, name)
    data_dir = get_sample_dir("sf0.001")
    expected = collect_sorted_tuples(query(spark, data_dir))
    request.getfixturevalue("unreliable_executors")
    result_df = query(spark, data_dir)
    for _ in range(2):
        assert collect_sorted_tuples(result_df) == expected
        recovery.simulate_executor_loss(spark)
