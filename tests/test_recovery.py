"""Tests that multi-step jobs recover from repeated executor loss."""

from __future__ import annotations

import threading

import pytest

from cartwheel.catalog import get_all_queries
from cartwheel.statements import load_statement
from tests.support import assert_matches_sql

EXECUTOR_LOSS_INTERVAL_SECONDS = 2


def simulate_executor_loss(spark) -> None:
    """Unregister all shuffle outputs and remove all cached blocks."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.fixture
def unreliable_executors(spark):
    stop_event = threading.Event()

    def inject_faults():
        interval_seconds = EXECUTOR_LOSS_INTERVAL_SECONDS
        while not stop_event.wait(interval_seconds):
            simulate_executor_loss(spark)
            interval_seconds *= 1.5

    fault_injector = threading.Thread(target=inject_faults)
    fault_injector.start()
    yield
    stop_event.set()
    fault_injector.join()


@pytest.mark.parametrize(
    "name", ["order_status_history", "frequent_category_sets", "buyer_rfm"]
)
def test_results_are_correct_despite_executor_loss(
    spark, sample_dir, many_partitions, unreliable_executors, name, side_by_side
):
    def check(name):
        result_df = get_all_queries()[name](spark, sample_dir)
        for _ in range(2):
            assert_matches_sql(result_df, load_statement(name), sample_dir)
            simulate_executor_loss(spark)

    side_by_side(check)
