"""Tests for the skew-handling utilities that spread a hot key across tasks."""

from __future__ import annotations

import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cartwheel.skew import running
from cartwheel.skew.expansion import explode_range
from cartwheel.skew.joins import lookup
from cartwheel.skew.quantiles import cumulative_distribution, median, percentile
from tests.support import assert_rows_equal, collect_sorted_tuples


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame where 50% of the keys are 'hot' and 10% are null."""
    return spark.range(4_000, numPartitions=8).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 5 > 0 THEN string(id % 301) END AS key",
        "id",
        "pmod(hash(id), 1000) AS value",
    )


def compute_largest_task_share(df) -> float:
    rows = collect_sorted_tuples(df.withColumn("task", F.spark_partition_id()))
    partition_ids = [row[-1] for row in rows]
    return partition_ids.count(statistics.mode(partition_ids)) / len(partition_ids)


@pytest.mark.parametrize("group", [["key"], []])
def test_running_measures_match_builtin_window_functions(
    lopsided, many_partitions, group
):
    value = F.col("value")
    order_by = [F.desc("value"), "id"]
    actual_df = running.with_window_measures(
        lopsided,
        group,
        order_by,
        number=running.row_number(),
        so_far=running.running_sum(value),
        least=running.running_min(F.col("id")),
        total=running.group_sum(value),
        before=running.previous_row("id"),
    ).withColumn("before", F.col("before.id"))
    group_window = Window.partitionBy(*group)
    ordered_window = group_window.orderBy(*order_by)
    expected_df = lopsided.withColumns(
        {
            "number": F.row_number().over(ordered_window),
            "so_far": F.sum(value).over(ordered_window),
            "least": F.min("id").over(ordered_window),
            "total": F.sum(value).over(group_window),
            "before": F.lag("id").over(ordered_window),
        }
    )
    assert_rows_equal(actual_df, collect_sorted_tuples(expected_df))
    assert compute_largest_task_share(actual_df) < 0.25


def test_quantiles_are_exact(lopsided, many_partitions):
    groups = collect_sorted_tuples(
        lopsided.groupBy("key").agg(F.sort_array(F.collect_list("value")))
    )
    expected = [
        (key, float(statistics.median(values)), values[-(-len(values) * 9 // 10) - 1])
        for key, values in groups
    ]
    grouped_distribution = cumulative_distribution(lopsided, ["key"], "value").groupBy(
        "key"
    )
    assert_rows_equal(
        grouped_distribution.agg(median("value"), percentile("value", 90)), expected
    )


def test_lookup_on_aggregate_splits_skewed_partitions_without_broadcast(
    lopsided, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    actual_df = lookup(lopsided, lopsided.groupBy("key").count(), "key")
    expected_df = lopsided.withColumn(
        "count", F.count("id").over(Window.partitionBy("key"))
    )
    assert_rows_equal(actual_df, collect_sorted_tuples(expected_df))
    assert compute_largest_task_share(actual_df) < 0.25


def test_explode_range_distributes_rows_across_tasks(spark):
    upper_bounds = [None, 0, 1, 10_000, 250_001]
    bounds_df = spark.createDataFrame([(bound,) for bound in upper_bounds], "last int")
    exploded_df = explode_range(bounds_df, F.col("last"), "number")
    actual_df = exploded_df.groupBy("last").agg(
        F.count("number"), F.sum_distinct("number")
    )
    assert_rows_equal(
        actual_df,
        [(bound, bound, bound * (bound + 1) // 2) for bound in upper_bounds if bound],
    )
    assert compute_largest_task_share(exploded_df) < 0.35
