"""Test helpers for measuring Spark shuffle and scan metrics and generating synthetic data."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartwheel.sources.schemas import PURCHASED_AT, SOURCES

# Disable automatic broadcast joins so that joins run as they would on large tables.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def measure_shuffle_write_bytes(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Return the number of shuffle bytes written while ``action`` runs."""
    jvm_sc = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        jvm_sc.listenerBus().waitUntilEmpty()
        return jvm_sc.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def count_scanned_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of input rows read by the jobs that ``action`` triggers."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = filter(
        tracker.getStageInfo, {sid for job in jobs for sid in job.stageIds}
    )
    return sum(store.lastStageAttempt(sid).inputRecords() for sid in stage_ids)


def make_synthetic_source(
    spark: SparkSession, num_orders: int
) -> Callable[[str], DataFrame]:
    """Return a builder for synthetic source tables of delivered single-item orders with hex IDs."""
    ids = (
        "order_id",
        "customer_id",
        "customer_unique_id",
        "product_id",
        "seller_id",
        "review_id",
    )
    value_exprs = {col_name: f"md5(concat('{col_name}', id))" for col_name in ids}
    value_exprs["order_status"] = "'delivered'"
    value_exprs[PURCHASED_AT] = (
        "if(id % 8 = 0, '2022-01-01 10:00:00', '2023-01-01 10:00:00')"
    )

    def build_table(table_name: str) -> DataFrame:
        select_exprs = (
            f"CAST({value_exprs.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in SOURCES[table_name]
        )
        return spark.range(num_orders, numPartitions=2).selectExpr(*select_exprs)

    return build_table
