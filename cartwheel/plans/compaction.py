"""Compact and cluster the item-level table for reads by purchase time and customer state."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.dates import start_of_day, month_of
from cartwheel.functions.ids import with_packed_ids
from cartwheel.functions.money import line_revenue
from cartwheel.sources.schemas import PURCHASED_AT
from cartwheel.sources.tables import Table

TARGET_FILE_BYTES = 256 << 20
# Tables too small for one full file per core are still parallelized, down to this size per task.
_MIN_TASK_BYTES = 1 << 20
_MONTH = "_purchase_month"


def compact_lines(table: Table, target_file_bytes: int = TARGET_FILE_BYTES) -> int:
    """Compact the table into a few large files and return its row count.

    Rows are sorted by purchase month, state and time, so Parquet statistics allow data skipping by
    month and state. The month is stored as a layout column, because Spark can push down filters on
    a date but not on a timestamp without time zone. Rows are evenly range-partitioned on the sort
    keys, so a skewed month, state or order is split across files. Readers see the old files until
    the rewrite is complete.
    """
    size = table.size()
    cores = table.spark.sparkContext.defaultParallelism
    num_partitions = math.ceil(
        max(size / target_file_bytes, min(size / _MIN_TASK_BYTES, cores))
    )
    sort_keys = [_MONTH, "customer_state", PURCHASED_AT]

    def repartition(lines: DataFrame) -> DataFrame:
        lines = lines.withColumn(_MONTH, month_of(PURCHASED_AT))
        salt = F.xxhash64("order_id", "order_item_id", "product_id")
        return lines.repartitionByRange(num_partitions, *sort_keys, salt)

    return table.compact(
        lambda df: with_packed_ids(repartition, df).sortWithinPartitions(*sort_keys)
    )


def read_purchases(
    table: Table, start: date, end: date, states: Sequence[str] | None = None
) -> DataFrame:
    """Read line items purchased in ``[start, end)``, skipping data from other months."""
    lines = table.read(with_layout=True)
    purchased_at = F.col(PURCHASED_AT)
    if _MONTH in lines.columns:
        month_filter = F.col(_MONTH).between(F.lit(start.replace(day=1)), F.lit(end))
        lines = lines.filter(month_filter).drop(_MONTH)
    lines = lines.filter(
        (purchased_at >= start_of_day(start)) & (purchased_at < start_of_day(end))
    )
    return (
        lines if states is None else lines.filter(F.col("customer_state").isin(*states))
    )


def totals_by_month_and_state(lines: DataFrame) -> DataFrame:
    """Compute control totals by purchase month and state, which compaction must preserve."""
    return lines.groupBy(
        month_of(PURCHASED_AT).alias("purchase_month"), "customer_state"
    ).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum(line_revenue()).cast("double").alias("revenue"),
        F.min(PURCHASED_AT).alias("first_purchase"),
        F.max(PURCHASED_AT).alias("last_purchase"),
    )
