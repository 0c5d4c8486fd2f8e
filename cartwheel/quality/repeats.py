"""Measure the impact of duplicate source rows. Cleaning deduplicates only the orders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.money import line_revenue, safe_divide, sum_or_zero
from cartwheel.operators.orders import clean_orders, select_leading_columns
from cartwheel.sources.raw import Source


def _count_duplicates_per_order(
    table_name: str, df: DataFrame, amount: Column
) -> DataFrame:
    occurrences = F.col("count")
    return (
        df.groupBy(*df.columns)
        .count()
        .groupBy("order_id")
        .agg(
            F.lit(f"raw_{table_name}").alias("table_name"),
            F.sum(occurrences).alias("rows"),
            F.sum(occurrences - 1).alias("repeats"),
            F.sum(amount * occurrences).alias("amount"),
            F.sum(amount * (occurrences - 1)).alias("surplus"),
        )
    )


def measure_duplicates(source: Source) -> DataFrame:
    """Count exact duplicate items and payments of clean orders, and sum the amount they add.

    Revenue and payment totals include every row, so ``repeated_share`` is the fraction of each
    total that deduplication would remove.
    """
    amounts = {"order_items": line_revenue(), "payments": F.col("payment_value")}
    per_order_dfs = (
        _count_duplicates_per_order(name, source(name), amount)
        for name, amount in amounts.items()
    )
    return (
        reduce(DataFrame.union, per_order_dfs)
        .join(
            clean_orders(select_leading_columns(source("orders"))),
            "order_id",
            "left_semi",
        )
        .groupBy("table_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("repeats").alias("repeated_rows"),
            F.count_if(F.col("repeats") > 0).alias("affected_orders"),
            sum_or_zero("surplus").cast("double").alias("repeated_amount"),
            safe_divide(F.sum("surplus"), F.sum("amount")).alias("repeated_share"),
        )
    )
