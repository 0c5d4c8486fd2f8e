"""Order-level analytics: the order fact table, unsold orders and audit sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.dates import month_of
from cartwheel.functions.money import line_revenue, safe_divide, sum_or_zero
from cartwheel.operators.orders import (
    deduplicate,
    is_fulfilled,
    select_leading_columns,
    parse_dates,
)
from cartwheel.operators.payments import paid_per_order
from cartwheel.operators.reviews import reviews_per_order
from cartwheel.operators.sales import Sales
from cartwheel.skew.running import group_size, with_window_measures, row_number
from cartwheel.sources.schemas import PURCHASED_AT


def build_order_facts(
    sales: Sales, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Combine line items, payments and reviews into a fact table with one row per order.

    Each input is aggregated by order before the join to avoid fan-out.
    """
    attribute_cols = ["customer_unique_id", "customer_state", PURCHASED_AT]
    order_aggregates = [paid_per_order(payments), reviews_per_order(reviews)]
    return sales.per_order(*attribute_cols, attach=order_aggregates).select(
        "order_id",
        *attribute_cols,
        "line_count",
        "seller_count",
        F.col("revenue").cast("double"),
        F.col("paid").cast("double").alias("total_payment_value"),
        F.zeroifnull("payment_count").alias("payment_count"),
        F.zeroifnull("review_count").alias("review_count"),
        F.col("order_score").alias("avg_review_score"),
    )


def report_unsold_orders(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Summarize the unfulfilled orders that cleaning filters out, by purchase month and status."""
    item_values = items.groupBy("order_id").agg(F.sum(line_revenue()).alias("value"))
    status_totals = (
        parse_dates(deduplicate(select_leading_columns(orders, PURCHASED_AT)))
        .join(item_values, "order_id", "left")
        .join(paid_per_order(payments), "order_id", "left")
        .groupBy(month_of(PURCHASED_AT).alias("purchase_month"), "order_status")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            sum_or_zero("value").cast("double").alias("item_value"),
            sum_or_zero("paid").cast("double").alias("paid_value"),
        )
    )
    monthly_order_count = F.sum("order_count").over(
        Window.partitionBy("purchase_month")
    )
    return status_totals.select(
        "purchase_month",
        "order_status",
        "order_count",
        safe_divide(F.col("order_count"), monthly_order_count).alias("month_share"),
        "item_value",
        "paid_value",
    ).filter(~is_fulfilled())


def draw_audit_sample(
    sales: Sales, sampling_interval: int = 20, seed: int = 0
) -> DataFrame:
    """Sample one in ``sampling_interval`` orders, stratified by customer state.

    Every state contributes at least one order. Orders are ranked by a seeded hash of their ID,
    which is uniform and independent of row order and partitioning. ``weight`` is the number of
    orders that each sampled order represents.
    """
    order_hash = F.xxhash64(F.lit(seed), "order_id")
    ranked = with_window_measures(
        sales.per_order("customer_state").select("customer_state", "order_id"),
        ["customer_state"],
        [order_hash, "order_id"],
        draw_no=row_number(),
        stratum_orders=group_size(),
    )
    sample_size = F.ceil(F.col("stratum_orders") / sampling_interval)
    return ranked.filter(F.col("draw_no") <= sample_size).select(
        "customer_state",
        "draw_no",
        "order_id",
        "stratum_orders",
        safe_divide(F.col("stratum_orders"), sample_size).alias("weight"),
    )
