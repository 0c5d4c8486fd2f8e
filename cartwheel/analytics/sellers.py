"""Seller analytics: rankings, ABC classification, rolling sales and dispatch lateness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.dates import SECONDS_PER_HOUR, day_of, seconds_between
from cartwheel.functions.money import safe_divide, sum_or_zero
from cartwheel.operators.report import MIN_SELLER_ORDERS
from cartwheel.operators.sales import Sales
from cartwheel.skew.joins import lookup
from cartwheel.skew.quantiles import cumulative_distribution
from cartwheel.skew.running import (
    group_sum,
    with_window_measures,
    row_number,
    running_sum,
)
from cartwheel.sources.schemas import DISPATCHED_AT, PURCHASED_AT
from cartwheel.workspace import materialize

# A seller is class A if higher-ranked sellers account for under 80% of revenue, B if under 95%.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def rank_by_score(
    seller_summary: DataFrame, min_orders: int = MIN_SELLER_ORDERS
) -> DataFrame:
    """Rank sellers with at least ``min_orders`` orders by review score, overall and by state.

    Ties share a rank. Ranks are derived from the cumulative distribution of scores, which avoids
    moving all sellers to a single partition.
    """
    score_col = "avg_review_score"
    sellers = materialize(
        seller_summary.filter(F.col("total_orders") >= min_orders)
        .dropna(subset=["seller_id", score_col])
        .select("seller_id", "seller_state", "total_orders", score_col),
        "established-sellers",
    )
    rank = F.col("population") - F.col("at_or_below") + 1
    overall_ranks = cumulative_distribution(sellers, [], score_col).select(
        score_col,
        rank.alias("overall_rank"),
        safe_divide(F.col("at_or_below"), F.col("population")).alias("percentile"),
    )
    state_ranks = cumulative_distribution(sellers, ["seller_state"], score_col).select(
        "seller_state", score_col, rank.alias("state_rank")
    )
    ranked = lookup(
        lookup(sellers, overall_ranks, score_col),
        state_ranks,
        ["seller_state", score_col],
    )
    return ranked.select(*sellers.columns, "overall_rank", "state_rank", "percentile")


def classify_by_revenue(sales: Sales) -> DataFrame:
    """Rank sellers with positive revenue and add their cumulative revenue share and ABC class."""
    sellers = (
        sales.per_order("seller_id")
        .filter(F.isnotnull("seller_id"))
        .groupBy("seller_id")
        .agg(F.sum("revenue").alias("amount"))
        .filter(F.col("amount") > 0)
    )
    amount = F.col("amount")
    running_total = F.col("so_far")
    total = F.col("total")
    ranked = with_window_measures(
        sellers,
        [],
        [F.desc("amount"), "seller_id"],
        rank=row_number(),
        so_far=running_sum(amount),
        total=group_sum(amount),
    )
    abc_class = (
        F.when((running_total - amount) * 100 < total * CLASS_A_PERCENT, "A")
        .when((running_total - amount) * 100 < total * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(
        "seller_id",
        amount.cast("double").alias("revenue"),
        "rank",
        safe_divide(amount, total).alias("revenue_share"),
        safe_divide(running_total, total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def compute_rolling_sales(sales: Sales) -> DataFrame:
    """Compute rolling totals over 7 and 30 calendar days for each seller and day with sales.

    Sales are pre-aggregated by day, so even the largest seller's window partition has at most one
    row per day.
    """
    daily_sales = (
        sales.per_order("seller_id", PURCHASED_AT)
        .dropna(subset=["seller_id", PURCHASED_AT])
        .groupBy("seller_id", F.unix_date(day_of(PURCHASED_AT)).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("day_orders"),
            sum_or_zero("revenue").alias("amount"),
        )
    )
    seller_window = Window.partitionBy("seller_id").orderBy("day")

    def rolling_sum(col_name: str, window_days: int) -> Column:
        return F.sum(col_name).over(seller_window.rangeBetween(1 - window_days, 0))

    return daily_sales.select(
        "seller_id",
        F.date_from_unix_date("day").alias("purchase_date"),
        "day_orders",
        F.col("amount").cast("double").alias("day_revenue"),
        rolling_sum("amount", 7).cast("double").alias("revenue_7d"),
        rolling_sum("amount", 30).cast("double").alias("revenue_30d"),
        rolling_sum("day_orders", 30).alias("orders_30d"),
        (F.col("day") - F.lag("day").over(seller_window)).alias("days_since_previous"),
    )


def compute_dispatch_lateness(sales: Sales) -> DataFrame:
    """Compute each seller's late shipment rate, average delay and longest late streak.

    A shipment is a seller's part of an order, due at its earliest shipping deadline. Streaks are
    found with a gaps-and-islands approach: consecutive late shipments share the same running count
    of on-time shipments.
    """
    delay_seconds = seconds_between(F.col("first_deadline"), F.col(DISPATCHED_AT))
    shipments = (
        sales.per_order("seller_id", DISPATCHED_AT)
        .select(
            "seller_id", "first_deadline", "order_id", delay_seconds.alias("overrun")
        )
        .dropna()
    )
    is_late = F.col("overrun") > 0
    streaks = (
        with_window_measures(
            shipments,
            ["seller_id"],
            ["first_deadline", "order_id"],
            punctual_so_far=running_sum((~is_late).cast("int")),
        )
        .groupBy("seller_id", "punctual_so_far")
        .agg(
            F.count(F.lit(1)).alias("sent"),
            F.count_if(is_late).alias("late"),
            F.sum(F.when(is_late, F.col("overrun"))).alias("overrun"),
        )
    )
    return streaks.groupBy("seller_id").agg(
        F.sum("sent").alias("shipments"),
        F.sum("late").alias("late_shipments"),
        safe_divide(F.sum("late"), F.sum("sent")).alias("late_rate"),
        safe_divide(F.sum("overrun"), F.sum("late") * SECONDS_PER_HOUR).alias(
            "avg_hours_late"
        ),
        F.max("late").alias("longest_late_streak"),
    )
