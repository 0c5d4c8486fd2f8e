"""Buyers over time. A buyer is a ``customer_unique_id``; orders without a date are left out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.dates import day_of, month_of
from cartwheel.functions.money import to_cents, safe_divide, sum_or_zero
from cartwheel.operators.sales import Sales
from cartwheel.skew.quantiles import cumulative_distribution, percentile
from cartwheel.skew.running import with_window_measures, previous_row, row_number
from cartwheel.sources.schemas import PURCHASED_AT
from cartwheel.workspace import materialize_with_metrics

BUYER = "customer_unique_id"


def get_dated_orders(sales: Sales, *columns: str) -> DataFrame:
    """Return `Sales.per_order` rows with the buyer ID, excluding null purchase timestamps."""
    return sales.per_order(BUYER, PURCHASED_AT, *columns).filter(
        F.isnotnull(PURCHASED_AT)
    )


def compute_cohort_retention(sales: Sales) -> DataFrame:
    """Compute retention and revenue by first-purchase month and months since first purchase.

    Orders are pre-aggregated by buyer and month, so each window partition has at most one row per
    month.
    """
    buyer_months = (
        get_dated_orders(sales)
        .groupBy(BUYER, month_of(PURCHASED_AT).alias("month"))
        .agg(F.sum("revenue").alias("amount"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy(BUYER)))
    )
    cohorts = buyer_months.groupBy(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
    ).agg(
        F.count(F.lit(1)).alias("active_buyers"), sum_or_zero("amount").alias("amount")
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_size = F.first("active_buyers").over(cohort_window)
    return cohorts.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_buyers",
        safe_divide(F.col("active_buyers"), cohort_size).alias("retention"),
        F.col("amount").cast("double").alias("revenue"),
        safe_divide(F.sum("amount").over(cohort_window), cohort_size).alias(
            "value_per_buyer"
        ),
    )


def buyer_activity(sales: Sales) -> DataFrame:
    """Return ``recency_days``, ``frequency`` and ``monetary`` for each buyer.

    Recency is relative to the latest purchase across all buyers. The result is materialized because
    scoring and clustering both scan it several times.
    """
    buyers, metrics = materialize_with_metrics(
        get_dated_orders(sales)
        .groupBy(BUYER)
        .agg(
            F.max(F.unix_date(day_of(PURCHASED_AT))).alias("last_day"),
            F.count(F.lit(1)).alias("frequency"),
            sum_or_zero("revenue").alias("monetary"),
        ),
        "buyer-activity",
        day=F.zeroifnull(F.max("last_day")),
    )
    recency = (metrics["day"] - F.col("last_day")).alias("recency_days")
    return buyers.select(BUYER, recency, "frequency", "monetary")


def score_rfm(sales: Sales) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value using exact quintiles.

    A score increases by one for every 20% of buyers who rank strictly lower. This requires only
    four thresholds per metric instead of a global ranking of buyers.
    """
    buyers = buyer_activity(sales)
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": to_cents(F.col("monetary")),
    }
    values = buyers.withColumns(metrics).unpivot([], list(metrics), "score", "merit")
    quintiles = F.array(*(percentile("merit", percent) for percent in (20, 40, 60, 80)))
    thresholds = dict(
        cumulative_distribution(values, ["score"], "merit")
        .groupBy("score")
        .agg(quintiles)
        .collect()
    )
    scores = {
        name: sum(
            (
                (metric > threshold).cast("int")
                for threshold in thresholds.get(name, ())
            ),
            F.lit(1),
        )
        for name, metric in metrics.items()
    }
    return buyers.withColumns({**scores, "monetary": F.col("monetary").cast("double")})


def build_order_sequence(sales: Sales) -> DataFrame:
    """Number each buyer's orders chronologically.

    Each row includes the days since the previous order and whether the customer state changed.
    """
    orders = get_dated_orders(sales, "customer_state")
    numbered_orders = with_window_measures(
        orders.select("order_id", BUYER, PURCHASED_AT, "customer_state"),
        [BUYER],
        [PURCHASED_AT, "order_id"],
        order_no=row_number(),
        before=previous_row("order_id", PURCHASED_AT, "customer_state"),
    )
    days_since_previous = F.datediff(
        day_of(PURCHASED_AT), day_of(f"before.{PURCHASED_AT}")
    )
    return numbered_orders.select(
        "order_id",
        BUYER,
        PURCHASED_AT,
        "order_no",
        F.col("before.order_id").alias("previous_order_id"),
        days_since_previous.alias("days_since_previous"),
        (F.col("customer_state") != F.col("before.customer_state")).alias(
            "state_changed"
        ),
    )
