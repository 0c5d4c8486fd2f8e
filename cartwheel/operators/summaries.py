"""The three standard summaries: per buyer and location, per category and per seller."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.money import safe_divide
from cartwheel.operators.reviews import mean_pair_score, weight_by_reviews
from cartwheel.operators.sales import SELLER_LOCATION_COLUMNS, Sales

# Every order gets a new customer_id, so buyers are identified by customer_unique_id.
BUYER_LOCATION_COLUMNS = ("customer_unique_id", "customer_city", "customer_state")


def summarize_customers(sales: Sales, reviews: DataFrame) -> DataFrame:
    """Return order count, revenue, average order value and review score per buyer and location.

    Each line item counts once per review of its order. The buyer id is returned as ``customer_id``.
    """
    return customer_totals(weight_by_reviews(sales, reviews, *BUYER_LOCATION_COLUMNS))


def customer_totals(orders: DataFrame) -> DataFrame:
    """Aggregate the output of `weight_by_reviews` into the customer summary."""
    order_count = F.count(F.lit(1))
    revenue = F.sum("pair_revenue")
    return (
        orders.groupBy(*BUYER_LOCATION_COLUMNS)
        .agg(
            order_count.alias("total_orders"),
            revenue.cast("double").alias("total_revenue"),
            safe_divide(revenue, order_count).alias("avg_order_value"),
            mean_pair_score().alias("avg_review_score"),
        )
        .withColumnRenamed("customer_unique_id", "customer_id")
    )


def category_measures(order_count: Column) -> list[Column]:
    """Return the category summary's aggregate expressions over rows from `Sales.per_order`."""
    return [
        F.sum("unit_count").alias("total_units_sold"),
        F.sum("revenue").cast("double").alias("total_revenue"),
        order_count.alias("total_orders"),
        safe_divide(F.sum("freight_total"), F.sum("freight_count")).alias(
            "avg_freight_value"
        ),
    ]


def summarize_categories(sales: Sales) -> DataFrame:
    """Return units, revenue, order count and mean freight per category, unweighted by reviews."""
    return (
        sales.per_order("category")
        .groupBy(F.col("category").alias("product_category_name"))
        .agg(*category_measures(F.count(F.lit(1))))
    )


def with_seller_location(seller_metrics: DataFrame, sales: Sales) -> DataFrame:
    """Add city and state, if missing, after ``seller_id`` in a table with one row per seller."""
    if set(SELLER_LOCATION_COLUMNS) <= set(seller_metrics.columns):
        return seller_metrics
    joined = seller_metrics.join(sales.seller_places(), "seller_id", "left")
    return joined.select(*SELLER_LOCATION_COLUMNS, *seller_metrics.columns[1:])


def summarize_sellers(sales: Sales, reviews: DataFrame) -> DataFrame:
    """Return order count, revenue and average review score per seller.

    Each line item counts once per review of its order.
    """
    seller_metrics = (
        weight_by_reviews(sales, reviews, *sales.seller_columns)
        .groupBy(*sales.seller_columns)
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("pair_revenue").cast("double").alias("total_revenue"),
            mean_pair_score().alias("avg_review_score"),
        )
    )
    return with_seller_location(seller_metrics, sales)


def build_standard_summaries(sales: Sales, reviews: DataFrame) -> dict[str, DataFrame]:
    """Return all three summaries, keyed by published table name."""
    return {
        "customer_summary": summarize_customers(sales, reviews),
        "product_summary": summarize_categories(sales),
        "seller_summary": summarize_sellers(sales, reviews),
    }
