"""Headline metrics computed from the customer, category and seller summaries.

Nulls rank last and ties are broken by ascending label, so the report is deterministic.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOP_CATEGORIES = 3
# Minimum number of orders for a seller's score to be reported.
MIN_SELLER_ORDERS = 10


def _top_n(df: DataFrame, value_col: str, label_col: str, n: int) -> DataFrame:
    return df.orderBy(F.desc_nulls_last(value_col), F.asc_nulls_last(label_col)).limit(
        n
    )


def count_customers(customers: DataFrame) -> DataFrame:
    """Count buyer-location pairs (``total_customers``) and unique buyers (``distinct_buyers``)."""
    return customers.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_distinct("customer_id").alias("distinct_buyers"),
    )


def sum_revenue(customers: DataFrame) -> DataFrame:
    """Sum revenue across all buyers, using decimal arithmetic to stay exact to the cent."""
    decimal_total = F.sum(F.col("total_revenue").cast("decimal(28,2)"))
    return customers.agg(decimal_total.cast("double").alias("total_revenue"))


def get_top_categories(categories: DataFrame, n: int = TOP_CATEGORIES) -> DataFrame:
    """Return the top ``n`` categories by revenue."""
    revenues = categories.select("product_category_name", "total_revenue")
    return _top_n(revenues, "total_revenue", "product_category_name", n)


def get_top_state(customers: DataFrame) -> DataFrame:
    """Return the customer state with the most orders."""
    states = customers.groupBy("customer_state").agg(
        F.sum("total_orders").alias("total_orders")
    )
    return _top_n(states, "total_orders", "customer_state", 1)


def get_top_rated_seller(
    sellers: DataFrame, min_orders: int = MIN_SELLER_ORDERS
) -> DataFrame:
    """Return the top seller by review score among those with at least ``min_orders`` orders."""
    eligible_sellers = sellers.filter(F.col("total_orders") >= min_orders)
    scores = eligible_sellers.select("seller_id", "avg_review_score", "total_orders")
    return _top_n(scores, "avg_review_score", "seller_id", 1)


def _rank_metric(
    name: str,
    df: DataFrame,
    value_col: str,
    label_col: str | None = None,
    orders_col: str | None = None,
) -> DataFrame:
    """Rank a metric's top rows. ``df`` must be small; if empty, return one row of null values."""

    def cast_or_null(column: str | None, data_type: str) -> Column:
        return (F.col(column) if column else F.lit(None)).cast(data_type)

    entry = F.struct(
        F.isnull(value_col),
        -F.col(value_col),
        cast_or_null(label_col, "string").isNull(),
        cast_or_null(label_col, "string").alias("label"),
        cast_or_null(value_col, "double").alias("value"),
        cast_or_null(orders_col, "bigint").alias("total_orders"),
    )
    ranking = df.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    return ranking.select(
        F.posexplode_outer("entries").alias("position", "entry")
    ).select(
        F.lit(name).alias("metric"),
        F.coalesce(F.col("position") + 1, F.lit(1)).alias("rank"),
        "entry.label",
        "entry.value",
        "entry.total_orders",
    )


def compute_headline_metrics(
    customers: DataFrame,
    categories: DataFrame,
    sellers: DataFrame,
    num_categories: int = TOP_CATEGORIES,
    min_seller_orders: int = MIN_SELLER_ORDERS,
) -> DataFrame:
    """Compute customer count, revenue, top categories, top state and top-rated seller.

    The result has one row per metric and rank.
    """
    category_rows = get_top_categories(categories, num_categories)
    top_seller = get_top_rated_seller(sellers, min_seller_orders)
    metrics = [
        _rank_metric("total_customers", count_customers(customers), "total_customers"),
        _rank_metric("total_revenue", sum_revenue(customers), "total_revenue"),
        _rank_metric(
            "top_category", category_rows, "total_revenue", "product_category_name"
        ),
        _rank_metric(
            "top_state", get_top_state(customers), "total_orders", "customer_state"
        ),
        _rank_metric(
            "best_seller", top_seller, "avg_review_score", "seller_id", "total_orders"
        ),
    ]
    return reduce(DataFrame.unionByName, metrics)
