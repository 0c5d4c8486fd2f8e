"""Summary variants: without review join fan-out, by city, and with English category names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.money import safe_divide
from cartwheel.operators.reviews import reviews_per_order
from cartwheel.operators.sales import Sales
from cartwheel.operators.summaries import (
    BUYER_LOCATION_COLUMNS,
    category_measures,
    with_seller_location,
)
from cartwheel.skew.joins import lookup
from cartwheel.sources.schemas import PURCHASED_AT
from cartwheel.workspace import materialize


def summarize_buyers_without_fanout(sales: Sales, reviews: DataFrame) -> DataFrame:
    """Return one summary row per buyer, with the location of their latest order.

    Each order line is counted once, and per-order mean review scores are weighted equally.
    """
    latest_order = F.max(
        F.struct(PURCHASED_AT, "order_id", "customer_city", "customer_state")
    )
    order_count = F.count(F.lit(1))
    revenue = F.sum("revenue")
    return (
        sales.per_order(
            *BUYER_LOCATION_COLUMNS, PURCHASED_AT, attach=[reviews_per_order(reviews)]
        )
        .groupBy(F.col("customer_unique_id").alias("customer_id"))
        .agg(
            latest_order["customer_city"].alias("customer_city"),
            latest_order["customer_state"].alias("customer_state"),
            order_count.alias("total_orders"),
            revenue.cast("double").alias("total_revenue"),
            safe_divide(revenue, order_count).alias("avg_order_value"),
            F.avg("order_score").alias("avg_review_score"),
        )
    )


def summarize_sellers_without_fanout(sales: Sales, reviews: DataFrame) -> DataFrame:
    """Summarize each seller, counting order lines once and weighting per-order mean scores equally."""
    seller_metrics = (
        sales.per_order("seller_id", attach=[reviews_per_order(reviews)])
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("revenue").cast("double").alias("total_revenue"),
            F.count("order_score").alias("reviewed_orders"),
            F.avg("order_score").alias("avg_review_score"),
        )
    )
    return with_seller_location(seller_metrics, sales)


def summarize_cities(sales: Sales, spellings: DataFrame) -> DataFrame:
    """Aggregate buyers, orders and revenue by canonical customer city from `map_city_spellings`."""
    location_keys = BUYER_LOCATION_COLUMNS[1:]
    city_names = spellings.select("city", "state", "canonical_city").toDF(
        *location_keys, "name"
    )
    return (
        lookup(
            sales.per_order(*BUYER_LOCATION_COLUMNS),
            materialize(city_names, "city-names"),
            location_keys,
        )
        .groupBy("customer_state", F.col("name").alias("customer_city"))
        .agg(
            F.count_distinct("customer_unique_id").alias("buyers"),
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("revenue").cast("double").alias("total_revenue"),
        )
    )


def summarize_translated_categories(sales: Sales, translations: DataFrame) -> DataFrame:
    """Summarize categories by English name, falling back to the original name if untranslated.

    Categories with the same translation are merged, and an order spanning them is counted once.
    """
    category_names = translations.select(
        F.col("product_category_name").alias("source"),
        F.col("product_category_name_english").alias("english"),
    )
    return (
        lookup(
            sales.per_order("category").withColumnRenamed("category", "source"),
            category_names,
            "source",
        )
        .groupBy(F.coalesce("english", "source").alias("category"))
        .agg(
            F.count_distinct("source").alias("source_categories"),
            F.bool_and(F.isnotnull("english")).alias("translated"),
            *category_measures(F.count_distinct("order_id")),
        )
    )
