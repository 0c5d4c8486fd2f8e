"""Core tables and metrics, computed directly from a directory of raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import report
from cartwheel.operators.orders import clean_orders, deduplicate_with_counts
from cartwheel.operators.payments import summarize_payments
from cartwheel.operators.reviews import pair_with_reviews
from cartwheel.operators.sales import RawSales, consolidate_sources
from cartwheel.operators.summaries import (
    summarize_categories,
    summarize_customers,
    summarize_sellers,
)
from cartwheel.sources.raw import RawTables


def orders_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order of any status, with its total and distinct row counts."""
    return deduplicate_with_counts(RawTables(spark, data_dir).orders)


def orders_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per delivered or shipped order, with dates parsed as timestamps."""
    return clean_orders(RawTables(spark, data_dir).orders)


def orders_consolidated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line item sold, with all order, customer, product and seller columns."""
    return consolidate_sources(RawTables(spark, data_dir).source)


def payments_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments to one row per order."""
    return summarize_payments(RawTables(spark, data_dir).payments)


def reviewed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line item with its order's review scores and its weight in the summaries."""
    raw = RawTables(spark, data_dir)
    return pair_with_reviews(RawSales(raw.source), raw.reviews)


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue, average order value and review score per buyer and location."""
    raw = RawTables(spark, data_dir)
    return summarize_customers(RawSales(raw.source), raw.reviews)


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold, revenue, order count and average freight per product category."""
    return summarize_categories(RawSales.in_folder(spark, data_dir))


def seller_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue and average review score per seller."""
    raw = RawTables(spark, data_dir)
    return summarize_sellers(RawSales(raw.source), raw.reviews)


def total_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers, both as buyer-location pairs and as distinct buyers."""
    return report.count_customers(customer_summary(spark, data_dir))


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total revenue reported by the customer summary."""
    return report.sum_revenue(customer_summary(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three categories by revenue."""
    return report.get_top_categories(product_summary(spark, data_dir))


def top_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer state with the most orders."""
    return report.get_top_state(customer_summary(spark, data_dir))


def best_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-rated seller among those with at least ten orders."""
    return report.get_top_rated_seller(seller_summary(spark, data_dir))
