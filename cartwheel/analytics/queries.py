"""Analytics queries that run on a directory of raw extracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartwheel.analytics import (
    buyers,
    deliveries,
    orders,
    payments,
    prices,
    revenue,
    reviews,
    sellers,
    sketches,
    summaries,
)
from cartwheel.operators.orders import clean_orders
from cartwheel.operators.sales import RawSales
from cartwheel.operators.summaries import summarize_sellers
from cartwheel.quality.spellings import map_city_spellings
from cartwheel.sources.raw import RawTables
from cartwheel.sources.warehouse import Warehouse


def order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the order-level fact table of line items, payments and reviews."""
    raw = RawTables(spark, data_dir)
    table = Warehouse.scratch(spark).silver("order_facts")
    table.replace(
        orders.build_order_facts(RawSales(raw.source), raw.payments, raw.reviews)
    )
    return table.read()


def customer_summary_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per buyer, without review join fan-out inflating revenue."""
    raw = RawTables(spark, data_dir)
    return summaries.summarize_buyers_without_fanout(RawSales(raw.source), raw.reviews)


def seller_summary_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sellers without review join fan-out inflating revenue, weighting orders equally."""
    raw = RawTables(spark, data_dir)
    return summaries.summarize_sellers_without_fanout(RawSales(raw.source), raw.reviews)


def city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize buyers, orders and revenue by customer city, merging spelling variants."""
    raw = RawTables(spark, data_dir)
    spellings = map_city_spellings(raw.customers, raw.sellers)
    return summaries.summarize_cities(RawSales(raw.source), spellings)


def product_summary_translated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category summary with English category names."""
    raw = RawTables(spark, data_dir)
    return summaries.summarize_translated_categories(
        RawSales(raw.source), raw.category_translations
    )


def cancellation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and value of canceled and other unsold orders by month."""
    raw = RawTables(spark, data_dir)
    return orders.report_unsold_orders(raw.orders, raw.order_items, raw.payments)


def order_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic, weighted 5% sample of orders, stratified by customer state."""
    return orders.draw_audit_sample(RawSales.in_folder(spark, data_dir))


def payment_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize payment value by method, installments and split payments for each month."""
    raw = RawTables(spark, data_dir)
    return payments.compute_monthly_payment_mix(raw.orders, raw.payments)


def seller_payment_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each order's payments to its sellers, exact to the cent."""
    raw = RawTables(spark, data_dir)
    return payments.allocate_payments(RawSales(raw.source), raw.payments)


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue by category with month-over-month and year-over-year ratios."""
    return revenue.compute_monthly_trend(RawSales.in_folder(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by month, customer state and category, including all subtotals."""
    return revenue.build_cube(RawSales.in_folder(spark, data_dir))


def top_categories_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three categories by revenue in each customer state."""
    return revenue.get_top_categories_by_state(RawSales.in_folder(spark, data_dir))


def seller_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank established sellers by review score, overall and within their state."""
    raw = RawTables(spark, data_dir)
    return sellers.rank_by_score(summarize_sellers(RawSales(raw.source), raw.reviews))


def seller_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sellers by revenue and assign ABC classes by cumulative share."""
    return sellers.classify_by_revenue(RawSales.in_folder(spark, data_dir))


def seller_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's daily sales with rolling 7-day and 30-day totals."""
    return sellers.compute_rolling_sales(RawSales.in_folder(spark, data_dir))


def seller_dispatch_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's late shipment rate, average delay and longest late streak."""
    return sellers.compute_dispatch_lateness(RawSales.in_folder(spark, data_dir))


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buyer retention and revenue for each monthly first-purchase cohort."""
    return buyers.compute_cohort_retention(RawSales.in_folder(spark, data_dir))


def buyer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value."""
    return buyers.score_rfm(RawSales.in_folder(spark, data_dir))


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence each buyer's orders, with days between orders and customer state changes."""
    return buyers.build_order_sequence(RawSales.in_folder(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items whose price is an outlier relative to the product's median price."""
    return prices.find_price_outliers(RawTables(spark, data_dir).order_items)


def delivery_lane_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery time and lateness for each lane (seller state to customer state)."""
    return deliveries.compute_lane_performance(RawSales.in_folder(spark, data_dir))


def fulfillment_stage_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hours that orders spend in approval, handling and transit, by month."""
    return deliveries.compute_stage_durations(
        clean_orders(RawTables(spark, data_dir).orders)
    )


def open_orders_daily(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2022, 1, 1),
    last: date = date(2023, 12, 31),
) -> DataFrame:
    """Count new, open and overdue orders by day and customer state."""
    raw = RawTables(spark, data_dir)
    return deliveries.compute_daily_backlog(
        clean_orders(raw.orders), raw.customers, first, last
    )


def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize review scores by delivery delay band."""
    raw = RawTables(spark, data_dir)
    return reviews.summarize_scores_by_delay(clean_orders(raw.orders), raw.reviews)


def review_complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the terms associated with low-scoring reviews."""
    return reviews.find_complaint_terms(RawTables(spark, data_dir).reviews)


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write HLL sketches by state and month, then estimate distinct buyers and orders from them."""
    table = Warehouse.scratch(spark).gold("audience_sketches")
    table.replace(sketches.build_hll_sketches(RawSales.in_folder(spark, data_dir)))
    return sketches.estimate_distinct_counts(table.read())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value by customer state."""
    return sketches.estimate_order_value_quantiles(RawSales.in_folder(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent products and sellers in the order items using bounded memory."""
    return sketches.find_heavy_hitters(RawTables(spark, data_dir).order_items)


def approx_category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of buyers shared by each pair of categories."""
    return sketches.estimate_category_overlap(RawSales.in_folder(spark, data_dir))
