"""Entry points that run each model on a directory of raw extracts.

Predictive models are backtested: they are trained on data before ``cutoff`` and return predictions
for later rows alongside the actual outcome.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.analytics.buyers import get_dated_orders
from cartwheel.functions.dates import start_of_day
from cartwheel.models import buyers, categories, delivery
from cartwheel.models.anomalies import score_anomalies
from cartwheel.models.demand import forecast_demand
from cartwheel.models.freight import fit_freight
from cartwheel.models.recommendations import recommend
from cartwheel.models.seller_rating import adjust_seller_ratings
from cartwheel.operators.sales import RawSales
from cartwheel.sources.raw import RawTables
from cartwheel.sources.schemas import DELIVERED_AT, PROMISED_AT, PURCHASED_AT
from cartwheel.workspace import new_folder

CUTOFF = date(2023, 9, 1)
# Labelled products whose id ends in one of these are held out of training to measure accuracy.
HOLDOUT_ID_SUFFIXES = ("0", "1", "2")


def _is_before(column: str, day: date) -> Column:
    return F.col(column) < start_of_day(day)


def late_delivery_risk(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the probability, at purchase time, that an order arrives after its promised date."""
    model_dir = model_dir or new_folder(spark, "late-risk-model")
    orders = delivery.build_order_features(RawSales.in_folder(spark, data_dir))
    orders = orders.filter(F.isnotnull(PROMISED_AT))
    is_past = _is_before(PURCHASED_AT, cutoff)
    delivery.train_late_risk(
        orders.filter(is_past & _is_before(DELIVERED_AT, cutoff)), model_dir
    )
    scored = delivery.score_late_risk(orders.filter(~is_past), model_dir)
    return scored.select("order_id", "was_late", "late_probability")


def delivery_time_estimate(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict each order's delivery time in days, as of purchase time."""
    model_dir = model_dir or new_folder(spark, "delivery-time-model")
    orders = delivery.build_order_features(RawSales.in_folder(spark, data_dir))
    train_df = orders.filter(
        F.isnotnull("actual_days") & _is_before(DELIVERED_AT, cutoff)
    )
    delivery.train_delivery_time(train_df, model_dir)
    test_df = orders.filter(~_is_before(PURCHASED_AT, cutoff))
    scored = delivery.estimate_delivery_time(test_df, model_dir)
    return scored.select("order_id", "actual_days", "predicted_days")


def category_imputation(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict categories for uncategorized products, and for a holdout set used for evaluation."""
    model_dir = model_dir or new_folder(spark, "category-model")
    products = RawTables(spark, data_dir).products
    label = categories.category_label()
    to_predict = label.isNull() | F.right("product_id", F.lit(1)).isin(
        *HOLDOUT_ID_SUFFIXES
    )
    categories.train_categories(products.filter(~to_predict), model_dir)
    scored = categories.predict_categories(products.filter(to_predict), model_dir)
    return scored.select(
        "product_id", label.alias("actual_category"), "predicted_category"
    )


def freight_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model freight cost per category from weight, volume and interstate shipping."""
    return fit_freight(RawSales.in_folder(spark, data_dir))


def seller_rating_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seller scores adjusted for category effects, with shrinkage for small samples."""
    raw = RawTables(spark, data_dir)
    return adjust_seller_ratings(RawSales(raw.source), raw.reviews)


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value (RFM)."""
    return buyers.segment_buyers(RawSales.in_folder(spark, data_dir))


def repeat_purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the probability that each buyer orders again within 90 days."""
    model_dir = model_dir or new_folder(spark, "repeat-purchase-model")
    history = buyers.build_purchase_history(RawSales.in_folder(spark, data_dir))
    buyers.train_repeat_purchase(history, cutoff, model_dir)
    return buyers.score_repeat_purchase(history, cutoff, model_dir)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend ten products to each known buyer, excluding those already purchased."""
    purchases = get_dated_orders(RawSales.in_folder(spark, data_dir), "product_id")
    return recommend(purchases.filter(_is_before(PURCHASED_AT, cutoff)))


def category_demand_forecast(
    spark: SparkSession, data_dir: str, first_week: date = date(2023, 9, 4)
) -> DataFrame:
    """Forecast weekly units per category over an eight-week horizon, alongside actual sales."""
    return forecast_demand(RawSales.in_folder(spark, data_dir), first_week)


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each order from its value, freight, payments and timing."""
    raw = RawTables(spark, data_dir)
    return score_anomalies(RawSales(raw.source), raw.payments)
