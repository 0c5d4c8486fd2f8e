"""Delivery time and late delivery risk prediction at purchase time.

Both models use the promised delivery time and target encodings of the route, seller and season. To
avoid leakage, an order's post-purchase dates are used only as targets, never in its own features.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.analytics.deliveries import days_late, delivery_seconds
from cartwheel.functions.dates import SECONDS_PER_DAY, day_of, seconds_between
from cartwheel.functions.money import safe_divide
from cartwheel.models.regression import (
    feature_vector,
    fit_logistic_regression,
    fit_ridge_regression,
    with_probability,
    with_prediction,
)
from cartwheel.operators.sales import Sales
from cartwheel.skew.joins import lookup
from cartwheel.sources.schemas import (
    DELIVERED_AT,
    DISPATCHED_AT,
    PROMISED_AT,
    PURCHASED_AT,
)
from cartwheel.workspace import materialize

# Encoding name -> (grouping columns, target duration column).
_TARGET_ENCODINGS = {
    "lane": (["seller_state", "customer_state"], "actual_days"),
    "destination": (["customer_state", "interstate"], "actual_days"),
    "origin": (["seller_state", "interstate"], "actual_days"),
    "season": (["month"], "actual_days"),
    "seller": (["seller_id"], "handling_days"),
}
_ENCODING_SCHEMA = (
    "key array<string>, usual double, total double, orders bigint, name string"
)
# Smoothing pseudo-count that shrinks groups with few orders toward the global mean.
_PRIOR_ORDERS = 3


def build_order_features(sales: Sales) -> DataFrame:
    """Return one row per dated order with its purchase-time features and delivery outcomes.

    Each order is attributed to the seller of its first item.
    """
    date_cols = (PURCHASED_AT, DISPATCHED_AT, DELIVERED_AT, PROMISED_AT)
    orders = (
        sales.per_order("customer_state", *date_cols)
        .filter(F.isnotnull(PURCHASED_AT))
        .select(
            "order_id",
            "customer_state",
            *date_cols,
            F.col("first_seller").alias("seller_id"),
        )
    )

    def days_until(column: str) -> Column:
        seconds = seconds_between(F.col(PURCHASED_AT), F.col(column))
        return F.when(seconds >= 0, safe_divide(seconds, F.lit(SECONDS_PER_DAY)))

    features_df = lookup(
        orders, sales.seller_places().drop("seller_city"), "seller_id"
    ).withColumns(
        {
            "interstate": F.col("seller_state") != F.col("customer_state"),
            "month": F.month(day_of(PURCHASED_AT)),
            "promised_days": days_until(PROMISED_AT),
            "handling_days": days_until(DISPATCHED_AT),
            "actual_days": safe_divide(delivery_seconds(), F.lit(SECONDS_PER_DAY)),
            "was_late": days_late() > 0,
        }
    )
    return materialize(features_df, "deliveries")


def _log_days(column: str) -> Column:
    """Log-transform a duration to limit the influence of outliers, such as mistyped years."""
    return F.log1p(column)


def _records(model_dir: str) -> str:
    return f"{model_dir}/track_records"


def _encoding_key(name: str) -> Column:
    """Build an encoding's join key as a string array, so all encodings share one key type."""
    return F.array(
        F.lit(name), *(F.col(key).cast("string") for key in _TARGET_ENCODINGS[name][0])
    )


def _store_target_encodings(history: DataFrame, model_dir: str) -> None:
    """Aggregate all encodings in one pass; save each key's count and sum with the global mean."""
    targets = sorted({target for _, target in _TARGET_ENCODINGS.values()})
    global_means = history.agg(
        *(F.avg(_log_days(name)).alias(name) for name in targets)
    ).first()
    entries = (
        F.struct(
            _encoding_key(name).alias("key"),
            _log_days(target).alias("days"),
            F.lit(global_means[target] or 0.0).alias("usual"),
        )
        for name, (_, target) in _TARGET_ENCODINGS.items()
    )
    encodings = (
        history.select(F.inline(F.array(*entries)))
        .groupBy("key", "usual")
        .agg(F.sum("days").alias("total"), F.count("days").alias("orders"))
    )
    # Partition by encoding so Spark can tell which ones are small enough to broadcast.
    encodings.withColumn("name", F.col("key")[0]).write.partitionBy("name").parquet(
        _records(model_dir)
    )


def _with_features(orders: DataFrame, model_dir: str, in_training: bool) -> DataFrame:
    """Add ``features``, using leave-one-out encoding during training to avoid target leakage."""
    features = [
        _log_days("promised_days"),
        F.isnull("promised_days"),
        F.col("interstate"),
    ]
    encodings = orders.sparkSession.read.schema(_ENCODING_SCHEMA).parquet(
        _records(model_dir)
    )
    for name, (_, target) in _TARGET_ENCODINGS.items():
        encoding = encodings.filter(F.col("name") == name)
        encoding = encoding.select(
            "key", F.struct("total", "orders", "usual").alias(name)
        )
        orders = (
            orders.withColumn("key", _encoding_key(name))
            .join(encoding, "key", "left")
            .drop("key")
        )
        total = F.col(f"{name}.total")
        count = F.col(f"{name}.orders")
        if in_training:
            total -= F.zeroifnull(_log_days(target))
            count -= F.isnotnull(target).cast("int")
        features.append(
            (total - count * F.col(f"{name}.usual")) / (count + _PRIOR_ORDERS)
        )
    return orders.withColumn("features", feature_vector(*features)).drop(
        *_TARGET_ENCODINGS
    )


def train_late_risk(history: DataFrame, model_dir: str) -> None:
    """Train a late delivery classifier on delivered orders from `build_order_features`."""
    _store_target_encodings(history, model_dir)
    train_df = _with_features(history, model_dir, in_training=True)
    fit_logistic_regression(train_df, F.col("was_late"), f"{model_dir}/regression")


def score_late_risk(orders: DataFrame, model_dir: str) -> DataFrame:
    """Add ``late_probability``. Unseen sellers and locations fall back to the global mean."""
    features_df = _with_features(orders, model_dir, in_training=False)
    return with_probability(
        features_df, f"{model_dir}/regression", "late_probability"
    ).drop("features")


def train_delivery_time(history: DataFrame, model_dir: str) -> None:
    """Fit a ridge regression on log delivery days, which estimates the median delivery time."""
    _store_target_encodings(history, model_dir)
    train_df = _with_features(history, model_dir, in_training=True)
    fit_ridge_regression(train_df, _log_days("actual_days"), f"{model_dir}/regression")


def estimate_delivery_time(orders: DataFrame, model_dir: str) -> DataFrame:
    """Add ``predicted_days``, falling back to ``promised_days`` if trained on no deliveries."""
    features_df = _with_features(orders, model_dir, in_training=False)
    estimate = F.coalesce(F.expm1("log_days"), "promised_days")
    days = F.greatest(estimate, F.lit(0.0))
    scored = with_prediction(features_df, f"{model_dir}/regression", "log_days")
    return scored.select(*orders.columns, days.alias("predicted_days"))
