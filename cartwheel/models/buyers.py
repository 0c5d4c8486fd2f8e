"""Buyer segmentation and repeat purchase prediction."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.analytics.buyers import BUYER, buyer_activity, get_dated_orders
from cartwheel.functions.dates import day_of
from cartwheel.functions.money import sum_or_zero
from cartwheel.models.regression import (
    feature_vector,
    fit_logistic_regression,
    with_probability,
)
from cartwheel.operators.sales import Sales
from cartwheel.sources.schemas import PURCHASED_AT
from cartwheel.workspace import materialize

REPEAT_HORIZON = timedelta(days=90)
# Grid resolution for clustering buyers, in cells per standard deviation.
_CELLS_PER_DEVIATION = 50


def segment_buyers(sales: Sales, num_segments: int = 5, seed: int = 0) -> DataFrame:
    """Cluster buyers by k-means on standardized recency, log frequency and log spending.

    Centroids are fitted on the weighted cells of a fine grid, so the training set size levels off
    as the buyer count grows. Each buyer is then assigned to the nearest centroid.
    """
    buyers = buyer_activity(sales).withColumn(
        "monetary", F.col("monetary").cast("double")
    )
    features = [
        F.col("recency_days"),
        F.log("frequency"),
        F.log1p(F.greatest("monetary", F.lit(0.0))),
    ]
    buyer_count, *feature_stats = buyers.agg(
        F.count(F.lit(1)),
        *(
            F.struct(F.avg(col), F.stddev_pop(col), F.max(col) > F.min(col))
            for col in features
        ),
    ).first()
    if not buyer_count:
        return buyers.withColumn("segment", F.lit(0))
    scaled = [
        (col - mean) / stddev if has_variance else F.lit(0.0)
        for col, (mean, stddev, has_variance) in zip(features, feature_stats)
    ]
    cell = F.array(*(F.floor(value * _CELLS_PER_DEVIATION) for value in scaled))
    cells = buyers.groupBy(cell.alias("cell")).agg(
        feature_vector(*map(F.avg, scaled)).alias("features"),
        F.count(F.lit(1)).alias("buyers"),
    )
    kmeans = KMeans(
        k=num_segments,
        weightCol="buyers",
        predictionCol="segment",
        maxIter=100,
        tol=0.01,
        seed=seed,
    )
    model = kmeans.fit(materialize(cells.sortWithinPartitions("cell"), "buyer-cells"))
    return model.transform(buyers.withColumn("features", feature_vector(*scaled))).drop(
        "features"
    )


def build_purchase_history(sales: Sales) -> DataFrame:
    """Return one row per dated order with its buyer, ``day`` and ``revenue``."""
    orders = get_dated_orders(sales).select(
        BUYER, day_of(PURCHASED_AT).alias("day"), "revenue"
    )
    return materialize(orders, "purchases")


def _build_buyer_features(
    history: DataFrame, as_of: date, horizon: timedelta
) -> DataFrame:
    """Build buyer features from orders before ``as_of``; label repurchases within ``horizon``."""
    days_ago = F.datediff(F.lit(as_of), "day")
    past_order_age = F.when(days_ago > 0, days_ago)
    past_spend = sum_or_zero(F.when(days_ago > 0, F.col("revenue")))
    features = [
        F.log(F.count(past_order_age)),
        F.count(past_order_age) > 1,
        F.log(F.min(past_order_age)),
        F.min(past_order_age) / 365,
        F.log1p(F.max(past_order_age) - F.min(past_order_age)),
        F.log1p(F.greatest(past_spend, F.lit(0))),
        *(F.log1p(F.count_if(past_order_age <= days)) for days in (30, 90, 180)),
    ]
    return (
        history.filter(days_ago > -horizon.days)
        .groupBy(BUYER)
        .agg(
            F.count(past_order_age).alias("past_orders"),
            F.bool_or(days_ago <= 0).alias("bought_again"),
            feature_vector(*features).alias("features"),
        )
        .filter(F.col("past_orders") > 0)
    )


def train_repeat_purchase(
    history: DataFrame, as_of: date, model_dir: str, horizon: timedelta = REPEAT_HORIZON
) -> None:
    """Train with labels from the ``horizon`` before ``as_of`` and features from earlier orders."""
    buyers = _build_buyer_features(history, as_of - horizon, horizon)
    fit_logistic_regression(buyers, F.col("bought_again"), f"{model_dir}/regression")


def score_repeat_purchase(
    history: DataFrame, as_of: date, model_dir: str, horizon: timedelta = REPEAT_HORIZON
) -> DataFrame:
    """Return each known buyer's repurchase probability and actual outcome within ``horizon``."""
    buyers = _build_buyer_features(history, as_of, horizon)
    return with_probability(
        buyers, f"{model_dir}/regression", "repeat_probability"
    ).drop("features")
