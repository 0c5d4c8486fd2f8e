"""Seller ratings adjusted for product category effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators.reviews import reviews_per_order
from cartwheel.operators.sales import Sales
from cartwheel.skew.joins import lookup
from cartwheel.solvers.linear import solve_system
from cartwheel.workspace import materialize_with_metrics


def adjust_seller_ratings(
    sales: Sales, reviews: DataFrame, reg_param: float = 10.0, max_error: float = 5e-4
) -> DataFrame:
    """Return each seller's raw mean score and adjusted score (global mean plus seller effect).

    Seller and category effects are fitted jointly by ridge regression; ``reg_param`` shrinks them
    towards 0, equivalent to adding that many average orders. Seller effects have a closed form
    given the category effects, so only the latter are solved for. Each score is within
    ``max_error`` of the exact solution.
    """
    scores = reviews_per_order(reviews.filter(F.col("review_score").between(1, 5)))
    seller_orders = sales.per_order("seller_id", "category").filter(
        F.isnotnull("seller_id")
    )
    seller_window = Window.partitionBy("seller_id")
    # Each window partition holds only one row per category of a seller.
    seller_category_stats, metrics = materialize_with_metrics(
        lookup(seller_orders, scores, "order_id", "inner")
        .groupBy("seller_id", F.col("category").alias("id"))
        .agg(F.count(F.lit(1)).alias("seen"), F.sum("order_score").alias("points"))
        .withColumn("seller_seen", F.sum("seen").over(seller_window))
        .withColumn("seller_points", F.sum("points").over(seller_window)),
        "rating-cells",
        mean=F.zeroifnull(F.try_divide(F.sum("points"), F.sum("seen"))),
    )
    mean, n_obs = metrics["mean"], F.col("seen")
    smoothed_count = F.col("seller_seen") + reg_param
    residual = F.col("points") - n_obs * mean
    unadjusted_effect = (
        F.col("seller_points") - F.col("seller_seen") * mean
    ) / smoothed_count
    equations = seller_category_stats.groupBy("id").agg(
        (F.sum(n_obs * (1 - n_obs / smoothed_count)) + reg_param).alias("diagonal"),
        F.sum(residual - n_obs * unadjusted_effect).alias("target"),
    )
    weighted = n_obs * F.col("value")
    cross_term = (
        n_obs * (F.sum(weighted).over(seller_window) - weighted) / smoothed_count
    )

    def compute_cross_terms(effects: DataFrame) -> DataFrame:
        return lookup(seller_category_stats, effects, "id", "inner").select(
            "id", cross_term
        )

    # The system is diagonally dominant by a margin of reg_param, which bounds the error.
    effects = solve_system(
        equations, compute_cross_terms, tolerance=max_error * reg_param
    )
    seller_effect = F.sum(residual - n_obs * F.col("solution")) / (
        F.sum(n_obs) + reg_param
    )
    return (
        lookup(seller_category_stats, effects, "id")
        .groupBy("seller_id")
        .agg(
            F.sum(n_obs).alias("observations"),
            (F.sum("points") / F.sum(n_obs)).alias("raw_score"),
            (mean + seller_effect).alias("adjusted_score"),
        )
    )
