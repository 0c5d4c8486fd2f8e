"""Join reviews to sales.

The standard summaries pair every line item with every review of its order: an order with three
reviews counts its revenue three times, and scores are weighted by line count. `weight_by_reviews`
computes the same totals by multiplication, avoiding the join fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.money import line_revenue, safe_divide
from cartwheel.operators.sales import Sales


def reviews_per_order(reviews: DataFrame) -> DataFrame:
    """Aggregate reviews to one row per reviewed order.

    Each row has ``review_count``, ``score_sum``, ``score_count`` and the mean ``order_score``.
    """
    return (
        reviews.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            F.sum("review_score").alias("score_sum"),
            F.count("review_score").alias("score_count"),
        )
        .withColumn(
            "order_score", safe_divide(F.col("score_sum"), F.col("score_count"))
        )
    )


def review_fanout_factor() -> Column:
    """Return the weight of an order's line items: its review count, or 1 if it has no reviews."""
    return F.coalesce("review_count", F.lit(1))


def pair_totals(fanout_factor: Column) -> dict[str, Column]:
    """Return additive measures over the (line item, review) pairs that each row represents."""
    return {
        "pair_revenue": F.col("revenue") * fanout_factor,
        "pair_score_sum": F.col("score_sum") * F.col("line_count"),
        "pair_score_count": F.col("score_count") * F.col("line_count"),
    }


def weight_by_reviews(sales: Sales, reviews: DataFrame, *columns: str) -> DataFrame:
    """Return `Sales.per_order` with the measures from `reviews_per_order` and `pair_totals`."""
    orders_with_reviews = sales.per_order(*columns, attach=[reviews_per_order(reviews)])
    return orders_with_reviews.withColumns(pair_totals(review_fanout_factor()))


def mean_pair_score() -> Column:
    """Aggregate `pair_totals` into the mean score over all (line item, review) pairs."""
    return safe_divide(F.sum("pair_score_sum"), F.sum("pair_score_count"))


def pair_with_reviews(sales: Sales, reviews: DataFrame) -> DataFrame:
    """Join line items to review scores, to trace a summary metric back to its source rows.

    Reviews with the same score share one row per line item, with their count in ``pair_count``.
    Line items of orders without reviews appear once.
    """
    ids = ["order_id", "order_item_id", "product_id", "seller_id", "customer_unique_id"]
    lines = sales.lines(*ids, "price", "freight_value")
    score_counts = (
        reviews.filter(F.col("order_id").isNotNull())
        .groupBy("order_id", "review_score")
        .agg(F.count(F.lit(1)).alias("review_count"))
    )
    return lines.join(score_counts, "order_id", "left").select(
        *ids,
        line_revenue().alias("revenue"),
        "review_score",
        review_fanout_factor().alias("pair_count"),
    )
