"""Product recommendations based on co-purchase association rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.analytics.buyers import BUYER
from cartwheel.baskets.copurchases import CoPurchases
from cartwheel.skew.expansion import explode_range
from cartwheel.skew.joins import lookup
from cartwheel.skew.running import with_window_measures, row_number
from cartwheel.workspace import materialize

# Minimum confidence for a product pair to count as an association rule.
MIN_CONFIDENCE = 0.02
# Smoothing: single-item baskets added to each product's count to down-weight coincidental pairs.
_LONE_BASKETS = 3
# Top products are candidates for nearly every buyer, so broadcast this many to avoid a shuffle.
_BROADCAST_POSITIONS = 10_000


def _best_sellers(purchased: DataFrame, top_n: int) -> DataFrame:
    """Return enough best-selling products per buyer to include ``top_n`` they have not bought."""
    ranking = with_window_measures(
        purchased.groupBy("product_id").count(),
        [],
        [F.desc("count"), "product_id"],
        position=row_number(),
    )
    positions = explode_range(
        purchased.groupBy(BUYER).count(), F.col("count") + top_n, "position"
    )
    positions = positions.drop("count")
    ranking = ranking.drop("count")
    is_top_ranked = F.col("position") <= _BROADCAST_POSITIONS
    top_candidates = positions.join(
        F.broadcast(ranking.filter(is_top_ranked)), "position"
    )
    return top_candidates.unionByName(
        positions.filter(~is_top_ranked).join(ranking, "position")
    )


def recommend(
    purchases: DataFrame, top_n: int = 10, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return the ``top_n`` highest-scoring products per buyer, excluding those already purchased.

    ``purchases`` has one row per order and product, with the buyer. A product's score is the summed
    confidence of all association rules that lead to it from the buyer's purchases. Products without
    such a rule fall back to popularity order, with scores below ``min_confidence``. The result is
    the exact top N of that ranking over the whole catalogue.
    """
    baskets = CoPurchases(purchases.select("order_id", BUYER, "product_id"))
    purchased = materialize(
        baskets.members.select(BUYER, "product_id").distinct(), "owned"
    )
    rules = baskets.companions(min_confidence, _LONE_BASKETS)
    rule_candidates = lookup(purchased, rules, "product_id", "inner").select(
        BUYER,
        F.col("partner_id").alias("product_id"),
        F.col("share").cast("decimal(8,7)"),
    )
    # Include purchased products in the aggregation so they can be excluded without an anti join.
    candidates = (
        purchased.withColumn("is_owned", F.lit(True))
        .unionByName(rule_candidates, allowMissingColumns=True)
        .unionByName(_best_sellers(purchased, top_n), allowMissingColumns=True)
    )
    score = F.coalesce(
        F.sum("share").cast("double"), min_confidence / (F.min("position") + 1)
    )
    rank_window = Window.partitionBy(BUYER).orderBy(F.desc("score"), "product_id")
    return (
        candidates.groupBy(BUYER, "product_id")
        .agg(score.alias("score"), F.count("is_owned").alias("owned"))
        .filter(F.col("owned") == 0)
        .select(
            BUYER, F.row_number().over(rank_window).alias("rank"), "product_id", "score"
        )
        .filter(F.col("rank") <= top_n)
    )
