"""Review analytics: scores by delivery delay and terms associated with low scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.analytics.deliveries import days_late
from cartwheel.functions.money import safe_divide
from cartwheel.functions.text import terms
from cartwheel.operators.reviews import reviews_per_order
from cartwheel.workspace import materialize_with_metrics

# Scores at or below this threshold count as negative reviews.
LOW_SCORE = 2


def summarize_scores_by_delay(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Summarize review scores of cleaned orders by delivery delay, weighting orders equally."""
    delay, score = days_late(), F.col("order_score")
    delay_band = (
        F.when(delay.isNull(), "unknown")
        .when(delay < 0, "early")
        .when(delay == 0, "on_day")
        .when(delay <= 3, "late_1_3")
        .when(delay <= 7, "late_4_7")
        .otherwise("late_8_plus")
    )
    return (
        orders.join(reviews_per_order(reviews), "order_id", "left")
        .groupBy(delay_band.alias("delay_band"))
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.count(score).alias("reviewed_orders"),
            F.avg(score).alias("avg_review_score"),
            safe_divide(F.count_if(score <= LOW_SCORE), F.count(score)).alias(
                "low_score_share"
            ),
        )
    )


def find_complaint_terms(reviews: DataFrame, min_comments: int = 5) -> DataFrame:
    """Compute each term's comment count and its lift over the overall low-score rate."""
    score = F.col("review_score")
    message = F.col("review_comment_message")
    comments = (
        reviews.filter(score.between(1, 5) & message.isNotNull())
        .select("review_id", score, message)
        .distinct()
        .select(score, F.array_distinct(terms(message)).alias("terms"))
    )
    # Counting each comment at its first term gives the overall totals in the same pass.
    is_low_score = score <= LOW_SCORE
    is_first_term = F.col("position") == 0
    term_counts, metrics = materialize_with_metrics(
        comments.select(score, F.posexplode_outer("terms").alias("position", "term"))
        .groupBy("term")
        .agg(
            F.count("term").alias("comments"),
            F.count_if(is_low_score).alias("low_comments"),
            F.avg(score).alias("avg_review_score"),
            F.count_if(is_first_term).alias("openings"),
            F.count_if(is_first_term & is_low_score).alias("low_openings"),
        ),
        "term-counts",
        low_share=safe_divide(F.sum("low_openings"), F.sum("openings")),
    )
    lift = safe_divide(
        safe_divide(F.col("low_comments"), F.col("comments")),
        F.lit(metrics["low_share"]),
    )
    return term_counts.filter(F.col("comments") >= max(min_comments, 1)).select(
        "term", "comments", "low_comments", "avg_review_score", lift.alias("lift")
    )
