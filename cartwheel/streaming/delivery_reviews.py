"""Join the delivery stream with the review stream."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.dates import time_bucket
from cartwheel.incremental.folding import insert_new_rows
from cartwheel.sources.warehouse import Warehouse
from cartwheel.streaming.runner import StreamJob

_DELIVERY_COLUMNS = ("update_id", "order_id", "delivered_at")
_REVIEW_COLUMNS = ("review_id", "review_score", "review_answer_timestamp")


class DeliveryReviews(StreamJob):
    """Left join each delivery to its order's reviews answered up to ``max_delay`` after delivery.

    An unmatched delivery produces a row with null review columns, which is retracted if a matching
    review arrives later. Either stream may lag the other by any amount.
    """

    def __init__(self, warehouse: Warehouse, max_delay: timedelta = timedelta(days=14)):
        super().__init__(warehouse, "delivery_reviews")
        self.table = warehouse.current("delivery_reviews", "order_id")
        self._events = warehouse.state("delivery_reviews", "events", "order_id")
        self._within = max_delay

    def plan(self, updates: DataFrame, reviews: DataFrame) -> DataFrame:
        """Union both streams so that a single checkpoint tracks their offsets."""
        deliveries = updates.filter(F.col("order_status") == "delivered")
        deliveries = deliveries.withColumnRenamed("updated_at", "delivered_at").select(
            *_DELIVERY_COLUMNS
        )
        answered_reviews = reviews.dropna(
            subset=["order_id", "review_answer_timestamp"]
        )
        answered_reviews = answered_reviews.select("order_id", *_REVIEW_COLUMNS)
        return deliveries.unionByName(answered_reviews, allowMissingColumns=True)

    def apply(self, events: DataFrame, batch: str) -> None:
        """Join new deliveries to all reviews, and earlier deliveries to new reviews."""
        new_events = insert_new_rows(
            self._events, events, batch, events.drop("order_id").columns
        )
        prior_events = self._events.matching(new_events).exceptAll(new_events)
        new_matches = self._match(new_events, prior_events.union(new_events), "left")
        late_matches = self._match(prior_events, new_events, "inner")
        retractions = late_matches.withColumns(
            dict.fromkeys(_REVIEW_COLUMNS, F.lit(None))
        )
        self.table.merge(
            new_matches.union(late_matches),
            batch,
            remove=retractions,
            subkey=["update_id", *_REVIEW_COLUMNS],
        )

    def _match(self, deliveries: DataFrame, reviews: DataFrame, how: str) -> DataFrame:
        """Range join on order ID and time bucket to avoid comparing events far apart in time."""
        delivered_at = F.col("delivered_at")
        answered_at = F.col("review_answer_timestamp")
        bucket_seconds = int(self._within.total_seconds()) + 1
        review_bucket = time_bucket(answered_at, bucket_seconds)
        reviews = reviews.filter(answered_at.isNotNull()).select(
            *_REVIEW_COLUMNS,
            F.col("order_id").alias("reviewed_order"),
            F.explode(F.array(review_bucket - 1, review_bucket)).alias("slot"),
        )
        join_conditions = [
            F.col("order_id") == F.col("reviewed_order"),
            time_bucket(delivered_at, bucket_seconds) == F.col("slot"),
            answered_at.between(delivered_at, delivered_at + F.lit(self._within)),
        ]
        deliveries = deliveries.filter(F.isnotnull("update_id")).select(
            *_DELIVERY_COLUMNS
        )
        return deliveries.join(reviews, join_conditions, how).select(
            *_DELIVERY_COLUMNS, *_REVIEW_COLUMNS
        )
