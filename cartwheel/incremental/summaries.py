"""Summary tables maintained incrementally, without a full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.ids import with_packed_ids
from cartwheel.functions.money import safe_divide
from cartwheel.incremental.folding import (
    merge_increments,
    insert_new_rows,
    is_batch_pending,
)
from cartwheel.incremental.indexes import SourceIndex
from cartwheel.incremental.updates import merge_updates
from cartwheel.operators.reviews import (
    pair_totals,
    reviews_per_order,
    weight_by_reviews,
)
from cartwheel.operators.sales import SELLER_LOCATION_COLUMNS, RawSales
from cartwheel.operators.summaries import BUYER_LOCATION_COLUMNS, customer_totals
from cartwheel.skew.joins import lookup
from cartwheel.sources.keyed_tables import ADDED, REMOVED
from cartwheel.sources.raw import Source
from cartwheel.sources.warehouse import Warehouse
from cartwheel.workspace import materialize

_PAIR_TOTALS = ("pair_revenue", "pair_score_sum", "pair_score_count")


class CurrentCustomerSummary:
    """Maintain the customer summary incrementally from order updates.

    State tables hold order contributions keyed by buyer, and buyers keyed by order. A batch
    replaces its orders' contributions, then re-aggregates their previous and current buyers.
    """

    def __init__(self, warehouse: Warehouse, source: Source):
        self.table = warehouse.current("customer_summary", "customer_id")
        self._versions = warehouse.state("customer_summary", "versions", "order_id")
        self._buyers = warehouse.state("customer_summary", "buyers", "order_id")
        self._orders = warehouse.state(
            "customer_summary", "orders", "customer_unique_id"
        )
        self._source = source
        self._index = SourceIndex(warehouse, "customer_summary", source)

    def load(self) -> None:
        """Run the initial load of the summary, before any update is applied."""
        self._orders.load(self._contributions(self._source))
        self._buyers.load(self._orders.read().select("order_id", "customer_unique_id"))
        self.table.load(with_packed_ids(customer_totals, self._orders.read()))

    def apply(self, updates: DataFrame, batch: str) -> None:
        """Recompute the previous and current buyers of changed orders, deleting empty groups."""
        if not is_batch_pending(batch, self._versions, self.table):
            return
        changed_orders = merge_updates(self._versions, updates, batch)
        contributions = materialize(
            self._contributions(self._index.for_orders(changed_orders)), "contributions"
        )
        self._buyers.merge(
            contributions.select("order_id", "customer_unique_id"),
            batch,
            remove=changed_orders,
        )
        self._orders.merge(
            contributions, batch, self._buyers.read_batch(batch, REMOVED), ["order_id"]
        )

        buyers = (
            self._orders.read_batch(batch, ADDED, REMOVED)
            .select(*BUYER_LOCATION_COLUMNS)
            .distinct()
        )
        buyer_orders = self._orders.matching(buyers)
        totals = customer_totals(
            lookup(buyer_orders, buyers, BUYER_LOCATION_COLUMNS, "left_semi")
        )
        affected_keys = buyers.withColumnRenamed("customer_unique_id", "customer_id")
        self.table.merge(totals, batch, affected_keys, BUYER_LOCATION_COLUMNS[1:])

    @staticmethod
    def _contributions(source: Source) -> DataFrame:
        table_names = ("orders", "order_items", "customers", "reviews")

        def apply_review_weights(*tables: DataFrame) -> DataFrame:
            packed = dict(zip(table_names, tables))
            orders = weight_by_reviews(
                RawSales(packed.get), packed["reviews"], *BUYER_LOCATION_COLUMNS
            )
            return orders.select("order_id", *BUYER_LOCATION_COLUMNS, *_PAIR_TOTALS)

        return with_packed_ids(
            apply_review_weights,
            *map(source, table_names),
            ids=["order_id", "customer_unique_id"],
        )


class CurrentSellerSummary:
    """Maintain the seller summary incrementally from late-arriving reviews.

    Published averages are derived from exact running totals per seller, so a batch costs the same
    for a seller with millions of orders as for a seller with one.
    """

    def __init__(self, warehouse: Warehouse, source: Source):
        self.table = warehouse.current("seller_summary", "seller_id")
        self._shipments = warehouse.state("seller_summary", "shipments", "order_id")
        self._reviewed = warehouse.state(
            "seller_summary", "reviewed_orders", "order_id"
        )
        self._totals = warehouse.state("seller_summary", "totals", "seller_id")
        self._source = source

    def load(self) -> None:
        """Run the initial load of the summary from the reviews currently in the source."""
        reviews = self._source("reviews")
        shipment_columns = [
            "order_id",
            *SELLER_LOCATION_COLUMNS,
            "line_count",
            "revenue",
        ]
        weighted = weight_by_reviews(
            RawSales(self._source), reviews, *SELLER_LOCATION_COLUMNS
        )
        weighted = materialize(
            weighted.select(*shipment_columns, *_PAIR_TOTALS), "shipments"
        )
        self._shipments.load(weighted.select(*shipment_columns))
        self._reviewed.load(reviews_per_order(reviews).select("order_id"))
        self._totals.load(self._per_seller(weighted, orders_each=1))
        self.table.load(self._summary(self._totals.read()))

    def apply(self, reviews: DataFrame, batch: str) -> None:
        """Add the new scores, counting an order's revenue again for each review after its first."""
        if not is_batch_pending(batch, self._reviewed, self.table):
            return
        new_reviews, shipments = self._shipments.meet(reviews_per_order(reviews))
        first_reviewed = insert_new_rows(
            self._reviewed, new_reviews.select("order_id"), batch
        )
        new_reviews = new_reviews.join(
            first_reviewed.withColumn("first_reviews", F.lit(1)), "order_id", "left"
        )
        extra_review_count = F.col("review_count") - F.zeroifnull("first_reviews")
        weighted = lookup(shipments, new_reviews, "order_id").withColumns(
            pair_totals(extra_review_count)
        )
        increments = self._per_seller(weighted, orders_each=0)
        updated_totals = merge_increments(
            self._totals, increments, batch, SELLER_LOCATION_COLUMNS[1:]
        )
        self.table.merge(self._summary(updated_totals), batch)

    @staticmethod
    def _per_seller(shipments: DataFrame, orders_each: int) -> DataFrame:
        return shipments.groupBy(*SELLER_LOCATION_COLUMNS).agg(
            F.sum(F.lit(orders_each)).alias("total_orders"),
            *(F.sum(name).alias(name) for name in _PAIR_TOTALS),
        )

    @staticmethod
    def _summary(totals: DataFrame) -> DataFrame:
        return totals.select(
            *SELLER_LOCATION_COLUMNS,
            "total_orders",
            F.col("pair_revenue").cast("double").alias("total_revenue"),
            safe_divide(F.col("pair_score_sum"), F.col("pair_score_count")).alias(
                "avg_review_score"
            ),
        )
