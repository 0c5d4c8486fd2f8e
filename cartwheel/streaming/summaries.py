"""Streaming category and payment summaries that always match their batch equivalents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.incremental.folding import merge_increments, insert_new_rows
from cartwheel.incremental.indexes import SourceIndex
from cartwheel.operators.orders import clean_orders, select_leading_columns
from cartwheel.operators.payments import summarize_methods, totals_per_method
from cartwheel.operators.sales import StoredSales, join_dimension
from cartwheel.operators.summaries import category_measures
from cartwheel.skew.joins import lookup
from cartwheel.sources.keyed_tables import ADDED, KEPT
from cartwheel.sources.raw import Source
from cartwheel.sources.warehouse import Warehouse
from cartwheel.streaming.runner import StatefulJob, StreamJob
from cartwheel.workspace import materialize

_AMOUNT_COLUMNS = ("unit_count", "revenue", "freight_total", "freight_count")


class CurrentCategorySummary(StreamJob):
    """Maintain the category summary from a stream of order items joined to static tables.

    Counted orders are tracked per category, so an order whose items span batches is counted once.
    """

    def __init__(self, warehouse: Warehouse, source: Source):
        super().__init__(warehouse, "product_summary")
        self.table = warehouse.current("product_summary", "product_category_name")
        self._sold = warehouse.state("product_summary", "sold_orders", "order_id")
        self._counted = warehouse.state("product_summary", "counted_orders", "order_id")
        self._totals = warehouse.state("product_summary", "totals", "category")
        self._source = source
        self._index = SourceIndex(warehouse, "product_summary", source)

    def load(self) -> None:
        """Precompute the eligible order IDs to avoid cleaning the orders in every batch."""
        orders = clean_orders(select_leading_columns(self._source("orders")))
        eligible = join_dimension(
            orders, self._source("customers"), "customer_id", "left_semi"
        )
        self._sold.load(eligible.select("order_id"))

    def apply(self, items: DataFrame, batch: str) -> None:
        """Add the items to the exact category totals and upsert the changed categories."""
        sold_items = lookup(items, self._sold.matching(items), "order_id", "inner")
        sales = StoredSales(
            join_dimension(
                sold_items, self._index.matching("products", items), "product_id"
            )
        )
        orders = sales.per_order("category").select(
            "order_id", "category", *_AMOUNT_COLUMNS
        )
        orders = materialize(orders, "category-orders")
        new_orders = insert_new_rows(
            self._counted, orders.drop(*_AMOUNT_COLUMNS), batch, ["category"]
        )
        increments = (
            orders.unionByName(
                new_orders.withColumn("orders", F.lit(1)), allowMissingColumns=True
            )
            .groupBy("category")
            .agg(*(F.sum(name).alias(name) for name in (*_AMOUNT_COLUMNS, "orders")))
        )
        summary = (
            merge_increments(self._totals, increments, batch)
            .groupBy(F.col("category").alias("product_category_name"))
            .agg(*category_measures(F.sum("orders")))
        )
        self.table.merge(summary, batch)


class CurrentPaymentSummary(StatefulJob):
    """Maintain the per-order payment summary from a stream of payments.

    State is aggregated by order and payment type, so it stays small for orders with many payments.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, "payments_summary")
        self.table = warehouse.current("payments_summary", "order_id")
        self._methods = warehouse.state("payments_summary", "methods", "order_id")

    def plan(self, payments: DataFrame) -> DataFrame:
        """Compute running totals per order and payment type."""
        return totals_per_method(payments)

    def apply(self, method_totals: DataFrame, batch: str) -> None:
        """Recompute the summary for orders with new payments."""
        self._methods.merge(method_totals, batch, subkey=["payment_type"])
        order_ids = method_totals.select("order_id").distinct()
        totals = self._methods.read_batch(batch, ADDED, KEPT)
        self.table.merge(
            summarize_methods(lookup(totals, order_ids, "order_id", "left_semi")), batch
        )
