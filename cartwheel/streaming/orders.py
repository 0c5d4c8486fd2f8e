"""Streaming upserts from the order change stream into the clean orders table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartwheel.incremental.updates import (
    latest_updates,
    with_null_version_columns,
    clean_versioned_orders,
)
from cartwheel.operators.orders import deduplicate, is_fulfilled, parse_dates
from cartwheel.sources.warehouse import Warehouse
from cartwheel.streaming.runner import StatefulJob


class CurrentCleanOrders(StatefulJob):
    """Maintain the latest version of each delivered or shipped order.

    The state store retains each order's latest update even after the order is deleted from the
    table, so a stale, late-arriving update cannot reinsert a canceled order.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, "orders_clean")
        self.table = warehouse.current("orders_clean", "order_id")

    def load(self, raw_orders: DataFrame) -> None:
        """Load the initial snapshot of the orders, before any updates are applied."""
        self.table.load(
            clean_versioned_orders(with_null_version_columns(deduplicate(raw_orders)))
        )

    def plan(self, updates: DataFrame) -> DataFrame:
        """Return the latest update so far for each order."""
        return latest_updates(updates)

    def apply(self, orders: DataFrame, batch: str) -> None:
        """Upsert the batch's fulfilled orders and delete its unfulfilled ones."""
        versions = parse_dates(orders).drop("last_updated_at")
        self.table.merge(versions, batch, remove=~is_fulfilled())
