"""Order tables maintained incrementally from the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartwheel.incremental.folding import is_batch_pending
from cartwheel.incremental.indexes import SourceIndex
from cartwheel.incremental.updates import (
    merge_updates,
    with_null_version_columns,
    clean_versioned_orders,
)
from cartwheel.operators.orders import deduplicate, deduplicate_low_shuffle
from cartwheel.operators.sales import consolidate
from cartwheel.sources.raw import Source
from cartwheel.sources.warehouse import Warehouse


class CurrentOrders:
    """Maintain the latest version of every order, regardless of status, as raw strings."""

    def __init__(self, warehouse: Warehouse, source: Source):
        self.table = warehouse.current("orders", "order_id")
        self._source = source

    def load(self) -> None:
        """Run the initial load of the orders, before any update is applied."""
        self.table.load(with_null_version_columns(deduplicate(self._source("orders"))))

    def apply(self, updates: DataFrame, batch: str) -> None:
        """Upsert orders, replacing an existing row only if the update is newer."""
        if not self.table.has_batch(batch):
            merge_updates(self.table, updates, batch)


class CurrentLines:
    """Maintain the item-level table, with the ID of the update that produced each order's lines."""

    def __init__(self, warehouse: Warehouse, source: Source):
        self.table = warehouse.current("orders_consolidated", "order_id")
        self._versions = warehouse.state("orders_consolidated", "versions", "order_id")
        self._index = SourceIndex(warehouse, "orders_consolidated", source)
        self._source = source

    def load(self) -> None:
        """Run the initial load of the order lines, before any update is applied."""
        orders = with_null_version_columns(
            deduplicate_low_shuffle(self._source("orders"))
        )
        self.table.load(self._lines(orders, self._source))

    def apply(self, updates: DataFrame, batch: str, *, defer: bool = False) -> None:
        """Rebuild the lines of changed orders only, deleting those of orders no longer fulfilled.

        To catch up on several batches, apply each with ``defer=True``, then call ``table.settle()``.
        """
        if is_batch_pending(batch, self._versions, self.table):
            changed_orders = merge_updates(self._versions, updates, batch)
            lines = self._lines(changed_orders, self._index.for_orders(changed_orders))
            write_batch = self.table.defer if defer else self.table.merge
            write_batch(lines, batch, remove=changed_orders)

    @staticmethod
    def _lines(orders: DataFrame, source: Source) -> DataFrame:
        related_tables = map(
            source, ("order_items", "customers", "products", "sellers")
        )
        return consolidate(clean_versioned_orders(orders), *related_tables)
